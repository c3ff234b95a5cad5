"""Ordered operators that run a function of the caller.

A fold or a match that may do anything with a key's rows cannot be split over
tasks, so each key (or session) belongs to one task; an accumulator, which can
merge partial results, has no such limit. The task reads its rows from a sort
that spills to disk, one Arrow batch after the other, and holds no more than the
function itself keeps: a fold its state, a co-group what one side is ahead of
the other. A key with very many rows takes long, but no more memory.

Functions run again when a task is repeated, so they must not rely on anything
but their arguments.
"""

from __future__ import annotations

import pickle
from collections import deque, namedtuple
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from rillet.operators.scan import BUCKET, cut_full_buckets

ROWS_AT_ONCE = 10_000


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*part), schema)], schema=schema)


def _per_group(df: DataFrame, groups: list[str], order: list[str], columns: list[str], schema: str,
               call: Callable[[Iterator[Any]], Iterable[tuple]]) -> DataFrame:
    """The group columns and what ``call`` returns for each group's rows, which
    it gets in order as named tuples of ``columns``."""
    out = T.StructType([df.schema[c] for c in groups] + T.StructType.fromDDL(schema).fields)
    arrow, n, names = to_arrow_schema(out), len(groups), list(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        record = namedtuple("Record", names, rename=True)._make

        def results() -> Iterator[tuple]:
            for key, rows in groupby(_records(batches), itemgetter(slice(n))):
                for found in call(record(row[n:]) for row in rows):
                    yield (*key, *found)
        return _batches(results(), arrow)

    given = [f"_given{i}" for i in range(n + len(names))]
    sort = [*given[:n], *(f"_order{i}" for i in range(len(order)))]
    rows = df.select(*(F.col(c).alias(g) for c, g in zip([*groups, *names], given)),
                     *(F.col(c).alias(o) for c, o in zip(order, sort[n:])))
    return rows.repartition(*given[:n]).sortWithinPartitions(*sort).select(*given).mapInArrow(run, out)


def ordered_fold(df: DataFrame, keys: list[str], order: list[str], columns: list[str], seed: Any,
                 step: Callable[[Any, Any], tuple[Any, Iterable[tuple]]], schema: str) -> DataFrame:
    """Fold each key's rows in order with a function of the caller.

    ``step(state, row)`` returns the next state and the rows to give out, as
    tuples of ``schema`` (DDL). ``row`` is a named tuple of ``columns``; a key
    begins with ``seed``, which ``step`` must not change in place. Returns the
    keys and the rows given out. Null is a key like any other; exact copies of a
    row follow each other.
    """
    def call(rows: Iterator[Any]) -> Iterator[tuple]:
        state = seed
        for row in rows:
            state, found = step(state, row)
            yield from found
    return _per_group(df, keys, order, columns, schema, call)


class Accumulator:
    """The steps of an aggregate of the caller. States are plain values that can
    be pickled; ``add`` and ``merge`` return the new state."""

    def create(self) -> Any:
        """The state of no rows."""
        raise NotImplementedError

    def add(self, state: Any, row: Any) -> Any:
        """The state after a further row."""
        raise NotImplementedError

    def merge(self, earlier: Any, later: Any) -> Any:
        """The state of two neighbouring stretches of rows."""
        raise NotImplementedError

    def result(self, state: Any) -> tuple:
        """What is given out for a key."""
        raise NotImplementedError


def accumulate(df: DataFrame, keys: list[str], order: list[str], columns: list[str], bucket: Column,
               steps: Accumulator, schema: str) -> DataFrame:
    """Aggregate each key's rows with an accumulator of the caller, which may
    rely on their order.

    Every key is cut into buckets as in :mod:`rillet.operators.scan`. Each bucket
    gives one partial state, and the states of a key are merged in order, so a
    key with very many rows is spread over tasks. ``bucket`` must not fall in
    ``order``. Returns the keys and what ``steps.result`` gives, a tuple of
    ``schema`` (DDL).
    """
    def partial(rows: Iterator[Any]) -> list[tuple]:
        return [(pickle.dumps(reduce(steps.add, rows, steps.create())),)]

    def merged(rows: Iterator[Any]) -> list[tuple]:
        return [steps.result(reduce(steps.merge, (pickle.loads(row.state) for row in rows)))]

    cut = cut_full_buckets(df.withColumn(BUCKET, bucket), keys, order)
    states = _per_group(cut, [*keys, BUCKET], order, columns, "state binary", partial)
    return _per_group(states, keys, [BUCKET], ["state"], schema, merged)


def two_sides(rows: Iterator[Any], side: Callable[[Any], Any], left: Any, right: Any
              ) -> tuple[Iterator[Any], Iterator[Any]]:
    """The left and the right rows of one stream, each in its order. Reading one
    side keeps the other's rows for later; rows of neither side are left out."""
    waiting = {left: deque(), right: deque()}

    def read(name: Any) -> Iterator[Any]:
        while True:
            while not waiting[name]:
                row = next(rows, None)
                if row is None:
                    return
                waiting.get(side(row), []).append(row)
            yield waiting[name].popleft()
    return read(left), read(right)


def cogroup_sessions(sessions: DataFrame, keys: list[str], side: str, columns: list[str],
                     match: Callable[[Iterator[Any], Iterator[Any]], Iterable[tuple]], schema: str,
                     left: str = "L", right: str = "R") -> DataFrame:
    """Hand both sides of every session to a function of the caller.

    ``sessions`` comes from :func:`rillet.operators.sessions.sessionize`.
    ``match(lefts, rights)`` gets two iterators over named tuples of ``columns``,
    in order of arrival, either of which may be empty, and returns tuples of
    ``schema`` (DDL). Returns the keys, session_no and those tuples. A function
    that reads both sides alongside each other holds only what one is ahead.
    """
    def call(rows: Iterator[Any]) -> Iterable[tuple]:
        return match(*two_sides(rows, itemgetter(-1), left, right))
    return _per_group(sessions, [*keys, "session_no"], ["session_pos"], [*columns, side], schema, call)
