"""Bucketed ordered scans: running aggregates per key that do not put a key in one task.

A running aggregate over ``Window.partitionBy(key).orderBy(order)`` sends every
row of a key to one task, so one hot key (a third of all rows) becomes the
whole job. Every aggregate used here is associative, so each key is instead cut
into buckets that follow the order (a time bucket of the leading order column):

1. summarize each (key, bucket) with a partial aggregate (map-side combined);
2. over that small table, take the exclusive prefix of earlier buckets per key;
3. join the prefix back and finish with a running window per (key, bucket).

The large input is shuffled once, by (key, bucket); the summary is tiny next to
it. A bucket in which one key has too many rows is cut into smaller ones, so
tasks stay small however the rows lie in time. With no key, the same steps give a distributed global scan (row numbers,
running maxima) where a plain unpartitioned window would use one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.timefn import epoch_micros

BUCKET = "_bucket"
#: Rows of one key that a bucket may hold; fuller ones are cut.
MOST_ROWS = 1 << 22
#: Groups of keys that are counted, and cut, together in a scan without buckets.
KEY_GROUPS = 1 << 12


class ScanAgg:
    """One running aggregate: how to summarize a bucket, combine earlier
    buckets, run inside a bucket, and merge the two parts."""

    out: str

    def bucket_agg(self, order: Column) -> Column:
        raise NotImplementedError

    def prefix(self, summary_col: Column, w_prev: Window) -> Column:
        raise NotImplementedError

    def running(self, w_run: Window, w_rank: Window) -> Column:
        raise NotImplementedError

    def combine(self, prefix: Column, run: Column) -> Column:
        raise NotImplementedError


@dataclass
class RowCount(ScanAgg):
    """1, 2, ... per key in order (ties in order are copies and take any order)."""
    out: str

    def bucket_agg(self, order):
        return F.count(F.lit(1))

    def prefix(self, s, w_prev):
        return F.sum(s).over(w_prev)

    def running(self, w_run, w_rank):
        return F.row_number().over(w_rank).cast("long")

    def combine(self, p, r):
        return (F.coalesce(p, F.lit(0)) + r).cast("long")


@dataclass
class RunningSum(ScanAgg):
    """Sum of the non-null values so far, as BIGINT; null while all are null."""
    out: str
    value: Column

    def bucket_agg(self, order):
        return F.sum(self.value.cast("long"))

    def prefix(self, s, w_prev):
        return F.sum(s).over(w_prev)

    def running(self, w_run, w_rank):
        return F.sum(self.value.cast("long")).over(w_run)

    def combine(self, p, r):
        return F.when(p.isNull() & r.isNull(), F.lit(None).cast("long")).otherwise(
            F.coalesce(p, F.lit(0)) + F.coalesce(r, F.lit(0)))


@dataclass
class RunningFirst(ScanAgg):
    """Value of the key's first row in order (nulls kept inside the value)."""
    out: str
    value: Column

    def bucket_agg(self, order):
        return F.min_by(self.value, order)

    def prefix(self, s, w_prev):
        return F.first(s, ignorenulls=True).over(w_prev)

    def running(self, w_run, w_rank):
        return F.first(self.value).over(w_run)

    def combine(self, p, r):
        return F.coalesce(p, r)


@dataclass
class RunningMax(ScanAgg):
    """Largest value so far (structs compare field by field, so a struct of
    (rank fields..., payload...) carries a whole winning record). With
    ``exclusive`` the current row is left out."""
    out: str
    value: Column
    exclusive: bool = False

    def bucket_agg(self, order):
        return F.max(self.value)

    def prefix(self, s, w_prev):
        return F.max(s).over(w_prev)

    def running(self, w_run, w_rank):
        w = w_run.rowsBetween(Window.unboundedPreceding, -1) if self.exclusive else w_run
        return F.max(self.value).over(w)

    def combine(self, p, r):
        return F.greatest(p, r)


@dataclass
class RunningConcat(ScanAgg):
    """Concatenation of the string values so far, in order (nulls skipped)."""
    out: str
    value: Column

    def bucket_agg(self, order):
        items = F.array_sort(F.collect_list(F.struct(order.alias("o"), self.value.alias("v"))))
        return F.array_join(F.transform(items, lambda x: x["v"]), "")

    def prefix(self, s, w_prev):
        return F.array_join(F.collect_list(s).over(w_prev), "")

    def running(self, w_run, w_rank):
        return F.array_join(F.collect_list(self.value).over(w_run), "")

    def combine(self, p, r):
        return F.concat(F.coalesce(p, F.lit("")), F.coalesce(r, F.lit("")))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (a null key is a
    group of its own), keeping one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"_r{i}"]) for i, k in enumerate(keys)])
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])


def _whole_numbers(df: DataFrame, order: list[str]) -> list[Column]:
    """The leading order columns as longs in the same order, up to the first that
    is neither a timestamp nor a whole number."""
    found = []
    for name in order:
        kind = df.schema[name].dataType
        if not isinstance(kind, (T.TimestampType, T.TimestampNTZType, T.IntegralType)):
            break
        found.append(epoch_micros(df, name))
    return found


def cut_full_buckets(df: DataFrame, keys: list[str], order: list[str], most_rows: int | None = None) -> DataFrame:
    """Cut the buckets (column ``BUCKET``) in which a key has over ``most_rows``
    rows until none has, or all its rows are equal in the order column that it is
    cut by. Buckets keep following the order, and rows that are equal in that
    column stay together.

    Costs a count of the rows per key and bucket, and another of the full buckets
    each time they are cut. An input with fewer bytes than ``most_rows`` has no
    full bucket and is not counted.
    """
    most_rows = most_rows or MOST_ROWS
    if df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < most_rows:
        return df
    numbers = _whole_numbers(df, order)
    ends = [f(f"_at{i}").alias(f"{name}{i}") for i in range(len(numbers)) for name, f in (("lo", F.min), ("hi", F.max))]
    placed = df.withColumns({f"_at{i}": n for i, n in enumerate(numbers)})

    def full(rows: DataFrame, *parts: str) -> list:
        counts = rows.groupBy(*keys, BUCKET, *parts).agg(F.count(F.lit(1)).alias("n"), *ends)
        # what is equal in the column that cuts it is as small as it gets
        unequal = F.lit(True) if not parts else F.coalesce(*(
            F.when(F.col("_by") == i, F.col(f"lo{i}") < F.col(f"hi{i}")) for i in range(len(numbers))))
        return counts.where((F.col("n") > most_rows) & unequal).groupBy(BUCKET).agg(
            F.max("n").alias("n"), *(f(c).alias(c) for i in range(len(numbers))
                                     for c, f in ((f"lo{i}", F.min), (f"hi{i}", F.max)))).collect()

    def with_parts(rows: DataFrame, how: str) -> DataFrame:
        table = F.broadcast(df.sparkSession.createDataFrame(
            [(b, *c) for b, c in cuts.items()], T.StructType([
                T.StructField("_cut", df.schema[BUCKET].dataType), *T.StructType.fromDDL(
                    "_by int, _lo long, _step long").fields])))
        at = F.coalesce(*(F.when(F.col("_by") == i, F.col(f"_at{i}")) for i in range(len(numbers))))
        return rows.join(table, F.col(BUCKET) == F.col("_cut"), how).withColumn(
            "_piece", F.coalesce(F.floor((at - F.col("_lo")) / F.col("_step")), F.lit(0)))

    cuts: dict = {}
    for row in full(placed):
        by = next((i for i in range(len(numbers)) if row[f"lo{i}"] < row[f"hi{i}"]), None)
        if by is not None:
            width, pieces = row[f"hi{by}"] - row[f"lo{by}"] + 1, 2 * -(-row["n"] // most_rows)
            cuts[row[BUCKET]] = (by, row[f"lo{by}"], max(1, width // pieces))
    if not cuts:
        return df
    while True:
        again = {r[BUCKET]: r["n"] for r in full(with_parts(placed, "inner"), "_by", "_piece")}
        if not again:
            break
        for bucket, n in again.items():
            by, low, step = cuts[bucket]
            cuts[bucket] = (by, low, max(1, step // (2 * -(-n // most_rows))))
    return with_parts(placed, "left").withColumn(BUCKET, F.struct(BUCKET, "_piece")).select(df.columns)


def _bucketed(df: DataFrame, bucket: Column | None) -> DataFrame:
    return df.withColumn(BUCKET, F.lit(0) if bucket is None else bucket)


def _join_parts(base: DataFrame, prefixes: DataFrame, parts: list[str], how: str = "inner") -> DataFrame:
    """Join on ``_part``, a struct of the columns ``parts``, which are shuffled in
    it only."""
    return base.drop(*parts).join(prefixes, "_part", how).withColumns({c: F.col("_part")[c] for c in parts})


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], bucket: Column | None,
                 aggs: list[ScanAgg], copy_out: str | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (e.g. a time bucket of the
    leading order column). Without one, only keys with very many rows are cut, and
    the few that share a group with them. This suits many keys: if none has so many,
    the rows are neither summarized nor joined. Rows tied on the whole order must be exact copies;
    they take consecutive places in some order, and ``copy_out`` (if given)
    names a column holding each copy's 0-based place among its copies, in the
    order the aggregates saw them, so later steps can keep that order.
    Returns ``df``'s columns plus one column per aggregate.
    """
    cols = [c for c in df.columns if c != BUCKET]
    # without buckets, a key with many rows makes its group full: keys need not be counted one by one
    placed = _bucketed(df, F.pmod(F.xxhash64(F.lit(0), *keys), F.lit(KEY_GROUPS)) if bucket is None else bucket)
    base = cut_full_buckets(placed, [] if bucket is None else keys, order)
    whole = bucket is None and base is placed
    if whole:  # nothing comes before a key's only bucket
        joined = base.withColumns({f"_p{i}": F.lit(None) for i in range(len(aggs))})
    else:
        # one column for key and bucket: null keys are equal in it, and the join and
        # the windows share its shuffle
        base = base.withColumn("_part", F.struct(*keys, BUCKET))
        order_struct = F.struct(*[F.col(c) for c in order])
        summary = base.groupBy("_part").agg(
            *[a.bucket_agg(order_struct).alias(f"_s{i}") for i, a in enumerate(aggs)])
        w_prev = Window.partitionBy(*[f"_part.{k}" for k in keys]).orderBy(
            f"_part.{BUCKET}").rowsBetween(Window.unboundedPreceding, -1)
        prefixes = summary.select(
            "_part", *[a.prefix(F.col(f"_s{i}"), w_prev).alias(f"_p{i}") for i, a in enumerate(aggs)])
        if bucket is None:  # few keys have an earlier bucket
            prefixes = prefixes.where(" or ".join(f"_p{i} is not null" for i in range(len(aggs))))
        joined = _join_parts(base, prefixes, [*keys, BUCKET], "left" if bucket is None else "inner")
    w_rank = Window.partitionBy(*(keys if whole else ["_part"])).orderBy(*order)
    w_run = w_rank.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = [(F.row_number().over(w_rank) - F.rank().over(w_rank)).cast("long").alias(copy_out)] \
        if copy_out else []
    out = joined.select(
        *cols, BUCKET, *extra,
        *[a.running(w_run, w_rank).alias(f"_r{i}") for i, a in enumerate(aggs)],
        *[f"_p{i}" for i in range(len(aggs))])
    return out.select(
        *cols, BUCKET, *([copy_out] if copy_out else []),
        *[a.combine(F.col(f"_p{i}"), F.col(f"_r{i}")).alias(a.out) for i, a in enumerate(aggs)])


def occurrence_count(df: DataFrame, key: str, record: list[str], pos: str,
                     bucket: Column | None, out: str = "running_count") -> DataFrame:
    """Running count of ``key`` over items of ordered records.

    Records are ordered by ``record`` (e.g. arrival time, then record id); the
    items of a record follow ``pos``. Exact copies of a record share ``record``
    and follow each other whole: all items of the first copy, then of the next.
    ``bucket`` is as in :func:`ordered_scan`.
    A plain ordering by (record, pos) would interleave the copies, so the rank
    inside a record group is rebuilt as ``copy * items_per_copy + item``.
    """
    cols = [c for c in df.columns if c != BUCKET]
    base = cut_full_buckets(_bucketed(df, bucket), [key], record).withColumn(
        "_part", F.struct(key, BUCKET))
    summary = base.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    w_prev = Window.partitionBy(f"_part.{key}").orderBy(f"_part.{BUCKET}").rowsBetween(
        Window.unboundedPreceding, -1)
    prefixes = summary.select("_part", F.sum("_cnt").over(w_prev).alias("_off"))
    joined = _join_parts(base, prefixes, [key, BUCKET])
    w_group = Window.partitionBy("_part").orderBy(*record)
    w_items = Window.partitionBy("_part", *record).orderBy(pos)
    w_whole = Window.partitionBy("_part", *record)
    w_copy = Window.partitionBy("_part", *record, pos).orderBy(pos)
    ranked = joined.select(
        *cols, BUCKET, "_part", "_off",
        F.rank().over(w_group).alias("_before"),
        (F.dense_rank().over(w_items) - 1).alias("_item"),
        (F.row_number().over(w_copy) - 1).alias("_copy"))
    ranked = ranked.withColumn("_per_copy", F.max("_item").over(w_whole) + 1)
    return ranked.select(
        *cols, BUCKET,
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_before") +
         F.col("_copy") * F.col("_per_copy") + F.col("_item")).cast("long").alias(out))

