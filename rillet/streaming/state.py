"""Stateful processors for Structured Streaming.

Rolling outputs must come out once per record, which update-mode aggregation
cannot do (it emits once per key per micro-batch). Running counts add the counts
of earlier micro-batches, kept in a table, to those within a batch; session joins
keep one small state row per key (``applyInPandasWithState``). Results equal the
batch operators when each key's records arrive in order across micro-batches.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.operators.scan import RowCount, null_safe_join, ordered_scan


def running_count_stream(stream: DataFrame, key: str, record: list[str], path: str,
                         out: str = "running_count") -> DataStreamWriter:
    """A writer that adds to every record of a stream how often its ``key`` has
    occurred so far, in the order of ``record`` within a micro-batch.

    Records go to ``<path>/result``; ``<path>/counts`` keeps each batch's
    occurrences per key, which later batches add up. Both are written under the
    batch id, so a replayed batch overwrites its own rows. Millions of keys
    cost no more than their rows: no function is called for each of them."""
    def count(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            counted = ordered_scan(rows, [key], record, None, [RowCount(out)])
            if batch_id:
                earlier = batch.sparkSession.read.schema(f"{key} {kind}, seen long, batch_id long").parquet(
                    f"{path}/counts").where(F.col("batch_id") < batch_id).groupBy(key).agg(F.sum("seen").alias("seen"))
                counted = null_safe_join(counted, earlier, [key], "left").withColumn(
                    out, F.col(out) + F.coalesce("seen", F.lit(0)))
            counted.select(*batch.columns, out).write.mode("overwrite").parquet(f"{path}/result/batch_id={batch_id}")
            rows.groupBy(key).agg(F.count(F.lit(1)).alias("seen")).write.mode("overwrite").parquet(
                f"{path}/counts/batch_id={batch_id}")
        finally:
            rows.unpersist()

    kind = stream.schema[key].dataType.simpleString()
    return stream.writeStream.foreachBatch(count).option("checkpointLocation", f"{path}/checkpoint")


def session_join_stream(stream: DataFrame, key: str, us: str, order: list[str], side: str,
                        id_col: str, gap_us: int, left: str = "L", right: str = "R") -> DataFrame:
    """Session join on a stream with event-time timeouts.

    State per key: the open session's number, last time and its left and right
    rows (position, id). ``us`` is the row's event time in epoch microseconds.
    A row more than ``gap_us`` after the session's last
    row closes it; a session also closes when the watermark passes its last
    time plus the gap. A closed session emits every (left, right) pair once.
    Rows older than the current watermark are dropped as late.
    """
    import json

    out_schema = (f"{key} string, session_no long, left_pos long, right_pos long, "
                  "left_id long, right_id long")
    state_schema = "session_no long, rows long, last_us long, lefts string, rights string"

    def pairs(k, session_no, lefts, rights):
        if not lefts or not rights:
            return None
        rows = [(k, session_no, lp, rp, li, ri) for lp, li in lefts for rp, ri in rights]
        return pd.DataFrame(rows, columns=[key, "session_no", "left_pos", "right_pos", "left_id", "right_id"])

    def step(k: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        word = k[0]
        if state.exists:
            session_no, rows, last_us, lefts, rights = state.get
            lefts, rights = json.loads(lefts), json.loads(rights)
        else:
            session_no, rows, last_us, lefts, rights = 0, 0, None, [], []
        if state.hasTimedOut:
            out = pairs(word, session_no, lefts, rights)
            if out is not None:
                yield out
            state.update((session_no, 0, None, "[]", "[]"))
            return
        pdf = pd.concat(list(pdfs), ignore_index=True)
        watermark = state.getCurrentWatermarkMs()
        pdf = pdf[pdf[us] >= watermark * 1000].sort_values(order, kind="mergesort")
        for _, r in pdf.iterrows():
            if last_us is None or rows == 0 or r[us] - last_us > gap_us:
                out = pairs(word, session_no, lefts, rights) if rows else None
                if out is not None:
                    yield out
                session_no, rows, lefts, rights = session_no + 1, 0, [], []
            rows += 1
            last_us = int(r[us])
            (lefts if r[side] == left else rights if r[side] == right else []).append((rows, int(r[id_col])))
        state.update((session_no, rows, last_us, json.dumps(lefts), json.dumps(rights)))
        if last_us is not None and rows:
            state.setTimeoutTimestamp((last_us + gap_us) // 1000 + 1)

    return stream.groupBy(key).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.EventTimeTimeout)
