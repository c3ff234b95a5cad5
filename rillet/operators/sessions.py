"""Gap sessions per key, and the joins, co-groups and snapshots built on them.

A row starts a new session of its key when it comes more than ``gap`` after the
key's previous row; a gap of exactly the limit stays in the session. Rows of
both sides of a two-feed input are sessionized together, so a row from either
side extends the session.

Sessions are assigned with the bucketed method of :mod:`rillet.operators.scan`:
a hot key is split into time buckets, each bucket finds the breaks inside it, and
one small summary carries the session number, the open session's length and the
time before each bucket's first row across buckets. The large input is shuffled
once, by (key, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scan import (BUCKET, RunningFirst, RunningSum, cut_full_buckets,
                                   ordered_scan)


def sessionize(df: DataFrame, keys: list[str], micros: Column, order: list[str],
               gap_us: int, bucket_us: int, session_col: str = "session_no",
               pos_col: str = "session_pos") -> DataFrame:
    """Add ``session_col`` (1, 2, ... per key in time order) and ``pos_col``
    (1-based place in the session). ``micros`` is the epoch-microsecond time of
    the row and ``order`` its full order (time first). Keeps the bucket column
    for later scans inside sessions."""
    timed = df.withColumn("_t", micros)
    base = cut_full_buckets(timed.withColumn(BUCKET, F.floor(F.col("_t") / F.lit(bucket_us)).cast("long")),
                            keys, ["_t"]).withColumn("_part", F.struct(*keys, BUCKET))
    w = Window.partitionBy("_part").orderBy(*order)
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_break = F.when(F.col("_t") - F.lag("_t").over(w) > F.lit(gap_us), 1).otherwise(0)
    flagged = base.select("*", is_break.alias("_brk"), F.row_number().over(w).alias("_rn"))
    flagged = flagged.select("*", F.sum("_brk").over(w_run).alias("_breaks"),
                             F.max(F.when(F.col("_brk") == 1, F.col("_rn"))).over(w_run).alias("_start"))

    wb = Window.partitionBy(*[f"_key{i}" for i in range(len(keys))]).orderBy("_place")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    new = F.col("_first") - F.lag("_last").over(wb) <= F.lit(gap_us)
    buckets = flagged.groupBy("_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.count(F.lit(1)).alias("_rows"),
        F.sum("_brk").alias("_inner"), F.max(F.when(F.col("_brk") == 1, F.col("_rn"))).alias("_latest"))
    buckets = buckets.select("*", F.col(f"_part.{BUCKET}").alias("_place"),
                             *[F.col(f"_part.{k}").alias(f"_key{i}") for i, k in enumerate(keys)])
    buckets = buckets.select("*", F.when(new, 0).otherwise(1).alias("_new"),
                             F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_above"))
    begun = F.col("_above") + F.coalesce("_latest", F.when(F.col("_new") == 1, F.lit(1)))
    carried = buckets.select(
        "_part", (F.coalesce(F.sum(F.col("_inner") + F.col("_new")).over(before), F.lit(0)) +
                  F.col("_new")).alias("_number"),
        F.when(F.col("_new") == 1, 0).otherwise(
            F.col("_above") + 1 - F.last(begun, ignorenulls=True).over(before)).alias("_carry"))
    return flagged.join(carried, "_part").select(
        *df.columns, BUCKET, (F.col("_number") + F.col("_breaks")).cast("long").alias(session_col),
        F.when(F.col("_start").isNotNull(), F.col("_rn") - F.col("_start") + 1)
        .otherwise(F.col("_carry") + F.col("_rn")).cast("long").alias(pos_col))


def session_summary(sessions: DataFrame, keys: list[str], ts: str, side: str,
                    left: str = "L", right: str = "R", n: str | None = None) -> DataFrame:
    """One row per key and session: first and last time, rows, rows per side and
    (optionally) the sum of ``n``. Partial aggregation keeps a long session
    from being gathered row by row."""
    aggs = [F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col(side) == left, 1)).alias("left_rows"),
            F.count(F.when(F.col(side) == right, 1)).alias("right_rows")]
    if n:
        aggs.append(F.sum(F.col(n).cast("long")).alias("n_sum"))
    return sessions.groupBy(*keys, "session_no").agg(*aggs)


def session_pairs(sessions: DataFrame, keys: list[str], side: str, id_col: str,
                  left: str = "L", right: str = "R") -> DataFrame:
    """Every pair of a left and a right row of the same key and session (an
    equi-join on key and session number; a one-sided session gives no pair)."""
    cols = keys + ["session_no"]
    lf = sessions.where(F.col(side) == left).select(
        *cols, F.col("session_pos").alias("left_pos"), F.col(id_col).alias("left_id"))
    rt = sessions.where(F.col(side) == right).select(
        *cols, F.col("session_pos").alias("right_pos"), F.col(id_col).alias("right_id"))
    return lf.join(rt, cols, "inner")


def session_pairs_each(sessions: DataFrame, keys: list[str], side: str, id_col: str,
                       left: str = "L", right: str = "R") -> DataFrame:
    """Pairs re-emitted at every later arrival of their session: a pair at
    positions p and q appears once for each fire position max(p, q)..length."""
    cols = keys + ["session_no"]
    lengths = sessions.groupBy(*cols).agg(F.max("session_pos").alias("_len"))
    pairs = session_pairs(sessions, keys, side, id_col, left, right).join(lengths, cols)
    return pairs.select(
        "*", F.explode(F.sequence(F.greatest("left_pos", "right_pos"), F.col("_len"))).alias("fire_pos")
    ).drop("_len")


def _ordered_concat(item: Column, order: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), item.alias("v")))),
                                    lambda x: x["v"]), "")


def session_bags(sessions: DataFrame, keys: list[str], side: str, item: Column,
                 left: str = "L", right: str = "R") -> DataFrame:
    """Per key and session, the concatenated items of each side in order, and
    the row count of each side; one-sided sessions included.

    The concatenation is a two-level merge: pieces per (session, bucket) first,
    then the pieces of a session in bucket order, so no step gathers a long
    session row by row.
    """
    cols = keys + ["session_no"]
    is_l, is_r = F.col(side) == left, F.col(side) == right
    pieces = sessions.groupBy(*cols, BUCKET).agg(
        _ordered_concat(F.when(is_l, item).otherwise(""), F.col("session_pos")).alias("_lp"),
        _ordered_concat(F.when(is_r, item).otherwise(""), F.col("session_pos")).alias("_rp"),
        F.count(F.when(is_l, 1)).alias("_lc"), F.count(F.when(is_r, 1)).alias("_rc"))
    return pieces.groupBy(*cols).agg(
        _ordered_concat(F.col("_lp"), F.col(BUCKET)).alias("left_text"),
        _ordered_concat(F.col("_rp"), F.col(BUCKET)).alias("right_text"),
        F.sum("_lc").alias("left_count"), F.sum("_rc").alias("right_count"))


def session_snapshots(sessions: DataFrame, keys: list[str], order: list[str], side: str,
                      ts: str, n: str | None = None, left: str = "L",
                      right: str = "R") -> DataFrame:
    """Running per-session state at every arrival: rows per side so far, sum of
    ``n`` so far and the session's first time. Runs as a bucketed scan keyed by
    (key, session), so a long session is still split over tasks. ``order``
    should be ``["session_pos"]``, which is unique inside a session even for
    repeated rows."""
    aggs = [RunningSum("left_so_far", F.when(F.col(side) == left, 1).otherwise(0)),
            RunningSum("right_so_far", F.when(F.col(side) == right, 1).otherwise(0)),
            RunningFirst("first_ts", F.col(ts))]
    if n:
        aggs.append(RunningSum("n_so_far", F.col(n)))
    return ordered_scan(sessions, keys + ["session_no"], order, F.col(BUCKET), aggs)


def first_value_per_key(df: DataFrame, keys: list[str], order: list[str], value: str,
                        out: str) -> DataFrame:
    """The value of each key's first row in order, one row per key (partial
    aggregation, so a hot key costs one row per task)."""
    return df.groupBy(*keys).agg(F.min_by(F.col(value), F.struct(*order)).alias(out))
