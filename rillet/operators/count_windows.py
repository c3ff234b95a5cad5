"""Count windows: each ``size`` consecutive records of a key (or of the whole
input) form a window; an incomplete last window never fires.

Records are numbered with the bucketed scan (so neither a hot key nor the
global numbering runs in one task); a window is then a group-by on
(key, window_no) whose groups hold at most ``size`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import BUCKET, RowCount, null_safe_join, ordered_scan


def number_rows(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                size: int, out: str = "_rn") -> DataFrame:
    """Add the row number per key, ``window_no`` and ``window_pos``."""
    if size < 1:
        raise ValueError("window size must be at least 1")
    numbered = ordered_scan(df, keys, order, bucket, [RowCount(out)]).drop(BUCKET)
    return numbered.select(
        "*", F.floor((F.col(out) - 1) / F.lit(size)).cast("long").alias("window_no"),
        (F.pmod(F.col(out) - 1, F.lit(size)) + 1).cast("long").alias("window_pos"))


def complete_window_rows(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                         size: int) -> DataFrame:
    """Rows of complete windows only, with window_no and window_pos. A key's
    row total comes from a per-key count (combined map-side)."""
    numbered = number_rows(df, keys, order, bucket, size)
    if keys:
        totals = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"))
        numbered = null_safe_join(numbered, totals, keys)
    else:
        numbered = numbered.withColumn("_total", F.lit(df.count()))
    full = F.floor(F.col("_total") / F.lit(size)) * F.lit(size)
    return numbered.where(F.col("_rn") <= full).drop("_total")


def window_aggregate(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                     size: int, aggs: list[Column]) -> DataFrame:
    """One row per complete window: keys, window_no and ``aggs`` (which may use
    ``_rn``, the row number, e.g. to pick the first row with ``min_by``)."""
    numbered = number_rows(df, keys, order, bucket, size)
    grouped = numbered.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return grouped.where(F.col("_n") == size).drop("_n")


def newest_first_names(name: Column, rn: Column) -> Column:
    """A window's names from newest to oldest, each followed by a tab (a null
    name counts as the empty string)."""
    items = F.array_sort(F.collect_list(F.struct((-rn).alias("o"), F.coalesce(name, F.lit("")).alias("v"))))
    return F.concat_ws("", F.transform(items, lambda x: F.concat(x["v"], F.lit("\t"))))


def merge_accumulators(windows: DataFrame, keys: list[str], text: str, total: str,
                       fan_in: int = 1024) -> DataFrame:
    """Merge a key's window accumulators in window order: texts joined as
    ``a + TAB + b``, totals added. The merge is associative, so it runs as a
    two-level tree (groups of ``fan_in`` windows first) and no step gathers a
    long key's windows one by one."""
    def joined(order: Column, value: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), value.alias("v")))),
                                        lambda x: x["v"]), "\t")
    level1 = windows.groupBy(*keys, F.floor(F.col("window_no") / F.lit(fan_in)).alias("_grp")).agg(
        joined(F.col("window_no"), F.col(text)).alias("_t"), F.sum(total).alias("_s"),
        F.count(F.lit(1)).alias("_w"))
    return level1.groupBy(*keys).agg(
        F.sum("_w").alias("windows"), joined(F.col("_grp"), F.col("_t")).alias(text),
        F.sum("_s").cast("long").alias(total))
