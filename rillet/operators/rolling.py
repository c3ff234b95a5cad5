"""Rolling (per-record) aggregates per key: running count, sum, first record and
max-by, each emitted after every record. All run as one bucketed scan, so any
combination shares one shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import (BUCKET, RowCount, RunningFirst, RunningMax, RunningSum,
                                   ScanAgg, ordered_scan)


def winner_key(value: Column, order_desc: list[Column], payload: dict[str, Column]) -> Column:
    """Sortable struct for max-by: the largest non-null value wins, the earliest
    row among equal values wins (``order_desc`` holds negated order values),
    a null value never beats a non-null one, and while every value is null the
    first row wins. ``payload`` fields ride along and are read from the max."""
    fields = [value.isNotNull().alias("_has"), value.alias("_v")]
    fields += [c.alias(f"_o{i}") for i, c in enumerate(order_desc)]
    fields += [c.alias(name) for name, c in payload.items()]
    return F.struct(*fields)


def rolling(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
            count: str | None = None, sums: dict[str, Column] | None = None,
            firsts: dict[str, Column] | None = None, max_bys: dict[str, Column] | None = None,
            ) -> DataFrame:
    """Add rolling aggregates: ``count`` names the running row count, ``sums``
    running sums, ``firsts`` values of the key's first row, ``max_bys`` running
    maxima (use :func:`winner_key` for whole-record max-by)."""
    aggs: list[ScanAgg] = []
    if count:
        aggs.append(RowCount(count))
    for name, c in (sums or {}).items():
        aggs.append(RunningSum(name, c))
    for name, c in (firsts or {}).items():
        aggs.append(RunningFirst(name, c))
    for name, c in (max_bys or {}).items():
        aggs.append(RunningMax(name, c))
    return ordered_scan(df, keys, order, bucket, aggs).drop(BUCKET)
