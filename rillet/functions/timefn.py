"""Time expressions: epoch conversions and buckets for ordered scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def epoch_micros(df: DataFrame, col: str) -> Column:
    """Microseconds since the Unix epoch for a TIMESTAMP or TIMESTAMP_NTZ column.

    TIMESTAMP_NTZ is read as UTC wall time independently of the session zone.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(col))
    return F.col(col).cast("long")


def time_bucket(micros: Column, width_seconds: float) -> Column:
    """Bucket number of an epoch-microsecond value; non-decreasing in time, as
    the ordered scans require."""
    width = max(1, int(width_seconds * 1_000_000))
    return F.floor(micros / F.lit(width)).cast("long")
