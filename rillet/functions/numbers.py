"""Integer range expansion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_range(df: DataFrame, lo: str = "lo", hi: str = "hi",
                 value: str = "value", pos: str | None = None) -> DataFrame:
    """One row per integer of ``lo..hi`` (ends included); none when hi is null
    or below lo. Runs as a generator inside each task, so it stays parallel."""
    seq = F.when(F.col(hi).isNotNull() & (F.col(hi) >= F.col(lo)),
                 F.sequence(F.col(lo), F.col(hi)))
    if pos:
        return df.select("*", F.posexplode(seq).alias(pos, value)).withColumn(
            pos, F.col(pos).cast("long"))
    return df.select("*", F.explode(seq).alias(value))
