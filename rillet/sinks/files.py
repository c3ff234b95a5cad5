"""Writers: delimited text, labelled tables, placed partitions.

Each writer writes with Spark's own file writers (one file per task, committed
by the job commit protocol), then reads back what it wrote so that a job's
result is what actually landed in storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_delimited_text(df: DataFrame, fields: list[Column], path: str, sep: str = "\t") -> None:
    """One text record per row: the fields joined by ``sep``, each record ended
    by a line feed (only a line feed: carriage returns inside fields stay)."""
    df.select(F.concat_ws(sep, *[f.cast("string") for f in fields]).alias("value")) \
        .write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_text_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of a text folder, split on line feeds only."""
    return spark.read.option("lineSep", "\n").text(path)


def write_labelled(outputs: dict[str, DataFrame], path: str) -> None:
    """Several outputs of one job in one table, partitioned by ``label``; each
    output keeps its own columns (missing ones are null in the others)."""
    merged = None
    for label, df in outputs.items():
        part = df.withColumn("label", F.lit(label))
        merged = part if merged is None else merged.unionByName(part, allowMissingColumns=True)
    merged.write.mode("errorifexists").partitionBy("label").parquet(path)


def place_by_id(df: DataFrame, n: int, partition_id: Column, path: str) -> DataFrame:
    """Write each row to output partition ``partition_id mod n`` (a user-chosen
    partition, not a hash of it) and read the rows back with the partition that
    they landed in. A partition is a folder that every task with rows for it
    writes a file to, so one that takes all rows is not left to one task."""
    placed = df.withColumn("partition_id", F.pmod(partition_id, F.lit(n)).cast("int"))
    placed.write.mode("errorifexists").partitionBy("partition_id").parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)
