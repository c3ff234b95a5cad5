"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillet.session import run_dir


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder and read it back. Later steps neither
    compute it again nor lose it with an executor."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop(df: DataFrame, path: str) -> None:
    """Delete a table that ``store`` wrote and nothing reads any more."""
    spark = df.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
