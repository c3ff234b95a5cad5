"""Reading tables as batch or as a stream of their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, spread: bool = True, task_bytes: int | None = None) -> DataFrame:
    """Batch scan of ``<base_dir>/<name>.parquet``; selecting ``columns`` here
    lets the scan read only those. With ``spread``, a table stored in fewer
    splits than the cluster has cores (a small file, one row group) is
    redistributed first, so per-row work after the scan is not left to one
    task; a large table keeps its scan splits and pays no shuffle, unless
    ``task_bytes`` limits what a task gets."""
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return spread_rows(df, task_bytes) if spread else df


def spread_rows(df: DataFrame, task_bytes: int | None = None) -> DataFrame:
    """Round-robin the rows over the default parallelism, or over as many tasks as
    get ``task_bytes`` of the input each, when it has fewer partitions than that."""
    target = df.sparkSession.sparkContext.defaultParallelism
    if task_bytes:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        target = max(target, -(-int(size) // task_bytes))
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a stream of its files (new files are picked up as
    they are appended). The file source needs a folder, so the table's files
    are selected from ``base_dir`` by name."""
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base_dir, name)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory():
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(path)
    return reader.parquet(base_dir)
