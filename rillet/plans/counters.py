"""Counter-source jobs: parallel and initialized counter instances with running
word counts, and the stamped counter source. The sources run on executors
(Python data sources); their size comes from the stamped records table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.sources.counters import register_counters
from rillet.sources.tables import read_table


def _instances(spark: SparkSession, data_dir: str) -> tuple[list[str], int]:
    recs = read_table(spark, data_dir, "stamped_records", ["seq", "source_id"])
    names = sorted(r[0] for r in recs.select("source_id").distinct().collect())
    n = recs.select(F.count_distinct("seq")).first()[0]
    return names, n


def _instance_word_counts(spark: SparkSession, data_dir: str, start: int, m: int | None) -> DataFrame:
    names, n = _instances(spark, data_dir)
    per_instance = m if m is not None else (n // len(names) if names else 0)
    register_counters(spark)
    records = spark.read.format("rillet_instance_counter") \
        .option("instances", json.dumps(names)).option("m", str(per_instance)) \
        .option("start", str(start)).load()
    w = Window.partitionBy("word").orderBy("instance", "k")
    return records.select("word", F.row_number().over(w).cast("long").alias("running_count"))


def parallel_counter_word_count(spark: SparkSession, data_dir: str, m: int | None = None) -> DataFrame:
    """One counter instance per distinct source id, run in parallel, each
    emitting N0 .. N(m-1); running word count over their merged output (each
    word's count runs 1..instances). By default m is the number of distinct
    record ids divided by the number of instances."""
    return _instance_word_counts(spark, data_dir, 0, m)


def initialized_counter_word_count(spark: SparkSession, data_dir: str, m: int | None = None) -> DataFrame:
    """Counter instances with per-instance setup and teardown emitting N100,
    N101, ...; running word count over their merged output."""
    return _instance_word_counts(spark, data_dir, 100, m)


def stamped_counter_source(spark: SparkSession, data_dir: str, interval_ms: int = 1000) -> DataFrame:
    """A paced counter whose record k carries k and its emission time
    ``start + k * interval_ms`` (epoch ms), anchored at the earliest arrival
    and sized by the number of distinct record ids."""
    recs = read_table(spark, data_dir, "stamped_records", ["seq", "arrival_ts"])
    row = recs.select(F.count_distinct("seq").alias("n"),
                      F.floor(F.min(F.unix_micros("arrival_ts")) / 1000).alias("start")).first()
    register_counters(spark)
    if not row["n"]:
        return spark.createDataFrame([], "seq long, payload string, emit_ts timestamp")
    return spark.read.format("rillet_counter").option("n", str(row["n"])).option("stamped", "true") \
        .option("start_ms", str(int(row["start"]))).option("interval_ms", str(interval_ms)).load()
