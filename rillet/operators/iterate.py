"""Bounded feedback loops.

A feedback edge (a stream fed back into itself) becomes either a closed form,
when the step can be unrolled per row, or a loop over DataFrames that stops on
an empty feedback set and fails past a round limit, cutting lineage with
``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import run_dir, work_root


def countdown(seeds: DataFrame, seed: str, max_rounds: int = 1000) -> DataFrame:
    """Feed each positive seed back as itself minus one until zero: seed v
    yields v, v-1, ..., 1 with ``round = seed - value``. Unrolled per row with a
    generator, so every seed is expanded in its own task with no loop of jobs.
    A seed needing more than ``max_rounds`` rounds fails the job (no partial
    rows are returned)."""
    v = F.col(seed)
    checked = seeds.where(v > 0).withColumn(
        seed, F.when(v > F.lit(max_rounds),
                     F.raise_error(F.concat(F.lit("round limit exceeded by seed "), v.cast("string"))))
        .otherwise(v).cast("long"))
    out = checked.select("*", F.posexplode(F.sequence(F.col(seed), F.lit(1).cast("long"), F.lit(-1).cast("long")))
                         .alias("round", "value"))
    return out.withColumn("round", F.col("round").cast("long"))


def iterate(seed: DataFrame, step: Callable[[DataFrame], DataFrame], max_rounds: int = 1000,
            checkpoint_every: int = 10) -> DataFrame:
    """General feedback loop: ``step`` maps the current feedback set to the next
    one; every set is emitted (with its ``round``). Stops when the feedback set
    is empty and raises when it is still non-empty after ``max_rounds``.
    Lineage is cut with ``checkpoint()`` every ``checkpoint_every`` rounds."""
    work_root(seed.sparkSession)
    current = seed.withColumn("round", F.lit(0).cast("long"))
    outputs = [current]
    for r in range(1, max_rounds + 1):
        nxt = step(current.drop("round")).withColumn("round", F.lit(r).cast("long"))
        if r % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            result = outputs[0]
            for o in outputs[1:]:
                result = result.unionByName(o)
            return result
        outputs.append(nxt)
        current = nxt
    raise RuntimeError(f"feedback still non-empty after {max_rounds} rounds")


def reachable(links: DataFrame, start: DataFrame, out: str = "round") -> DataFrame:
    """Everything that can be reached from ``start`` over ``links`` (columns
    ``source`` and ``target``), with the number of links it takes.

    Each round joins what the round before has found with the links and drops
    what was seen earlier. Rounds are written to the work folder, so the plan
    stays short. ``start`` has one column, which names the result's."""
    spark, (name,) = start.sparkSession, start.columns
    path, number = run_dir(spark, "reachable"), 0
    schema = T.StructType([*start.schema.fields, T.StructField(out, T.IntegerType())])
    start.distinct().write.parquet(f"{path}/{out}=0")
    while True:
        seen = spark.read.schema(schema).parquet(path)
        newest = seen.where(F.col(out) == number).select(F.col(name).alias("source"))
        if newest.isEmpty():
            return seen
        number += 1
        newest.join(links, "source").select(F.col("target").alias(name)).distinct().join(
            seen.select(name), name, "left_anti").write.parquet(f"{path}/{out}={number}")
