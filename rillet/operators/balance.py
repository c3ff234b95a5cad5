"""Even partitions that keep keys together as far as that goes.

All rows are thought of in one line, sorted by key, which is cut into ``n`` equal
pieces. At most ``n - 1`` keys lie on a cut, so only these are in more than one
piece; a key with a third of all rows fills a third of the pieces.

The line is never built. Keys are counted, and the counts added up, in units of
equal hashes; only rows of keys that lie on a cut are numbered.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.scan import RowCount, RunningSum, ordered_scan

UNITS = 4096


def _cuts(df: DataFrame, key: str, n: int) -> list:
    """Where pieces 1 to ``n - 1`` begin: (unit, key, place among the key's rows)."""
    total = df.count()
    if not total or n == 1:
        return []
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_unit", _unit(key))
    line = ordered_scan(counts, [], ["_unit", key], F.col("_unit"), [RunningSum("_end", F.col("_rows"))])
    # piece i begins at row floor(i * total / n)
    first = F.expr(f"greatest(1, ((_end - _rows) * {n} + {total - 1}) div {total})")
    last = F.expr(f"least({n - 1}, (_end * {n} + {total - 1}) div {total} - 1)")
    pieces = line.select("*", first.alias("_first"), last.alias("_last")).where("_first <= _last").select(
        "_unit", F.col(key).alias("_key"), (F.col("_end") - F.col("_rows")).alias("_start"),
        F.explode(F.sequence("_first", "_last")).alias("_piece"))
    return sorted(pieces.select("_piece", "_unit", "_key", F.expr(
        f"_piece * {total} div {n} - _start").alias("_place")).collect(), key=lambda r: r["_piece"])


def _unit(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(UNITS))


def balanced_parts(df: DataFrame, key: str, order: list[str], bucket: Column, n: int,
                   out: str = "partition_id") -> DataFrame:
    """Add the piece (0 to ``n - 1``) of every row. Pieces differ by one row at
    most; a null key is a key. Rows of a key that lies on a cut are dealt out in
    ``order``, in which only exact copies may tie; ``bucket`` as in
    :func:`~rillet.operators.scan.ordered_scan`."""
    spark, kind = df.sparkSession, df.schema[key].dataType
    cuts = _cuts(df, key, n)
    units = [c["_unit"] for c in cuts]
    table = spark.createDataFrame(
        [(u, bisect_left(units, u), [(c["_key"], c["_place"]) for c in cuts[bisect_left(units, u):bisect_right(units, u)]])
         for u in range(UNITS)],
        T.StructType([T.StructField("_unit", T.LongType()), T.StructField("_before", T.IntegerType()),
                      T.StructField("_cuts", T.ArrayType(T.StructType([
                          T.StructField("key", kind), T.StructField("place", T.LongType())])))]))
    split = F.broadcast(spark.createDataFrame(
        [(k,) for k in {c["_key"] for c in cuts if c["_place"]}], T.StructType([T.StructField("_split", kind)])))
    on_cut = F.col(key).eqNullSafe(F.col("_split"))
    numbered = ordered_scan(df.join(split, on_cut, "left_semi"), [key], order, bucket, [RowCount("_number")])
    placed = df.join(split, on_cut, "left_anti").withColumn("_place", F.lit(0).cast("long")).unionByName(
        numbered.select(*df.columns, (F.col("_number") - 1).alias("_place")))
    passed = F.filter("_cuts", lambda cut: cut <= F.struct(F.col(key).alias("key"), F.col("_place").alias("place")))
    return placed.withColumn("_unit", _unit(key)).join(F.broadcast(table), "_unit").select(
        *df.columns, (F.col("_before") + F.size(passed)).alias(out))
