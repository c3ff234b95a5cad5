"""Near-duplicate vectors by passes of random projections.

In each pass, random hyperplanes give every vector a row of bits, of which similar
vectors share most. Rows that share the leading bits form a neighbourhood, cut into windows of bounded size, and the cosines of
all its windows are computed exactly. Passes repeat until a linked pair has
been neighbours at least once with near certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.components import connected_components
from rillet.llm.storage import store

#: Vectors in one window, and wanted in one neighbourhood.
WINDOW, NEIGHBOURS = 1024, 256


def plan_passes(largest: int, cosine: float, miss: float) -> tuple[int, int]:
    """Leading bits per pass and number of passes, so that the largest group
    falls into neighbourhoods of some hundred vectors and a pair at the
    threshold stays apart in every pass with probability ``miss`` at most."""
    bits = min(24, max(1, ceil(log2(max(2, largest / NEIGHBOURS)))))
    together = (1 - acos(cosine) / pi) ** bits
    return bits, max(1, ceil(log(miss) / log(1 - together)))


def _signatures(bits: int, passes: int, seed: int):
    def codes(vectors: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], bits * passes))
        return (vectors @ planes > 0).reshape(len(vectors), passes, bits) @ (1 << np.arange(bits)[::-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            found = np.zeros((batch.num_rows, passes), np.int32)
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                flat = batch.column(2).take(pa.array(rows)).flatten().to_numpy()
                found[rows] = codes(flat.reshape(len(rows), length))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(list(found), pa.list_(pa.int32()))], [*batch.schema.names, "codes"])
    return run


def _link_windows(cosine: float):
    """Links inside one window, or between two: per vector the copies it is
    linked with for the first time, and one that stands for its component."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack(rows["vector"]).astype(np.float64)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        turn, codes = int(rows["turn"].iloc[0]), np.stack(rows["codes"])
        copies, ids = rows["copies"].to_numpy(), rows["vec_id"].to_numpy()
        side, crossed = rows["side"].to_numpy(), rows["low"].iloc[0] != rows["high"].iloc[0]
        count, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for i in range(len(rows)):
            linked = vectors @ vectors[i] >= cosine
            linked[i] = False
            if crossed:
                linked &= side != side[i]
            near = np.flatnonzero(linked)
            if not len(near):
                continue
            root[np.isin(root, root[near])] = root[i]
            new = ~(codes[near, :turn] == codes[i, :turn]).any(axis=1)
            count[i] = copies[near[new]].sum()
        out = pd.DataFrame({"a": ids, "b": ids[root], "links": count})
        return out[(out["links"] > 0) | (out["a"] != out["b"])]
    return run


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           group_col: str = "label", cosine: float = 0.98, miss: float = 1e-6,
                           seed: int = 7) -> DataFrame:
    """Link vectors of one group whose cosine is at least ``cosine``.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (smallest vec_id reachable by links) and kept (it is that one).
    Vectors that are null or zero, or hold null or non-finite components, and
    those without a group link with nothing, nor do vectors of unequal length.
    Equal vectors are compared as one. Cosines are exact, so no link is false;
    a pair at the threshold is missed with probability ``miss`` at most.
    """
    every = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.when(
        F.col(group_col).isNotNull(), F.struct(F.col(group_col).alias("name"), F.size(vector_col).alias("length"))
    ).alias("grp"), F.col(vector_col).cast("array<double>").alias("vector"))
    infinite = float("inf")
    sound = (F.col("grp").isNotNull() & F.col("vector").isNotNull() & F.col("vec_id").isNotNull()
             & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
             & F.exists("vector", lambda x: x != 0))
    same = [F.col("grp"), F.col("vector")]
    valid = every.where(F.coalesce(sound, F.lit(False)))
    distinct, _ = store(valid.groupBy(*same).agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    largest = distinct.groupBy("grp").count().agg(F.max("count")).first()[0] or 1
    bits, passes = plan_passes(largest, cosine, miss)

    rows_in = distinct.select("vec_id", "copies", "vector", "grp")
    signed = rows_in.mapInArrow(_signatures(bits, passes, seed), T.StructType(
        [*rows_in.schema.fields, T.StructField("codes", T.ArrayType(T.IntegerType()))]))
    placed = signed.select("*", F.posexplode("codes").alias("turn", "place"))
    near = ["turn", "grp", "place"]
    sizes = placed.groupBy(*near).agg(F.ceil(F.count("*") / WINDOW).cast("int").alias("windows"))
    windows = (placed.join(sizes, near)
               .withColumn("side", F.pmod(F.xxhash64("vec_id"), "windows").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
               .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other")))
    found, _ = store(windows.groupBy(*near, "low", "high").applyInPandas(
        _link_windows(cosine), "a long, b long, links long"), "vector_links")

    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    parts = connected_components(found.select("a", "b"))
    answers = (distinct.join(counts, F.col("vec_id") == F.col("a"), "left")
               .join(parts, F.col("vec_id") == F.col("id"), "left")
               .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "vec_id").alias("component_id")))
    return every.join(answers, ["grp", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
