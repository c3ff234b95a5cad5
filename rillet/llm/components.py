"""Connected components of a link table, without gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import drop, store


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest b of its a. The minimum is combined
    before the shuffle, so an id with very many links costs one row per task."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of an id to the id's smallest neighbour."""
    both = edges.union(edges.select(F.col("b"), F.col("a")))
    near = _to_smallest(both).where(F.col("b") > F.col("a"))
    return near.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link an id and its smaller neighbours to the smallest of them."""
    near = _to_smallest(edges)
    moved = near.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of undirected links given in columns ``a`` and ``b`` (long).

    Returns (id, component) for every id that has a link to another one;
    component is the smallest id that can be reached. Nulls, loops and
    repeated links are ignored. Alternates large-star and small-star steps
    until nothing changes, which takes about log(n) turns; each turn is stored,
    so the plan stays short and a lost executor costs one turn at most.
    """
    edges = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    current, path = store(edges, "links")
    seen = None
    while True:
        size = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == seen or not size[0]:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select(F.col("b"), F.col("b")).distinct())
        seen = size
        following, new_path = store(_small_star(_large_star(current)), "links")
        drop(current, path)
        current, path = following, new_path
