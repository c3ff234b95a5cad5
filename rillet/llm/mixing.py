"""Mixing sources of text to target weights.

The words of a source are packed, one document after the other, into blocks of
nearly equal length. A source's draws are dealt over the output shards by a
multinomial, so every shard holds the sources in about their target shares.
Each draw is a slot; a pseudorandom permutation of the source's blocks turns
slot numbers into block numbers, another one each time the source is passed
through, and a join by block number finds the documents. Only ids and sizes
move, and every step is settled by a seed, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.storage import store
from rillet.llm.tokens import mix
from rillet.operators.scan import BUCKET, RunningSum, ordered_scan

#: Runs of non-space characters.
WORD = r"[^\x20\x09-\x0D]+"
#: Slots that one task makes at a time.
SLOTS_AT_ONCE = 100_000
#: A source's documents are numbered in 2 ** 12 parts at once.
PART_BITS = 12


def source_targets(sizes: DataFrame, weights: DataFrame, most: int = 3) -> DataFrame:
    """Words to take from each source: as many as there are in all, shared by
    weight. A source gives ``most`` times its words at most; what is left over
    is shared by weight among the others.

    ``sizes`` has source and size per document, ``weights`` source and a positive
    weight. Returns source, source_size, weight and target. A null source is one
    of its own; a source without a weight gives nothing and is left out.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    shares = weights.select(F.col("source").alias("named"), "weight")
    known = totals.join(shares, F.col("source").eqNullSafe(F.col("named"))).drop("named")
    limit = F.lit(most) * F.col("source_size")
    # sources reach their limits in the order of limit to weight, so before each
    # of them it is known what the others have left over; one row per source
    before = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()
                            ).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))) /
             (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = known.withColumn("level", level)
    settled = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(whole)
    return levels.select("source", "source_size", "weight", F.least(
        limit.cast("double"), settled * F.col("weight")).alias("target"))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 to ``size`` - 1 sends each index;
    equal ``key`` and ``size`` mean the same permutation. Four Feistel rounds
    shuffle the next power of four; places outside are sent on until they fall
    inside."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask, place = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    todo = np.arange(len(index))
    while len(todo):
        h, m, x = half[todo], mask[todo], place[todo]
        left, right = x >> h, x & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(key[todo] + np.uint64(turn))) & m)
        place[todo] = (left << h) | right
        todo = todo[place[todo] >= size[todo].astype(np.uint64)]
    return place.astype(np.int64)


def _deal(shards: int, block: int, seed: int):
    """For each source, the draws that fall to each shard, in pieces."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, size, target in zip(batch["source_no"], batch["source_size"], batch["target"]):
                if size < 1 or target < 0.5:
                    continue
                blocks, words = -(-size // block), int(round(target))
                passes, rest = divmod(words, size)
                last = -(-rest * blocks // size)  # draws of the unfinished pass
                draws = passes * blocks + last
                key = mix(np.array([name], np.int64).view(np.uint64) + np.uint64(seed))
                counts = np.random.default_rng(key).multinomial(draws, np.full(shards, 1 / shards))
                ends = np.cumsum(counts)
                cuts = np.union1d(ends, np.arange(0, draws, SLOTS_AT_ONCE))
                begin = np.concatenate([[0], cuts[cuts > 0][:-1]]).astype(np.int64)
                yield pd.DataFrame({
                    "source_no": name, "source_size": size, "blocks": blocks, "draws": draws, "words": words,
                    "shard": np.searchsorted(ends, begin, "right").astype(np.int32), "first": begin,
                    "n": np.diff(np.append(begin, draws))})
    return run


def _slots(seed: int):
    """Every draw with its block and how many of the block's words it takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                draw = np.arange(row["first"], row["first"] + row["n"])
                turn, index = np.divmod(draw, row["blocks"])
                name = np.array([row["source_no"]], np.int64).view(np.uint64)
                key = mix(mix(name + np.uint64(seed)) + turn.astype(np.uint64) + np.uint64(1))
                number = permuted(index, np.full(len(draw), row["blocks"]), key)
                take = np.full(len(draw), row["source_size"])
                if draw[-1] == row["draws"] - 1 and row["words"] % row["source_size"]:
                    others = int(index[-1]) * row["source_size"] // row["blocks"]
                    take[-1] = row["words"] % row["source_size"] - others
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(draw), row["source_no"])), pa.array(number),
                     pa.array(np.full(len(draw), row["shard"], np.int32)), pa.array(draw), pa.array(take)],
                    ["source_no", "block", "shard", "draw", "take"])
    return run


def mix_sources(docs: DataFrame, weights: DataFrame, most: int = 3, block: int = 512,
                shard_words: int = 1 << 26, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Which stretches of which documents make up the mix, and the targets.

    ``docs`` has doc_id, source and size (words), ``weights`` source and weight.
    The mix has as many words as the documents, in shards of about
    ``shard_words``. Each source's words come to its target (see
    :func:`source_targets`) but for a block at most, and no word is taken more
    than ``most`` times.

    Returns the stretches (shard, source, draw, doc_id, start, length; ``draw``
    orders a source's blocks in a shard, ``start`` counts a document's words from
    0) and the targets. Null and negative sizes count as 0, and documents without
    words are never taken. Rows that repeat an id are mixed each by itself.
    """
    sized, _ = store(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "source",
        F.greatest(F.coalesce("size", F.lit(0)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets, _ = store(source_targets(sized, weights, most).withColumn(
        "source_no", F.xxhash64(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))), "targets")
    total = targets.agg(F.sum("target")).first()[0] or 0
    shards = max(1, round(total / shard_words))

    slots = targets.select("source_no", "source_size", "target").mapInPandas(
        _deal(shards, block, seed), "source_no long, source_size long, blocks long, draws long, words long, "
                                    "shard int, first long, n long").repartition("source_no", "first").mapInArrow(
        _slots(seed), "source_no long, block long, shard int, draw long, take long")

    # a document's place among the words of its source, in hashed order
    rank = F.xxhash64("doc_id")
    placed = ordered_scan(
        sized.where("size > 0").withColumn("rank", rank), ["source"], ["rank", "doc_id", "size"],
        F.shiftright("rank", 64 - PART_BITS), [RunningSum("end", F.col("size"))]).drop(BUCKET)
    # the first ``longer`` blocks of a source have ``least`` + 1 words, the others ``least``
    blocks = F.expr(f"(source_size + {block - 1}) div {block}")
    named = targets.where("source_size > 0").withColumn("blocks", blocks).select(
        F.col("source").alias("named"), "source_no", F.expr("source_size div blocks").alias("least"),
        F.expr("source_size % blocks").alias("longer"))
    spans = placed.join(named, F.col("source").eqNullSafe(F.col("named"))).withColumn(
        "begin", F.col("end") - F.col("size"))

    def block_of(word: str) -> str:
        return (f"if({word} < longer * (least + 1), ({word}) div (least + 1), "
                f"longer + ({word} - longer * (least + 1)) div least)")

    def edge(number: str) -> Column:
        return F.expr(f"{number} * least + least({number}, longer)")

    pieces = spans.select("*", F.explode(F.expr(
        f"sequence({block_of('begin')}, {block_of('end - 1')})")).alias("block"))
    cut = pieces.select("source_no", "source", "block", "doc_id", "begin", edge("block").alias("edge"),
                        F.greatest("begin", edge("block")).alias("low"),
                        F.least("end", edge("(block + 1)")).alias("high"))
    taken = F.least("high", F.col("edge") + F.col("take")) - F.col("low")
    # the planner takes the slots for small, as they grow from a few rows
    return cut.join(slots.hint("merge"), ["source_no", "block"]).select(
        "shard", "source", "draw", "doc_id", (F.col("low") - F.col("begin")).alias("start"),
        taken.alias("length")).where("length > 0"), targets.drop("source_no")


def mixed_texts(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """The words of the stretches that :func:`mix_sources` returns, joined by
    single spaces, beside their shard, source and draw. ``docs`` has distinct
    doc_id and text."""
    words = F.regexp_extract_all("text", F.lit(f"({WORD})"), 1)
    return docs.select("doc_id", words.alias("words")).join(stretches, "doc_id").select(
        "shard", "source", "draw", "doc_id", "start", F.array_join(F.slice(
            "words", F.col("start").cast("int") + 1, F.col("length").cast("int")), " ").alias("text"))
