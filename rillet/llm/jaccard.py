"""Near-duplicate documents: an exact Jaccard join on parity sketches.

Every text becomes the set of its hashed word shingles. A sketch deals the set
out over cells and XORs the hashes in each: one differing shingle changes one
cell, so the number of differing cells never exceeds the symmetric difference
of two sets. Sets of similar size are sketched with more cells than a linkable
pair can differ in, so such a pair agrees in a filled cell, and an equi-join on
cells finds it (pigeonhole). Long texts that share a passage agree in a cell as
well, so sketches of one bit a cell, whose Hamming distance is no larger than the
symmetric difference either, take what the cells bring together apart again. What
is left is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.storage import store
from rillet.llm.tokens import LOWER_WORDS, hashed_words, mix, slices

_SKETCHES = pa.list_(pa.struct([("band", pa.int32()), ("bits", pa.binary())]))
#: Popular shingles are told apart by so many bits.
POPULAR_BITS = 20
#: Shingles that are compared in one task at most (of each of two blocks).
BLOCK_SHINGLES = 1_000_000


@lru_cache(maxsize=4)
def size_bands(percent: int) -> np.ndarray:
    """Lower ends of the bands of set sizes. A band is wide enough for a set's
    partners to lie in its own band or the ones next to it."""
    ends, ratio = [1], max(1.25, 100 / percent)
    while ends[-1] < 1 << 40:
        ends.append(int(np.ceil(ends[-1] * ratio)) + 1)
    return np.array(ends)


def text_shingles(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer than
    ``width`` words has its word sequence as the only shingle; one without
    words has none."""
    hashes, first = hashed_words(column, LOWER_WORDS)
    count = max(0, len(hashes) - width + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(width):
        runs = mix(runs + hashes[i:i + count]) + np.uint64(i + 1)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= width:
            yield np.unique(runs[start:end - width + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for i in range(start, end):
                short = mix(short + hashes[i:i + 1])
            yield short
        else:
            yield hashes[:0]


def sketch_keys(shingles: np.ndarray, percent: int, popular: np.ndarray) -> np.ndarray:
    """The join keys of a set: cells of its sketch in its own size band and, if a
    smaller partner may lie there, in the band below.

    If two linked sets differ in at most ``differ`` cells, one of any
    ``differ`` + 1 filled cells of either is the same in the other. Both send
    those that hold the rarest shingles, in the order that ``popular`` gives, and
    of these the fullest, so they have one in common, while passages that many
    texts share stay out: a full cell of two texts is rarely the same by a passage
    alone."""
    size, ends = len(shingles), size_bands(percent)
    band = int(np.searchsorted(ends, size, "right")) - 1
    rarity, keys = popular[shingles >> np.uint64(64 - POPULAR_BITS)], []
    for b in (band, band - 1):
        if b < 0 or b < band and size * percent > 100 * (int(ends[band]) - 1):
            continue
        differ = (int(ends[b + 1]) - 1) * (100 - percent) // percent
        if not differ:
            continue  # only equal sets link there
        cells = 2 * (differ + 1) + 6
        cell = (mix(shingles + np.uint64(b + 1)) % np.uint64(cells)).astype(np.int64)
        parity, rarest = np.zeros(cells, np.uint64), np.full(cells, np.iinfo(popular.dtype).max)
        np.bitwise_xor.at(parity, cell, shingles)
        np.minimum.at(rarest, cell, rarity)
        filled = np.zeros(cells, bool)
        filled[cell] = True
        name = np.arange(cells, dtype=np.uint64) + np.uint64(b << 40)
        values = mix(parity + mix(name))
        if filled.sum() > differ:  # else, which is rare, empty cells have to count as well
            order = np.lexsort((values, -np.bincount(cell, minlength=cells), rarest, ~filled))
            values = values[order[:differ + 1]]
        keys.append(values)
    return np.concatenate(keys) if keys else shingles[:0]


def _count_popular(width: int):
    """Shingles that a task meets far more often than others, by the first bits
    of their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << POPULAR_BITS, np.int64)
        for batch in batches:
            for part in slices(iter([batch])):
                found = np.concatenate([np.zeros(0, np.uint64), *text_shingles(part.column(0), width)])
                counts += np.bincount((found >> np.uint64(64 - POPULAR_BITS)).astype(np.int64),
                                      minlength=len(counts))
        often = np.flatnonzero(counts > 4 * counts.mean() + 16)
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(counts[often])], ["part", "uses"])
    return run


def popular_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """About how often popular shingles occur, by the first bits of their hashes;
    0 for all others. It only orders cells, so it need not be exact."""
    found = texts.select("text").mapInArrow(_count_popular(width), "part long, uses long").groupBy(
        "part").agg(F.sum("uses").alias("uses")).toPandas()
    table = np.zeros(1 << POPULAR_BITS, np.int64)
    table[found["part"].to_numpy(np.int64)] = found["uses"].to_numpy(np.int64)
    return table


def set_number(shingles: np.ndarray) -> int | None:
    """A 64-bit name that equal sets share; None for an empty one."""
    if not len(shingles):
        return None
    return int(mix(shingles.sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def bit_sketches(shingles: np.ndarray, percent: int) -> list[tuple[int, bytes]]:
    """(band, sketch) for the set's own size band and the one below, as in
    :func:`sketch_keys`. A sketch is the set's size and a parity bit for each of
    as many cells as the largest set of the band has shingles."""
    size, ends, found = len(shingles), size_bands(percent), []
    band = int(np.searchsorted(ends, size, "right")) - 1
    for b in (band, band - 1):
        if b >= 0 and (b == band or size * percent <= 100 * (int(ends[band]) - 1)):
            cells = -(-int(ends[b + 1]) // 64) * 64
            parity = np.bincount((mix(shingles + np.uint64(b + 1 << 20)) % np.uint64(cells)).astype(np.int64),
                                 minlength=cells) & 1
            found.append((b, size.to_bytes(8, "little") + np.packbits(parity.astype(np.uint8)).tobytes()))
    return found


def link_sketches(sketches: list[np.ndarray], percent: int) -> np.ndarray:
    """For each bit sketch of a band the position of one that stands for its
    component, where sketches link if their sets may be similar enough."""
    table = np.stack(sketches)
    order = np.argsort(table[:, 0], kind="stable")
    sizes, bits, root = table[order, 0].astype(np.int64), table[order, 1:], np.arange(len(table))
    for i in range(len(table) - 1):
        stop = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        near = np.flatnonzero(root[i + 1:stop] != root[i]) + i + 1
        if not len(near):
            continue
        apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1, dtype=np.int64)
        linked = apart * (100 + percent) <= (sizes[i] + sizes[near]) * (100 - percent)
        roots = np.unique(root[near[linked]])
        if len(roots):
            root[np.isin(root, roots)] = root[i]
    result = np.empty(len(table), np.int64)
    result[order] = order[root]
    return result


def _set_numbers(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(text_shingles(batch.column(1), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array(list(map(set_number, sets)), pa.int64()),
                 pa.array([[{"band": b, "bits": x} for b, x in bit_sketches(s, percent)] if len(s) else []
                           for s in sets], _SKETCHES)],
                ["doc_id", "n_shingles", "set_id", "sketches"])
    return run


def local_links(sets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer (set, key) rows that connect the same sets. Of the sets that share a
    key only the smallest keeps it; the others share one new key with that set,
    however many keys they have in common."""
    order = np.lexsort((sets, keys))
    sets, keys = sets[order], keys[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    least = sets[np.maximum.accumulate(np.where(new, np.arange(len(sets)), 0))]
    pairs = np.unique(np.stack([sets[~new], least[~new]]), axis=1)
    firsts = np.unique(pairs[1])
    return (np.concatenate([sets[new], pairs[0], firsts]),
            np.concatenate([keys[new], *(mix(x.view(np.uint64) + np.uint64(1)).view(np.int64)
                                         for x in (pairs[1], firsts))]))


def _cells(width: int, percent: int, popular):
    """(set_id, key) rows of the sketches. A task sends each distinct set once,
    however many copies of it the task meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent, none = set(), np.zeros(0, np.int64)
        for batch in slices(batches):
            owners, keys = [none], [none]
            for shingles in text_shingles(batch.column(0), width):
                number = set_number(shingles)
                if number is not None and number not in sent:
                    sent.add(number)
                    keys.append(sketch_keys(shingles, percent, popular.value).view(np.int64))
                    owners.append(np.full(len(keys[-1]), number, np.int64))
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, local_links(np.concatenate(owners), np.concatenate(keys)))),
                ["set_id", "key"])
    return run


def _shingle_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.tobytes() for s in text_shingles(batch.column(2), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sets, pa.binary())],
                ["set_id", "cluster", "items"])
    return run


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of one that stands for its component, where
    sets link if 100 * intersection >= percent * union. A set is not compared
    with those already known to be in its component."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, root = sizes[order], np.arange(len(sets))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    _, number = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    mark = np.zeros(number.max() + 1, np.int32)
    for i in range(len(sets) - 1):
        stop = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))
        if stop <= i + 1 or (root[i + 1:stop] == root[i]).all():
            continue
        own = number[ends[i]:ends[i + 1]]
        mark[own] = 1
        common = np.add.reduceat(mark[number[ends[i + 1]:ends[stop]]],
                                 ends[i + 1:stop] - ends[i + 1])
        mark[own] = 0
        linked = 100 * common >= percent * (sizes[i] + sizes[i + 1:stop] - common)
        roots = np.unique(root[i + 1:stop][linked])
        if len(roots):
            root[np.isin(root, roots)] = root[i]
    result = np.empty(len(sets), np.int64)
    result[order] = order[root]
    return result


def _link_blocks(link, percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        ids = block["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in block["items"]]
        pairs = pd.DataFrame({"a": ids, "b": ids[link(sets, percent)]})
        return pairs[pairs["a"] != pairs["b"]]
    return run


def _compare(clustered: DataFrame, link, percent: int) -> DataFrame:
    """Links that ``link`` finds among the sets of each cluster, as (a, b) pairs
    that keep its components. ``items`` holds 64-bit values of each set. A cluster too large for one task is cut into blocks: each is
    compared with itself and the cluster's first set; only if that leaves more
    than one component are the blocks compared with one another."""
    size = F.expr("octet_length(items) div 8")
    clusters = clustered.groupBy("cluster").agg(
        F.ceil(F.sum(size) / BLOCK_SHINGLES).cast("int").alias("blocks"),
        F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last").drop("last")
    dealt = clustered.join(clusters, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
    alone = dealt.withColumn("block", F.explode(F.when(
        F.col("set_id") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1))
        .otherwise(F.array("block"))))
    # as many tasks as the session asks for: few bytes take long to compare
    tasks = int(clustered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links, _ = store(alone.repartition(tasks, "cluster", "block").groupBy("cluster", "block").applyInPandas(
        _link_blocks(link, percent), "a long, b long"), "links")
    if clusters.where("blocks > 1").isEmpty():
        return links
    whole = dealt.where("blocks > 1").join(
        connected_components(links).withColumnRenamed("id", "set_id"), "set_id", "left")
    part = F.coalesce("component", "set_id")
    open_clusters = whole.groupBy("cluster").agg(F.min(part).alias("low"), F.max(part).alias("high"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    crossed = (whole.join(open_clusters.where("low < high"), "cluster")
               .withColumn("other", other).where("block != other")
               .withColumn("low", F.least("block", "other"))
               .withColumn("high", F.greatest("block", "other")))
    return links.union(crossed.groupBy("cluster", "low", "high").applyInPandas(
        _link_blocks(link, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at
    least ``percent`` / 100, directly or through others.

    Returns one row per document: doc_id, n_shingles (size of its set) and
    component_id (the smallest doc_id in its group). Words are runs of
    non-space characters, A-Z lower-cased. A null, empty or blank text has no
    shingles and stays alone. Documents with equal sets count as one set, so
    copies cost no more than their own row and one sketch a task. No linked pair
    is missed. Ids have to be distinct longs; a null id gives a null component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    sketches, _ = store(texts.mapInArrow(
        _set_numbers(width, percent), "doc_id long, n_shingles long, set_id long, "
                                      "sketches array<struct<band:int,bits:binary>>"), "sets")

    # one shuffle of the cells brings together the sets that share a key
    popular = docs.sparkSession.sparkContext.broadcast(popular_shingles(texts, width))
    cells = texts.select("text").mapInArrow(_cells(width, percent, popular), "set_id long, key long")
    least = F.min("set_id").over(Window.partitionBy("key"))
    candidates = cells.select(F.col("set_id").alias("a"), least.alias("b")).where("a != b")
    joined = connected_components(candidates).withColumnRenamed("id", "set_id")

    sets = sketches.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"))
    bands, _ = store(sets.join(joined, "set_id").join(sketches.select("doc_id", "sketches"), "doc_id").select(
        "set_id", "component", F.inline("sketches")).select(
        "set_id", F.xxhash64("component", "band").alias("cluster"), F.col("bits").alias("items")), "bands")
    clusters = connected_components(_compare(bands, link_sketches, percent)).select(
        F.col("id").alias("set_id"), F.col("component").alias("cluster"))
    chosen = sets.join(clusters, "set_id").join(texts, "doc_id").select("set_id", "cluster", "text")
    clustered, _ = store(chosen.mapInArrow(
        _shingle_rows(width), "set_id long, cluster long, items binary"), "shingles")
    linked = connected_components(_compare(clustered, link_sets, percent)).withColumnRenamed("id", "set_id")

    # one row per set, so that a group of many copies is joined, never gathered
    parts = sets.join(linked, "set_id", "left").withColumn("part", F.coalesce("component", "set_id"))
    smallest = parts.groupBy("part").agg(F.min("doc_id").alias("component_id"))
    named, _ = store(parts.join(smallest, "part").select("set_id", "component_id"), "groups")
    return sketches.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
