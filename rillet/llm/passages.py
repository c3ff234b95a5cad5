"""Removal of passages that repeat within and across documents.

Rabin-Karp hashes of every window of consecutive words are counted in Spark;
windows that also start earlier are repeated, and overlapping ones merge into
maximal intervals of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.tokens import PLAIN_WORDS, hashed_words, mix, powers, slices, word_spans

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of a window's hash that are compared, besides the eight of its anchor.
HASH_BYTES = 8


def rolling_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Rabin-Karp hash of every ``size`` consecutive word hashes."""
    count = len(words) - size + 1
    if count < 1:
        return words[:0]
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_BASE, len(words)), out=sums[1:])
    return mix((sums[size:] - sums[:count]) * powers(_INVERSE, count))


class Earliest:
    """The earliest (id, start) at which a task has met each content so far.
    Once ``limit`` contents are held, the memory starts afresh."""

    def __init__(self, limit: int = 2_000_000):
        self.limit, self.keys = limit, np.zeros(0, np.uint64)
        self.ids = self.starts = np.zeros(0, np.int64)

    def met_before(self, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Which of the distinct ``keys`` were met earlier; remembers the others."""
        if len(self.keys) + len(keys) > self.limit:
            self.__init__(self.limit)
        place = np.searchsorted(self.keys, keys)
        near = np.minimum(place, max(0, len(self.keys) - 1))
        met = self.keys[near] == keys if len(self.keys) else np.zeros(len(keys), bool)
        earlier = met.copy()
        old_ids, old_starts = self.ids[near[met]], self.starts[near[met]]
        earlier[met] = (old_ids < ids[met]) | (old_ids == ids[met]) & (old_starts < starts[met])
        moved = met & ~earlier
        self.ids[near[moved]], self.starts[near[moved]] = ids[moved], starts[moved]
        self.keys = np.insert(self.keys, place[~met], keys[~met])
        self.ids = np.insert(self.ids, place[~met], ids[~met])
        self.starts = np.insert(self.starts, place[~met], starts[~met])
        return earlier


def _window_runs(size: int):
    """Rows of consecutive windows that share an anchor, the first place of the
    smallest hash of a shorter window inside them. Equal windows have equal
    anchor hashes, so windows can be dealt out by them, one row for several
    windows. Of equal runs that a task meets only the first and earlier ones are
    dealt; the others are known to repeat."""
    part = max(1, size * 3 // 10)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = Earliest()
        for batch in slices(batches):
            words, first = hashed_words(batch.column(1), PLAIN_WORDS)
            hashes = rolling_hashes(words, size)
            if not len(hashes):
                continue
            parts = rolling_hashes(words, part)
            anchors = parts[:len(hashes)].copy()
            place = np.arange(len(hashes))
            for i in range(1, size - part + 1):
                smaller = parts[i:i + len(hashes)] < anchors
                place[smaller] = np.flatnonzero(smaller) + i
                np.minimum(anchors, parts[i:i + len(hashes)], out=anchors)
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            inside = np.flatnonzero(owner[:len(hashes)] == owner[size - 1:])
            if not len(inside):
                continue
            hashes, anchors, place = hashes[inside], anchors[inside], place[inside]
            owner = owner[inside]
            starts = inside - first[owner]
            fresh = np.flatnonzero(np.concatenate(
                [[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])]))
            lengths = np.diff(np.append(fresh, len(hashes)))
            ids = batch.column(0).to_numpy()[owner[fresh]]
            anchors, starts = anchors[fresh], starts[fresh]
            content = mix(np.add.reduceat(hashes, fresh) + anchors) + lengths.astype(np.uint64)
            order = np.lexsort((starts, ids, content))
            new = np.concatenate([[True], content[order][1:] != content[order][:-1]])
            lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = np.zeros(len(order), bool)
            known[order] = (ids[lead] != ids[order]) | (starts[lead] != starts[order])
            leads = order[new]
            known[leads] = earliest.met_before(content[leads], ids[leads], starts[leads])
            sent = hashes[np.repeat(~known, lengths)].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            offsets = np.concatenate([[0], np.cumsum(np.where(known, 0, HASH_BYTES * lengths))])
            anchors[known] = mix(ids[known].astype(np.uint64))
            stretch = np.where(known, lengths + size - 1, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array(starts + (stretch << 32)),
                 pa.Array.from_buffers(pa.binary(), len(ids), [
                     None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(sent.tobytes())])],
                ["anchor", "doc_id", "place", "hashes"])
    return run


def repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """Per document, what starts earlier as well, in a document with a smaller
    id or further up: starts, the first words of repeated windows, and known,
    (start, length) of longer stretches."""
    runs = texts.where("doc_id is not null").mapInArrow(
        _window_runs(size),
        "anchor long, doc_id long, place long, hashes binary").repartition("anchor")
    shared = runs.select("anchor", "doc_id", (F.col("place") % (1 << 32)).cast("int").alias("start"), "hashes",
                         F.shiftright("place", 32).cast("int").alias("known"),
                         F.count("*").over(Window.partitionBy("anchor")).alias("others"))
    count = F.greatest(F.expr(f"octet_length(hashes) div {HASH_BYTES}").cast("int"), F.lit(1))
    windows = shared.where("known > 0 or others > 1").select(
        "anchor", "doc_id", "start", "known", "hashes", F.explode(F.sequence(F.lit(0), count - 1)).alias("i")
    ).select("anchor", "known", F.struct("doc_id", (F.col("start") + F.col("i")).alias("start")).alias("here"),
             F.expr(f"substring(hashes, i * {HASH_BYTES} + 1, {HASH_BYTES})").alias("hash"))
    least = F.min("here").over(Window.partitionBy("anchor", "hash"))
    start = F.col("here.start")
    return (windows.withColumn("least", least).where("known > 0 or here > least")
            .groupBy(F.col("here.doc_id").alias("doc_id"))
            .agg(F.collect_list(F.when(F.col("known") == 0, start)).alias("starts"),
                 F.collect_list(F.when(F.col("known") > 0, F.struct(
                     start.alias("start"), F.col("known").alias("length")))).alias("known")))


def merge_stretches(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Merge overlapping stretches of each row into maximal intervals."""
    if not len(rows):
        return rows, starts, ends
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    shift = rows.astype(np.int64) * (int(ends.max()) + 1)
    reach = np.maximum.accumulate(ends + shift)
    new = np.concatenate([[True], (rows[1:] != rows[:-1]) | (starts[1:] + shift[1:] > reach[:-1])])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(rows) - 1)
    return rows[new], starts[new], (reach - shift)[last]


def _cut(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield _cut_batch(batch, size)
    return run


def _cut_batch(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    data, starts, ends, first = word_spans(batch.column(1), PLAIN_WORDS)
    windows, known = batch.column(2).fill_null([]), batch.column(3).fill_null([])
    number, spans = np.arange(len(windows)), known.flatten()
    begin = np.concatenate([windows.flatten().to_numpy(), spans.field(0).to_numpy()]).astype(np.int64)
    length = np.full(len(begin), size)
    length[len(begin) - len(spans):] = spans.field(1).to_numpy()
    rows, begin, end = merge_stretches(
        np.concatenate([np.repeat(number, windows.value_lengths().to_numpy()),
                        np.repeat(number, known.value_lengths().to_numpy())]), begin, begin + length)
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first[rows] + begin, 1)
    np.add.at(change, first[rows] + end, -1)
    kept = np.cumsum(change[:-1]) == 0
    texts = []
    for i in range(len(first) - 1):
        low, high = first[i], first[i + 1]
        words = data[starts[low]:ends[high - 1]].split() if high > low else []
        texts.append(b" ".join(compress(words, kept[low:high].tolist())))
    bounds = np.searchsorted(rows, np.arange(len(windows) + 1))
    removed = np.add.reduceat(np.append(~kept, False), np.minimum(first[:-1], len(kept)), dtype=np.int64)
    removed[np.diff(first) == 0] = 0
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array(np.diff(first)), pa.array(removed),
         pa.array(texts, pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(
             [pa.array(begin, pa.int32()), pa.array(end, pa.int32())], ["start", "end"]))],
        ["doc_id", "n_words", "n_removed", "kept_text", "removed"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           size: int = 50) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts
    earlier, in a document with a smaller id or further up in the same one.

    Returns one row per document: doc_id, n_words, n_removed, kept_text (the
    other words, joined by single spaces) and removed (maximal intervals of
    word numbers, end excluded). Words are runs of non-space characters. Null
    and blank texts have no words. Rows that repeat an id count as one document
    and keep their words; a document without an id is neither cut nor compared.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    found = repeated_windows(texts, size)
    return texts.join(found, "doc_id", "left").select("doc_id", "text", "starts", "known").mapInArrow(
        _cut(size), "doc_id long, n_words long, n_removed long, kept_text string, "
                    "removed array<struct<start:int,end:int>>")
