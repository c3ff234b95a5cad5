"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each distinct word is merged once per task:
starting from its bytes, the neighbours whose joined bytes have the lowest rank
are joined until no pair has a rank. Decoding strings the tokens' bytes together.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import PLAIN_WORDS, WordCodes, letters_end, slices, spread, text_buffer

#: Splits off contractions, words, numbers and punctuation, each with one space
#: before it, and runs of white space.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
#: White space outside ASCII.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks by byte sequence, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. Of equal ranks the leftmost pair is joined first.
    Takes time in proportion to n log n of the word's length."""
    whole = ranks.get(word)
    if whole is not None:
        return [whole]
    size = len(word)
    end = list(range(1, size + 1))  # where the part that starts here ends; 0 once it is joined
    before = list(range(-1, size - 1))
    rank_at = [ranks.get(word[i:i + 2]) for i in range(size - 1)] + [None]
    heap = [(rank, i) for i, rank in enumerate(rank_at) if rank is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        if rank_at[i] != rank or not end[i]:
            continue
        gone = end[i]
        end[i], end[gone], rank_at[gone] = end[gone], 0, None
        if end[i] < size:
            before[end[i]] = i
        for left in (before[i], i):
            if left < 0:
                continue
            right = end[left]
            joined = ranks.get(word[left:end[right]]) if right < size else None
            rank_at[left] = joined
            if joined is not None:
                heappush(heap, (joined, left))
    ids, i = [], 0
    while i < size:
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


def independent_stretches(column: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where the split pattern always does: before the last white
    space ahead of a word, where white space begins and where ASCII letters end.
    Returns the bytes, starts and ends, and the number of each text's first stretch. A text with
    white space outside ASCII stays whole, as the pattern may join it with
    other white space."""
    data, at = text_buffer(column)
    space = np.frombuffer(data.translate(PLAIN_WORDS), np.uint8) == 0x20
    cut = np.zeros(len(data) + 1, bool)
    if len(data):
        edge = space[:-1] != space[1:]
        cut[1:-1] = edge & space[1:]  # white space begins
        cut[:-2] |= edge & space[:-1]  # the last white space before a word
        cut[letters_end(data)] = True
        wide = pc.match_substring_regex(column.fill_null(""), _WIDE_SPACE)
        last = at[1:][at[1:] > at[:-1]] - 1
        own = last[space[last]]  # white space at the end of a text belongs to its run
        cut[own] = space[own] & ~np.where(own > 0, space[own - 1], False)
        for i in np.flatnonzero(wide.to_numpy(zero_copy_only=False)):
            cut[at[i]:at[i + 1]] = False
        cut[at[:-1]] = True
    cut[len(data)] = False
    starts = np.flatnonzero(cut)
    return data, starts, np.append(starts[1:], len(data)).astype(np.int64), np.searchsorted(starts, at)


_known: dict[str, WordCodes] = {}


def _stretch_codes(key: str, ranks, pattern: str) -> WordCodes:
    """Ids per stretch of text, kept by a worker from task to task of the
    encoding named ``key``."""
    if key not in _known:
        split, table = regex.compile(pattern).findall, ranks.value
        _known.clear()
        _known[key] = WordCodes(lambda stretches: [
            [i for word in split(s.decode()) for i in merge_word(word.encode(), table)]
            for s in stretches])
    return _known[key]


def _encoder(ranks, pattern: str):
    key = uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _stretch_codes(key, ranks, pattern)
        for batch in slices(batches):
            data, starts, ends, first = independent_stretches(batch.column(batch.num_columns - 1))
            ids, lengths = codes.lookup(data, starts, ends)
            offsets = np.concatenate([[0], np.cumsum(lengths)])[first]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                [*batch.schema.names[:-1], "ids"])
    return run


def _decoder(pieces):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, starts, lengths = pieces.value
        for batch in slices(batches):
            ids = batch.column(batch.num_columns - 1)
            tokens = ids.flatten().to_numpy()
            sizes = np.concatenate([[0], np.cumsum(lengths[tokens])])
            ends = sizes[np.concatenate([[0], np.cumsum(ids.fill_null([]).value_lengths().to_numpy())])]
            data = spread(flat, starts[tokens], lengths[tokens])
            decoded = pa.Array.from_buffers(pa.binary(), len(ids), [
                None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])
    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text",
                 pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the text column by ``ids``, the token ids of the whole text.

    ``ranks`` is a vocabulary that has every single byte. Null and empty texts
    have no ids. Special tokens are ordinary text. Other columns are kept, but
    for one named ids.
    """
    others = [c for c in docs.columns if c not in (text_col, "ids")]
    rows = docs.select(*others, F.col(text_col))
    schema = docs.select(*others).withColumn("ids", F.array().cast("array<int>")).schema
    return rows.mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(ranks), pattern), schema)


def decode_ids(rows: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, in place of a column of
    that name; null ids give none."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens])
    pieces = (np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)
    ordered = rows.select(*(c for c in rows.columns if c not in (ids_col, "decoded")), F.col(ids_col))
    schema = ordered.withColumn("decoded", F.lit(b"")).schema
    return ordered.mapInArrow(_decoder(rows.sparkSession.sparkContext.broadcast(pieces)), schema)
