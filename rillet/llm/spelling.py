"""Grouping of spelling variants by neighbourhoods that Bloom filters guide.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. Every word generates its edits as hashes and looks them up in Bloom
filters of the vocabulary, one for each word length, which every task holds.
Only what the filters know becomes a string and travels to an exact join with
the vocabulary, which removes the false positives.

Of two near words only one has to generate the other: the longer one by a
deletion, and of two words of equal length the one whose letter comes first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm import filters
from rillet.llm.filters import block_masks, merge_blocks
from rillet.llm.storage import store
from rillet.llm.tokens import powers

#: Words are runs of these letters: A to Z, a to z and U+00C0 to U+00FF.
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Their code points after A to Z are lower-cased.
ALPHABET = np.array([*range(0x61, 0x7B), *range(0xC0, 0x100)], np.uint64)

#: Edits that one task holds at a time.
EDITS_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for every word of ``least_letters`` letters or more that occurs
    ``least_count`` times or more. A to Z are lower-cased, nothing else."""
    low = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(low, F.lit(f"({LETTERS})"), 1)).alias("word"))
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def letter_hashes(letters: np.ndarray) -> np.ndarray:
    """Each letter times a power of its place; a word's hash is their sum."""
    return letters * powers(_BASE, letters.shape[1])


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of the words of each length, and their letters as code points."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, EDITS_AT_ONCE // max(int(length), len(ALPHABET)))
        for i in range(0, len(rows), step):
            part = rows[i:i + step]
            points = np.frombuffer("".join(texts[r] for r in part).encode("utf-32-le"), np.uint32)
            yield part, points.reshape(len(part), length).astype(np.uint64)


def edits(letters: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """The hashes of the edits of equally long words, for each place the
    deletions and then the replacements by a letter that comes later: (place,
    rows, hashes, new letters, which are 0 for deletions)."""
    values, factors = letter_hashes(letters), powers(_BASE, letters.shape[1])
    whole, before = values.sum(axis=1), np.zeros(len(letters), np.uint64)
    for place in range(letters.shape[1]):
        own = letters[:, place]
        behind = whole - before - values[:, place]
        # of equal letters in a row, deleting the last gives the same word
        ahead = letters[:, place + 1] if place + 1 < letters.shape[1] else np.zeros(len(own), np.uint64)
        rows = np.flatnonzero(own != ahead)
        yield place, rows, (before + behind * _INVERSE)[rows], np.zeros(len(rows), np.uint64)
        rows, number = np.nonzero(own[:, None] < ALPHABET)
        new = ALPHABET[number]
        yield place, rows, whole[rows] + (new - own[rows]) * factors[place], new
        before = before + values[:, place]


def _filter_bits(layout: dict[int, tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in by_length(batch.column(0)):
                first, blocks = layout[letters.shape[1]]
                place, mask = block_masks(letter_hashes(letters).sum(axis=1), blocks)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place + first), pa.array(mask.view(np.int64))], ["block", "bits"])
    return run


def vocabulary_filters(words: DataFrame) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    """Where the filter of each word length begins and how many blocks it has,
    and the blocks of all filters. Blocks are put together in Spark; only they
    come to the driver."""
    sizes = dict(words.groupBy(F.length("word")).count().toPandas().itertuples(index=False, name=None))
    room = max(filters.KEYS_A_BLOCK, sum(sizes.values()) / filters.MOST_BLOCKS)
    layout, end = {}, 0
    for length, count in sorted(sizes.items()):
        blocks = int(count // room) + 1
        layout[length], end = (end, blocks), end + blocks
    filled = words.select("word").mapInArrow(_filter_bits(layout), "block long, bits long")
    return layout, merge_blocks(filled, end)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, near) of the distinct words in column ``word`` that
    differ by one inserted, deleted or replaced letter, in both orders."""
    held = words.sparkSession.sparkContext.broadcast(vocabulary_filters(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout, table = held.value
        for batch in batches:
            for part, letters in by_length(batch.column(0)):
                texts = batch.column(0).take(pa.array(part)).to_pylist()
                found, near = [], []
                for place, rows, hashes, new in edits(letters):
                    if not len(rows):
                        continue
                    first, blocks = layout.get(letters.shape[1] - (not new[0]), (0, 1))
                    block, mask = block_masks(hashes, blocks)
                    known = (table[block + first] & mask) == mask
                    for row, letter in zip(rows[known].tolist(), new[known].tolist()):
                        text = texts[row]
                        found.append(text)
                        near.append(text[:place] + (chr(letter) if letter else "") + text[place + 1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), pa.array(near, pa.string())], ["word", "near"])

    guessed = words.select("word").mapInArrow(probe, "word string, near string")
    real, _ = store(guessed.join(words.select(F.col("word").alias("near")), "near").select("word", "near"), "near")
    return real.union(real.select("near", "word"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form) rows without circles: the last word that
    the forms lead to. Each turn doubles the steps that a row has made."""
    current, _ = store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved, _ = store(current.join(onward, "root", "left"), "roots")
        current = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return current


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Group the words of all texts with the frequent words that they vary.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased; those of fewer than ``least_letters`` letters or ``least_count``
    occurrences are left out. A word's form is the most frequent word near it
    (the first in code point order among equals), if that has at least ``ratio``
    times its occurrences (``ratio`` above 1).

    Returns one row per word: word, form, root (where the forms lead in the end;
    the word itself without a form), n (occurrences), n_near (near words) and
    form_n. Null and empty texts have no words; repeated rows count again.
    """
    words, _ = store(word_counts(docs, text_col, least_letters, least_count), "vocabulary")
    pairs = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    form = F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best"))
    known, _ = store(words.join(best, "word", "left").withColumn("best", form).select(
        "word", F.col("best.near").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        (-F.col("best.order")).alias("form_n")), "forms")
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
