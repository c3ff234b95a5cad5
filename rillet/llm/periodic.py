"""Periodic runs in texts: stretches in which a phrase follows itself again and again.

Seed and extend along diagonals. A run of period q that repeats at least four
times matches itself q words further on over a known least length, so two
occurrences of a k-gram of that length lie q apart inside it. All k-grams of a
batch of texts are indexed by one sort; neighbouring occurrences in the same
text are the seeds. Seeds are taken lag by lag from left to right: one that the
stretch found last on its lag already covers extends it by a word and starts
nothing new, so every run is found once, however often its phrase repeats.

A k-gram of five words serves periods up to five, and each doubling of k the
periods up to twice as long. Only places whose half as long k-grams occur twice
in their text are indexed again, which leaves little after the first turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import PLAIN_WORDS, hash_spans, mix, slices, word_spans

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Every run of period 1 to 5 holds two equal stretches of so many words, one period apart.
SEED_WORDS = LEAST_WORDS - 1


def find_runs(words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in ``words`` (hashes), ordered by
    start and period. ``owner`` numbers the text of each word, in rising order;
    no run crosses texts."""
    k, found = SEED_WORDS, []
    keys = mix(owner.astype(np.uint64) + np.uint64(1))[:max(0, len(words) - k + 1)]
    for i in range(k):
        keys = mix(keys + words[i:i + len(keys)])
    at = np.flatnonzero(owner[:len(keys)] == owner[k - 1:])
    while len(at):
        order = np.argsort(keys[at], kind="stable")
        at = at[order]
        same = keys[at[1:]] == keys[at[:-1]]
        seed, lag = at[:-1][same], np.diff(at)[same]
        near = (lag <= k) & ((lag > k // 2) | (k == SEED_WORDS))
        found.append(_extend(seed[near], lag[near], k))
        again = np.zeros(len(keys), bool)
        again[seed] = again[at[1:][same]] = True
        at = np.flatnonzero(again[:-k] & again[k:])
        at = at[owner[at] == owner[at + 2 * k - 1]]
        longer = np.zeros(len(keys) - k if len(keys) > k else 0, np.uint64)
        longer[at] = mix(keys[at] + mix(keys[at + k] + np.uint64(k)))
        keys, k = longer, 2 * k
    starts, lengths, periods = (np.concatenate(x) if found else np.zeros(0, np.int64) for x in
                                (zip(*found) if found else ((), (), ())))
    order = np.lexsort((periods, starts))
    return starts[order], lengths[order], periods[order]


def _extend(seed: np.ndarray, lag: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs from seeds: the k-gram at ``seed`` comes again ``lag`` words later."""
    order = np.lexsort((seed, lag))
    seed, lag = seed[order], lag[order]
    new = np.concatenate([[True], (lag[1:] != lag[:-1]) | (seed[1:] != seed[:-1] + 1)])[:len(seed)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(seed))[:len(first)] - 1
    starts, periods = seed[first], lag[first]
    lengths = seed[last] + k + periods - starts
    keep = lengths >= np.maximum(LEAST_WORDS, LEAST_PERIODS * periods)
    return starts[keep], lengths[keep], periods[keep]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, begins, ends, first = word_spans(batch.column(1), PLAIN_WORDS)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        starts, lengths, periods = find_runs(hash_spans(data, begins, ends), owner)
        change = np.zeros(len(begins) + 1, np.int64)
        np.add.at(change, starts + periods, 1)
        np.add.at(change, starts + lengths, -1)
        kept = np.cumsum(change[:-1]) == 0
        texts = []
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            words = data[begins[low]:ends[high - 1]].split() if high > low else []
            texts.append(b" ".join(compress(words, kept[low:high].tolist())))
        offsets = np.searchsorted(starts, first)
        runs = pa.StructArray.from_arrays(
            [pa.array(x, pa.int64()) for x in (starts - first[owner[starts]], lengths, periods)],
            ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first), pa.int64()),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs),
             pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed_text"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every text and keep one period of each.

    A run is a stretch of consecutive words in which words ``period`` apart are
    equal. It has at least four periods and six words, cannot be extended on
    either side, and ``period`` is its smallest. Words are runs of non-space
    characters, compared as they are.

    Returns one row per document: doc_id, n_words, runs (start, length and
    period in words, ordered by start and period) and collapsed_text: all words
    but those that a run holds after its first period, joined by single spaces.
    Null, empty and blank texts have no words and no runs. Rows are judged each
    by itself, so repeated rows give repeated results, and a null id is kept.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, "
                   "collapsed_text string")
