"""Text quality by a vote of the nearest labelled documents.

Texts become weighted counts of word features, projected onto the strongest
directions of a labelled sample (latent semantic vectors). The sample's vectors
are broadcast; every document is compared with all of them in blocks, and its
nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import PLAIN_WORDS, WordCodes, hash_spans, slices, word_spans

FEATURES = 4096
#: Labelled documents whose vectors are broadcast, and length of a vector.
SAMPLE_ROWS, DIMENSIONS = 4000, 64
NEIGHBOURS = 25

_SHAPES = [(re.compile(p), s) for p, s in (
    (rb"[a-z\x80-\xff]+", b"a"), (rb"[A-Z]+", b"A"), (rb"[0-9]+", b"0"), (rb"([^aA0])\1+", rb"\1\1"))]


def word_features(word: bytes) -> list[int]:
    """Hashed features of a word: itself and its shape (kinds of characters in
    their order, as in ``Aa.`` for ``The.``)."""
    shape = word
    for pattern, kind in _SHAPES:
        shape = pattern.sub(kind, shape)
    return [crc32(b"w" + word.lower()) % (FEATURES - 1) + 1, crc32(b"s" + shape) % (FEATURES - 1) + 1]


def feature_matrix(column: pa.Array, codes: WordCodes) -> np.ndarray:
    """One row of damped feature counts per text. Feature 0 counts words equal
    to the one before them. Null and blank texts give zeros."""
    data, starts, ends, first = word_spans(column, PLAIN_WORDS)
    hashes = hash_spans(data, starts, ends)
    features, lengths = codes.lookup(data, starts, ends)
    rows, counts = len(first) - 1, np.diff(first)
    owner = np.repeat(np.arange(rows), counts)
    table = np.bincount(np.repeat(owner, lengths) * FEATURES + features,
                        minlength=rows * FEATURES).reshape(rows, FEATURES)
    same = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    table[:, 0] = np.bincount(owner[same], minlength=rows)
    share = table / np.maximum(counts, 1)[:, None]
    return np.sqrt(share).astype(np.float32)


def _matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes(lambda words: [word_features(w) for w in words])
    for batch in slices(batches, max_rows=512):
        table = feature_matrix(batch.column(0), codes)
        row, feature = np.nonzero(table)
        offsets = pa.array(np.searchsorted(row, np.arange(len(table) + 1)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), pa.ListArray.from_arrays(offsets, pa.array(feature, pa.int32())),
             pa.ListArray.from_arrays(offsets, pa.array(table[row, feature]))],
            ["label", "place", "features", "weights"])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1), 1e-12)[:, None]


def fit(texts: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Projection, unit vectors and 0/1 labels of a sample of labelled texts.

    ``texts`` has doc_id and text, ``labels`` doc_id and label. The sample has
    the ``sample_rows`` rows whose ids have the smallest hashes. They are chosen
    by ids alone and then sent to the texts, so no other text moves; only
    their feature counts come to the driver.
    """
    known = labels.where(F.col("label").isin(0, 1)).join(
        texts.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    place = F.xxhash64("doc_id")
    chosen = known.orderBy(place, "doc_id").limit(sample_rows)
    found = texts.join(F.broadcast(chosen), "doc_id").select(
        "text", F.col("label").cast("int"), place.alias("place")).mapInArrow(
        _matrix_rows, "label int, place long, features array<int>, weights array<float>").toPandas()
    found = found.sort_values(["place", "label"], ignore_index=True)
    table = np.zeros((len(found), FEATURES), np.float32)
    for i, (features, weights) in enumerate(zip(found["features"], found["weights"])):
        table[i, features] = weights
    rarity = np.log((1 + len(table)) / (1 + (table > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted, random = _unit(table * rarity), np.random.default_rng(5)
    basis = random.standard_normal((len(table), DIMENSIONS + 16)).astype(np.float32)
    for _ in range(5):  # subspace iteration towards the strongest directions
        basis = np.linalg.qr(weighted @ (weighted.T @ basis))[0] if len(table) else basis
    _, _, directions = np.linalg.svd(basis.T @ weighted, full_matrices=False)
    projection = (rarity[:, None] * directions[:DIMENSIONS].T).astype(np.float32)
    return projection, _unit(table @ projection), found["label"].to_numpy(np.float32)


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray,
         neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Share of label 1 among the nearest known vectors, weighted by cosine.
    A zero vector gets the share of label 1 in the sample, 0.5 without one."""
    prior = float(labels.mean()) if len(labels) else 0.5
    scores = np.full(len(vectors), prior)
    if not len(labels):
        return scores
    take = min(neighbours, len(labels))
    for start in range(0, len(vectors), 512):
        cosines = vectors[start:start + 512] @ known.T
        best = np.argpartition(-cosines, take - 1, axis=1)[:, :take]
        weight = np.maximum(np.take_along_axis(cosines, best, 1), 0) ** 4
        total = weight.sum(axis=1)
        voted = (weight * labels[best]).sum(axis=1) / np.maximum(total, 1e-12)
        scores[start:start + 512] = np.where(total > 0, np.clip(voted, 0, 1), prior)
    return scores


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) for every document: how likely its label is 1, from 0 to 1.

    ``labels`` has ids of documents and their labels to learn from; documents
    without a text and labels other than 0 or 1 are left out. Only texts are
    inputs of a score. Null and blank texts get the share of label 1 among the
    labels.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    model = docs.sparkSession.sparkContext.broadcast(fit(texts, labels.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("label")), sample_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projection, known, labels = model.value
        codes = WordCodes(lambda words: [word_features(w) for w in words])
        for batch in slices(batches, max_rows=512):
            vectors = _unit(feature_matrix(batch.column(1), codes) @ projection)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(vote(vectors, known, labels).astype(np.float64))],
                ["doc_id", "score"])

    return texts.mapInArrow(run, "doc_id long, score double")
