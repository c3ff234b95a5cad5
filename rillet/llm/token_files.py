"""Token ids of a corpus as Parquet files in document order.

Each row holds a document's ids as a list column, delta-encoded, next to its
number of tokens. Row groups and pages have fixed sizes and carry indexes, so a
reader can fetch some documents' tokens, or only the counts, without reading
the rest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.tokens import (LOWER_WORDS, PLAIN_WORDS, WordCodes, letters_end, slices, spread,
                               word_spans)

#: Parquet settings of the token files: delta encoding in place of
#: dictionaries, row groups of 64 MB, pages of 256 kB or 2,000 documents.
FILE_LAYOUT = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


@lru_cache(maxsize=1)
def _word_codes(tokenizer: bytes, plain_letters: bool) -> WordCodes:
    """The tokenizer's ids per word, kept by a worker from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    own = Tokenizer.from_str(tokenizer.decode())
    own.encode_special_tokens = True
    model = own.model

    def encode(words: list[bytes]) -> list[list[int]]:
        direct = [plain_letters and w.isalpha() for w in words]
        others = iter(own.encode_batch_fast(
            [w.decode() for w, d in zip(words, direct) if not d], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w.decode())] if d else next(others).ids
                for w, d in zip(words, direct)]

    return WordCodes(encode)


def _pieces(column: pa.Array, plain_letters: bool) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_spans``; with ``plain_letters`` words are also cut where letters end."""
    if not plain_letters:
        return word_spans(column, PLAIN_WORDS)
    data, starts, ends, first = word_spans(column, LOWER_WORDS)
    begin, end = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
    cuts = letters_end(data)
    begin[starts], end[ends], begin[cuts], end[cuts] = True, True, True, True
    pieces = np.flatnonzero(begin)
    return data, pieces, np.flatnonzero(end), np.searchsorted(pieces, np.append(starts, len(data))[first])


def _encoder(tokenizer, end_id: int, plain_letters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _word_codes(tokenizer.value, plain_letters)
        for batch in slices(batches):
            data, starts, ends, first = _pieces(batch.column(1), plain_letters)
            ids, lengths = codes.lookup(data, starts, ends)
            ends = np.concatenate([[0], np.cumsum(lengths)])[first]
            counts = np.diff(ends)
            both = np.append(ids, np.int32(end_id))
            starts = np.stack([ends[:-1], np.full(len(counts), len(ids))], 1).ravel()
            sizes = np.stack([counts, np.ones(len(counts), np.int64)], 1).ravel()
            offsets = np.concatenate([[0], np.cumsum(counts + 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts + 1, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.array(spread(both, starts, sizes), pa.int32()))],
                ["doc_id", "n_tokens", "tokens"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text",
                      plain_letters: bool = False) -> None:
    """Encode every text and write the ids in ascending document order.

    ``tokenizer`` is the content of a tokenizers JSON file whose normalisation
    and splitting never reach across white space. ``end_id`` closes each
    document. ``plain_letters`` says that the tokenizer ignores case and takes
    letters by themselves and unaltered: runs of A-Z then go to its model
    directly, once for each distinct run. Null and empty texts have the end id
    only; documents without an id come first; rows that repeat an id follow one
    another.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoder(docs.sparkSession.sparkContext.broadcast(tokenizer), end_id, plain_letters),
                 "doc_id long, n_tokens long, tokens array<int>")
     .write.options(**FILE_LAYOUT).parquet(path))


def token_offsets(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, n_tokens, start): how many ids lie before each document. Reads
    the counts, not the tokens."""
    rows = spark.read.parquet(path).select(
        "doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"))
    order = Window.orderBy(F.col("least").asc_nulls_first(), "file")
    before = rows.groupBy("file").agg(
        F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least")).withColumn(
        "before", F.sum("total").over(order) - F.col("total"))
    running = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("running", F.coalesce(running, F.lit(0))).join(before, "file").select(
        "doc_id", "n_tokens", (F.col("before") + F.col("running")).alias("start"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column(1)
        flat = tokens.flatten().to_numpy().astype("<u4", copy=False).view(np.uint8).data
        ends = np.concatenate([[0], 4 * np.cumsum(tokens.value_lengths().to_numpy())]).tolist()
        sums = [crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sums, pa.int64())],
                                         ["doc_id", "ids_crc32"])


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, ids_crc32): checksum of each document's ids as little-endian
    unsigned 32-bit integers, read from the files."""
    return spark.read.parquet(path).select("doc_id", "tokens").mapInArrow(
        _checksums, "doc_id long, ids_crc32 long")
