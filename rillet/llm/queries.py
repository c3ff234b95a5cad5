"""Corpus queries over a folder of tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm import (bpe, contamination, curve, jaccard, language, line_runs, mixing, passages,
                        quality, token_files, vectors)
from rillet.llm.storage import store
from rillet.operators.scan import null_safe_join
from rillet.session import run_dir
from rillet.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by three-word shingle sets that are 90 % alike."""
    return jaccard.near_duplicates(read_table(spark, data_dir, "documents", spread=False),
                                   width=3, percent=90)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without words of 20-word passages that appear earlier."""
    cut = passages.drop_repeated_passages(
        read_table(spark, data_dir, "documents", spread=False), size=20)
    return cut.select("doc_id", "n_words", "n_removed",
                      F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token files of the documents, read back: place, size and checksum."""
    path = run_dir(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, data_dir, "documents", spread=False), path,
        tokenizer_file("word_bpe_49k.json"), end_id=2, plain_letters=True)
    return token_files.token_offsets(spark, path).join(
        token_files.token_checksums(spark, path), "doc_id").select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of equal label linked at a cosine of 0.98."""
    return vectors.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings", spread=False), cosine=0.98)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that repeat 13-word phrases of the benchmark items."""
    found = contamination.contaminated_documents(
        read_table(spark, data_dir, "documents", spread=False),
        read_table(spark, data_dir, "benchmark", spread=False), window=13, share=0.05)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document. A third of the ids is held out: their
    labels are never learnt, so they show how good the scores are."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"], spread=False)
    return quality.score_texts(docs, labels.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of the documents, along a curve through language, source
    and length. Copies of a text are placed where the first of them belongs."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    text = F.coalesce("text", F.lit("")).cast("binary")
    facts, _ = store(docs.select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32")), "facts")
    place, copies = ["lang", "source", "n_chars"], ["text_crc32", "size"]
    first = facts.groupBy(*copies).agg(F.min_by(F.struct(*place), "doc_id").alias("first"))
    together, _ = store(facts.drop(*place).join(first, copies).select(
        "doc_id", *copies, "first.*"), "placed_facts")
    placed = curve.curve_shards(together, "doc_id", place, 16,
                                content_col="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    cut = line_runs.drop_common_lines(read_table(spark, data_dir, "documents", spread=False),
                                      least_docs=10, least_chars=1)
    kept = F.coalesce("kept_text", F.lit("")).cast("binary")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def document_byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document, decoded again."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"], spread=False)
    decoded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the web pages, from text, markup, address and host."""
    docs = read_table(spark, data_dir, "documents", ["text", "lang"], spread=False)
    pages = language.page_evidence(read_table(spark, data_dir, "pages", spread=False))
    return language.identify_languages(
        pages, language.fit_languages(docs), "page_id", declared_col="declared",
        host_col="host").withColumnRenamed("doc_id", "page_id")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of the sources takes. The sources weigh
    5, 2 and 1 in turn, in the order of their names."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"], spread=False)
    sized, _ = store(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0)).cast("long").alias("size")), "words")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    weights = sized.select("source").distinct().select(
        "source", F.when(turn == 1, 5).when(turn == 2, 2).otherwise(1).alias("weight"))
    stretches, targets = mixing.mix_sources(sized, weights)
    taken = stretches.groupBy("doc_id").agg(F.sum("length").alias("taken"))
    return null_safe_join(sized, targets, ["source"]).join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
