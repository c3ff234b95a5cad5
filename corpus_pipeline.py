"""Prepares the documents of a folder of tables for language-model training.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
written before the next one reads it. All but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import bpe, contamination, jaccard, language, line_runs
from rillet.llm.queries import tokenizer_file
from rillet.llm.storage import store
from rillet.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not among the rejected ones; rows without an id
    cannot be judged and stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are in no known language or have no letters.

    Languages are known from the documents that name theirs. If none does, no
    language can be told from another, and only documents without letters are
    left out."""
    languages = language.fit_languages(docs)
    found = language.identify_languages(docs, languages, "doc_id", declared_col="lang", host_col="source")
    names, _ = languages
    return _without(docs, found.where("language is null" if names else "probability is null"))


def without_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that ten or more documents share out of all but one of them,
    and leave out documents that had no other lines."""
    cut = line_runs.drop_common_lines(docs.select("doc_id", "text"), least_docs=10, keep_one=True)
    changed = cut.where("n_dropped > 0").select("doc_id", "kept_text").dropDuplicates(["doc_id"])
    both = docs.alias("own").join(changed.alias("cut"), F.col("own.doc_id") == F.col("cut.doc_id"), "left")
    new = {"text": F.col("cut.kept_text"), "n_chars": F.length("cut.kept_text").cast(docs.schema["n_chars"].dataType)}
    return both.where("cut.doc_id is null or cut.kept_text is not null").select(*(
        F.when(F.col("cut.doc_id").isNotNull(), new[c]).otherwise(F.col(f"own.`{c}`")).alias(c) if c in new
        else F.col(f"own.`{c}`") for c in docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = jaccard.near_duplicates(docs)
    return _without(docs, groups.where("doc_id != component_id"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold passages of benchmark items."""
    found = contamination.contaminated_documents(
        docs, read_table(spark, data_dir, "benchmark", spread=False))
    return _without(docs, found.where("contaminated"))


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decoded = bpe.decode_ids(bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return decoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language", known_language),
    ("lines", without_common_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents", spread=False)
    for name, stage in STAGES:
        docs, _ = store(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
