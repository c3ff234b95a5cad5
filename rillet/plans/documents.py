"""Jobs over the documents table: lines, word totals, running word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.scan import RowCount, ordered_scan
from rillet.operators.words import explode_lines, explode_tokens, word_totals
from rillet.sources.tables import read_table

# Expected-result SQL (DuckDB): documents split into lines, lines into words.
DOCUMENT_LINES_SQL = """
SELECT doc_id, CAST(generate_subscripts(string_split(text, chr(10)), 1) - 1 AS INTEGER) AS line_no,
       unnest(string_split(text, chr(10))) AS line
FROM documents WHERE text IS NOT NULL
"""

_DOC_TOKENS_EXPR = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                    "ELSE string_split(rtrim(line, ' '), ' ') END")
DOCUMENT_TOKENS_SQL = f"""
SELECT doc_id, line_no, CAST(generate_subscripts({_DOC_TOKENS_EXPR}, 1) - 1 AS INTEGER) AS token_no,
       unnest({_DOC_TOKENS_EXPR}) AS word
FROM ({DOCUMENT_LINES_SQL})
"""

WORD_COUNT_DOCUMENTS_SQL = f"SELECT word, count(*) AS cnt FROM ({DOCUMENT_TOKENS_SQL}) GROUP BY word"

DOCUMENT_WORD_RUNNING_COUNT_SQL = f"""
SELECT doc_id, line_no, token_no, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, line_no, token_no) AS running_count
FROM ({DOCUMENT_TOKENS_SQL})
"""


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document split into its line-feed-delimited lines, numbered from 0."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return explode_lines(docs, "text", ["doc_id"]).select(
        "doc_id", F.col("line_no").cast("int"), "line")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = document_lines(spark, data_dir)
    return explode_tokens(lines, "line", ["doc_id", "line_no"], pos="token_no")


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every word over all documents (lines, then words
    split on single spaces)."""
    return word_totals(document_tokens(spark, data_dir))


def document_word_running_count(spark: SparkSession, data_dir: str,
                                docs_per_bucket: int | None = None) -> DataFrame:
    """Running count of each word in (doc_id, line_no, token_no) order, one row
    per occurrence. A very frequent word is counted in ranges of documents, in
    many tasks, then offset by the counts of earlier ranges; ``docs_per_bucket``
    cuts all words into such ranges.
    Document ids are unique, so the order has no ties and a plain row count
    per (word, range) suffices."""
    tokens = document_tokens(spark, data_dir)
    bucket = None if docs_per_bucket is None else F.floor(F.col("doc_id") / F.lit(docs_per_bucket)).cast("long")
    out = ordered_scan(tokens, ["word"], ["doc_id", "line_no", "token_no"], bucket,
                       [RowCount("running_count")])
    return out.select("doc_id", "line_no", F.col("token_no").cast("int"), "word", "running_count")
