"""A search index of the text lines: for every term, the lines that hold it and where."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import run_dir
from rillet.sources.tables import read_table

SLOTS = 32
#: Tasks that share the lines of one slot, so that a frequent term is spread.
SPREAD = 16
INDEX = "term string, line_id long, channel string, positions array<int>, slot int"

SEARCH_INDEX_SQL = r"""
WITH lines AS (SELECT DISTINCT line_id, channel, line FROM text_lines),
tokens AS (
  SELECT line_id, channel, unnest(string_split(line, ' ')) AS token,
         CAST(generate_subscripts(string_split(line, ' '), 1) - 1 AS INTEGER) AS position
  FROM lines)
SELECT term, line_id, channel, list(position ORDER BY position) AS positions
FROM (SELECT *, trim(lower(nfc_normalize(token)), '.,!?;:' || chr(13)) AS term FROM tokens)
WHERE term <> '' GROUP BY term, line_id, channel
"""


def plain_terms(line: str) -> Iterator[tuple[str, int]]:
    """The words of a line with their positions, in lower case and without
    punctuation around them; accents may be composed or not."""
    for position, token in enumerate(line.split(" ")):
        term = unicodedata.normalize("NFC", token).lower().strip(".,!?;:\r")
        if term:
            yield term, position


def _slot(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(SLOTS)).cast("int")


def text_search_index(spark: SparkSession, data_dir: str,
                      terms: Callable[[str], Iterable[tuple[str, int]]] = plain_terms,
                      out_dir: str | None = None) -> DataFrame:
    """Write the index and read it back. ``terms`` turns a line into any number of
    terms, each with its position.

    The index has a folder for each of ``SLOTS`` groups of terms, and its files are
    sorted by term; :func:`lines_with_term` reads only what can hold a term."""
    path = out_dir or run_dir(spark, "search-index")

    class Postings:
        def eval(self, line: str):
            found = defaultdict(set)
            for term, position in terms(line):
                found[term].add(position)
            for term, positions in found.items():
                yield term, sorted(positions)

    postings = F.udtf(Postings, returnType="term string, positions array<int>")
    lines = read_table(spark, data_dir, "text_lines", ["line_id", "channel", "line"]).dropDuplicates(["line_id"])
    found = lines.lateralJoin(postings(F.col("line").outer())).select(
        "term", "line_id", "channel", "positions", _slot(F.col("term")).alias("slot"))
    found.repartition("slot", F.pmod("line_id", F.lit(SPREAD))).sortWithinPartitions("slot", "term", "line_id") \
        .write.mode("errorifexists").partitionBy("slot").parquet(path)
    return spark.read.schema(INDEX).parquet(path).drop("slot")


def lines_with_term(spark: SparkSession, index: str, term: str) -> DataFrame:
    """The lines of an index folder that hold ``term``, and its positions."""
    return spark.read.schema(INDEX).parquet(index).where(
        (F.col("slot") == _slot(F.lit(term))) & (F.col("term") == term)).select("line_id", "channel", "positions")
