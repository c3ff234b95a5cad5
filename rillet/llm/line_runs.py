"""Removal of lines that many documents share, with levelled runs of counts.

A run is a sorted table of line hashes and the number of documents that have
each. Every batch of documents is checked against the runs so far: lines
already known to be common are left out, and the rest become a new run. Runs of
one level are merged into one of the next level once there are ``FANOUT``.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import drop, store

FANOUT, BATCHES = 3, 4
_STRIPPED = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """A line without white space at its ends, A-Z lower-cased."""
    bare = F.btrim(line, F.lit(_STRIPPED))
    ascii_only = F.octet_length(bare) == F.length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


class LineRuns:
    """Counts of documents per line, kept as levels of sorted runs."""

    def __init__(self, common: int):
        self.common = common
        self.levels: list[list[tuple[DataFrame, str]]] = [[]]

    def _merged(self, runs: list[tuple[DataFrame, str]]) -> DataFrame:
        rows = runs[0][0]
        for run, _ in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.min("first").alias("first"))

    def common_lines(self) -> DataFrame | None:
        """(h1, h2, first) of the lines that at least ``common`` documents have;
        first is the smallest id among the documents that were counted."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).where(F.col("docs") >= self.common).drop("docs") if runs else None

    def add(self, lines: DataFrame) -> None:
        """Count a batch of (doc_id, h1, h2): lines that are not common yet."""
        known = self.common_lines()
        fresh = lines.join(known, ["h1", "h2"], "left_anti") if known is not None else lines
        counts = fresh.select("doc_id", "h1", "h2").distinct().groupBy("h1", "h2").agg(
            F.count("*").alias("docs"), F.min("doc_id").alias("first"))
        self._put(0, counts)

    def _put(self, level: int, counts: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(store(counts.sortWithinPartitions("h1", "h2"), "line_run"))
        if len(self.levels[level]) == FANOUT:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._merged(runs))
            for run in runs:
                drop(*run)


def drop_common_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least_docs: int = 10, least_chars: int = 1, keep_one: bool = False,
                      batches: int = BATCHES) -> DataFrame:
    """Remove lines that at least ``least_docs`` documents have: everywhere, or
    with ``keep_one`` from all but one of the documents.

    Returns one row per document: doc_id, n_lines, n_dropped and kept_text, the
    other lines joined by newlines (null if no line is left). Lines are equal
    if they are after stripping white space and lower-casing A-Z; those shorter
    than ``least_chars`` characters then always stay. A null text counts as one
    empty line. Rows that repeat an id count as one document but are returned
    each; a document without an id keeps its lines.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    row = F.xxhash64("text")
    keys = F.transform(F.split("text", "\n"), line_key)
    hashes = F.transform(keys, lambda k: F.when(F.length(k) >= max(1, least_chars), F.struct(
        F.xxhash64(k).alias("h1"), F.xxhash64(F.lit(1), k).alias("h2"))))
    lines, _ = store(texts.where("doc_id is not null").select(
        "doc_id", row.alias("row"), F.posexplode(hashes).alias("i", "h")).select(
        "doc_id", "row", "i", "h.h1", "h.h2"), "lines")

    runs = LineRuns(least_docs)
    long_enough = lines.where("h1 is not null")
    for batch in range(batches):
        runs.add(long_enough.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))

    shared = long_enough.join(runs.common_lines(), ["h1", "h2"])
    flags = ((shared.where("doc_id != first") if keep_one else shared).groupBy("doc_id", "row")
             .agg(F.collect_set("i").alias("found")))
    return _without(texts.withColumn("row", row).join(flags, ["doc_id", "row"], "left"))


def _without(marked: DataFrame) -> DataFrame:
    """Drop the lines whose numbers are in ``found``: the lines from one found
    number to the next are sliced out, so long texts take linear time."""
    lines = F.split("text", "\n")
    found = F.array_sort(F.coalesce("found", F.array().cast("array<int>")))
    ends = F.concat(found, F.array(F.size("lines")))
    starts = F.concat(F.array(F.lit(-1)), F.col("cut"))
    pieces = F.flatten(F.zip_with(starts, ends, lambda a, b: F.slice("lines", a + 2, b - a - 1)))
    kept = F.when(F.size("cut") == 0, F.col("text")).when(
        F.size("cut") < F.size("lines"), F.array_join(pieces, "\n"))
    return marked.withColumn("lines", lines).withColumn("cut", found).select(
        "doc_id", F.size("lines").cast("long").alias("n_lines"),
        F.size("cut").cast("long").alias("n_dropped"), kept.alias("kept_text"))
