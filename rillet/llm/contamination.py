"""Benchmark passages in training documents, by a positional inverted index.

The index holds, for every term of the benchmark and every document, the word
numbers at which the term stands. A phrase is looked up from its rarest terms:
their lists, shifted by the term's place in the phrase, give the few places
where it could start; only these are checked against the lists of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.llm.filters import key_filter, passes
from rillet.llm.storage import store
from rillet.llm.tokens import ALNUM_WORDS, hashed_words, slices


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms, first = hashed_words(batch.column(1), ALNUM_WORDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.ListArray.from_arrays(pa.array(first, pa.int32()),
                                                       pa.array(terms.view(np.int64)))],
            ["item_id", "terms"])


def _postings(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, first = hashed_words(batch.column(1), ALNUM_WORDS)
            terms, counts = words.view(np.int64), np.diff(first)
            row = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(terms)) - first[row]
            hit = passes(wanted, words)
            terms, row, place = terms[hit], row[hit], place[hit]
            order = np.lexsort((terms, row))
            terms, row, place = terms[order], row[order], place[order]
            new = np.flatnonzero(np.concatenate(
                [[True], (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])])) if len(terms) else []
            # the length of each document is kept as the posting of no term
            ids = pa.concat_arrays([batch.column(0).take(pa.array(row[new])), batch.column(0)])
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(terms[new]), pa.nulls(len(counts), pa.int64())]), ids,
                 pa.ListArray.from_arrays(
                     pa.array(np.concatenate([new, len(terms) + np.arange(len(counts) + 1)]), pa.int32()),
                     pa.array(np.concatenate([place, counts]), pa.int32()))],
                ["term", "doc_id", "places"])
    return run


def item_terms(items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, length, place, term): the hashed words of each item."""
    words = items.select(F.col(id_col).cast("string").alias("item_id"),
                         F.col(text_col).alias("text")).where("item_id is not null")
    return words.mapInArrow(_terms, "item_id string, terms array<long>").select(
        "item_id", F.size("terms").alias("length"), F.posexplode("terms").alias("place", "term"))


def positional_index(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Write the index of the documents for the terms of ``items`` and read it
    back: (term, doc_id, places), and for each document a row without a term
    that holds its number of words. Terms are told apart by a filter of bounded
    size, so the index may hold a few more."""
    wanted = key_filter(items.select("term").distinct())
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return store(texts.mapInArrow(
        _postings(wanted), "term long, doc_id long, places array<int>"), "index")[0]


def rarest_terms(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """For every window of each item its rarest term: (item_id, length, place,
    term). Windows with a term that no document has are left out."""
    counts = index.where("term is not null").groupBy("term").agg(
        F.sum(F.size("places")).alias("uses"))
    ahead = Window.partitionBy("item_id").orderBy("place").rowsBetween(0, window - 1)
    return (items.join(counts, "term", "left")
            .withColumn("least", F.min(F.struct(
                F.coalesce("uses", F.lit(0)).alias("uses"), "place", "term")).over(ahead))
            .where(f"place = 0 or place <= length - {window}").where("least.uses > 0")
            .select("item_id", "length", "least.place", "least.term").distinct())


def phrase_matches(index: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """Where documents hold ``window`` consecutive words of an item, or all of
    a shorter one: (doc_id, item_id, places), the word numbers covered."""
    rare, _ = store(rarest_terms(index, items, window), "rare_terms")
    starts = (index.join(rare, "term")
              .select("doc_id", "item_id", F.explode(F.transform(
                  "places", lambda p: p - F.col("place"))).alias("offset")).distinct())
    expected = starts.join(items, "item_id").where("offset + place >= 0")
    hits = (index.join(expected, ["doc_id", "term"])
            .where(F.array_contains("places", F.col("offset") + F.col("place")))
            .groupBy("doc_id", "item_id", "offset", "length")
            .agg(F.sort_array(F.collect_set("place")).alias("found")))
    # a place minus its number in the list is the same for consecutive places
    run = hits.select("doc_id", "item_id", "offset", "length",
                      F.posexplode("found").alias("i", "place")).groupBy(
        "doc_id", "item_id", "offset", "length", (F.col("place") - F.col("i")).alias("run")).agg(
        F.min("place").alias("low"), F.max("place").alias("high"))
    return (run.where(F.col("high") - F.col("low") + 1 >= F.least(F.lit(window), "length"))
            .select("doc_id", "item_id", F.explode(F.sequence(
                F.col("offset") + F.col("low"), F.col("offset") + F.col("high"))).alias("place"))
            .groupBy("doc_id", "item_id").agg(F.collect_set("place").alias("places")))


def proximity_matches(index: DataFrame, items: DataFrame, within: int = 30) -> DataFrame:
    """Documents that hold every term of an item near one place, in any order:
    (doc_id, item_id, place), the place of the item's rarest term that has all
    others at most ``within`` words away."""
    longest = items.agg(F.max("length")).first()[0] or 1
    rare, _ = store(rarest_terms(index, items, longest).where("place is not null"), "rare_terms")
    rare = rare.groupBy("item_id").agg(F.min("term").alias("term"))
    centres = index.join(rare, "term").select("doc_id", "item_id", F.explode("places").alias("centre"))
    terms = items.select("item_id", "term").distinct()
    needed = terms.groupBy("item_id").agg(F.count("*").alias("needed"))
    near = F.exists("places", lambda p: F.abs(p - F.col("centre")) <= within)
    return (index.join(centres.join(terms, "item_id"), ["doc_id", "term"]).where(near)
            .groupBy("doc_id", "item_id", "centre").agg(F.count("*").alias("found"))
            .join(needed, "item_id").where("found = needed")
            .select("doc_id", "item_id", F.col("centre").alias("place")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text", item_col: str = "item_id",
                           item_text_col: str = "text", window: int = 13,
                           share: float = 0.05) -> DataFrame:
    """How much of each document is text of benchmark items.

    Returns one row per document: doc_id, n_words, n_hit (words inside a phrase
    of ``window`` words that an item has too; an item of fewer words is one
    phrase), item_ids (sorted) and contaminated (a hit, and hits are at least
    ``share`` of the words). Words are runs of letters, digits and non-ASCII
    characters, A-Z lower-cased. Null texts have no words and match nothing.
    Rows that repeat an id count as one document.
    """
    items, _ = store(item_terms(benchmark, item_col, item_text_col).distinct(), "items")
    index = positional_index(docs, items, id_col, text_col)
    matches = phrase_matches(index, items, window)
    found = matches.groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    lengths = index.where("term is null").select("doc_id", F.col("places")[0].cast("long").alias("n_words"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return lengths.join(found, "doc_id", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((hit > 0) & (hit >= F.col("n_words") * F.lit(share).cast("decimal(9,8)"))).alias("contaminated"))
