"""Language identification from several kinds of evidence.

Bayes' rule combines how likely a text's letter sequences are in each language
with the language that its markup declares, the ending of its address and what
its host and domain otherwise hold. How far each of these can be trusted is
counted over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.storage import store
from rillet.llm.tokens import LOWER_WORDS, slices, text_buffer

#: Hash bits of three-byte sequences, and how many sequences of a text count:
#: neighbouring ones are not independent, so more would feign certainty.
TABLE_BITS, MOST_EVIDENCE = 16, 60
#: Labelled texts per language to learn from.
SAMPLE_ROWS = 1000
#: Documents' worth of weight that a domain's mix has in its hosts' mixes, and
#: the mix of all documents in a domain's.
PRIOR_WEIGHT = 5.0


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed three-byte sequences of all texts, and the text of each."""
    raw, at = text_buffer(column)
    data = np.frombuffer(raw.translate(LOWER_WORDS), np.uint8).astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(at))
    letter = (data >= 0x61) & (data <= 0x7A) | (data >= 0x80)
    keep = (owner[:-2] == owner[2:]) & letter[1:-1]
    return (codes[keep] >> np.uint32(32 - TABLE_BITS)).astype(np.int64), owner[:-2][keep]


def _count_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        codes, owner = _sequences(batch.column(1))
        for language in set(batch.column(0).to_pylist()):
            own = np.array([x == language for x in batch.column(0).to_pylist()])
            found, counts = np.unique(codes[own[owner]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found), pa.array(counts)],
                ["language", "code", "uses"])


def fit_languages(labelled: DataFrame, text_col: str = "text", language_col: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihoods of letter sequences in each; the last
    row stands for text of no known language. About ``sample_rows`` texts per
    language are counted, chosen by hash."""
    rows = labelled.select(F.col(language_col).cast("string").alias("language"),
                           F.col(text_col).alias("text")).where("language is not null and text is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("language").count().collect()}
    names = sorted(sizes)
    # the share of hash values that keeps about sample_rows texts of a language
    share = F.coalesce(*(F.when(F.col("language") == n, F.lit(sample_rows / sizes[n])) for n in names),
                       F.lit(0.0))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    found = sample.mapInArrow(_count_sequences, "language string, code long, uses long").groupBy(
        "language", "code").agg(F.sum("uses").alias("uses")).toPandas()
    counts = np.full((len(names) + 1, 1 << TABLE_BITS), 0.1)
    row = np.searchsorted(np.array(names, dtype=object), found["language"].to_numpy(object)) if names else 0
    np.add.at(counts, (row, found["code"].to_numpy(np.int64)), found["uses"].to_numpy(float))
    return names, np.log(counts / counts.sum(axis=1)[:, None]).astype(np.float32)


def _likelihoods(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value
        for batch in slices(batches):
            codes, owner = _sequences(batch.column(batch.num_columns - 1))
            rows = batch.num_rows
            count = np.bincount(owner, minlength=rows)
            sums = np.stack([np.bincount(owner, row[codes], minlength=rows) for row in table], 1)
            scores = sums / np.maximum(count, 1)[:, None] * np.minimum(count, MOST_EVIDENCE)[:, None]
            offsets = np.arange(rows + 1) * len(table)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(count, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(scores.ravel()))],
                [*batch.schema.names[:-1], "letters", "scores"])
    return run


def _shares(scores: Column) -> Column:
    """Probabilities in proportion to the exponentials of ``scores``."""
    weights = F.transform(scores, lambda s: F.exp(s - F.array_max(scores)))
    return F.transform(weights, lambda w: w / F.aggregate(weights, F.lit(0.0), lambda a, b: a + b))


def _sums(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Expected number of documents of each language per value of ``key``."""
    totals = rows.groupBy(key).agg(*(F.sum(F.get("text_shares", F.lit(i))).alias(f"n{i}") for i in range(size)))
    return totals.select(key, F.array(*(f"n{i}" for i in range(size))).alias("n"))


def _mix(counts: Column, prior: Column) -> Column:
    """Language shares of a group, smoothed towards those of its parent."""
    total = F.aggregate(counts, F.lit(PRIOR_WEIGHT), lambda a, b: a + b)
    return F.zip_with(counts, prior, lambda n, p: (n + PRIOR_WEIGHT * p) / total)


def identify_languages(docs: DataFrame, languages: tuple[list[str], np.ndarray], id_col: str,
                       text_col: str = "text", declared_col: str | None = None,
                       host_col: str | None = None) -> DataFrame:
    """The most likely language of every document.

    ``languages`` comes from ``fit_languages``. ``declared_col`` holds the
    language that markup or metadata declares, ``host_col`` the host of the
    address; its last label is the suffix, its last two are the domain. Absent
    or null evidence has no effect of its own.

    Returns one row per document: doc_id, language and probability. Language is
    null for texts without letters and for those more like random letters than
    like any known language, so for all texts if ``languages`` names none.
    Probability is null only for texts without letters.
    """
    names, table = languages
    size = len(table)
    host = F.lower(F.col(host_col)) if host_col else F.lit(None)
    labels = F.split(host, r"\.")
    evidence = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.substring(F.lower(F.col(declared_col)), 1, 2) if declared_col else F.lit(None),
                   F.lit("")).alias("declared"),
        F.coalesce(F.element_at(labels, -1), F.lit("")).alias("suffix"),
        F.coalesce(F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), "."),
                   F.lit("")).alias("domain"),
        F.coalesce(host, F.lit("")).alias("host"), F.col(text_col).alias("text"))
    schema = "doc_id long, declared string, suffix string, domain string, host string, letters long, scores array<double>"
    model = docs.sparkSession.sparkContext.broadcast(table)
    scored, _ = store(evidence.mapInArrow(_likelihoods(model), schema), "likelihoods")
    rows = scored.withColumn("text_shares", _shares(F.col("scores")))

    everything = _sums(rows.withColumn("all", F.lit(1)), "all", size).first()
    overall = np.array(everything["n"] if everything else [0.0] * size) + 1
    uniform = F.array(*(F.lit(float(x)) for x in overall / overall.sum()))
    domains = _sums(rows, "domain", size).select("domain", _mix(F.col("n"), uniform).alias("domain_mix"))
    hosts = rows.select("host", "domain").distinct().join(_sums(rows, "host", size), "host").join(
        domains, "domain").select("host", _mix(F.col("n"), F.col("domain_mix")).alias("host_mix"))

    def trust(key: str) -> DataFrame:
        # how often a language's documents have this value, against all documents
        spread = F.array(*(F.lit(float(x)) for x in overall))
        share = F.aggregate("n", F.lit(1.0), lambda a, b: a + b) / float(overall.sum())
        return _sums(rows, key, size).select(key, F.zip_with("n", spread, lambda n, all_: F.log(
            (n + share) / (all_ + 1) / share)).alias(f"{key}_trust"))

    fused = (scored.join(hosts, "host").join(trust("declared"), "declared").join(trust("suffix"), "suffix"))
    total = F.transform("scores", lambda s, i: s + F.log(F.get("host_mix", i)) + F.when(
        F.col("declared") != "", F.get("declared_trust", i)).otherwise(0.0) + F.when(
        F.col("suffix") != "", F.get("suffix_trust", i)).otherwise(0.0))
    best = F.array_max(F.transform("p", lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    known = F.array(*(F.lit(n) for n in names), F.lit(None).cast("string"))
    return (fused.withColumn("p", _shares(total)).withColumn("best", best)
            .select("doc_id", F.when(F.col("letters") > 0, F.get(known, F.col("best.i"))).alias("language"),
                    F.when(F.col("letters") > 0, F.col("best.p")).alias("probability")))


def page_evidence(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Adds text (without markup), declared (the markup's language) and host."""
    html = F.col(html_col)
    hidden = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return (pages.withColumn("text", F.regexp_replace(html, hidden, " "))
            .withColumn("declared", F.nullif(F.regexp_extract(
                html, r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]+)""", 1), F.lit("")))
            .withColumn("host", F.nullif(F.regexp_extract(
                url_col, r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))))
