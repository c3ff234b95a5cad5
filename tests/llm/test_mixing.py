"""Mixing of sources against targets worked out one source at a time."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.llm.mixing import mix_sources, mixed_texts, permuted, source_targets


def _targets(sizes, weights, most):
    """Fill up the sources by weight until none is above its limit."""
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        weight = sum(w for s, w in weights.items() if s not in fixed)
        full = [s for s in sizes if s not in fixed and rest * weights[s] / weight > most * sizes[s]]
        if not full:
            return {s: fixed.get(s, rest * weights[s] / weight if weight else 0) for s in sizes}
        fixed |= {s: most * sizes[s] for s in full}


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up documents: a source with most words, small ones, empty and long texts.
    rng = np.random.default_rng(4)
    rows = [(i, ["big", "big", "big", "mid", None, "small"][i % 6 if i % 40 else 5], int(rng.integers(0, 400)))
            for i in range(1500) if i % 6 < 5 or i % 40 == 0]
    rows += [(9000, "mid", 30_000), (9001, "tiny", 7), (9002, "none", 0), (9003, "none", None), (9004, "big", -3)]
    return spark.createDataFrame(rows, "doc_id long, source string, size long").repartition(3)


WEIGHTS = {"big": 1.0, "mid": 2.0, "none": 5.0, "small": 5.0, "tiny": 2.0, None: 1.0}


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")


def test_mix_meets_its_targets(docs, weights):
    sizes = {}
    for r in docs.collect():
        sizes[r.source] = sizes.get(r.source, 0) + max(0, r.size or 0)
    expected = _targets(sizes, WEIGHTS, 3)
    stretches, targets = mix_sources(docs, weights, block=64, shard_words=20_000)
    assert {r.source: r.target for r in targets.collect()} == pytest.approx(expected)
    rows = stretches.collect()
    words = {s: 0 for s in sizes}
    uses = {r.doc_id: np.zeros(max(0, r.size or 0), int) for r in docs.collect()}
    for r in rows:
        words[r.source] += r.length
        assert r.start >= 0 and r.start + r.length <= len(uses[r.doc_id])
        uses[r.doc_id][r.start:r.start + r.length] += 1
    for source, target in expected.items():
        assert abs(words[source] - target) <= 64
    assert max(u.max() for u in uses.values() if len(u)) <= 3
    shards = {r.shard for r in rows}
    assert len(shards) == round(sum(sizes.values()) / 20_000)
    in_big = [sum(r.length for r in rows if r.shard == s and r.source == "mid") for s in shards]
    assert min(in_big) > 0.5 * max(in_big)
    again, _ = mix_sources(docs.repartition(7), weights, block=64, shard_words=20_000)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_odd_mixes(spark, docs, weights):
    stretches, targets = mix_sources(docs.where("false"), weights)
    assert (stretches.count(), targets.count()) == (0, 0)
    stretches, targets = mix_sources(docs.where("source = 'none'"), weights)
    assert stretches.count() == 0 and targets.first().target == 0
    twice = spark.createDataFrame([(1, "a", 5, "x")] * 2, "doc_id long, source string, size long, block string")
    stretches, _ = mix_sources(twice, spark.createDataFrame([("a", 1)], "source string, weight int"))
    assert sorted((r.start, r.length) for r in stretches.collect()) == [(0, 5), (0, 5)]


def test_mixed_texts(spark):
    table = spark.createDataFrame([(1, "a b\nc  d e", "s"), (2, "f", "s")], "doc_id long, text string, source string")
    sized = table.withColumn("size", F.when(F.col("doc_id") == 1, 5).otherwise(1))
    stretches, _ = mix_sources(sized, spark.createDataFrame([("s", 1)], "source string, weight int"), block=2)
    assert sorted(" ".join(r.text for r in mixed_texts(table, stretches).collect()).split()) == list("abcdef")


def test_permutations():
    for size in (1, 2, 5, 64, 1000):
        full = np.full(size, size)
        turns = [permuted(np.arange(size), full, np.full(size, key, np.uint64)).tolist() for key in (1, 2)]
        assert all(sorted(t) == list(range(size)) for t in turns)
        assert size < 64 or turns[0] != turns[1]
