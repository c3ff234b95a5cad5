"""Operators and sinks that run functions of the caller."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.operators import scan
from rillet.operators.callbacks import cogroup_sessions, ordered_fold, two_sides
from rillet.plans import feeds, scores
from rillet.sinks.ledger import LineWriter, deliver_once
from rillet.streaming import jobs


def alarms_one_by_one(rows, target, limit):
    """(key, alarm, seq, level, records) of records (key, time, seq, score)."""
    found, state = [], {}
    for key, _, seq, score in sorted(rows, key=lambda r: (r[1], r[2])):
        level, number, records = state.get(key, (0, 0, 0))
        level = level if score is None else max(0, level + score - target)
        state[key] = (level, number, records + 1)
        if level > limit:
            found.append((key, number + 1, seq, level, records + 1))
            state[key] = (0, number + 1, 0)
    return found


@pytest.mark.parametrize("target,limit", [(50, 100), (20, 0)])
def test_drift_alarms(spark, odd_dir, target, limit):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/score_records.parquet").select(
        "key", F.unix_micros("arrival_ts"), "seq", "score").collect()]
    expected = alarms_one_by_one(rows, target, limit)
    got = scores.score_drift_alarms(spark, odd_dir, target, limit)
    assert sorted(map(tuple, got.collect())) == sorted(expected) and expected


def test_fold_of_one_dominant_key_over_many_batches(spark):
    # A made-up key with nearly all rows, in more Arrow batches than one.
    rows = spark.range(60_000).select(F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).alias("key"),
                                      (-F.col("id")).alias("at"), (F.col("id") % 7).alias("score"))

    def running(state, row):
        return (state[0] + 1, state[1] + row.score), [(state[0] + 1, state[1] + row.score)]

    got = ordered_fold(rows, ["key"], ["at"], ["score"], (100, 0), running, "n long, total long")
    last = got.groupBy("key").agg(F.count("*").alias("rows"), F.max("n").alias("n"), F.max("total").alias("total"))
    big = last.where("key is null").first()
    assert (big.rows, big.n) == (59_400, 59_500)  # the seed counts
    assert big.total == sum(i % 7 for i in range(60_000) if i % 100)
    assert last.count() == 601


def test_cogroup_functions_get_both_sides_in_order(spark, odd_dir):
    assigned = feeds.sessions(feeds._feeds(spark, odd_dir))

    def sides(lefts, rights):
        rights = [r.session_pos for r in rights]
        lefts = [r.session_pos for r in lefts]
        yield lefts, rights

    got = cogroup_sessions(assigned, ["word"], "side", ["session_pos"], sides, "l array<long>, r array<long>")
    expected = {}
    for r in assigned.collect():
        expected.setdefault((r.word, r.session_no), {"L": [], "R": []})[r.side].append(r.session_pos)
    assert {(r.word, r.session_no): (r.l, r.r) for r in got.collect()} == {
        k: (sorted(v["L"]), sorted(v["R"])) for k, v in expected.items()}


def test_two_sides_hold_only_what_one_is_ahead():
    read = []

    def rows():
        for i in range(1000):
            read.append(i)
            yield i
    evens, odds = two_sides(rows(), lambda i: i % 3, 0, 1)
    for k, (a, b) in enumerate(zip(evens, odds)):
        assert (a, b) == (3 * k, 3 * k + 1) and len(read) <= 3 * k + 2


def stops_once(path, word):
    """A writer that fails for one word as long as a file is missing, which it
    then makes."""
    class StopsOnce(LineWriter):
        def process(self, row):
            if row.word == word and not os.path.exists(f"{path}.stopped"):
                open(f"{path}.stopped", "w").close()
                raise ValueError("stopped for the test")
            super().process(row)
    return StopsOnce(path)


def messages(path):
    return sorted(line.split("\t")[0] for file in glob.glob(f"{path}/*.txt") for line in open(file, newline="\n"))


def test_alerts_come_once_across_a_stop(spark, odd_dir, tmp_path):
    words = [r.word for r in jobs.word_alerts(spark, odd_dir, 3, out_dir=str(tmp_path / "whole")).collect()]
    assert sorted(words) == messages(tmp_path / "whole/messages") and len(set(words)) == len(words) > 5
    handler = stops_once(str(tmp_path / "sent"), random.Random(2).choice(words))
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.word_alerts(spark, odd_dir, 3, handler, str(tmp_path / "cut"))
    for _ in range(2):  # the second run resumes, the third finds nothing new
        again = jobs.word_alerts(spark, odd_dir, 3, handler, str(tmp_path / "cut"))
        assert sorted(r.word for r in again.collect()) == sorted(words) == messages(tmp_path / "sent")


def test_rows_are_delivered_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("a", 1), (None, 1)], "word string, n int")
    for _ in range(2):
        deliver_once(rows, ["word", "n"], LineWriter(str(tmp_path / "out")), str(tmp_path / "ledger"))
    assert messages(tmp_path / "out") == ["", "a", "a"]


@pytest.mark.parametrize("most_rows", [3, 50])
def test_accumulators_merge_partial_results(spark, odd_dir, monkeypatch, most_rows):
    monkeypatch.setattr(scan, "MOST_ROWS", most_rows)
    assert_same(scores.score_streaks(spark, odd_dir), duck(odd_dir), scores.SCORE_STREAKS_SQL)
