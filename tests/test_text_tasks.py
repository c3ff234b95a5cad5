"""Counts over much text: the number of tasks follows the text."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.operators import words
from rillet.plans import text_lines
from rillet.session import work_root


@pytest.fixture
def many_lines(tmp_path, monkeypatch):
    """Made-up lines out of order, some delivered twice and many at the same second."""
    rows = [(i, f"c{i % 3}", i // 40, f"a w{i % 7}  a v{i}" if i % 11 else "") for i in range(400)]
    rows = rows[::-1] + rows[::9]
    line_id, channel, at, line = zip(*rows)
    pq.write_table(pa.table({"line_id": line_id, "channel": channel, "line": line, "arrival_ts": pa.array(
        [t * 1_000_000 for t in at], pa.timestamp("us", "UTC"))}), tmp_path / "text_lines.parquet")
    monkeypatch.setattr(words, "TASK_TEXT", 200)
    return str(tmp_path), -(-sum(len(r[3]) for r in rows) // 200)


@pytest.mark.parametrize("seconds", [None, 3])
def test_running_counts_use_more_tasks_for_more_text(spark, many_lines, seconds):
    folder, tasks = many_lines
    got = text_lines.repeated_words(spark, folder, seconds)
    assert_same(got, duck(folder), text_lines.REPEATED_WORDS_SQL)
    assert got.rdd.getNumPartitions() == tasks > 20
    assert_same(text_lines.running_counts_text_export(spark, folder, bucket_seconds=seconds), duck(folder),
                text_lines.RUNNING_COUNTS_TEXT_EXPORT_SQL)


def test_running_counts_deal_lines_evenly_and_write_no_copy(spark, many_lines):
    folder, tasks = many_lines
    stored = os.listdir(work_root(spark).removeprefix("file:"))
    got = text_lines.word_running_counts(spark, folder)
    rows = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert len(rows) == tasks and max(rows) < 3 * sum(rows) / tasks
    assert os.listdir(work_root(spark).removeprefix("file:")) == stored


def test_running_counts_read_and_shuffle_the_lines_once(spark, many_lines):
    folder, _ = many_lines
    got = text_lines.word_running_counts(spark, folder)
    got.collect()
    plan = got._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan") == 1 and plan.count("ReusedExchange") == 1


@pytest.mark.parametrize("seconds", [None, 2])
def test_running_counts_of_odd_lines(spark, monkeypatch, seconds):
    monkeypatch.setattr(words, "TASK_TEXT", 4)
    at = [dt.datetime(2024, 1, 1, 0, 0, s) for s in range(6)] + [None, None]
    rows = [(4, at[4], "a  b "), (None, at[3], "b a"), (1, at[6], "a c"), (2, at[1], None), (2, at[2], "   "),
            (3, at[2], ""), (4, at[4], "a  b "), (None, at[7], "a"), (5, at[5], "\ta a")]
    lines = spark.createDataFrame(rows, "line_id long, arrival_ts timestamp, line string")
    seen, expected = Counter(), []
    for line_id, _, line in sorted(rows, key=lambda r: (r[1] is not None, r[1] or at[0], r[0] is not None, r[0] or 0)):
        found = [] if line is None else line.rstrip(" ").split(" ") if line.strip(" ") or not line else []
        for pos, word in enumerate(found):
            seen[word] += 1
            expected.append((line_id, pos, word, seen[word]))
    got = [tuple(r) for r in text_lines.running_counts(lines, seconds).collect()]
    assert Counter(got) == Counter(expected)
    assert text_lines.running_counts(lines.limit(0), seconds).collect() == []


def test_word_pairs_use_more_tasks_for_more_text(spark, many_lines):
    folder, tasks = many_lines
    got = text_lines.word_pair_totals(spark, folder)
    assert_same(got, duck(folder), text_lines.WORD_PAIR_TOTALS_SQL)
    assert got.rdd.getNumPartitions() == tasks > 20
