"""Balanced exports, output formats of the caller, the search index, counter gaps
and sessions that late words change."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.operators import scan
from rillet.operators.balance import balanced_parts
from rillet.plans import scores, search, stamped, text_lines
from rillet.sinks.output_format import DelimitedTextFormat, write_with_format
from rillet.streaming import event_sessions


def check_balance(pairs, n):
    """``pairs`` are (key, piece), one for each row."""
    sizes = Counter(piece for _, piece in pairs)
    assert set(sizes) <= set(range(n))
    assert max(sizes.values()) - min(sizes[i] for i in range(n)) <= 1
    assert len(set(pairs)) <= len({key for key, _ in pairs}) + n - 1


@pytest.mark.parametrize("n", [1, 2, 7, 40, 400])
def test_pieces_are_even_and_keep_keys_together(spark, n, monkeypatch):
    monkeypatch.setattr(scan, "MOST_ROWS", 50)
    # Made-up keys: one with a third of the rows, a null one, many rare ones.
    key = F.when(F.col("id") % 3 == 0, "often").when(F.col("id") % 7 > 0, F.concat(F.lit("é"), F.col("id") % 90))
    rows = spark.range(1000).select("id", key.alias("key"))
    got = balanced_parts(rows.union(rows.limit(20)), "key", ["id"], F.floor(F.col("id") / 100), n).collect()
    assert len(got) == 1020 and {r.id for r in got} == set(range(1000))
    check_balance([(r.key, r.partition_id) for r in got], n)


def test_pieces_of_no_rows(spark):
    rows = spark.createDataFrame([], "id long, key string")
    assert balanced_parts(rows, "key", ["id"], F.col("id"), 4).count() == 0


def test_balanced_export_keeps_records(spark, odd_dir, tmp_path):
    got = scores.balanced_score_export(spark, odd_dir, 8, out_dir=str(tmp_path / "out"))
    assert_same(got.drop("partition_id"), duck(odd_dir), "SELECT seq, arrival_ts, grp, key, name, score FROM score_records")
    check_balance([(r.key, r.partition_id) for r in got.collect()], 8)
    assert len(glob.glob(str(tmp_path / "out/*"))) == 8


def test_failed_write_leaves_no_file(spark, tmp_path):
    class Failing(DelimitedTextFormat):
        def write_record(self, record):
            if record[0] == 99:  # the last of the made-up records
                raise ValueError("a made-up failure")
            super().write_record(record)

    path = str(tmp_path / "out")
    with pytest.raises(Exception, match="a made-up failure"):
        write_with_format(spark.range(100), path, Failing)
    assert not [f for _, _, files in os.walk(path) for f in files]


def test_custom_format_writes_every_total(spark, odd_dir, tmp_path):
    lines = text_lines.word_totals_custom_format(spark, odd_dir, str(tmp_path / "out"))
    totals = text_lines.word_totals(spark, odd_dir).collect()
    assert Counter(r.value for r in lines.collect()) == Counter(f"{r.word}\t{r.cnt}" for r in totals)
    with pytest.raises(FileExistsError):
        write_with_format(spark.range(1), str(tmp_path / "out"), DelimitedTextFormat)


def test_index_finds_lines_in_few_files(spark, odd_dir, tmp_path):
    path = str(tmp_path / "index")
    index = search.text_search_index(spark, odd_dir, out_dir=path)
    term = index.groupBy("term").count().orderBy(F.desc("count"), "term").first()["term"]
    found = search.lines_with_term(spark, path, term)
    wanted = index.where(F.col("term") == term).select("line_id", "channel", "positions")
    assert sorted(found.collect()) == sorted(wanted.collect()) != []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(slot" in plan and "EqualTo(term," in plan, plan


def test_index_of_terms_of_the_caller(spark, odd_dir):
    def letters(line):  # twice the same place, and none for some lines
        return [(c, 0) for c in line[:2]] * 2 if len(line) > 5 else []
    got = search.text_search_index(spark, odd_dir, letters).collect()
    lines = {r.line_id: r.line for r in spark.read.parquet(f"{odd_dir}/text_lines.parquet").collect()}
    assert Counter((r.term, r.line_id) for r in got) == Counter(
        (c, i) for i, line in lines.items() if len(line) > 5 for c in set(line[:2]))
    assert all(r.positions == [0] for r in got)


def test_counter_gaps_and_restarts(spark, tmp_path):
    # Made-up payloads: a gap with an unreadable record in it, a restart, a gap at the largest number.
    payloads = ["0_1", "1_1", "x", "5_1", "5_1", "3_1", "4_1", "9223372036854775807_1", "9223372036854775808_1"]
    spark.createDataFrame([(i, "a", p) for i, p in enumerate(payloads)] * 2, "seq long, source_id string, payload string") \
        .withColumn("arrival_ts", F.timestamp_seconds("seq")).withColumn(
        "declared_watermark", F.lit(None).cast("timestamp")).write.parquet(str(tmp_path / "stamped_records.parquet"))
    got = stamped.counter_gap_audit(spark, str(tmp_path), bucket_seconds=2).orderBy("resumed_ts").collect()
    assert [(r.run_no, r.first_missing, r.last_missing, r.unreadable) for r in got] == [
        (1, 2, 4, 1), (3, 5, 9223372036854775806, 0)]


@pytest.mark.parametrize("order", ["arrival_ts", "event_ts", "word", "side"])
def test_sessions_do_not_depend_on_arrival(spark, odd_dir, tmp_path, order):
    events = pq.read_table(f"{odd_dir}/word_events.parquet").sort_by([(order, "descending"), ("seq", "ascending")])
    table, out = tmp_path / "word_events.parquet", str(tmp_path / "out")
    table.mkdir()
    con = duck(odd_dir)
    for i in range(4):  # one file more in each run
        pq.write_table(events.take(list(range(i, len(events), 4))), table / f"{i}.parquet")
        if i != 1:
            got = event_sessions.word_event_sessions(spark, str(tmp_path), out_dir=out, files_per_batch=1)
    assert_same(got, con, event_sessions.WORD_EVENT_SESSIONS_SQL)
    written = spark.read.parquet(f"{out}/sessions")
    assert written.select("batch_id").distinct().count() == 4
    assert order == "side" or written.where("left_rows + right_rows = 0").count() > 0  # some were withdrawn
