"""Feedback rounds, tables that are kept up to date, and what jobs write apart."""

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.plans import scores, stamped, text_lines
from rillet.streaming import jobs


def test_word_reach(spark, odd_dir):
    links, uses = Counter(), Counter()
    for r in spark.read.parquet(f"{odd_dir}/text_lines.parquet").collect():
        words = [""] if r.line == "" else r.line.rstrip(" ").split(" ") if r.line.rstrip(" ") else []
        links.update(zip(words, words[1:]))
        uses.update(words)
    for start, least in ((None, 5), (min(uses), 2), ("not a word", 1)):
        first = start if start is not None else min(uses, key=lambda w: (-uses[w], w.encode()))
        reached, edge = {first: 0}, [first]
        while edge:
            edge = sorted({b for (a, b), n in links.items() if a in edge and n >= least and b not in reached})
            reached |= {w: max(reached.values()) + 1 for w in edge}
        got = text_lines.word_reach(spark, odd_dir, start, least)
        assert {r.word: r["round"] for r in got.collect()} == reached and got.count() == len(reached)


def test_ledger_rewrites_only_changed_days(spark, odd_dir, tmp_path):
    path = str(tmp_path / "ledger")
    for _ in range(2):  # the second run finds nothing new
        assert_same(jobs.score_daily_ledger(spark, odd_dir, path), duck(odd_dir), scores.SCORE_DAILY_LEDGER_SQL)
    written = spark.read.parquet(f"{path}/ledger")
    assert {r[0] for r in written.select("batch_id").distinct().collect()} == {0}
    since = {}
    for n in (1, 2, 3):
        batch = spark.read.parquet(f"{odd_dir}/score_batch_{n}.parquet").groupBy("key").agg(
            F.min(F.to_date("arrival_ts")).alias("day"))
        since[n] = {r.key: r.day for r in batch.collect()}
    rows = written.collect()
    assert all(r.day >= since[r.batch_no][r.key] for r in rows)
    assert len({(r.key, r.day) for r in rows}) < len(rows)  # some days were corrected


def test_lines_of_any_slot_are_routed(spark, odd_dir, tmp_path):
    source = tmp_path / "tables"
    source.mkdir()
    table = pq.read_table(f"{odd_dir}/channels.parquet").to_pandas()
    table.loc[0, "slot"] = 9
    table.astype({"slot": "int32"}).to_parquet(source / "channels.parquet")
    os.symlink(f"{odd_dir}/text_lines.parquet", source / "text_lines.parquet")
    got = text_lines.route_lines_by_channel_slot(spark, str(source), str(tmp_path / "out"))
    assert_same(got, duck(str(source)), text_lines.ROUTE_LINES_BY_CHANNEL_SLOT_SQL)
    for folder in glob.glob(str(tmp_path / "out/routed/slot=*")):
        channels = {r.channel for r in spark.read.parquet(folder).collect()}
        assert channels <= set(table[table.slot == int(folder.rpartition("=")[2])].channel)
    assert got.where("slot = 9").count() == spark.read.parquet(str(tmp_path / "out/routed/slot=9")).count() > 0


def test_stamps_after_the_year_9999_are_quarantined(spark, tmp_path):
    # Made-up payloads: a good one, a stamp in the year 10000 and a malformed one.
    rows = [(1, "a", "5_1000"), (2, "a", "5_253402300800000"), (3, "a", "x")]
    spark.createDataFrame(rows, "seq long, source_id string, payload string").withColumn(
        "arrival_ts", F.timestamp_seconds(F.lit(5))).withColumn(
        "declared_watermark", F.lit(None).cast("timestamp")).write.parquet(str(tmp_path / "stamped_records.parquet"))
    counts = jobs.stamped_hourly_counts(spark, str(tmp_path), out_dir=str(tmp_path / "hours")).collect()
    assert [(r.on_time, r.late) for r in counts] == [(1, 0)]
    kept = spark.read.parquet(str(tmp_path / "hours/quarantine")).collect()
    assert {(r.seq, r.reason) for r in kept} == {(2, "time"), (3, "parts")}
    found = stamped.stamped_payload_quarantine(spark, str(tmp_path), str(tmp_path / "apart"))
    assert [r.seq for r in found.collect()] == [3]
    assert spark.read.parquet(str(tmp_path / "apart/valid")).count() == 2


def test_tokens_of_copies_follow_each_other(spark, tmp_path):
    # A made-up line that was delivered twice.
    rows = spark.createDataFrame([(1, "c", "a b")] * 2 + [(2, "c", "d")], "line_id long, channel string, line string")
    rows.withColumn("arrival_ts", F.timestamp_seconds("line_id")).write.parquet(str(tmp_path / "text_lines.parquet"))
    assert [r.word for r in jobs.token_pairs(spark, str(tmp_path)).toLocalIterator()] == list("ababd")
