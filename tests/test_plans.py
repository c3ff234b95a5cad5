"""How the ordered operators spread their work."""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from rillet.operators import scan
from rillet.operators.scan import (BUCKET, RowCount, RunningConcat, RunningFirst, RunningMax, RunningSum,
                                    cut_full_buckets, occurrence_count, ordered_scan)
from rillet.plans import documents, feeds, scores
from rillet.sources.tables import spread_rows


@pytest.fixture
def crowded(spark):
    """Made-up rows: most in one hour, many at one moment, the rest spread out."""
    second = F.when(F.col("id") < 3000, 7200 + F.col("id") / 50).when(
        F.col("id") < 3400, F.lit(9000.5)).otherwise(F.col("id") * 60)
    return spark.range(4000).select(
        "id", (F.col("id") % 3 == 0).alias("odd"), F.timestamp_seconds(second).alias("at")).repartition(5)


@pytest.mark.parametrize("keys", [[], ["odd"]])
def test_full_buckets_are_cut(crowded, keys):
    hours = crowded.withColumn(BUCKET, F.floor(F.unix_seconds("at") / 3600))
    cut = cut_full_buckets(hours, keys, ["at", "id"], most_rows=100)
    groups = cut.groupBy(*keys, BUCKET).agg(F.count("*").alias("n"), F.count_distinct("at").alias("times"),
                                            F.min("at").alias("lo"), F.max("at").alias("hi")).collect()
    assert sum(r.n for r in groups) == 4000
    assert all(r.n <= 100 or r.times == 1 for r in groups) and len(groups) < 400
    for key in {tuple(r[k] for k in keys) for r in groups}:
        own = sorted((r for r in groups if tuple(r[k] for k in keys) == key), key=lambda r: r[BUCKET])
        assert all(a.hi < b.lo for a, b in zip(own, own[1:]))


def test_scans_over_cut_buckets(crowded, monkeypatch):
    monkeypatch.setattr(scan, "MOST_ROWS", 100)
    got = ordered_scan(crowded, ["odd"], ["at", "id"], F.floor(F.unix_seconds("at") / 3600),
                       [RowCount("n"), RunningSum("total", F.col("id"))]).orderBy("at", "id").collect()
    state = {True: (0, 0), False: (0, 0)}
    for r in got:
        state[r.odd] = (state[r.odd][0] + 1, state[r.odd][1] + r.id)
        assert (r.n, r.total) == state[r.odd]


@pytest.mark.parametrize("query,sql", [
    (feeds.session_assign, feeds.SESSION_ASSIGN_SQL), (feeds.session_early_fire, feeds.SESSION_EARLY_FIRE_SQL),
    (feeds.session_cogroup, feeds.SESSION_COGROUP_SQL), (scores.ordered_scan_scores, scores.ORDERED_SCAN_SCORES_SQL),
    (scores.count_window_all_reduce, scores.COUNT_WINDOW_ALL_REDUCE_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_queries_over_cut_buckets(spark, odd_dir, monkeypatch, query, sql):
    monkeypatch.setattr(scan, "MOST_ROWS", 20)
    assert_same(query(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("query,most", [(feeds.session_assign, 4), (feeds.session_join, 6), (scores.rolling_score_sum, 4)],
                         ids=lambda x: getattr(x, "__name__", ""))
def test_hash_shuffles(spark, sf_small, query, most):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # the whole plan is known before it runs
    try:
        plan = query(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert 0 < len(shuffles) <= most, "\n".join(shuffles)


def test_a_partition_that_takes_all_rows_is_written_by_many_tasks(spark, tmp_path):
    data, out = tmp_path / "data", tmp_path / "out"
    spark.range(400).selectExpr("id as seq", "'g' as grp", "'k' as key", "'n' as name", "1 as score",
                                "timestamp_seconds(id) as arrival_ts").write.parquet(str(data / "score_records.parquet"))
    got = scores.custom_partition_scores(spark, str(data), out_dir=str(out))
    assert {r.partition_id for r in got.collect()} == {1} and got.count() == 400
    assert len(list((out / "partition_id=1").glob("*.parquet"))) > 1


def test_tasks_get_a_bounded_part_of_the_input(spark):
    rows = spark.range(0, 100_000, 1, 2)
    assert spread_rows(rows, task_bytes=40_000).rdd.getNumPartitions() == 20


@pytest.mark.parametrize("most_rows", [50, 1 << 22])
def test_only_frequent_keys_are_counted_in_buckets(spark, crowded, monkeypatch, most_rows):
    monkeypatch.setattr(scan, "MOST_ROWS", most_rows)
    tokens = crowded.select("id", F.lit(0).alias("pos"), F.when(F.col("odd"), "often").otherwise(
        F.col("id").cast("string")).alias("word"))
    got = occurrence_count(tokens, "word", ["id"], "pos", None)
    assert (got.select(BUCKET).distinct().count() > 1) == (most_rows == 50)
    often = got.where("word = 'often'").orderBy("id").select("running_count").collect()
    assert [r[0] for r in often] == list(range(1, len(often) + 1))
    assert got.where("word != 'often' and running_count != 1").isEmpty()


@pytest.mark.parametrize("most_rows", [50, 1 << 22])
def test_scans_without_buckets_join_only_if_a_key_is_frequent(spark, monkeypatch, most_rows):
    monkeypatch.setattr(scan, "MOST_ROWS", most_rows)
    rows = [(None if i % 5 == 0 else "often" if i % 2 else str(i), i // 2, None if i % 7 == 0 else i) for i in range(900)]
    rows += rows[:90]
    df = spark.createDataFrame(rows, "word string, at long, value long").repartition(5)
    got = ordered_scan(df, ["word"], ["at", "value"], None, [
        RowCount("n"), RunningSum("total", F.col("value")), RunningFirst("first", F.struct("at", "value")),
        RunningMax("most", F.struct("value", "at")), RunningConcat("text", F.col("value").cast("string"))])
    assert ("Join" in got._jdf.queryExecution().optimizedPlan().toString()) == (most_rows == 50)

    expected, before = [], {}
    for word, at, value in sorted(rows, key=lambda r: (r[1], r[2] is not None, r[2] or 0)):
        own = before.setdefault(word, [])
        own.append((at, value))
        values = [v for _, v in own if v is not None]
        most = max(((v, a) for a, v in own), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        expected.append((word, at, value, len(own), sum(values) if values else None, own[0], most,
                         "".join(map(str, values))))
    found = [tuple(tuple(v) if isinstance(v, tuple) else v for v in r) for r in got.drop(BUCKET).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert ordered_scan(df.limit(0), ["word"], ["at"], None, [RowCount("n")]).collect() == []


@pytest.mark.parametrize("most_rows", [20, 1 << 22])
def test_running_counts_over_documents(spark, sf_small, monkeypatch, most_rows):
    monkeypatch.setattr(scan, "MOST_ROWS", most_rows)
    got = documents.document_word_running_count(spark, sf_small)
    assert_same(got, duck(sf_small), documents.DOCUMENT_WORD_RUNNING_COUNT_SQL)
