"""Operator behaviour on small hand-built inputs."""

import datetime as dt

from pyspark.sql import functions as F

from rillet.functions.payload import payload_reason
from rillet.functions.text import split_tokens
from rillet.operators.count_windows import merge_accumulators, newest_first_names, window_aggregate
from rillet.operators.iterate import countdown, iterate
from rillet.operators.rolling import rolling, winner_key
from rillet.operators.scan import RunningMax, ordered_scan
from rillet.operators.sessions import (session_bags, session_pairs, session_pairs_each,
                                       session_summary, sessionize)
from rillet.plans.ranges import number_tags, select_routes

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def scores_df(spark, rows):
    return spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), g, k, n, s) for i, (g, k, n, s) in enumerate(rows)],
        "seq long, arrival_ts timestamp, grp string, key string, name string, score int")


KEYED = [("g", "row1", "n1", 33), ("g", "row1", "n2", 30), ("g", "row2", "n3", 34), ("g", "row2", "n4", 32)]


def bucket(width_s=2):
    return F.floor(F.unix_micros("arrival_ts") / F.lit(width_s * 1_000_000)).cast("long")


def test_split_tokens(spark):
    cases = {"a  b ": ["a", "", "b"], " a": ["", "a"], "": [""], " ": [], "a\t": ["a\t"], "w w w": ["w"] * 3}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.t for r in df.select("line", split_tokens("line").alias("t")).collect()}
    assert got == cases


def test_rolling_sum_count_and_max_by(spark):
    df = scores_df(spark, KEYED + [("g", "row1", "n5", 33)])
    winner = winner_key(F.col("score"), [-F.col("seq")], {"name": F.col("name"), "score": F.col("score")})
    out = rolling(df, ["key"], ["arrival_ts", "seq"], bucket(), count="rows",
                  sums={"total": F.col("score")}, max_bys={"w": winner})
    got = {r.seq: (r.rows, r.total, r.w.name) for r in out.collect()}
    assert got == {0: (1, 33, "n1"), 1: (2, 63, "n1"), 2: (1, 34, "n3"), 3: (2, 66, "n3"), 4: (3, 96, "n1")}


def test_fold_from_seed(spark):
    df = scores_df(spark, KEYED)
    out = rolling(df, ["key"], ["arrival_ts", "seq"], bucket(), count="c")
    assert sorted(10 + r.c for r in out.collect()) == [11, 11, 12, 12]


def test_count_windows(spark):
    rows = [("g", "row1", "n1", 33), ("g", "row1", "n2", 30), ("g", "row2", "n3", 34), ("g", "row1", "n4", 32)]
    df = scores_df(spark, rows)
    keyed = window_aggregate(df, ["key"], ["arrival_ts", "seq"], bucket(), 2, [
        F.min_by(F.col("name"), F.col("_rn")).alias("name"), F.sum("score").alias("s"),
        newest_first_names(F.col("name"), F.col("_rn")).alias("names")]).collect()
    assert [(r.key, r.name, r.s, r.names) for r in keyed] == [("row1", "n1", 63, "n2\tn1\t")]
    glob = window_aggregate(df, [], ["arrival_ts", "seq"], bucket(), 2, [
        F.min_by(F.col("key"), F.col("_rn")).alias("key"), F.sum("score").alias("s")]).collect()
    assert sorted((r.window_no, r.key, r.s) for r in glob) == [(0, "row1", 63), (1, "row2", 66)]


def test_accumulator_merge(spark):
    w = spark.createDataFrame([("k", 0, "n2\tn1\t", 63), ("k", 1, "n4\tn3\t", 66)],
                              "key string, window_no long, names string, score_sum long")
    r = merge_accumulators(w, ["key"], "names", "score_sum").first()
    assert (r.windows, r.names, r.score_sum) == (2, "n2\tn1\t\tn4\tn3\t", 129)


def feeds_df(spark, rows):
    return spark.createDataFrame(
        [(i, side, word, 1, T0 + dt.timedelta(milliseconds=ms)) for i, (side, word, ms) in enumerate(rows)],
        "seq long, side string, word string, n int, arrival_ts timestamp")


FEEDS = [("L", "a", 0), ("R", "a", 4000), ("L", "b", 5000), ("L", "a", 12000), ("R", "a", 20000), ("R", "a", 31000)]


def sessions_of(df, bucket_s=7):
    return sessionize(df, ["word"], F.unix_micros("arrival_ts"), ["arrival_ts", "seq"], 10_000_000,
                      bucket_s * 1_000_000)


def test_session_assign_across_buckets(spark):
    for width in (1, 7, 1000):
        got = sorted((r.seq, r.session_no, r.session_pos)
                     for r in sessions_of(feeds_df(spark, FEEDS), width).collect())
        assert got == [(0, 1, 1), (1, 1, 2), (2, 1, 1), (3, 1, 3), (4, 1, 4), (5, 2, 1)]


def test_session_gap_edge(spark):
    df = feeds_df(spark, [("L", "x", 0), ("L", "x", 10000), ("L", "x", 20001)])
    got = sorted((r.session_no, r.session_pos) for r in sessions_of(df).collect())
    assert got == [(1, 1), (1, 2), (2, 1)]


def test_session_join_and_cogroup(spark):
    s = sessions_of(feeds_df(spark, FEEDS))
    assert session_pairs(s, ["word"], "side", "seq").count() == 4
    assert session_pairs_each(s, ["word"], "side", "seq").count() == 7
    item = F.concat("word", F.lit("<->"), F.col("n").cast("string"), F.lit("\n"))
    bags = {(r.word, r.session_no): (r.left_count, r.right_count) for r in
            session_bags(s, ["word"], "side", item).collect()}
    assert bags == {("a", 1): (2, 2), ("b", 1): (1, 0), ("a", 2): (0, 1)}
    summary = session_summary(s, ["word"], "arrival_ts", "side").where("word = 'a'").count()
    assert summary == 2


def test_countdown_and_loop(spark):
    seeds = spark.range(0, 11).select(F.col("id").alias("seed"))
    out = countdown(seeds, "seed")
    assert out.count() == 55 and out.agg(F.sum("value")).first()[0] == 220
    looped = iterate(seeds.where("seed > 0").select(F.col("seed").alias("value")),
                     lambda d: d.select((F.col("value") - 1).alias("value")).where("value > 0"))
    assert looped.count() == 55


def test_routes(spark):
    df = spark.range(0, 11).select(F.col("id").alias("value")).withColumn("tags", number_tags(F.col("value")))
    assert sorted(r.value for r in select_routes(df, "tags", ["odd"]).collect()) == [1, 3, 5, 7, 9]
    assert select_routes(df, "tags", []).count() == 0


def test_payload_reasons(spark):
    # Made-up payloads covering each reason.
    cases = {"": "empty", "1_2_3": "parts", "12": "parts", "_5": "digits", "1 _5": "digits",
             "٣_7": "digits", "1_99999999999999999999": "range", "0_1769990496023": None,
             "007_9223372036854775807": None, "4_17\r": "digits", "4_17\n": "digits", "4\n_17": "digits"}
    df = spark.createDataFrame([(k,) for k in cases], "payload string")
    got = {r.payload: r.reason for r in df.select("payload", payload_reason("payload").alias("reason")).collect()}
    assert got == cases


def test_punctuated_watermark(spark):
    rows = [(0, 100000), (1, 101000), (9, 109000), (10, 110000), (11, 111000)]
    df = spark.createDataFrame(
        [(i, c, T0 + dt.timedelta(milliseconds=a)) for i, (c, a) in enumerate(rows)],
        "seq long, counter long, arrival_ts timestamp")
    shift = F.expr("INTERVAL 10 SECOND")
    df = df.withColumn("proposal", F.when(F.col("counter") % 10 == 0, F.col("arrival_ts") - shift)
                       .otherwise(F.col("arrival_ts") + shift))
    out = ordered_scan(df, [], ["arrival_ts", "seq"], bucket(3), [RunningMax("wm", F.col("proposal"))])
    out = out.select("seq", (F.unix_millis("wm") - F.unix_millis(F.lit(T0))).alias("ms"))
    wm = [r.ms for r in out.orderBy("seq").collect()]
    assert wm == [90000, 111000, 119000, 119000, 121000]


def test_stamps_beyond_the_calendar_have_no_timestamp(spark):
    from rillet.plans.stamped import parse_stamped
    rows = spark.createDataFrame([("5_9223372036854775807",), ("5_1000",)], "payload string")
    got = {r.event_ms: r.event_ts for r in parse_stamped(rows).collect()}
    assert got[9223372036854775807] is None and got[1000] is not None


def test_running_aggregates_share_one_shuffle(spark, sf_small):
    from rillet.plans.scores import rolling_score_sum
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = rolling_score_sum(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # the rows, the bucket totals, and those totals by key and back
    assert plan.count("Exchange hashpartitioning") <= 4, plan
