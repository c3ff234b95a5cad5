"""Bucketed scans and sessions against short record-at-a-time models, on
random inputs, for several bucket widths (results must not depend on them)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.scan import BUCKET, occurrence_count
from rillet.operators.sessions import sessionize

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

records = st.lists(st.tuples(st.integers(0, 30), st.lists(st.sampled_from("abc"), min_size=1, max_size=4),
                             st.integers(1, 3)), min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(recs=records, width=st.sampled_from([1, 4, 100]))
def test_occurrence_count_matches_model(spark, recs, width):
    rows, expected = [], []
    seen = {}
    ordered = sorted(enumerate(recs), key=lambda x: (x[1][0], x[0]))
    for rid, (t, words, copies) in ordered:
        for _ in range(copies):
            for pos, w in enumerate(words):
                seen[w] = seen.get(w, 0) + 1
                expected.append((rid, pos, w, seen[w]))
                rows.append((rid, T0 + dt.timedelta(seconds=t), pos, w))
    df = spark.createDataFrame(rows, "rid long, ts timestamp, pos int, word string")
    bucket = F.floor(F.unix_micros("ts") / F.lit(width * 1_000_000)).cast("long")
    got = occurrence_count(df, "word", ["ts", "rid"], "pos", bucket).drop(BUCKET)
    assert sorted((r.rid, r.pos, r.word, r.running_count) for r in got.collect()) == sorted(expected)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(times=st.lists(st.tuples(st.sampled_from("xy"), st.integers(0, 60)), min_size=1, max_size=15),
       width=st.sampled_from([1, 7, 1000]))
def test_sessions_match_model(spark, times, width):
    rows = [(i, k, T0 + dt.timedelta(seconds=t)) for i, (k, t) in enumerate(times)]
    expected = {}
    for key in "xy":
        mine = sorted((t, i) for i, (k, t) in enumerate(times) if k == key)
        session, pos, last = 0, 0, None
        for t, i in mine:
            if last is None or t - last > 10:
                session, pos = session + 1, 0
            pos += 1
            last = t
            expected[i] = (session, pos)
    df = spark.createDataFrame(rows, "seq long, k string, ts timestamp")
    got = sessionize(df, ["k"], F.unix_micros("ts"), ["ts", "seq"], 10_000_000, width * 1_000_000)
    assert {r.seq: (r.session_no, r.session_pos) for r in got.collect()} == expected
