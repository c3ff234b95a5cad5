"""Jobs over the two word feeds (sides L and R): per-word gap sessions, session
joins and co-groups (final and at every arrival), snapshots, summaries and the
first value seen per word.

Arrival order is (arrival_ts, seq); words are keys exactly as given.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.callbacks import cogroup_sessions
from rillet.operators.scan import BUCKET, RunningConcat, RunningSum, ordered_scan
from rillet.operators.sessions import (first_value_per_key, session_bags, session_pairs,
                                       session_pairs_each, session_snapshots, session_summary,
                                       sessionize)
from rillet.sources.tables import read_table

ORDER = ["arrival_ts", "seq"]
GAP_SECONDS = 10
BUCKET_SECONDS = 3600

# Expected-result SQL (DuckDB): per-word sessions of both feeds with a 10 s gap.
FEED_SESSIONS_SQL = """
WITH flagged AS (
  SELECT *, CASE WHEN lag(arrival_ts) OVER (PARTITION BY word ORDER BY arrival_ts, seq) IS NULL
                   OR arrival_ts - lag(arrival_ts) OVER (PARTITION BY word ORDER BY arrival_ts, seq)
                      > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS brk
  FROM feed_words),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY word ORDER BY arrival_ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged)
SELECT *, row_number() OVER (PARTITION BY word, session_no ORDER BY arrival_ts, seq) AS session_pos
FROM numbered
"""

SESSION_ASSIGN_SQL = f"""
SELECT seq, word, side, arrival_ts, CAST(session_no AS BIGINT) AS session_no, session_pos
FROM ({FEED_SESSIONS_SQL})
"""

FEED_SESSION_SUMMARY_SQL = f"""
SELECT word, CAST(session_no AS BIGINT) AS session_no, min(arrival_ts) AS first_ts,
       max(arrival_ts) AS last_ts, count(*) AS rows,
       count(*) FILTER (WHERE side = 'L') AS left_rows, count(*) FILTER (WHERE side = 'R') AS right_rows,
       CAST(sum(n) AS BIGINT) AS n_sum
FROM ({FEED_SESSIONS_SQL}) GROUP BY word, session_no
"""

FEED_UNMATCHED_SESSIONS_SQL = f"""
SELECT word, session_no, CASE WHEN right_rows = 0 THEN 'L' ELSE 'R' END AS side, rows, first_ts
FROM ({FEED_SESSION_SUMMARY_SQL}) WHERE left_rows = 0 OR right_rows = 0
"""

SESSION_JOIN_SQL = f"""
WITH s AS ({FEED_SESSIONS_SQL})
SELECT l.word, CAST(l.session_no AS BIGINT) AS session_no, l.session_pos AS left_pos,
       r.session_pos AS right_pos, l.seq AS left_seq, r.seq AS right_seq,
       l.word || '==' || l.word AS pair_text
FROM s l JOIN s r ON l.word = r.word AND l.session_no = r.session_no
WHERE l.side = 'L' AND r.side = 'R'
"""

SESSION_JOIN_EACH_SQL = f"""
WITH s AS ({FEED_SESSIONS_SQL}),
len AS (SELECT word, session_no, max(session_pos) AS n FROM s GROUP BY ALL),
p AS (SELECT l.word, l.session_no, l.session_pos AS left_pos, r.session_pos AS right_pos,
             l.seq AS left_seq, r.seq AS right_seq
      FROM s l JOIN s r ON l.word = r.word AND l.session_no = r.session_no
      WHERE l.side = 'L' AND r.side = 'R')
SELECT p.word, CAST(p.session_no AS BIGINT) AS session_no, f.fire_pos, left_pos, right_pos,
       left_seq, right_seq, p.word || '==' || p.word AS pair_text
FROM p JOIN len USING (word, session_no),
     LATERAL (SELECT unnest(range(greatest(left_pos, right_pos), len.n + 1)) AS fire_pos) f
"""

SESSION_COGROUP_SQL = f"""
SELECT word, CAST(session_no AS BIGINT) AS session_no,
       count(*) FILTER (WHERE side = 'L') AS left_count, count(*) FILTER (WHERE side = 'R') AS right_count,
       'Data in stream1: ' || chr(10)
       || coalesce(string_agg(word || '<->' || n || chr(10), '' ORDER BY session_pos)
                   FILTER (WHERE side = 'L'), '')
       || 'Data in stream2:' || chr(10)
       || coalesce(string_agg(word || '<->' || n || chr(10), '' ORDER BY session_pos)
                   FILTER (WHERE side = 'R'), '') AS report
FROM ({FEED_SESSIONS_SQL}) GROUP BY word, session_no
"""

SESSION_EARLY_FIRE_SQL = f"""
SELECT word, CAST(session_no AS BIGINT) AS session_no, session_pos AS fire_pos,
       session_pos AS rows_so_far,
       CAST(sum(CASE WHEN side = 'L' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS left_so_far,
       CAST(sum(CASE WHEN side = 'R' THEN 1 ELSE 0 END) OVER w AS BIGINT) AS right_so_far,
       CAST(sum(n) OVER w AS BIGINT) AS n_so_far, first_value(arrival_ts) OVER w AS first_ts,
       arrival_ts AS last_ts
FROM ({FEED_SESSIONS_SQL})
WINDOW w AS (PARTITION BY word, session_no ORDER BY session_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

FEED_RECONCILE_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY word, session_no, side ORDER BY session_pos) AS k
  FROM ({FEED_SESSIONS_SQL}))
SELECT word, session_no, k, l.seq AS left_seq, l.n AS left_n, r.seq AS right_seq, r.n AS right_n
FROM (SELECT * FROM numbered WHERE side = 'L') l
FULL JOIN (SELECT * FROM numbered WHERE side = 'R') r USING (word, session_no, k)
"""

CONNECT_FIRST_SEEN_SQL = """
SELECT f.seq, f.word, w.first_n, f.word || w.first_n AS text
FROM feed_words f
JOIN (SELECT word, arg_min(n, {'a': arrival_ts, 's': seq}) AS first_n FROM feed_words GROUP BY word) w
  USING (word)
WHERE f.side = 'L'
"""


def _feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_words", ["seq", "side", "word", "n", "arrival_ts"])


def sessions(feeds: DataFrame, gap_seconds: float = GAP_SECONDS,
             bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Feed rows with their per-word session number and position."""
    return sessionize(feeds, ["word"], F.unix_micros("arrival_ts"), ORDER,
                      int(gap_seconds * 1_000_000), int(bucket_seconds * 1_000_000))


def session_assign(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Every feed row with its word's session number and 1-based position."""
    return sessions(_feeds(spark, data_dir), gap_seconds).select(
        "seq", "word", "side", "arrival_ts", "session_no", "session_pos")


def feed_session_summary(spark: SparkSession, data_dir: str,
                         gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """One row per word session: time span, rows per side and summed counts."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    return session_summary(s, ["word"], "arrival_ts", "side", n="n").select(
        "word", "session_no", "first_ts", "last_ts", "rows", "left_rows", "right_rows", "n_sum")


def feed_unmatched_sessions(spark: SparkSession, data_dir: str,
                            gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Word sessions that saw only one feed (what a session join drops)."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    summary = session_summary(s, ["word"], "arrival_ts", "side")
    return summary.where((F.col("left_rows") == 0) | (F.col("right_rows") == 0)).select(
        "word", "session_no", F.when(F.col("right_rows") == 0, "L").otherwise("R").alias("side"),
        "rows", "first_ts")


def session_join(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Each pair of a left and a right row of the same word and session, once
    per session (emitted when the session closes)."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    pairs = session_pairs(s, ["word"], "side", "seq")
    return pairs.select("word", "session_no", "left_pos", "right_pos",
                        F.col("left_id").alias("left_seq"), F.col("right_id").alias("right_seq"),
                        F.concat("word", F.lit("=="), "word").alias("pair_text"))


def session_join_each(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Session join where every arrival re-emits all matched pairs of its session
    so far (fire_pos is the arriving row's position)."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    pairs = session_pairs_each(s, ["word"], "side", "seq")
    return pairs.select("word", "session_no", F.col("fire_pos").cast("long"), "left_pos", "right_pos",
                        F.col("left_id").alias("left_seq"), F.col("right_id").alias("right_seq"),
                        F.concat("word", F.lit("=="), "word").alias("pair_text"))


def _item():
    return F.concat("word", F.lit("<->"), F.col("n").cast("string"), F.lit("\n"))


def _report(left_text, right_text):
    return F.concat(F.lit("Data in stream1: \n"), left_text, F.lit("Data in stream2:\n"), right_text)


def session_cogroup(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Per word session, both bags (one-sided sessions too): row counts per side
    and a text report listing each side's rows in arrival order."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    bags = session_bags(s, ["word"], "side", _item())
    return bags.select("word", "session_no", "left_count", "right_count",
                       _report(F.col("left_text"), F.col("right_text")).alias("report"))


def session_cogroup_each(spark: SparkSession, data_dir: str,
                         gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """At every arrival, the report of both bags of its session so far."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    is_l, is_r = F.col("side") == "L", F.col("side") == "R"
    out = ordered_scan(s, ["word", "session_no"], ["session_pos"], F.col(BUCKET), [
        RunningSum("left_count", F.when(is_l, 1).otherwise(0)),
        RunningSum("right_count", F.when(is_r, 1).otherwise(0)),
        RunningConcat("_lt", F.when(is_l, _item())),
        RunningConcat("_rt", F.when(is_r, _item()))])
    return out.select("word", "session_no", F.col("session_pos").alias("fire_pos"),
                      F.col("seq").alias("fire_seq"), "left_count", "right_count",
                      _report(F.col("_lt"), F.col("_rt")).alias("report"))


def session_early_fire(spark: SparkSession, data_dir: str, k: int = 1,
                       gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Snapshot each word session at every k-th arrival: rows per side, summed
    counts and time span so far."""
    s = sessions(_feeds(spark, data_dir), gap_seconds)
    snaps = session_snapshots(s, ["word"], ["session_pos"], "side", "arrival_ts", n="n")
    return snaps.where(F.col("session_pos") % k == 0).select(
        "word", "session_no", F.col("session_pos").alias("fire_pos"),
        F.col("session_pos").alias("rows_so_far"), "left_so_far", "right_so_far", "n_so_far",
        "first_ts", F.col("arrival_ts").alias("last_ts"))


def connect_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds share per-word state holding the count of the word's first row
    on either side; each left row emits its word with that value."""
    feeds = _feeds(spark, data_dir)
    first = first_value_per_key(feeds, ["word"], ORDER, "n", "first_n")
    left = feeds.where(F.col("side") == "L").select("seq", "word")
    return left.join(first, "word").select(
        "seq", "word", "first_n", F.concat("word", F.col("first_n").cast("string")).alias("text"))


def match_in_order(lefts: Iterator, rights: Iterator) -> Iterator[tuple]:
    """The first left row with the first right row, the second with the second,
    and so on; rows without a partner stand alone."""
    none = (None, None)
    for k, (a, b) in enumerate(zip_longest(lefts, rights), 1):
        yield (k, *(a[:2] if a else none), *(b[:2] if b else none))


def feed_reconcile(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS,
                   match: Callable[[Iterator, Iterator], Iterable[tuple]] = match_in_order) -> DataFrame:
    """Match the rows of the two feeds within every word session. ``match`` gets
    the left and the right rows (seq, n) of a session in order of arrival and
    returns (k, left seq, left n, right seq, right n) for each match and each
    row that stays alone."""
    return cogroup_sessions(
        sessions(_feeds(spark, data_dir), gap_seconds), ["word"], "side", ["seq", "n"], match,
        "k long, left_seq long, left_n int, right_seq long, right_n int")
