"""Jobs over the events table: click/purchase sessions per user, rolling
max-by per user and count windows over events.

Order is (ts, event_id); rows equal in both are repeated arrivals. Rows with a
null ts take no part; a null user_id is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefn import epoch_micros, time_bucket
from rillet.operators.count_windows import window_aggregate
from rillet.operators.rolling import rolling, winner_key
from rillet.operators.sessions import session_pairs, session_summary, sessionize
from rillet.sources.tables import read_table

ORDER = ["ts", "event_id"]
SIX_HOURS = 6 * 3600
BUCKET_SECONDS = 86400

# Expected-result SQL (DuckDB): click/purchase sessions per user with a 6-hour gap.
USER_SESSIONS_SQL = """
WITH cp AS (SELECT * FROM events WHERE event_type IN ('click', 'purchase')
            AND user_id IS NOT NULL AND ts IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > INTERVAL 6 HOUR
                 THEN 1 ELSE 0 END AS brk
  FROM cp),
numbered AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY ts, event_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM flagged)
SELECT *, row_number() OVER (PARTITION BY user_id, session_no ORDER BY ts, event_id) AS session_pos
FROM numbered
"""

CLICK_PURCHASE_SESSION_JOIN_SQL = f"""
WITH s AS ({USER_SESSIONS_SQL})
SELECT l.user_id, CAST(l.session_no AS BIGINT) AS session_no, l.session_pos AS left_pos,
       r.session_pos AS right_pos, l.event_id AS click_id, r.event_id AS purchase_id
FROM s l JOIN s r ON l.user_id = r.user_id AND l.session_no = r.session_no
WHERE l.event_type = 'click' AND r.event_type = 'purchase'
"""

CLICK_PURCHASE_SESSION_COGROUP_SQL = f"""
SELECT user_id, CAST(session_no AS BIGINT) AS session_no,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases, min(ts) AS first_ts,
       max(ts) AS last_ts
FROM ({USER_SESSIONS_SQL}) GROUP BY user_id, session_no
"""

ROLLING_MAX_BY_EVENTS_SQL = """
SELECT event_id, user_id, running_rows, m.id AS max_event_id, m.t AS max_event_type,
       m.v2 AS max_value
FROM (SELECT event_id, user_id,
             row_number() OVER w AS running_rows,
             max({'h': value IS NOT NULL, 'v': value, 'a': -epoch_us(ts), 'q': -event_id,
                  'id': event_id, 't': event_type, 'v2': value}) OVER w AS m
      FROM events WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

COUNT_WINDOW_REDUCE_EVENTS_SQL = """
SELECT user_id, (rn - 1) // 2 AS window_no, arg_min(event_id, rn) AS first_event_id,
       arg_min({'t': event_type}, rn).t AS first_event_type,
       CAST(sum(CAST(round(value * 100) AS BIGINT)) AS BIGINT) AS cents_sum
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS rn
      FROM events WHERE ts IS NOT NULL)
GROUP BY user_id, (rn - 1) // 2 HAVING count(*) = 2
"""

COUNT_WINDOW_ALL_REDUCE_PURCHASES_SQL = """
SELECT (rn - 1) // 2 AS window_no, arg_min(event_id, rn) AS first_event_id,
       arg_min({'u': user_id}, rn).u AS first_user_id,
       CAST(sum(CAST(round(value * 100) AS BIGINT)) AS BIGINT) AS cents_sum
FROM (SELECT *, row_number() OVER (ORDER BY ts, event_id) AS rn
      FROM events WHERE ts IS NOT NULL AND event_type = 'purchase')
GROUP BY (rn - 1) // 2 HAVING count(*) = 2
"""

PURCHASE_LAST_CLICK_SQL = """
SELECT p.event_id AS purchase_id, p.ts AS purchase_ts, p.user_id, p.value,
       c.event_id AS click_id, c.ts AS click_ts
FROM (SELECT * FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL AND ts IS NOT NULL) p
LEFT JOIN LATERAL (SELECT event_id, ts FROM events
                   WHERE event_type = 'click' AND user_id = p.user_id AND ts <= p.ts
                   ORDER BY ts DESC, event_id DESC LIMIT 1) c ON true
"""


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events", ["event_id", "ts", "user_id", "event_type", "value"])


def _bucket(df: DataFrame, seconds: float) -> Column:
    return time_bucket(epoch_micros(df, "ts"), seconds)


def _cents(value: Column) -> Column:
    return F.round(value * 100).cast("long")


def user_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = SIX_HOURS,
                  bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Click and purchase events with their per-user session number and position."""
    ev = _events(spark, data_dir).where(
        F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull())
    return sessionize(ev, ["user_id"], epoch_micros(ev, "ts"), ORDER,
                      int(gap_seconds * 1_000_000), int(bucket_seconds * 1_000_000))


def purchase_last_click(spark: SparkSession, data_dir: str,
                        bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Every purchase with the same user's latest click at or before it, null
    if there is none. The latest click is a running maximum, so a user with
    very many events is spread over time buckets."""
    ev = _events(spark, data_dir).where(
        F.col("event_type").isin("click", "purchase") & F.col("user_id").isNotNull()
        & F.col("ts").isNotNull()).withColumn("turn", (F.col("event_type") == "purchase").cast("int"))
    click = F.when(F.col("turn") == 0, F.struct("ts", "event_id"))
    out = rolling(ev, ["user_id"], ["ts", "turn", "event_id"], _bucket(ev, bucket_seconds),
                  max_bys={"_click": click}).where("turn = 1")
    return out.select(F.col("event_id").alias("purchase_id"), F.col("ts").alias("purchase_ts"), "user_id", "value",
                      F.col("_click.event_id").alias("click_id"), F.col("_click.ts").alias("click_ts"))


def click_purchase_session_join(spark: SparkSession, data_dir: str,
                                gap_seconds: float = SIX_HOURS) -> DataFrame:
    """Each click paired with each purchase of the same user session."""
    s = user_sessions(spark, data_dir, gap_seconds)
    pairs = session_pairs(s, ["user_id"], "event_type", "event_id", left="click", right="purchase")
    return pairs.select("user_id", "session_no", "left_pos", "right_pos",
                        F.col("left_id").alias("click_id"), F.col("right_id").alias("purchase_id"))


def click_purchase_session_cogroup(spark: SparkSession, data_dir: str,
                                   gap_seconds: float = SIX_HOURS) -> DataFrame:
    """Per user session: clicks, purchases and time span; one-sided sessions too."""
    s = user_sessions(spark, data_dir, gap_seconds)
    summary = session_summary(s, ["user_id"], "ts", "event_type", left="click", right="purchase")
    return summary.select("user_id", "session_no", F.col("left_rows").alias("clicks"),
                          F.col("right_rows").alias("purchases"), "first_ts", "last_ts")


def rolling_max_by_events(spark: SparkSession, data_dir: str,
                          bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Per user, after every event, the whole event with the highest value so far."""
    ev = _events(spark, data_dir).where(F.col("ts").isNotNull())
    winner = winner_key(F.col("value"), [-epoch_micros(ev, "ts"), -F.col("event_id")],
                        {"event_id": F.col("event_id"), "event_type": F.col("event_type"),
                         "value": F.col("value")})
    out = rolling(ev, ["user_id"], ORDER, _bucket(ev, bucket_seconds), count="running_rows",
                  max_bys={"_w": winner})
    return out.select("event_id", "user_id", "running_rows", F.col("_w.event_id").alias("max_event_id"),
                      F.col("_w.event_type").alias("max_event_type"), F.col("_w.value").alias("max_value"))


def count_window_reduce_events(spark: SparkSession, data_dir: str, size: int = 2,
                               bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Per user, each complete window of ``size`` events: the first event's id
    and type and the value total in cents."""
    ev = _events(spark, data_dir).where(F.col("ts").isNotNull())
    out = window_aggregate(ev, ["user_id"], ORDER, _bucket(ev, bucket_seconds), size, [
        F.min_by(F.struct("event_id", "event_type"), F.col("_rn")).alias("_f"),
        F.sum(_cents(F.col("value"))).alias("cents_sum")])
    return out.select("user_id", "window_no", F.col("_f.event_id").alias("first_event_id"),
                      F.col("_f.event_type").alias("first_event_type"), "cents_sum")


def count_window_all_reduce_purchases(spark: SparkSession, data_dir: str, size: int = 2,
                                      bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Global windows of ``size`` purchase events, users mixed: first event's id
    and user and the value total in cents."""
    ev = _events(spark, data_dir).where(F.col("ts").isNotNull() & (F.col("event_type") == "purchase"))
    out = window_aggregate(ev, [], ORDER, _bucket(ev, bucket_seconds), size, [
        F.min_by(F.struct("event_id", "user_id"), F.col("_rn")).alias("_f"),
        F.sum(_cents(F.col("value"))).alias("cents_sum")])
    return out.select("window_no", F.col("_f.event_id").alias("first_event_id"),
                      F.col("_f.user_id").alias("first_user_id"), "cents_sum")
