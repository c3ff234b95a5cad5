"""Jobs over stamped counter records ``<counter>_<epoch ms>``: payload
validation and quarantine, event times and delays, lateness audits under
periodic, punctuated and producer-declared watermarks, and token counts.

Arrival order is (arrival_ts, seq); a repeated row is an exact copy right after
its original. Watermarks and lateness are audited per source (or over the whole
input) with the bucketed scan, so a busy source is still split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.payload import payload_parts, payload_reason
from rillet.functions.timefn import time_bucket
from rillet.operators.scan import BUCKET, RunningMax, RunningSum, ordered_scan
from rillet.operators.words import running_word_count, word_totals
from rillet.session import run_dir
from rillet.sources.tables import read_table

ORDER = ["arrival_ts", "seq"]
BUCKET_SECONDS = 3600
PERIOD_SECONDS = 5
PUNCTUATION_SECONDS = 10

_VALID = "regexp_full_match(payload, '[0-9]+_[0-9]+') AND length(ltrim(split_part(payload, '_', 1), '0')) <= 18 AND length(ltrim(split_part(payload, '_', 2), '0')) <= 18"

# Expected-result SQL (DuckDB) for the stamped-record jobs. The BIGINT check is a
# digit-length bound: the data's valid numbers are far shorter than 19 digits.
STAMPED_EVENT_TIMES_SQL = f"""
SELECT seq, source_id, CAST(split_part(payload, '_', 1) AS BIGINT) AS counter,
       make_timestamp(CAST(split_part(payload, '_', 2) AS BIGINT) * 1000) AS event_ts, arrival_ts,
       CAST(trunc((epoch_us(arrival_ts) - CAST(split_part(payload, '_', 2) AS BIGINT) * 1000) / 1000) AS BIGINT)
         AS delay_ms
FROM stamped_records WHERE {_VALID}
"""

STAMPED_PAYLOAD_QUARANTINE_SQL = """
SELECT seq, source_id, payload, arrival_ts,
       CASE WHEN payload = '' THEN 'empty'
            WHEN length(payload) - length(replace(payload, '_', '')) <> 1 THEN 'parts'
            WHEN NOT regexp_full_match(payload, '[0-9]+_[0-9]+') THEN 'digits'
            ELSE 'range' END AS reason
FROM stamped_records
WHERE NOT (regexp_full_match(payload, '[0-9]+_[0-9]+')
           AND TRY_CAST(split_part(payload, '_', 1) AS BIGINT) IS NOT NULL
           AND TRY_CAST(split_part(payload, '_', 2) AS BIGINT) IS NOT NULL)
"""

STAMPED_TOKEN_TOTALS_SQL = f"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(string_split(payload, '_')) AS word FROM stamped_records WHERE {_VALID})
GROUP BY word
"""

_PUNCTUATED = f"""
SELECT *, max(proposal) OVER (PARTITION BY {{part}} ORDER BY arrival_ts, seq, copy
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark,
          max(proposal) OVER (PARTITION BY {{part}} ORDER BY arrival_ts, seq, copy
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_watermark
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy, make_timestamp(CAST(split_part(payload, '_', 2) AS BIGINT) * 1000) AS event_ts,
             CASE WHEN CAST(split_part(payload, '_', 1) AS BIGINT) % 10 = 0
                  THEN arrival_ts - INTERVAL 10 SECOND ELSE arrival_ts + INTERVAL 10 SECOND END AS proposal
      FROM stamped_records WHERE {_VALID})
"""

PUNCTUATED_WATERMARK_GLOBAL_AUDIT_SQL = f"""
SELECT seq, source_id, event_ts, proposal, watermark,
       coalesce(event_ts <= prev_watermark, false) AS is_late
FROM ({_PUNCTUATED.format(part="1")})
"""

STAMPED_LATENESS_SUMMARY_SQL = f"""
WITH audit AS ({_PUNCTUATED.format(part="source_id")}),
late AS (SELECT source_id, count(*) FILTER (WHERE event_ts <= prev_watermark) AS late_rows,
                CAST(max(CASE WHEN event_ts <= prev_watermark
                         THEN (epoch_us(prev_watermark) - epoch_us(event_ts)) // 1000 END) AS BIGINT)
                  AS max_lateness_ms
         FROM audit GROUP BY source_id),
counts AS (SELECT source_id, count(*) AS rows, count(*) FILTER (WHERE {_VALID}) AS valid_rows
           FROM stamped_records GROUP BY source_id)
SELECT source_id, rows, valid_rows, rows - valid_rows AS malformed_rows,
       coalesce(late_rows, 0) AS late_rows, max_lateness_ms
FROM counts LEFT JOIN late USING (source_id)
"""

_TOKENS_OF_AUDIT = """
SELECT seq, source_id, CAST(token_pos AS INTEGER) AS token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrival_ts, seq, copy, token_pos) AS running_count,
       event_ts, watermark, is_late
FROM (SELECT *, unnest(string_split(payload, '_')) AS word,
             generate_subscripts(string_split(payload, '_'), 1) - 1 AS token_pos
      FROM ({audit}))
"""

PUNCTUATED_WATERMARK_WORD_COUNT_SQL = _TOKENS_OF_AUDIT.format(audit=f"""
SELECT *, coalesce(event_ts <= prev_watermark, false) AS is_late
FROM ({_PUNCTUATED.format(part="source_id")})""")

PERIODIC_WATERMARK_WORD_COUNT_SQL = _TOKENS_OF_AUDIT.format(audit=f"""
SELECT *, coalesce(event_ts <= max(watermark) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq, copy
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy, make_timestamp(CAST(split_part(payload, '_', 2) AS BIGINT) * 1000) AS event_ts,
             make_timestamp(epoch_us(arrival_ts) // 5000000 * 5000000) AS watermark
      FROM stamped_records WHERE {_VALID})""")

SOURCE_WATERMARK_WORD_COUNT_SQL = _TOKENS_OF_AUDIT.format(audit=f"""
SELECT *, coalesce(event_ts <= prev_wm, false) AS is_late
FROM (SELECT *, make_timestamp(CAST(split_part(payload, '_', 2) AS BIGINT) * 1000) AS event_ts
      FROM (SELECT *, max(declared_watermark) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq, copy
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark,
                      max(declared_watermark) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq, copy
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_wm
            FROM (SELECT *, row_number() OVER (PARTITION BY seq) AS copy FROM stamped_records))
      WHERE {_VALID})""")

STAMPED_HOURLY_COUNTS_SQL = f"""
SELECT source_id, make_timestamptz(hour * 3600000000) AS window_start,
       count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late
FROM (SELECT source_id, hour, (hour + 1) * 3600000000 <= epoch_us(arrival_ts) - 10000000 AS late
      FROM (SELECT *, CAST(split_part(payload, '_', 2) AS BIGINT) // 3600000 AS hour
            FROM stamped_records WHERE {_VALID})
      WHERE hour < 253402300800000 // 3600000)
GROUP BY source_id, hour
"""


def _stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stamped_records",
                      ["seq", "source_id", "payload", "arrival_ts", "declared_watermark"])


#: The last millisecond of the year 9999; later stamps have no timestamp.
LAST_MILLIS = 253402300799999


def parse_stamped(df: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid), ``counter``, ``event_ms`` and ``event_ts``
    (null also for stamps after the year 9999)."""
    counter, ms = payload_parts("payload")
    reason = payload_reason("payload")
    valid = reason.isNull()
    return df.select("*", reason.alias("reason"), F.when(valid, counter).alias("counter"),
                     F.when(valid, ms).alias("event_ms"),
                     F.when(valid & (ms <= LAST_MILLIS), F.timestamp_millis(ms)).alias("event_ts"))


def _bucket(seconds: float) -> Column:
    return time_bucket(F.unix_micros("arrival_ts"), seconds)


def stamped_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records with their counter, event time and delay from event to
    arrival in whole milliseconds (truncated toward zero)."""
    parsed = parse_stamped(_stamped(spark, data_dir)).where(F.col("reason").isNull())
    delay = F.expr("(unix_micros(arrival_ts) - event_ms * 1000) div 1000")
    return parsed.select("seq", "source_id", "counter", "event_ts", "arrival_ts", delay.alias("delay_ms"))


def stamped_payload_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write records whose payload cannot be read to a table ``quarantine``, with
    the first reason that applies, and the others to a table ``valid``. Returns
    the quarantine read back."""
    path = out_dir or run_dir(spark, "payloads")
    parsed = parse_stamped(_stamped(spark, data_dir))
    parsed.where("reason is null").drop("reason").write.mode("errorifexists").parquet(f"{path}/valid")
    parsed.where("reason is not null").select("seq", "source_id", "payload", "arrival_ts", "reason").write.mode(
        "errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def payload_tokens(valid: DataFrame, keep: list[str]) -> DataFrame:
    """A valid payload's two underscore-separated tokens, positions 0 and 1,
    kept as written (leading zeros included)."""
    return valid.select(*keep, F.posexplode(F.split("payload", "_", -1)).alias("token_pos", "word"))


def stamped_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of each payload token over all valid records."""
    valid = parse_stamped(_stamped(spark, data_dir)).where(F.col("reason").isNull())
    return word_totals(payload_tokens(valid, []))


def _proposal(seconds: float = PUNCTUATION_SECONDS) -> Column:
    """A record's watermark proposal: behind its arrival when the counter is a
    multiple of 10, ahead otherwise."""
    shift = F.expr(f"INTERVAL {int(seconds * 1_000_000)} MICROSECOND")
    return F.when(F.col("counter") % 10 == 0, F.col("arrival_ts") - shift).otherwise(
        F.col("arrival_ts") + shift)


def punctuated_audit(valid: DataFrame, keys: list[str], bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Watermark (largest proposal so far) and ``prev_watermark`` (as it stood
    before this record) per ``keys``, over valid records in arrival order."""
    with_prop = valid.withColumn("proposal", _proposal())
    return ordered_scan(with_prop, keys, ORDER, _bucket(bucket_seconds), [
        RunningMax("watermark", F.col("proposal")),
        RunningMax("prev_watermark", F.col("proposal"), exclusive=True)], copy_out="copy").drop(BUCKET)


def punctuated_watermark_global_audit(spark: SparkSession, data_dir: str,
                                      bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Punctuated-watermark lateness audit over all sources at once."""
    valid = parse_stamped(_stamped(spark, data_dir)).where(F.col("reason").isNull())
    audit = punctuated_audit(valid, [], bucket_seconds)
    return audit.select("seq", "source_id", "event_ts", "proposal", "watermark",
                        F.coalesce(F.col("event_ts") <= F.col("prev_watermark"), F.lit(False)).alias("is_late"))


def stamped_lateness_summary(spark: SparkSession, data_dir: str,
                             bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Per source: rows, valid, malformed and late records under the punctuated
    rule, and the largest lateness in milliseconds."""
    parsed = parse_stamped(_stamped(spark, data_dir))
    audit = punctuated_audit(parsed.where(F.col("reason").isNull()), ["source_id"], bucket_seconds)
    is_late = F.col("event_ts") <= F.col("prev_watermark")
    late = audit.groupBy("source_id").agg(
        F.count(F.when(is_late, 1)).alias("late_rows"),
        F.max(F.when(is_late, F.expr("(unix_micros(prev_watermark) - unix_micros(event_ts)) div 1000")))
        .alias("max_lateness_ms"))
    counts = parsed.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("reason").isNull(), 1)).alias("valid_rows"))
    return counts.join(late, "source_id", "left").select(
        "source_id", "rows", "valid_rows", (F.col("rows") - F.col("valid_rows")).alias("malformed_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), "max_lateness_ms")


def _token_counts(audited: DataFrame, bucket_seconds: float) -> DataFrame:
    """Token rows of audited valid records with the running count of each token
    over all sources in arrival order."""
    tokens = payload_tokens(audited, ["seq", "copy", "source_id", "arrival_ts", "event_ts", "watermark",
                                      "is_late"])
    counted = running_word_count(tokens, ORDER + ["copy"], "token_pos", _bucket(bucket_seconds))
    return counted.select("seq", "source_id", F.col("token_pos").cast("int"), "word", "running_count",
                          "event_ts", "watermark", "is_late")


def periodic_watermark_tokens(parsed: DataFrame, period_seconds: float = PERIOD_SECONDS,
                              bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Periodic watermark: arrival time floored to the period. A record is late
    when its event time is at or before the previous valid record's watermark
    of the same source."""
    period = int(period_seconds * 1_000_000)
    valid = parsed.where(F.col("reason").isNull()).withColumn(
        "watermark", F.timestamp_micros(F.floor(F.unix_micros("arrival_ts") / F.lit(period)) * F.lit(period)))
    audited = ordered_scan(valid, ["source_id"], ORDER, _bucket(bucket_seconds), [
        RunningMax("_prev", F.col("watermark"), exclusive=True)], copy_out="copy").drop(BUCKET)
    audited = audited.withColumn("is_late", F.coalesce(F.col("event_ts") <= F.col("_prev"), F.lit(False)))
    return _token_counts(audited, bucket_seconds)


def punctuated_watermark_tokens(parsed: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Punctuated watermark per source (largest proposal so far)."""
    audited = punctuated_audit(parsed.where(F.col("reason").isNull()), ["source_id"], bucket_seconds)
    audited = audited.withColumn(
        "is_late", F.coalesce(F.col("event_ts") <= F.col("prev_watermark"), F.lit(False)))
    return _token_counts(audited, bucket_seconds)


def source_watermark_tokens(parsed: DataFrame, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Watermarks declared by the producer: the largest declared value so far
    over all of a source's records, valid or not."""
    audited = ordered_scan(parsed, ["source_id"], ORDER, _bucket(bucket_seconds), [
        RunningMax("watermark", F.col("declared_watermark")),
        RunningMax("_prev", F.col("declared_watermark"), exclusive=True)], copy_out="copy").drop(BUCKET)
    audited = audited.where(F.col("reason").isNull()).withColumn(
        "is_late", F.coalesce(F.col("event_ts") <= F.col("_prev"), F.lit(False)))
    return _token_counts(audited, bucket_seconds)


def periodic_watermark_word_count(spark: SparkSession, data_dir: str,
                                  period_seconds: float = PERIOD_SECONDS) -> DataFrame:
    return periodic_watermark_tokens(parse_stamped(_stamped(spark, data_dir)), period_seconds)


def punctuated_watermark_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return punctuated_watermark_tokens(parse_stamped(_stamped(spark, data_dir)))


def source_watermark_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_watermark_tokens(parse_stamped(_stamped(spark, data_dir)))


def hourly_counts(parsed: DataFrame, delay_seconds: float = 10) -> DataFrame:
    """Valid records per source and UTC hour of their event time. A record is
    late when its hour had ended ``delay_seconds`` before it arrived."""
    hour = F.expr("event_ms div 3600000")
    late = (F.col("hour") + 1) * 3_600_000_000 <= F.unix_micros("arrival_ts") - int(delay_seconds * 1_000_000)
    counted = parsed.where("event_ts is not null").withColumn("hour", hour).groupBy("source_id", "hour").agg(
        F.count_if(~late).alias("on_time"), F.count_if(late).alias("late"))
    return counted.select("source_id", F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"),
                          "on_time", "late")


COUNTER_GAPS_SQL = """
WITH once AS (SELECT DISTINCT seq, source_id, payload, arrival_ts FROM stamped_records),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(payload, '[0-9]+_[0-9]+')
                      AND TRY_CAST(split_part(payload, '_', 2) AS BIGINT) IS NOT NULL
                 THEN TRY_CAST(split_part(payload, '_', 1) AS BIGINT) END AS counter
  FROM once),
counted AS (
  SELECT *, count(*) FILTER (WHERE counter IS NULL) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq) AS bad
  FROM parsed),
linked AS (
  SELECT *, lag(counter) OVER w AS before, lag(arrival_ts) OVER w AS before_ts, lag(bad) OVER w AS before_bad
  FROM counted WHERE counter IS NOT NULL WINDOW w AS (PARTITION BY source_id ORDER BY arrival_ts, seq)),
runs AS (
  SELECT *, 1 + count(*) FILTER (WHERE counter <= before) OVER (PARTITION BY source_id ORDER BY arrival_ts, seq) AS run_no
  FROM linked)
SELECT source_id, run_no, before + 1 AS first_missing, counter - 1 AS last_missing, before_ts AS last_seen_ts,
       arrival_ts AS resumed_ts, bad - before_bad AS unreadable
FROM runs WHERE counter - 1 > before
"""


def counter_gap_audit(spark: SparkSession, data_dir: str, bucket_seconds: float = BUCKET_SECONDS) -> DataFrame:
    """Counter values that no readable record of a source brought, as one row for
    each gap, with the number of unreadable records that arrived in it. A counter
    that does not rise has been restarted: it opens a new run and leaves no gap."""
    rows = parse_stamped(_stamped(spark, data_dir).dropDuplicates(["seq"])).select(
        "source_id", "arrival_ts", "seq", "counter", F.when(F.col("reason").isNull(), 0).otherwise(1).alias("bad"))

    def scanned(df: DataFrame, agg) -> DataFrame:
        return ordered_scan(df, ["source_id"], ORDER, _bucket(bucket_seconds), [agg])

    valid = scanned(rows, RunningSum("unread", F.col("bad"))).where("bad = 0")
    linked = scanned(valid, RunningMax("before", F.struct(*ORDER, "counter", "unread"), exclusive=True))
    # counters start at 0, so one less never overflows
    jumps = linked.where("counter <= before.counter or counter - 1 > before.counter")
    restart = F.when(F.col("counter") <= F.col("before.counter"), 1).otherwise(0)
    return scanned(jumps, RunningSum("restarts", restart)).where("counter > before.counter").select(
        "source_id", (F.col("restarts") + 1).alias("run_no"), (F.col("before.counter") + 1).alias("first_missing"),
        (F.col("counter") - 1).alias("last_missing"), F.col("before.arrival_ts").alias("last_seen_ts"),
        F.col("arrival_ts").alias("resumed_ts"), (F.col("unread") - F.col("before.unread")).alias("unreadable"))
