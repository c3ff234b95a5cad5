"""Jobs over keyed score records ``(grp, key, name, score)``: rolling sums,
counts and max-by per key, count windows, ordered numbering and placement.

Arrival order is (arrival_ts, seq); a repeated row is an exact copy that
counts again right after its original.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.timefn import time_bucket
from rillet.operators.balance import balanced_parts
from rillet.operators.callbacks import Accumulator, accumulate, ordered_fold
from rillet.operators.count_windows import (complete_window_rows, merge_accumulators,
                                            newest_first_names, window_aggregate)
from rillet.operators.rolling import rolling, winner_key
from rillet.session import run_dir
from rillet.sinks.files import place_by_id, write_labelled
from rillet.sinks.output_format import JsonLinesFormat, OutputFormat, write_with_format
from rillet.sources.tables import read_table

_SCORE_WINDOW = ("WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, seq "
                 "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
_WINNER_SQL = ("max({'h': score IS NOT NULL, 'v': score, 'a': -epoch_us(arrival_ts), 'q': -seq, "
               "'seq': seq, 'grp': grp, 'name': name, 'score': score})")

# Expected-result SQL (DuckDB) for the per-record rolling jobs.
ROLLING_SCORE_SUM_SQL = f"""
SELECT seq, key, row_number() OVER w AS running_rows, first_value(grp) OVER w AS grp,
       first_value(name) OVER w AS name, CAST(sum(score) OVER w AS BIGINT) AS running_sum
FROM score_records {_SCORE_WINDOW}
"""

KEYED_MAX_BY_SQL = f"""
SELECT seq, key, running_rows, m.seq AS max_seq, m.grp AS max_grp, m.name AS max_name,
       m.score AS max_score
FROM (SELECT seq, key, row_number() OVER w AS running_rows, {_WINNER_SQL} OVER w AS m
      FROM score_records {_SCORE_WINDOW})
"""

SCORE_RUNNING_STATS_SQL = f"""
SELECT seq, key, running_rows, running_sum, m.seq AS max_seq, m.score AS max_score
FROM (SELECT seq, key, row_number() OVER w AS running_rows,
             CAST(sum(score) OVER w AS BIGINT) AS running_sum, {_WINNER_SQL} OVER w AS m
      FROM score_records {_SCORE_WINDOW})
"""

REDUCE_FOLD_SQL = f"""
SELECT seq, key, row_number() OVER w AS reduce_count, key AS fold_key,
       row_number() OVER w AS fold_value
FROM score_records {_SCORE_WINDOW}
"""

ROLLING_FINAL_PER_KEY_SQL = f"""
SELECT key, count(*) AS rows, CAST(sum(score) AS BIGINT) AS score_sum,
       arg_min({{'g': grp, 'n': name}}, {{'a': arrival_ts, 's': seq}}).g AS first_grp,
       arg_min({{'g': grp, 'n': name}}, {{'a': arrival_ts, 's': seq}}).n AS first_name,
       {_WINNER_SQL}.seq AS max_seq, {_WINNER_SQL}.name AS max_name,
       {_WINNER_SQL}.score AS max_score
FROM score_records GROUP BY key
"""

ORDERED_SCAN_SCORES_SQL = """
SELECT row_number() OVER (ORDER BY arrival_ts, seq) AS arrival_pos, seq, arrival_ts, grp, key,
       name, score
FROM score_records
"""

_NUMBERED = ("(SELECT *, row_number() OVER (PARTITION BY key ORDER BY arrival_ts, seq) AS rn, "
             "count(*) OVER (PARTITION BY key) AS total FROM score_records)")

COUNT_WINDOW_REDUCE_SQL = f"""
SELECT key, (rn - 1) // 2 AS window_no, arg_min({{'g': grp, 'n': name}}, rn).g AS grp,
       arg_min({{'g': grp, 'n': name}}, rn).n AS name, CAST(sum(score) AS BIGINT) AS score_sum
FROM {_NUMBERED} GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""

COUNT_WINDOW_ALL_REDUCE_SQL = """
SELECT (rn - 1) // 2 AS window_no, arg_min({'g': grp, 'k': key, 'n': name}, rn).g AS grp,
       arg_min({'g': grp, 'k': key, 'n': name}, rn).k AS key,
       arg_min({'g': grp, 'k': key, 'n': name}, rn).n AS name, CAST(sum(score) AS BIGINT) AS score_sum
FROM (SELECT *, row_number() OVER (ORDER BY arrival_ts, seq) AS rn FROM score_records)
GROUP BY (rn - 1) // 2 HAVING count(*) = 2
"""

COUNT_WINDOW_AGGREGATE_SQL = f"""
SELECT key, (rn - 1) // 2 AS window_no,
       string_agg(coalesce(name, '') || chr(9), '' ORDER BY rn DESC) AS names,
       CAST(coalesce(sum(score), 0) AS BIGINT) AS score_sum
FROM {_NUMBERED} GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""

COUNT_WINDOW_PROCESS_SQL = f"""
SELECT key, window_no, cnt, avg,
       'Window:GlobalWindow count:' || cnt || ' avg:' || coalesce(CAST(avg AS VARCHAR), 'null') AS report
FROM (SELECT key, (rn - 1) // 2 AS window_no, count(*) AS cnt,
             CAST(trunc(sum(score) / count(score)) AS BIGINT) AS avg
      FROM {_NUMBERED} GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2)
"""

COUNT_WINDOW_ASSIGN_SQL = f"""
SELECT key, (rn - 1) // 2 AS window_no, (rn - 1) % 2 + 1 AS window_pos, seq
FROM {_NUMBERED} WHERE rn <= total // 2 * 2
"""

ACCUMULATOR_MERGE_SQL = f"""
SELECT key, count(*) AS windows, string_agg(names, chr(9) ORDER BY window_no) AS names,
       CAST(sum(score_sum) AS BIGINT) AS score_sum
FROM ({COUNT_WINDOW_AGGREGATE_SQL}) GROUP BY key
"""

WINDOWS_OVER_BATCHES_SQL = """
SELECT key, CAST((rn - 1) // 2 AS BIGINT) AS window_no, first(grp ORDER BY rn) AS grp, first(name ORDER BY rn) AS name,
       CAST(sum(score) AS BIGINT) AS score_sum, CAST(min(batch_no) AS INTEGER) AS opened_batch,
       CAST(max(batch_no) AS INTEGER) AS closed_batch
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_no, arrival_ts, seq) AS rn
      FROM (SELECT *, 1 AS batch_no FROM score_batch_1 UNION ALL BY NAME SELECT *, 2 AS batch_no FROM score_batch_2
            UNION ALL BY NAME SELECT *, 3 AS batch_no FROM score_batch_3))
GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""

SCORE_STREAKS_SQL = """
WITH scored AS (
  SELECT key, seq, score >= 50 AS hit, row_number() OVER w AS rn,
         sum(CASE WHEN score >= 50 THEN 0 ELSE 1 END) OVER w AS misses
  FROM score_records WHERE score IS NOT NULL
  WINDOW w AS (PARTITION BY key ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
streaks AS (
  SELECT key, count(*) AS n, arg_min(seq, rn) AS first_seq, arg_max(seq, rn) AS last_seq, min(rn) AS low, max(rn) AS high
  FROM scored WHERE hit GROUP BY key, misses),
longest AS (SELECT * FROM streaks QUALIFY row_number() OVER (PARTITION BY key ORDER BY n DESC, low) = 1),
ends AS (SELECT key, max(rn) AS high FROM scored GROUP BY key)
SELECT k.key, coalesce(l.n, 0) AS longest, l.first_seq, l.last_seq, coalesce(c.n, 0) AS current
FROM (SELECT DISTINCT key FROM score_records) k LEFT JOIN longest l USING (key)
LEFT JOIN ends e USING (key) LEFT JOIN streaks c ON c.key = e.key AND c.high = e.high
"""

SCORE_DAILY_LEDGER_SQL = """
SELECT key, day, records, day_sum, CAST(sum(day_sum) OVER (PARTITION BY key ORDER BY day) AS BIGINT) AS total
FROM (SELECT key, CAST(arrival_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
             CAST(coalesce(sum(score), 0) AS BIGINT) AS day_sum
      FROM (SELECT * FROM score_batch_1 UNION ALL BY NAME SELECT * FROM score_batch_2
            UNION ALL BY NAME SELECT * FROM score_batch_3) GROUP BY ALL)
"""

ORDER = ["arrival_ts", "seq"]
DEFAULT_BUCKET_SECONDS = 3600


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_records",
                      ["seq", "arrival_ts", "grp", "key", "name", "score"])


def _bucket(bucket_seconds: float) -> Column:
    return time_bucket(F.unix_micros("arrival_ts"), bucket_seconds)


def _winner() -> Column:
    return winner_key(F.col("score"), [-F.unix_micros("arrival_ts"), -F.col("seq")],
                      {"seq": F.col("seq"), "grp": F.col("grp"), "name": F.col("name"),
                       "score": F.col("score")})


def ordered_scan_scores(spark: SparkSession, data_dir: str,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Number all records 1, 2, ... in arrival order over the whole table (a
    distributed global row number, independent of file order)."""
    numbered = rolling(_scores(spark, data_dir), [], ORDER, _bucket(bucket_seconds),
                       count="arrival_pos")
    return numbered.select("arrival_pos", "seq", "arrival_ts", "grp", "key", "name", "score")


def rolling_score_sum(spark: SparkSession, data_dir: str,
                      bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, after every record: rows so far, grp and name of the key's first
    record, and the running sum of non-null scores as BIGINT."""
    out = rolling(_scores(spark, data_dir), ["key"], ORDER, _bucket(bucket_seconds),
                  count="running_rows", sums={"running_sum": F.col("score")},
                  firsts={"_first": F.struct("grp", "name")})
    return out.select("seq", "key", "running_rows", F.col("_first.grp").alias("grp"),
                      F.col("_first.name").alias("name"), "running_sum")


def keyed_max_by(spark: SparkSession, data_dir: str,
                 bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, after every record, the whole record with the highest score so
    far (earliest among equal scores)."""
    out = rolling(_scores(spark, data_dir), ["key"], ORDER, _bucket(bucket_seconds),
                  count="running_rows", max_bys={"_w": _winner()})
    return out.select("seq", "key", "running_rows", F.col("_w.seq").alias("max_seq"),
                      F.col("_w.grp").alias("max_grp"), F.col("_w.name").alias("max_name"),
                      F.col("_w.score").alias("max_score"))


def keyed_max_by_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Write the running winners under label 'max' and plain copies of every
    record under label 'a' into one table partitioned by label; return the
    winners read back."""
    path = out_dir or run_dir(spark, "keyed-max-by")
    winners = keyed_max_by(spark, data_dir, bucket_seconds)
    copies = _scores(spark, data_dir).select("grp", "key", "name", "score")
    write_labelled({"max": winners, "a": copies}, path)
    return spark.read.parquet(path).where(F.col("label") == "max").select(
        "seq", "key", "running_rows", "max_seq", "max_grp", "max_name", "max_score")


def reduce_fold_scores(spark: SparkSession, data_dir: str, seed_count: int = 0,
                       out_dir: str | None = None,
                       bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, after every record: the pairwise-reduce count of (key, 1)
    records and the fold from (\"\", seed_count), written to a result table and
    read back. Both are running sums of 1, so they share one scan."""
    path = out_dir or run_dir(spark, "reduce-fold")
    out = rolling(_scores(spark, data_dir).select("seq", "arrival_ts", "key"), ["key"], ORDER,
                  _bucket(bucket_seconds), count="reduce_count")
    out.select("seq", "key", "reduce_count", F.col("key").alias("fold_key"),
               (F.lit(seed_count) + F.col("reduce_count")).cast("long").alias("fold_value")) \
        .write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def score_running_stats(spark: SparkSession, data_dir: str,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One pass giving, after every record, its key's running count, running
    score sum and best record so far."""
    out = rolling(_scores(spark, data_dir), ["key"], ORDER, _bucket(bucket_seconds),
                  count="running_rows", sums={"running_sum": F.col("score")},
                  max_bys={"_w": _winner()})
    return out.select("seq", "key", "running_rows", "running_sum",
                      F.col("_w.seq").alias("max_seq"), F.col("_w.score").alias("max_score"))


def rolling_final_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final state of the rolling aggregates per key, as one grouped
    aggregate (no per-row scan needed for the last value)."""
    df = _scores(spark, data_dir)
    agg = df.groupBy("key").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.min_by(F.struct("grp", "name"), F.struct(*ORDER)).alias("_f"),
        F.max(_winner()).alias("_w"))
    return agg.select("key", "rows", "score_sum", F.col("_f.grp").alias("first_grp"),
                      F.col("_f.name").alias("first_name"), F.col("_w.seq").alias("max_seq"),
                      F.col("_w.name").alias("max_name"), F.col("_w.score").alias("max_score"))


def always_partition_one(key: str, n: int) -> int:
    """The example partitioner: every key goes to partition 1."""
    return 1


def custom_partition_scores(spark: SparkSession, data_dir: str, n: int = 2,
                            partitioner: Callable[[str, int], int] = always_partition_one,
                            out_dir: str | None = None) -> DataFrame:
    """Place each record in the output partition ``partitioner(key, n) mod n``
    and write the partitioned output; returns the rows read back with the
    partition each was written to. The partitioner is a plain Python function,
    run vectorized over Arrow batches."""
    if n < 1:
        raise ValueError("n must be at least 1")
    path = out_dir or run_dir(spark, "custom-partition")

    @F.pandas_udf("int")
    def pick(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: partitioner(k, n)).astype("int32")

    df = _scores(spark, data_dir).select("seq", "grp", "key", "name", "score")
    return place_by_id(df, n, pick(F.col("key")), path)


def balanced_score_export(spark: SparkSession, data_dir: str, n: int = 8,
                          output_format: Callable[[], OutputFormat] = JsonLinesFormat, out_dir: str | None = None,
                          bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Export the records in ``n`` files of equal size, each key in as few as that
    allows, through an output format of the caller. It writes files that
    ``spark.read.json`` reads, named ``part-<number>-...``, with arrival times as
    ``arrival_us``, microseconds since 1970. Returns the records read back with
    the number of their file."""
    if n < 1:
        raise ValueError("n must be at least 1")
    path = out_dir or run_dir(spark, "balanced-scores")
    parts = balanced_parts(_scores(spark, data_dir), "key", ORDER, _bucket(bucket_seconds), n)
    write_with_format(parts.repartitionById(n, F.col("partition_id")).select(
        "seq", F.unix_micros("arrival_ts").alias("arrival_us"), "grp", "key", "name", "score"),
        path, output_format, tasks=n)
    written = spark.read.schema("seq long, arrival_us long, grp string, key string, name string, score int").option(
        "lineSep", "\n").json(path)
    return written.select("seq", F.timestamp_micros("arrival_us").alias("arrival_ts"), "grp", "key", "name", "score",
                          F.regexp_extract("_metadata.file_name", "^part-([0-9]+)", 1).cast("int").alias("partition_id"))


def _window_aggs(spark, data_dir, size, bucket_seconds, aggs, keys=("key",)):
    return window_aggregate(_scores(spark, data_dir), list(keys), ORDER, _bucket(bucket_seconds),
                            size, aggs)


def count_window_reduce(spark: SparkSession, data_dir: str, size: int = 2,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, each complete window of ``size`` records: the first record's
    grp and name and the sum of non-null scores."""
    out = _window_aggs(spark, data_dir, size, bucket_seconds, [
        F.min_by(F.struct("grp", "name"), F.col("_rn")).alias("_f"),
        F.sum(F.col("score").cast("long")).alias("score_sum")])
    return out.select("key", "window_no", F.col("_f.grp").alias("grp"),
                      F.col("_f.name").alias("name"), "score_sum")


def count_window_all_reduce(spark: SparkSession, data_dir: str, size: int = 2,
                            bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Windows of ``size`` consecutive records of the whole input, keys mixed:
    the first record's grp, key and name, and the score sum."""
    out = _window_aggs(spark, data_dir, size, bucket_seconds, [
        F.min_by(F.struct("grp", "key", "name"), F.col("_rn")).alias("_f"),
        F.sum(F.col("score").cast("long")).alias("score_sum")], keys=())
    return out.select("window_no", F.col("_f.grp").alias("grp"), F.col("_f.key").alias("key"),
                      F.col("_f.name").alias("name"), "score_sum")


def windows_over_batches(records: DataFrame, size: int = 2,
                         bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per-key count windows through successive batches (column ``batch_no``):
    all records of a batch come before those of the next. Adds the batches of
    a window's first and last record."""
    bucket = F.col("batch_no").cast("long") * (1 << 40) + _bucket(bucket_seconds)
    out = window_aggregate(records, ["key"], ["batch_no", *ORDER], bucket, size, [
        F.min_by(F.struct("grp", "name"), F.col("_rn")).alias("_f"),
        F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.min("batch_no").alias("opened_batch"), F.max("batch_no").alias("closed_batch")])
    return out.select("key", "window_no", F.col("_f.grp").alias("grp"), F.col("_f.name").alias("name"),
                      "score_sum", "opened_batch", "closed_batch")


def count_window_aggregate(spark: SparkSession, data_dir: str, size: int = 2,
                           bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, each complete window: names newest first, each followed by a
    tab, and the score sum starting from 0."""
    out = _window_aggs(spark, data_dir, size, bucket_seconds, [
        newest_first_names(F.col("name"), F.col("_rn")).alias("names"),
        F.coalesce(F.sum(F.col("score").cast("long")), F.lit(0)).alias("score_sum")])
    return out.select("key", "window_no", "names", F.col("score_sum").cast("long"))


def count_window_process(spark: SparkSession, data_dir: str, size: int = 2,
                         bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key, each complete window reported as text with its row count and
    integer average score (truncated toward zero)."""
    out = _window_aggs(spark, data_dir, size, bucket_seconds, [
        F.count(F.lit(1)).alias("cnt"),
        F.expr("sum(cast(score AS BIGINT)) div nullif(count(score), 0)").alias("avg")])
    return out.select("key", "window_no", "cnt", F.col("avg").cast("long"),
                      F.concat(F.lit("Window:GlobalWindow count:"), F.col("cnt").cast("string"),
                               F.lit(" avg:"), F.coalesce(F.col("avg").cast("string"), F.lit("null")))
                      .alias("report"))


def count_window_assign(spark: SparkSession, data_dir: str, size: int = 2,
                        bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each record of a complete per-key window with its window number and
    1-based position in the window."""
    rows = complete_window_rows(_scores(spark, data_dir), ["key"], ORDER, _bucket(bucket_seconds), size)
    return rows.select("key", "window_no", "window_pos", "seq")


def accumulator_merge(spark: SparkSession, data_dir: str, size: int = 2,
                      bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Roll a key's window accumulators (newest-first names, score sums) up into
    one: names joined with a tab in window order, sums added."""
    windows = count_window_aggregate(spark, data_dir, size, bucket_seconds)
    merged = merge_accumulators(windows, ["key"], "names", "score_sum")
    return merged.select("key", F.col("windows").cast("long"), "names", "score_sum")


def drift_alarms(target: int, limit: int) -> Callable[[tuple, Any], tuple[tuple, list[tuple]]]:
    """A fold over scores: the level gains what each score is above ``target``,
    never falls below 0, and raises an alarm and starts again above ``limit``.
    The state is (level, alarms so far, records since the last one)."""
    def step(state: tuple, row: Any) -> tuple[tuple, list[tuple]]:
        level, alarms, records = state
        records += 1
        if row.score is not None:
            level = max(0, level + row.score - target)
        if level > limit:
            return (0, alarms + 1, 0), [(alarms + 1, row.seq, level, records)]
        return (level, alarms, records), []
    return step


def score_drift_alarms(spark: SparkSession, data_dir: str, target: int = 50, limit: int = 100,
                       seed: Any = (0, 0, 0), step: Callable[[Any, Any], tuple[Any, Iterable[tuple]]] | None = None
                       ) -> DataFrame:
    """Fold each key's records in order of arrival and give out the alarms:
    their number, the record, the level and the records since the last alarm.
    ``step`` and ``seed`` replace the fold (see :func:`drift_alarms`)."""
    records = _scores(spark, data_dir).select("key", *ORDER, "score")
    return ordered_fold(records, ["key"], ORDER, ["seq", "score"], seed, step or drift_alarms(target, limit),
                        "alarm_no long, seq long, level long, records long")


class LongestStreak(Accumulator):
    """The longest run of scores at or above ``target``, null scores left out.

    A state holds the number of scores, the run that they begin with (length,
    last record), the run that they end with (length, first record) and the
    longest one (length, first and last record)."""

    def __init__(self, target: int):
        self.target = target

    def create(self) -> tuple:
        return 0, (0, None), (0, None), (0, None, None)

    def add(self, state: tuple, row: Any) -> tuple:
        if row.score is None:
            return state
        hit, seq = int(row.score >= self.target), row.seq if row.score >= self.target else None
        return self.merge(state, (1, (hit, seq), (hit, seq), (hit, seq, seq)))

    def merge(self, earlier: tuple, later: tuple) -> tuple:
        if not earlier[0] or not later[0]:
            return earlier if earlier[0] else later
        n, head, tail, best = earlier
        m, next_head, next_tail, next_best = later
        across = (tail[0] + next_head[0], tail[1], next_head[1]) if tail[0] and next_head[0] else (0, None, None)
        return (n + m, (n + next_head[0], next_head[1] if next_head[0] else head[1]) if head[0] == n else head,
                (tail[0] + m, tail[1] if tail[0] else next_tail[1]) if next_tail[0] == m else next_tail,
                max(best, across, next_best, key=lambda run: run[0]))  # the first among equals

    def result(self, state: tuple) -> tuple:
        return *state[3], state[2][0]


def score_streaks(spark: SparkSession, data_dir: str, target: int = 50, steps: Accumulator | None = None,
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per key the longest run of consecutive scores at or above ``target``, its
    first and last record, and the length of the run that the key ends with.
    ``steps`` replaces the accumulator."""
    records = _scores(spark, data_dir).select("key", *ORDER, "score")
    return accumulate(records, ["key"], ORDER, ["seq", "score"], _bucket(bucket_seconds),
                      steps or LongestStreak(target), "longest long, first_seq long, last_seq long, current long")
