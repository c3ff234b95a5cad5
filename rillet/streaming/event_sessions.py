"""Word sessions by event time, corrected as late words arrive.

Every micro-batch writes the sessions that it changes: new and longer ones, and
those that it withdraws, because an earlier word or a merge gave the session
another start, as rows without words. A session's latest row holds.

A batch first becomes sessions of its own, in buckets of time, so a frequent word
is spread over tasks. Only these sessions, and the known ones that they may touch,
are then put in order by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.sessions import session_summary, sessionize
from rillet.session import run_dir
from rillet.sources.tables import stream_table
from rillet.streaming.jobs import run_until_caught_up

GAP_SECONDS = 10
BUCKET_SECONDS = 3600
COLUMNS = ["word", "session_start", "session_end", "left_rows", "right_rows"]
SESSIONS = "word string, session_start timestamp, session_end timestamp, left_rows long, right_rows long"

WORD_EVENT_SESSIONS_SQL = """
SELECT word, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) FILTER (WHERE side = 'L') AS left_rows, count(*) FILTER (WHERE side = 'R') AS right_rows
FROM (SELECT *, count(*) FILTER (WHERE far) OVER (PARTITION BY word ORDER BY event_ts) AS session_no
      FROM (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY word ORDER BY event_ts) > INTERVAL 10 SECOND AS far
            FROM word_events))
GROUP BY word, session_no
"""


def changed_sessions(batch: DataFrame, known: DataFrame, gap_us: int) -> DataFrame:
    """The sessions that the words of ``batch`` add to ``known`` or change there;
    withdrawn ones have no rows."""
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    parts = sessionize(batch, ["word"], F.unix_micros("event_ts"), ["event_ts", "seq"], gap_us,
                       BUCKET_SECONDS * 1_000_000)
    fresh = session_summary(parts, ["word"], "event_ts", "side").select(
        "word", F.col("first_ts").alias("session_start"), F.col("last_ts").alias("session_end"),
        "left_rows", "right_rows", F.lit(True).alias("fresh"))
    span = fresh.groupBy("word").agg(F.min(start).alias("low"), F.max(end).alias("high"))
    near = known.join(span, "word").where((start <= F.col("high") + gap_us) & (end >= F.col("low") - gap_us))

    by_start = Window.partitionBy("word").orderBy("session_start", "session_end")
    reach = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    lined_up = near.select(*COLUMNS, F.lit(False).alias("fresh")).unionByName(fresh).withColumn(
        "apart", F.when(start - reach <= gap_us, 0).otherwise(1))
    joined = lined_up.withColumn("place", F.sum("apart").over(
        by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    whole = Window.partitionBy("word", "place")
    joined = joined.select("*", F.max("fresh").over(whole).alias("changed"),
                           F.min("session_start").over(whole).alias("begin")).where("changed")
    merged = joined.groupBy("word", "begin").agg(
        F.max("session_end").alias("session_end"), F.sum("left_rows").alias("left_rows"),
        F.sum("right_rows").alias("right_rows")).withColumnRenamed("begin", "session_start")
    none = F.lit(0).cast("long")
    withdrawn = joined.where("not fresh and session_start > begin").select(
        "word", "session_start", "session_end", none.alias("left_rows"), none.alias("right_rows"))
    return merged.unionByName(withdrawn)


def word_event_sessions(spark: SparkSession, data_dir: str, gap_seconds: float = GAP_SECONDS,
                        out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Sessions of equal words on both feeds, by event time, as they stand after
    all words that have arrived; no word comes too late. Run again on the same
    folder, it goes on with the files that are new."""
    path = out_dir or run_dir(spark, "word-event-sessions")
    schema = f"{SESSIONS}, batch_id long"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(f"{path}/sessions")

    def standing(before: Column | None = None) -> DataFrame:
        rows = spark.read.schema(schema).parquet(f"{path}/sessions")
        rows = rows if before is None else rows.where(before)
        latest = F.max_by(F.struct(*COLUMNS[2:]), "batch_id")
        return rows.groupBy("word", "session_start").agg(latest.alias("row")).select(
            "word", "session_start", "row.*").where("left_rows + right_rows > 0")

    def update(batch: DataFrame, batch_id: int) -> None:
        changed_sessions(batch, standing(F.col("batch_id") < batch_id), int(gap_seconds * 1_000_000)).write.mode(
            "overwrite").parquet(f"{path}/sessions/batch_id={batch_id}")

    run_until_caught_up(stream_table(spark, data_dir, "word_events", files_per_batch).writeStream.foreachBatch(update)
                        .option("checkpointLocation", f"{path}/checkpoint"))
    return standing()
