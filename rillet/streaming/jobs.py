"""Streaming jobs: tables read as streams of their files (or a counter source)
and written to result tables.

Each job takes an output folder; running it again on the same folder resumes
from its checkpoint (files already processed are not read again, and the sinks
are exactly-once), so a stop and restart neither loses nor double-counts rows.
The returned DataFrame is the result table read back.

Jobs whose results depend on arrival order keep the records themselves as
their state: new files are appended to a table, and the ordered operators run
over it. A record that arrives in a later file than its successors therefore
still takes its right place, and no key's records have to fit into one task.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.operators.words import explode_tokens
from rillet.plans import events, feeds, ranges, scores, text_lines
from rillet.session import run_dir
from rillet.sinks.callback import RecordContextSink
from rillet.sinks.ledger import LineWriter, RowHandler, deliver_once
from rillet.sources.counters import register_counters
from rillet.sources.tables import read_table, stream_table, table_path
from rillet.streaming.state import running_count_stream


def run_until_caught_up(writer: DataStreamWriter, timeout: float | None = None,
                        available_now: bool = True) -> None:
    """Start a query and let it consume everything available. If that takes
    more than ``timeout`` seconds, the query is stopped and an error raised."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        try:
            if q.awaitTermination(timeout) is False:
                raise TimeoutError(f"the query did not finish in {timeout} seconds")
        finally:
            q.stop()
    else:
        q = writer.trigger(processingTime="0 seconds").start()
        try:
            q.processAllAvailable()
        finally:
            q.stop()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _line_tokens(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    lines = stream_table(spark, data_dir, "text_lines", files_per_batch).select("line_id", "arrival_ts", "line")
    return explode_tokens(lines, "line", ["line_id", "arrival_ts"])


def ingest(spark: SparkSession, data_dir: str, name: str, path: str,
           files_per_batch: int | None = None) -> str:
    """Append the files of a table that arrived since the last run to a table of
    the same name under ``<path>/input``, and return that folder. A batch that
    is replayed after a failure overwrites its own rows."""
    target = table_path(f"{path}/input", name)

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    run_until_caught_up(stream_table(spark, data_dir, name, files_per_batch).writeStream.foreachBatch(append)
                        .option("checkpointLocation", f"{path}/checkpoint"))
    return f"{path}/input"


def next_version(path: str) -> str:
    """A folder for a new version of a job's result table; the latest has the
    highest number, and earlier ones stay for those who still read them."""
    return f"{path}/result/version={time.time_ns()}"


def publish(result: DataFrame, path: str) -> DataFrame:
    """Write the next version of a job's result table and read it back."""
    version = next_version(path)
    result.write.parquet(version)
    return result.sparkSession.read.schema(result.schema).parquet(version)


def _over_stream(spark: SparkSession, data_dir: str, name: str, query: Callable[[SparkSession, str], DataFrame],
                 out_dir: str | None, files_per_batch: int | None) -> DataFrame:
    """Run ``query`` over all records of a table that its stream has brought."""
    path = out_dir or run_dir(spark, name)
    return publish(query(spark, ingest(spark, data_dir, name, path, files_per_batch)), path)


def socket_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Lines read as a stream of appended files, split into words, with each
    word's running count at every occurrence."""
    return _over_stream(spark, data_dir, "text_lines", text_lines.word_running_counts, out_dir, files_per_batch)


def token_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    """(word, 1) pairs of a stream of lines, sorted by arrival for a client that
    reads them with ``toLocalIterator``."""
    path = out_dir or run_dir(spark, "token-pairs")
    return text_lines.token_pairs(spark, ingest(spark, data_dir, "text_lines", path, files_per_batch))


def word_count_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Every running word-count update of a stream of lines written as a
    ``word<TAB>count`` text record."""
    path = out_dir or run_dir(spark, "word-count-export")
    return text_lines.running_counts_text_export(
        spark, ingest(spark, data_dir, "text_lines", path, files_per_batch), next_version(path))


def stream_rolling_score_sum(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Per-key running score totals of a stream, one output row per record."""
    return _over_stream(spark, data_dir, "score_records", scores.rolling_score_sum, out_dir, files_per_batch)


def count_window_reduce(spark: SparkSession, data_dir: str, size: int = 2, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per key, every ``size`` consecutive records of a stream: the first
    record's grp and name and the score sum. Incomplete windows wait."""
    return _over_stream(spark, data_dir, "score_records",
                        lambda s, d: scores.count_window_reduce(s, d, size), out_dir, files_per_batch)


def count_window_all_reduce(spark: SparkSession, data_dir: str, size: int = 2, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """As :func:`count_window_reduce`, over all keys together."""
    return _over_stream(spark, data_dir, "score_records",
                        lambda s, d: scores.count_window_all_reduce(s, d, size), out_dir, files_per_batch)


def count_window_aggregate(spark: SparkSession, data_dir: str, size: int = 2, out_dir: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Per key, each complete window's names newest first (tab after each) and
    the score sum from 0."""
    return _over_stream(spark, data_dir, "score_records",
                        lambda s, d: scores.count_window_aggregate(s, d, size), out_dir, files_per_batch)


def count_window_process(spark: SparkSession, data_dir: str, size: int = 2, out_dir: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per key, each complete window reported as text with its count and integer
    average."""
    return _over_stream(spark, data_dir, "score_records",
                        lambda s, d: scores.count_window_process(s, d, size), out_dir, files_per_batch)


def session_join(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Matched pairs of the two word feeds in shared sessions, over a stream."""
    return _over_stream(spark, data_dir, "feed_words", feeds.session_join, out_dir, files_per_batch)


def session_cogroup(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Both feeds' rows of every word session, over a stream."""
    return _over_stream(spark, data_dir, "feed_words", feeds.session_cogroup, out_dir, files_per_batch)


def connect_first_seen(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Each left arrival with the count its word was first seen with on either
    feed, over a stream."""
    return _over_stream(spark, data_dir, "feed_words", feeds.connect_first_seen, out_dir, files_per_batch)


def split_select(spark: SparkSession, data_dir: str, route: str = "odd", out_dir: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """The numbers of a stream of ranges that are tagged with ``route``."""
    return _over_stream(spark, data_dir, "num_ranges",
                        lambda s, d: ranges.split_select(s, d, route), out_dir, files_per_batch)


def purchase_last_click(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """Every purchase of a stream with its user's latest earlier click."""
    return _over_stream(spark, data_dir, "events", events.purchase_last_click, out_dir, files_per_batch)


def count_windows_over_batches(spark: SparkSession, data_dir: str, size: int = 2,
                               out_dir: str | None = None) -> DataFrame:
    """Per-key count windows of score records that arrive in three successive
    tables; a window left open by one is filled by the next."""
    path = out_dir or run_dir(spark, "batch-windows")
    batches = [read_table(spark, ingest(spark, data_dir, f"score_batch_{n}", f"{path}/{n}"), f"score_batch_{n}")
               .drop("batch_id").withColumn("batch_no", F.lit(n)) for n in (1, 2, 3)]
    return publish(scores.windows_over_batches(batches[0].unionByName(batches[1]).unionByName(batches[2]), size),
                   path)


def ingest_lines_once(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that arrive in three successive tables, each kept as first
    delivered; what is delivered again goes to a table ``redelivered``."""
    path = out_dir or run_dir(spark, "lines-once")
    columns = ["line_id", "channel", "arrival_ts", "line"]
    kept = None
    for n in (1, 2, 3):
        def divide(batch: DataFrame, batch_id: int, n: int = n, kept: DataFrame | None = kept) -> None:
            before = [kept] if kept is not None else []
            if batch_id:
                own = batch.sparkSession.read.parquet(f"{path}/lines/batch_no={n}")
                before.append(own.where(F.col("batch_id") < batch_id))
            copy = F.row_number().over(Window.partitionBy("line_id").orderBy("arrival_ts", "channel", "line"))
            rows = batch.select(*columns, copy.alias("copy"))
            for known in before:
                rows = rows.join(known.select("line_id", F.lit(0).alias("known")), "line_id", "left").select(
                    *columns, (F.coalesce("known", F.lit(1)) * F.col("copy")).alias("copy"))
            rows = rows.persist()
            try:
                for table, part in (("lines", rows.where("copy = 1")), ("redelivered", rows.where("copy != 1"))):
                    part.select(*columns).write.mode("overwrite").parquet(
                        f"{path}/{table}/batch_no={n}/batch_id={batch_id}")
            finally:
                rows.unpersist()

        run_until_caught_up(stream_table(spark, data_dir, f"text_batch_{n}").writeStream.foreachBatch(divide)
                            .option("checkpointLocation", f"{path}/checkpoint/{n}"))
        kept = spark.read.parquet(f"{path}/lines").where(F.col("batch_no") <= n)
    return kept.select(*columns, "batch_no")


def word_count_callback_sink(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Running word counts delivered record by record to a callback sink that
    also records the batch id, processing time and watermark (none is tracked
    here, so it is null).

    The counts of a word are 1, 2, ... in any order of arrival, so lines that
    arrive later only add counts; each is delivered once, by the run that
    first finds it."""
    path = out_dir or run_dir(spark, "word-count-callback")
    counted = text_lines.word_running_counts(
        spark, ingest(spark, data_dir, "text_lines", path, files_per_batch)).select("word", "running_count")
    table = table_path(path, "counts")
    spark.createDataFrame([], counted.schema).write.mode("ignore").parquet(table)
    known = spark.read.schema(counted.schema).parquet(table)
    if not known.isEmpty():
        last = known.groupBy("word").agg(F.max("running_count").alias("last"))
        counted = counted.join(last, "word", "left").where(
            F.col("running_count") > F.coalesce("last", F.lit(0))).drop("last")
    counted.write.mode("append").parquet(table)

    schema = pa.schema([("word", pa.string()), ("running_count", pa.int64())])
    sink = RecordContextSink(f"{path}/result", ["word", "running_count"], schema)
    run_until_caught_up(stream_table(spark, path, "counts").writeStream.foreach(sink)
                        .option("checkpointLocation", f"{path}/delivered"))
    return spark.read.parquet(f"{path}/result").select(
        "word", "running_count", F.col("batch_id").cast("long"), "processed_ts", "watermark")


def _word_alerts(lines: DataFrame, counts: DataFrame, threshold: int) -> tuple[DataFrame, DataFrame]:
    """Occurrence number ``threshold`` of every word that reaches it in new
    ``lines``, after the occurrences in ``counts`` (word, cnt); and the counts
    with those of the lines. Only the first occurrences of a word move."""
    copies = text_lines.with_copies(lines.select("arrival_ts", "line_id", "channel", "line"))
    tokens = explode_tokens(copies, "line", ["arrival_ts", "line_id", "channel", "copy"])
    order = Window.partitionBy("word").orderBy("arrival_ts", "line_id", "copy", "token_pos")
    early = tokens.withColumn("place", F.row_number().over(order)).where(F.col("place") <= threshold)
    reached = early.join(counts, "word", "left").where(
        F.coalesce("cnt", F.lit(0)) + F.col("place") == threshold)
    new = explode_tokens(lines, "line", []).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return (reached.select("word", "line_id", F.col("token_pos").cast("int"), "channel", "arrival_ts"),
            counts.union(new.select("word", "cnt")).groupBy("word").agg(F.sum("cnt").alias("cnt")))


def _changed_days(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger rows (key, day, records, day_sum, total) that new records change
    or add: those of their days and of all later days of their keys."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.expr("int(floor(unix_micros(arrival_ts) / 86400000000))"))
    new = batch.groupBy("key", day.alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(F.col("score").cast("long")), F.lit(0)).alias("day_sum"))
    first = new.groupBy("key").agg(F.min("day").alias("since"))
    old = ledger.join(first.select("key"), "key", "left_semi").select("key", "day", "records", "day_sum")
    days = new.union(old).groupBy("key", "day").agg(
        F.sum("records").alias("records"), F.sum("day_sum").alias("day_sum"))
    total = F.sum("day_sum").over(Window.partitionBy("key").orderBy("day"))  # a row per day of a key
    return days.withColumn("total", total).join(first, "key").where("day >= since").drop("since")


def score_daily_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every key's records, score sum and running total by UTC day, kept up to
    date as records arrive in three successive tables.

    A batch writes the rows that it changes, among them all later days of a key
    with late records, and leaves the others as they are; the current row of a
    key and day is the one of the latest batch."""
    path, columns = out_dir or run_dir(spark, "daily-ledger"), ["key", "day", "records", "day_sum", "total"]
    schema = "key string, day date, records long, day_sum long, total long, batch_no int, batch_id long"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_no", "batch_id").parquet(f"{path}/ledger")

    def current(before: Column | None = None) -> DataFrame:
        rows = spark.read.schema(schema).parquet(f"{path}/ledger")
        rows = rows if before is None else rows.where(before)
        latest = F.max_by(F.struct("records", "day_sum", "total"), F.struct("batch_no", "batch_id"))
        return rows.groupBy("key", "day").agg(latest.alias("row")).select("key", "day", "row.*")

    for n in (1, 2, 3):
        def update(batch: DataFrame, batch_id: int, n: int = n) -> None:
            earlier = (F.col("batch_no") < n) | (F.col("batch_no") == n) & (F.col("batch_id") < batch_id)
            _changed_days(batch, current(earlier)).select(*columns).write.mode("overwrite").parquet(
                f"{path}/ledger/batch_no={n}/batch_id={batch_id}")

        run_until_caught_up(stream_table(spark, data_dir, f"score_batch_{n}").writeStream.foreachBatch(update)
                            .option("checkpointLocation", f"{path}/checkpoint/{n}"))
    return current()


def word_alerts(spark: SparkSession, data_dir: str, threshold: int = 20, handler: RowHandler | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Call ``handler`` once for every word, when it occurs for the
    ``threshold``-th time in lines that arrive in three successive tables.

    Each run reads new files only: it adds their words to the counts of the run
    before, writes the alerts to a table, and hands over those that no run has
    handed over yet. Without a handler, alerts go to text files under
    ``messages``. Returns all alerts."""
    path = out_dir or run_dir(spark, "word-alerts")
    handler = handler or LineWriter(f"{path}/messages")
    before = spark.createDataFrame([], "word string, cnt long")
    alerts = "word string, line_id long, token_pos int, channel string, arrival_ts timestamp"

    for n in (1, 2, 3):
        def count(batch: DataFrame, batch_id: int, n: int = n, before: DataFrame = before) -> None:
            if batch_id:
                before = spark.read.parquet(f"{path}/counts/{n}/{batch_id - 1}")
            reached, counts = _word_alerts(batch, before, threshold)
            counts.write.mode("overwrite").parquet(f"{path}/counts/{n}/{batch_id}")
            written = f"{path}/alerts/batch_no={n}/batch_id={batch_id}"
            reached.write.mode("overwrite").parquet(written)
            deliver_once(spark.read.schema(alerts).parquet(written).withColumn("batch_no", F.lit(n)), ["word"],
                         handler, f"{path}/ledger")

        run_until_caught_up(stream_table(spark, data_dir, f"text_batch_{n}").writeStream.foreachBatch(count)
                            .option("checkpointLocation", f"{path}/checkpoint/{n}"))
        last = latest_batch(spark, f"{path}/counts/{n}")
        before = spark.read.parquet(last) if last else before
    return spark.read.schema(f"{alerts}, batch_no int").parquet(f"{path}/alerts").select(
        "word", "batch_no", "line_id", "token_pos", "channel", "arrival_ts")


def latest_batch(spark: SparkSession, folder: str) -> str | None:
    """The subfolder with the highest number, if there is one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = [int(s.getPath().getName()) for s in files.listStatus(path)] if files.exists(path) else []
    return f"{folder}/{max(numbers)}" if numbers else None


def stream_word_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Word totals maintained as lines stream in. Each micro-batch upserts the
    totals that changed: they are written under the batch's id (a replayed
    batch overwrites its own folder), and the table's current value of a word
    is its row from the latest batch."""
    path = out_dir or run_dir(spark, "stream-word-totals")
    totals = _line_tokens(spark, data_dir, files_per_batch).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/totals/batch_id={batch_id}")

    run_until_caught_up(totals.writeStream.outputMode("update").foreachBatch(upsert)
                        .option("checkpointLocation", f"{path}/checkpoint"))
    return current_totals(spark, f"{path}/totals")


def current_totals(spark: SparkSession, table: str) -> DataFrame:
    """Latest total per word of an upsert table written by :func:`stream_word_totals`."""
    return spark.read.parquet(table).groupBy("word").agg(
        F.max_by("cnt", "batch_id").alias("cnt"))


def counter_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A counter source emits '0', '1', ... as a stream, as many records as the
    stamped records have distinct ids; each record's running word count is
    appended to a result table. The query is stopped once it has caught up."""
    path = out_dir or run_dir(spark, "counter-word-count")
    n = read_table(spark, data_dir, "stamped_records", ["seq"]).select(
        F.count_distinct("seq")).first()[0]
    register_counters(spark)
    records = spark.readStream.format("rillet_counter").option("n", str(n)).load()
    words = records.select("seq", F.col("payload").alias("word"))
    schema = "seq long, word string, running_count long, batch_id long"
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("batch_id").parquet(f"{path}/result")
    run_until_caught_up(running_count_stream(words, "word", ["seq"], path), available_now=False)
    return spark.read.schema(schema).parquet(f"{path}/result").select("word", "running_count")


def ingest_stamped(spark: SparkSession, data_dir: str, path: str, dated: bool = False) -> None:
    """Read stamped records as a stream; each micro-batch is parsed once and
    written twice: every record with its parse result to ``records``, and the
    malformed ones with their reason to ``quarantine``. With ``dated``, stamps
    after the year 9999 are malformed too (reason 'time'). Both are written under
    the batch id, so a replayed batch overwrites its own output."""
    from rillet.plans.stamped import parse_stamped

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_stamped(batch)
        if dated:
            parsed = parsed.withColumn("reason", F.coalesce("reason", F.when(F.col("event_ts").isNull(), "time")))
        parsed = parsed.persist()
        try:
            parsed.write.mode("overwrite").parquet(f"{path}/records/batch_id={batch_id}")
            parsed.where(F.col("reason").isNotNull()).select(
                "seq", "source_id", "payload", "arrival_ts", "reason") \
                .write.mode("overwrite").parquet(f"{path}/quarantine/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    stream = stream_table(spark, data_dir, "stamped_records")
    run_until_caught_up(stream.writeStream.foreachBatch(split)
                        .option("checkpointLocation", f"{path}/checkpoint"))


def _stamped_watermark_job(spark: SparkSession, data_dir: str, rule, name: str,
                           out_dir: str | None, dated: bool = False) -> DataFrame:
    path = out_dir or run_dir(spark, name)
    ingest_stamped(spark, data_dir, path, dated)
    parsed = spark.read.parquet(f"{path}/records").drop("batch_id")
    return publish(rule(parsed), path)


def periodic_watermark_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stamped records ingested as a stream (malformed ones quarantined), then
    audited against a 5-second periodic arrival-clock watermark; payload token
    counts are written to a result table."""
    from rillet.plans.stamped import periodic_watermark_tokens
    return _stamped_watermark_job(spark, data_dir, periodic_watermark_tokens, "periodic-watermark", out_dir)


def punctuated_watermark_word_count(spark: SparkSession, data_dir: str,
                                    out_dir: str | None = None) -> DataFrame:
    """As :func:`periodic_watermark_word_count`, with per-record watermark
    proposals behind or ahead of arrival by counter."""
    from rillet.plans.stamped import punctuated_watermark_tokens
    return _stamped_watermark_job(spark, data_dir, punctuated_watermark_tokens, "punctuated-watermark", out_dir)


def source_watermark_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """As :func:`periodic_watermark_word_count`, with the watermarks the
    producers declared."""
    from rillet.plans.stamped import source_watermark_tokens
    return _stamped_watermark_job(spark, data_dir, source_watermark_tokens, "source-watermark", out_dir)


def stamped_hourly_counts(spark: SparkSession, data_dir: str, delay_seconds: float = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Stamped records ingested as a stream (malformed ones quarantined) and
    counted per source and event-time hour, late ones apart."""
    from rillet.plans.stamped import hourly_counts
    return _stamped_watermark_job(spark, data_dir, lambda parsed: hourly_counts(parsed, delay_seconds),
                                  "stamped-hours", out_dir, dated=True)


def stream_session_join_event_time(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                   gap_seconds: float = 10, allowed_delay: str = "1 minute",
                                   files_per_batch: int | None = None) -> DataFrame:
    """Session join of the two word feeds on a stream with an event-time
    watermark (``allowed_delay`` behind the latest arrival). Rows older than
    the watermark are dropped; a session's pairs are appended once the
    watermark passes its end, so sessions still open when the input stops are
    not emitted."""
    from rillet.streaming.state import session_join_stream
    path = out_dir or run_dir(spark, "stream-session-join")
    feeds = stream_table(spark, data_dir, "feed_words", files_per_batch).select(
        "seq", "side", "word", "n", "arrival_ts", F.unix_micros("arrival_ts").alias("_us")
    ).withWatermark("arrival_ts", allowed_delay)
    joined = session_join_stream(feeds, "word", "_us", ["_us", "seq"], "side", "seq",
                                 int(gap_seconds * 1_000_000))
    out = joined.select("word", "session_no", "left_pos", "right_pos",
                        F.col("left_id").alias("left_seq"), F.col("right_id").alias("right_seq"),
                        F.concat("word", F.lit("=="), "word").alias("pair_text"))
    run_until_caught_up(out.writeStream.format("parquet").outputMode("append")
                        .option("path", f"{path}/result").option("checkpointLocation", f"{path}/checkpoint"))
    return spark.read.parquet(f"{path}/result")
