"""Jobs over received text lines: tokens, word totals and running word counts,
channel statistics, text export and routing by channel slot.

Arrival order of lines is (arrival_ts, line_id); a repeated row is an exact
copy that counts again right after its original.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import is_blank, split_tokens, token_count
from rillet.functions.timefn import time_bucket
from rillet.operators.iterate import reachable
from rillet.operators.joins import broadcast_if_small
from rillet.operators.words import (explode_tokens, record_totals, running_line_word_count,
                                    word_totals as count_words)
from rillet.session import run_dir
from rillet.sinks.files import read_text_records, write_delimited_text
from rillet.sinks.output_format import DelimitedTextFormat, OutputFormat, write_with_format
from rillet.sources.tables import read_table

LINE_ORDER = ["arrival_ts", "line_id"]

# Expected-result SQL (DuckDB): tokens of every line, split on single spaces.
_TOKENS_EXPR = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
                "ELSE string_split(rtrim(line, ' '), ' ') END")
LINE_TOKENS_SQL = f"""
SELECT line_id, channel, arrival_ts, copy, unnest({_TOKENS_EXPR}) AS word,
       CAST(generate_subscripts({_TOKENS_EXPR}, 1) - 1 AS INTEGER) AS token_pos
FROM (SELECT *, row_number() OVER (PARTITION BY line_id) AS copy FROM text_lines)
"""

WORD_TOTALS_SQL = f"SELECT word, count(*) AS cnt FROM ({LINE_TOKENS_SQL}) GROUP BY word"

WORD_TOTALS_BY_CHANNEL_SQL = f"""
SELECT channel, word, count(*) AS cnt FROM ({LINE_TOKENS_SQL}) GROUP BY channel, word
"""

WORD_RUNNING_COUNTS_SQL = f"""
SELECT line_id, token_pos, word,
       row_number() OVER (PARTITION BY word ORDER BY arrival_ts, line_id, copy, token_pos) AS running_count
FROM ({LINE_TOKENS_SQL})
"""

REPEATED_WORDS_SQL = f"SELECT * FROM ({WORD_RUNNING_COUNTS_SQL}) WHERE running_count > 1"

TOKEN_PAIRS_SQL = f"SELECT line_id, token_pos, word, 1 AS one FROM ({LINE_TOKENS_SQL})"

FIRST_WORD_OCCURRENCES_SQL = f"""
SELECT word, f.line_id, f.token_pos, f.channel, f.arrival_ts, total FROM (
  SELECT word, arg_min({{'line_id': line_id, 'token_pos': token_pos, 'channel': channel,
                         'arrival_ts': arrival_ts}}, {{'a': arrival_ts, 'l': line_id, 'p': token_pos}}) AS f,
         count(*) AS total
  FROM ({LINE_TOKENS_SQL}) GROUP BY word)
"""

CHANNEL_ACTIVITY_SQL = f"""
WITH stats AS (
  SELECT channel, count(*) AS lines, count(DISTINCT line_id) AS distinct_lines,
         CAST(sum(len({_TOKENS_EXPR})) AS BIGINT) AS tokens,
         count(*) FILTER (WHERE rtrim(line, ' ') = '') AS blank_lines,
         min(arrival_ts) AS first_ts, max(arrival_ts) AS last_ts
  FROM text_lines GROUP BY channel)
SELECT coalesce(s.channel, c.channel) AS channel, c.channel IS NOT NULL AS listed, c.label, c.slot,
       coalesce(s.lines, 0) AS lines, coalesce(s.distinct_lines, 0) AS distinct_lines,
       coalesce(s.tokens, 0) AS tokens, coalesce(s.blank_lines, 0) AS blank_lines, s.first_ts, s.last_ts
FROM stats s FULL OUTER JOIN channels c ON s.channel = c.channel
"""

WORD_TOTALS_TEXT_EXPORT_SQL = f"SELECT word || chr(9) || cnt AS value FROM ({WORD_TOTALS_SQL})"

RUNNING_COUNTS_TEXT_EXPORT_SQL = f"""
SELECT word || chr(9) || running_count AS value FROM ({WORD_RUNNING_COUNTS_SQL})
"""

ROUTE_LINES_BY_CHANNEL_SLOT_SQL = """
SELECT t.line_id, t.channel, c.slot, t.line FROM text_lines t JOIN channels c USING (channel)
"""

WORD_PAIR_TOTALS_SQL = f"""
SELECT a.word AS first_word, b.word AS second_word, count(*) AS cnt
FROM ({LINE_TOKENS_SQL}) a JOIN ({LINE_TOKENS_SQL}) b
  ON a.line_id = b.line_id AND a.copy = b.copy AND a.token_pos + 1 = b.token_pos
GROUP BY ALL
"""

DAILY_TRENDING_WORDS_SQL = f"""
WITH days AS (SELECT CAST(arrival_ts AS DATE) AS day, word, count(*) AS cnt FROM ({LINE_TOKENS_SQL}) GROUP BY ALL),
grown AS (SELECT d.day, d.word, d.cnt, coalesce(p.cnt, 0) AS prev_cnt
          FROM days d LEFT JOIN days p ON p.word = d.word AND p.day + 1 = d.day)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt - prev_cnt DESC, word) AS INTEGER) AS rank,
       word, cnt, prev_cnt
FROM grown WHERE cnt > prev_cnt QUALIFY rank <= 10
"""


def line_tokens(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(line_id, token_pos, word, ...) for every token of every line."""
    keep = ["line_id", "arrival_ts"] if keep is None else keep
    return explode_tokens(lines, "line", keep)


def running_counts(lines: DataFrame, bucket_seconds: float | None = None) -> DataFrame:
    """Per token occurrence: line_id, token_pos, word, running_count. Words are
    counted in stretches of neighbouring lines, of ``bucket_seconds`` at most if given."""
    bucket = None if bucket_seconds is None else time_bucket(F.unix_micros("arrival_ts"), bucket_seconds)
    counted = running_line_word_count(lines, "line", LINE_ORDER, bucket)
    return counted.select("line_id", F.col("token_pos").cast("int"), "word", "running_count")


#: Input of a task that holds a row for each of its words.
TASK_BYTES = 8 << 20


def _lines(spark: SparkSession, data_dir: str, cols: list[str], task_bytes: int | None = None) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", cols, task_bytes=task_bytes)


def with_copies(rows: DataFrame) -> DataFrame:
    """Number exact copies of a row from 1, in a column ``copy``, so that what is
    made of them can follow each other copy by copy."""
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).cast("int").alias("_copies"))
    return counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))


def token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, 1) pairs, one per token of every received line, in arrival order
    (a range-partitioned sort, so the rows can be streamed to a client one
    partition at a time with ``toLocalIterator``)."""
    tokens = line_tokens(with_copies(_lines(spark, data_dir, ["line_id", "arrival_ts", "line"])),
                         ["line_id", "arrival_ts", "copy"])
    return tokens.orderBy("arrival_ts", "line_id", "copy", "token_pos").select(
        "line_id", F.col("token_pos").cast("int"), "word", F.lit(1).cast("int").alias("one"))


def word_running_counts(spark: SparkSession, data_dir: str,
                        bucket_seconds: float | None = None) -> DataFrame:
    """Running count of each word at every occurrence, in arrival order."""
    lines = read_table(spark, data_dir, "text_lines", ["line_id", "arrival_ts", "line"], spread=False)
    return running_counts(lines, bucket_seconds)


def repeated_words(spark: SparkSession, data_dir: str,
                   bucket_seconds: float | None = None) -> DataFrame:
    """Second and later occurrences of each word with their running counts."""
    return word_running_counts(spark, data_dir, bucket_seconds).where(F.col("running_count") > 1)


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total occurrences of every word over all lines."""
    return count_words(line_tokens(_lines(spark, data_dir, ["line_id", "line"]), []))


def neighbouring_words(line: Column) -> Column:
    """Every two words that follow each other in a line."""
    words = split_tokens(line)
    pairs = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs),
                      lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))


def word_pair_totals(spark: SparkSession, data_dir: str,
                     flat_map: Callable[[Column], Column] = neighbouring_words) -> DataFrame:
    """How often each record occurs that ``flat_map`` makes of the lines. It
    turns a line into an array of structs, whose fields become the columns."""
    return record_totals(read_table(spark, data_dir, "text_lines", ["line"], spread=False), "line", flat_map)


def word_reach(spark: SparkSession, data_dir: str, start: str | None = None, min_count: int = 5) -> DataFrame:
    """All words that can be reached from ``start`` over pairs of words that
    follow each other at least ``min_count`` times, with the round that first
    reaches them. By default the start is the most frequent word, the first in
    byte order among equals."""
    path = run_dir(spark, "word-links")
    word_pair_totals(spark, data_dir).where(F.col("cnt") >= min_count).select(
        F.col("first_word").alias("source"), F.col("second_word").alias("target")).write.parquet(path)
    first = (word_totals(spark, data_dir).orderBy(F.desc("cnt"), "word").limit(1).select("word") if start is None
             else spark.createDataFrame([(start,)], "word string"))
    return reachable(spark.read.parquet(path), first)


def daily_trending_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per UTC day the ``k`` words whose occurrences grew most over the day
    before; the first in byte order among equals."""
    tokens = line_tokens(_lines(spark, data_dir, ["line_id", "arrival_ts", "line"]), ["arrival_ts"])
    number = F.expr("int(floor(unix_micros(arrival_ts) / 86400000000))")
    counts = tokens.groupBy(F.date_add(F.lit("1970-01-01").cast("date"), number).alias("day"), "word").agg(
        F.count(F.lit(1)).alias("cnt"))
    both = counts.select("day", "word", "cnt", F.lit(0).alias("prev_cnt")).union(
        counts.select(F.date_add("day", 1), "word", F.lit(0), "cnt"))
    grown = both.groupBy("day", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt")
                                            ).where("cnt > prev_cnt")
    order = Window.partitionBy("day").orderBy((F.col("prev_cnt") - F.col("cnt")), "word")
    return grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "day", "rank", "word", "cnt", "prev_cnt")


def word_totals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word per channel."""
    tokens = line_tokens(_lines(spark, data_dir, ["channel", "line"]), ["channel"])
    return count_words(tokens, by=["channel"]).select("channel", "word", "cnt")


def first_word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when every word first arrived, and its total count. A min_by
    aggregate, combined map-side, so a frequent word costs one row per task."""
    lines = _lines(spark, data_dir, ["line_id", "channel", "arrival_ts", "line"], TASK_BYTES)
    tokens = line_tokens(lines, ["line_id", "channel", "arrival_ts"])
    first = F.min_by(F.struct("line_id", "token_pos", "channel", "arrival_ts"),
                     F.struct("arrival_ts", "line_id", "token_pos"))
    agg = tokens.groupBy("word").agg(first.alias("f"), F.count(F.lit(1)).alias("total"))
    return agg.select("word", F.col("f.line_id").alias("line_id"),
                      F.col("f.token_pos").cast("int").alias("token_pos"),
                      F.col("f.channel").alias("channel"), F.col("f.arrival_ts").alias("arrival_ts"),
                      "total")


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, listed in the directory or seen in the lines: line, distinct
    line, token and blank-line counts and the first and last arrival."""
    lines = _lines(spark, data_dir, ["line_id", "channel", "arrival_ts", "line"])
    stats = lines.groupBy("channel").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("line_id").alias("distinct_lines"),
        F.sum(token_count(F.col("line"))).cast("long").alias("tokens"),
        F.count(F.when(is_blank(F.col("line")), 1)).alias("blank_lines"),
        F.min("arrival_ts").alias("first_ts"), F.max("arrival_ts").alias("last_ts"))
    directory = broadcast_if_small(read_table(spark, data_dir, "channels", ["channel", "label", "slot"])
                                   .withColumn("listed", F.lit(True)))
    joined = stats.join(directory, "channel", "full_outer")
    return joined.select(
        "channel", F.coalesce("listed", F.lit(False)).alias("listed"), "label", "slot",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ["lines", "distinct_lines", "tokens", "blank_lines"]],
        "first_ts", "last_ts")


def approx_distinct_words_by_channel(spark: SparkSession, data_dir: str,
                                     rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per channel with a HyperLogLog++ sketch
    (relative standard deviation ``rsd``); sketches merge map-side, so no
    word is shuffled."""
    tokens = line_tokens(_lines(spark, data_dir, ["channel", "line"]), ["channel"])
    return tokens.groupBy("channel").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_est"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent words with their counts. Counts are combined map-side
    and the top k is taken per partition before the final merge (an ordered
    take, not a global sort), so the counts returned are exact, well inside
    the allowed error."""
    totals = count_words(line_tokens(_lines(spark, data_dir, ["line_id", "line"]), []))
    return totals.orderBy(F.desc("cnt"), "word").limit(k).select(
        "word", F.col("cnt").alias("est_count"))


def word_totals_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write final word totals as ``word<TAB>count`` text records, one per line,
    and return the records read back."""
    path = out_dir or run_dir(spark, "word-totals-text")
    totals = word_totals(spark, data_dir)
    write_delimited_text(totals, [F.col("word"), F.col("cnt")], path)
    return read_text_records(spark, path)


def running_counts_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               bucket_seconds: float | None = None) -> DataFrame:
    """Write every running word-count update as ``word<TAB>count`` text records
    and return the records read back (batch form of the streaming export)."""
    path = out_dir or run_dir(spark, "word-count-text")
    counts = word_running_counts(spark, data_dir, bucket_seconds)
    write_delimited_text(counts, [F.col("word"), F.col("running_count")], path)
    return read_text_records(spark, path)


def route_lines_by_channel_slot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each line into the output partition its channel's ``slot`` names,
    whatever its number, and lines of unlisted channels into a reject folder.
    The partition is a folder ``slot=<number>``, which every task that has lines
    for it writes a file to. Returns the routed rows read back."""
    path = out_dir or run_dir(spark, "routed-lines")
    lines = _lines(spark, data_dir, ["line_id", "channel", "line"])
    directory = broadcast_if_small(read_table(spark, data_dir, "channels", ["channel", "slot"]))
    routed = lines.join(directory, "channel", "inner").select("line_id", "channel", "slot", "line")
    routed.write.mode("errorifexists").partitionBy("slot").parquet(f"{path}/routed")
    lines.join(directory, "channel", "left_anti").write.mode("errorifexists").parquet(f"{path}/rejected")
    return spark.read.schema(routed.schema).parquet(f"{path}/routed").select("line_id", "channel", "slot", "line")


def word_totals_custom_format(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              output_format: Callable[[], OutputFormat] = DelimitedTextFormat) -> DataFrame:
    """Write word totals through a user-supplied output format (configure,
    open per task, write per record, close) and return the records read back."""
    path = out_dir or run_dir(spark, "custom-format")
    write_with_format(word_totals(spark, data_dir), path, output_format)
    return read_text_records(spark, path)


WORD_ALERTS_SQL = f"""
WITH received AS (
  SELECT *, 1 AS batch_no FROM text_batch_1 UNION ALL BY NAME SELECT *, 2 AS batch_no FROM text_batch_2
  UNION ALL BY NAME SELECT *, 3 AS batch_no FROM text_batch_3),
tokens AS (
  SELECT batch_no, line_id, channel, arrival_ts, copy, unnest({_TOKENS_EXPR}) AS word,
         CAST(generate_subscripts({_TOKENS_EXPR}, 1) - 1 AS INTEGER) AS token_pos
  FROM (SELECT *, row_number() OVER (PARTITION BY batch_no, line_id) AS copy FROM received))
SELECT word, CAST(batch_no AS INTEGER) AS batch_no, line_id, token_pos, channel, arrival_ts FROM tokens
QUALIFY row_number() OVER (PARTITION BY word ORDER BY batch_no, arrival_ts, line_id, copy, token_pos) = 20
"""

LINES_ONCE_SQL = """
SELECT line_id, channel, arrival_ts, line, CAST(batch_no AS INTEGER) AS batch_no
FROM (SELECT *, 1 AS batch_no FROM text_batch_1 UNION ALL BY NAME SELECT *, 2 AS batch_no FROM text_batch_2
      UNION ALL BY NAME SELECT *, 3 AS batch_no FROM text_batch_3)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY batch_no) = 1
"""
