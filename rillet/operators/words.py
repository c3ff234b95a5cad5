"""Tokenizing and word counts over text lines."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.text import split_lines, split_tokens
from rillet.functions.timefn import epoch_micros
from rillet.operators.scan import BUCKET, occurrence_count

#: Bytes of text whose words, or pairs of words, a task keeps in memory.
TASK_TEXT = 4 << 20


def explode_tokens(df: DataFrame, line: str, keep: list[str], pos: str = "token_pos",
                   word: str = "word", sep: str = " ") -> DataFrame:
    """One row per token of ``line`` with its 0-based position (a generator in
    the scan's task; no shuffle)."""
    return df.select(*keep, F.posexplode(split_tokens(F.col(line), sep)).alias(pos, word))


def explode_lines(df: DataFrame, text: str, keep: list[str], line_no: str = "line_no",
                  line: str = "line") -> DataFrame:
    """One row per line-feed-delimited line of ``text``, numbered from 0; a null
    text gives no rows."""
    return df.select(*keep, F.posexplode(split_lines(F.col(text))).alias(line_no, line))


def word_totals(tokens: DataFrame, word: str = "word", by: list[str] | None = None,
                out: str = "cnt") -> DataFrame:
    """Occurrences per word (and per ``by`` columns). Partial aggregation before
    the shuffle turns a hot word into one row per task."""
    return tokens.groupBy(*(by or []), word).agg(F.count(F.lit(1)).alias(out))


def running_word_count(tokens: DataFrame, record: list[str], pos: str, bucket: Column | None,
                       word: str = "word", out: str = "running_count") -> DataFrame:
    """Running count of each word in (record order, token position) order, where
    exact copies of a record count again right after it. A hot word is cut into
    buckets, so it runs in many tasks."""
    return occurrence_count(tokens, word, record, pos, bucket, out).drop(BUCKET)


def _text_tasks(lines: DataFrame, line: str, task_text: int | None = None) -> int:
    """The number of tasks that get about ``task_text`` bytes of the lines each."""
    size = lines.agg(F.sum(F.octet_length(line))).first()[0]
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-(size or 0) // (task_text or TASK_TEXT)))


def record_totals(lines: DataFrame, line: str, flat_map: Callable[[Column], Column], out: str = "cnt",
                  task_text: int | None = None) -> DataFrame:
    """How often each record occurs that ``flat_map`` makes of the lines, an array
    of structs for each.

    Most records may be different, so both the tasks that count in a part of the
    lines and those that add up these counts grow in number with the text, not in
    memory; the latter's number would else be that of the session's setting.
    """
    tasks = _text_tasks(lines, line, task_text)
    dealt = lines.withColumn("_part", F.monotonically_increasing_id() % (4 * tasks)).repartition(tasks, "_part")
    found = dealt.select("_part", F.inline(flat_map(F.col(line))))
    names = found.columns[1:]
    counted = found.groupBy("_part", *names).agg(F.count(F.lit(1)).alias("_cnt"))
    return counted.repartition(tasks, *names).groupBy(*names).agg(F.sum("_cnt").alias(out))


def _stretch(lines: DataFrame, record: list[str], tasks: int) -> Column:
    """The number, from 0, of the stretch of neighbouring lines that a line is in, of
    ``tasks`` stretches with about as many lines each. It depends on ``record`` only, so
    each use of the lines cuts them alike."""
    is_time = {c: isinstance(lines.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)) for c in record}
    at = F.struct(*[(epoch_micros(lines, c) if is_time[c] else F.col(c)).alias(c) for c in record])
    sorted_parts = lines.select(at.alias("at")).repartitionByRange(tasks, "at")
    last = sorted_parts.groupBy(F.spark_partition_id()).agg(F.max("at").alias("at"))
    kinds = last.schema["at"].dataType
    ends = [F.struct(*[F.lit(v).cast(k.dataType).alias(k.name) for v, k in zip(end, kinds)])
            for end, in last.select("at").orderBy("at").collect()]
    if not ends:
        return F.lit(0)
    # a binary search for how many stretches end before the line
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(ends).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        F.try_element_at(F.array(*ends), found + step) < at, found + step).otherwise(found))


def running_line_word_count(lines: DataFrame, line: str, record: list[str], bucket: Column | None = None,
                            pos: str = "token_pos", word: str = "word", out: str = "running_count",
                            task_text: int | None = None) -> DataFrame:
    """Running count of each word of ``line``, in (record order, token position)
    order, where exact copies of a line count again right after it. Returns the
    columns ``record``, ``pos``, ``word`` and ``out``.

    The lines are shuffled, not their words: a task gets one stretch of neighbouring
    lines, counts its words and adds how often earlier stretches have them. There
    are as many tasks as get about ``task_text`` bytes each (``TASK_TEXT`` by default),
    so their sorts stay in memory however much text there is. ``bucket``, which must
    not fall in ``record``, cuts the stretches further.
    """
    tasks = _text_tasks(lines, line, task_text)
    stretch = _stretch(lines, record, tasks)
    # found again from the record after the shuffle, so that both uses of the lines share it
    stretches = lines.select(*record, line).repartitionById(tasks, stretch).select(
        *record, line, stretch.alias("_stretch"), *([] if bucket is None else [F.struct(bucket).alias(BUCKET)]))
    part = [c for c in stretches.columns if c in ("_stretch", BUCKET)]
    before = Window.partitionBy(word).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    counted = explode_tokens(stretches, line, part, pos, word).groupBy(word, *part).agg(F.count(F.lit(1)).alias("_cnt"))
    earlier = counted.repartition(tasks, word).select(word, *part, F.sum("_cnt").over(before).alias("_earlier")).where(
        "_earlier > 0").repartitionById(tasks, F.col("_stretch"))

    in_order = Window.partitionBy(*part).orderBy(*record)
    tokens = explode_tokens(stretches.withColumn("_line", F.row_number().over(in_order)), line,
                            [*record, *part, "_line"], pos, word)
    within = tokens.withColumn("_within", F.row_number().over(Window.partitionBy(word, *part).orderBy("_line", pos)))
    # both sides lie by stretch, and the words are sorted: merging them moves nothing
    return within.join(earlier.hint("merge"), [word, *part], "left").select(
        *record, pos, word, (F.coalesce("_earlier", F.lit(0)) + F.col("_within")).alias(out))
