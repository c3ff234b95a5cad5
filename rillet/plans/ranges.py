"""Jobs over integer ranges (and part sizes): route tagging and selection,
countdown feedback, and mapping numbers and lines into one text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.numbers import expand_range
from rillet.operators.iterate import countdown
from rillet.operators.words import explode_tokens
from rillet.session import run_dir
from rillet.sources.tables import read_table

_EXPAND = ("(SELECT range_id, lo, unnest(CASE WHEN hi IS NOT NULL AND hi >= lo "
           "THEN range(lo, hi + 1) END) AS value FROM num_ranges)")

# Expected-result SQL (DuckDB) for the range jobs.
SPLIT_SELECT_SQL = f"SELECT range_id, value FROM {_EXPAND} WHERE value % 2 <> 0"

SPLIT_SELECT_MULTI_ROUTE_SQL = f"""
SELECT range_id, value, tags FROM (
  SELECT range_id, value,
         list_filter([CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END,
                      CASE WHEN value < 0 THEN 'negative' END,
                      CASE WHEN abs(value) < 10 THEN 'small' END], lambda x: x IS NOT NULL) AS tags
  FROM {_EXPAND})
WHERE list_has_any(tags, ['odd', 'negative'])
"""

ITERATE_COUNTDOWN_SQL = f"""
SELECT range_id, value AS seed, v AS value, value - v AS round
FROM {_EXPAND}, LATERAL (SELECT unnest(range(value, 0, -1)) AS v)
WHERE value > 0
"""

ITERATE_COUNTDOWN_PART_SIZES_SQL = """
SELECT p_partkey, CAST(p_size AS BIGINT) AS seed, CAST(v AS BIGINT) AS value,
       CAST(p_size - v AS BIGINT) AS round
FROM part, LATERAL (SELECT unnest(range(p_size, 0, -1)) AS v)
WHERE p_size > 0
"""

CONNECT_MAP_NUMBERS_LINES_SQL = f"""
SELECT 'number' AS origin, range_id AS ref_id, CAST(value AS VARCHAR) AS value FROM {_EXPAND}
UNION ALL
SELECT 'line', line_id, line FROM text_lines
"""


def _ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "num_ranges", ["range_id", "lo", "hi"])


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_range(_ranges(spark, data_dir), pos="pos")


def number_tags(value) -> F.Column:
    """Routes of a number in order: 'even' or 'odd', 'negative', 'small'."""
    return F.array_compact(F.array(
        F.when(value % 2 == 0, F.lit("even")).otherwise(F.lit("odd")),
        F.when(value < 0, F.lit("negative")),
        F.when(F.abs(value) < 10, F.lit("small"))))


def select_routes(df: DataFrame, tags: str, routes: list[str]) -> DataFrame:
    """Keep rows carrying at least one of ``routes`` among their tags."""
    if not routes:
        return df.where(F.lit(False))
    wanted = F.array(*[F.lit(r) for r in routes])
    return df.where(F.arrays_overlap(F.col(tags), wanted))


def split_select(spark: SparkSession, data_dir: str, route: str = "odd") -> DataFrame:
    """Tag every number of the ranges as even or odd and keep one route."""
    nums = _numbers(spark, data_dir)
    tagged = nums.withColumn("tags", F.array(F.when(F.col("value") % 2 == 0, "even").otherwise("odd")))
    return select_routes(tagged, "tags", [route]).select("range_id", "value")


def split_select_multi_route(spark: SparkSession, data_dir: str,
                             routes: tuple[str, ...] = ("odd", "negative")) -> DataFrame:
    """Tag each number with all its routes and keep numbers on any selected one."""
    nums = _numbers(spark, data_dir).withColumn("tags", number_tags(F.col("value")))
    return select_routes(nums, "tags", list(routes)).select("range_id", "value", "tags")


def iterate_countdown(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    """Every number of the ranges is a seed counted down to 1 by feedback."""
    seeds = _numbers(spark, data_dir).select("range_id", F.col("value").alias("seed"))
    return countdown(seeds, "seed", max_rounds).select("range_id", "seed", "value", "round")


def iterate_countdown_part_sizes(spark: SparkSession, data_dir: str, max_rounds: int = 1000) -> DataFrame:
    """Each part's size is a seed counted down to 1 by feedback."""
    seeds = read_table(spark, data_dir, "part", ["p_partkey", "p_size"]).select(
        "p_partkey", F.col("p_size").cast("long").alias("seed"))
    return countdown(seeds, "seed", max_rounds).select("p_partkey", "seed", "value", "round")


def connect_map_numbers_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers (as decimal text) and text lines (unchanged) mapped into one
    text column, each side by its own mapping."""
    nums = _numbers(spark, data_dir).select(
        F.lit("number").alias("origin"), F.col("range_id").alias("ref_id"),
        F.col("value").cast("string").alias("value"))
    lines = read_table(spark, data_dir, "text_lines", ["line_id", "line"]).select(
        F.lit("line").alias("origin"), F.col("line_id").alias("ref_id"), F.col("line").alias("value"))
    return nums.unionByName(lines)


def connect_union(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Connect numbers with text: numbers become their decimal text and lines
    their words, in one string output. Also writes the connect-map output and
    the plain union of all range values; returns the string output read back."""
    path = out_dir or run_dir(spark, "connect-union")
    nums = _numbers(spark, data_dir)
    number_rows = nums.select(F.lit("number").alias("origin"), F.col("range_id").alias("ref_id"),
                              F.col("pos").cast("long").alias("pos"),
                              F.col("value").cast("string").alias("value"))
    lines = read_table(spark, data_dir, "text_lines", ["line_id", "line"])
    word_rows = explode_tokens(lines, "line", ["line_id"]).select(
        F.lit("word").alias("origin"), F.col("line_id").alias("ref_id"),
        F.col("token_pos").cast("long").alias("pos"), F.col("word").alias("value"))
    connect_map_numbers_lines(spark, data_dir).write.mode("errorifexists").parquet(f"{path}/mapped")
    nums.select(F.col("value").cast("long")).write.mode("errorifexists").parquet(f"{path}/union")
    number_rows.unionByName(word_rows).write.mode("errorifexists").parquet(f"{path}/strings")
    return spark.read.parquet(f"{path}/strings").select("origin", "ref_id", "pos", "value")
