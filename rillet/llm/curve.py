"""Shards along a Hilbert curve through several metadata columns.

Every column is cut into bins of about equal counts; the bins are coordinates
of a grid, and the curve visits neighbouring cells one after the other. Runs of
the curve become shards, so each shard covers a small box of all columns and
readers can skip most files by their column ranges.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Stretches a cell is cut into, so that a cell with very many rows is ranked
#: by many tasks: by content first (equal texts stay near each other), then by id.
CONTENT_PARTS, ID_PARTS = 16, 64


def curve_tables(dims: int) -> tuple[np.ndarray, np.ndarray]:
    """For each orientation of the curve and each corner of a cell: the corner's
    place along the curve, and the orientation inside it. Orientations are
    numbered ``entry corner * dims + direction``."""
    corners = 1 << dims
    mask = corners - 1

    def turn_left(value: int, by: int) -> int:
        by %= dims
        return (value << by | value >> (dims - by)) & mask

    def gray(value: int) -> int:
        return value ^ value >> 1

    place_of = {gray(i): i for i in range(corners)}
    flips = [((i + 1) & ~i).bit_length() - 1 for i in range(corners)]  # bit that changes after i
    place = np.zeros((corners * dims, corners), np.int32)
    following = np.zeros_like(place)
    for entry in range(corners):
        for direction in range(dims):
            for corner in range(corners):
                i = place_of[turn_left(corner ^ entry, dims - (direction + 1) % dims)]
                start = gray((i - 1) // 2 * 2) if i else 0
                along = 0 if not i else flips[i - 1 if i % 2 == 0 else i] % dims
                state = entry * dims + direction
                place[state, corner] = i
                following[state, corner] = ((entry ^ turn_left(start, direction + 1)) * dims
                                            + (direction + along + 1) % dims)
    return place.ravel(), following.ravel()


def hilbert_index(coordinates: list[Column], bits: int) -> Column:
    """Place along the curve of a grid cell with coordinates of ``bits`` bits."""
    dims = len(coordinates)
    place, following = (F.lit(table) for table in curve_tables(dims))

    def step(state: Column, level: Column) -> Column:
        corner = reduce(lambda a, b: a + b, (
            F.call_function("getbit", c, level).cast("int") * (1 << i)
            for i, c in enumerate(coordinates)))
        at = state["turn"] * (1 << dims) + corner
        return F.struct((state["index"] * (1 << dims) + F.get(place, at)).alias("index"),
                        F.get(following, at).alias("turn"))

    levels = F.array(*(F.lit(i) for i in reversed(range(bits))))
    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("turn"))
    return F.aggregate(levels, start, step)["index"]


def _as_number(rows: DataFrame, name: str) -> Column:
    """A column as a number in the same order. Of texts the seven bytes count
    that follow what all of them begin with; null comes first."""
    column, kind = F.col(name), rows.schema[name].dataType
    if isinstance(kind, T.StringType):
        low, high = rows.agg(F.min(column), F.max(column)).first()
        low, high = (low or "").encode(), (high or "").encode()
        same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        part = F.rpad(F.hex(F.substring(column.cast("binary"), same + 1, 7)), 14, "0")
        column = F.conv(part, 16, 10)
    elif isinstance(kind, (T.TimestampType, T.DateType)):
        column = F.unix_micros(column.cast("timestamp"))
    return F.coalesce(column.cast("double"), F.lit(float("-inf")))


def with_coordinates(rows: DataFrame, columns: list[str], bits: int) -> tuple[DataFrame, list[str]]:
    """Adds each column's bin, from 0 to 2 ** bits - 1, by quantiles over all
    rows. Returns the rows and the names of the new columns."""
    names = [f"_bin{i}" for i in range(len(columns))]
    numbers = rows.withColumns({n: _as_number(rows, c) for n, c in zip(names, columns)})
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = numbers.agg(*(F.percentile_approx(n, shares, 1 << bits + 7) for n in names)).first()
    return numbers.withColumns({n: reduce(lambda a, b: a + b, (
        (F.col(n) > cut).cast("long") for cut in sorted(set(cuts or []))), F.lit(0).cast("long"))
        for n, cuts in zip(names, found)}), names


def curve_shards(rows: DataFrame, id_col: str, columns: list[str], shards: int,
                 bits: int = 4, content_col: str | None = None) -> DataFrame:
    """Cut ``rows`` into ``shards`` runs along the curve through ``columns``.

    Adds curve (the cell's place), shard (from 0) and slot (the row's place in
    its shard, without gaps). Sizes of shards differ by one row at most. Rows of
    one cell are ordered by ``content_col``, a number, as far as given, so equal
    contents stay near each other, then by id. Null values share the first bin.
    The order is exact for distinct ids; rows that repeat an id follow each
    other in any order. Columns of ``rows`` named curve, shard or slot are
    replaced.
    """
    content = F.coalesce(F.col(content_col).cast("long"), F.lit(0)) if content_col else F.lit(0)
    part = (F.pmod(content, F.lit(CONTENT_PARTS)) * ID_PARTS
            + F.pmod(F.xxhash64(id_col), F.lit(ID_PARTS))).cast("int")
    binned, bins = with_coordinates(rows, columns, bits)
    placed = binned.withColumn("curve", hilbert_index([F.col(b) for b in bins], bits)
                               ).withColumn("_part", part).drop(*bins)
    # a table of at most 2 ** (bits * columns) cells times their parts
    counts = placed.groupBy("curve", "_part").agg(F.count("*").alias("_n"))
    within = Window.partitionBy("curve").orderBy("_part")
    cells = counts.groupBy("curve").agg(F.sum("_n").alias("_cell"))
    along = Window.orderBy("curve")
    cells = cells.select("curve", (F.sum("_cell").over(along) - F.col("_cell")).alias("_before"),
                         F.sum("_cell").over(Window.partitionBy(F.lit(0))).alias("_total"))
    before = counts.withColumn("_inner", F.sum("_n").over(within) - F.col("_n")).join(
        cells, "curve").select("curve", "_part", "_total",
                               (F.col("_before") + F.col("_inner")).alias("_start"))
    number = F.row_number().over(Window.partitionBy("curve", "_part").orderBy(content, id_col))
    ranked = placed.withColumn("_number", number).join(before, ["curve", "_part"]).withColumn(
        "_rank", F.col("_start") + F.col("_number") - 1)
    shard = F.expr(f"_rank * {shards} div _total")
    first = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return (ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_rank") - first)
            .drop("_part", "_number", "_start", "_total", "_rank"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write rows with a shard and slot as one folder per shard, in slot order,
    so that row groups cover short stretches of the curve."""
    (rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
