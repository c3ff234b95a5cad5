"""Blocked Bloom filters of bounded size, put together in Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.tokens import mix

#: A filter has a 64-bit block for so many keys, and so many blocks in all at
#: most (64 MB). With more keys more others pass it, and none of them is lost.
KEYS_A_BLOCK, MOST_BLOCKS = 3, 1 << 23


def block_masks(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of a filter that each key belongs to, and its five bits there."""
    spread = mix(keys)
    mask = np.zeros(keys.shape, np.uint64)
    for turn in range(5):
        mask |= np.uint64(1) << ((spread >> np.uint64(6 * turn)) & np.uint64(63))
    return (((spread >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64), mask


def merge_blocks(filled: DataFrame, size: int) -> np.ndarray:
    """A filter of ``size`` blocks from (block, bits) rows. Rows of a block are
    combined in Spark; only the blocks come to the driver."""
    merged = filled.groupBy("block").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(size, np.uint64)
    table[merged["block"].to_numpy(np.int64)] = merged["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def key_filter(keys: DataFrame) -> np.ndarray:
    """A filter of the distinct longs in the only column of ``keys``."""
    blocks = min(MOST_BLOCKS, keys.count() // KEYS_A_BLOCK + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, mask = block_masks(batch.column(0).to_numpy().view(np.uint64), blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(mask.view(np.int64))], ["block", "bits"])

    return merge_blocks(keys.mapInArrow(run, "block long, bits long"), blocks)


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys the filter knows, and a few others."""
    block, mask = block_masks(keys, len(table))
    return (table[block] & mask) == mask
