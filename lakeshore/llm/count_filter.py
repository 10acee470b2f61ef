"""A log-frequency Bloom filter: quantised counts of n-grams in a plain bit array.

A count c is kept as the level 1 + floor(log(c) / log(BASE)), and the pairs (n-gram, 1) to (n-gram,
level) are inserted. A lookup probes level after level until one is missing, so a count is never
read too low, and too high by j levels with a chance that falls as the j-th power of the error rate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.fuse_filter import mixed

BASE = 1.3
HASHES = 3
#: Bits for each (n-gram, level) pair: an error rate of about 3 % with three hashes.
BITS = 8


def level(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(np.maximum(counts, 1)) / np.log(BASE) + 1e-9).astype(np.int64)


def places(keys: np.ndarray, levels: np.ndarray | int, bits: int) -> np.ndarray:
    """(HASHES, key): the bits of (key, level) pairs; keys are 64-bit n-gram numbers."""
    with np.errstate(over="ignore"):
        first = mixed(keys, 1) + np.asarray(levels).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([mixed(first, 2 + i) % np.uint64(bits) for i in range(HASHES)]).astype(np.int64)


def build(counts: DataFrame) -> np.ndarray:
    """The filter's bytes from (ngram bigint, n bigint) rows.

    Tasks compute the bits and Spark merges them, 64 at a time; the driver gets the finished array.
    """
    pairs = counts.agg(F.sum(F.floor(F.log(F.col("n")) / np.log(BASE)) + 1)).first()[0] or 1
    bits = 64 * (-(-int(pairs) * BITS // 64))

    def set_bits(batches):
        for batch in batches:
            levels = level(batch["n"].to_numpy())
            keys = np.repeat(batch["ngram"].to_numpy().view(np.uint64), levels)
            own = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
            at = np.unique(places(keys, own, bits))
            word, first = np.unique(at >> 6, return_index=True)
            value = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first) if len(at) else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(value.view(np.int64))], ["word", "value"])

    words = counts.mapInArrow(set_bits, "word bigint, value bigint").groupBy("word").agg(F.bit_or("value").alias("value")).toArrow()
    out = np.zeros(bits // 64, np.int64)
    out[words["word"].to_numpy()] = words["value"].to_numpy()
    return out.view(np.uint8)


def fill(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The filter's bytes from keys and counts that one task holds."""
    levels = level(counts)
    bits = 64 * max(1, -(-int(levels.sum()) * BITS // 64))
    own = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
    held = np.zeros(bits, bool)
    held[places(np.repeat(keys, levels), own, bits)] = True
    return np.packbits(held, bitorder="little")


def read_levels(filter_bytes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's count level; 0 for keys that were never inserted."""
    levels = np.zeros(len(keys), np.int64)
    left = np.arange(len(keys))
    tried = 0
    while len(left):
        tried += 1
        at = places(keys[left], tried, 8 * len(filter_bytes))
        left = left[((filter_bytes[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(0)]
        levels[left] = tried
    return levels


def middle(levels: np.ndarray) -> np.ndarray:
    """The middle of each count level; 0 for level 0."""
    return np.where(levels > 0, BASE ** (levels - 0.5), 0.0)


def read_counts(filter_bytes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The middle of each key's count level; 0 for keys that were never inserted."""
    return middle(read_levels(filter_bytes, keys))
