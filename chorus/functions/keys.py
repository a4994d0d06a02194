"""64-bit keys in whole arrays, and filters that tell which keys a table may hold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPLIER = 0x9E3779B97F4A7C15
#: Bits of a filter for each key, and the most bits, as a power of two; more keys only let more others through.
BITS_PER_KEY, MOST_BITS = 16, 28


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def key_filter(keys: DataFrame) -> np.ndarray:
    """Bits that tell which keys of the first column there may be: one for the last bits of each key."""
    key = F.col(keys.columns[0])
    size = 1 << min(MOST_BITS, max(16, (BITS_PER_KEY * keys.count()).bit_length()))
    rows = (keys.groupBy(F.shiftright(key.bitwiseAND(size - 1), 6).alias("at"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), key.bitwiseAND(63).cast("int"))).alias("bits"))
            .toArrow())
    bits = np.zeros(size >> 6, np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def maybe_among(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, False only if the filter was made without it."""
    return (bits[(keys & (64 * len(bits) - 1)) >> 6] >> (keys & 63)) & 1 == 1


def possibly_in(key: Column, keys: DataFrame) -> Column:
    """False only where ``key`` is not in the first column of ``keys``; spares a join most rows that match nothing."""
    spark = keys.sparkSession
    bits = spark.sparkContext.broadcast(key_filter(keys.select(F.xxhash64(keys.columns[0]))))

    @F.arrow_udf("boolean")
    def found(hashes: pa.Array) -> pa.Array:
        return pa.array(maybe_among(bits.value, hashes.to_numpy(zero_copy_only=False)))

    return found(F.xxhash64(key))
