"""Reproducible shuffling and sharding.

Every row gets a global number, a keyed Feistel permutation maps the numbers
onto each other, and the permuted number gives shard and slot. Nothing about
the order is stored: anybody who knows the seed and the number of rows can
tell where a row went, and which row is in a slot.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6


def _mixed(half: np.ndarray, key: int, bits: int) -> np.ndarray:
    """A well-mixed function of ``half`` and ``key`` with ``bits`` bits."""
    value = half * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
    value ^= value >> np.uint64(29)
    value *= np.uint64(0xBF58476D1CE4E5B9)
    value ^= value >> np.uint64(32)
    return value & np.uint64((1 << bits) - 1)


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def permute(numbers: np.ndarray, rows: int, seed: int, back: bool = False) -> np.ndarray:
    """The place of each of ``numbers`` (0 to ``rows`` - 1) in the shuffled order, or with ``back`` the reverse.

    The Feistel network permutes all values of an even number of bits. Values
    that leave the range go through it again until they return to it.
    """
    bits = max(1, -(-max(1, rows - 1).bit_length() // 2))
    shift, low = np.uint64(bits), np.uint64((1 << bits) - 1)
    keys = _keys(seed)[:: -1 if back else 1]

    def network(value: np.ndarray) -> np.ndarray:
        left, right = value >> shift, value & low
        for key in keys:
            if back:
                left, right = right ^ _mixed(left, key, bits), left
            else:
                left, right = right, left ^ _mixed(right, key, bits)
        return (left << shift) | right

    out = network(np.asarray(numbers, np.uint64))
    while (outside := out >= rows).any():
        out[outside] = network(out[outside])
    return out.astype(np.int64)


def row_numbers(df: DataFrame, keys: Sequence[str], name: str, buckets: int = 4096) -> DataFrame:
    """``df`` with a gapless number from 0 in the column ``name``.

    Rows are ordered by a hash of ``keys``, then by the keys, so the numbers
    depend on the keys alone; rows with equal keys are interchangeable. Each
    bucket of hashes is numbered by itself, after the sizes of those before it.
    """
    digest = F.xxhash64(*[F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys])
    marked = df.select(F.struct(*df.columns).alias("row"), digest.alias("digest"), F.struct(*keys).alias("keys")).withColumn(
        "bucket", F.pmod("digest", F.lit(buckets))
    )
    sizes = marked.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("digest", "keys"))
    numbered = marked.withColumn("place", place).join(sizes.select("bucket", before.alias("before")), "bucket")
    return numbered.select("row.*", (F.col("before") + F.col("place") - 1).cast("long").alias(name))


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The shuffled place of a row number."""

    @F.arrow_udf("long")
    def placed(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(zero_copy_only=False), rows, seed))

    return placed(number)


def shard_rows(df: DataFrame, shards: int, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are dealt in shuffled order, so shard sizes differ by one row at most.
    ``keys`` name the columns that tell rows apart; nulls are allowed, and rows
    that agree in all keys are interchangeable. Existing columns ``shard``,
    ``slot`` and ``place`` are replaced.
    """
    kept = df.drop("shard", "slot", "place")
    numbered = row_numbers(kept, keys, "place")
    place = permuted(F.col("place"), df.count(), seed)
    return numbered.withColumn("place", place).select(
        *kept.columns, (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot")
    )
