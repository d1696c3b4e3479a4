"""Stable shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.prefix import packed, random_key, running_total, unpacked


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards`` - 1, of each 64-bit key.

    A key starts in shard 0 and jumps ahead, each time to the number of shards
    at which it would next have to move, until that is past the last shard. The
    keys' own random sequence decides the jumps, so no table of shards exists,
    and a further shard only takes keys into itself.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        target = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard.astype(np.int32)


def shard_of(shards: int, *keys: str) -> Column:
    """Column expression: the shard that the key columns' values decide (nulls count as a value)."""

    @F.pandas_udf("int")
    def run(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards))

    return run(F.xxhash64(*keys))


def assign_shards(df: DataFrame, shards: int, *keys: str) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot`` to every row.

    ``slot`` numbers the rows of a shard from 0 without gaps, in an order that
    is random but the same in each run. Rows with equal or null keys share a
    shard and get slots of their own. Columns of these names are replaced.
    """
    placed = df.select(
        packed(df),
        shard_of(shards, *keys).alias("shard"),
        shard_of(shards + 1, *keys).alias("grown_shard"),
        random_key(*keys, F.lit("slot")).alias("key"),
        F.lit(1).cast("bigint").alias("one"),
    )
    return unpacked(running_total(placed, "shard", "key", "one", "slot", df.count()), df.columns, ["shard", "grown_shard", "slot"])
