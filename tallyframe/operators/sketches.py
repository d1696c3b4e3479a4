"""Small-memory estimates: distinct counts (HyperLogLog++) and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005, out_col: str = "estimate") -> DataFrame:
    """One row: an estimate of the distinct non-NULL values of ``col``.

    HyperLogLog++ with relative standard deviation ``rsd`` (0.5% uses 2^16
    registers, about 64 KiB per task). An empty input gives exactly 0.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out_col))


def heavy_hitters(
    df: DataFrame,
    col: str,
    share: float = 0.005,
    k: int = 4000,
    out_key: str = "key",
    out_col: str = "estimate",
) -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL values of ``col``, with estimates.

    One aggregate with Spark's frequent-items sketch, which is merged from the
    tasks. With N values, an estimate is never below the true count and above it
    by at most ``N / (k + 1)``. So every key with at least ``share * N``
    occurrences is returned, and none with fewer than ``share * N - N / (k + 1)``.
    ``k`` must be above ``1 / share``.
    """
    # The sketch's error is 3.5 / slots, and it has at least 4/3 slots for each tracked key.
    most = math.ceil(1 / (share - 1 / (k + 1)))
    sketch = df.select(F.col(col).cast("string").alias("key")).where("key is not null").agg(
        F.expr(f"approx_top_k(key, {most}, {4 * k})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    return (
        sketch.select("n", F.inline("top").alias("key", "estimate"))
        .where(F.col("estimate") >= share * F.col("n"))
        .select(F.col("key").alias(out_key), F.col("estimate").cast("double").alias(out_col))
    )
