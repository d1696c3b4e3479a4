"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window sorts together, on average.
BUCKET_ROWS = 10_000


def random_key(*columns):
    """A number from 0 to 2**63 - 1 that the columns' values alone decide."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 1)


def packed(df: DataFrame) -> Column:
    """All columns as one struct ``row``, so that their names cannot clash with others."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns]).alias("row")


def unpacked(df: DataFrame, names: list[str], added: list[str]) -> DataFrame:
    """The columns ``names`` of ``row``, and the ``added`` ones, which replace others of the same name."""
    return df.select(*[F.col("row")[name].alias(name) for name in names if name not in added], *added)


def running_total(df: DataFrame, group: str, key: str, value: str, name: str, rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows that come earlier by ``key``.

    ``key`` must be a ``random_key``; equal keys are put in order by ``value``.
    ``group`` must not be null. ``rows`` is the table's size. The keys' range is
    cut into equal parts of about ``BUCKET_ROWS`` rows. A window adds up each
    part of a group, and the parts' totals, a row each, give what lies before.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows) / BUCKET_ROWS)))
    parts = df.withColumn("_part", F.shiftright(F.col(key), 63 - bits) if bits else F.lit(0).cast("bigint"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        parts.groupBy(group, "_part")
        .agg(F.sum(value).alias("_sum"))
        .select(F.col(group).alias("_group"), F.col("_part").alias("_at"), F.sum("_sum").over(before).alias("_earlier"))
    )
    inside = (
        Window.partitionBy(group, "_part").orderBy(key, value).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(name, F.sum(value).over(inside))
        .join(totals, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_at")))
        .withColumn(name, F.coalesce(name, F.lit(0)) + F.coalesce("_earlier", F.lit(0)))
        .drop("_part", "_group", "_at", "_earlier")
    )
