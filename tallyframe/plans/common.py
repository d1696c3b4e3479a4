"""Helpers shared by the jobs: stored tables and quarantine folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the stored table.

    Later steps read the stored rows instead of recomputing them, and the
    lineage is cut, so a lost executor does not send the job back to its input.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def quarantine(df: DataFrame, path: str) -> None:
    """Write rejected rows, with every column, to a quarantine folder."""
    df.write.parquet(path)
