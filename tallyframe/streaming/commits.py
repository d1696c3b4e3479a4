"""Exactly-once output for ``foreachBatch``: per-batch folders plus commit records.

Layout below the output folder::

    data/batch-<id>-<attempt>/<part>/   rows written by one attempt of a batch
    _commits/<id>                       JSON naming the attempt that counts

A batch may also hold snapshots, ``<part>-snapshot``: the part's rows of this and
all earlier batches, put together. Its record then says ``snapshot``.

A batch is visible only once its record exists. An attempt that stopped
before its record was written is never read, so a replayed batch is written
again in a new attempt folder instead of being appended to a partial one.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.session import list_names, read_marker, write_marker


class CommitLog:
    """Commit records of the batches written below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _record(self, batch_id: int) -> str:
        return f"{self.root}/_commits/{batch_id:012d}"

    def info(self, batch_id: int) -> dict | None:
        text = read_marker(self.spark, self._record(batch_id))
        return None if text is None else json.loads(text)

    def committed(self) -> list[dict]:
        """Records of all committed batches, in batch order."""
        out = []
        for name in list_names(self.spark, f"{self.root}/_commits"):
            if name.isdigit():
                info = self.info(int(name))
                if info is not None:
                    out.append(info)
        return sorted(out, key=lambda r: r["batch_id"])

    def last(self) -> dict | None:
        names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit()]
        found = (self.info(int(name)) for name in sorted(names, reverse=True))
        return next((info for info in found if info is not None), None)

    def new_attempt(self, batch_id: int) -> str:
        return f"{self.root}/data/batch-{batch_id:012d}-{uuid.uuid4().hex[:12]}"

    def commit(self, batch_id: int, attempt: str, **extra) -> None:
        write_marker(
            self.spark,
            self._record(batch_id),
            json.dumps({"batch_id": batch_id, "attempt": attempt, **extra}),
        )

    def since_snapshot(self) -> list[dict]:
        """Records from the newest snapshot on, in batch order; all without one.

        Records are opened from the newest backwards, so the cost does not grow
        with the number of batches.
        """
        out = []
        names = [n for n in list_names(self.spark, f"{self.root}/_commits") if n.isdigit()]
        for name in sorted(names, reverse=True):
            info = self.info(int(name))
            if info is not None:
                out.append(info)
                if info.get("snapshot"):
                    break
        return out[::-1]

    def read(self, part: str, schema: StructType | str) -> DataFrame:
        """Committed rows of one part; ``schema`` includes ``batch_id``.

        These are the rows of the newest snapshot, where there is one, and those
        of the batches after it.
        """
        paths = [f"{r['attempt']}/{part}{'-snapshot' if r.get('snapshot') else ''}" for r in self.since_snapshot()]
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_current(self, part: str, schema: StructType | str, keys: list[str], values: list[str],
                     pending: DataFrame | None = None) -> DataFrame:
        """Each key's latest committed values of a keyed part.

        ``pending`` adds the rows of a batch that is being written.
        """
        rows = self.read(part, schema)
        if pending is not None:
            rows = rows.unionByName(pending)
        return latest_per_key(rows, keys, values)


def keyed_writer(log: CommitLog, part: str, schema: str, keys: list[str], values: list[str],
                 compact_every: int = 10):
    """``write_parts`` for keyed updates: writes the batch's changed keys and,
    every ``compact_every`` batches, a snapshot of all keys' current values."""

    def write(df: DataFrame, batch_id: int, attempt: str) -> dict:
        put(df, attempt, part, batch_id)
        if (batch_id + 1) % compact_every:
            return {}
        pending = log.spark.read.parquet(f"{attempt}/{part}")
        current = log.read_current(part, schema, keys, values, pending=pending)
        put(current, attempt, f"{part}-snapshot", batch_id)
        return {"snapshot": True}

    return write


def put(df: DataFrame, attempt: str, part: str, batch_id: int) -> None:
    """Write one part of a batch, tagging every row with ``batch_id``."""
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(f"{attempt}/{part}")


def latest_per_key(rows: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For each key, the values from the highest batch that wrote it."""
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def exactly_once(log: CommitLog, write_parts):
    """A ``foreachBatch`` function: ``write_parts(df, batch_id, attempt)`` writes
    the batch's parts into ``attempt`` and returns extra commit fields."""

    def run(df: DataFrame, batch_id: int) -> None:
        if log.info(batch_id) is not None:
            return
        attempt = log.new_attempt(batch_id)
        extra = write_parts(df, batch_id, attempt) or {}
        log.commit(batch_id, attempt, **extra)

    return run
