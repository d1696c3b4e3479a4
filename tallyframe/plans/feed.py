"""Jobs over the follow-event feed (table ``follows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import feed as ops
from tallyframe.session import path_exists, run_dir
from tallyframe.sources.lines import load_table

EDGE_TABLE_COLUMNS = ("follow_id", "friend", "follower", "followed_at", "received_at")


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "follows")


def feed_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Followers per user, each redelivered event counted once."""
    return ops.feed_follower_counts(_feed(spark, folder))


def feed_follower_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-graph summary over distinct events."""
    return ops.feed_summary(_feed(spark, folder))


def feed_daily_new_followers(spark: SparkSession, folder: str) -> DataFrame:
    """New followers per user and UTC day of the follow."""
    return ops.daily_new_followers(_feed(spark, folder))


def followers_at_follow(spark: SparkSession, folder: str) -> DataFrame:
    """For each follow event, how many followers the account had at that moment."""
    return ops.followers_at_follow(_feed(spark, folder))


def merge_events(spark: SparkSession, batch: DataFrame, target_path: str, buckets: int = 64) -> int:
    """Upsert ``batch`` into the stored edge table at ``target_path`` by ``follow_id``.

    Only events whose id is not stored yet are appended, so merging the same
    rows again adds nothing. The table is partitioned by a hash bucket of the
    id; returns the number of rows added.
    """
    rows = batch.select(*EDGE_TABLE_COLUMNS).withColumn(
        "bucket", F.pmod(F.xxhash64("follow_id"), F.lit(buckets)).cast("int")
    )
    if path_exists(spark, target_path):
        target = spark.read.schema(rows.schema).parquet(target_path)
        fresh = ops.new_events(rows, target)
    else:
        fresh = rows.dropDuplicates(["follow_id"])
    fresh = fresh.checkpoint()
    added = fresh.count()
    if added or not path_exists(spark, target_path):
        fresh.write.mode("append").partitionBy("bucket").parquet(target_path)
    return added


def feed_merge_edges(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Merge the feed batch by batch, in delivery order, into an empty edge table.

    The delivery period is cut into ``batches`` equal time ranges; each range
    is merged in turn, then the whole feed is merged once more to show that a
    re-run adds nothing. Returns the stored table.
    """
    from tallyframe.session import checkpoint_root

    checkpoint_root(spark)
    feed = _feed(spark, folder)
    target = f"{run_dir(spark, 'feed_merge_edges')}/edges"
    t = F.unix_micros("received_at")
    span = feed.agg(F.min(t).alias("lo"), F.max(t).alias("hi")).first()
    if span["lo"] is None:
        merge_events(spark, feed, target)
    else:
        lo = span["lo"]
        step = (span["hi"] - lo) // batches + 1
        for b in range(batches):
            cond = t >= F.lit(lo + b * step) if b else F.lit(True)
            if b < batches - 1:
                cond = cond & (t < F.lit(lo + (b + 1) * step))
            merge_events(spark, feed.where(cond), target)
        merge_events(spark, feed, target)
    return spark.read.schema(feed.select(*EDGE_TABLE_COLUMNS).schema).parquet(target).select(*EDGE_TABLE_COLUMNS)
