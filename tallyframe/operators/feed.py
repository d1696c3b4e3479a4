"""Follow-event feed operators.

A redelivered event repeats its whole row, so rows sharing a ``follow_id``
are one event. Deduplication shuffles on ``follow_id``, which is spread
evenly, before any count by the (skewed) followed user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.graph import graph_summary
from tallyframe.operators.ordering import count_before, max_before

_DAY_MICROS = 86_400_000_000


def utc_day(ts: str) -> F.Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(_DAY_MICROS)).cast("int"))


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per ``follow_id`` (copies of an event are equal rows)."""
    return feed.dropDuplicates(["follow_id"])


def feed_follower_counts(feed: DataFrame) -> DataFrame:
    """``user_id, followers``: distinct events per followed user."""
    return (
        distinct_events(feed.select("follow_id", "friend"))
        .groupBy(F.col("friend").alias("user_id"))
        .agg(F.count(F.lit(1)).alias("followers"))
    )


def feed_summary(feed: DataFrame) -> DataFrame:
    """The whole-graph summary over distinct events."""
    return graph_summary(feed_follower_counts(feed))


def daily_new_followers(feed: DataFrame) -> DataFrame:
    """``user_id, day, new_followers``: distinct events per user and UTC day of the follow.

    Events without ``followed_at`` are left out; late delivery does not matter.
    """
    return (
        distinct_events(
            feed.where(F.col("followed_at").isNotNull()).select("follow_id", "friend", "followed_at")
        )
        .groupBy(F.col("friend").alias("user_id"), utc_day("followed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("new_followers"))
    )


def new_events(batch: DataFrame, target: DataFrame, key: str = "follow_id") -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target``, one per key.

    The anti-join makes a merge idempotent: merging the same rows twice adds
    nothing the second time.
    """
    return batch.dropDuplicates([key]).join(target.select(key), key, "left_anti")


def mark_late(feed: DataFrame, delay_days: int = 3, order_col: str = "received_at",
              event_col: str = "followed_at", initial: int | None = None) -> DataFrame:
    """Adds ``late``: true when the row's event time is more than ``delay_days``
    before the greatest event time of all rows delivered strictly earlier.

    ``initial`` is the greatest event time (epoch microseconds) of rows
    delivered before ``feed``, when ``feed`` continues an earlier delivery.
    Rows delivered at the same time are first combined into one row per
    delivery time; the running maximum over delivery times is then a
    distributed prefix scan (:func:`tallyframe.operators.ordering.max_before`).
    """
    delay = delay_days * _DAY_MICROS
    df = feed.withColumn("_t", F.unix_micros(F.col(order_col))).withColumn(
        "_e", F.unix_micros(F.col(event_col))
    )
    per_time = df.groupBy("_t").agg(F.max("_e").alias("_m"))
    marks = max_before(per_time, "_t", "_m", "_w").select(
        "_t", F.greatest("_w", F.lit(initial).cast("bigint")).alias("_w")
    )
    return (
        df.join(marks, "_t")
        .withColumn(
            "late",
            F.coalesce(F.col("_w").isNotNull() & (F.col("_e") < F.col("_w") - F.lit(delay)), F.lit(False)),
        )
        .drop("_t", "_e", "_w")
    )


def followers_at_follow(feed: DataFrame) -> DataFrame:
    """``follow_id, user_id, followers_before``: followers that an account had when each follow happened.

    Follows at the same instant do not count for each other. Events without
    ``followed_at`` are left out.
    """
    events = distinct_events(feed.where(F.col("followed_at").isNotNull()).select("follow_id", "friend", "followed_at"))
    return count_before(events, "friend", "followed_at", "followers_before").select(
        "follow_id", F.col("friend").alias("user_id"), "followers_before"
    )


def bursts(follows: DataFrame, gap_micros: int) -> DataFrame:
    """``user_id, first_follow, last_follow, new_followers``: follows of one account without a longer gap.

    ``follows`` has these columns too: a single follow is a burst of one, and bursts found
    earlier can be continued. Follows in the same period of ``gap_micros`` always
    belong together, so they are added up first, combined map-side. What remains of
    an account, however popular, is a row per period.
    """
    joined = [F.min("first_follow").alias("first_follow"), F.max("last_follow").alias("last_follow")]
    joined.append(F.sum("new_followers").alias("new_followers"))
    start, end = F.unix_micros("first_follow"), F.unix_micros("last_follow")
    periods = follows.groupBy("user_id", F.floor(start / gap_micros).alias("_period")).agg(*joined)
    own = Window.partitionBy("user_id").orderBy("_period")
    reached = F.max(end).over(own.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(start - reached > gap_micros, F.lit(True)).cast("int")
    return (
        periods.withColumn("_starts", starts)
        .withColumn("_burst", F.sum("_starts").over(own))
        .groupBy("user_id", "_burst")
        .agg(*joined)
        .drop("_burst")
    )
