import datetime as dt
import random

from pyspark.sql import functions as F

from tallyframe.operators import feed

SCHEMA = "follow_id bigint, friend string, follower string, followed_at timestamp, received_at timestamp"
T0 = dt.datetime(2026, 1, 5)


def make_feed(n=400, seed=3):
    """Follow events made up for the test: copies, late and undated events."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        got = T0 + dt.timedelta(hours=rnd.randrange(0, 24 * 40))
        lag = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 5, 9]), minutes=rnd.randrange(0, 600))
        at = None if rnd.random() < 0.05 else got - lag
        row = (i, rnd.choice(["100", "100", "7", "8", "9", "010"]), None if rnd.random() < 0.05 else str(i), at, got)
        rows.append(row)
        if rnd.random() < 0.1:
            rows.append(row[:4] + (got + dt.timedelta(hours=3),))
    return rows


def test_counts_dedupe_events(spark):
    rows = make_feed()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.user_id: r.followers for r in feed.feed_follower_counts(df).collect()}
    want = {}
    for fid, friend in {(r[0], r[1]) for r in rows}:
        want[friend] = want.get(friend, 0) + 1
    assert got == want
    again = spark.createDataFrame(rows + rows, SCHEMA)
    assert {r.user_id: r.followers for r in feed.feed_follower_counts(again).collect()} == want


def test_daily_counts_use_utc_date_of_follow(spark):
    rows = make_feed()
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.user_id, r.day): r.new_followers for r in feed.daily_new_followers(df).collect()}
    want = {}
    for fid, friend, at in {(r[0], r[1], r[3]) for r in rows if r[3] is not None}:
        want[(friend, at.date())] = want.get((friend, at.date()), 0) + 1
    assert got == want


def test_mark_late_against_brute_force(spark):
    rows = make_feed(300, seed=11)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.follow_id, r.received_at): r.late for r in feed.mark_late(df).collect()}
    for fid, _, _, at, rec in rows:
        earlier = [r[3] for r in rows if r[4] < rec and r[3] is not None]
        w = max(earlier) if earlier else None
        late = w is not None and at is not None and at < w - dt.timedelta(days=3)
        assert got[(fid, rec)] == late


def test_merge_is_idempotent(spark):
    rows = make_feed(100)
    df = spark.createDataFrame(rows, SCHEMA)
    target = spark.createDataFrame([], SCHEMA)
    first = feed.new_events(df, target)
    assert first.count() == len({r[0] for r in rows})
    assert feed.new_events(df, first).count() == 0
    assert first.where(F.col("follow_id") == rows[0][0]).first().friend == rows[0][1]


def test_merging_an_empty_feed_gives_an_empty_table(spark, scratch):
    from tallyframe.plans.feed import feed_merge_edges

    schema = "follow_id bigint, friend string, follower string, followed_at timestamp, received_at timestamp"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/follows.parquet")
    assert feed_merge_edges(spark, scratch).count() == 0


def test_followers_at_follow_against_brute_force(spark):
    rows = make_feed()
    found = {r.follow_id: (r.user_id, r.followers_before) for r in feed.followers_at_follow(spark.createDataFrame(rows, SCHEMA)).collect()}
    events = {(r[0], r[1], r[3]) for r in rows if r[3] is not None}
    assert found == {i: (user, sum(u == user and t < at for _, u, t in events)) for i, user, at in events}


def test_bursts_end_after_a_gap_above_ten_minutes(spark):
    rnd = random.Random(5)
    times = {"100": [T0 + dt.timedelta(seconds=rnd.randrange(200_000)) for _ in range(700)], "7": [], "8": [T0]}
    times["7"] = [T0 + dt.timedelta(minutes=m) for m in (0, 10, 20, 31)] + [T0 + dt.timedelta(minutes=41, microseconds=1)]
    rows = [(user, at, at, 1) for user, own in times.items() for at in own]
    df = spark.createDataFrame(rows, "user_id string, first_follow timestamp, last_follow timestamp, new_followers bigint")
    want = []
    for user, own in times.items():
        runs = []
        for at in sorted(own):
            if runs and at - runs[-1][-1] <= dt.timedelta(minutes=10):
                runs[-1].append(at)
            else:
                runs.append([at])
        want += [(user, run[0], run[-1], len(run)) for run in runs]
    columns = ("user_id", "first_follow", "last_follow", "new_followers")
    found = feed.bursts(df, 600_000_000).select(*columns)
    assert sorted(map(tuple, found.collect())) == sorted(want)
    # Bursts of the first day go on when later follows are added.
    day = T0 + dt.timedelta(days=1)
    early = feed.bursts(df.where(F.col("first_follow") < F.lit(day)), 600_000_000)
    both = early.select(*columns).unionByName(df.where(F.col("first_follow") >= F.lit(day)))
    assert sorted(map(tuple, feed.bursts(both, 600_000_000).select(*columns).collect())) == sorted(want)
