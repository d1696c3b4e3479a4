"""Streaming jobs over files landed by the test, with a stop and restart."""

import datetime as dt
import os
import random
import time

from conftest import lines_df
from pyspark.sql import functions as F

from tallyframe.operators import graph, text
from tallyframe.sources.edges import read_edges
from tallyframe.streaming import jobs
from tallyframe.streaming.commits import CommitLog, put

SCHEMA = "line_id bigint, file_name string, line_no int, line string"


def land(spark, folder, batches):
    for i, lines in enumerate(batches):
        lines_df(spark, lines, f"file-{i}").withColumn("line_id", F.col("line_id") + 1000 * i).coalesce(1).write.parquet(
            os.path.join(folder, f"part-{i:03d}")
        )
        time.sleep(0.02)


# Corpus lines made up for the test.
BATCHES = [["the cat sat", "The Cat"], ["", "a dog; the dog"], ["ΟΔΟΣ cat"], ["x y z", "the end"]]


def test_word_count_stream_with_restart(spark, scratch):
    land(spark, f"{scratch}/landing", BATCHES)
    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", SCHEMA, files_per_batch=1)
    q = jobs.start_word_count(stream, f"{scratch}/out", f"{scratch}/ckpt", available_now=False, compact_every=2)
    while q.isActive and (q.lastProgress is None or q.lastProgress["batchId"] < 1):
        time.sleep(0.05)
    q.stop()
    jobs.start_word_count(stream, f"{scratch}/out", f"{scratch}/ckpt", compact_every=2).awaitTermination()
    got = {r.word: r.occurrences for r in jobs.current_word_counts(spark, f"{scratch}/out").collect()}
    all_lines = lines_df(spark, [line for b in BATCHES for line in b])
    want = {r.word: r.occurrences for r in text.word_count(all_lines).collect()}
    assert got == want


def test_follower_summary_stream(spark, scratch):
    batches = [["9 1", "9 2", ""], ["10 1", "10 1", "10 10"], ["2 9", "11 9", "5 1", "5 2", "9 3"]]
    land(spark, f"{scratch}/landing", batches)
    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", SCHEMA, files_per_batch=1)
    for q in jobs.start_follower_summary(stream, f"{scratch}/out", f"{scratch}/ckpt"):
        q.awaitTermination()
    got = jobs.current_follower_summary(spark, f"{scratch}/out").first()
    assert tuple(got) == (10, 5, 3, "10", 1, "11")
    assert spark.read.parquet(f"{scratch}/out/quarantine").count() == 1


def test_matmul_stream_matches_batch(spark, scratch):
    m = [f"M|{i}|{j}|{i * j - 3}" for i in range(1, 5) for j in range(1, 4)]
    n = [f"N|{j}|{k}|{j + k}" for j in range(1, 4) for k in range(1, 3)] + ["N|1|1|0.5", "junk"]
    batches = [m[:5] + n[:2], n[2:5], m[5:], n[5:]]
    folder = f"{scratch}/landing"
    for i, lines in enumerate(batches):
        names = ["M.txt" if l.startswith("M") else "N.txt" for l in lines]
        rows = [(1000 * i + k, names[k], k + 1, l) for k, l in enumerate(lines)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
        time.sleep(0.02)
    stream = jobs.landed_rows(spark, f"{folder}/*", SCHEMA, files_per_batch=1)
    jobs.start_matmul(stream, f"{scratch}/out", f"{scratch}/ckpt", compact_every=3).awaitTermination()
    got = {(r.row_idx, r.col_idx): r.value for r in jobs.current_product(spark, f"{scratch}/out").collect()}
    mm = {}
    for a in m:
        _, i, j, v = a.split("|")
        for b in n[:-1]:
            _, j2, k, w = b.split("|")
            if j == j2:
                mm[(int(i), int(k))] = mm.get((int(i), int(k)), 0.0) + float(v) * float(w)
    assert got.keys() == mm.keys()
    assert all(abs(got[c] - mm[c]) < 1e-9 for c in mm)


def test_matmul_stream_parses_the_lines_of_a_batch_once(spark, scratch):
    # Cell lines made up for the test.
    lines_df(spark, ["M|1|1|2", "junk"], "M.txt").coalesce(1).write.parquet(f"{scratch}/landing/part-0")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(line):
        read.add(1)
        return line

    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", SCHEMA).withColumn("line", seen.asNondeterministic()("line"))
    jobs.start_matmul(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    assert read.value == 2
    attempt = CommitLog(spark, f"{scratch}/out").last()["attempt"]
    assert [(r.line, r.problem) for r in spark.read.parquet(f"{attempt}/quarantine").collect()] == [("junk", "field_count")]


def test_follower_counts_stream_counts_each_line_once(spark, scratch):
    batches = [["1 2", "1 3"], ["   "], ["2 1", "1 4 extra", "7"]]
    land(spark, f"{scratch}/landing", batches)
    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", SCHEMA, files_per_batch=1)
    for q in jobs.start_follower_counts(stream, f"{scratch}/out", f"{scratch}/ckpt", compact_every=2):
        q.awaitTermination()
    got = {r.user_id: r.followers for r in jobs.current_follower_counts(spark, f"{scratch}/out").collect()}
    lines = lines_df(spark, [l for b in batches for l in b])
    assert got == {r.user_id: r.followers for r in graph.follower_counts(read_edges(lines)).collect()}


def test_daily_new_followers_stream_drops_late_rows(spark, scratch):
    # A follow feed made up for the test, delivered in received_at order.
    rnd = random.Random(4)
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(200):
        got = t0 + dt.timedelta(hours=2 * i)
        lag = dt.timedelta(days=rnd.choice([0, 0, 1, 4, 6]), hours=rnd.randrange(0, 5))
        at = None if i % 37 == 0 else got - lag
        rows.append((i, rnd.choice(["100", "7", "010"]), str(i), at, got))
        if i % 9 == 0:
            rows.append((i, rows[-1][1], str(i), at, got + dt.timedelta(minutes=30)))
    schema = "follow_id bigint, friend string, follower string, followed_at timestamp, received_at timestamp"
    rows.sort(key=lambda r: r[4])
    for b in range(4):
        part = rows[b * len(rows) // 4:(b + 1) * len(rows) // 4]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/landing/part-{b:03d}")
        time.sleep(0.02)
    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", schema, files_per_batch=1)
    jobs.start_daily_new_followers(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    got = {(r.user_id, r.day): r.new_followers for r in jobs.current_daily_new_followers(spark, f"{scratch}/out").collect()}
    kept = {}
    for fid, friend, _, at, rec in rows:
        earlier = [r[3] for r in rows if r[4] < rec and r[3] is not None]
        w = max(earlier) if earlier else None
        if at is None or (w is not None and at < w - dt.timedelta(days=3)):
            continue
        kept.setdefault((friend, at.date()), set()).add(fid)
    assert got == {k: len(v) for k, v in kept.items()}


def test_bursts_do_not_depend_on_the_batches(spark, scratch):
    # A follow feed made up for the test: short and long gaps, copies delivered again, late and undated rows.
    rnd = random.Random(6)
    at, rows = dt.datetime(2026, 3, 1), []
    for i in range(400):
        at += dt.timedelta(minutes=rnd.choice([1, 3, 10, 11, 300]))
        lag = dt.timedelta(days=rnd.choice([0, 0, 0, 1, 5]), minutes=rnd.randrange(9))
        rows.append((i, rnd.choice(["100", "100", "7"]), None, None if i % 41 == 0 else at, at + lag))
        if i % 9 == 0:
            rows.append((*rows[-1][:4], at + lag + dt.timedelta(days=i % 5, minutes=1)))
    rows.sort(key=lambda r: r[4])
    schema = "follow_id bigint, friend string, follower string, followed_at timestamp, received_at timestamp"
    for b in range(4):
        part = rows[b * len(rows) // 4 : (b + 1) * len(rows) // 4]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/landing/part-{b:03d}")
        time.sleep(0.02)
    stream = jobs.landed_rows(spark, f"{scratch}/landing/*", schema, files_per_batch=1)
    jobs.start_follow_bursts(stream, f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    kept = {}
    for i, user, _, at, got in rows:
        latest = max((r[3] for r in rows if r[4] < got and r[3]), default=at)
        if at and at >= latest - dt.timedelta(days=3):
            kept.setdefault(user, {})[i] = at
    want = []
    for user, events in kept.items():
        for at in sorted(events.values()):
            if want and want[-1][0] == user and at - want[-1][2] <= dt.timedelta(minutes=10):
                want[-1][2:] = [at, want[-1][3] + 1]
            else:
                want.append([user, at, at, 1])
    columns = ("user_id", "first_follow", "last_follow", "new_followers")
    found = jobs.current_follow_bursts(spark, f"{scratch}/out").select(*columns)
    assert sorted(map(list, found.collect())) == sorted(want)
    records = CommitLog(spark, f"{scratch}/out").committed()
    assert sum(spark.read.parquet(f"{r['attempt']}/final").count() for r in records) > len(want) / 2
    late = jobs.late_rows(spark, f"{scratch}/out", stream.schema)
    assert late.count() == sum(r[3] is not None and r[3] < max((x[3] for x in rows if x[4] < r[4] and x[3]), default=r[3]) - dt.timedelta(days=3) for r in rows)


def test_records_before_the_newest_snapshot_are_not_opened(spark, scratch, monkeypatch):
    log = CommitLog(spark, scratch)
    for batch in range(40):
        attempt = log.new_attempt(batch)
        snapshot = batch % 10 == 9
        values = spark.range(1).selectExpr(f"{batch} AS n")
        put(values, attempt, "parts", batch)
        if snapshot:
            put(spark.range(batch + 1).selectExpr("id AS n"), attempt, "parts-snapshot", batch)
        log.commit(batch, attempt, snapshot=snapshot)
    opened = []
    info = log.info
    monkeypatch.setattr(log, "info", lambda batch: opened.append(batch) or info(batch))
    assert sorted(r.n for r in log.read("parts", "n bigint, batch_id bigint").collect()) == list(range(40))
    assert opened == [39]
