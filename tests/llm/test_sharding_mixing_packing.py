"""Shards, source mixes and packed sequences against their stated laws."""

import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm import mixing, packing, prefix, sharding


def jump_one(key, shards):
    place, ahead = -1, 0
    while ahead < shards:
        place = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((place + 1) * (2.0**31 / ((key >> 33) + 1)))
    return place


def test_jump_matches_the_loop_over_one_key():
    keys = np.random.default_rng(1).integers(0, 2**64, 500, dtype=np.uint64)
    for shards in (1, 2, 24, 25, 1000):
        assert sharding.jump(keys, shards).tolist() == [jump_one(int(k), shards) for k in keys]


def test_shards_grow_by_moving_rows_into_the_new_one_only(spark, monkeypatch):
    monkeypatch.setattr(prefix, "BUCKET_ROWS", 50)
    df = spark.range(3000).select("id", F.lit("old").alias("shard"))
    df = df.union(spark.createDataFrame([(None, "x"), (None, "x"), (7, "y")], "id bigint, shard string"))
    rows = sharding.assign_shards(df, 24, "id").collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 24)
    assert len(rows) == 3003 and sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 60 < sum(r.grown_shard == 24 for r in rows) < 200


def expected_targets(sizes, weights, cap):
    """Share by weight, stop at the cap, share the excess again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: Fraction(weights[i % len(weights)]) for i, s in enumerate(names)}
    target, open_, rest = {}, set(names), Fraction(sum(sizes.values()))
    while open_:
        level = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > cap * sizes[s]}
        for s in full or open_:
            target[s] = cap * Fraction(sizes[s]) if full else level * weight[s]
            rest -= target[s] if full else 0
        open_ = open_ - full if full else set()
    return target


def test_mix_meets_each_target(spark, monkeypatch):
    monkeypatch.setattr(prefix, "BUCKET_ROWS", 20)
    rand = random.Random(5)
    sources = ["hot"] * 300 + ["a", "b", "é", "z", None] * 12 + ["blank"] * 3
    rows = [(i, s, 0 if s == "blank" else rand.choice([0, 1, 5, 40, 300])) for i, s in enumerate(sources)]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, source string, size bigint, target_2 double")
    found = mixing.mix_sources(docs).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for _, s, n in rows:
        sizes[s] += n
    for r in found:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.source_size == sizes[r.source]
    want = expected_targets(sizes, (5, 2, 1), 3)
    assert len(found) == len(rows)
    for r in found:
        assert abs(r.target - float(want[r.source])) < 1e-6
        assert abs(taken[r.source] - r.target) <= 1
    for r in mixing.mix_sources(docs, whole_documents=True).collect():
        assert r.taken == r.copies * r.size


def test_other_columns_may_have_any_name(spark):
    names = ["_part", "_key", "_group", "_at", "_source", "row", "a.b", "key", "before"]
    rows = [(i, "s", 5, "old", 1.5, *names) for i in range(9)]
    docs = spark.createDataFrame(rows, ["doc_id", "source", "size", "target", "source_size", *names])
    for row in mixing.mix_sources(docs).collect():
        assert [row[name] for name in names] == names and (row.target, row.source_size) == (45.0, 45)
    placed = sharding.assign_shards(docs, 4, "doc_id")
    assert placed.columns == [*docs.columns, "shard", "grown_shard", "slot"]
    assert all([row[name] for name in names] == names and row.target == "old" for row in placed.collect())


def test_word_count(spark):
    texts = [(None, 0), ("", 0), (" \n ", 0), ("a  b\tc\x0bd", 4), (" a b\x1c ", 1)]
    df = spark.createDataFrame(texts, "text string, n int")
    assert [r[0] for r in df.select(mixing.word_count("text")).collect()] == [n for _, n in texts]


def test_best_fit_takes_the_tightest_compatible_bin():
    bins = packing.best_fit([7, 6, 3, 3, 2], ["a", "b", "a", "c", None], [1, 2, 3, 4, 1], 10)
    # The first 3 fits its source's bin best but must go on to the next; so must the 2 with the copy.
    assert bins == [0, 1, 1, 0, 2]


def test_packed_bins_hold_every_text_whole(spark, monkeypatch):
    monkeypatch.setattr(packing, "RUN_DOCS", 100)
    rand = random.Random(2)
    texts = [None, "", "  ", "same text", "Same\ntext"] * 3 + ["w " * 16, "w " * 8 + "end", " é\tw" * 50]
    texts += [" ".join(rand.choice("abcdefg") for _ in range(rand.randrange(1, 20))) for _ in range(300)]
    rows = [(i, t, rand.choice(["hot", "hot", "b", "c", None]), "extra") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot string")
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, capacity=16).collect():
        pieces[r.doc_id].append(r)
        bins[r.bin_id].append(r)
    assert len(pieces) == len(rows)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(own[0].pieces))
        assert text is None and own[0].text is None or "".join(r.text for r in own) == text
        assert sum(r.n_tokens for r in own) == len((text or "").split()) + 1
    for own in bins.values():
        assert sum(r.n_tokens for r in own) <= 16
        assert sorted(r.slot for r in own) == list(range(len(own)))
        known = [r.source for r in own if r.source]
        copies = [" ".join(r.text.lower().split()) for r in own if r.text and r.text.split() and r.pieces == 1]
        assert len(set(known)) == len(known) and len(set(copies)) == len(copies)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, source string, text string, size bigint")
    assert sharding.assign_shards(docs, 24, "doc_id").count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert packing.pack(docs).count() == 0
