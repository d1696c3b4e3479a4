"""Fingerprints tell edited copies from other texts. The texts are made up for the test."""

import random

from pyspark.sql import functions as F

from tallyframe.llm.fingerprint import fingerprint, likeness


def test_edited_copies_are_closer_than_other_texts(spark):
    rand = random.Random(1)
    words = ["".join(rand.choice("aeinrst") for _ in range(rand.randrange(2, 9))) for _ in range(300)]
    texts = [" ".join(rand.choice(words) for _ in range(rand.randrange(60, 2000))) for _ in range(60)]
    rows = [(t, t[: len(t) * 4 // 5] + o[: len(t) // 5], o) for t, o in zip(texts, texts[1:] + texts[:1], strict=True)]
    df = spark.createDataFrame(rows, "text string, edited string, other string")
    marks = df.select(*[fingerprint(c).alias(c) for c in df.columns])
    for edited, other in marks.select(likeness("text", "edited"), likeness("text", "other")).collect():
        assert 1 > edited > 0.7 and edited > other > 0


def test_odd_texts(spark):
    rows = [(None,), ("",), ("a",), ("a",), ("é" * 7,), ("x" * 300_000,)]
    marks = [r[0] for r in spark.createDataFrame(rows, "text string").select(fingerprint("text")).collect()]
    assert marks[0] == marks[1] and marks[2] == marks[3] and len(set(marks)) == 4
    assert {len(m) for m in marks} == {66}
    same = spark.createDataFrame([(m, m) for m in marks] + [(None, marks[0])], "a string, b string")
    assert [r[0] for r in same.select(likeness(F.col("a"), "b")).collect()] == [1.0] * 6 + [None]
