"""Segments against a search over all runs; a fitted model on held-out texts. All texts are made up for the test."""

import random

from tallyframe.llm import toxicity


def every_maximal_segment(scores):
    """By definition: take the best run (the shortest of equals), then go on left and right of it."""
    runs = [(sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or max(runs)[0] <= 1e-9:
        return []
    best, _, a, b = max((round(s, 9), n, a, b) for s, n, a, b in runs)
    a = -a
    right = [(x + b, y + b, s) for x, y, s in every_maximal_segment(scores[b:])]
    return [*every_maximal_segment(scores[:a]), (a, b - 1, best), *right]


def test_segments_match_the_definition():
    rand = random.Random(8)
    for _ in range(300):
        scores = [rand.choice([-0.7, -0.7, -0.7, 1.13, 2.31, 0.57]) for _ in range(rand.randrange(1, 14))]
        places = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.maximal_segments(places, [scores[i] for i in places], 0.7)
        assert [(a, b, round(s, 6)) for a, b, s in found] == [(a, b, round(s, 6)) for a, b, s in every_maximal_segment(scores)]


def test_model_finds_toxic_texts(spark):
    rand = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    rows = [(0, None, 0), (1, "", 0), (2, "  ", None)]
    for i in range(3, 900):
        text = [rand.choice(plain) for _ in range(rand.randrange(5, 200))]
        toxic = int(i % 8 == 0)
        for _ in range(2 * toxic):
            text.insert(rand.randrange(len(text)), rand.choice(["Vile,", "awful!", "NASTY"]))
        rows.append((i, " ".join(text), toxic))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    docs, labels = df.drop("toxic"), df.drop("text")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 3 != 0"))
    found = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(found) == len(rows)
    wrong = [i for i, _, toxic in rows if toxic is not None and found[i].predicted != toxic]
    assert len(wrong) <= 5
    assert all(0 <= r.score <= 1 for r in found.values()) and found[8].passages


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert [r.predicted for r in toxicity.score_documents(docs, model).collect()] == [0, 0]
