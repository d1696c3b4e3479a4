"""Word counts and the base score by their formula; the network must beat the base on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import gru, language_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*WORD.findall(lowered), None]


@pytest.fixture(scope="module")
def texts():
    """Invented texts in two vocabularies, so that earlier words tell much about later ones."""
    rand = random.Random(6)
    vocabularies = [[f"{c}{i}" for i in range(60)] for c in "xy"]
    rows = []
    for _ in range(400):
        own = rand.choice(vocabularies)
        rows.append(" ".join(rand.choice(own) for _ in range(rand.randrange(5, 80))))
    return [None, "", "  ", "Unseen WORD É é", *rows]


def test_scores(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 70)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string")
    train = [t for i, t in enumerate(texts) if i % 5]
    counts = Counter(w for t in train for w in tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.fit_language_model(df.where("doc_id % 5 != 0"))
    rows = {r.doc_id: r for r in language_model.score_documents(df, model).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (rows[i].n_tokens, rows[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert rows[i].train_tokens == total and abs(rows[i].base_score - base) < 1e-6 * abs(base)
        assert rows[i].score < 0
    held = [r for i, r in rows.items() if i % 5 == 0 and r.n_tokens > 1]
    assert sum(r.score - r.base_score for r in held) > 0.1 * sum(r.n_tokens for r in held)


def test_chances_of_all_symbols_sum_to_one():
    model = gru.GatedModel(np.arange(1.0, 13), 8, 4)
    chances = [np.exp(model.score(np.array([3, s]), np.array([2]))[0]) for s in range(12)]
    first = np.exp(model.score(np.array([3]), np.array([1]))[0])
    assert abs(sum(chances) / first - 1) < 1e-5


def test_state_goes_through_the_whole_document(monkeypatch):
    model = gru.GatedModel(np.arange(1.0, 13), 8, 4)
    text = np.random.default_rng(1).integers(1, 12, 300)
    lengths = np.array([1, 200, 0, 99])
    alone = [model.score(text[a : a + n], np.array([n]))[0] for a, n in ((0, 1), (1, 200), (201, 0), (201, 99))]
    monkeypatch.setattr(gru, "FLUSH", 7)
    assert np.allclose(model.score(text, lengths), alone, rtol=1e-4)


def test_network_is_trained_on_every_document(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "ROUND_WORDS", 300)
    monkeypatch.setattr(language_model, "ROUNDS", 4)
    seen = spark.sparkContext.accumulator(0)
    train = gru.GatedModel.train

    def counted(self, text, **how):
        seen.add(len(text))
        train(self, text, **how)

    fitted = language_model._trained

    def trained(network, **how):
        network.train = counted.__get__(network)
        return fitted(network, **how)

    monkeypatch.setattr(language_model, "_trained", trained)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").repartition(3)
    model = language_model.fit_language_model(df)
    assert seen.value == model.total == sum(len(tokens(t)) for t in texts)


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert language_model.score_documents(df, language_model.fit_language_model(df)).count() == 0


def test_slopes_equal_finite_differences():
    make = np.random.default_rng(3)
    model = gru.GatedModel(np.ones(12), 8, 4)
    model.weights = {k: w.astype(np.float64) + make.normal(size=w.shape) * 0.3 for k, w in model.weights.items()}
    seen, ahead = make.integers(0, 12, (2, 7, 5))
    begin = make.normal(size=(5, gru.HIDDEN))

    def loss():
        state, total = begin, 0
        for symbols, following in zip(seen, ahead, strict=True):
            state = model._step(symbols, state * (symbols != 0)[:, None])[0]
            total -= model._log_chances(state, following).sum()
        return total / ahead.size

    slopes, _ = model._slopes(seen, ahead, begin)
    measured, stated = [], []
    for name, w in model.weights.items():
        for _ in range(12):
            at = tuple(make.integers(0, n) for n in w.shape)
            kept, values = w[at], []
            for step in (1e-5, -1e-5):
                w[at] = kept + step
                values.append(loss())
            w[at] = kept
            measured.append((values[0] - values[1]) / 2e-5)
            stated.append(slopes[name][at])
    # Long gradients are shortened, all weights' by the same factor.
    measured, stated = np.array(measured), np.array(stated)
    factor = (measured @ stated) / (measured @ measured)
    assert 0 < factor <= 1.001 and np.allclose(stated, factor * measured, atol=1e-5)
