"""Linked vectors against the cosines of all pairs."""

import numpy as np
import pytest

from tallyframe.llm import embeddings


def made_up_vectors():
    """Invented vectors: strangers, groups at cosines around 0.9, copies and unusable ones."""
    rand = np.random.default_rng(4)
    rows = list(rand.standard_normal((500, 24)))
    for _ in range(30):
        centre = rand.standard_normal(24)
        rows += list(centre + rand.standard_normal((12, 24)) * rand.uniform(0.1, 0.5))
    rows += [rows[3], rows[3], rows[3] * 1e-200, rows[4] * 1e200, -rows[5]]
    rows = [[float(x) for x in r] for r in rows]
    odd = [None, [], [0.0] * 24, [None] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0], [2.0, 4.0]]
    return [(i * 2 + 1, v, "x") for i, v in enumerate(rows + odd)]


def expected(rows):
    label, links = {i: i for i, *_ in rows}, dict.fromkeys((i for i, *_ in rows), 0)
    good = [(i, np.array(v) / max(map(abs, v))) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    for a, x in good:
        for b, y in good:
            if a < b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9:
                links[a] += 1
                links[b] += 1
                low, high = sorted((label[a], label[b]))
                if low != high:
                    label = {k: low if v == high else v for k, v in label.items()}
    return {i: (links[i], label[i], label[i] == i) for i in links}


@pytest.mark.parametrize("block", [embeddings.BLOCK, 16])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, component_id string")
    found = {r.vec_id: tuple(r)[1:] for r in embeddings.near_vectors(df).collect()}
    want = expected(rows)
    assert found.keys() == want.keys()
    assert sum(f[0] for f in found.values()) >= 0.999 * sum(w[0] for w in want.values())
    assert all(found[i][0] <= want[i][0] for i in want)
    assert sum(found[i] != want[i] for i in want) <= 2


def test_empty_table(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


@pytest.mark.parametrize("rows", [10_000, 10_000_000])
def test_pairs_at_the_threshold_share_filters(rows):
    rand = np.random.default_rng(1)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in rand.standard_normal((2, 1000, 64)))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    filters = embeddings.CapFilters(64, *embeddings.plan_filters(rows))
    shared = [len(np.intersect1d(x, y)) for x, y in zip(filters.passed(a), filters.passed(b), strict=True)]
    assert np.mean(np.array(shared) > 0) >= 0.995
