"""Near-duplicate groups against a comparison of all pairs in plain Python."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tallyframe.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(found) < 5:
        return {tuple(found)} if found else set()
    return {tuple(found[i : i + 5]) for i in range(len(found) - 4)}


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * len(sets[a] | sets[b]) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in ids}


def made_up_documents():
    """Invented texts: copies, lightly edited copies, chains of edits and odd rows."""
    rand = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "x\x85y"]
    texts = [None, "", " \t\n", "one two", "One  TWO", "one two three", "Été", "été", "a b c d e"]
    for _ in range(12):
        text = [rand.choice(vocabulary) for _ in range(rand.choice([30, 120, 300]))]
        texts += [" ".join(text), " ".join(text).upper(), "\n".join(text)]
        for _ in range(6):
            text = list(text)
            for _ in range(rand.choice([1, 2, 4])):
                text[rand.randrange(len(text))] = rand.choice(vocabulary)
            texts.append(" ".join(text))
    rand.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [minhash.BLOCK, 4])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, component_id string, n int")
    found = {r.doc_id: tuple(r)[1:] for r in minhash.near_duplicates(docs).collect()}
    assert found == expected(rows)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, v in expected(rows).items() if v[2]}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert minhash.near_duplicates(docs).count() == 0


def test_signature_agreement_estimates_similarity():
    texts = pa.array([" ".join(f"w{i}" for i in range(a, a + 1000)) for a in (0, 100)])
    a, b = minhash.shingle_sets(texts)
    hasher = minhash.CirculantMinHash(512)
    agree = (hasher.signature(a) == hasher.signature(b)).mean()
    assert abs(agree - 896 / 1096) < 0.08


def test_pipeline_drops_documents_that_are_four_fifths_alike(spark):
    # Invented words; 100 shingles each, of which 90 are shared: 90 / 110 = 0.82.
    first = [f"w{i}" for i in range(104)]
    second = first[:94] + [f"v{i}" for i in range(10)]
    docs = spark.createDataFrame([(1, " ".join(first)), (2, " ".join(second))], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert minhash.drop_near_duplicates(docs).count() == 2


def test_pages_of_one_template_are_not_compared_in_full():
    # Invented pages: half of each is the template, so a third of two pages' shingles are shared.
    hasher = minhash.CirculantMinHash(100)
    template = " ".join(f"t{i}" for i in range(200))
    pages = [template + " " + " ".join(f"p{page}x{i}" for i in range(200)) for page in range(60)]
    pages += [pages[0] + " end", pages[0] + " other end", pages[3] + " end"]
    marks = np.array([hasher.signature(s).astype(np.uint8) for s in minhash.shingle_sets(pa.array(pages))])
    left, right = minhash.similar_marks(marks, 63)
    assert sorted(map(tuple, map(sorted, zip(left.tolist(), right.tolist())))) == [(0, 60), (0, 61), (3, 62)]
