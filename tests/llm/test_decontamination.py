"""Benchmark passages against a comparison of all windows in plain Python."""

import random
import re

import numpy as np
import pytest

from tallyframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, window):
    own, hit, names = split(text), set(), set()
    for name, item in items:
        words = split(item)
        size = min(window, len(words))
        for i in range(len(words) - size + 1) if words else ():
            for j in range(len(own) - size + 1):
                if own[j : j + size] == words[i : i + size]:
                    hit |= set(range(j, j + size))
                    names |= {str(name)} if name is not None else set()
    return len(own), len(hit), sorted(names)


def made_up(seed):
    """Invented items and documents from few words, so that partial matches are frequent."""
    rand = random.Random(seed)

    def text(n):
        return "".join(rand.choice(["a", "B", "c", "été", "x7"]) + rand.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rand.choice([1, 3, 9, 10, 11, 30]))) for i in range(12)]
    items += [(3, text(12)), (None, text(14)), (40, None), (41, " .. "), (42, items[5][1]), (43, "only here")]
    texts = [None, "", " ?! ", "a", text(2000)] + [text(rand.randrange(40)) for _ in range(60)]
    for _ in range(20):
        texts.append(text(5) + (rand.choice(items)[1] or "") + text(5))
    return items, texts + texts[-3:]


@pytest.mark.parametrize("block_words", [1 << 20, 25])
def test_hits_equal_a_search_of_all_windows(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items, texts = made_up(block_words)
    item_table = spark.createDataFrame(items, "item_id bigint, text string")
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit int, `row` string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, item_table).collect()}
    assert len(found) == len(texts)
    clean = []
    for i, text in enumerate(texts):
        want = expected(text, items, decontamination.WINDOW_WORDS)
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == want
        own = split(text)
        stated = {(None if n is None else str(n)): split(t) for n, t in items if n != 3}
        for m in found[i].matches:
            if m.item_id in stated and m.item_id is not None:
                there = stated[m.item_id][m.item_word - 1 :]
                assert own[m.first_word - 1 :][: m.words] == there[: m.words]
        clean += [rows[i]] if not want[1] else []
    kept = decontamination.drop_contaminated(docs, item_table)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == clean


def test_suffixes_are_sorted():
    rand = np.random.default_rng(4)
    for largest in (2, 50, 1 << 20):
        symbols = np.append(rand.integers(0, largest + 1, 400), 0)
        symbols[100:180] = symbols[200:280]
        suffixes = []
        for i in np.flatnonzero(symbols):
            end = i + int(np.argmin(symbols[i:] != 0))
            suffixes.append((tuple(symbols[i:end]), i))
        order = decontamination.suffix_array(symbols, largest, 500)
        by_start = {i: s for s, i in suffixes}
        assert [by_start[i] for i in order] == sorted(s for s, _ in suffixes)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert decontamination.find_passages(docs, none).count() == 0
    assert [tuple(r) for r in decontamination.find_passages(one, none).collect()] == [(1, 2, 0, [], [])]
    assert decontamination.drop_contaminated(one, none).count() == 1
