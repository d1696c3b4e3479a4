"""Search results against scores computed line by line."""

import math
import random
import re

from conftest import lines_df

from tallyframe.operators.search import search_lines


def expected(lines, searches, k):
    split = [re.findall(r"\w+", line.lower()) for line in lines]
    mean = sum(map(len, split)) / len(split)
    out = []
    for search in searches:
        scores = []
        for i, words in enumerate(split):
            score = 0
            for word in set(re.findall(r"\w+", search.lower())):
                n, f = words.count(word), sum(word in other for other in split)
                score += math.log(1 + (len(split) - f + 0.5) / (f + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * len(words) / mean))
            if score:
                scores.append((-round(score, 9), i + 1))
        out += [(search, rank, i, lines[i - 1], -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_best_lines(spark):
    # Invented lines; repeated ones tie.
    rand = random.Random(3)
    lines = [" ".join(rand.choice(["the", "The", "cat", "Straße", "ΟΔΟΣ", "x", "y-z"]) for _ in range(rand.randrange(12))) for _ in range(200)]
    lines += lines[:20] + ["", "rare"]
    searches = ["the cat", "STRASSE straße", "οδος rare", "the the", "nowhere", "?!"]
    found = search_lines(lines_df(spark, lines), searches, k=7).orderBy("search", "rank").collect()
    want = sorted(expected(lines, searches, 7))
    assert [(r.search, r["rank"], r.line_id, r.line) for r in found] == [w[:4] for w in want]
    assert all(math.isclose(r.score, w[4], rel_tol=1e-7) for r, w in zip(found, want))


def test_no_lines(spark):
    assert search_lines(lines_df(spark, ["x"]).where("false"), ["x"]).count() == 0
