"""Property tests over generated inputs (all made up by the generators)."""

import re
from collections import Counter

import numpy as np
from conftest import lines_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.functions.numbers import render_double
from tallyframe.operators import matrix as ops
from tallyframe.operators import text
from tallyframe.sources.cells import read_matrix

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Letters, digits, punctuation and separators, without the few characters
# whose case mapping or class differs between Unicode versions.
ALPHABET = st.sampled_from(list("abcXYZ019_ -'.,;éÉßΣσΟ你好\t 　½²") + ["​", "­"])


@SETTINGS
@given(st.lists(st.text(ALPHABET, max_size=30), max_size=12))
def test_word_counts_match_python(spark, lines):
    df = lines_df(spark, lines)
    got = {r.word: r.occurrences for r in text.word_count(df).collect()}
    want = Counter(w for line in lines for w in re.findall(r"\w+", line.lower()))
    assert got == dict(want)
    s = text.corpus_summary(df).first()
    assert s.tokens == sum(want.values()) and s.distinct_words == len(want)


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, min_value=-1e15, max_value=1e15), min_size=1, max_size=20))
def test_rendered_numbers_read_back_exactly(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for v, t in df.select("v", render_double("v").alias("t")).collect():
        assert float(t) == v
        assert "E" not in t and (t.lstrip("-").replace(".", "").replace("e", "").replace("-", "").isdigit())


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 5), st.integers(-3, 3)), min_size=1, max_size=25),
    st.lists(st.tuples(st.integers(1, 5), st.integers(1, 4), st.integers(-3, 3)), min_size=1, max_size=25),
    st.integers(1, 7),
)
def test_product_matches_numpy_for_any_partitioning(spark, m, n, parts):
    lines = [("M.txt", f"M|{i}|{j}|{v}") for i, j, v in m] + [("N.txt", f"N|{j}|{k}|{v}") for j, k, v in n]
    rows = [(idx, f, 1, line) for idx, (f, line) in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string").repartition(parts)
    cells = read_matrix(df)
    got = {(r.row_idx, r.col_idx): r.value for r in ops.multiply(ops.operand(cells, "M"), ops.operand(cells, "N")).collect()}
    a = np.zeros((7, 6))
    b = np.zeros((6, 5))
    for i, j, v in m:
        a[i, j] += v
    for j, k, v in n:
        b[j, k] += v
    dense = a @ b
    reached = {(i, k) for i, j, _ in m for j2, k, _ in n if j == j2}
    assert set(got) == reached
    for (i, k), v in got.items():
        assert abs(v - dense[i, k]) < 1e-9
