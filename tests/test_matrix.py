import math
import os
import random

import pytest
from conftest import lines_df
from pyspark.sql import functions as F

from tallyframe.functions.numbers import render_double
from tallyframe.operators import matrix as ops
from tallyframe.sources.cells import cell_problems, read_matrix, read_tagged_cells

SPARSE = [
    "M|1|1|1.5", "M|1|1|0.5", "M|2|1|1", "M|2|2|-1", "M|10|2|0.25", "M|3|9|7",
    "N|1|1|2", "N|2|1|2", "N|2|10|3", "N|8|1|4",
]


def tagged_product(spark, lines):
    cells = read_tagged_cells(lines_df(spark, lines))
    return ops.multiply(ops.select_matrix(cells, "M"), ops.select_matrix(cells, "N"))


def test_sample_product_keeps_zero_cell(spark):
    m = [[4, -1], [2, 6], [7, 3]]
    n = [[3, 9, 1, -2], [-1, 8, 5, 4]]
    lines = [f"M|{i+1}|{j+1}|{v}" for i, r in enumerate(m) for j, v in enumerate(r)]
    lines += [f"N|{i+1}|{j+1}|{v}" for i, r in enumerate(n) for j, v in enumerate(r)]
    got = {(int(r.row_idx), int(r.col_idx)): r.value for r in tagged_product(spark, lines).collect()}
    want = {(i + 1, k + 1): sum(m[i][j] * n[j][k] for j in range(2)) for i in range(3) for k in range(4)}
    assert got == want and got[(2, 1)] == 0


def test_record_rules(spark):
    # Deliberately malformed cell lines, made up for the test.
    lines = ["X|1|1|5", "m|1|1|5", "M|1|01|5", "N|1|1|2", "M|1|1|5|extra", "M|1|1", "M|1|1|abc", "", "M|1|1|NaN",
             "M|1|1|inf", "M|1|1|1,5", "M|1|1|", " M|2|3|1e3 \r", "M|a|1|1", "M|1|1|1e999"]
    problems = {r.line: r.problem for r in cell_problems(lines_df(spark, lines)).collect()}
    assert problems == {
        "M|1|1|5|extra": "field_count", "M|1|1": "field_count", "": "blank", "M|1|1|abc": "bad_value",
        "M|1|1|NaN": "bad_value", "M|1|1|inf": "bad_value", "M|1|1|1,5": "bad_value", "M|1|1|": "bad_value",
        "M|a|1|1": "bad_index", "M|1|1|1e999": "bad_value",
    }
    tagged = read_tagged_cells(lines_df(spark, lines))
    assert tagged.where(F.col("tag") == "M").where(F.col("col_idx") == "01").count() == 1
    assert tagged.where(F.col("row_idx") == "2").first().value == 1000.0


def test_operands_by_file_name(spark):
    df = lines_df(spark, ["X|1|007|5", "m|2|1|5"], "a/M.txt").unionByName(lines_df(spark, ["N|7|1|2"], "b/N.txt"))
    cells = read_matrix(df)
    assert sorted((r.operand, r.row_idx, r.col_idx) for r in cells.collect()) == [("M", 1, 7), ("M", 2, 1), ("N", 7, 1)]
    product = ops.multiply(ops.operand(cells, "M"), ops.operand(cells, "N"))
    assert [tuple(r) for r in product.collect()] == [(1, 1, 10.0)]


@pytest.mark.parametrize(
    "value, text",
    [(2.0, "2"), (-0.0, "0"), (1e-4, "0.0001"), (1e-5, "1e-05"), (12345678.5, "12345678.5"),
     (0.1 + 0.2, "0.30000000000000004"), (1e19, "10000000000000000000"), (-1.25, "-1.25"),
     (1.5e-7, "1.5e-07"), (0.000123456789012345, "0.000123456789012345"), (2.5e-195, "2.5e-195")],
)
def test_render_double(spark, value, text):
    got = spark.createDataFrame([(value,)], "v double").select(render_double("v")).first()[0]
    assert got == text
    assert float(text) == value


@pytest.mark.parametrize("value", [math.nan, math.inf, -math.inf])
def test_render_rejects_non_finite(spark, value):
    with pytest.raises(Exception):
        spark.createDataFrame([(value,)], "v double").select(render_double("v")).collect()


def test_gram_matrix_is_symmetric(spark):
    cells = read_matrix(lines_df(spark, ["N|1|1|2", "N|1|2|3", "N|1|2|1", "N|2|1|-1", "N|3|3|0"], "N.txt"))
    got = {(r.row_idx, r.col_idx): r.value for r in ops.gram(ops.operand(cells, "N")).collect()}
    assert got == {(1, 1): 5.0, (1, 2): 8.0, (2, 1): 8.0, (2, 2): 16.0, (3, 3): 0.0}


def test_stats(spark):
    cells = read_matrix(lines_df(spark, ["M|1|1|0", "M|1|1|-0.0", "M|3|2|2"], "M.txt"))
    row = ops.matrix_stats(cells).first()
    assert tuple(row) == ("M", 3, 2, 1, 2, 1, 3, 1, 2, 2.0)


def test_strict_cells_fail_on_malformed_lines(spark):
    good = lines_df(spark, ["M|1|1|2"], "M.txt")
    assert read_matrix(good, strict=True).count() == 1
    with pytest.raises(Exception):
        read_tagged_cells(lines_df(spark, ["M|1|1|2", "M|1|1"]), strict=True).count()


def test_product_row_sums_equal_row_sums_of_product(spark):
    cells = read_tagged_cells(lines_df(spark, SPARSE))
    m, n = ops.select_matrix(cells, "M"), ops.select_matrix(cells, "N")
    full = {}
    for r in ops.multiply(m, n).collect():
        full[r.row_idx] = full.get(r.row_idx, 0.0) + r.value
    got = {r.row_idx: r.value for r in ops.product_row_sums(m, n).collect()}
    assert got.keys() == full.keys()
    assert all(abs(got[k] - full[k]) < 1e-12 for k in full)


@pytest.fixture()
def all_partitions(spark):
    """Keeps small shuffle partitions apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_hot_inner_index_is_paired_by_many_tasks(spark, all_partitions):
    def cells(row, col):
        return spark.range(5000).selectExpr(f"{row} row_idx", f"{col} col_idx", "cast(id % 7 as double) value")

    pairs = ops.partial_products(cells("id", "1L"), cells("1L", "id"))
    tasks = pairs.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("s")).collect()
    once = sum(i % 7 for i in range(5000))
    assert len(tasks) == 4 and max(t.n for t in tasks) < 0.5 * 5000 * 5000
    assert sum(t.n for t in tasks) == 5000 * 5000
    assert sum(t.s for t in tasks) == once * once


def test_powers_of_two_print_as_short_as_they_can(spark):
    values = [sign * 2.0**-n for n in range(1, 1023) for sign in (1, -1)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", render_double("v").alias("t")).collect()
    assert [r.t for r in rows] == [repr(r.v) for r in rows]


def test_singular_values_match_a_dense_decomposition(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    for height, width in ((150, 130), (130, 240), (4, 7)):
        dense = np.where(rng.random((height, width)) < 0.2, rng.normal(size=(height, width)), 0.0)
        dense[:, 0] = 1.0
        dense[0] = 1.0
        cells = [(7 * int(i), 3 * int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
        got = ops.singular_values(spark.createDataFrame(cells, "row_idx bigint, col_idx bigint, value double")).collect()
        want = np.linalg.svd(dense, compute_uv=False)[:10]
        assert [r["rank"] for r in got] == list(range(1, len(want) + 1))
        assert np.allclose([r.singular_value for r in got], want, rtol=0, atol=1e-6 * want[0])
        assert np.allclose([r.explained for r in got], np.cumsum(want**2) / (dense**2).sum())


def test_singular_values_of_zeros_and_of_nothing(spark):
    schema = "row_idx bigint, col_idx bigint, value double"
    zeros = spark.createDataFrame([(1, 1, 2.0), (1, 1, -2.0), (5, 2, 0.0)], schema)
    assert [tuple(r) for r in ops.singular_values(zeros).collect()] == [(1, 0.0, None), (2, 0.0, None)]
    assert ops.singular_values(spark.createDataFrame([], schema)).collect() == []


def test_repeated_coordinates_are_added_up(spark):
    cells = [(1, 1, 2.0), (1, 1, -2.0), (1, 2, 0.5), (2, 1, 3.0), (1, 2, 0.25), (1, 1, 4.0)]
    found = ops.sum_cells(spark.createDataFrame(cells, "row_idx bigint, col_idx bigint, value double")).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 4.0, 3), (1, 2, 0.75, 2), (2, 1, 3.0, 1)]


def test_staged_product_is_rebuilt_after_a_stop(spark, scratch, monkeypatch):
    from tallyframe.plans import matrix as plans

    rnd = random.Random(9)
    m, n = ([(rnd.randrange(6), rnd.randrange(5), float(rnd.randrange(-3, 4))) for _ in range(40)] for _ in "mn")
    schema = "row_idx bigint, col_idx bigint, value double"
    left, right = spark.createDataFrame(m, schema), spark.createDataFrame(n, schema)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(plans, "write_marker", stop)
        with pytest.raises(KeyboardInterrupt):
            plans.stage_partial_products(spark, left, right, f"{scratch}/stage")
    with pytest.raises(FileNotFoundError):
        plans.sum_stage(spark, f"{scratch}/stage")
    want = {}
    for i, j, a in m:
        for j2, k, b in n:
            if j == j2:
                want[i, k] = want.get((i, k), 0.0) + a * b
    for _ in range(2):
        found = plans.staged_product(spark, left, right, f"{scratch}/stage").collect()
        assert {(r.row_idx, r.col_idx): r.value for r in found} == want
    assert len([name for name in os.listdir(f"{scratch}/stage") if name.startswith("attempt-")]) == 2


def test_factors_lose_as_little_as_their_rank_allows(spark):
    import numpy as np

    rng = np.random.default_rng(8)
    for height, width in ((90, 40), (30, 70), (3, 5)):
        dense = np.where(rng.random((height, width)) < 0.3, rng.normal(size=(height, width)), 0.0)
        dense[0], dense[:, 0] = 2.0, 1.0
        cells = [(7 * int(i), 3 * int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))]
        found = ops.low_rank_factors(spark.createDataFrame(cells, "row_idx bigint, col_idx bigint, value double"), 4).collect()
        assert len({r[:3] for r in found}) == len(found)
        left, right = np.zeros((height, 5)), np.zeros((5, width))
        for r in found:
            if r.factor == "L":
                left[r.row_idx // 7, r.col_idx] = r.value
            else:
                right[r.row_idx, r.col_idx // 3] = r.value
        best = (np.linalg.svd(dense, compute_uv=False)[:4] ** 2).sum()
        assert (dense**2).sum() - ((dense - left @ right) ** 2).sum() >= 0.99999 * best
    zeros = spark.createDataFrame([(1, 1, 0.0)], "row_idx bigint, col_idx bigint, value double")
    assert ops.low_rank_factors(zeros).count() == 0


def test_decomposition_keeps_the_rows_that_it_multiplies_again_and_again(spark, monkeypatch):
    from pyspark.mllib.linalg.distributed import IndexedRowMatrix

    held, compute = [], IndexedRowMatrix.computeSVD

    def watched(self, *args):
        held.append(self._java_matrix_wrapper._java_model.rows().getStorageLevel().useMemory())
        return compute(self, *args)

    monkeypatch.setattr(IndexedRowMatrix, "computeSVD", watched)
    cells = spark.createDataFrame([(1, 1, 3.0), (2, 2, 4.0)], "row_idx bigint, col_idx bigint, value double")
    assert [round(r.singular_value, 9) for r in ops.singular_values(cells).collect()] == [4, 3]
    assert held == [True]
