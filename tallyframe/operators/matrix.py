"""Sparse-matrix operators over coordinate cells ``row_idx, col_idx, value``.

Indices may be integers or text; text indices compare exactly, so ``007``
and ``7`` differ. A result cell exists exactly when at least one pair of
cells joined: zero sums are kept, repeated cells each take part and inner
indices present in one operand only contribute nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import CoordinateMatrix, SingularValueDecomposition
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.ordering import with_positions


#: Cells of one inner index that are paired in one piece, from each operand.
BLOCK = 256


def select_matrix(tagged: DataFrame, tag: str) -> DataFrame:
    """The cells whose tag equals ``tag`` exactly (case-sensitive)."""
    return tagged.where(F.col("tag") == F.lit(tag)).drop("tag")


def operand(cells: DataFrame, name: str) -> DataFrame:
    """The cells of one operand of :func:`tallyframe.sources.cells.read_matrix`."""
    return cells.where(F.col("operand") == F.lit(name)).drop("operand")


def partial_products(left: DataFrame, right: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Every pair of a left cell (i, j, a) and a right cell (j, k, b): ``(i, k, a*b)``.

    An inner equi-join on the shared index. Its output size is the sum over
    inner indices of left count times right count. An index with many cells is
    cut into blocks on both sides, and each pair of blocks is a join key of its
    own, so the pairs of one index are made by many tasks.
    """
    l = left.select(
        F.xxhash64(*left.columns).alias("_hash"),
        *( [F.col("line_id").alias("m_line_id")] if keep_ids else [] ),
        F.col("row_idx").alias("_i"), F.col("col_idx").alias("_j"), F.col("value").alias("_a"),
    )
    r = right.select(
        F.xxhash64(*right.columns).alias("_hash"),
        *( [F.col("line_id").alias("n_line_id")] if keep_ids else [] ),
        F.col("row_idx").alias("_j"), F.col("col_idx").alias("_k"), F.col("value").alias("_b"),
    )
    ids = ["m_line_id", "n_line_id"] if keep_ids else []
    blocks = _blocks(l, r)
    l = _dealt(l, blocks, own="_l", other="_r")
    r = _dealt(r, blocks, own="_r", other="_l")
    # A broadcast join would leave the blocks of an index in the task that they came from.
    return l.join(r.hint("merge"), ["_j", "_l", "_r"]).select(
        *ids,
        F.col("_i").alias("row_idx"),
        F.col("_k").alias("col_idx"),
        (F.col("_a") * F.col("_b")).alias("value"),
    )


def _blocks(left: DataFrame, right: DataFrame) -> DataFrame:
    """``_j`` and its number of blocks on each side, for the indices that need more than one."""
    def count(cells: DataFrame, name: str) -> DataFrame:
        return cells.groupBy("_j").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    return count(left, "_l_blocks").join(count(right, "_r_blocks"), "_j").where("_l_blocks > 1 or _r_blocks > 1")


def _dealt(cells: DataFrame, blocks: DataFrame, own: str, other: str) -> DataFrame:
    """Put each cell into one block of its side and repeat it for every block of the other side."""
    def number(side: str) -> F.Column:
        return F.coalesce(f"{side}_blocks", F.lit(1))

    return (
        cells.join(blocks, "_j", "left")
        .withColumn(own, F.pmod("_hash", number(own)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), number(other) - 1)))
        .drop("_hash", "_l_blocks", "_r_blocks")
    )


def sum_cells(cells: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Sum values per coordinate (and ``by`` columns); ``cells`` counts the rows."""
    return cells.groupBy(*by, "row_idx", "col_idx").agg(
        F.sum("value").alias("value"), F.count(F.lit(1)).alias("cells")
    )


def combine(cells: DataFrame) -> DataFrame:
    """Add up repeated coordinates (combined map-side before the shuffle).

    Zero sums stay as rows, so a cell whose values cancel still takes part.
    """
    return cells.groupBy("row_idx", "col_idx").agg(F.sum("value").alias("value"))


def multiply(left: DataFrame, right: DataFrame, combine_first: bool = True) -> DataFrame:
    """The product ``left x right`` as cells ``row_idx, col_idx, value``.

    Join on the inner index, then a sum per result cell; the partial sum runs
    in the join's stage, so each task ships at most one row per result cell it
    touched. With ``combine_first`` repeated coordinates of each operand are
    added before the join (the product is linear, so the result is the same):
    an inner index held by many lines then pairs at most its distinct rows
    with its distinct columns, however often the lines repeat.
    """
    if combine_first:
        left, right = combine(left), combine(right)
    return (
        partial_products(left, right)
        .groupBy("row_idx", "col_idx")
        .agg(F.sum("value").alias("value"))
    )


def gram(cells: DataFrame) -> DataFrame:
    """``cells^T x cells``: for cells (j, k1, a), (j, k2, b) of the same row, sum a*b at (k1, k2).

    Repeated coordinates are added first; the product is linear, so the result
    is the same and each row pairs at most its distinct columns.
    """
    combined = combine(cells)
    transposed = combined.select(
        F.col("col_idx").alias("row_idx"), F.col("row_idx").alias("col_idx"), "value"
    )
    return multiply(transposed, combined, combine_first=False)


def matrix_stats(cells: DataFrame) -> DataFrame:
    """Per operand: cells, coordinates, repeated coordinates, zero cells,
    index extremes and the value sum. Two aggregates: per coordinate, then
    per operand (the second one combined map-side)."""
    per_coord = cells.groupBy("operand", "row_idx", "col_idx").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("value") == 0, 1)).alias("z"),
        F.sum("value").alias("s"),
    )
    return per_coord.groupBy("operand").agg(
        F.sum("n").cast("bigint").alias("cells"),
        F.count(F.lit(1)).alias("coordinates"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeated_coordinates"),
        F.sum("z").cast("bigint").alias("zero_cells"),
        F.min("row_idx").alias("min_row"),
        F.max("row_idx").alias("max_row"),
        F.min("col_idx").alias("min_col"),
        F.max("col_idx").alias("max_col"),
        F.sum("s").alias("value_sum"),
    )


def product_row_sums(left: DataFrame, right: DataFrame) -> DataFrame:
    """``row_idx, value``: the row sums of ``left x right`` without forming it.

    The right operand is first reduced to one sum per row, so the join pairs
    each left cell with one value: (L R) 1 = L (R 1). A row is present exactly
    when it is present in the product.
    """
    right_sums = right.groupBy(F.col("row_idx").alias("_j")).agg(F.sum("value").alias("_s"))
    l = combine(left).select(F.col("row_idx").alias("_i"), F.col("col_idx").alias("_j"), F.col("value").alias("_a"))
    return (
        l.join(right_sums, "_j")
        .groupBy(F.col("_i").alias("row_idx"))
        .agg(F.sum(F.col("_a") * F.col("_s")).alias("value"))
    )


@dataclass
class _Decomposition:
    """A matrix with gap-free indices from 0, ``i`` on its longer side, and its singular value decomposition."""

    entries: DataFrame  # i, j, value: cells other than 0
    long_side: DataFrame  # _i, and the matrix's own index
    short_side: DataFrame  # _j, and the matrix's own index
    upright: bool  # i numbers the rows
    ranks: int
    squares: float | None
    svd: SingularValueDecomposition | None


def _decomposed(cells: DataFrame, k: int) -> _Decomposition:
    """Find the ``k`` strongest dimensions. The multiplications run on the executors.

    Spark's driver holds a few vectors as long as the smaller side of the matrix.
    """
    summed = combine(cells)
    height, width = summed.agg(F.count_distinct("row_idx"), F.count_distinct("col_idx")).first()
    upright = height >= width
    long_name, short_name = ("row_idx", "col_idx") if upright else ("col_idx", "row_idx")

    def numbered(name: str, place: str) -> DataFrame:
        found = with_positions(summed.select(name).distinct(), [F.col(name)], place)
        return found.select(name, (F.col(place) - 1).alias(place))

    long_side, short_side = numbered(long_name, "_i"), numbered(short_name, "_j")
    entries = (
        summed.where("value != 0")
        .join(long_side, long_name)
        .join(short_side, short_name)
        .select(F.col("_i").alias("i"), F.col("_j").alias("j"), "value")
        .checkpoint()
    )
    squares = entries.agg(F.sum(F.col("value") * F.col("value"))).first()[0]
    ranks, svd = min(k, height, width), None
    if squares:
        made = callMLlibFunc("createCoordinateMatrix", entries, max(height, width), min(height, width))
        rows = CoordinateMatrix(made).toIndexedRowMatrix()
        # Every multiplication reads the rows again.
        kept = rows._java_matrix_wrapper._java_model.rows()
        kept.persist(cells.sparkSession.sparkContext._getJavaStorageLevel(StorageLevel.MEMORY_AND_DISK))
        try:
            svd = rows.computeSVD(ranks)
        finally:
            kept.unpersist(False)
    return _Decomposition(entries, long_side, short_side, upright, ranks, squares, svd)


def singular_values(cells: DataFrame, k: int = 10) -> DataFrame:
    """``rank, singular_value, explained``: the ``k`` largest singular values of a matrix.

    ``explained`` is the share of the squared cell values that the values up to this
    rank account for, null for a matrix of zeros. There are as many rows as the
    matrix has rows and columns, up to ``k``.
    """
    found = _decomposed(cells, k)
    values = found.svd.s.toArray().tolist() if found.svd else []
    values += [0.0] * (found.ranks - len(values))
    explained = [sum(v * v for v in values[: r + 1]) / found.squares if found.squares else None for r in range(found.ranks)]
    result = [(r + 1, values[r], explained[r]) for r in range(found.ranks)]
    return cells.sparkSession.createDataFrame(result, "rank int, singular_value double, explained double")


def low_rank_factors(cells: DataFrame, k: int = 10) -> DataFrame:
    """``factor, row_idx, col_idx, value``: factors L and R whose product is nearest to the matrix at rank ``k``.

    The inner index runs from 1 to ``k``. The factor of the smaller side holds the singular
    vectors; the other one is the matrix times these vectors. A matrix of zeros has no rows.
    """
    found = _decomposed(cells, k)
    vectors = found.svd.V.toArray() if found.svd else np.zeros((0, 0))
    flat = [(j, r + 1, float(v)) for j, row in enumerate(vectors) for r, v in enumerate(row)]
    short = cells.sparkSession.createDataFrame(flat, "row_idx bigint, col_idx bigint, value double")
    long = multiply(found.entries.withColumnsRenamed({"i": "row_idx", "j": "col_idx"}), short)

    def named(factor: DataFrame, side: DataFrame, place: str, left: bool) -> DataFrame:
        own = F.col("row_idx" if found.upright == (place == "_i") else "col_idx")
        inner = F.col("inner")
        rows = factor.select(F.col("row_idx").alias(place), F.col("col_idx").alias("inner"), "value").join(side, place)
        return rows.select(
            F.lit("L" if left else "R").alias("factor"),
            (own if left else inner).cast("bigint").alias("row_idx"),
            (inner if left else own).cast("bigint").alias("col_idx"),
            "value",
        )

    return named(long, found.long_side, "_i", found.upright).unionByName(
        named(short, found.short_side, "_j", not found.upright)
    )
