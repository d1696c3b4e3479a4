"""Jobs over matrix-cell files (table ``cell_lines``: ``tag|row|col|value`` lines).

Two ways to choose operands exist: by file name (``M.txt``/``N.txt``) with
integer indices, or by the tag field (``M``/``N``) with text indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.numbers import render_double
from tallyframe.operators import matrix as ops
from tallyframe.operators.ordering import with_positions
from tallyframe.plans.common import quarantine, store
from tallyframe.session import read_marker, run_dir, write_marker
from tallyframe.sources.cells import (
    cell_problems,
    file_operand,
    matrix_cells,
    parse_cell_lines,
    read_matrix as parse_matrix,
    read_tagged_cells as parse_tagged,
    rejected_lines,
    tagged_cells,
)
from tallyframe.sources.keyed import parse_saved_cells
from tallyframe.sources.lines import load_table, read_lines, write_lines


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "cell_lines")


def matrix_lines(cells: DataFrame, pad: bool = False) -> DataFrame:
    """Cells as ``i,k<TAB>value`` text (``<TAB><SPACE>`` with ``pad``)."""
    sep = "\t " if pad else "\t"
    return cells.select(
        "*",
        F.concat(
            F.col("row_idx").cast("string"), F.lit(","), F.col("col_idx").cast("string"),
            F.lit(sep), render_double("value"),
        ).alias("line"),
    )


def write_matrix_text(cells: DataFrame, path: str, numeric: bool = True, pad: bool = False) -> None:
    """Write cells as one text file ordered row-major (numeric or text order)."""
    cast = "bigint" if numeric else "string"
    order = [F.col("row_idx").cast(cast), F.col("col_idx").cast(cast)]
    write_lines(matrix_lines(cells, pad), path, single_file=True, order_by=order)


def _parsed(lines: DataFrame, out: str | None) -> DataFrame:
    """All lines, parsed. With ``out`` they are parsed once, stored there, and the bad ones quarantined."""
    parsed = parse_cell_lines(lines)
    if out:
        bad_line = F.when(F.col("problem").isNotNull(), F.col("line"))
        parsed = store(parsed.withColumn("line", bad_line), f"{out}/parsed")
        quarantine(rejected_lines(parsed), f"{out}/quarantine")
    return parsed


def _operands_by_file(spark: SparkSession, folder: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    cells = matrix_cells(_parsed(_lines(spark, folder), out))
    return ops.operand(cells, "M"), ops.operand(cells, "N")


def operands_by_tag(spark: SparkSession, folder: str, out: str | None) -> tuple[DataFrame, DataFrame]:
    tagged = tagged_cells(_parsed(_lines(spark, folder), out))
    return ops.select_matrix(tagged, "M"), ops.select_matrix(tagged, "N")


def read_tagged_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells of all files: tag, text indices, value."""
    return parse_tagged(_lines(spark, folder))


def read_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Valid cells of the M.txt and N.txt files, integer indices."""
    return parse_matrix(_lines(spark, folder))


def validate_cell_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unparseable lines with their problem, written to a quarantine folder."""
    out = run_dir(spark, "validate_cell_lines")
    return store(cell_problems(_lines(spark, folder)), f"{out}/quarantine")


def select_matrix(spark: SparkSession, folder: str, tag: str = "M") -> DataFrame:
    """The cells tagged exactly ``tag``."""
    return ops.select_matrix(parse_tagged(_lines(spark, folder)), tag)


def partial_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every M cell paired with every N cell on the inner index, multiplied."""
    m, n = _operands_by_file(spark, folder, None)
    return ops.partial_products(m, n, keep_ids=True)


def sum_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated coordinates of each operand added up."""
    return ops.sum_cells(parse_matrix(_lines(spark, folder)), by=("operand",))


def multiply_lines(lines: DataFrame, out: str) -> DataFrame:
    """M x N of cell lines by file name: ``out/text`` gets the text, ``out/product`` the stored product."""
    cells = matrix_cells(_parsed(lines, out))
    product = store(ops.multiply(ops.operand(cells, "M"), ops.operand(cells, "N")), f"{out}/product")
    write_matrix_text(product, f"{out}/text", numeric=True)
    return product


def matmul(spark: SparkSession, folder: str) -> DataFrame:
    """M x N by file name; invalid lines quarantined; written as ``i,k<TAB>value``
    lines in numeric order to one file. Returns the stored product."""
    return multiply_lines(_lines(spark, folder), run_dir(spark, "matmul"))


def matmul_tagged(spark: SparkSession, folder: str) -> DataFrame:
    """Single-pass M x N of the tagged cells of all files, text indices;
    written as ``i,k<TAB><SPACE>value`` lines in text order."""
    out = run_dir(spark, "matmul_tagged")
    m, n = operands_by_tag(spark, folder, out)
    product = store(ops.multiply(m, n), f"{out}/product")
    write_matrix_text(product, f"{out}/text", numeric=False, pad=True)
    return product


def stage_partial_products(spark: SparkSession, m: DataFrame, n: DataFrame, stage: str) -> str:
    """Round one: store every partial product below ``stage``; returns the attempt used.

    The rows go to a new attempt folder, and ``stage/_COMPLETE`` is written
    only after they are all written, naming that attempt. A stage that already
    has the record is reused as it is. Attempts without it are incomplete and
    never read, so a stopped round one is rebuilt, not appended to.
    """
    import uuid

    done = read_marker(spark, f"{stage}/_COMPLETE")
    if done is not None:
        return done.strip()
    attempt = f"attempt-{uuid.uuid4().hex[:12]}"
    ops.partial_products(m, n).write.parquet(f"{stage}/{attempt}")
    write_marker(spark, f"{stage}/_COMPLETE", attempt)
    return attempt


def sum_stage(spark: SparkSession, stage: str) -> DataFrame:
    """Round two: sum the stored partial products of the complete attempt per cell."""
    done = read_marker(spark, f"{stage}/_COMPLETE")
    if done is None:
        raise FileNotFoundError(f"{stage} holds no complete stage")
    stored = spark.read.parquet(f"{stage}/{done.strip()}")
    return stored.groupBy("row_idx", "col_idx").agg(F.sum("value").alias("value"))


def staged_product(spark: SparkSession, m: DataFrame, n: DataFrame, stage: str) -> DataFrame:
    """Two-round product through a stored stage of partial products."""
    stage_partial_products(spark, m, n, stage)
    return sum_stage(spark, stage)


def matmul_staged(spark: SparkSession, folder: str, stage: str | None = None) -> DataFrame:
    """Two-round M x N of the tagged cells with the partial products stored."""
    out = run_dir(spark, "matmul_staged")
    m, n = operands_by_tag(spark, folder, out)
    product = store(staged_product(spark, m, n, stage or f"{out}/stage"), f"{out}/product")
    write_matrix_text(product, f"{out}/text", numeric=False, pad=True)
    return product


def matmul_round_two(spark: SparkSession, folder: str) -> DataFrame:
    """Finish a two-round product from partial products saved as text lines."""
    out = run_dir(spark, "matmul_round_two")
    saved = parse_saved_cells(
        load_table(spark, folder, "saved_outputs").where(F.col("job") == "partial_products")
    )
    quarantine(saved.where(~F.col("valid")).drop("key", "value", "row_idx", "col_idx", "valid"),
               f"{out}/quarantine")
    product = store(
        saved.where("valid").groupBy("row_idx", "col_idx").agg(F.sum("value").alias("value")),
        f"{out}/product",
    )
    write_matrix_text(product, f"{out}/text", numeric=False, pad=True)
    return product


def _product_by_file(spark: SparkSession, folder: str) -> DataFrame:
    m, n = _operands_by_file(spark, folder, None)
    return ops.multiply(m, n)


def sort_cells_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The product's cells with their row-major position, indices as numbers."""
    cells = _product_by_file(spark, folder)
    return with_positions(cells, [F.col("row_idx"), F.col("col_idx")]).select(
        "position", "row_idx", "col_idx", "value"
    )


def sort_cells_text(spark: SparkSession, folder: str) -> DataFrame:
    """The tagged product's cells with their row-major position, indices as text."""
    m, n = operands_by_tag(spark, folder, None)
    cells = ops.multiply(m, n)
    return with_positions(cells, [F.col("row_idx"), F.col("col_idx")]).select(
        "position", "row_idx", "col_idx", "value"
    )


def write_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The product as numbered ``i,k<TAB>value`` lines, also written as one file."""
    out = run_dir(spark, "write_matrix")
    product = store(_product_by_file(spark, folder), f"{out}/product")
    numbered = with_positions(matrix_lines(product), [F.col("row_idx"), F.col("col_idx")], "line_no")
    stored = store(numbered.select("line_no", "line"), f"{out}/lines")
    write_lines(stored, f"{out}/text", single_file=True, order_by=[F.col("line_no")])
    return stored


def matrix_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the product as text lines, read them back as numeric cells."""
    out = run_dir(spark, "matrix_round_trip")
    write_lines(matrix_lines(_product_by_file(spark, folder)), f"{out}/text")
    parts = F.split("line", "\t", 2)
    key = F.split(F.get(parts, 0), ",", 2)
    return read_lines(spark, f"{out}/text").select(
        F.get(key, 0).cast("bigint").alias("row_idx"),
        F.get(key, 1).cast("bigint").alias("col_idx"),
        F.get(parts, 1).cast("double").alias("value"),
    )


def matrix_row_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Row sums of M x N (operands by file name), computed as M times N's row sums."""
    m, n = _operands_by_file(spark, folder, None)
    return ops.product_row_sums(m, n)


def matrix_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Shape and quality summary of each operand."""
    return ops.matrix_stats(parse_matrix(_lines(spark, folder)))


def singular_values(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` strongest dimensions of N and how much of it they explain."""
    _, n = _operands_by_file(spark, folder, None)
    return ops.singular_values(n, k)


def matrix_factors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """N compressed into two factors of rank ``k`` that lose as little as possible."""
    _, n = _operands_by_file(spark, folder, None)
    return ops.low_rank_factors(n, k)


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """N^T x N over the N cells."""
    _, n = _operands_by_file(spark, folder, None)
    return ops.gram(n)


def cell_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: lines, valid cells, foreign tags and each kind of bad line."""
    parsed = parse_cell_lines(_lines(spark, folder).withColumn("_own", file_operand()))
    p = F.col("problem")
    valid = p.isNull()
    foreign = valid & (F.col("_own").isNull() | (F.col("tag") != F.col("_own")))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(foreign, 1)).alias("other_tag"),
        *[F.count(F.when(p == k, 1)).alias(k) for k in ("blank", "field_count", "bad_index", "bad_value")],
    )
