"""Matrix cells: ``tag|row|col|value`` lines of coordinate-format matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import is_decimal_text, is_digit_text
from tallyframe.functions.text import strip_whitespace

CELL_PROBLEMS = ("blank", "field_count", "bad_index", "bad_value")


def parse_cell_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; adds ``tag, row_text, col_text, value`` and ``problem``.

    The line loses its outer white space and is split at ``|``. The first
    problem that applies is reported: ``blank``, ``field_count`` (not exactly
    four fields), ``bad_index`` (field 2 or 3 not all ASCII digits) or
    ``bad_value`` (field 4 not a finite decimal number).
    """
    stripped = strip_whitespace("line")
    # Strip and split once per line: the generator keeps Catalyst from copying
    # the split into every predicate that reads its fields.
    once = F.inline(F.array(F.struct(stripped.alias("_s"), F.split(stripped, r"\|", -1).alias("_p"))))
    return (
        lines.select("*", once)
        .withColumn(
            "problem",
            F.when(F.col("_s") == "", F.lit("blank"))
            .when(F.size("_p") != 4, F.lit("field_count"))
            .when(
                ~(is_digit_text(F.get("_p", 1)) & is_digit_text(F.get("_p", 2))),
                F.lit("bad_index"),
            )
            .when(~is_decimal_text(F.get("_p", 3)), F.lit("bad_value")),
        )
        .withColumn("tag", F.get("_p", 0))
        .withColumn("row_text", F.get("_p", 1))
        .withColumn("col_text", F.get("_p", 2))
        .withColumn("value", F.get("_p", 3).try_cast("double"))
        .drop("_s", "_p")
    )


def tagged_cells(parsed: DataFrame) -> DataFrame:
    """Valid cells of parsed lines, with their tag and text indices."""
    return parsed.where(F.col("problem").isNull()).select(
        "line_id", "tag", F.col("row_text").alias("row_idx"), F.col("col_text").alias("col_idx"), "value"
    )


def matrix_cells(parsed: DataFrame) -> DataFrame:
    """Valid cells of parsed lines of M.txt and N.txt, with their operand and integer indices."""
    return (
        parsed.withColumn("_operand", file_operand())
        .where(F.col("_operand").isNotNull() & F.col("problem").isNull())
        .select(
            "line_id",
            F.col("_operand").alias("operand"),
            _index("row_text").alias("row_idx"),
            _index("col_text").alias("col_idx"),
            "value",
        )
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The parsed lines that have a problem."""
    return parsed.where(F.col("problem").isNotNull()).select("line_id", "file_name", "line_no", "line", "problem")


def _checked(parsed: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return parsed
    # The check sits in a filter, so pruning the output columns cannot skip it.
    return parsed.where(
        F.assert_true(
            F.col("problem").isNull(),
            F.concat(F.lit("malformed cell line: "), F.col("line")),
        ).isNull()
    )


def read_tagged_cells(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid cells ``line_id, tag, row_idx, col_idx, value`` with text indices.

    The tag is kept exactly as written and the indices keep leading zeros;
    the file a line comes from plays no part. Invalid lines give no row (see
    :func:`cell_problems`); with ``strict`` they fail the job instead.
    """
    return tagged_cells(_checked(parse_cell_lines(lines), strict))


def file_operand(file_name: str = "file_name"):
    """``'M'`` or ``'N'`` when the file's base name is exactly M.txt or N.txt."""
    # A regular expression anchored at the end tries every start in the path.
    base = F.substring_index(file_name, "/", -1)
    return F.when(base == "M.txt", F.lit("M")).when(base == "N.txt", F.lit("N"))


def _index(text: str):
    """Digits as a number; null for other text."""
    too_large = F.raise_error(F.concat(F.lit("matrix index too large: "), F.col(text))).cast("bigint")
    return F.when(is_digit_text(text), F.coalesce(F.col(text).try_cast("bigint"), too_large))


def read_matrix(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid cells of the M.txt and N.txt files with integer indices.

    Returns ``line_id, operand, row_idx, col_idx, value``; the operand comes
    from the file name and the tag field is ignored. Leading zeros of indices
    are ignored (``007`` is 7); repeated coordinates and zeros are kept. An
    index too large for a BIGINT fails the job, so no valid line is lost.
    With ``strict`` an invalid line fails the job.
    """
    return matrix_cells(_checked(parse_cell_lines(lines), strict))


def cell_problems(lines: DataFrame) -> DataFrame:
    """Every line that cannot be parsed, with the first problem that applies."""
    return rejected_lines(parse_cell_lines(lines))


def read_tagged_cell_files(spark, paths, strict: bool = False) -> DataFrame:
    """Tagged cells of ``tag|row|col|value`` text files (see :func:`read_tagged_cells`)."""
    from tallyframe.sources.lines import read_line_table

    return read_tagged_cells(read_line_table(spark, paths), strict=strict)


def read_matrix_files(spark, paths, strict: bool = False) -> DataFrame:
    """Cells of M.txt and N.txt text files with integer indices (see :func:`read_matrix`)."""
    from tallyframe.sources.lines import read_line_table

    return read_matrix(read_line_table(spark, paths), strict=strict)
