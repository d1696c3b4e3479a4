"""Follower edge lists: ``friend follower`` lines, the first field being the
followed user. IDs stay text, so ``0123`` and ``123`` are different users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.text import split_whitespace

EDGE_PROBLEMS = ("blank", "one_field", "extra_fields")


def parse_edge_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Split every line into fields at runs of Unicode white space.

    Adds ``n_fields``, ``friend`` (field 1), ``follower`` (field 2 or NULL) and
    ``problem`` (``blank``, ``one_field``, ``extra_fields`` or NULL for exactly
    two fields). With ``strict`` any line without exactly two fields fails the
    job; the check sits in a filter so that it cannot be pruned away.
    """
    # Split once per line: the generator keeps Catalyst from copying the
    # split into every predicate that reads the fields.
    once = F.inline(F.array(F.struct(split_whitespace("line").alias("_fields"))))
    parsed = (
        lines.select("*", once)
        .withColumn("n_fields", F.size("_fields"))
        .withColumn("friend", F.get("_fields", 0))
        .withColumn("follower", F.get("_fields", 1))
        .withColumn(
            "problem",
            F.when(F.col("n_fields") == 0, F.lit("blank"))
            .when(F.col("n_fields") == 1, F.lit("one_field"))
            .when(F.col("n_fields") > 2, F.lit("extra_fields")),
        )
        .drop("_fields")
    )
    if strict:
        parsed = parsed.where(
            F.assert_true(
                F.col("problem").isNull(),
                F.concat(F.lit("malformed edge line: "), F.col("line")),
            ).isNull()
        )
    return parsed


def read_edges(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Edges ``line_id, friend, follower`` of every non-blank line.

    A one-field line gives a NULL follower (it still counts for its friend),
    fields after the second are ignored, repeats and self-loops are kept.
    """
    parsed = parse_edge_lines(lines, strict=strict)
    return parsed.where(F.col("n_fields") > 0).select("line_id", "friend", "follower")


def edge_problems(lines: DataFrame) -> DataFrame:
    """Every line that does not hold exactly two fields, with its problem."""
    return (
        parse_edge_lines(lines)
        .where(F.col("problem").isNotNull())
        .select("line_id", "file_name", "line_no", "line", "problem")
    )


def edges_with_follower(lines: DataFrame) -> DataFrame:
    """``friend, follower`` of the lines with at least two fields: the graph's edges."""
    return (
        parse_edge_lines(lines)
        .where(F.col("n_fields") >= 2)
        .select("line_id", "friend", "follower")
    )


def read_edge_files(spark, paths, strict: bool = False) -> DataFrame:
    """Edges of edge-list text files (see :func:`read_edges`)."""
    from tallyframe.sources.lines import read_line_table

    return read_edges(read_line_table(spark, paths), strict=strict)
