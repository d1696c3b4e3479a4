"""Key/value text output of earlier runs: ``key<TAB>value`` lines.

Follower counts are ``user<TAB>count``, word counts ``word<TAB>count`` and
stored partial products ``i,k<TAB>value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.numbers import is_count_text, is_decimal_text
from tallyframe.functions.text import strip_whitespace
from tallyframe.sources.lines import write_lines


def parse_keyed_lines(lines: DataFrame) -> DataFrame:
    """Split every line into ``key`` and ``value``; adds ``valid``.

    The line first loses its outer white space; it is valid when it then holds
    exactly one tab with non-empty text on both sides. ``value`` loses its own
    outer white space (a space after the tab is allowed).
    """
    once = F.inline(F.array(F.struct(F.split(strip_whitespace("line"), "\t", -1).alias("_p"))))
    return (
        lines.select("*", once)
        .withColumn("key", F.when(F.size("_p") == 2, F.get("_p", 0)))
        .withColumn("value", F.when(F.size("_p") == 2, strip_whitespace(F.get("_p", 1))))
        .withColumn(
            "valid",
            F.coalesce((F.col("key") != "") & (F.col("value") != ""), F.lit(False)),
        )
        .drop("_p")
    )


def read_keyed(lines: DataFrame) -> DataFrame:
    """Valid lines as ``line_id, job, key, value, key_1, key_2``.

    For ``partial_products`` lines whose key holds exactly one comma, key_1 and
    key_2 are its two parts; otherwise key_1 is the key and key_2 is NULL.
    Nothing is converted to numbers.
    """
    parsed = parse_keyed_lines(lines).where("valid")
    kp = F.split("key", ",", -1)
    two = (F.col("job") == "partial_products") & (F.size(kp) == 2)
    return parsed.select(
        "line_id",
        "job",
        "key",
        "value",
        F.when(two, F.get(kp, 0)).otherwise(F.col("key")).alias("key_1"),
        F.when(two, F.get(kp, 1)).alias("key_2"),
    )


def keyed_problems(lines: DataFrame) -> DataFrame:
    """Lines that are not ``key<TAB>value``."""
    return parse_keyed_lines(lines).where(~F.col("valid")).drop("key", "value", "valid")


def parse_saved_counts(lines: DataFrame) -> DataFrame:
    """Saved ``name<TAB>count`` lines: adds ``key``, ``count`` and ``valid``.

    Valid: one tab, a non-empty name before it and a non-negative integer
    after it (outer white space allowed around the count).
    """
    parsed = parse_keyed_lines(lines)
    ok = F.col("valid") & is_count_text("value")
    return parsed.withColumn("valid", ok).withColumn(
        "count", F.when(ok, F.col("value").try_cast("bigint"))
    )


def parse_saved_cells(lines: DataFrame) -> DataFrame:
    """Saved ``i,k<TAB>value`` lines: adds ``row_idx, col_idx, value`` (double) and ``valid``.

    Valid: one tab; before it a key with exactly one comma and non-empty text
    on both sides; after it a finite decimal number.
    """
    parsed = parse_keyed_lines(lines)
    kp = F.split("key", ",", -1)
    ok = (
        F.col("valid")
        & (F.size(kp) == 2)
        & (F.get(kp, 0) != "")
        & (F.get(kp, 1) != "")
        & is_decimal_text("value")
    )
    return (
        parsed.withColumn("valid", F.coalesce(ok, F.lit(False)))
        .withColumn("row_idx", F.when(F.col("valid"), F.get(kp, 0)))
        .withColumn("col_idx", F.when(F.col("valid"), F.get(kp, 1)))
        .withColumn("value", F.when(F.col("valid"), F.col("value").try_cast("double")))
    )


def keyed_line(key_cols: list[str], value: str, pad: bool = False):
    """``k1,k2,...<TAB>value`` (a space after the tab with ``pad``)."""
    sep = "\t " if pad else "\t"
    key = F.concat_ws(",", *[F.col(k).cast("string") for k in key_cols])
    return F.concat(key, F.lit(sep), F.col(value).cast("string"))


def write_keyed(
    df: DataFrame,
    path: str,
    keys: list[str],
    value: str,
    single_file: bool = False,
    replace: bool = False,
    pad: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines; composite keys are joined with commas.

    A single file is in the order of the keys.
    """
    write_lines(
        df.withColumn("line", keyed_line(keys, value, pad)),
        path,
        single_file=single_file,
        replace=replace,
        order_by=[F.col(k) for k in keys] if single_file else (),
    )


def read_counts_text(spark, path: str, key: str, count: str) -> DataFrame:
    """Read ``name<TAB>count`` text written by :func:`write_keyed` as typed columns."""
    from tallyframe.sources.lines import read_lines

    parts = F.split("line", "\t", 2)
    return read_lines(spark, path).select(
        F.get(parts, 0).alias(key), F.get(parts, 1).cast("bigint").alias(count)
    )
