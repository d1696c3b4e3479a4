"""Number expressions: validating number text and rendering doubles as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Non-empty ASCII digit string.
DIGITS_PATTERN = r"^[0-9]+\z"

# Finite decimal number: optional sign, digits with an optional point and
# fraction (at least one digit in all), optional exponent with optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digit_text(c: Column | str) -> Column:
    """True when the text is a non-empty run of ASCII digits."""
    return F.coalesce(_col(c).rlike(DIGITS_PATTERN), F.lit(False))


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a decimal number whose double value is finite."""
    v = _col(c).try_cast("double")
    return F.coalesce(
        _col(c).rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) != F.lit(_INF)),
        F.lit(False),
    )


def is_count_text(c: Column | str) -> Column:
    """True when the text is a non-negative integer that fits in a BIGINT."""
    return is_digit_text(c) & _col(c).try_cast("bigint").isNotNull()


def render_double(c: Column | str) -> Column:
    """Render a double the way Python prints it in the job outputs.

    Whole values (``-0.0`` included) print as integers without a point or an
    exponent. Other values print as the shortest decimal that reads back as
    the same double: plainly when the magnitude is at least 1e-4, otherwise as
    a mantissa, ``e-`` and a two-digit exponent (``1e-05``). NaN and
    infinity fail the job.
    """
    v = _col(c)
    whole = F.coalesce(
        v.try_cast("bigint").cast("string"),
        v.try_cast("decimal(38,0)").cast("string"),
        F.format_string("%.0f", v),
    )

    # The JVM prints some values with 17 digits although 16 read back as the same double.
    java = v.cast("string")
    digits = F.regexp_replace(F.regexp_replace(java, "E.*", ""), r"^-?[0.]+|[-.]", "")
    shorter = F.format_string("%.15e", v)
    # For a power of two, the next decimal away from zero may read back too, and end in a zero,
    # or read back where the nearest does not.
    step = F.signum(v).cast("decimal(1,0)") * F.lit("1e-15").cast("decimal(16,15)")
    following = (F.substring_index(shorter, "e", 1).try_cast("decimal(17,15)") + step).cast("string")
    following = F.concat(following, F.lit("e"), F.substring_index(shorter, "e", -1))
    also = following.try_cast("double") == v
    short = F.when(also & following.contains("0e"), following).when(shorter.try_cast("double") == v, shorter).when(also, following)
    text = F.when(F.length(digits) > 15, F.coalesce(short, java)).otherwise(java)

    def plain(precision: str) -> Column:
        return F.regexp_replace(text.try_cast(precision).cast("string"), r"0+$", "")

    fraction = F.when(F.abs(v) < 1, plain("decimal(38,30)")).otherwise(plain("decimal(38,20)"))
    # The JVM prints small values as "1.5E-5"; Python as "1.5e-05".
    mantissa = F.regexp_replace(F.regexp_extract(text, r"^(-?[0-9.]+)[Ee]", 1), r"\.?0+$", "")
    exponent = F.regexp_extract(text, r"[Ee]-?0*([0-9]+)$", 1)
    # At least two exponent digits; lpad alone would cut a longer exponent.
    exponent = F.when(F.length(exponent) < 2, F.lpad(exponent, 2, "0")).otherwise(exponent)
    small = F.concat(mantissa, F.lit("e-"), exponent)
    return (
        F.when(F.isnan(v) | (F.abs(v) == F.lit(_INF)),
               F.raise_error(F.concat(F.lit("cannot render a non-finite value: "), java)))
        .when(v == F.rint(v), whole)
        .when(F.abs(v) >= F.lit(1e-4), fraction)
        .otherwise(small)
    )
