"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tallyframe.functions.numbers import (
    is_decimal_text,
    is_digit_text,
    render_double,
)
from tallyframe.functions.text import (
    WHITESPACE,
    lower_words,
    split_whitespace,
    strip_whitespace,
)

__all__ = [
    "WHITESPACE",
    "is_decimal_text",
    "is_digit_text",
    "lower_words",
    "render_double",
    "split_whitespace",
    "strip_whitespace",
]
