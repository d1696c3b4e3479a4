"""Text expressions: Unicode white space, field splitting and word extraction.

Spark's ``trim`` only removes spaces and the JVM's ``\\s`` and ``\\w`` are
ASCII unless asked otherwise, so the white-space set and the word class are
spelled out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that Unicode-aware text tools treat as white space when
# stripping or splitting (Python's str.isspace): ASCII controls TAB..CR and
# FS..US, space, NEL, no-break spaces, the U+2000 block spaces, line and
# paragraph separators and the ideographic space. Zero-width space is not one.
WHITESPACE = "".join(chr(c) for c in range(0x10000) if chr(c).isspace())

# A word: a maximal run of Unicode letters, Unicode numbers and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A field: a maximal run of characters that are not white space. Splitting
# first maps every white-space character to a space (a character map, much
# cheaper than a large character class in the regex) and then takes runs of
# non-spaces.
FIELD_PATTERN = "[^ ]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text is kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_whitespace(c: Column | str) -> Column:
    """Fields separated by runs of Unicode white space; never an empty field."""
    spaced = F.translate(_col(c), WHITESPACE, " " * len(WHITESPACE))
    return F.regexp_extract_all(spaced, F.lit(FIELD_PATTERN), 0)


def lower_words(c: Column | str) -> Column:
    """The words of a text after full Unicode lower-casing, left to right.

    Lower-casing comes first, so the final-sigma rule applies and a dotted
    capital I becomes ``i`` followed by a combining dot, which separates words.
    NULL text gives NULL, which explodes to no rows.
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)
