"""Column expressions that turn raw basket text into item arrays.

Everything here builds Catalyst expressions, so parsing runs inside the JVM
next to the scan and never round-trips rows through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() and str.split() understand it:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.  U+200B (zero-width space) is not
# white space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f"
    "\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same characters as a Java regex class, one or more in a row.
UNICODE_WHITESPACE_RUN = (
    "[\\u0009-\\u000D\\u001C-\\u001F\\u0020\\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+"
)

# Java's \s: tab, line feed, vertical tab, form feed, carriage return, space.
# The Parquet converter splits white-space lines on runs of these only.
ASCII_WHITESPACE_RUN = "[\\t\\n\\u000B\\f\\r ]+"

WHITESPACE_MODE = "whitespace"


def literal_pattern(delimiter: str) -> str:
    """Java regex that matches ``delimiter`` literally.

    Every non-alphanumeric character is escaped, which Java's regex syntax
    always allows, so ``|``, ``.`` or ``::`` split as plain text.
    """
    if delimiter is None or delimiter == "":
        raise ValueError("delimiter must be a non-empty string")
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in delimiter)


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def split_fields(col: Column, delimiter: str = ",") -> Column:
    """Split a line into raw fields.

    ``delimiter`` is taken literally; the word ``whitespace`` splits on runs of
    Unicode white space instead.  Empty fields are kept here and dropped by
    :func:`normalize_items`.
    """
    if delimiter == WHITESPACE_MODE:
        return F.split(col, UNICODE_WHITESPACE_RUN, -1)
    return F.split(col, literal_pattern(delimiter), -1)


def normalize_items(items: Column) -> Column:
    """Strip every item, drop nulls and blanks, keep each item once, sort.

    Sorting uses Spark's binary string order, which is code point order, so
    the result is the canonical itemset: comparable, joinable and groupable.
    """
    stripped = F.transform(items, strip_unicode)
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.sort_array(F.array_distinct(kept))


def parse_basket(line: Column, delimiter: str = ",") -> Column:
    """A basket line to its sorted set of distinct, stripped items.

    A null line gives an empty basket.
    """
    return normalize_items(F.coalesce(split_fields(line, delimiter), F.array().cast("array<string>")))
