"""Baskets: parsing, normalising and choosing the basket column.

A basket is a row with an ``items`` column of type ``array<string>`` that is
sorted by code point and holds each item once.  Other columns ride along and
are ignored by the miners.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.functions.text import (
    ASCII_WHITESPACE_RUN,
    WHITESPACE_MODE,
    literal_pattern,
    normalize_items,
    parse_basket,
)

ITEMS = "items"
# Marks an items column that is normal already, so that it is not normalised twice.
NORMAL = {"normal": True}


def parse_baskets(df: DataFrame, delimiter: str = ",", line_col: str = "value", keep=()) -> DataFrame:
    """Parse one basket per line of ``line_col``; keep the ``keep`` columns.

    Empty baskets stay.  The parsed basket comes out of an ``explode``, so that
    a condition on it does not parse the line once more.
    """
    parsed = F.explode(F.array(parse_basket(F.col(line_col), delimiter))).alias(ITEMS)
    return df.select(*keep, parsed).withMetadata(ITEMS, NORMAL)


def normalize_baskets(df: DataFrame, items_col: str = ITEMS, keep=()) -> DataFrame:
    """Normalise an existing array column: strip, drop null and blank, distinct, sort.

    A null array gives an empty basket.  A column that was normalised before
    is taken as it is.
    """
    if df.schema[items_col].metadata.get("normal"):
        return df.select(*keep, F.col(items_col).alias(ITEMS, metadata=NORMAL))
    items = F.coalesce(F.col(items_col).cast("array<string>"), F.array().cast("array<string>"))
    return df.select(*keep, normalize_items(items).alias(ITEMS, metadata=NORMAL))


def resolve_basket_column(df: DataFrame, delimiter: str = ",", keep=()) -> DataFrame:
    """Baskets from whichever of ``items``, ``raw_line`` or ``value`` exists first.

    An ``items`` column wins even where it is null; a text column is parsed
    with ``delimiter``.  Raises ``ValueError`` when none of the three exists.
    """
    columns = set(df.columns)
    if ITEMS in columns:
        return normalize_baskets(df, ITEMS, keep)
    for text_col in ("raw_line", "value"):
        if text_col in columns:
            return parse_baskets(df, delimiter, text_col, keep)
    raise ValueError("baskets need one of these columns: items, raw_line, value")


def record_items(line: Column, delimiter: str = ",") -> Column:
    """Items of a converted record: fields trimmed of spaces, blanks dropped.

    Order and repeats are kept.  In white-space mode the line is split on runs
    of tab, line feed, vertical tab, form feed, carriage return and space;
    other Unicode white space stays inside items.
    """
    trimmed = F.trim(line)
    if delimiter == WHITESPACE_MODE:
        fields = F.split(trimmed, ASCII_WHITESPACE_RUN, -1)
    else:
        fields = F.split(line, literal_pattern(delimiter), -1)
    return F.filter(F.transform(fields, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def basket_records(lines: DataFrame, delimiter: str = ",", line_col: str = "value") -> DataFrame:
    """Text lines to basket records ``(transaction_id, raw_line, items, item_count)``.

    Lines that hold only spaces are dropped; ``,,,`` stays as an empty
    basket.  ``transaction_id`` is unique per row but neither consecutive nor
    stable across conversions.
    """
    line = F.col(line_col)
    kept = lines.where(line.isNotNull() & (F.trim(line) != F.lit("")))
    items = record_items(line, delimiter)
    return kept.select(
        F.monotonically_increasing_id().alias("transaction_id"),
        line.alias("raw_line"),
        items.alias(ITEMS),
    ).withColumn("item_count", F.size(ITEMS).cast("long"))
