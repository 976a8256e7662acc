"""Jobs that turn raw basket input into clean baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.text import WHITESPACE_MODE
from basketweave.plans.common import line_baskets, record_baskets


def clean_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered line as ``(line_id, items)``: split on commas, stripped
    of Unicode white space, de-duplicated and sorted.  Lines with no item are
    left out; equal lines keep one row each."""
    return line_baskets(spark, tables_dir, ",")


def whitespace_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines parsed in white-space mode: items are separated by runs
    of Unicode white space and commas are ordinary characters."""
    return line_baskets(spark, tables_dir, WHITESPACE_MODE)


def baskets_from_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parquet records as ``(transaction_id, items)``, taken from the parsed
    ``items`` column alone; ``raw_line`` is ignored even where items is null."""
    return record_baskets(spark, tables_dir, keep=("transaction_id",))
