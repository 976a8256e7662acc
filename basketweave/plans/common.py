"""Inputs shared by the jobs: the delivered basket lines and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.baskets import ITEMS, parse_baskets, resolve_basket_column
from basketweave.sources.tables import read_table

BASKET_LINES = "basket_lines"
BASKET_RECORDS = "basket_records"
FEATURE_ROWS = "feature_rows"
IMPORTED_ITEMSETS = "imported_itemsets"
MINING_REQUESTS = "mining_requests"


def line_baskets(spark: SparkSession, tables_dir: str, delimiter: str = ",", keep=("line_id",)) -> DataFrame:
    """Non-empty parsed baskets of the delivered lines, with the ``keep`` columns."""
    lines = read_table(spark, tables_dir, BASKET_LINES)
    return parse_baskets(lines, delimiter, "value", keep).where(F.size(ITEMS) > 0)


def record_baskets(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    """Non-empty normalised baskets of the Parquet records (items column only)."""
    records = read_table(spark, tables_dir, BASKET_RECORDS)
    return resolve_basket_column(records, ",", keep).where(F.size(ITEMS) > 0)
