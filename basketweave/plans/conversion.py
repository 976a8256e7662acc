"""Conversion of delivered basket text into Parquet basket records."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from basketweave.functions.text import WHITESPACE_MODE
from basketweave.plans.common import BASKET_LINES
from basketweave.session import scratch_path
from basketweave.sources.records import read_records, write_records
from basketweave.sources.tables import read_table

log = logging.getLogger(__name__)


def convert_lines_to_records(
    spark: SparkSession,
    tables_dir: str,
    delimiter: str = ",",
    output_path: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Write the delivered lines as a Parquet folder of basket records, log
    how many were written, and return the records read back."""
    out = output_path or scratch_path(spark, "records")
    lines = read_table(spark, tables_dir, BASKET_LINES).select("value")
    log.info("%d basket records written to %s", write_records(lines, out, delimiter, overwrite), out)
    return read_records(spark, out)


def comma_lines_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-delimited lines to records: fields trimmed of spaces, order and repeats kept."""
    return convert_lines_to_records(spark, tables_dir, ",")


def whitespace_lines_to_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space-delimited lines to records: split on runs of tab to carriage
    return and space; other Unicode white space stays inside items."""
    return convert_lines_to_records(spark, tables_dir, WHITESPACE_MODE)
