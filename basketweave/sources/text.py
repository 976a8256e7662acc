"""Basket text: one basket per line, items separated by a delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_basket_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as ``value string``."""
    return spark.read.text(path)


def write_lines(lines: DataFrame, path: str, line_col: str = "line", overwrite: bool = False) -> None:
    """Write one text line per row.  Fails if ``path`` exists unless ``overwrite``."""
    lines.select(F.col(line_col).alias("value")).write.mode("overwrite" if overwrite else "errorifexists").text(path)
