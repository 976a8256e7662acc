"""Wide feature tables: one numeric column per feature and a class label.

A row becomes a basket holding the name of every feature whose value is
greater than 0, in column order.  Null, NaN, zero and negative values add
nothing (Spark orders NaN above every number, so NaN is excluded
explicitly).  Optionally the label is added as the item ``target_<label>``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_PREFIX = "feat_"
TARGET = "target"


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV with a header; ``feat_*`` columns are read as doubles, empty fields as null."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(
        *[
            F.col(c).cast("double").alias(c) if c.startswith(FEATURE_PREFIX) else F.nullif(F.col(c), F.lit("")).alias(c)
            for c in raw.columns
        ]
    )


def feature_columns(df: DataFrame, prefix: str = FEATURE_PREFIX) -> list[str]:
    """Feature columns in table order."""
    return [c for c in df.columns if c.startswith(prefix)]


def present_features(df: DataFrame, features: Sequence[str] | None = None) -> Column:
    """Array of the names of features whose value is > 0, in column order."""
    names = list(features) if features is not None else feature_columns(df)
    flags = [
        F.when((F.col(n) > 0) & ~F.isnan(F.col(n).cast("double")), F.lit(n))
        for n in names
    ]
    if not flags:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*flags))


def basket_items(df: DataFrame, include_target: bool = False, features: Sequence[str] | None = None) -> Column:
    """Present features, plus ``target_<label>`` when asked and the label is not null.

    With no ``target`` column, ``include_target`` adds nothing.
    """
    items = present_features(df, features)
    if include_target and TARGET in df.columns:
        label = F.concat(F.lit("target_"), F.col(TARGET).cast("string"))
        items = F.when(F.col(TARGET).isNull(), items).otherwise(F.concat(items, F.array(label)))
    return items


def wide_to_baskets(df: DataFrame, include_target: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One basket per row: ``(keep..., items)``; items in column order, not normalised."""
    return df.select(*keep, basket_items(df, include_target).alias("items"))


def wide_to_basket_text(df: DataFrame, include_target: bool = False, delimiter: str = ",") -> DataFrame:
    """One text line per row: the basket's items joined by ``delimiter``."""
    return df.select(F.array_join(basket_items(df, include_target), delimiter).alias("value"))
