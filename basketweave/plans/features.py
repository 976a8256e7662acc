"""Jobs over the wide feature table: basket text, itemsets, rules and class rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.thresholds import validate_min_confidence, validate_min_support
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.rules import ANTECEDENT, CONSEQUENT
from basketweave.plans.batch import mine_rules
from basketweave.plans.common import FEATURE_ROWS
from basketweave.plans.jobs import mine_rules_to_text
from basketweave.session import scratch_path
from basketweave.sources.features import read_wide_csv, wide_to_basket_text, wide_to_baskets
from basketweave.sources.tables import read_table
from basketweave.sources.text import read_basket_text, write_lines

CLASS_PREFIX = "target_"


def feature_baskets(spark: SparkSession, tables_dir: str, include_target: bool, keep=()) -> DataFrame:
    """One basket per feature row: present features, optionally ``target_<label>``."""
    return wide_to_baskets(read_table(spark, tables_dir, FEATURE_ROWS), include_target, keep)


def features_to_text(
    spark: SparkSession,
    tables_dir: str,
    include_target: bool = False,
    output_path: str | None = None,
) -> DataFrame:
    """Write one basket line per feature row and return the lines of that text.

    A line holds the present features in column order, then the label item
    when asked; a row with no item gives a blank line.  ``output_path`` must
    not exist; by default it is a fresh folder in the checkpoint area.
    """
    out = output_path or scratch_path(spark, "feature-text")
    write_lines(wide_to_basket_text(read_table(spark, tables_dir, FEATURE_ROWS), include_target), out, "value")
    return read_basket_text(spark, out)


def rules_from_csv(
    spark: SparkSession,
    csv_path: str,
    output_path: str,
    min_support: float = 0.05,
    min_confidence: float = 0.7,
    algorithm: str = "datid",
) -> DataFrame:
    """From a wide CSV with a header to sorted rule lines ``(position, line)``.

    The labelled basket text goes to ``<output_path>/baskets`` and the rule
    lines to ``<output_path>/rules``; neither may exist.  Thresholds are
    checked before anything is read.
    """
    validate_min_support(min_support)
    validate_min_confidence(min_confidence)
    baskets = f"{output_path.rstrip('/')}/baskets"
    write_lines(wide_to_basket_text(read_wide_csv(spark, csv_path), include_target=True), baskets, "value")
    return mine_rules_to_text(
        read_basket_text(spark, baskets), f"{output_path.rstrip('/')}/rules", min_support, min_confidence, algorithm
    )


def feature_basket_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines of present features, without the class label."""
    return features_to_text(spark, tables_dir, include_target=False)


def labelled_feature_basket_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket lines of present features plus the class label as an item."""
    return features_to_text(spark, tables_dir, include_target=True)


def itemsets_from_features(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    """Frequent itemsets of present features, label ignored."""
    return mine_frequent_itemsets(feature_baskets(spark, tables_dir, False), min_support)


def itemsets_from_labelled_features(spark: SparkSession, tables_dir: str, min_support: float = 0.1) -> DataFrame:
    """Frequent itemsets of present features with the class label as an item."""
    return mine_frequent_itemsets(feature_baskets(spark, tables_dir, True), min_support)


def rules_from_labelled_features(
    spark: SparkSession, tables_dir: str, min_support: float = 0.1, min_confidence: float = 0.7
) -> DataFrame:
    """Association rules over present features and the class label item."""
    return mine_rules(feature_baskets(spark, tables_dir, True), min_support, min_confidence)


def class_rules(rules: DataFrame) -> DataFrame:
    """Rules that predict a class: one ``target_`` item as consequent and no
    class item in the antecedent."""
    return rules.where(
        (F.size(CONSEQUENT) == 1)
        & F.element_at(CONSEQUENT, 1).startswith(CLASS_PREFIX)
        & ~F.exists(ANTECEDENT, lambda x: x.startswith(CLASS_PREFIX))
    )


def class_rules_from_features(
    spark: SparkSession, tables_dir: str, min_support: float = 0.1, min_confidence: float = 0.5
) -> DataFrame:
    """Rules from present features to one class item."""
    rules = mine_rules(feature_baskets(spark, tables_dir, True), min_support, min_confidence)
    return class_rules(rules)
