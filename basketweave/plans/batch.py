"""Batch itemset and rule jobs over the delivered lines, the Parquet records
and itemsets imported from another miner, plus tuning reports."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.functions.thresholds import support_threshold, validate_min_confidence, validate_min_support
from basketweave.operators.condensed import closed_itemsets, top_itemsets
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE, CONSEQUENT, association_rules
from basketweave.plans.common import IMPORTED_ITEMSETS, line_baskets, record_baskets
from basketweave.session import save_counted
from basketweave.sources.tables import read_table


def mine_rules(baskets: DataFrame, min_support, min_confidence, algorithm: str = "apriori", group_cols=()) -> DataFrame:
    """Frequent itemsets then rules, with both thresholds checked up front."""
    s = validate_min_support(min_support)
    c = validate_min_confidence(min_confidence)
    itemsets, rows = save_counted(mine_frequent_itemsets(baskets, s, algorithm, group_cols), "itemsets")
    return association_rules(itemsets, c, group_cols, itemset_rows=rows, normalize=False)


def unfiltered_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.03) -> DataFrame:
    """Every split of every frequent itemset of the delivered lines as a rule,
    with no confidence cut: a k-itemset gives exactly 2**k - 2 rules."""
    return mine_rules(line_baskets(spark, tables_dir), min_support, 0.0)


def itemsets_from_records(spark: SparkSession, tables_dir: str, min_support: float = 0.03) -> DataFrame:
    """Frequent itemsets of the Parquet records' items column."""
    return mine_frequent_itemsets(record_baskets(spark, tables_dir), min_support)


def rules_from_records(
    spark: SparkSession, tables_dir: str, min_support: float = 0.03, min_confidence: float = 0.5
) -> DataFrame:
    """Association rules of the Parquet records' items column."""
    return mine_rules(record_baskets(spark, tables_dir), min_support, min_confidence)


def rules_from_imported_itemsets(spark: SparkSession, tables_dir: str, min_confidence: float = 0.6) -> DataFrame:
    """Rules from an itemsets table produced elsewhere.

    Itemsets are normalised first; an antecedent's support is the largest
    support of the rows equal to it, and antecedents with no row or zero
    support give no rule.  Repeated rows repeat their rules.
    """
    c = validate_min_confidence(min_confidence)
    imported = read_table(spark, tables_dir, IMPORTED_ITEMSETS)
    return association_rules(imported, c, normalize=True)


def level_summary(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Per itemset size: how many itemsets are frequent and the largest count."""
    itemsets = mine_frequent_itemsets(line_baskets(spark, tables_dir), min_support)
    return (
        itemsets.groupBy(F.size(ITEMSET).cast("int").alias("size"))
        .agg(F.count(F.lit(1)).alias("itemsets"), F.max(COUNT).cast("long").alias("max_support_count"))
    )


def support_sweep(
    spark: SparkSession,
    tables_dir: str,
    supports: Sequence[float] = (0.05, 0.03, 0.02, 0.01),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Itemset and rule counts at several supports, from one mining pass.

    Frequent itemsets at a higher support are exactly those at the lowest
    support whose count reaches the higher threshold, and a rule's
    confidence does not depend on the threshold, so the baskets are mined
    once at the lowest support and every setting is read off that result.
    """
    levels = [validate_min_support(s) for s in supports]
    c = validate_min_confidence(min_confidence)
    baskets, n = save_counted(line_baskets(spark, tables_dir, keep=()), "baskets")
    settings = spark.createDataFrame(
        [(s, support_threshold(s, n)) for s in levels], "min_support double, threshold long"
    )
    lowest = min(levels, key=lambda s: support_threshold(s, n))
    itemsets, rows = save_counted(mine_frequent_itemsets(baskets, lowest), "itemsets")
    rules = association_rules(itemsets, c, itemset_rows=rows, normalize=False)
    itemset_counts = (
        itemsets.join(F.broadcast(settings), F.col(COUNT) >= F.col("threshold"))
        .groupBy("min_support")
        .agg(F.count(F.lit(1)).alias("itemsets"))
    )
    rule_counts = (
        rules.join(F.broadcast(settings), F.col(COUNT) >= F.col("threshold"))
        .groupBy("min_support")
        .agg(F.count(F.lit(1)).alias("rules"))
    )
    return (
        settings.join(itemset_counts, "min_support", "left")
        .join(rule_counts, "min_support", "left")
        .select(
            "min_support",
            "threshold",
            F.coalesce("itemsets", F.lit(0)).cast("long").alias("itemsets"),
            F.coalesce("rules", F.lit(0)).cast("long").alias("rules"),
        )
    )


def top_rules_per_antecedent(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.01,
    min_confidence: float = 0.2,
    top: int = 5,
) -> DataFrame:
    """For each single item, its ``top`` strongest rules as cross-sell suggestions.

    Rank by confidence, then support count, both descending, then by the
    consequent item by item.  The window is partitioned by item; an item's
    rules are bounded by the frequent itemsets that contain it.
    """
    rules = mine_rules(line_baskets(spark, tables_dir), min_support, min_confidence)
    single = rules.where(F.size(ANTECEDENT) == 1).withColumn("item", F.element_at(ANTECEDENT, 1))
    order = Window.partitionBy("item").orderBy(
        F.col(CONFIDENCE).desc(), F.col(COUNT).desc(), F.col(CONSEQUENT).asc()
    )
    ranked = single.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("item", "rank", CONSEQUENT, CONFIDENCE, COUNT)


def closed_frequent_itemsets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """The closed frequent itemsets of the delivered lines; all others and their counts follow from them."""
    itemsets, _ = save_counted(mine_frequent_itemsets(line_baskets(spark, tables_dir), min_support), "itemsets")
    return closed_itemsets(itemsets)


def most_frequent_itemsets(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """The most frequent itemsets of two, three, four and five items of the delivered lines."""
    return top_itemsets(line_baskets(spark, tables_dir, keep=()), top)
