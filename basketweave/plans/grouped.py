"""Mining each store's or each sale day's baskets on its own.

All groups are mined in one level-wise pass keyed by ``(group, itemset)``:
each group has its own basket count and threshold, but the work shares the
same joins and aggregates, and a large group is spread over many tasks by
its itemsets instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.thresholds import validate_min_confidence, validate_min_support
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE, CONSEQUENT, association_rules
from basketweave.plans.common import line_baskets
from basketweave.session import save_counted

GROUP_MIN_COUNT = 100


def sale_date(file_name) -> F.Column:
    """The sale date in a delivered file's path: the value after ``d=``."""
    return F.to_date(F.regexp_extract(file_name, r"d=(\d{4}-\d{2}-\d{2})", 1))


def itemsets_per_group(
    baskets: DataFrame, group_col: str, min_support: float = 0.03, min_count: int = GROUP_MIN_COUNT
) -> DataFrame:
    """Frequent itemsets of each group, threshold ``max(ceil(s * N_g), min_count)``."""
    s = validate_min_support(min_support)
    return mine_frequent_itemsets(baskets, s, "apriori", [group_col], min_count=min_count)


def rules_per_group(
    baskets: DataFrame,
    group_col: str,
    min_support: float = 0.03,
    min_confidence: float = 0.5,
    min_count: int = GROUP_MIN_COUNT,
) -> DataFrame:
    """Association rules of each group, from that group's own itemsets."""
    c = validate_min_confidence(min_confidence)
    itemsets, rows = save_counted(itemsets_per_group(baskets, group_col, min_support, min_count), "itemsets")
    return association_rules(itemsets, c, [group_col], itemset_rows=rows, normalize=False)


def store_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(store_code, itemset, support_count, support)`` per store."""
    baskets = line_baskets(spark, tables_dir, keep=("store_code",))
    return itemsets_per_group(baskets, "store_code").select("store_code", ITEMSET, COUNT, SUPPORT)


def store_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(store_code, antecedent, consequent, confidence, support_count, support)`` per store."""
    baskets = line_baskets(spark, tables_dir, keep=("store_code",))
    return rules_per_group(baskets, "store_code").select(
        "store_code", ANTECEDENT, CONSEQUENT, CONFIDENCE, COUNT, SUPPORT
    )


def sale_day_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(sale_date, itemset, support_count, support)`` per sale date.

    The date comes from the file path, not the arrival time, so late and
    resent files count for the day of the sale.
    """
    baskets = line_baskets(spark, tables_dir, keep=(sale_date(F.col("file_name")).alias("sale_date"),))
    return itemsets_per_group(baskets, "sale_date").select("sale_date", ITEMSET, COUNT, SUPPORT)
