"""Batch mining jobs that write their results as sorted text lines.

Itemset lines read ``a,b<TAB>count=3<TAB>support=0.600000`` and are ordered
by size, then item by item.  Rule lines read
``a -> b,c<TAB>confidence=0.750000<TAB>support_count=3<TAB>support=0.600000``
and are ordered by total size, antecedent, consequent.  Thresholds are
checked before any Spark job runs, and the output folder must not exist.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.formatting import itemset_line, rule_line
from basketweave.functions.text import WHITESPACE_MODE
from basketweave.functions.thresholds import validate_min_confidence, validate_min_support
from basketweave.operators.baskets import parse_baskets
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.miners import mine_frequent_itemsets, resolve_algorithm
from basketweave.operators.ordering import itemset_order, rule_order, with_positions
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE, CONSEQUENT, association_rules
from basketweave.plans.common import BASKET_LINES
from basketweave.session import scratch_path
from basketweave.sources.tables import read_table
from basketweave.sources.text import write_lines


def itemset_lines(itemsets: DataFrame) -> DataFrame:
    """``(position, line)`` for an itemsets table, in output order."""
    keyed = itemsets.select(ITEMSET, itemset_line(F.col(ITEMSET), F.col(COUNT), F.col(SUPPORT)).alias("line"))
    return with_positions(keyed, itemset_order()).select("position", "line")


def rule_lines(rules: DataFrame) -> DataFrame:
    """``(position, line)`` for a rules table, in output order."""
    keyed = rules.select(
        ANTECEDENT,
        CONSEQUENT,
        rule_line(F.col(ANTECEDENT), F.col(CONSEQUENT), F.col(CONFIDENCE), F.col(COUNT), F.col(SUPPORT)).alias(
            "line"
        ),
    )
    return with_positions(keyed, rule_order()).select("position", "line")


def _write_sorted(lines: DataFrame, output_path: str) -> DataFrame:
    write_lines(lines.orderBy("position"), output_path, "line", overwrite=False)
    return lines


def mine_itemsets_to_text(
    lines: DataFrame,
    output_path: str,
    min_support,
    algorithm: str = "apriori",
    delimiter: str = ",",
    line_col: str = "value",
) -> DataFrame:
    """Mine the basket text in ``line_col`` and write itemset lines to a new folder.

    Returns the written lines as ``(position, line)``.
    """
    s = validate_min_support(min_support)
    resolve_algorithm(algorithm)
    baskets = parse_baskets(lines, delimiter, line_col)
    itemsets = mine_frequent_itemsets(baskets, s, algorithm)
    return _write_sorted(itemset_lines(itemsets), output_path)


def mine_rules_to_text(
    lines: DataFrame,
    output_path: str,
    min_support,
    min_confidence,
    algorithm: str = "apriori",
    delimiter: str = ",",
    line_col: str = "value",
) -> DataFrame:
    """Mine rules from the basket text in ``line_col`` and write rule lines to a new folder."""
    s = validate_min_support(min_support)
    c = validate_min_confidence(min_confidence)
    resolve_algorithm(algorithm)
    baskets = parse_baskets(lines, delimiter, line_col)
    itemsets = mine_frequent_itemsets(baskets, s, algorithm)
    rules = association_rules(itemsets, c, normalize=False)
    return _write_sorted(rule_lines(rules), output_path)


def _delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, BASKET_LINES).select("value")


def itemsets_job(
    spark: SparkSession,
    tables_dir: str,
    algorithm: str,
    min_support: float = 0.03,
    delimiter: str = ",",
    output_path: str | None = None,
) -> DataFrame:
    """Mine the delivered basket lines and write the sorted itemset lines."""
    out = output_path or scratch_path(spark, f"itemsets-{algorithm}")
    return mine_itemsets_to_text(_delivered_lines(spark, tables_dir), out, min_support, algorithm, delimiter)


def rules_job(
    spark: SparkSession,
    tables_dir: str,
    algorithm: str = "dapriori",
    min_support: float = 0.03,
    min_confidence: float = 0.5,
    output_path: str | None = None,
) -> DataFrame:
    """Mine rules from the delivered basket lines and write the sorted rule lines."""
    out = output_path or scratch_path(spark, f"rules-{algorithm}")
    return mine_rules_to_text(_delivered_lines(spark, tables_dir), out, min_support, min_confidence, algorithm)


def apriori_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets at 3% support with the level-wise Apriori miner, as sorted lines."""
    return itemsets_job(spark, tables_dir, "dapriori")


def apriori_tid_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets at 3% support with the basket-trimming Apriori miner, as sorted lines."""
    return itemsets_job(spark, tables_dir, "datid")


def eclat_itemsets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets at 3% support with the id-set intersecting Eclat miner, as sorted lines."""
    return itemsets_job(spark, tables_dir, "declat")


def apriori_itemsets_whitespace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets at 3% support of the lines read in white-space mode, as sorted lines."""
    return itemsets_job(spark, tables_dir, "dapriori", delimiter=WHITESPACE_MODE)


def apriori_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at 3% support and 50% confidence with Apriori, as sorted lines."""
    return rules_job(spark, tables_dir, "dapriori")


def apriori_tid_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at 3% support and 50% confidence with Apriori-TID, as sorted lines."""
    return rules_job(spark, tables_dir, "datid")


def eclat_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules at 3% support and 50% confidence with Eclat, as sorted lines."""
    return rules_job(spark, tables_dir, "declat")
