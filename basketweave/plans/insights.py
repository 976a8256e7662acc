"""What mined rules are good for: suggestions, checks on later baskets, and the rules worth reading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.text import parse_basket, strip_unicode
from basketweave.operators.baskets import ITEMS, normalize_baskets
from basketweave.operators.groups import linked_groups
from basketweave.operators.levels import COUNT, ITEMSET, contained_candidates
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE, CONSEQUENT, association_rules
from basketweave.operators.significance import keep_significant, with_chance
from basketweave.plans.batch import mine_rules
from basketweave.plans.common import BASKET_LINES, line_baskets
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

LATER_FROM = "2026-03-25"


def held_itemsets(baskets: DataFrame, itemsets: DataFrame, carry: list[str]) -> DataFrame:
    """``(carry..., itemset)`` for each of the distinct ``itemsets`` that a basket holds whole."""
    itemsets, rows = save_counted(itemsets.select(ITEMSET).distinct(), "wanted-itemsets")
    sizes = [r[0] for r in itemsets.select(F.size(ITEMSET)).distinct().collect()] or [1]
    held = [contained_candidates(baskets, itemsets.where(F.size(ITEMSET) == k), rows, [], k, carry) for k in sorted(sizes)]
    return reduce(DataFrame.unionByName, held)


def part_type_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.057, min_confidence: float = 0.24) -> DataFrame:
    """Rules between the part types that are ordered together; a basket is an order's distinct types."""
    lines = read_table(spark, tables_dir, "lineitem").select("l_orderkey", F.col("l_partkey").alias("p_partkey"))
    types = read_table(spark, tables_dir, "part").select("p_partkey", strip_unicode(F.col("p_type")).alias("type"))
    orders = lines.join(types, "p_partkey").groupBy("l_orderkey").agg(F.collect_set("type").alias(ITEMS))
    return mine_rules(normalize_baskets(orders), min_support, min_confidence)


def basket_suggestions(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """For every basket line, the items it lacks that some rule implies, with the best confidence."""
    baskets, _ = save_counted(line_baskets(spark, tables_dir), "baskets")
    rules = mine_rules(baskets, min_support, min_confidence).where(F.size(CONSEQUENT) == 1)
    rules, _ = save_counted(rules.select(F.col(ANTECEDENT).alias(ITEMSET), F.element_at(CONSEQUENT, 1).alias("item"), CONFIDENCE), "rules")
    implied = held_itemsets(baskets, rules, ["line_id"]).join(rules, ITEMSET).groupBy("line_id", "item").agg(F.max(CONFIDENCE).alias(CONFIDENCE))
    present = baskets.select("line_id", F.explode(ITEMS).alias("item"))
    return implied.join(present, ["line_id", "item"], "left_anti")


def rules_on_later_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.5) -> DataFrame:
    """Rules of the baskets sold before LATER_FROM, with how often they hold in the baskets since."""
    lines = read_table(spark, tables_dir, BASKET_LINES)
    sold = F.regexp_extract("file_name", "d=([0-9-]+)", 1)
    baskets, _ = save_counted(normalize_baskets(lines.select((sold < LATER_FROM).alias("early"), parse_basket(F.col("value")).alias(ITEMS)), keep=["early"]).where(F.size(ITEMS) > 0), "baskets")
    rules, _ = save_counted(mine_rules(baskets.where("early").select(ITEMS), min_support, min_confidence), "rules")
    whole = F.array_sort(F.concat(ANTECEDENT, CONSEQUENT))
    wanted = rules.select(F.col(ANTECEDENT).alias(ITEMSET)).union(rules.select(whole))
    later = held_itemsets(baskets.where("not early").select(ITEMS), wanted, []).groupBy(ITEMSET).agg(F.count(F.lit(1)).alias("n"))
    later, _ = save_counted(later, "later-counts")
    return (
        rules.withColumn("whole", whole)
        .join(later.select(F.col(ITEMSET).alias(ANTECEDENT), F.col("n").alias("a")), ANTECEDENT, "left")
        .join(later.select(F.col(ITEMSET).alias("whole"), F.col("n").alias("z")), "whole", "left")
        .select(
            ANTECEDENT, CONSEQUENT, CONFIDENCE, COUNT,
            F.coalesce("a", F.lit(0)).cast("long").alias("later_antecedent_count"),
            F.coalesce("z", F.lit(0)).cast("long").alias("later_support_count"),
            F.when(F.col("a") > 0, F.coalesce("z", F.lit(0)) / F.col("a")).alias("later_confidence"),
        )
    )


def concise_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, min_confidence: float = 0.2) -> DataFrame:
    """Rules that are surer than every rule with the same consequent and fewer conditions, with their lift.

    The rule without conditions counts too, so the lift is above 1.
    """
    baskets, n = save_counted(line_baskets(spark, tables_dir, keep=()), "baskets")
    itemsets, rows = save_counted(mine_frequent_itemsets(baskets, min_support), "itemsets")
    rules = association_rules(itemsets, min_confidence, itemset_rows=rows, normalize=False).select(ANTECEDENT, CONSEQUENT, CONFIDENCE, COUNT)
    none = spark.range(1).select(F.array().cast("array<string>").alias(ITEMSET), F.lit(n).alias(COUNT))
    counts = itemsets.select(ITEMSET, COUNT).union(none)

    def counted(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.join(counts.select(F.col(ITEMSET).alias(key), F.col(COUNT).cast("decimal(19,0)").alias(name)), key)

    # every proper subset of the antecedent, by bit mask; antecedents are small, as all their subsets are frequent
    fewer = rules.withColumn("_mask", F.explode(F.sequence(F.lit(0).cast("long"), F.call_function("shiftleft", F.lit(1).cast("long"), F.size(ANTECEDENT)) - 2)))
    fewer = fewer.withColumn("_some", F.filter(ANTECEDENT, lambda x, i: F.call_function("shiftright", F.col("_mask"), i).bitwiseAND(1) == 1))
    fewer = fewer.withColumn("_with", F.array_sort(F.concat("_some", CONSEQUENT)))
    compared = counted(counted(counted(fewer, ANTECEDENT, "a"), "_some", "s"), "_with", "sb")
    surer = F.col(COUNT).cast("decimal(19,0)") * F.col("s") > F.col("sb") * F.col("a")
    kept = compared.groupBy(ANTECEDENT, CONSEQUENT, CONFIDENCE, COUNT).agg(F.bool_and(surer).alias("surer")).where("surer")
    lift = F.col(CONFIDENCE) / (F.col("b").cast("double") / F.lit(float(n)))
    return counted(kept, CONSEQUENT, "b").select(ANTECEDENT, CONSEQUENT, CONFIDENCE, lift.alias("lift"), COUNT)


def rule_changes(spark: SparkSession, tables_dir: str, since: str = "2026-03-16", min_support: float = 0.01, min_confidence: float = 0.3) -> DataFrame:
    """Rules of the baskets sold before ``since`` and of those sold from then on, and which were gained, lost or kept.

    Both periods are mined in one pass, each with its own threshold.
    """
    lines = read_table(spark, tables_dir, BASKET_LINES)
    later = (F.regexp_extract("file_name", "d=([0-9-]+)", 1) >= since).alias("later")
    baskets = normalize_baskets(lines.select(later, parse_basket(F.col("value")).alias(ITEMS)), keep=["later"])
    rules, _ = save_counted(mine_rules(baskets, min_support, min_confidence, group_cols=["later"]), "rules")
    by_period = rules.groupBy(ANTECEDENT, CONSEQUENT).agg(
        F.max(F.when(~F.col("later"), F.col(CONFIDENCE))).alias("earlier_confidence"), F.max(F.when(F.col("later"), F.col(CONFIDENCE))).alias("later_confidence")
    )
    change = F.when(F.col("later_confidence").isNull(), "lost").when(F.col("earlier_confidence").isNull(), "gained").otherwise("kept")
    return by_period.select(ANTECEDENT, CONSEQUENT, change.alias("change"), "earlier_confidence", "later_confidence")


def significant_rules(spark: SparkSession, tables_dir: str, min_support: float = 0.01, false_share: float = 0.05) -> DataFrame:
    """Rules that chance doesn't explain, with a bounded share of false ones (see ``operators.significance``)."""
    baskets, n = save_counted(line_baskets(spark, tables_dir, keep=()), "baskets")
    rules, _ = save_counted(mine_rules(baskets, min_support, 0.0), "rules")
    return keep_significant(with_chance(rules, n), false_share).select(ANTECEDENT, CONSEQUENT, CONFIDENCE, COUNT, "log10_p")


def product_groups(spark: SparkSession, tables_dir: str, min_support: float = 0.005, min_confidence: float = 0.5) -> DataFrame:
    """Items that sell together, directly or over other items, by group.

    Two items are linked by a rule from one to the other; only pairs are mined for it.
    """
    pairs, rows = save_counted(mine_frequent_itemsets(line_baskets(spark, tables_dir), min_support, max_size=2), "pairs")
    rules = association_rules(pairs, min_confidence, itemset_rows=rows, normalize=False)
    return linked_groups(rules.select(F.element_at(ANTECEDENT, 1).alias("a"), F.element_at(CONSEQUENT, 1).alias("b")))
