"""Item-level reports: frequent items, their rank, frequent pairs and id sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.thresholds import validate_min_support
from basketweave.operators.levels import (
    COUNT,
    ITEMSET,
    SUPPORT,
    basket_thresholds,
    frequent_items,
    item_universe,
    pair_counts,
    restrict_baskets,
)
from basketweave.operators.trimming import frequency_ordered, item_frequency_rank
from basketweave.operators.vertical import vertical_tidsets
from basketweave.plans.common import line_baskets
from basketweave.session import save_counted

_G = "_group"


def _prepared(spark: SparkSession, tables_dir: str, min_support: float, keep=()):
    s = validate_min_support(min_support)
    baskets, _ = save_counted(line_baskets(spark, tables_dir, ",", keep=keep).withColumn(_G, F.lit(0)), "baskets")
    th = basket_thresholds(baskets, [_G], s)
    return baskets, th


def frequent_item_report(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """``(item, support_count, support)`` for items held by at least
    ``ceil(min_support * N)`` of the N non-empty delivered baskets."""
    baskets, th = _prepared(spark, tables_dir, min_support)
    level = th.with_support(frequent_items(baskets, th))
    return level.select(F.element_at(ITEMSET, 1).alias("item"), COUNT, SUPPORT)


def item_rank_report(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """Frequent items ranked from 0 by basket count descending, then item:
    the order in which the trimming miner lays out each basket."""
    baskets, th = _prepared(spark, tables_dir, min_support)
    level = frequent_items(baskets, th)
    ranked = item_frequency_rank(level, [_G])
    return ranked.select("item", "rank", COUNT)


def frequency_ordered_baskets(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """``(line_id, items)``: every basket's frequent items, the most frequent first.

    Any two items stand in the same order in all baskets, so equal beginnings
    are as long as they can be.  Baskets with fewer than two are left out.
    """
    baskets, th = _prepared(spark, tables_dir, min_support, keep=("line_id",))
    ranks, _ = save_counted(item_frequency_rank(frequent_items(baskets, th), [_G]), "item-ranks")
    return frequency_ordered(baskets, ranks, ["line_id"])


def frequent_pair_report(spark: SparkSession, tables_dir: str, min_support: float = 0.01) -> DataFrame:
    """``(item_a, item_b, support_count, support)`` for frequent pairs, a < b.

    Baskets are first trimmed to frequent items; each then emits only its
    own pairs, so the cross product of items is never built.
    """
    baskets, th = _prepared(spark, tables_dir, min_support)
    level1, n1 = save_counted(frequent_items(baskets, th), "items")
    trimmed = restrict_baskets(baskets, item_universe(level1, [_G]), n1, [_G], 2)
    pairs = th.with_support(th.apply(pair_counts(trimmed, [_G])))
    return pairs.select(
        F.element_at(ITEMSET, 1).alias("item_a"),
        F.element_at(ITEMSET, 2).alias("item_b"),
        COUNT,
        SUPPORT,
    )


def tidset_report(spark: SparkSession, tables_dir: str, min_support: float = 0.03) -> DataFrame:
    """The vertical layout of the frequent items: ``(item, block, line_ids)``,
    where block is ``floor(line_id / 32768)`` and line_ids are ascending."""
    baskets, th = _prepared(spark, tables_dir, min_support, keep=("line_id",))
    level1, n1 = save_counted(frequent_items(baskets, th), "items")
    items = item_universe(level1, [_G])
    vertical = vertical_tidsets(baskets, items, n1, [_G], "line_id")
    return vertical.select(
        F.element_at(ITEMSET, 1).alias("item"), "block", F.col("tids").alias("line_ids")
    )
