"""Basket trimming used by the Apriori-TID miner.

Items that are not frequent can never be part of a frequent itemset, and
items that are in no frequent k-itemset can never be part of a frequent
(k+1)-itemset.  Dropping them shrinks every later scan.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.levels import (
    COUNT,
    ITEMS,
    ITEMSET,
    item_universe,
    restrict_baskets,
)
from basketweave.session import LevelStore


def item_frequency_rank(frequent_items: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank frequent items from 0 by basket count descending, then by item.

    ``frequent_items`` has ``item`` (or a one-item ``itemset``) and
    ``support_count``; the result adds ``rank`` (int).  The window is
    partitioned by the group columns; ungrouped, it sees only the frequent
    items, whose number is bounded by total item occurrences / threshold.
    """
    g = list(group_cols)
    df = frequent_items
    if "item" not in df.columns:
        df = df.withColumn("item", F.element_at(ITEMSET, 1))
    order = Window.partitionBy(*g).orderBy(F.col(COUNT).desc(), F.col("item").asc())
    return df.withColumn("rank", (F.row_number().over(order) - 1).cast("int"))


def frequency_ordered(baskets: DataFrame, ranks: DataFrame, keep: Sequence[str], min_size: int = 2) -> DataFrame:
    """Baskets cut down to the items in ``ranks``, in that order: ``keep..., items``.

    ``ranks`` has ``item`` and ``rank``.  Baskets left with fewer than
    ``min_size`` items are dropped; baskets with the same ``keep`` stay apart.
    """
    rows = baskets.withColumn("_basket", F.monotonically_increasing_id()).select("_basket", *keep, F.explode(ITEMS).alias("item"))
    ranked = rows.join(ranks.select("item", "rank"), "item").groupBy("_basket", *keep).agg(F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("_ranked"))
    return ranked.where(F.size("_ranked") >= min_size).select(*keep, F.col("_ranked.item").alias(ITEMS))


def shrink_baskets(
    baskets: DataFrame, level: DataFrame, group_cols: Sequence[str], k: int, store: LevelStore | None = None
) -> DataFrame:
    """After level ``k``, keep items that occur in a frequent k-itemset and
    drop baskets shorter than ``k + 1``."""
    universe, rows = (store or LevelStore()).save(item_universe(level, group_cols), "items")
    return restrict_baskets(baskets, universe, rows, group_cols, k + 1)
