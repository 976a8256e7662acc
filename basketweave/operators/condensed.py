"""Fewer itemsets that say as much: closed, maximal and top ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.baskets import ITEMS, normalize_baskets
from basketweave.operators.levels import (
    COUNT,
    ITEMSET,
    SUPPORT,
    candidate_join,
    candidate_support,
    item_counts,
    pair_counts,
    restrict_baskets,
)
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.session import LevelStore

#: Itemsets of each size that are extended to find a first bound for the top ones.
BEAM = 400


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """The closed ones of all frequent ``itemsets``, with a column ``maximal``.

    An itemset is closed if every larger one around it is rarer, and maximal if
    none is frequent.  Counts only fall as items are added, so it is enough to
    look at supersets with one more item; each itemset reports its count to the
    sets that lack one of its items, and no two itemsets are compared.
    """
    smaller = F.explode(F.transform(ITEMSET, lambda x: F.array_remove(ITEMSET, x))).alias(ITEMSET)
    around = itemsets.where(F.size(ITEMSET) > 1).select(smaller, F.col(COUNT).alias("_n")).groupBy(ITEMSET).agg(F.max("_n").alias("_n"))
    judged = itemsets.join(around, ITEMSET, "left").where(F.col("_n").isNull() | (F.col("_n") < F.col(COUNT)))
    return judged.withColumn("maximal", F.col("_n").isNull()).drop("_n")


def _nth_count(counts: DataFrame, n: int) -> int:
    """The ``n``-th largest count, or 1 if there are fewer rows."""
    best = counts.orderBy(F.col(COUNT).desc()).select(COUNT).limit(n).collect()
    return best[-1][0] if len(best) == n else 1


def _best(counts: DataFrame, n: int, store: LevelStore) -> tuple[DataFrame, int]:
    return store.save(counts.orderBy(F.col(COUNT).desc(), ITEMSET).limit(n), "best-itemsets")


def top_itemsets(baskets: DataFrame, top: int = 50, sizes: range = range(2, 6), beam: int = BEAM, store: LevelStore | None = None) -> DataFrame:
    """The ``top`` most frequent itemsets of each size, without a support threshold.

    First the best itemsets of each size are extended by an item and counted.
    These are real itemsets, so the ``top``-th of a size is at least as frequent
    as the ``top``-th among them; this gives the highest threshold that is sure
    to miss nothing, as far as they show.  One exact pass then mines down to it.

    Returns ``size, rank, itemset, support_count, support``; equal counts are
    ordered item by item.  A size with fewer than ``top`` itemsets has them all.
    """
    store = store or LevelStore()
    baskets, n = store.save(normalize_baskets(baskets).where(F.size(ITEMS) > 0), "baskets")
    items = item_counts(baskets, []).select(F.array("item").alias(ITEMSET), COUNT)
    best, rows = _best(items, beam, store)
    some, _ = store.save(restrict_baskets(baskets, best.select(F.element_at(ITEMSET, 1).alias("item")), rows, [], 2), "baskets")
    bound = n or 1
    for size in range(2, max(sizes) + 1):
        if size == 2:
            counts = pair_counts(some, [])
        else:
            candidates, rows = store.save(candidate_join(best, [], size), "candidates")
            counts = candidate_support(some, candidates, rows, [], size)
        best, _ = _best(counts, max(beam, top), store)
        if size in sizes:
            bound = min(bound, _nth_count(best, top))
    # a share of nothing, so that the count alone decides
    mined = mine_frequent_itemsets(baskets, 1e-300, min_count=bound, max_size=max(sizes), store=store)
    order = Window.partitionBy("size").orderBy(F.col(COUNT).desc(), ITEMSET)
    sized = mined.withColumn("size", F.size(ITEMSET)).where(F.col("size").isin(list(sizes)))
    return sized.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("size", "rank", ITEMSET, COUNT, SUPPORT)
