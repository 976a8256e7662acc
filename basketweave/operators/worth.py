"""Itemsets by what they bring in rather than by how often they are bought."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave.operators.baskets import ITEMS
from basketweave.operators.levels import COUNT, ITEMSET, candidate_join, candidate_prune, contained_candidates
from basketweave.session import LevelStore

#: Keeps rounding of sums from dropping a set that just reaches the bound.
_SLACK = 1e-9


def _worth_of(itemset: Column) -> Column:
    """What a basket's items of ``itemset`` brought in."""
    return F.aggregate(
        F.filter("bought", lambda x: F.array_contains(itemset, x["item"])), F.lit(0.0), lambda total, x: total + x["worth"]
    )


def _whole_baskets(bought: DataFrame) -> DataFrame:
    """``items, bought, most`` of each basket: its items in order, with their worth, and the most any of its sets is worth."""
    baskets = bought.groupBy("basket").agg(F.array_sort(F.collect_list(F.struct("item", "worth"))).alias("bought"))
    most = F.aggregate("bought", F.lit(0.0), lambda total, x: total + F.greatest(x["worth"], F.lit(0.0)))
    return baskets.select("basket", F.col("bought.item").alias(ITEMS), "bought", most.alias("most"))


def valuable_itemsets(sold: DataFrame, share: float) -> DataFrame:
    """``itemset, support_count, worth`` of every set of items worth at least ``share`` of all that was sold.

    ``sold`` has a row ``basket, item, worth`` for each sale, none of them null;
    repeated sales add up.  A set's worth is that of its own items, summed over
    the baskets that hold all of them, so it can rise as items are added and
    can't steer the search.  The worth of those baskets as a whole can: it only
    falls, and no larger set is worth more.  Sales below zero count against a
    set but not against that bound.
    """
    store = LevelStore()
    bought, _ = store.save(sold.groupBy("basket", "item").agg(F.sum("worth").alias("worth")), "sales")
    total = bought.agg(F.coalesce(F.sum("worth"), F.lit(0.0))).first()[0]
    least = share * total

    def counted(held: DataFrame) -> tuple[DataFrame, int]:
        sums = held.groupBy(ITEMSET).agg(F.count(F.lit(1)).alias(COUNT), F.sum(_worth_of(F.col(ITEMSET))).alias("worth"), F.sum("most").alias("most"))
        return store.save(sums.where(F.col("most") >= least - _SLACK * abs(least)), "valuable-level")

    carry = ["bought", "most"]
    level, rows = counted(_whole_baskets(bought).select(F.explode(F.transform(ITEMS, lambda x: F.array(x))).alias(ITEMSET), *carry))
    levels = [level]
    promising = level.select(F.element_at(ITEMSET, 1).alias("item"))
    baskets, _ = store.save(_whole_baskets(bought.join(promising, "item", "left_semi")).where(F.size(ITEMS) > 1), "promising-baskets")
    size = 2
    while rows:
        if size == 2:
            first = baskets.select(F.posexplode(ITEMS).alias("at", "first"), ITEMS, *carry)
            held = first.select("first", F.explode(F.slice(ITEMS, F.col("at") + 2, F.size(ITEMS))).alias("second"), *carry)
            held = held.select(F.array("first", "second").alias(ITEMSET), *carry)
        else:
            candidates, found = store.save(candidate_prune(candidate_join(level, [], size), level, [], size), "candidates")
            if not found:
                break
            held = contained_candidates(baskets.where(F.size(ITEMS) >= size), candidates, found, [], size, carry)
        level, rows = counted(held)
        levels.append(level)
        size += 1
    return reduce(DataFrame.union, levels).where(F.col("worth") >= least).select(ITEMSET, COUNT, "worth")
