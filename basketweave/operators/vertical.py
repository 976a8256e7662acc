"""The vertical (inverted) layout used by the Eclat miner.

Each row holds an itemset, a *block* of basket ids and the sorted ids of that
block's baskets that hold the itemset.  Blocks bound a row to 32,768 ids, so
a very common item spreads over many rows instead of one huge array, and the
intersections of a level parallelise over blocks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.levels import COUNT, ITEMS, ITEMSET, maybe_broadcast

BLOCK_BITS = 15  # 2**15 = 32,768 ids per block
TIDS = "tids"
BLOCK = "block"


def block_of(tid) -> F.Column:
    """Block number of a basket id: ``floor(tid / 32768)``."""
    return F.shiftright(F.col(tid) if isinstance(tid, str) else tid, BLOCK_BITS)


def vertical_tidsets(
    baskets: DataFrame,
    items: DataFrame,
    item_rows: int,
    group_cols: Sequence[str],
    id_col: str,
) -> DataFrame:
    """Invert baskets into ``(group..., itemset, block, tids)`` for the listed items.

    ``items`` has the group columns and ``item``; only those items get id
    sets.  The semi-join against them is broadcast when they are few.
    """
    g = list(group_cols)
    exploded = baskets.select(*g, id_col, F.explode(ITEMS).alias("item"))
    kept = exploded.join(maybe_broadcast(items.select(*g, "item"), item_rows), g + ["item"], "left_semi")
    return kept.groupBy(*g, "item", block_of(id_col).alias(BLOCK)).agg(
        F.sort_array(F.collect_list(id_col)).alias(TIDS)
    ).select(*g, F.array("item").alias(ITEMSET), BLOCK, TIDS)


def pair_tidsets(baskets: DataFrame, pairs: DataFrame, pair_rows: int, group_cols: Sequence[str], id_col: str) -> DataFrame:
    """Id sets of the listed item pairs (``itemset``), from each basket's own pairs."""
    g = list(group_cols)
    first = baskets.select(*g, id_col, F.posexplode(ITEMS).alias("_i", "_a"), ITEMS)
    held = first.select(*g, id_col, "_a", F.explode(F.slice(ITEMS, F.col("_i") + 2, F.size(ITEMS))).alias("_b"))
    wanted = pairs.select(*g, F.element_at(ITEMSET, 1).alias("_a"), F.element_at(ITEMSET, 2).alias("_b"))
    return (
        held.join(maybe_broadcast(wanted, pair_rows), [*g, "_a", "_b"], "left_semi")
        .groupBy(*g, "_a", "_b", block_of(id_col).alias(BLOCK))
        .agg(F.sort_array(F.collect_list(id_col)).alias(TIDS))
        .select(*g, F.array("_a", "_b").alias(ITEMSET), BLOCK, TIDS)
    )


def tidset_support(vertical: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Support of each itemset as the total size of its id sets over blocks."""
    g = list(group_cols)
    return vertical.groupBy(*g, ITEMSET).agg(F.sum(F.size(TIDS)).cast("long").alias(COUNT))


def tidset_intersect(
    candidates: DataFrame,
    candidate_rows: int,
    vertical: DataFrame,
    group_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Id sets of k-candidates: intersect the sets of their two parents per block.

    The left parent drops the last item, the right parent drops the one
    before it.  A candidate or block missing either parent gets no row.
    """
    g = list(group_cols)
    keyed = candidates.select(
        *g,
        ITEMSET,
        F.slice(ITEMSET, 1, k - 1).alias("_lp"),
        F.concat(F.slice(ITEMSET, 1, k - 2), F.array(F.element_at(ITEMSET, -1))).alias("_rp"),
    )
    left = vertical.select(*g, F.col(ITEMSET).alias("_lp"), BLOCK, F.col(TIDS).alias("_lt"))
    right = vertical.select(*g, F.col(ITEMSET).alias("_rp"), BLOCK, F.col(TIDS).alias("_rt"))
    with_left = maybe_broadcast(keyed, candidate_rows).join(left, g + ["_lp"])
    both = with_left.join(right, g + ["_rp", BLOCK])
    return (
        both.select(*g, ITEMSET, BLOCK, F.array_intersect("_lt", "_rt").alias(TIDS))
        .where(F.size(TIDS) > 0)
    )
