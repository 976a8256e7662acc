"""Frequent-itemset miners: Apriori, Apriori-TID and Eclat.

All three take baskets and return ``(group..., itemset, support_count,
support)`` with exactly the same rows; they differ only in how they count:

* ``apriori`` trims baskets to frequent items once and rescans them at every
  level, counting candidates with a prefix walk (:func:`candidate_support`).
* ``apriori_tid`` also re-trims the baskets after every level, keeping only
  items of frequent k-itemsets and baskets long enough for level k+1.
* ``eclat`` inverts the baskets into per-block id sets and, from level 3 on,
  never reads baskets again: a candidate's ids are the intersection of its
  two parents' ids.

Of many groups, ``apriori`` and ``apriori_tid`` mine the small ones within a
task each (:mod:`basketweave.operators.small_groups`) and only the others level by level.

Each level is checkpointed, so plans stay small and a lost executor only
recomputes the current level.  The driver sees row counts only.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketweave.functions.thresholds import validate_min_support
from basketweave.operators.baskets import ITEMS, normalize_baskets
from basketweave.operators.levels import (
    BUCKETED_GROUPS,
    COUNT,
    ITEMSET,
    SUPPORT,
    Thresholds,
    basket_thresholds,
    candidate_join,
    candidate_prune,
    candidate_support,
    frequent_items,
    item_universe,
    maybe_broadcast,
    pair_counts,
    restrict_baskets,
    union_levels,
)
from basketweave.operators.small_groups import GROUP_BASKETS, small_group_itemsets
from basketweave.operators.trimming import shrink_baskets
from basketweave.operators.vertical import (
    pair_tidsets,
    tidset_intersect,
    tidset_support,
)
from basketweave.session import LevelStore

ALGORITHMS = {
    "apriori": "apriori",
    "dapriori": "apriori",
    "apriori_tid": "apriori_tid",
    "datid": "apriori_tid",
    "eclat": "eclat",
    "declat": "eclat",
}

_ONE_GROUP = "_group"
_TID = "_tid"


def resolve_algorithm(name: str) -> str:
    """Canonical miner name; accepts any case.  Unknown names raise ``ValueError``."""
    if name is None:
        raise ValueError("algorithm is required")
    key = str(name).lower()
    if key not in ALGORITHMS:
        raise ValueError(f"Unsupported frequent itemset algorithm: {name}")
    return ALGORITHMS[key]


def itemsets_schema(group_fields: Sequence[T.StructField] = ()) -> T.StructType:
    return T.StructType(
        list(group_fields)
        + [
            T.StructField(ITEMSET, T.ArrayType(T.StringType()), True),
            T.StructField(COUNT, T.LongType(), True),
            T.StructField(SUPPORT, T.DoubleType(), True),
        ]
    )


def _apriori(baskets: DataFrame, th: Thresholds, reshrink: bool, store: LevelStore, max_size: int | None) -> DataFrame | None:
    g = th.group_cols
    save = store.save
    level1, n1 = save(frequent_items(baskets, th))
    if n1 == 0:
        return None
    levels = [level1]
    work, _ = save(restrict_baskets(baskets, item_universe(level1, g), n1, g, 2))
    previous, n_prev = save(th.apply(pair_counts(work, g)))
    k = 2
    while n_prev > 0 and (max_size is None or k <= max_size):
        levels.append(previous)
        if k == max_size:
            break
        if reshrink:
            work, _ = save(shrink_baskets(work, previous, g, k, store))
        k += 1
        candidates, n_cand = save(candidate_prune(candidate_join(previous, g, k), previous, g, k))
        if n_cand == 0:
            break
        previous, n_prev = save(th.apply(candidate_support(work, candidates, n_cand, g, k)))
    return union_levels(levels, th)


def _eclat(baskets: DataFrame, th: Thresholds, store: LevelStore, max_size: int | None) -> DataFrame | None:
    g = th.group_cols
    save = store.save
    level1, n1 = save(frequent_items(baskets, th))
    if n1 == 0:
        return None
    levels = [level1]
    with_ids, _ = save(baskets.withColumn(_TID, F.monotonically_increasing_id()), "baskets")
    trimmed, _ = save(restrict_baskets(with_ids, item_universe(level1, g), n1, g, 2), "baskets")
    level, n_level = save(th.apply(pair_counts(trimmed, g)))
    vertical, _ = save(pair_tidsets(trimmed, level, n_level, g, _TID))
    k = 2
    while n_level > 0 and (max_size is None or k <= max_size):
        levels.append(level)
        if k == max_size:
            break
        k += 1
        candidates, n_cand = save(candidate_prune(candidate_join(level, g, k), level, g, k))
        if n_cand == 0:
            break
        held, _ = save(tidset_intersect(candidates, n_cand, vertical, g, k))
        level, n_level = save(th.apply(tidset_support(held, g)))
        vertical = held.join(maybe_broadcast(level, n_level), [*g, ITEMSET], "left_semi")
    return union_levels(levels, th)


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support,
    algorithm: str = "apriori",
    group_cols: Sequence[str] = (),
    min_count: int | None = None,
    items_col: str = ITEMS,
    group_thresholds: DataFrame | None = None,
    store: LevelStore | None = None,
    max_size: int | None = None,
) -> DataFrame:
    """All frequent itemsets of ``baskets``, of every size or up to ``max_size`` items.

    ``baskets`` needs an array column ``items_col``; it is normalised
    (stripped, distinct, sorted) unless it was before, and empty baskets are
    dropped before ``N`` is counted.  ``min_support`` is a fraction in (0, 1] or an absolute
    count above 1.  With ``group_cols`` every group is mined on its own,
    with its own ``N`` and threshold; ``min_count`` is a floor on every
    group's threshold, and ``group_thresholds`` ``(group..., threshold)``
    sets each group's basket count threshold directly instead.  ``store``
    decides where levels are kept (Parquet tables by default).

    Returns ``(group..., itemset, support_count, support)``.  No baskets, or
    no frequent item, gives an empty frame with that schema.
    """
    if group_thresholds is None:
        min_support = validate_min_support(min_support)
    algo = resolve_algorithm(algorithm)
    g = list(group_cols)
    spark = baskets.sparkSession
    prepared = normalize_baskets(baskets, items_col, keep=g).where(F.size(ITEMS) > 0)
    user_groups = bool(g)
    if not user_groups:
        g = [_ONE_GROUP]
        prepared = prepared.withColumn(_ONE_GROUP, F.lit(0))
    if group_thresholds is not None:
        prepared = prepared.join(group_thresholds.select(*g), g, "left_semi")
    store = store or LevelStore()
    prepared, _ = store.save(prepared.select(*g, ITEMS), "baskets")
    th = basket_thresholds(prepared, g, min_support, min_count, group_thresholds, store)
    small = None
    if th.feasible and th.groups > BUCKETED_GROUPS and algo != "eclat":
        small, _ = store.save(small_group_itemsets(prepared, th, max_size), "small-groups")
        th = th.above(GROUP_BASKETS)
        prepared = prepared.join(maybe_broadcast(th.table.select(*g), th.groups), g, "left_semi")
    if th.feasible == 0:
        result = None
    elif algo == "eclat":
        result = _eclat(prepared, th, store, max_size)
    else:
        result = _apriori(prepared, th, (algo == "apriori_tid"), store, max_size)
    if small is not None:
        result = small if result is None else result.unionByName(small)
    out_groups = g if user_groups else []
    if result is None:
        fields = [f for f in prepared.schema.fields if f.name in out_groups]
        return spark.createDataFrame([], itemsets_schema(fields))
    return result.select(*out_groups, ITEMSET, F.col(COUNT).cast("long").alias(COUNT), SUPPORT)
