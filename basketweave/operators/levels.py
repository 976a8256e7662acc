"""Level-wise building blocks shared by the frequent-itemset miners.

Every table here is keyed by a list of *group* columns, so one Spark job mines
many independent basket collections at once (stores, sale days, requests,
micro-batches).  Ungrouped mining uses a single constant group.

Itemsets are sorted ``array<string>`` values, which Spark can hash, join and
group on directly.  Baskets are counted where they lie, and only the counts are
shuffled; the driver sees row counts, and candidates few enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketweave.functions.thresholds import support_threshold_col
from basketweave.operators.walks import PrefixTree, count_pairs, gathered
from basketweave.session import LevelStore

ITEMS = "items"
ITEMSET = "itemset"
COUNT = "support_count"
SUPPORT = "support"

# Broadcast a side only below this many rows; above it Spark shuffles both
# sides (and AQE may still pick a broadcast from the real sizes).
BROADCAST_ROW_LIMIT = 200_000

# Rare items are told by the counts of this many hash buckets, which are
# counted for up to so many groups; more groups are small ones.
ITEM_BUCKETS = 1 << 13
BUCKETED_GROUPS = 32


def cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def maybe_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only when the row count is known to be small."""
    return F.broadcast(df) if rows <= limit else df


@dataclass
class Thresholds:
    """Per-group basket counts and support thresholds.

    ``table`` has the group columns plus ``baskets`` and ``threshold``;
    ``groups`` is its row count, used to decide whether it is broadcast, and
    ``feasible`` counts the groups with at least ``threshold`` baskets; no
    itemset can be frequent in the others.
    """

    table: DataFrame
    groups: int
    group_cols: list[str]
    feasible: int = -1

    def apply(self, counts: DataFrame) -> DataFrame:
        """Keep rows of ``counts`` whose ``support_count`` reaches their group's threshold."""
        t = maybe_broadcast(self.table.select(*self.group_cols, "threshold"), self.groups)
        return counts.join(t, self.group_cols).where(F.col(COUNT) >= F.col("threshold")).drop("threshold")

    def above(self, baskets: int) -> Thresholds:
        """Those of the groups with more than so many baskets."""
        table = self.table.where(F.col("baskets") > baskets)
        groups, feasible = table.agg(F.count(F.lit(1)), F.count_if(F.col("baskets") >= F.col("threshold"))).first()
        return Thresholds(table, groups, self.group_cols, feasible)

    def with_support(self, itemsets: DataFrame) -> DataFrame:
        """Add ``support = support_count / baskets`` as a double."""
        t = maybe_broadcast(self.table.select(*self.group_cols, "baskets"), self.groups)
        return (
            itemsets.join(t, self.group_cols)
            .withColumn(SUPPORT, F.col(COUNT).cast("double") / F.col("baskets").cast("double"))
            .drop("baskets")
        )


def basket_thresholds(
    baskets: DataFrame,
    group_cols: Sequence[str],
    min_support,
    min_count: int | None = None,
    group_thresholds: DataFrame | None = None,
    store: LevelStore | None = None,
) -> Thresholds:
    """Count the (non-empty) baskets of each group and derive its threshold.

    ``min_support`` is a number applied to every group.  ``min_count`` is an
    optional floor on the threshold.  ``group_thresholds`` instead supplies
    ``(group..., threshold)`` directly; groups missing from it get no rows.
    """
    g = list(group_cols)
    counted = baskets.groupBy(*g).agg(F.count(F.lit(1)).alias("baskets"))
    if group_thresholds is not None:
        with_threshold = counted.join(group_thresholds.select(*g, F.col("threshold").cast("long")), g)
    else:
        s = F.lit(float(min_support))
        threshold = support_threshold_col(s, F.col("baskets"))
        if min_count is not None:
            threshold = F.greatest(threshold, F.lit(int(min_count)).cast("long"))
        with_threshold = counted.withColumn("threshold", threshold)
    table, groups = (store or LevelStore()).save(with_threshold, "thresholds")
    feasible = table.where(F.col("baskets") >= F.col("threshold")).count() if groups else 0
    return Thresholds(table, groups, g, feasible)


def _each_item(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return baskets.select(*group_cols, F.explode(ITEMS).alias("item"))


def _counted(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias(COUNT))


def item_counts(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Baskets holding each item, per group: ``(group..., item, support_count)``."""
    return _counted(_each_item(baskets, group_cols), [*group_cols, "item"])


def without_rare_items(items: DataFrame, thresholds: Thresholds) -> DataFrame:
    """``(group..., item)`` rows without most of the items that can't be frequent.

    Items are counted by hash bucket first.  A bucket below the threshold holds
    no frequent item, so where nearly every item is a different one (such as
    whole lines), they are dropped before anything is shuffled for each.
    """
    by = [*thresholds.group_cols, "_bucket"]
    items = items.withColumn("_bucket", F.pmod(F.xxhash64("item"), F.lit(ITEM_BUCKETS)))
    full = thresholds.apply(_counted(items, by)).select(*by)
    return items.join(F.broadcast(full), by, "left_semi").drop("_bucket")


def frequent_items(baskets: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Items whose basket count reaches the threshold, as one-item itemsets."""
    g = thresholds.group_cols
    items = _each_item(baskets, g)
    if thresholds.groups <= BUCKETED_GROUPS:
        items = without_rare_items(items, thresholds)
    return thresholds.apply(_counted(items, [*g, "item"])).select(*g, F.array("item").alias(ITEMSET), COUNT)


def item_universe(level: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Distinct items that occur in some itemset of ``level``, per group."""
    return level.select(*group_cols, F.explode(ITEMSET).alias("item")).distinct()


def restrict_baskets(
    baskets: DataFrame,
    universe: DataFrame,
    universe_rows: int,
    group_cols: Sequence[str],
    min_size: int,
) -> DataFrame:
    """Keep only the basket items listed in ``universe``; drop baskets under ``min_size``.

    A universe that is small enough is sent to every task, and baskets are cut
    down where they lie; else they are exploded, joined and regrouped.  Either
    way a basket costs as much as its own items.  Other columns ride along.
    """
    g = list(group_cols)
    rest = [c for c in baskets.columns if c != ITEMS]
    if universe_rows > BROADCAST_ROW_LIMIT:
        items = baskets.withColumn("_basket", F.monotonically_increasing_id()).select("_basket", *rest, F.explode(ITEMS).alias("item"))
        kept = items.join(universe, [*g, "item"], "left_semi")
        regrouped = kept.groupBy("_basket", *rest).agg(F.sort_array(F.collect_list("item")).alias(ITEMS))
        return regrouped.where(F.size(ITEMS) >= min_size).drop("_basket")
    tree = PrefixTree(universe.select(*g, F.array("item").alias(ITEMS)).toArrow(), g, ITEMS, 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            rows, items = tree.cut(table, ITEMS, min_size)
            yield from pa.table([*table.select(rest).take(rows).columns, items], names=[*rest, ITEMS]).to_batches()

    schema = T.StructType([*(baskets.schema[c] for c in rest), T.StructField(ITEMS, T.ArrayType(T.StringType()))])
    return baskets.select(*rest, ITEMS).mapInArrow(cut, schema).withColumn(ITEMS, F.sort_array(ITEMS))


def _found_schema(baskets: DataFrame, keep: Sequence[str], *more: T.StructField) -> T.StructType:
    return T.StructType([*(baskets.schema[c] for c in keep), T.StructField(ITEMSET, T.ArrayType(T.StringType())), *more])


def pair_counts(baskets: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Baskets holding each pair of items, counted from the pairs that occur.

    This never builds the cross product of frequent items: each basket gives
    only its own pairs, and a task adds them up before they are shuffled.
    """
    g = list(group_cols)
    schema = _found_schema(baskets, g, T.StructField(COUNT, T.LongType()))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            for groups, pairs, counts in count_pairs(table, g, ITEMS):
                yield from pa.table([*groups.columns, pairs, pa.array(counts, pa.int64())], names=[*g, ITEMSET, COUNT]).to_batches()

    pairs = baskets.select(*g, ITEMS).mapInArrow(counted, schema)
    return pairs.groupBy(*g, ITEMSET).agg(F.sum(COUNT).alias(COUNT))


def candidate_join(level: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """k-candidates from frequent (k-1)-itemsets that share their first k-2 items.

    An equi-join on ``(group, prefix)`` with ``left.last < right.last``; the
    candidate is the left itemset plus the right one's last item.
    """
    if k < 3:
        raise ValueError("candidate_join builds candidates of size 3 or more; count pairs directly")
    g = list(group_cols)
    keyed = level.select(
        *g,
        F.slice(ITEMSET, 1, k - 2).alias("_prefix"),
        F.col(ITEMSET).alias("_left"),
        F.element_at(ITEMSET, -1).alias("_last"),
    )
    right = keyed.select(*g, "_prefix", F.col("_last").alias("_next"))
    return (
        keyed.join(right, g + ["_prefix"])
        .where(F.col("_last") < F.col("_next"))
        .select(*g, F.concat("_left", F.array("_next")).alias(ITEMSET))
    )


def candidate_prune(candidates: DataFrame, level: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Keep candidates whose every (k-1)-subset is frequent.

    The two parents are frequent by construction, so only the k-2 subsets
    that drop one of the first k-2 items are checked, by a semi-join.
    """
    g = list(group_cols)
    checks = k - 2
    if checks <= 0:
        return candidates
    subsets = candidates.select(
        *g,
        ITEMSET,
        F.explode(
            F.transform(F.slice(ITEMSET, 1, checks), lambda x: F.array_remove(F.col(ITEMSET), x))
        ).alias("_sub"),
    )
    present = subsets.join(level.select(*g, F.col(ITEMSET).alias("_sub")), g + ["_sub"], "left_semi")
    return (
        present.groupBy(*g, ITEMSET)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == checks)
        .select(*g, ITEMSET)
    )


def contained_candidates(
    baskets: DataFrame,
    candidates: DataFrame,
    candidate_rows: int,
    group_cols: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(group..., carry..., itemset)`` for every k-candidate each basket holds.

    Candidates that are few enough are sent to every task, which follows them
    through many baskets at once (:class:`PrefixTree`); more are joined.
    ``carry`` columns ride along untouched.
    """
    if candidate_rows > BROADCAST_ROW_LIMIT:
        return joined_candidates(baskets, candidates, candidate_rows, group_cols, k, carry)
    keep = [*group_cols, *carry]
    wanted = candidates.select(*group_cols, ITEMSET).toArrow()
    tree = PrefixTree(wanted, list(group_cols), ITEMSET, k)
    itemsets = wanted[ITEMSET].combine_chunks()

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            for rows, found in tree.found(table, ITEMS):
                columns = table.select(keep).take(pa.array(rows)).columns
                yield from pa.table([*columns, itemsets.take(pa.array(found))], names=[*keep, ITEMSET]).to_batches()

    return baskets.select(*keep, ITEMS).mapInArrow(held, _found_schema(baskets, keep))


def joined_candidates(
    baskets: DataFrame,
    candidates: DataFrame,
    candidate_rows: int,
    group_cols: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """What :func:`contained_candidates` gives, for any number of candidates.

    Each basket starts one walk per item that begins some candidate; a walk
    extends with later items of the basket and survives only while its
    prefix is the prefix of a candidate.  Every step is an explode and an
    equi semi-join against the (usually broadcast) candidate prefixes, so no
    basket is ever tested against every candidate and no k-subset outside
    the candidates is materialised.  ``carry`` columns ride along untouched.
    """
    g = list(group_cols)
    c = list(carry)
    walk = baskets.select(
        *g,
        *c,
        F.posexplode(ITEMS).alias("_i", "_x"),
        ITEMS,
    ).select(
        *g,
        *c,
        F.array("_x").alias("_prefix"),
        F.slice(ITEMS, F.col("_i") + 2, F.size(ITEMS)).alias("_rest"),
    )
    for j in range(1, k + 1):
        if j > 1:
            walk = walk.select(
                *g,
                *c,
                "_prefix",
                F.posexplode("_rest").alias("_o", "_y"),
                "_rest",
            ).select(
                *g,
                *c,
                F.concat("_prefix", F.array("_y")).alias("_prefix"),
                F.slice("_rest", F.col("_o") + 2, F.size("_rest")).alias("_rest"),
            )
        if j < k:
            walk = walk.where(F.size("_rest") >= k - j)
            prefixes = candidates.select(*g, F.slice(ITEMSET, 1, j).alias("_prefix")).distinct()
        else:
            prefixes = candidates.select(*g, F.col(ITEMSET).alias("_prefix"))
        walk = walk.join(maybe_broadcast(prefixes, candidate_rows), g + ["_prefix"], "left_semi")
    return walk.select(*g, *c, F.col("_prefix").alias(ITEMSET))


def candidate_support(
    baskets: DataFrame,
    candidates: DataFrame,
    candidate_rows: int,
    group_cols: Sequence[str],
    k: int,
) -> DataFrame:
    """Count the baskets that hold each k-candidate (see :func:`contained_candidates`)."""
    g = list(group_cols)
    if candidate_rows > BROADCAST_ROW_LIMIT:
        held = joined_candidates(baskets, candidates, candidate_rows, g, k)
        return held.groupBy(*g, ITEMSET).agg(F.count(F.lit(1)).alias(COUNT))
    wanted = candidates.select(*g, ITEMSET).toArrow()
    tree = PrefixTree(wanted, g, ITEMSET, k)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(wanted.num_rows, np.int64)
        for table in gathered(batches):
            for _, found in tree.found(table, ITEMS):
                counts += np.bincount(found, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield from wanted.take(pa.array(held)).append_column(COUNT, pa.array(counts[held])).to_batches()

    schema = _found_schema(baskets, g, T.StructField(COUNT, T.LongType()))
    return baskets.select(*g, ITEMS).mapInArrow(counted, schema).groupBy(*g, ITEMSET).agg(F.sum(COUNT).alias(COUNT))


def union_levels(levels: Sequence[DataFrame], thresholds: Thresholds) -> DataFrame:
    """All levels in one table with ``support = support_count / baskets``."""
    g = thresholds.group_cols
    if not levels:
        raise ValueError("no levels to union")
    out = levels[0].select(*g, ITEMSET, COUNT)
    for level in levels[1:]:
        out = out.unionByName(level.select(*g, ITEMSET, COUNT))
    return thresholds.with_support(out)
