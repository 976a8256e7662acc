"""Association rules from frequent itemsets.

Every frequent itemset ``Z`` with two or more items is split into each
non-empty proper subset ``A`` and its complement ``B``; the rule ``A -> B``
has confidence ``support(Z) / support(A)``, a quotient of two fractions in
doubles.  Splits are enumerated as bit masks inside one ``explode``, and
``support(A)`` comes from an equi-join against the itemsets themselves, so
no itemset table is ever collected to the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketweave.functions.text import normalize_items
from basketweave.functions.thresholds import validate_min_confidence
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT, maybe_broadcast
from basketweave.session import LevelStore

ANTECEDENT = "antecedent"
CONSEQUENT = "consequent"
CONFIDENCE = "confidence"

# Splits of itemsets up to this size are enumerated; larger itemsets look for
# the antecedents that exist, since a k-itemset has 2**k - 2 splits.
ENUMERATED_ITEMS = 12


def rules_schema(group_fields: Sequence[T.StructField] = ()) -> T.StructType:
    return T.StructType(
        list(group_fields)
        + [
            T.StructField(ANTECEDENT, T.ArrayType(T.StringType()), True),
            T.StructField(CONSEQUENT, T.ArrayType(T.StringType()), True),
            T.StructField(CONFIDENCE, T.DoubleType(), True),
            T.StructField(COUNT, T.LongType(), True),
            T.StructField(SUPPORT, T.DoubleType(), True),
        ]
    )


def rule_splits(itemsets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Every ``(antecedent, consequent)`` split of every itemset of 2+ items.

    Mask ``m`` in ``[1, 2**k - 2]`` puts item ``i`` in the antecedent when bit
    ``i`` is set; the complement is the consequent.  Both keep sorted order.
    """
    g = list(group_cols)
    k = F.size(ITEMSET)
    one = F.lit(1).cast("long")
    masks = F.sequence(one, F.call_function("shiftleft", one, k) - 2)
    exploded = itemsets.where(k >= 2).select(*g, ITEMSET, COUNT, SUPPORT, F.explode(masks).alias("_mask"))

    def in_antecedent(x, i):
        return F.call_function("shiftright", F.col("_mask"), i).bitwiseAND(1) == 1

    return exploded.select(
        *g,
        ITEMSET,
        COUNT,
        SUPPORT,
        F.filter(ITEMSET, in_antecedent).alias(ANTECEDENT),
        F.filter(ITEMSET, lambda x, i: ~in_antecedent(x, i)).alias(CONSEQUENT),
    )


def contained_splits(
    large: DataFrame, itemsets: DataFrame, group_cols: Sequence[str] = (), store: LevelStore | None = None
) -> DataFrame:
    """The splits of ``large`` itemsets whose antecedent is one of ``itemsets``.

    An antecedent grows item by item in sorted order and only as long as some
    itemset begins with it, so the work follows the itemsets that exist.
    """
    g = list(group_cols)
    save = (store or LevelStore()).save
    begins = itemsets.select(
        *g, F.explode(F.transform(F.sequence(F.lit(1), F.size(ITEMSET)), lambda n: F.slice(ITEMSET, 1, n))).alias(ANTECEDENT)
    )
    begins, n_begins = save(begins.distinct(), "antecedents")
    walk = large.withColumn(ANTECEDENT, F.array().cast("array<string>")).withColumn("_rest", F.col(ITEMSET))
    splits = None
    while True:
        longer = walk.select("*", F.posexplode("_rest").alias("_i", "_item")).select(
            *g, ITEMSET, COUNT, SUPPORT,
            F.concat(ANTECEDENT, F.array("_item")).alias(ANTECEDENT),
            F.slice("_rest", F.col("_i") + 2, F.size("_rest")).alias("_rest"),
        )
        walk, n = save(longer.join(maybe_broadcast(begins, n_begins), [*g, ANTECEDENT], "left_semi"), "antecedents")
        splits = walk if splits is None else splits.unionByName(walk)
        if n == 0:
            break
    consequent = F.array_except(ITEMSET, ANTECEDENT)
    return splits.where(F.size(ANTECEDENT) < F.size(ITEMSET)).select(*g, ITEMSET, COUNT, SUPPORT, ANTECEDENT, consequent.alias(CONSEQUENT))


def support_lookup(itemsets: DataFrame, group_cols: Sequence[str] = (), deduplicate: bool = True) -> DataFrame:
    """``(group..., antecedent, antecedent_support)``; the largest support wins on repeats."""
    g = list(group_cols)
    table = itemsets.select(*g, F.col(ITEMSET).alias(ANTECEDENT), F.col(SUPPORT).alias("_a_support"))
    if deduplicate:
        table = table.groupBy(*g, ANTECEDENT).agg(F.max("_a_support").alias("_a_support"))
    return table


def rule_confidence(
    splits: DataFrame,
    lookup: DataFrame,
    lookup_rows: int | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Attach ``confidence``; splits whose antecedent is missing or has
    support <= 0 are dropped."""
    g = list(group_cols)
    right = lookup if lookup_rows is None else maybe_broadcast(lookup, lookup_rows)
    joined = splits.join(right, g + [ANTECEDENT]).where(F.col("_a_support") > 0)
    return joined.select(
        *g,
        ANTECEDENT,
        CONSEQUENT,
        (F.col(SUPPORT) / F.col("_a_support")).alias(CONFIDENCE),
        COUNT,
        SUPPORT,
    )


def association_rules(
    itemsets: DataFrame,
    min_confidence,
    group_cols: Sequence[str] = (),
    itemset_rows: int | None = None,
    normalize: bool = True,
    store: LevelStore | None = None,
) -> DataFrame:
    """Rules ``(group..., antecedent, consequent, confidence, support_count, support)``.

    ``itemsets`` is any table with ``itemset``, ``support_count`` and
    ``support``: mined here or supplied from elsewhere.  With ``normalize``
    each itemset is stripped, de-duplicated and sorted first, and supports
    of repeated itemsets resolve to the largest.  ``min_confidence`` is
    checked before any work.  ``store`` keeps intermediate tables, if any.
    """
    c = validate_min_confidence(min_confidence)
    g = list(group_cols)
    table = itemsets
    if normalize:
        table = itemsets.select(
            *g,
            normalize_items(F.coalesce(F.col(ITEMSET), F.array().cast("array<string>"))).alias(ITEMSET),
            F.col(COUNT).cast("long").alias(COUNT),
            F.col(SUPPORT).cast("double").alias(SUPPORT),
        )
    lookup = support_lookup(table, g, deduplicate=normalize)
    splits = rule_splits(table.where(F.size(ITEMSET) <= ENUMERATED_ITEMS), g)
    large = table.where(F.size(ITEMSET) > ENUMERATED_ITEMS)
    if not large.isEmpty():
        splits = splits.unionByName(contained_splits(large, table, g, store))
    scored = rule_confidence(splits, lookup, itemset_rows, g)
    return scored.where(F.col(CONFIDENCE) >= F.lit(c))
