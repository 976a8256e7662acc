"""Approximate answers with stated error bounds.

``approx_frequent_items`` keeps a bounded summary per partition (the
Misra-Gries "frequent" summary, updated a batch of items at a time) and
merges the summaries with an ordinary aggregation.  With ``k`` counters a
summary underestimates any item by at most ``n / (k + 1)`` of the ``n`` items
it saw; summed over partitions the error stays below ``N_items / (k + 1)``.

``sampled_itemsets`` mines a Bernoulli sample whose size is set by the
accuracy asked for, not by the data: by Hoeffding's inequality and a union
bound, a sample of ``ln(2M/delta) / (2 eps^2)`` baskets estimates each of ``M``
supports within ``eps`` with probability ``1 - delta``.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.functions.thresholds import support_threshold, validate_min_support
from basketweave.operators.baskets import ITEMS
from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.plans.common import line_baskets
from basketweave.session import save_counted


def _summarise(counters: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.Series(dtype="int64")
        for batch in batches:
            seen = batch["item"].value_counts()
            kept = kept.add(seen, fill_value=0).astype("int64")
            if len(kept) > counters:
                cut = int(np.partition(kept.to_numpy(), len(kept) - counters - 1)[len(kept) - counters - 1])
                kept = kept - cut
                kept = kept[kept > 0]
        yield pd.DataFrame({"item": kept.index.astype(str), "estimate": kept.to_numpy(dtype="int64")})

    return run


def item_frequency_summary(items: DataFrame, counters: int) -> DataFrame:
    """``(item, estimate)``: summed per-partition summaries of an ``item`` column.

    Every estimate is at most the true count and at least the true count
    minus ``rows / (counters + 1)``.
    """
    per_partition = items.select("item").mapInPandas(_summarise(counters), "item string, estimate long")
    return per_partition.groupBy("item").agg(F.sum("estimate").cast("long").alias("estimate"))


def approx_frequent_items(
    spark: SparkSession, tables_dir: str, min_support: float = 0.01, error: float = 0.001
) -> DataFrame:
    """Items held by at least ``min_support`` of the baskets, within ``error * N``.

    Reports every item whose estimate reaches ``T - error * N``; since
    estimates undercount by at most ``error * N``, every truly frequent item
    is reported and none below ``T - error * N`` is.  ``N`` is exact.
    """
    s = validate_min_support(min_support)
    baskets, n = save_counted(line_baskets(spark, tables_dir, keep=()), "baskets")
    occurrences = baskets.select(F.explode(ITEMS).alias("item"))
    # Summaries see item occurrences, at most (average basket size) * N of them;
    # sizing the counters by that total keeps the summed error under error * N.
    total = occurrences.count()
    counters = max(1, math.ceil(total / max(error * n, 1e-9)))
    estimates = item_frequency_summary(occurrences, counters)
    cutoff = support_threshold(s, n) - error * n
    return estimates.where(F.col("estimate") >= F.lit(cutoff)).select(
        "item",
        F.col("estimate").alias(COUNT),
        (F.col("estimate").cast("double") / F.lit(float(n))).alias(SUPPORT),
    )


def sample_size(epsilon: float, delta: float, itemsets: int) -> int:
    """Baskets needed to estimate ``itemsets`` supports within ``epsilon``, w.p. ``1 - delta``."""
    return math.ceil(math.log(2 * itemsets / delta) / (2 * epsilon**2))


def sampled_itemsets(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.03,
    epsilon: float = 0.005,
    delta: float = 0.01,
    itemsets_bound: int = 1_000_000,
    seed: int = 17,
) -> DataFrame:
    """Frequent itemsets estimated from a random sample of the baskets.

    The sample is mined at ``min_support``; with probability ``1 - delta``
    every reported support is within ``epsilon`` of the true one, so every
    itemset above ``min_support + epsilon`` is reported and none below
    ``min_support - epsilon``.  When the data is smaller than the sample
    size, every basket is used.
    """
    s = validate_min_support(min_support)
    baskets, n = save_counted(line_baskets(spark, tables_dir, keep=()), "baskets")
    fraction = min(1.0, sample_size(epsilon, delta, itemsets_bound) / max(n, 1))
    sample = baskets if fraction >= 1.0 else baskets.sample(withReplacement=False, fraction=fraction, seed=seed)
    found = mine_frequent_itemsets(sample, s)
    return found.select(
        ITEMSET,
        F.round(F.col(SUPPORT) * F.lit(float(n))).cast("long").alias(COUNT),
        SUPPORT,
    )
