"""Which rules say more than chance: exact tails and control of false discoveries."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.operators.levels import COUNT, ITEMSET, SUPPORT
from basketweave.operators.ordering import with_positions
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE, CONSEQUENT

#: Terms smaller than this share of the largest one no longer change the sum.
_NEGLIGIBLE = 1e-18


def _log_choose(n: int, k: int) -> float:
    return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)


def log10_tail(both: int, a: int, b: int, n: int) -> float:
    """Log10 of the chance that ``both`` or more of ``b`` baskets, drawn from ``n`` without return, are among ``a`` given ones.

    The terms of the hypergeometric tail follow from each other by a ratio, so
    only one is taken from factorials; summing relative to it keeps chances far
    below the smallest double.  Below the expected number the other tail is
    summed, as it is the shorter one.
    """
    least, most = max(0, a + b - n), min(a, b)
    if both <= least:
        return 0.0
    upper = both > a * b / n
    at = both if upper else both - 1
    log_first = _log_choose(a, at) + _log_choose(n - a, b - at) - _log_choose(n, b)
    total = term = 1.0
    for k in range(at, most) if upper else range(at, least, -1):
        term *= (a - k) * (b - k) / ((k + 1) * (n - a - b + k + 1)) if upper else k * (n - a - b + k) / ((a - k + 1) * (b - k + 1))
        total += term
        if term < _NEGLIGIBLE * total:
            break
    log_sum = log_first + math.log(total)
    return min(0.0, log_sum if upper else math.log1p(-min(math.exp(log_sum), 1 - 1e-16))) / math.log(10)


def with_chance(rules: DataFrame, baskets: int) -> DataFrame:
    """Add ``log10_p`` to all splits of frequent itemsets, mined from so many ``baskets``.

    How often a side occurs follows from the rule with that side first.
    """

    @F.pandas_udf("double")
    def tail(both: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((log10_tail(*map(int, row), baskets) for row in zip(both, a, b, strict=True)), float, len(both)))

    sides = rules.select(F.col(ANTECEDENT).alias(ITEMSET), F.round(F.col(COUNT) / F.col(CONFIDENCE)).cast("long").alias("_n")).groupBy(ITEMSET).agg(F.max("_n").alias("_n"))
    counted = rules.join(sides.select(F.col(ITEMSET).alias(ANTECEDENT), F.col("_n").alias("_a")), ANTECEDENT)
    counted = counted.join(sides.select(F.col(ITEMSET).alias(CONSEQUENT), F.col("_n").alias("_b")), CONSEQUENT)
    return counted.select(ANTECEDENT, CONSEQUENT, (F.col(COUNT) / F.col("_a")).alias(CONFIDENCE), COUNT, SUPPORT, tail(COUNT, "_a", "_b").alias("log10_p"))


def keep_significant(rules: DataFrame, false_share: float = 0.05) -> DataFrame:
    """The rules that stay after Benjamini and Hochberg's control of the share of false discoveries.

    Of all m rules by rising chance, the last whose chance is at most
    ``false_share * rank / m`` sets the bound; all rules up to its chance stay.
    """
    ranked = with_positions(rules, [F.col("log10_p")], "_rank")
    m = ranked.count()
    fits = F.col("log10_p") <= F.log10(F.col("_rank") * F.lit(false_share) / F.lit(float(max(m, 1))))
    bound = ranked.where(fits).agg(F.max("log10_p")).first()[0]
    return ranked.drop("_rank").where(F.lit(False) if bound is None else F.col("log10_p") <= F.lit(bound))
