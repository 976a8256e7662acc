"""Text renderings of itemsets and rules.

Fractions print with six decimals rounded from the exact binary value, ties
to even, which is what ``format_number`` does for values below 1000.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def six_decimals(x: Column) -> Column:
    """A fraction in [0, 1000) with exactly six decimals, e.g. ``0.007812``."""
    return F.format_number(x, 6)


def itemset_line(itemset: Column, support_count: Column, support: Column) -> Column:
    """``a,b<TAB>count=3<TAB>support=0.600000``."""
    return F.concat(
        F.array_join(itemset, ","),
        F.lit("\tcount="),
        support_count.cast("string"),
        F.lit("\tsupport="),
        six_decimals(support),
    )


def rule_line(
    antecedent: Column,
    consequent: Column,
    confidence: Column,
    support_count: Column,
    support: Column,
) -> Column:
    """``a -> b,c<TAB>confidence=0.750000<TAB>support_count=3<TAB>support=0.600000``."""
    return F.concat(
        F.array_join(antecedent, ","),
        F.lit(" -> "),
        F.array_join(consequent, ","),
        F.lit("\tconfidence="),
        six_decimals(confidence),
        F.lit("\tsupport_count="),
        support_count.cast("string"),
        F.lit("\tsupport="),
        six_decimals(support),
    )
