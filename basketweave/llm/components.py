"""Connected components of a graph whose edges never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.session import save_counted


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def component_roots(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge; the root is the component's smallest node.

    ``edges`` has two columns of longs; loops, repeats and direction don't
    matter.  Alternating star contraction: every node passes its larger
    neighbours, then all its neighbours, to the smallest one it knows, until
    each component is a star around its root.  The number of rounds grows with
    the logarithm of a component's size.
    """
    a, b = edges.columns
    larger, smaller = F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    links, _ = save_counted(edges.where(F.col(a) != F.col(b)).select(larger, smaller).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links, _ = save_counted(small.union(least).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("u"), "v").distinct()
    return links.union(roots).select(F.col("u").alias("node"), F.col("v").alias("root"))
