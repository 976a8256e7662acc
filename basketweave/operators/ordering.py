"""Global orderings of itemsets and rules, with line positions.

Sorting uses a range-partitioned ``orderBy``; positions are then derived
from per-partition row counts (a table with one row per partition), so no
step funnels all rows through a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketweave.operators.levels import ITEMSET
from basketweave.operators.rules import ANTECEDENT, CONSEQUENT
from basketweave.session import save_counted


def itemset_order() -> list[Column]:
    """By size, then item by item in code point order (a prefix first)."""
    return [F.size(ITEMSET), F.col(ITEMSET)]


def rule_order() -> list[Column]:
    """By total size, then antecedent, then consequent, item by item."""
    return [F.size(ANTECEDENT) + F.size(CONSEQUENT), F.col(ANTECEDENT), F.col(CONSEQUENT)]


def with_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Sort ``df`` by ``order`` and number the rows from 1 in that order.

    Right after the sort each row records its partition and its id within
    the partition; the rows are written out, so both are fixed.  A row's
    position is the rows of earlier partitions plus its offset in its own.
    """
    ordered, _ = save_counted(
        df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
            "_row", F.monotonically_increasing_id()
        ),
        "sorted",
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    numbered = ordered.join(F.broadcast(offsets), "_part").withColumn(
        position_col, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long")
    )
    return numbered.drop("_part", "_row", "_first", "_offset")
