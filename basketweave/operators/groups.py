"""Groups of items that are linked directly or over others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketweave.session import LevelStore


def linked_groups(links: DataFrame) -> DataFrame:
    """``item, group_item, group_size`` for every item with a link; ``group_item`` is the group's first item.

    ``links`` has two columns of items; direction, repeats and links of an item
    to itself don't matter.  Every item takes the first label among its own and
    its neighbours', then the label of the item so named, which shortens long
    chains by more in each pass.  Labels stay in tables; only the number of
    items that still changed reaches the driver.
    """
    a, b = links.columns
    kept = LevelStore()
    both = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("item"), F.col(b).alias("near"))
    both, _ = kept.save(both.union(both.select("near", "item")).distinct(), "item-links")
    store = LevelStore()
    labels, changed = store.save(both.groupBy("item").agg(F.min("near").alias("near")).select("item", F.least("item", "near").alias("label")), "labels")
    while changed:
        named = labels.select(F.col("item").alias("near"), F.col("label").alias("next"))
        nearest = both.join(named, "near").groupBy("item").agg(F.min("next").alias("next"))
        spread = labels.join(nearest, "item").select("item", F.col("label").alias("before"), F.least("label", "next").alias("near"))
        moved = spread.join(named, "near").select("item", "before", F.least("near", "next").alias("label"))
        later = LevelStore()
        labels, _ = later.save(moved, "labels")
        changed = labels.where("label != before").count()
        store.release()
        store = later
    kept.release()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("item", F.col("label").alias("group_item"), "group_size")
