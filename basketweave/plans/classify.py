"""Predict a record's class from class rules mined on its present features.

Itemsets of present features are mined within each class, at a support that is
a share of that class, so small classes get rules too.  Each itemset is then
counted in all classes, which gives the confidence of ``features -> class``.
Matches are found with the prefix walk that also counts candidate support, so a
record is never tested against every rule.  A fifth of the records, by id, is
held out from the mining to measure the predictions on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.operators.levels import ITEMSET, contained_candidates, maybe_broadcast
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.rules import ANTECEDENT, CONFIDENCE
from basketweave.plans.common import FEATURE_ROWS
from basketweave.session import save_counted
from basketweave.sources.features import wide_to_baskets
from basketweave.sources.tables import read_table

#: A rule must hold in this many training records at least, however small its class is.
MIN_RECORDS = 5


def class_label(target: Column) -> Column:
    """``target`` without differences of case, outer blanks, and ``-`` for ``_``."""
    return F.translate(F.lower(F.trim(target)), "-", "_")


def antecedent_matches(baskets: DataFrame, antecedents: DataFrame, n: int, keep: list[str]) -> DataFrame:
    """``(keep..., antecedent)`` for every basket holding every item of an antecedent."""
    sizes = [r[0] for r in antecedents.select(F.size(ANTECEDENT)).distinct().collect()]
    itemsets = antecedents.select(F.col(ANTECEDENT).alias(ITEMSET))
    matches = baskets.select(*keep, F.lit(None).cast("array<string>").alias(ANTECEDENT)).where(F.lit(False))
    for k in sorted(sizes):
        walk = contained_candidates(baskets, itemsets.where(F.size(ITEMSET) == k), n, [], k, carry=keep)
        matches = matches.unionByName(walk.select(*keep, F.col(ITEMSET).alias(ANTECEDENT)))
    return matches


def classify(records: DataFrame, min_support: float = 0.2) -> DataFrame:
    """``(id, target, held_out, predicted, confidence, antecedent)`` for every row of ``records``.

    ``records`` has ``id``, ``target`` and ``feat_*`` columns.  The prediction is
    the class of the matching rule with the highest confidence, then support,
    then the fewest items; a record that no rule matches gets the most common
    class, with null confidence and antecedent.  Records without a class are
    predicted but not learned from.
    """
    rows = wide_to_baskets(records, keep=("id", "target")).select(
        F.monotonically_increasing_id().alias("row"), "id", "target", class_label(F.col("target")).alias("label"),
        (F.crc32(F.col("id").cast("string")) % 5 == 0).alias("held_out"), F.array_sort("items").alias("items"),
    )
    rows, _ = save_counted(rows, "feature-baskets")
    training = rows.where(~F.col("held_out") & F.col("label").isNotNull())
    common = training.groupBy("label").count().orderBy(F.desc("count"), "label").first()

    itemsets = mine_frequent_itemsets(training, min_support, group_cols=["label"], min_count=MIN_RECORDS)
    antecedents, n = save_counted(itemsets.select(F.col(ITEMSET).alias(ANTECEDENT)).distinct(), "antecedents")
    counts = antecedent_matches(training, antecedents, n, ["label"]).groupBy(ANTECEDENT, "label").agg(F.count(F.lit(1)).alias("held"))
    total = F.sum("held").over(Window.partitionBy(ANTECEDENT))
    rules = counts.withColumn(CONFIDENCE, F.col("held") / total).where(F.col("held") >= MIN_RECORDS)
    # of an antecedent's rules only the most confident one can ever decide
    merit = F.struct(CONFIDENCE, "held", "label")
    rules, n = save_counted(rules.groupBy(ANTECEDENT).agg(F.max(merit).alias("rule")), "class-rules")

    matches = antecedent_matches(rows, rules, n, ["row"]).join(maybe_broadcast(rules, n), ANTECEDENT)
    order = F.struct(f"rule.{CONFIDENCE}", "rule.held", -F.size(ANTECEDENT), "rule.label", ANTECEDENT)
    best = matches.groupBy("row").agg(F.max_by(F.struct("rule", ANTECEDENT), order).alias("best"))
    return rows.join(best, "row", "left").select(
        "id", "target", "held_out",
        F.coalesce("best.rule.label", F.lit(common["label"] if common else None)).alias("predicted"),
        F.col(f"best.rule.{CONFIDENCE}").alias(CONFIDENCE), F.col(f"best.{ANTECEDENT}").alias(ANTECEDENT),
    )


def classify_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every row of the feature table."""
    return classify(read_table(spark, tables_dir, FEATURE_ROWS))
