"""Jobs over the log of user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.operators.asof import latest_before
from basketweave.sources.tables import read_table


def event_before_purchase(spark: SparkSession, tables_dir: str, purchase: str = "purchase") -> DataFrame:
    """For every purchase, the last other event of its user before it, and the seconds in between."""
    events = read_table(spark, tables_dir, "events").select("event_id", "user_id", F.col("ts").cast("timestamp").alias("ts"), "event_type")
    purchases = events.where(F.col("event_type") == purchase).drop("event_type")
    others = events.where(F.col("event_type") != purchase)
    micros = F.unix_micros("ts") - F.unix_micros("earlier.ts")
    return latest_before(purchases, others, "user_id", "ts", ["event_id", "event_type"]).select(
        "event_id", "user_id", F.col("earlier.event_id").alias("prior_event_id"), F.col("earlier.event_type").alias("prior_event_type"),
        (micros / 1e6).alias("seconds_between"),
    )
