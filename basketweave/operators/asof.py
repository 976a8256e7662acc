"""As-of joins: for each row the latest earlier row of another table with the same key."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 24 * 3600


def latest_before(
    left: DataFrame, right: DataFrame, key: str, time: str, values: Sequence[str], bucket_seconds: int = DAY
) -> DataFrame:
    """``left`` with ``earlier``: a struct of the time and ``values`` of the latest strictly earlier row of ``right``.

    Both tables have ``key`` and the timestamp ``time``.  Of several rows of
    ``right`` at the same time, that with the largest ``values`` counts, compared
    one by one.  ``earlier`` is null where there is no such row or the key or
    time is null; every row of ``left`` comes out once.

    Rows meet within buckets of time, and what a key had last is handed from
    bucket to bucket.  So nothing is joined by range, and a key with very many
    rows is spread over as many tasks as it has buckets.
    """
    bucket = F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / bucket_seconds).alias("_bucket")
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    row = F.struct(*left.columns)
    found = F.struct(F.col(time), *values)
    nothing = F.lit(None)
    asks = left.where(known).select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.lit(0).alias("_side"), row.alias("_row"))
    offers = right.where(known).groupBy(key, time).agg(F.max(found).alias("_found"))
    offers = offers.select(F.col(key).alias("_key"), bucket, F.col(time).alias("_time"), F.lit(1).alias("_side"), "_found")
    both = asks.unionByName(offers, allowMissingColumns=True)

    # at equal times the asking rows come first, so they see earlier rows only
    within = Window.partitionBy("_key", "_bucket").orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answered = both.withColumn("_here", F.last("_found", ignorenulls=True).over(within)).where("_side = 0")
    ends = both.groupBy("_key", "_bucket").agg(F.max("_found").alias("_last"))
    earlier_buckets = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier_buckets).alias("_before"))
    matched = answered.join(carried, ["_key", "_bucket"]).select("_row.*", F.coalesce("_here", "_before").alias("earlier"))
    unknown = left.where(~known).select("*", nothing.cast(matched.schema["earlier"].dataType).alias("earlier"))
    return matched.unionByName(unknown)
