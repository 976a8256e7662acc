"""Bestsellers of sliding windows of sale dates, kept up to date from a file stream.

A file's name says on which date its baskets were sold; it may arrive days
later.  Whether it still counts depends on its own dates alone, not on what
other files have arrived, so the result is the same for any order of files and
any cut into micro-batches.

The state is a table of counts for each sale date and item.  Every micro-batch
adds its own folder of them and replaces that folder if it runs again; a restart
goes on with the first file not yet committed.  A window is the sum of its
dates, so a late file changes all windows that its date lies in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketweave.functions.thresholds import support_threshold_col, validate_min_support
from basketweave.operators.baskets import ITEMS, resolve_basket_column
from basketweave.operators.levels import COUNT, SUPPORT
from basketweave.streaming.jobs import path_exists
from basketweave.streaming.sources import read_basket_stream, start_draining

SALE_DATE = r"d=(\d{4}-\d{2}-\d{2})"
COUNTS_SCHEMA = "sale_date date, item string, n long"
LATE_SCHEMA = "file string, sale_date date, arrived date, line string"


def _utc_date(time: Column) -> Column:
    return F.to_date(F.to_utc_timestamp(time, F.current_timezone()))


def start_counting_stream(
    spark: SparkSession,
    input_dir: str,
    state_dir: str,
    checkpoint_dir: str,
    late_days: int = 3,
    delimiter: str = ",",
    date_pattern: str = SALE_DATE,
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Count the baskets and items of every new text file in ``input_dir`` by sale date.

    The sale date is the first group of ``date_pattern`` in a file's path, and
    the file arrived when it was last modified (UTC date).  Lines of a file that
    arrived more than ``late_days`` after its sale date, or whose name has no
    date, are not counted but written to a table of their own
    (:func:`late_lines`).  Drains the waiting files and stops, or keeps watching
    with ``continuous``.
    """
    state = state_dir.rstrip("/")

    def count(batch_df: DataFrame, batch_id: int) -> None:
        file = F.col("_metadata.file_path")
        lines = batch_df.select(
            "value", file.alias("file"), _utc_date(F.col("_metadata.file_modification_time")).alias("arrived"),
            F.regexp_extract(file, date_pattern, 1).try_cast("date").alias("sale_date"),
        )
        in_time = F.coalesce(F.datediff("arrived", "sale_date") <= late_days, F.lit(False))
        late = lines.where(~in_time).select("file", "sale_date", "arrived", F.col("value").alias("line"))
        late.write.mode("overwrite").parquet(f"{state}/late/batch_id={batch_id}")
        baskets = resolve_basket_column(lines.where(in_time), delimiter, keep=("sale_date",)).where(F.size(ITEMS) > 0)
        # one row without an item counts the basket itself
        counted = baskets.select("sale_date", F.explode(F.concat(ITEMS, F.array(F.lit(None).cast("string")))).alias("item"))
        counts = counted.groupBy("sale_date", "item").agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{state}/counts/batch_id={batch_id}")

    stream = read_basket_stream(spark, input_dir, "text", max_files_per_trigger).select("*", "_metadata")
    writer = stream.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint_dir)
    return start_draining(spark, writer, continuous)


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path).drop("batch_id") if path_exists(spark, path) else spark.createDataFrame([], schema)


def late_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """``file, sale_date, arrived, line`` of all lines that came too late."""
    return _table(spark, f"{state_dir.rstrip('/')}/late", LATE_SCHEMA)


def window_bestsellers(spark: SparkSession, state_dir: str, min_support: float, days: int = 7) -> DataFrame:
    """``window_start, item, support_count, support`` for the frequent items of every window seen so far.

    A window has ``days`` successive sale dates and one starts on every date,
    also where it reaches beyond the dates there are.  An item is frequent if
    at least ``ceil(min_support * N)`` of the window's N baskets hold it.
    """
    s = validate_min_support(min_support)
    counts = _table(spark, f"{state_dir.rstrip('/')}/counts", COUNTS_SCHEMA).groupBy("sale_date", "item").agg(F.sum("n").alias("n"))
    starts = F.explode(F.sequence(F.date_sub("sale_date", days - 1), F.col("sale_date")))
    windows = counts.select(starts.alias("window_start"), "item", "n").groupBy("window_start", "item").agg(F.sum("n").alias(COUNT))
    baskets = windows.where("item is null").select("window_start", F.col(COUNT).alias("baskets"))
    frequent = windows.where("item is not null").join(baskets, "window_start")
    return frequent.where(F.col(COUNT) >= support_threshold_col(F.lit(s), F.col("baskets"))).select(
        "window_start", "item", COUNT, (F.col(COUNT) / F.col("baskets")).alias(SUPPORT)
    )
