"""Frequent itemsets over all baskets that a file stream has delivered so far.

Every micro-batch writes its baskets, with the file that each came from, to its
own folder of a table of seen baskets.  A batch that runs again replaces its
folder, and a restart goes on with the next file, so nothing is lost or counted
twice.  The itemsets are mined from that table whenever they are asked for; they
don't depend on how files were grouped into batches or on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketweave.operators.baskets import ITEMS, NORMAL, resolve_basket_column
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.streaming.jobs import path_exists
from basketweave.streaming.sources import read_basket_stream, start_draining

SEEN_SCHEMA = T.StructType(
    [T.StructField("file", T.StringType()), T.StructField(ITEMS, T.ArrayType(T.StringType()), metadata=NORMAL)]
)


def start_collecting_stream(
    spark: SparkSession,
    input_dir: str,
    seen_dir: str,
    checkpoint_dir: str,
    delimiter: str = ",",
    source_format: str = "text",
    max_files_per_trigger: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Add the baskets of every new file in ``input_dir`` to the table in ``seen_dir``.

    Drains the waiting files and stops, or keeps watching with ``continuous``.
    """

    def collect(batch_df: DataFrame, batch_id: int) -> None:
        named = batch_df.withColumn("file", F.col("_metadata.file_path"))
        baskets = resolve_basket_column(named, delimiter, keep=("file",))
        baskets.write.mode("overwrite").parquet(f"{seen_dir.rstrip('/')}/batch_id={batch_id}")

    stream = read_basket_stream(spark, input_dir, source_format, max_files_per_trigger).select("*", "_metadata")
    writer = stream.writeStream.foreachBatch(collect).option("checkpointLocation", checkpoint_dir)
    return start_draining(spark, writer, continuous)


def running_itemsets(spark: SparkSession, seen_dir: str, min_support: float, algorithm: str = "datid") -> DataFrame:
    """Frequent itemsets of all baskets in ``seen_dir``.

    A file named like another one with ``-resent`` before its extension is a
    second delivery of it and is left out if both are there.
    """
    if path_exists(spark, seen_dir):
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_dir)
    else:
        seen = spark.createDataFrame([], SEEN_SCHEMA)
    again = seen.select(F.regexp_replace("file", r"(\.[^./]*)$", "-resent$1").alias("file")).distinct()
    return mine_frequent_itemsets(seen.join(again, "file", "left_anti"), min_support, algorithm)
