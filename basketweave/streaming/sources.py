"""File stream sources of basket text and Parquet basket records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketweave.sources.records import RECORD_SCHEMA

SOURCE_FORMATS = ("text", "parquet")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
DEFAULT_LISTING_TASKS = "10000"


def read_basket_stream(
    spark: SparkSession,
    input_dir: str,
    source_format: str = "text",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A streaming DataFrame over the files of ``input_dir``.

    Text gives ``value``; Parquet is read with the fixed record schema.  With
    no file limit every waiting file joins the next micro-batch; with
    ``max_files_per_trigger=1`` each file is its own micro-batch, oldest
    first.  Any other format raises ``ValueError``.
    """
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"Unsupported source format: {source_format}")
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    if source_format == "text":
        return reader.format("text").load(input_dir)
    return reader.schema(RECORD_SCHEMA).format("parquet").load(input_dir)


def start_draining(spark: SparkSession, writer: DataStreamWriter, continuous: bool = False) -> StreamingQuery:
    """Start a stream of files: drain the waiting ones and stop, or keep watching with ``continuous``.

    The files of a micro-batch are then listed by a few tasks for each core.  Spark's
    default, a task for each of up to 10,000 files, costs more than small files do.
    The stream lists files by the session's setting as long as it runs, so that
    stays lowered; one that was chosen otherwise is kept.
    """
    if spark.conf.get(LISTING_TASKS) == DEFAULT_LISTING_TASKS:
        spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    return (writer if continuous else writer.trigger(availableNow=True)).start()
