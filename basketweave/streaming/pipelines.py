"""End-to-end flows that end in a stream job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketweave.plans.common import FEATURE_ROWS
from basketweave.session import scratch_path
from basketweave.sources.features import wide_to_basket_text
from basketweave.sources.records import write_records
from basketweave.sources.tables import read_table
from basketweave.sources.text import write_lines
from basketweave.streaming.jobs import read_stream_rows, start_mining_stream


def features_to_stream_rules(
    spark: SparkSession,
    tables_dir: str,
    min_support: float = 0.1,
    min_confidence: float = 0.7,
    algorithm: str = "declat",
    work_dir: str | None = None,
) -> DataFrame:
    """Wide features to labelled basket text, to Parquet records, then rules
    from the record stream.

    Every step writes a folder under ``work_dir`` (a fresh folder in the
    checkpoint area by default): ``text``, ``records``, ``output`` with
    ``batch_id=0`` and the stream's ``checkpoint``.  All records wait when
    the stream starts, so they form micro-batch 0.  Returns the rules as
    ``(batch_id, antecedent, consequent, confidence, support_count, support)``.
    """
    base = (work_dir or scratch_path(spark, "features-stream")).rstrip("/")
    lines = wide_to_basket_text(read_table(spark, tables_dir, FEATURE_ROWS), include_target=True)
    write_lines(lines, f"{base}/text", "value")
    write_records(spark.read.text(f"{base}/text"), f"{base}/records")
    query = start_mining_stream(
        spark,
        f"{base}/records",
        f"{base}/output",
        f"{base}/checkpoint",
        min_support,
        mode="rules",
        min_confidence=min_confidence,
        algorithm=algorithm,
        source_format="parquet",
    )
    query.awaitTermination()
    return read_stream_rows(spark, f"{base}/output", mode="rules")
