"""Turn raw documents into training text, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that it
keeps, with all their columns; the last returns their piece ids.  Every row is
judged by its own text, also if its ``doc_id`` is null or stands elsewhere too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.decontamination import contained_items
from basketweave.llm.personal_data import mask_personal_data
from basketweave.llm.pieces import encode_documents, model_path
from basketweave.llm.quality_rules import judge_quality
from basketweave.llm.simhash import near_duplicates
from basketweave.session import LevelStore
from basketweave.sources.tables import read_table


def row_key() -> Column:
    """A number for each row, never null; only rows with equal ``doc_id``, ``text`` and ``lang`` share one."""
    return F.xxhash64("doc_id", "text", "lang")


def by_key(docs: DataFrame) -> DataFrame:
    """``docs`` with the row key as ``doc_id``."""
    return docs.withColumn("doc_id", row_key())


def keyed_rows(docs: DataFrame) -> DataFrame:
    """``key`` and ``row``, which holds all columns of ``docs`` whatever their names."""
    return docs.select(row_key().alias("key"), F.struct("*").alias("row"))


def select_rows(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` with (``left_semi``) or without (``left_anti``) a row key in the column ``doc_id`` of ``keys``."""
    return keyed_rows(docs).join(keys.select(F.col("doc_id").alias("key")), "key", how).select("row.*")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    labelled = docs.select("doc_id", row_key().alias("row_key")).join(labels, "doc_id").select(F.col("row_key").alias("doc_id"), "quality")
    return select_rows(docs, judge_quality(by_key(docs), labelled).where("kept"), "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, or any if no row has one."""
    groups = near_duplicates(by_key(docs)).select(F.col("doc_id").alias("row_key"), "component_id").distinct()
    first = (
        docs.select("doc_id", row_key().alias("row_key")).join(groups, "row_key")
        .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first"))
    )
    return keyed_rows(docs).join(first.select(F.col("first.row_key").alias("key")), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = contained_items(by_key(docs), read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return select_rows(docs, leaks, "left_anti")


def mask_identifiers(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encode_documents(docs, model_path())


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_identifiers),
    ("piece encoding", cut_into_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again, then its input is deleted."""
    docs, before = read_table(spark, tables_dir, "documents"), LevelStore()
    for name, stage in STAGES:
        written = LevelStore()
        docs, _ = written.save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
        before.release()
        before = written
    return docs
