"""The corpus pipeline on small made-up tables with repeated and missing ids."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(80))


def test_rows_with_repeated_or_missing_ids(spark, scratch):
    leak = prose(6)
    own = "row_key string, key int, component_id string"  # names that the stages use themselves
    rows = [
        (1, prose(1)), (1, prose(1)), (2, prose(1)),  # one group
        (3, prose(2)), (3, prose(3)), (3, "poor"),  # one id, three texts
        (None, prose(4)), (None, prose(4)), (None, prose(5)), (None, "poor"), (None, leak),
    ]
    spark.createDataFrame([(*r, "en", "own", 7, "x") for r in rows], f"doc_id long, text string, lang string, {own}").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak[:120])], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
    assert docs.columns == ["doc_id", "text", "lang", "row_key", "key", "component_id"]
    assert {(r["row_key"], r["key"], r["component_id"]) for r in docs.collect()} == {("own", 7, "x")}
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in docs.collect())
    assert kept == sorted([(1, prose(1)), (3, prose(2)), (3, prose(3)), (0, prose(4)), (0, prose(5))])
    assert sorted(r["doc_id"] or 0 for r in corpus_pipeline.run(spark, scratch).collect()) == [0, 0, 1, 3, 3]
