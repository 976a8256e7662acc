"""Draw the documents that are most like a target text collection.

Every document gets a weight: how much likelier its words and short word runs
are in the target than in the corpus, each run standing for one of a fixed
number of buckets.  Noise that depends only on the document's id turns the
highest scores into a sample drawn in proportion to the weights, without
putting a document back.  The lowest score still drawn is found by counting how
many scores lie beyond some values, closer and closer, so the corpus is never
sorted; only what is drawn is put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.llm.text import UPPER
from basketweave.operators.ordering import with_positions
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

BUCKETS = 10_000
#: Bytes of a text worked on together.
_PART_BYTES = 1 << 20
#: Values counted at once while the lowest drawn score is looked for.
_PROBES = 64

# A-Z in lower case; every other ASCII character but digits and a-z as a space.
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def feature_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the bucket of every run of one to three words, some words at a time.

    A run's checksum goes on from that of the run without its last word.
    """
    clean = text.translate(_FOLD)
    last, last_two = [], []  # checksums of the last word and of the last two, as far as there are any
    at = 0
    while at >= 0:
        end = clean.find(b" ", at + _PART_BYTES)
        words = (clean[at:end] if end >= 0 else clean[at:]).split()
        at = end
        if not words:
            continue
        following = [b" " + w for w in words]
        one = list(map(crc32, words))
        two = list(map(crc32, following[1 - len(last) :], last + one))
        three = list(map(crc32, following[max(0, 2 - len(last) - len(last_two)) :], last_two + two))
        last, last_two = one[-1:], two[-1:]
        yield len(words), np.array(one + two + three, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of one to three words of all ``text`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, slices in text_slices(batches):
            for text in slices:
                for _, found in feature_buckets(text, buckets):
                    total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    counts = texts.select(F.lit(0).alias("doc_id"), "text").mapInArrow(counted, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counts.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; the weight is the sum of its runs' gains."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = np.zeros((3, len(ids)), np.int64)
            for at, text in enumerate(texts):
                for words, found in feature_buckets(text, len(gains)):
                    rows[:, at] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    schema = "doc_id long, n_words long, n_features long, weight long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weighed, schema)


def nth_smallest(df: DataFrame, column: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest value (from 1) of a whole-numbered column, and how many rows lie below it.

    The range that holds it is cut into equal steps; a job counts the rows in
    each, and the step with the ``n``-th row is the next range.  Nulls don't count.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    below = 0
    while low < high:
        step = -(-(high - low + 1) // _PROBES)
        place = F.expr(f"(cast({column} as decimal(20, 0)) - ({low})) div {step}").alias("place")
        inside = df.where(F.col(column).between(low, high)).groupBy(place).count()
        for place, rows in sorted(inside.collect()):
            if below + rows >= n:
                low, high = low + place * step, min(high, low + (place + 1) * step - 1)
                break
            below += rows
    return low, below


def first_rows(df: DataFrame, order: list[str], n: int) -> Column:
    """Condition that holds for the first ``n`` rows of ``df`` by the whole-numbered columns ``order``, ascending.

    The last column must tell apart all rows that agree in the others.
    """
    taken, tied = F.lit(False), F.lit(True)
    for column in order:
        if n <= 0:
            break
        last, below = nth_smallest(df, column, n)
        taken = taken | (tied & (F.col(column) < last))
        tied = tied & (F.col(column) == last)
        df = df.where(F.col(column) == last)
        n -= below
    return taken | tied if n > 0 else taken


def draw_documents(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more, favouring those like ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` of every row; what
    isn't drawn has no rank.  Of rows with equal scores, that with the smaller
    ``doc_id`` is drawn first, and one without an id last; rows repeated with
    their id are drawn one by one.  Null and empty texts have no runs and
    weight 0.  Both tables need a ``text``; other columns but ``doc_id`` are
    ignored.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)) * -1000)
    scored = weigh_documents(docs, gains).select(
        "*", (F.col("weight") + noise).alias("score"), F.monotonically_increasing_id().alias("row")
    )
    scored, _ = save_counted(scored, "document-weights")
    # ascending: the highest score, then the smallest id, then any row
    keys = {"by_score": -F.col("score"), "by_id": F.coalesce("doc_id", F.lit((1 << 63) - 1)), "by_row": F.col("row")}
    able = (F.col("n_words") >= least_words).alias("able")
    scored = scored.select("doc_id", "n_features", "weight", "score", able, *[c.alias(name) for name, c in keys.items()])
    candidates = scored.where("able")
    drawn = F.col("able") & first_rows(candidates, list(keys), candidates.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = with_positions(scored.where(drawn), [F.col(k) for k in keys], "rank").select(*columns, "rank")
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of all ``documents`` towards the texts of ``benchmark``, and the 5% drawn."""
    return draw_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
