"""Split documents into shards of near-equal size by histogram sort.

Documents are ordered by a 63-bit key: a checksum of the text, then a hash of
the id, so equal texts lie together and a large group of copies can still be
cut.  Splitters between shards are found without sorting: each round counts
the exact bytes below the candidate boundaries of the ranges that still hold a
splitter, and refines only those ranges.  Once every splitter is close enough,
rows are exchanged once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketweave.llm.text import broadcast_small
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

KEY_BITS = 63
ROUND_BITS = 9
TOLERANCE = 0.001
ROWS_PER_BIN = 2_000


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, key``; a null text has no bytes, and every row counts one byte more."""
    data = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    return docs.select("doc_id", (F.octet_length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32")).withColumn(
        "key", F.shiftleft("text_crc32", 31).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 31) - 1)))
    )


def find_splitters(sized: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """``n_shards - 1`` keys; shard ``j`` takes keys from splitter ``j - 1`` up to below splitter ``j``.

    Each splitter has ``j / n_shards`` of all bytes below it, give or take
    ``tolerance`` of a shard, or as near as whole rows allow.
    """
    total = sized.agg(F.sum("size")).first()[0] or 0
    slack = tolerance * total / n_shards
    # for each splitter: start of the range that holds it, bytes below that range, best boundary so far
    state = {j: (0, 0, (j * total / n_shards, 0)) for j in range(1, n_shards)}
    shift = KEY_BITS
    while shift > 0 and total:
        open_ = {j: s for j, s in state.items() if s[2][0] > slack}
        if not open_:
            break
        ranges, shift = sorted({s[0] >> shift for s in open_.values()}), shift - ROUND_BITS
        bins: dict[int, list[tuple[int, int]]] = {r: [] for r in ranges}
        counted = sized.where(F.shiftright("key", shift + ROUND_BITS).isin(ranges)) if shift + ROUND_BITS < KEY_BITS else sized
        for row in counted.groupBy(F.shiftright("key", shift).alias("bin")).agg(F.sum("size").alias("bytes")).collect():
            bins[row["bin"] >> ROUND_BITS].append((row["bin"], row["bytes"]))
        for j, (start, below, best) in open_.items():
            target = j * total / n_shards
            for b, size in sorted(bins[start >> (shift + ROUND_BITS)]):
                best = min(best, (abs(below - target), b << shift), (abs(below + size - target), (b + 1) << shift))
                if below + size >= target:
                    start = b << shift
                    break
                below += size
            state[j] = (start, below, best)
    return [min(state[j][2][1], (1 << KEY_BITS) - 1) for j in range(1, n_shards)]


def shard_documents(docs: DataFrame, n_shards: int = 16, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every row; slots count from 0 in each shard.

    Rows fall into small bins by a hash of their id; a bin's first slot is the
    number of rows in the shard's earlier bins, so no task numbers a whole
    shard.  Repeated rows get a slot each.  An empty table gives no rows.
    """
    sized, rows = save_counted(sized_documents(docs), "sized-documents")
    splitters = find_splitters(sized, n_shards, tolerance)
    shard: Column = reduce(lambda n, s: n + (F.col("key") >= s).cast("int"), splitters, F.lit(0))
    n_bins = max(1, rows // (n_shards * ROWS_PER_BIN))
    placed = sized.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_bins)).alias("bin")
    )
    counts = placed.groupBy("shard", "bin").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "bin", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "bin").orderBy("doc_id", "text_crc32")
    return (
        placed.join(broadcast_small(first, n_shards * n_bins), ["shard", "bin"])
        .withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of ``documents`` in 16 shards of near-equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
