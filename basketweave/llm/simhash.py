"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` bits agree on at least two of
``radius + 2`` blocks of bits.  Each pair of blocks deals the distinct
fingerprints into shards by those bits; every shard is searched with a BK-tree,
whose children are keyed by their Hamming distance to the parent, following
only edges within the radius.  The trees move by shuffle, not by broadcast,
since they grow with the corpus.  Linked fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.llm.components import component_roots
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints of one half of a tree; larger shards are searched as several trees.
TREE_ROWS = 4_000


def fingerprint(text: bytes, k: int = SHINGLE_WORDS) -> int:
    """64 bits, each 1 if set in over half of the hashes of the ``k``-word shingles of ``text``."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k)))) if len(words) >= k else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (the fingerprint as a signed long) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            bits = np.fromiter((fingerprint(t, k) for t in texts), np.uint64, len(texts)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


class BKTree:
    """Fingerprints in a tree whose edges are Hamming distances."""

    def __init__(self) -> None:
        self.root: list | None = None

    def add_and_find(self, bits: int, radius: int) -> list[int]:
        """Insert ``bits`` and return the earlier fingerprints within ``radius``."""
        if self.root is None:
            self.root = [bits, {}]
            return []
        found, todo = [], [self.root]
        while todo:
            value, children = todo.pop()
            d = (value ^ bits).bit_count()
            if d <= radius:
                found.append(value)
            todo += [child for edge, child in children.items() if d - radius <= edge <= d + radius]
        node = self.root
        while (child := node[1].get(d := (node[0] ^ bits).bit_count())) is not None:
            node = child
        node[1][d] = [bits, {}]
        return found


def _tree_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints of a shard, as few as connect what is linked; rows come sorted by shard."""
    tree, shard, parent = BKTree(), None, {}

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        links = []
        for *key, bits in zip(*(batch.column(c).to_pylist() for c in ("pair", "shared", "cell", "bits")), strict=True):
            if key != shard:
                tree, shard, parent = BKTree(), key, {}
            bits &= (1 << 64) - 1
            for other in tree.add_and_find(bits, radius):
                if (a := top(bits)) != (b := top(other)):
                    parent[a] = b
                    links.append((bits, other))
        signed = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(signed[:, 0].copy()), pa.array(signed[:, 1].copy())], ["a", "b"])


def linked_fingerprints(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints of ``distinct`` (column ``bits``) within ``radius``."""
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [sum(1 << int(b) for part in pair for b in part) for pair in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select(
        "bits", F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(signed)])).alias("k")
    ).select("bits", "k.pair", "k.shared")
    # shards of one fingerprint have no link; large ones are cut into parts, and each two parts share a tree
    sizes = keyed.groupBy("pair", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    cells = (
        keyed.join(sizes, ["pair", "shared"]).withColumn("parts", parts).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("pair", "shared", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).alias("cell"), "bits")
    )
    ordered = cells.repartition("pair", "shared", "cell").sortWithinPartitions("pair", "shared", "cell")
    return ordered.mapInArrow(partial(_tree_links, radius=radius), "a long, b long")


def near_duplicates(docs: DataFrame, k: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row.

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay, an empty table gives no rows.
    """
    hashed, _ = save_counted(fingerprints(docs, k), "fingerprints")
    first, _ = save_counted(hashed.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = component_roots(linked_fingerprints(first.select("bits"), radius))
    rooted = first.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = rooted.join(smallest, "root").select("bits", "component_id")
    return hashed.join(component, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
