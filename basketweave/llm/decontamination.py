"""Find benchmark items inside documents.

An item is contained in a document if at least 80% of its distinct five-word
shingles occur there.  Of an item with ``s`` shingles, at most ``s - ceil(0.8
s)`` may be missing, so among its ``s - ceil(0.8 s) + 1`` smallest shingle
hashes at least one must occur in every document that contains the item.  That
MinHash signature makes the search lossless however long the document is.
Items are partitioned by size: a size class fixes the signature's length, the
largest hash worth probing and the shortest document worth probing for it.
Candidates are then verified on the shingles themselves.  An item of three or
four words is one shingle of that length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.text import bind, broadcast_small, lower_ascii, words
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
#: One or two words stand in far too many texts to give an item away.
MIN_ITEM_WORDS = 3
#: The texts of candidate items are broadcast up to this many characters; beyond, Spark shuffles them.
BROADCAST_CHARS = 32 << 20


def _starts(w: Column, k: int) -> Column:
    return F.when(F.size(w) >= k, F.sequence(F.lit(0), F.size(w) - k)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(tokens: Column, k: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every run of ``k`` words."""
    return bind(tokens, lambda w: F.transform(_starts(w, k), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(k)])))


def shingles(tokens: Column, k: int = SHINGLE_WORDS) -> Column:
    """The distinct runs of ``k`` words, joined by spaces."""
    return bind(tokens, lambda w: F.array_distinct(F.transform(_starts(w, k), lambda i: F.array_join(F.slice(w, i + 1, k), " "))))


def _item_words(items: DataFrame) -> Column:
    return words(lower_ascii(items["text"]))


def _item_runs(whole: Callable[[Column], Column], runs: Callable[[Column, int], Column], tokens: Column, k: int) -> Column:
    """``runs`` of ``k`` words of an item, or the ``whole`` item if it is shorter but long enough to search for."""
    return bind(tokens, lambda w: F.when(F.size(w).between(MIN_ITEM_WORDS, k - 1), F.array(whole(w))).otherwise(runs(w, k)))


def item_hashes(tokens: Column, k: int = SHINGLE_WORDS) -> Column:
    """Hashes of an item's shingles."""
    # words past the end are null, which leaves the hash of the others
    return _item_runs(lambda w: F.xxhash64(*[F.get(w, F.lit(j)) for j in range(k)]), shingle_hashes, tokens, k)


def item_shingles(tokens: Column, k: int = SHINGLE_WORDS) -> Column:
    """An item's distinct shingles."""
    return _item_runs(lambda w: F.array_join(w, " "), shingles, tokens, k)


def _least(share: float, size: Column) -> Column:
    """The fewest shingles that make up ``share`` of ``size``, safe from rounding of the product."""
    return F.ceil(share * size - 1e-9)


def item_signatures(items: DataFrame, k: int = SHINGLE_WORDS, share: float = MIN_CONTAINMENT) -> DataFrame:
    """``item_id, size_class, least, hash``: the smallest hashes of each item.

    A size class holds items with 2**c to 2**(c+1) - 1 shingles; its signature
    length suits its largest item and its ``least`` shingles its smallest.
    """
    hashed = items.select("item_id", F.sort_array(F.array_distinct(item_hashes(_item_words(items), k))).alias("hashes"))
    classed = hashed.where(F.size("hashes") > 0).withColumn("size_class", F.floor(F.log2(F.size("hashes"))).cast("int"))
    smallest = F.pow(F.lit(2), F.col("size_class"))
    largest = 2 * smallest - 1
    return classed.select(
        "item_id", "size_class", _least(share, smallest).alias("least"),
        F.explode(F.slice("hashes", F.lit(1), (largest - _least(share, largest) + 1).cast("int"))).alias("hash"),
    )


def contained_items(docs: DataFrame, items: DataFrame, k: int = SHINGLE_WORDS, share: float = MIN_CONTAINMENT) -> DataFrame:
    """``doc_id, item_id, n_shingles, n_found, containment`` of every item found in a document.

    Words are lower-cased (A-Z).  Null and empty texts, and items with fewer
    than three words, have no shingle and match nothing.  Repeated document
    rows give one result row; repeated items one for each ``item_id``.
    """
    signatures, n = save_counted(item_signatures(items, k, share).dropDuplicates(["item_id", "hash"]), "item-signatures")
    classes = signatures.groupBy("size_class").agg(F.max("hash").alias("highest"), F.min("least").alias("least")).collect()  # a row for each power of two
    length = F.least(F.size(_item_words(items)), F.lit(k))
    lengths = [r[0] for r in items.select(length).distinct().collect() if r[0] >= MIN_ITEM_WORDS] or [k]

    def runs(of: Callable[[Column, int], Column]) -> Column:
        """A document's runs of every length that an item's shingles have."""
        return bind(words(lower_ascii(F.col("text"))), lambda w: F.concat(*[of(w, j) for j in lengths]))

    def worth_probing(hashes: Column) -> Column:
        limits = [F.when(F.size(hashes) >= c["least"], F.lit(c["highest"])) for c in classes]
        highest = F.array_max(F.array(F.lit(None).cast("long"), *limits))
        return bind(highest, lambda top: F.filter(hashes, lambda h: h <= top))

    probes = docs.select("doc_id", runs(shingle_hashes).alias("hashes"))
    probes = probes.select("doc_id", F.explode(bind(F.col("hashes"), worth_probing)).alias("hash"))
    found = probes.join(broadcast_small(signatures.select("hash", "item_id"), n), "hash")
    pairs, _ = save_counted(found.select("doc_id", "item_id").distinct(), "item-candidates")

    wanted = pairs.join(items.select("item_id", F.col("text").alias("wanted")).distinct(), "item_id")
    chars = wanted.agg(F.sum(F.length("wanted"))).first()[0] or 0
    asked = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "wanted")).alias("asked"))
    held = (
        docs.select("doc_id", "text").join(broadcast_small(asked, chars, BROADCAST_CHARS), "doc_id")
        .select("doc_id", "asked", runs(shingles).alias("held"))
    )
    counted = held.select(
        "doc_id",
        F.explode(bind(F.col("held"), lambda h: F.transform("asked", lambda a: bind(item_shingles(words(lower_ascii(a["wanted"])), k), lambda own: F.struct(
            a["item_id"].alias("item_id"),
            F.size(own).cast("long").alias("n_shingles"),
            F.size(F.array_intersect(own, h)).cast("long").alias("n_found"),
        ))))).alias("r"),
    ).select("doc_id", "r.*")
    return (
        counted.where(F.col("n_found") >= _least(share, F.col("n_shingles"))).distinct()
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ``benchmark`` item that a row of ``documents`` contains."""
    return contained_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
