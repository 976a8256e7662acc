"""Score documents with a byte model trained on the corpus (prediction by partial matching).

Texts are read as lower-case words, single spaces and an end mark.  The model
is a trie of byte contexts up to four bytes long.  The next byte is predicted
by the longest context that has seen it; each context that has not is escaped
from, with an estimate from how many different bytes it has seen (method C),
and its bytes are excluded from shorter contexts.  A document's score is the
sum of the logarithms, its code length with the sign turned.

Trie and vocabulary are tables that grow with the corpus.  Tasks get only
their most frequent entries, up to a fixed number; what a document has beyond
those is looked up by joins, so nothing is left out.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

ORDER = 4
#: Every so manieth document by checksum of its id is held out of the training.
HELD_OUT_ONE_IN = 10
#: Entries sent to every task; the others are joined.
FREQUENT_WORDS = 200_000
FREQUENT_GRAMS = 500_000
#: Share of all places in the training texts that the grams sent cover, if so many are enough for it.
COVERED = 0.99
#: Bytes of text worked on together; counts and codes take some sixty times as much.
_SLICE_BYTES = 2 << 20
_COUNTED_AT_ONCE = 600_000
_END = b"\n"


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % HELD_OUT_ONE_IN == 0


def _grams(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts with the ORDER bytes before it, as one number, and how many each text has."""
    streams = [_END * ORDER + b" ".join(words) + _END for words in texts]
    sizes = np.fromiter(map(len, streams), np.int64, len(streams)) - ORDER
    data = np.frombuffer(b"".join(streams), np.uint8)
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for i in range(ORDER + 1):
        keys = keys << np.uint64(8) | data[i : i + len(keys)]
    inside = np.ones(len(data), bool)
    starts = np.cumsum(sizes + ORDER) - sizes - ORDER
    inside[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return keys[inside[ORDER:]], sizes


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    at = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, np.int64)
    return ordered[at], np.diff(np.append(at, len(ordered)))


def count_training_text(docs: DataFrame) -> DataFrame:
    """``word, gram, n``: how often each word, and each byte with its context, occurs in the training texts.

    One of ``word`` and ``gram`` is null; the end of a text is the empty word.
    """

    def rows(words: Counter, grams: Counter) -> pa.RecordBatch:
        keys = pa.array([*words, *[None] * len(grams)], pa.binary()), pa.array([*[None] * len(words), *grams], pa.int64())
        return pa.RecordBatch.from_arrays([*keys, pa.array([*words.values(), *grams.values()], pa.int64())], ["word", "gram", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()
        grams: Counter[int] = Counter()
        for ids, texts in text_slices(batches, size=_SLICE_BYTES):
            split = [t.lower().split() for i, t in zip(ids, texts, strict=True) if not held_out(i)]
            if not split:
                continue
            for tokens in split:
                words.update(tokens)
            words[b""] += len(split)
            keys = _grams(split)[0]
            keys.sort()
            grams.update(dict(zip(*(a.tolist() for a in _runs(keys)), strict=True)))
            if len(words) + len(grams) > _COUNTED_AT_ONCE:
                yield rows(words, grams)
                words.clear()
                grams.clear()
        yield rows(words, grams)

    counts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, "word binary, gram long, n long")
    return counts.groupBy("word", "gram").agg(F.sum("n").alias("n"))


def _last(gram: Column, length: int) -> Column:
    """The last ``length`` bytes of a gram."""
    return gram.bitwiseAND(F.lit((1 << 8 * length) - 1))


class ByteTrie:
    """The trie's levels as tables, from the counts of whole grams (``gram, n``)."""

    def __init__(self, counts: DataFrame):
        self.levels: list[DataFrame] = []
        self.contexts: list[DataFrame] = []
        for order in range(ORDER + 1):
            level = counts.groupBy(_last(F.col("gram"), order + 1).alias("gram")).agg(F.sum("n").alias("n")) if order < ORDER else counts
            context = F.shiftright("gram", 8).alias("context")
            seen = level.groupBy(context).agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("kinds"))
            if order:
                # what the next shorter context has left once this one's bytes are excluded
                shorter = self.levels[-1].select(F.col("gram").alias("suffix"), F.col("n").alias("below"))
                excluded = level.withColumn("suffix", _last(F.col("gram"), order)).join(shorter, "suffix")
                excluded = excluded.groupBy(context).agg(F.sum("below").alias("excluded"))
                all_below = self.contexts[-1].select(F.col("context").alias("suffix"), F.col("total").alias("t"), F.col("kinds").alias("k"))
                seen = (
                    seen.join(excluded, "context").withColumn("suffix", _last(F.col("context"), order - 1)).join(all_below, "suffix")
                    .select("context", "total", "kinds", (F.col("t") - F.col("excluded")).alias("left"), (F.col("k") - F.col("kinds")).alias("left_kinds"))
                )
            self.levels.append(save_counted(level, "trie-level")[0])
            self.contexts.append(save_counted(seen, "trie-contexts")[0])

    def known(self) -> DataFrame:
        """``gram, n, log_p`` of every gram of full length that the training texts hold."""
        whole = self.levels[-1].withColumn("context", F.shiftright("gram", 8))
        return whole.join(self.contexts[-1], "context").select("gram", "n", F.log10(F.col("n") / (F.col("total") + F.col("kinds"))).alias("log_p"))

    def score(self, grams: DataFrame) -> DataFrame:
        """``gram, log_p`` of any distinct grams (column ``gram``), by escaping to shorter contexts."""
        state = grams.select("gram", F.lit(0.0).alias("log_p"), F.lit(False).alias("done"), F.lit(None).cast("long").alias("t"), F.lit(None).cast("long").alias("k"))
        for order in range(ORDER, -1, -1):
            here = self.contexts[order].withColumnRenamed("context", "c")
            counts = self.levels[order].select(F.col("gram").alias("g"), "n")
            joined = (
                state.withColumn("c", F.shiftright(_last(F.col("gram"), order + 1), 8)).withColumn("g", _last(F.col("gram"), order + 1))
                .join(here, "c", "left").join(counts, "g", "left")
            )
            t, k = F.coalesce("t", "total"), F.coalesce("k", "kinds")
            found = ~F.col("done") & F.col("n").isNotNull()
            escaped = ~F.col("done") & F.col("n").isNull() & (k > 0)
            gain = F.when(found, F.log10(F.col("n") / (t + k))).when(escaped, F.log10(k / (t + k))).otherwise(0.0)
            unseen = F.col("total").isNull()
            left, left_kinds = (F.col("left"), F.col("left_kinds")) if order else (F.lit(None).cast("long"), F.col("kinds"))
            state = joined.select(
                "gram", (F.col("log_p") + gain).alias("log_p"), (F.col("done") | F.col("n").isNotNull()).alias("done"),
                F.when(~unseen, left).alias("t"), F.when(~unseen, left_kinds).alias("k"),
            )
        # bytes never seen at all share what is left evenly
        rest = -F.log10(F.greatest(256 - F.coalesce("k", F.lit(0)), F.lit(1)).cast("double"))
        return state.select("gram", F.when(F.col("done"), F.col("log_p")).otherwise(F.col("log_p") + rest).alias("log_p"))


def most_frequent(table: DataFrame, limit: int, covered: float = 1.0) -> pa.Table:
    """The rows of ``table`` with the largest ``n``, at most ``limit``, cut between two sizes of ``n``.

    Stops once their ``n`` add up to the share ``covered`` of all.
    """
    size = F.floor(F.log2("n") * 8)
    sizes = sorted(table.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.sum("n").alias("places")).collect(), reverse=True)
    wanted = covered * sum(row["places"] for row in sizes)
    taken, places, least = 0, 0, None
    for row in sizes:
        taken += row["rows"]
        if taken > limit or places >= wanted:
            break
        places += row["places"]
        least = row["size"]
    return table.where(size >= least if least is not None else F.lit(False)).toArrow()


def _score_rows(docs: DataFrame, words: pa.Table, grams: pa.Table) -> DataFrame:
    """Sums over the frequent entries of each document, and a row for each other word or gram that it has.

    ``words`` has ``word, log_p``; ``grams`` has ``gram, log_p``.
    """
    word_scores = dict(zip(words["word"].to_pylist(), words["log_p"].to_pylist(), strict=True))
    keys, scores = grams["gram"].to_numpy().astype(np.uint64), grams["log_p"].to_numpy()
    order = np.argsort(keys)
    keys, scores = keys[order], scores[order]
    missing = float("nan")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = word_scores.get
        for ids, texts in text_slices(batches, size=_SLICE_BYTES):
            split = [t.lower().split() for t in texts]
            base, known = np.zeros(len(ids)), np.zeros(len(ids), np.int64)
            rare: Counter[tuple[int, bytes]] = Counter()
            for at, tokens in enumerate(split):
                values = np.fromiter(map(look, [*tokens, b""], repeat(missing)), float, len(tokens) + 1)
                unknown = np.isnan(values)
                base[at], known[at] = values[~unknown].sum(), len(values) - unknown.sum()
                rare.update((at, tokens[i] if i < len(tokens) else b"") for i in np.flatnonzero(unknown).tolist())
            # all places of a gram are looked up at once: grams are sorted with the number of their text below them
            found, sizes = _grams(split)
            found = found << np.uint64(24) | np.repeat(np.arange(len(ids), dtype=np.uint64), sizes)
            found.sort()
            place, found = (found & np.uint64((1 << 24) - 1)).astype(np.int64), found >> np.uint64(24)
            distinct, n = _runs(found)
            where = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
            hit = keys[where] == distinct if len(keys) else np.zeros(len(distinct), bool)
            value = np.where(hit, scores[where] if len(keys) else 0.0, 0.0)
            total = np.bincount(place, np.repeat(value, n), len(ids))
            left = np.repeat(~hit, n)
            pairs = Counter(zip(place[left].tolist(), found[left].tolist(), strict=True))
            heads, rows, codes = len(ids), len(rare), len(pairs)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*ids, *(ids[at] for at, _ in rare), *(ids[at] for at, _ in pairs)], pa.int64()),
                    pa.array([*(len(t) + 1 for t in split), *[None] * (rows + codes)], pa.int64()),
                    pa.array([*known.tolist(), *[None] * (rows + codes)], pa.int64()),
                    pa.array([*base.tolist(), *[None] * (rows + codes)], pa.float64()),
                    pa.array([*total.tolist(), *[None] * (rows + codes)], pa.float64()),
                    pa.array([*[None] * heads, *(w for _, w in rare), *[None] * codes], pa.binary()),
                    pa.array([*[None] * (heads + rows), *(g for _, g in pairs)], pa.int64()),
                    pa.array([*[None] * heads, *rare.values(), *pairs.values()], pa.int64()),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "word", "gram", "times"],
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, gram long, times long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)


def score_documents(docs: DataFrame) -> DataFrame:
    """Scores of every document under the byte model and a word-count baseline.

    ``n_tokens`` (words and one end), ``n_known`` (those in the training
    texts), ``train_tokens`` (all of the training texts), ``base_score`` (sum
    of the words' smoothed log10 frequencies) and ``score`` (log10 probability
    of the text under the byte model).  Null and empty texts have only an end.
    Rows with the same ``doc_id`` are added up.  Without training texts every
    byte and word is equally unlikely.
    """
    counts, _ = save_counted(count_training_text(docs), "training-counts")
    words = counts.where("word is not null").select("word", "n")
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("all"), F.count(F.lit(1)).alias("distinct")).first()
    norm = size["all"] + 0.1 * (size["distinct"] + 1)
    words = words.withColumn("log_p", F.log10((F.col("n") + 0.1) / F.lit(norm)))
    trie = ByteTrie(counts.where("gram is not null").select("gram", "n"))
    known = trie.known()
    rows, _ = save_counted(
        _score_rows(docs, most_frequent(words, FREQUENT_WORDS), most_frequent(known, FREQUENT_GRAMS, COVERED)), "document-scores"
    )
    heads = rows.where("n_tokens is not null").select("doc_id", "n_tokens", "n_known", "base_score", "score")
    rare_words = rows.where("word is not null").select("doc_id", "word", "times").join(words, "word", "left").select(
        "doc_id", F.lit(0).alias("n_tokens"), F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.coalesce("log_p", F.log10(F.lit(0.1 / norm)))).alias("base_score"), F.lit(0.0).alias("score"),
    )
    rare_grams = rows.where("gram is not null").select("doc_id", "gram", "times")
    # only what the training texts don't hold needs shorter contexts
    distinct, seen = rare_grams.select("gram").distinct(), known.select("gram", "log_p")
    code = distinct.join(seen, "gram").unionByName(trie.score(distinct.join(seen, "gram", "left_anti")))
    rare_grams = rare_grams.join(code, "gram").select(
        "doc_id", F.lit(0).alias("n_tokens"), F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"), (F.col("times") * F.col("log_p")).alias("score")
    )
    summed = heads.unionByName(rare_words).unionByName(rare_grams).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    )
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0
    return summed.select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(size["all"]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every row of ``documents``."""
    return score_documents(read_table(spark, tables_dir, "documents"))
