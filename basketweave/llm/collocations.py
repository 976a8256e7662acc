"""Word runs that occur together far more often than their parts do apart.

Almost all runs of two to four words in a corpus are rare, and their number
grows with it, so they are never counted one by one.  A first pass keeps
Misra-Gries summaries: runs are dealt by hash to partitions, and each keeps a
bounded number of counters, more than its occurrences divided by the least
count asked for.  When the counters run out, all are lowered together, and
never by as much as that least count in total, so every frequent run survives.
Summaries add up, so each task sends its own and they are merged.  The
survivors are marked in a filter of fixed size, and a second pass counts the
marked runs exactly.  What the filter lets through by chance is counted too and
then falls under the threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.llm.text import UPPER, broadcast_small
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

LONGEST = 4
NO_LANGUAGE = "und"
#: Counters that a summary holds; more counters make fewer, larger partitions.
COUNTERS = 1_000_000
#: Size of the filter that is sent to every task.
FILTER_BITS = 1 << 28
#: Bytes of text worked on together; the arrays take some sixty times as much.
_BLOCK_BYTES = 1 << 19
_RUNS_AT_ONCE = 4_000_000
_PHRASES_AT_ONCE = 1_500_000
#: Rows, or packed counters of one row, that a task hands over together.
_SENT_AT_ONCE = 1 << 17

# Letters A-Z in lower case, tabs as spaces, and every mark that ends a piece as a full stop.
_ENDS = b".,;:!?\n\v\f\r"
_FOLD = bytes.maketrans(UPPER.encode() + b"\t" + _ENDS, UPPER.lower().encode() + b" " + b"." * len(_ENDS))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _segments(text: bytes) -> Iterator[tuple[bytes, int]]:
    """A folded text in parts of bounded size, cut between words, with single spaces.

    Each part begins with the last words of the one before, so that no run is
    cut; the number says how many bytes they take.
    """
    at, carried = 0, b""
    while at >= 0:
        end = text.find(b" ", at + _BLOCK_BYTES)
        part = b" ".join((carried + (text[at:end] if end >= 0 else text[at:])).split())
        yield part, len(carried)
        carried = b" ".join(part.rsplit(b" ", LONGEST - 1)[1 - LONGEST :])
        at = end


class Block:
    """The words of some text parts, with a hash for every run of them.

    ``parts`` has the language, the text part and the length of what was seen before.
    """

    def __init__(self, parts: list[tuple[str, bytes, int]]):
        self.text = b".".join([*(p for _, p, _ in parts), b""])
        data = np.frombuffer(self.text, np.uint8)
        word = np.append(False, (data != 32) & (data != 46))
        self.starts = np.flatnonzero(word[1:] & ~word[:-1])
        self.ends = np.flatnonzero(word & ~np.append(word[1:], False))
        self.piece = np.cumsum(data == 46)[self.starts]
        begins = np.cumsum([0, *(len(p) + 1 for _, p, _ in parts)])[:-1]
        self.part = np.searchsorted(begins, self.starts, "right") - 1
        self.new = self.ends > (begins + [seen for *_, seen in parts])[self.part]
        self.languages = [lang for lang, *_ in parts]
        salts = {lang: int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in set(self.languages)}
        self.salt = np.array([salts[lang] for lang in self.languages], np.uint64)[self.part]
        # sums of bytes times powers: the difference of two sums, scaled back to its start, hashes what is between
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data))))
        self.scale = _powers(_INVERSE, len(data))[self.starts]

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words within a piece that was not seen before."""
        n = max(0, len(self.starts) - length + 1)
        inside = (self.piece[:n] == self.piece[length - 1 :]) & self.new[length - 1 :]
        first = np.flatnonzero(inside)
        hashes = (self.sums[self.ends[first + length - 1]] - self.sums[self.starts[first]]) * self.scale[first]
        return first, _mix(hashes + self.salt[first])

    def phrase(self, first: int, length: int) -> bytes:
        return self.text[self.starts[first] : self.ends[first + length - 1]]

    def phrases(self, first: np.ndarray, length: int) -> pa.Array:
        """The runs of ``length`` words that begin at the words ``first``."""
        starts = self.starts[first]
        sizes = self.ends[first + length - 1] - starts
        offsets = np.append(0, np.cumsum(sizes))
        at = np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        data = np.frombuffer(self.text, np.uint8)[at]
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for languages, texts in text_slices(batches, key="lang", size=_BLOCK_BYTES):
        held: list[tuple[str, bytes, int]] = []
        size = 0
        for lang, text in zip(languages, texts, strict=True):
            for part, seen in _segments(text.translate(_FOLD)):
                if held and size + len(part) > 2 * _BLOCK_BYTES:
                    yield Block(held)
                    held, size = [], 0
                held.append((lang, part, seen))
                size += len(part)
        yield Block(held)


def _places(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Partition of each hash in the upper 32 bits, its number within the partition below."""
    low = hashes & np.uint64(0xFFFFFFFF)
    return ((hashes >> np.uint64(32)) * np.uint64(parts)) & np.uint64(0xFFFFFFFF00000000) | low


def _added(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


class Summary:
    """Misra-Gries counters of one partition: what occurs ``threshold`` times or more is never lost.

    All counters are lowered together once there are more than ``counters``.
    If they would lose ``threshold`` in total, more counters are kept instead;
    this needs over ``counters * threshold`` occurrences.
    """

    def __init__(self, threshold: int, counters: int):
        self.threshold, self.counters, self.lowered = threshold, counters, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > self.counters:
            self.merge()

    def merge(self) -> None:
        keys, counts = zip((self.keys, self.counts), *self.waiting, strict=True)
        self.keys, self.counts = _added(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
        self.waiting, self.n_waiting = [], 0
        while len(self.keys) > self.counters:
            by = int(np.partition(self.counts, -self.counters - 1)[-self.counters - 1])
            if self.lowered + by >= self.threshold:
                self.counters *= 2
                continue
            self.lowered += by
            left = self.counts > by
            self.keys, self.counts = self.keys[left], self.counts[left] - by

    def survivors(self) -> np.ndarray:
        """Keys that may have occurred ``threshold`` times."""
        self.merge()
        return self.keys[self.counts + self.lowered >= self.threshold]


def _marked(keys: np.ndarray, share: int) -> bytes:
    """The ``share`` bits of one partition, with those of ``keys`` set."""
    bits = np.zeros(share // 8, np.uint8)
    at = (keys.astype(np.uint64) * np.uint64(share)) >> np.uint64(32)
    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
    return bits.tobytes()


class RunFilter:
    """One bit for each place of a hash; the bits of a partition lie together."""

    def __init__(self, parts: int, bits: int):
        self.parts, self.share = parts, max(1, bits // parts // 8) * 8
        self.bits = np.zeros(parts * self.share // 8, np.uint8)

    def put(self, part: int, bits: bytes) -> None:
        at = part * self.share // 8
        self.bits[at : at + self.share // 8] = np.frombuffer(bits, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        places = _places(hashes, self.parts)
        low = places & np.uint64(0xFFFFFFFF)
        bit = (places >> np.uint64(32)) * np.uint64(self.share) + ((low * np.uint64(self.share)) >> np.uint64(32))
        return (self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & np.uint8(1)).astype(bool)


def frequent_run_filter(docs: DataFrame, least: int, counters: int = COUNTERS, filter_bits: int = FILTER_BITS) -> RunFilter:
    """A filter that holds every run of up to LONGEST words that occurs ``least`` times or more in its language."""
    # a word takes two bytes with the blank after it, so a text has at most this many runs
    runs = docs.agg(F.coalesce(F.sum((F.octet_length("text") / 2 + 1) * LONGEST), F.lit(0.0))).first()[0]
    parts = int(runs // (least * counters)) + 1
    marks = RunFilter(parts, filter_bits)
    share = marks.share

    def packed(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        places = np.concatenate(hashes)
        hashes.clear()
        places.sort()
        at = np.flatnonzero(np.append(places[:1] == places[:1], places[1:] != places[:-1]))
        counts = np.diff(at, append=len(places)).astype(np.int32)
        places = places[at]
        del at
        for first in range(0, len(places), _SENT_AT_ONCE):
            some, n = places[first : first + _SENT_AT_ONCE], counts[first : first + _SENT_AT_ONCE]
            part = (some >> np.uint64(32)).astype(np.int64)
            cuts = np.flatnonzero(part[1:] != part[:-1]) + 1
            blobs = [pa.array([a.tobytes() for a in np.split(column, cuts)], pa.binary()) for column in (some.astype(np.uint32), n)]
            yield pa.RecordBatch.from_arrays([pa.array(part[np.append(0, cuts)]), *blobs], ["part", "keys", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for block in _blocks(batches):
            for length in range(1, LONGEST + 1):
                held.append(_places(block.runs(length)[1], parts))
                n += len(held[-1])
            if n > _RUNS_AT_ONCE:
                yield from packed(held)
                n = 0
        if held:
            yield from packed(held)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict[int, Summary] = {}
        for batch in batches:
            for part, keys, counts in zip(batch["part"].to_pylist(), batch["keys"], batch["counts"], strict=True):
                summary = summaries.setdefault(part, Summary(least, counters))
                summary.add(np.frombuffer(keys.as_buffer(), np.uint32), np.frombuffer(counts.as_buffer(), np.int32))
        for part, summary in summaries.items():
            bits = pa.array([_marked(summary.survivors(), share)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), bits], ["part", "bits"])

    summaries = docs.mapInArrow(summed, "part long, keys binary, counts binary").repartition(parts, "part")
    for row in summaries.mapInArrow(merged, "part long, bits binary").toLocalIterator():
        marks.put(row["part"], row["bits"])
    return marks


class Tally:
    """Exact counts of the phrases that a task has seen, found by their hashes."""

    def __init__(self):
        self.keys, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # hashes in order, and where their counts are
        self.counts = np.zeros(0, np.int64)
        self.labels: list[pa.RecordBatch] = []

    def label(self, languages: pa.Array, phrases: pa.Array, words: int) -> None:
        """Name the next places."""
        columns = [languages.cast(pa.string()), phrases.cast(pa.string()), pa.array(np.full(len(phrases), words, np.int32))]
        self.labels.append(pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words"]))

    def add(self, block: Block, length: int, first: np.ndarray, hashes: np.ndarray) -> None:
        keys, at, n = np.unique(hashes, return_index=True, return_counts=True)
        where = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[where] == keys
        known &= where < len(self.keys)
        self.counts[self.places[where[known]]] += n[known]
        words = first[at[~known]]
        places = np.arange(len(words)) + len(self.counts)
        self.label(pa.array(block.languages, pa.string()).take(pa.array(block.part[words])), block.phrases(words, length), length)
        self.counts = np.append(self.counts, n[~known])
        self.keys, self.places = np.insert(self.keys, where[~known], keys[~known]), np.insert(self.places, where[~known], places)

    def rows(self) -> list[pa.RecordBatch]:
        if not self.labels:
            return []
        return pa.Table.from_batches(self.labels).append_column("n", pa.array(self.counts)).to_batches(_SENT_AT_ONCE)


def count_marked_runs(docs: DataFrame, marks: RunFilter) -> DataFrame:
    """``lang, phrase, words, n`` of every run in the filter, and of all words of a language under ``words`` 0.

    A frequent run is in nearly every part of the texts, and each task sends its
    count once.  So there is one task for each core, however many parts there are.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, totals = Tally(), Counter()
        for block in _blocks(batches):
            for part, n in enumerate(np.bincount(block.part[block.new], minlength=len(block.languages)).tolist()):
                totals[block.languages[part]] += n
            for length in range(1, LONGEST + 1):
                first, hashes = block.runs(length)
                marked = marks.holds(hashes)
                tally.add(block, length, first[marked], hashes[marked])
            if len(tally.counts) > _PHRASES_AT_ONCE:
                yield from tally.rows()
                tally = Tally()
        tally.label(pa.array([*totals], pa.string()), pa.array([b""] * len(totals), pa.binary()), 0)
        tally.counts = np.append(tally.counts, [*totals.values()]).astype(np.int64)
        yield from tally.rows()

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    counts = docs.coalesce(tasks).mapInArrow(counted, "lang string, phrase string, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def mine_collocations(
    docs: DataFrame, least: int = 30, top: int | None = 2000, absorbed_percent: int = 80,
    counters: int = COUNTERS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Phrases of two to four words by how firmly they hold together, for each language.

    ``docs`` has ``text`` and ``lang``; other columns are ignored.  A null text
    counts as empty, a null language as ``und``, and repeated rows count each
    time.  Words are split at spaces and tabs after A-Z is lower-cased, and no
    phrase crosses a punctuation mark or line end.

    A phrase that occurs ``a`` times, ``least`` at the least, is cut in two at
    the place where ``score = floor(2000000 * a / (l + r))`` is lowest, ``l``
    and ``r`` being how often its two parts occur.  It is left out if a longer
    such phrase around it occurs at least ``absorbed_percent`` as often.
    Returns ``lang, rank, phrase, a, l, r, n, score`` of the first ``top``
    phrases of each language (None: all of them), where ``n`` counts all of its
    words.  Counts are exact but for clashes of 64-bit hashes within one block
    of text.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    counts, _ = save_counted(count_marked_runs(docs, frequent_run_filter(docs, least, counters, filter_bits)), "run-counts")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("all_words"))
    known, rows = save_counted(counts.where((F.col("words") > 0) & (F.col("n") >= least)), "frequent-runs")
    phrases = known.where("words > 1")

    def count_of(column: str, name: str) -> DataFrame:
        return broadcast_small(known.select("lang", F.col("phrase").alias(column), F.col("n").alias(name)), rows)

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - words)").alias("tail"),
    )
    scored = cuts.join(count_of("head", "l"), ["lang", "head"]).join(count_of("tail", "r"), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1),"
        " p -> array_join(slice(split(phrase, ' '), p, s), ' '))))"
    )
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    absorbed = F.coalesce(F.col("longer") * 100 >= F.col("a") * absorbed_percent, F.lit(False))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(~absorbed).select("lang", "phrase", "a", "cut.*")
    ranked = kept.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    languages = totals.count()
    return ranked.join(broadcast_small(totals, languages), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("all_words").alias("n"), F.col("score").cast("long").alias("score")
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language of ``documents``."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
