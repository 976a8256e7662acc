"""Remove byte strings that already stand earlier in the corpus.

A byte goes if it lies in a 100-byte string that also starts earlier: in a
document with a smaller id, or earlier in the same one.

The search sorts hashes of sampled segments outside memory, not whole suffixes.
The sampled positions are local minima: of every 100-byte window, the
position of its smallest 32-byte gram.  Equal windows have equal smallest
grams, so windows fall into segments that share one sampled position.  Spark's
spilling sort brings equal segments together, ordered by document and start;
all windows of a later equal segment are repeats.  Segments that share the
sampled gram but not all bytes are common prefixes that end within the segment;
only the first of each kind is compared again, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.llm.text import broadcast_small
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

MATCH = 100
GRAM = 32
#: Broadcast the segments to compare again only up to this many; beyond, they are joined by shuffle.
BROADCAST_SEGMENTS = 3_000_000
_CHUNK = 8 << 20
_POSITION = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
_KEYED = "gram long, whole long, doc_id long, start long, n long, known boolean"


def _stir(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(30))) * _MULTIPLIER


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from each position, by doubling."""
    out, length = _BYTE_CODES[data], 1
    while length < GRAM:
        out = _stir(out[:-length]) + out[length:]
        length *= 2
    return _stir(_stir(out))


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one smallest gram: its hash, a hash of all their bytes, first start, and number."""
    hashes = gram_hashes(data)
    inner, width = MATCH - GRAM + 1, 1
    # the leftmost smallest hash of each window, with its position in the low bits
    least = hashes & ~_POSITION | np.arange(len(hashes), dtype=np.uint64)
    while 2 * width <= inner:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (inner - width)], least[inner - width :])
    smallest = (least & _POSITION).astype(np.int64)
    start = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
    n = np.diff(np.append(start, len(smallest)))
    whole, last = n.astype(np.uint64), start + n - 1 + MATCH - GRAM
    for offset in range(0, 2 * MATCH - GRAM, GRAM):
        whole = _stir(whole) + hashes[np.minimum(start + offset, last)]
    return hashes[smallest[start]], whole, start, n


def _keyed_rows(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    """Rows to be dealt by gram; of equal ones found together only the first, the others are ``known`` repeats.

    That keeps a string common to very many documents to one row for each
    slice of text.  Known repeats are dealt evenly.
    """
    gram, whole, doc, start, n = map(np.concatenate, zip(*parts, strict=True))
    order = np.lexsort((start, doc, whole, gram))
    gram, whole, doc, start, n = (a[order] for a in (gram, whole, doc, start, n))
    opens = np.append(True, (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1]))
    first = np.maximum.accumulate(np.where(opens, np.arange(len(gram)), 0))
    known = (doc != doc[first]) | (start != start[first])
    gram = np.where(known, _stir(_stir(doc.astype(np.uint64)) + start.astype(np.uint64)), gram)
    some = opens | known
    columns = gram.view(np.int64), whole.view(np.int64), doc, start, n, known
    return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], ["gram", "whole", "doc_id", "start", "n", "known"])


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, texts in text_slices(batches):
        parts = []
        for doc, text in zip(ids, texts, strict=True):
            for at in range(0, max(0, len(text) - MATCH + 1), _CHUNK):
                gram, whole, start, n = segments(np.frombuffer(text[at : at + _CHUNK + MATCH - 1], np.uint8))
                parts.append((gram, whole, np.full(len(gram), doc, np.int64), start + at, n))
        if parts:
            yield _keyed_rows(parts)


def _window_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of the segments in ``spans`` by the hash of its bytes."""
    for batch in batches:
        parts = []
        for doc, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            for span in spans.as_py():
                start = np.arange(span["n"])
                hashes = gram_hashes(data[span["start"] : span["start"] + span["n"] + MATCH - 1])
                window = np.zeros(len(start), np.uint64)
                for offset in (*range(0, MATCH - GRAM, GRAM), MATCH - GRAM):
                    window = _stir(window) + hashes[start + offset]
                parts.append((window, np.zeros_like(window), np.full(len(start), doc.as_py(), np.int64), start + span["start"], np.ones(len(start), np.int64)))
        if parts:
            yield _keyed_rows(parts)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows to repeats (``sure``) and to firsts that share their gram with other bytes.

    Only the last gram's first row is kept from batch to batch.
    """
    names = ["gram", "whole", "doc_id", "start", "n", "known"]
    head = np.zeros((0, 5), np.int64)  # the last row's first equal one, and the gram's first if it may still be alone
    kinds = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.column_stack([np.asarray(batch.column(c)).astype(np.int64) for c in names])
        known, rows = rows[:, 5] == 1, rows[:, :5]
        out = [(rows[known, 2:], True)]
        rows = np.concatenate([head, rows[~known]])
        if len(rows):
            carried = len(head)
            new_gram = np.append(True, rows[1:, 0] != rows[:-1, 0])
            opens = new_gram | np.append(True, rows[1:, 1] != rows[:-1, 1])
            first = np.maximum.accumulate(np.where(opens, np.arange(len(rows)), 0))
            later = ~opens & (rows[:, 2:4] != rows[first, 2:4]).any(1)
            group = np.cumsum(new_gram) - 1
            count = np.bincount(group, opens).astype(int)
            if carried:
                count[0] += kinds - 1
            mixed = opens & (count[group] > 1)
            if carried and kinds > 1:
                mixed[0] = False  # it went out with an earlier batch
            out += [(rows[later, 2:], True), (rows[mixed, 2:], False)]
            head, kinds = rows[first[-1]][None], int(count[-1])
        spans = np.concatenate([s for s, _ in out])
        sure = np.concatenate([np.full(len(s), flag) for s, flag in out])
        yield pa.RecordBatch.from_arrays([*(pa.array(spans[:, i].copy()) for i in range(3)), pa.array(sure)], ["doc_id", "start", "n", "sure"])


def _compared(keyed: DataFrame) -> DataFrame:
    ordered = keyed.repartition("gram").sortWithinPartitions("gram", "whole", "doc_id", "start")
    return ordered.mapInArrow(_compare, "doc_id long, start long, n long, sure boolean")


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, start, n``: runs of MATCH-byte windows of UTF-8 text that also start earlier in the corpus."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found, _ = save_counted(_compared(docs.mapInArrow(_segment_rows, _KEYED)), "equal-segments")
    again = found.where("not sure")
    asked = again.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    if again.count() <= BROADCAST_SEGMENTS:
        asked = F.broadcast(asked)
    windows = docs.where("text is not null").join(asked, "doc_id").select("doc_id", "text", "spans").mapInArrow(_window_rows, _KEYED)
    return found.where("sure").union(_compared(windows)).select("doc_id", "start", "n")


def _covered(size: int, spans: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes under the windows of ``spans``."""
    runs: list[list[int]] = []
    for s in sorted(spans, key=lambda s: s["start"]):
        end = min(size, s["start"] + s["n"] - 1 + MATCH)
        if runs and s["start"] <= runs[-1][1]:
            runs[-1][1] = max(end, runs[-1][1])
        else:
            runs.append([s["start"], end])
    return [(a, b) for a, b in runs]


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and a ``key`` that orders documents as their ids do and is never null.

    The id itself serves if every row has its own.  Otherwise each different
    text of an id gets a number, those without an id last.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn("key", F.col("doc_id"))
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    ordered = hashed.select("doc_id", "hash").distinct().orderBy(F.asc_nulls_last("doc_id"), "hash")
    # written out, so that a lost executor can't renumber them
    keys, n = save_counted(ordered.select(F.col("doc_id").alias("id"), F.col("hash").alias("of"), F.monotonically_increasing_id().alias("key")), "document-keys")
    matched = hashed.join(broadcast_small(keys, n), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("hash") == F.col("of")))
    return save_counted(matched.select("doc_id", "text", "key"), "numbered-documents")[0]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the bytes left) of every row.

    Strings are judged on the input, not on what is left.  A null text counts
    as empty; texts under 100 bytes lose nothing.  Rows with equal ``doc_id``
    and text count as one document and are not compared with each other.
    Different texts of one id are documents of their own, in a fixed order;
    rows without an id come after all others.
    """
    docs = _numbered(docs)
    spans = repeated_windows(docs.select(F.col("key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "key").groupBy("key").agg(F.collect_list(F.struct("start", "n")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                raw = (text.as_py() or "").encode()
                runs = _covered(len(raw), found.as_py() or [])
                edges = [0, *(edge for run in runs for edge in run), len(raw)]
                rows.append((len(raw), sum(b - a for a, b in runs), len(runs), b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = docs.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every row of ``documents`` loses to earlier text, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
