"""Sampled SentencePiece segmentations that decode to the exact text.

Instead of the one best segmentation, each piece of text is cut at random in
proportion to the product of its pieces' weights: a forward pass sums the
weights of all ways to reach each byte, then pieces are drawn backwards.  The
draws are seeded by the row's key, so a row always gets the same pieces.
Bytes without a piece of their own use the vocabulary's byte pieces, so
decoding returns every text unchanged.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: A word with the spaces before it; a model's pieces must not cross from one to the next.
SPAN = re.compile(r" *[^ \n]+| +|\n")
#: Longer words are cut further, wherever no piece holds both neighbouring characters.
LONG_WORD = 16
#: Scale of a byte, equal for every segmentation, that keeps products of weights within a double.
_BYTE_SCALE = 1e3
#: After so many bytes the sums of a long word are scaled back to 1.
_RESCALE_BYTES = 32
_SLICE_BYTES = 12 << 20
_LATTICE_SPANS = 3_000


def _mix(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits of each number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _runs(data: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Lengths from 1 to ``longest``, each with a number for every run of so many bytes of ``data``.

    Up to 8 bytes the number is exact; beyond, it hashes all of them.
    """
    out = np.zeros(len(data) + 1, np.uint64)
    for length in range(1, min(longest, len(data)) + 1):
        if length > 8:
            out = (out[:-1] ^ (out[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + data[length - 1 :]
        else:
            out = (out[:-1] << np.uint64(8)) | data[length - 1 :]
        yield length, out


def _slot(runs: np.ndarray) -> np.ndarray:
    return (runs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)


@dataclass
class Vocabulary:
    """Pieces as bytes, by id, with a weight each; made on the driver and sent to the tasks."""

    pieces: list[bytes]
    byte_ids: np.ndarray
    alpha: float = 0.5
    joined: frozenset[str] = frozenset()  # neighbouring characters of all pieces, in pairs
    tables: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str, alpha: float = 0.5) -> Vocabulary:
        """Read a SentencePiece model.

        Weights follow Zipf's law on the rank of a piece, to the power
        ``alpha``: 0 draws all pieces alike, larger values favour frequent ones.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        byte_ids = np.zeros(256, np.int32)
        pieces = [b""] * len(ids)
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                byte_ids[value], pieces[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                pieces[i] = model.id_to_piece(i).replace("▁", " ").encode()
        whole = [pieces[i].decode() for i in ids if not model.is_byte(i)]
        if crossing := [p for p in whole if len(SPAN.findall(p)) > 1]:
            raise ValueError(f"pieces cross from one word to the next: {crossing[:5]}")
        self = cls(pieces, byte_ids, alpha, frozenset(p[k : k + 2] for p in whole for k in range(len(p) - 1)))
        own: dict[int, list[int]] = {}
        for i in ids:
            if not model.is_byte(i) and pieces[i]:
                own.setdefault(len(pieces[i]), []).append(i)
        for length, those in own.items():
            keys = np.concatenate([dict(_runs(np.frombuffer(pieces[i], np.uint8), length))[length] for i in those])
            order = np.argsort(keys)
            seen = np.zeros(1 << 18, bool)
            seen[_slot(keys)] = True
            weights = (np.array(those, float)[order] + 1) ** -alpha * _BYTE_SCALE**length
            self.tables[length] = keys[order], np.array(those, np.int32)[order], weights, seen
        return self

    @property
    def byte_weight(self) -> float:
        return (10.0 * len(self.pieces)) ** -self.alpha * _BYTE_SCALE

    @property
    def longest(self) -> int:
        """Bytes of the longest piece."""
        return max(self.tables, default=1)

    def spans(self, text: str) -> list[str]:
        """``text`` in parts that no piece crosses."""
        out = []
        for word in SPAN.findall(text):
            if len(word) <= LONG_WORD:
                out.append(word)
                continue
            cuts = [k for k in range(1, len(word)) if word[k - 1 : k + 1] not in self.joined]
            out += [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]
        return out


class Lattice:
    """All segmentations of some distinct spans, ready to draw from."""

    def __init__(self, vocabulary: Vocabulary, spans: list[bytes]):
        lengths = np.fromiter(map(len, spans), np.int64, len(spans))
        data = np.frombuffer(b"".join(spans), np.uint8)
        self.ends = np.cumsum(lengths) + np.arange(1, len(spans) + 1) - 1  # node after a span's last byte
        self.starts = self.ends - lengths
        node = np.arange(len(data)) + np.repeat(np.arange(len(spans)), lengths)  # node before each byte
        left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))  # bytes to the span's end
        froms, tos, ids, weights = [node], [node + 1], [vocabulary.byte_ids[data]], [np.full(len(data), vocabulary.byte_weight)]
        for length, runs in _runs(data, vocabulary.longest):
            if length not in vocabulary.tables:
                continue
            keys, own, own_weights, seen = vocabulary.tables[length]
            at = np.flatnonzero(seen[_slot(runs)] & (left[: len(runs)] >= length))
            found = np.minimum(np.searchsorted(keys, runs[at]), len(keys) - 1)
            real = keys[found] == runs[at]
            at, found = at[real], found[real]
            froms.append(node[at])
            tos.append(node[at] + length)
            ids.append(own[found])
            weights.append(own_weights[found])
        start, end, self.ids, weight = map(np.concatenate, (froms, tos, ids, weights))
        # forward: nodes as far from their span's start are summed together
        first = np.zeros(len(data) + len(spans), np.int64)
        first[self.starts] = self.starts
        first = np.maximum.accumulate(first)
        order = np.argsort((end - first[end]).astype(np.uint8 if (lengths < 256).all() else np.int64), kind="stable")
        steps = np.searchsorted((end - first[end])[order], np.arange(1, int(lengths.max(initial=0)) + 2))
        total = np.zeros(len(first))
        total[self.starts] = 1.0
        share = np.empty(len(end))
        for done, (a, b) in enumerate(zip(steps[:-1], steps[1:]), 1):
            these = order[a:b]
            ways = total[start[these]] * weight[these]
            np.add.at(total, end[these], ways)
            share[these] = ways / total[end[these]]
            if done % _RESCALE_BYTES == 0:
                # the next pieces start at most a piece's length back
                last = self.starts[lengths > done] + done
                scale = total[last]
                for back in range(min(vocabulary.longest, done + 1)):
                    total[last - back] /= scale
        # backward: the pieces that end at a node, likeliest first, with their summed shares
        order = np.argsort(end - 0.5 * share, kind="stable")
        self.start, self.ids, end, share = start[order], self.ids[order], end[order], share[order]
        summed = np.cumsum(share)
        opens = np.flatnonzero(np.diff(end, prepend=-1))
        self.first = np.zeros(len(total), np.int64)
        self.first[end[opens]] = opens
        self.limit = summed - np.repeat(summed[opens] - share[opens], np.diff(np.append(opens, len(end))))
        self.limit[np.append(opens[1:], len(end)) - 1] = 2.0

    def sample(self, spans: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of each of ``spans`` (indexes), one after the other, and how many each has."""
        node, active, drawn = self.ends[spans], np.arange(len(spans)), []
        counts = np.zeros(len(spans), np.int64)
        while len(active):
            uniform = (_mix(seeds[active] + np.uint64(len(drawn) + 1)) >> np.uint64(12)) / 2.0**52
            arc = self.first[node]
            missed = np.flatnonzero(self.limit[arc] <= uniform)
            while len(missed):
                arc[missed] += 1
                missed = missed[self.limit[arc[missed]] <= uniform[missed]]
            drawn.append((active, self.ids[arc]))
            counts[active] += 1
            node = self.start[arc]
            more = node > self.starts[spans[active]]
            node, active = node[more], active[more]
        last, out = np.cumsum(counts) - 1, np.empty(int(counts.sum()), np.int32)
        for step, (those, ids) in enumerate(drawn):
            out[last[those] - step] = ids
        return out, counts


def encode_texts(vocabulary: Vocabulary, keys: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Sampled piece ids of all ``texts``, one after the other, and how many each text has."""
    index: dict[str, int] = {}
    occurrences, sizes = [], []
    for text in texts:
        spans = vocabulary.spans(text.decode())
        occurrences += [index.setdefault(s, len(index)) for s in spans]
        sizes.append(len(spans))
    if not occurrences:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    sizes = np.array(sizes)
    bounds = np.append(0, np.cumsum(sizes))
    place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    seeds = _mix(np.repeat(_mix(keys.astype(np.int64).view(np.uint64)), sizes) + place.astype(np.uint64))
    # each span's lattice is built once for all its places, some thousand at a time to stay in the cache
    spans, occurrences = [s.encode() for s in index], np.array(occurrences)
    by_span = np.argsort(occurrences, kind="stable")
    counts, drawn = np.zeros(len(occurrences), np.int64), []
    for at in range(0, len(spans), _LATTICE_SPANS):
        a, b = np.searchsorted(occurrences, [at, at + _LATTICE_SPANS], sorter=by_span)
        these = by_span[a:b]
        ids, counts[these] = Lattice(vocabulary, spans[at : at + _LATTICE_SPANS]).sample(occurrences[these] - at, seeds[these])
        drawn.append((these, ids))
    ends = np.cumsum(counts)
    out = np.empty(int(ends[-1]), np.int32)
    for these, ids in drawn:
        n = counts[these]
        out[np.arange(len(ids)) + np.repeat(ends[these] - np.cumsum(n), n)] = ids
    return out, np.diff(np.append(0, ends)[bounds])


def encode_documents(docs: DataFrame, model_path: str, alpha: float = 0.5) -> DataFrame:
    """``doc_id, pieces`` (array of piece ids) of every row.

    A null or empty text has no pieces.  Rows with equal ``doc_id`` and text
    get equal pieces; equal texts under other ids are cut anew.
    """
    vocabulary = Vocabulary.load(model_path, alpha)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches, size=_SLICE_BYTES):
            pieces, counts = encode_texts(vocabulary, np.array([i or 0 for i in ids], np.int64), texts)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(pieces))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], ["doc_id", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, pieces, text``, with the exact texts that :func:`encode_documents` cut; a null array gives a null text."""
    pieces = Vocabulary.load(model_path).pieces

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_bytes = pa.array(pieces, pa.large_binary())
        for batch in batches:
            rows = batch.column("pieces")
            # the bytes of all pieces, one after the other, are the texts; only their ends are left to find
            taken = own_bytes.take(rows.values)
            _, ends, data = taken.buffers()
            ends = np.frombuffer(ends, np.int64)[: len(taken) + 1] if len(taken) else np.zeros(1, np.int64)
            texts = pa.LargeStringArray.from_buffers(len(rows), pa.py_buffer(ends[rows.offsets.to_numpy()]), data)
            texts = pc.if_else(rows.is_valid(), texts, None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows, texts], ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decoded, "doc_id long, pieces array<int>, text string")


def model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sampled segmentation of every row of ``documents``, with a digest of the text that it decodes to."""
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), model_path())
    decoded = decode_pieces(encoded, model_path())
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))
