"""Find licence notices by phrases and by set similarity to known notices.

A block of words in a row, over any line ends, matches a notice if it is at most
a quarter longer than the notice and holds at least 90% of its distinct words.
Every block of a text counts, at whatever word it starts, and is reported.  The join is exact: the notices' words are ordered by how many
documents hold them, rarest first, so a matching block must hold one of a
notice's first few words (prefix filter), must be long enough (length filter),
and after the rarest shared word must still be able to reach the threshold
(positional filter).  Only for notices that a text as a whole matches are its
blocks looked at.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.batches import text_slices
from basketweave.sources.tables import read_table

MIN_CONTAINMENT = 0.9
#: Words of a block for each word of the notice; words scattered further apart are no notice.
BLOCK_LENGTH = 1.25

PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Usual notices of common licences, by label.
NOTICES = {
    "agpl": ["licensed under the gnu affero general public license"],
    "apache": [
        "licensed under the apache license",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
    ],
    "bsd": [
        "released under the bsd license",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ],
    "cc-by-nc": ["licensed under cc by nc", "licensed under a creative commons attribution noncommercial license"],
    "cc-by-sa": ["licensed under cc by sa", "licensed under a creative commons attribution sharealike license"],
    "cc0": ["dedicated to the public domain under cc0"],
    "gpl": [
        "this work is licensed under the gnu general public license",
        "you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["licensed under the gnu lesser general public license"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["this source code form is subject to the terms of the mozilla public license"],
}

# A-Z become a-z; bytes of digits, letters and non-ASCII characters stay; all others part words
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Word index and label of every place where a phrase stands."""
    joined, found = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        at, word, counted = joined.find(b" " + phrase + b" "), 0, 0
        while at >= 0:
            word, counted = word + joined.count(b" ", counted, at), at
            found.append((word, label))
            at = joined.find(b" " + phrase + b" ", at + 1)
    return found


class NoticeIndex:
    """Notices by their rarest words."""

    def __init__(self, notices: Mapping[str, list[str]], frequency: Mapping[bytes, int], share: float = MIN_CONTAINMENT):
        self.notices, self.block_words, self.rare = [], [], defaultdict(list)
        for label, texts in notices.items():
            for text in texts:
                ordered = sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w))
                least = math.ceil(share * len(ordered) - 1e-9)
                for position, word in enumerate(ordered[: len(ordered) - least + 1]):
                    self.rare[word].append((len(self.notices), position))
                self.notices.append((label, ordered, least))
                self.block_words.append(math.ceil(BLOCK_LENGTH * len(text.split())))

    def _held(self, block: set[bytes]) -> Iterator[tuple[int, int]]:
        """Every notice that ``block`` matches, and how many of its words it holds."""
        first: dict[int, int] = {}
        for word in self.rare.keys() & block:
            for notice, position in self.rare[word]:
                first[notice] = min(position, first.get(notice, position))
        for notice, position in first.items():
            _, ordered, least = self.notices[notice]
            if len(block) >= least and len(ordered) - position >= least:
                held = sum(w in block for w in ordered[position:])
                if held >= least:
                    yield notice, held

    def matches(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        """Label and containment of every notice that ``block`` matches."""
        for notice, held in self._held(block):
            yield self.notices[notice][0], held / len(self.notices[notice][1])

    def matches_in(self, words: list[bytes]) -> Iterator[tuple[str, int, int, float]]:
        """Label, start, end and containment of every block of ``words`` that matches a notice."""
        for notice, _ in self._held(set(words)):
            label, ordered, least = self.notices[notice]
            for start, end, held in matching_blocks(words, set(ordered), self.block_words[notice], least):
                yield label, start, end, held / len(ordered)


def matching_blocks(words: list[bytes], wanted: set[bytes], size: int, least: int) -> list[tuple[int, int, int]]:
    """``start, end, held`` of the blocks of up to ``size`` words that hold ``least`` different ones of ``wanted``.

    Blocks are as short as their words allow; overlapping ones are joined, and
    ``held`` is the most that one of them holds.
    """
    last: dict[bytes, int] = {}  # the latest place of each word, earliest first
    blocks: list[tuple[int, int, int]] = []
    for at, word in enumerate(words):
        if word in wanted:
            last.pop(word, None)
            last[word] = at
            while (start := last[oldest := next(iter(last))]) <= at - size:
                del last[oldest]
            held = len(last)
            if held >= least:
                while blocks and start < blocks[-1][1]:
                    start, held = min(start, blocks[-1][0]), max(held, blocks.pop()[2])
                blocks.append((start, at + 1, held))
    return blocks


def notice_word_frequency(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES) -> dict[bytes, int]:
    """How many rows of ``docs`` hold each word of the notices; at most a few hundred words."""
    wanted = {w for texts in notices.values() for t in texts for w in t.encode().split()}

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, texts in text_slices(batches):
            for t in texts:
                counts.update(wanted.intersection(t.translate(_WORD_BYTES).split()))
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    rows = docs.select("doc_id", "text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {bytes(r["word"]): r["n"] for r in rows}


def scan_licenses(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, share: float = MIN_CONTAINMENT) -> DataFrame:
    """Phrases and notices in every row's text.

    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest word index of a place, or null),
    ``base_labels`` and ``labels`` (with those of matching notices), ``score``
    (the highest containment found, 1 for a phrase, 0 for nothing), and
    ``blocks`` (every block that matches a notice, as ``label:start:end`` in
    words, joined by commas).
    Null and empty texts have no words.  Repeated rows are treated alike.
    """
    frequency = notice_word_frequency(docs, notices)
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, blocks string"

    def scan(index: NoticeIndex, text: bytes) -> tuple:
        words = text.translate(_WORD_BYTES).split()
        places = phrase_places(words)
        best = {label: 1.0 for _, label in places}
        base = ",".join(sorted(best))
        blocks = set()
        if not index.rare.keys().isdisjoint(words):
            for label, start, end, held in index.matches_in(words):
                best[label] = max(held, best.get(label, 0.0))
                blocks.add((start, end, label))
        starts = [at for at, _ in places]
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None), base, ",".join(sorted(best)),
            max(best.values(), default=0.0), ",".join(f"{label}:{start}:{end}" for start, end, label in sorted(blocks)),
        )

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = NoticeIndex(notices, frequency, share)
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.string()]
        names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"]
        for ids, texts in text_slices(batches):
            columns = zip(*(scan(index, t) for t in texts), strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scanned, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every row of ``documents``."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
