"""Reading Arrow batches of texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterator[pa.RecordBatch], key: str = "doc_id", text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Keys and UTF-8 texts, some rows at a time: up to ``size`` bytes, or one row if it is longer.

    A null text counts as empty.
    """
    keys, texts, held = [], [], 0
    for batch in batches:
        binary = batch.column(text).cast(pa.large_binary())
        for k, t in zip(batch.column(key).to_pylist(), binary, strict=True):
            raw = t.as_py() or b""
            if keys and held + len(raw) > size:
                yield keys, texts
                keys, texts, held = [], [], 0
            keys.append(k)
            texts.append(raw)
            held += len(raw)
    if keys:
        yield keys, texts
