"""Pairs and itemsets found in many baskets at once, with items as numbers.

A task takes its baskets a few ten thousand at a time, as Arrow columns, and
works on whole arrays of items.  The itemsets looked for are kept as a tree of
their prefixes, and a basket only follows branches that exist, so no basket is
ever tested against every itemset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Baskets and bytes worked on together, and steps taken together.
BASKETS = 1 << 16
_BYTES = 32 << 20
_STEPS = 1 << 22


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task in tables of bounded size."""
    held, rows, size = [], 0, 0
    for batch in batches:
        held.append(batch)
        rows, size = rows + batch.num_rows, size + batch.nbytes
        if rows >= BASKETS or size >= _BYTES:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows, size = [], 0, 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table[name].combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _spread(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All items of the lists, and the number of the list that each is from."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    return lists.flatten(), np.repeat(np.arange(len(lists)), lengths)


def item_places(baskets: pa.Table, items: str) -> tuple[pa.Array, np.ndarray]:
    """All items of the baskets, and the number of the basket that each is from."""
    return _spread(_column(baskets, items))


def _ends(row: np.ndarray) -> np.ndarray:
    """For each item the place where its basket ends."""
    return np.searchsorted(row, row, side="right")


def _codes(values: pa.Array, known: pa.Array) -> np.ndarray:
    """Each value's place in ``known``, or -1."""
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)


class PrefixTree:
    """Itemsets of one size, each with the values of its group columns, as a tree of prefixes."""

    def __init__(self, wanted: pa.Table, groups: list[str], itemset: str, size: int):
        self.groups, self.size = groups, size
        items = _column(wanted, itemset).flatten()
        self.items = items.unique()
        members = _codes(items, self.items).reshape(-1, size)
        self.values = [_column(wanted, g).unique() for g in groups]
        columns = [_codes(_column(wanted, g), v) for g, v in zip(groups, self.values, strict=True)]
        self.widths = [len(v) for v in self.values] + [len(self.items)] * size
        self.keys: list[np.ndarray] = []
        node = np.zeros(len(members), np.int64)
        for codes, width in zip([*columns, *members.T], self.widths, strict=True):
            keys, node = np.unique(node * width + codes, return_inverse=True)
            self.keys.append(keys)
        # the itemset that each leaf stands for
        self.leaves = np.zeros(len(self.keys[-1]), np.int64)
        self.leaves[node] = np.arange(len(node))

    def step(self, depth: int, node: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the steps from ``node`` over ``codes`` exist, and where they lead."""
        keys = self.keys[depth]
        if not len(keys):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        wanted = node * self.widths[depth] + codes
        to = np.searchsorted(keys, wanted)
        to[to == len(keys)] = 0
        there = np.flatnonzero((keys[to] == wanted) & (node >= 0) & (codes >= 0))
        return there, to[there]

    def _starts(self, baskets: pa.Table, items: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """All items, the basket and code of each, and the node that each basket's group leads to."""
        root = np.zeros(baskets.num_rows, np.int64)
        for depth, (name, values) in enumerate(zip(self.groups, self.values, strict=True)):
            there, to = self.step(depth, root, _codes(_column(baskets, name), values))
            root = np.full(len(root), -1)
            root[there] = to
        flat, row = _spread(_column(baskets, items))
        return flat, row, _codes(flat, self.items), root

    def cut(self, baskets: pa.Table, items: str, least: int) -> tuple[pa.Array, pa.Array]:
        """Baskets cut down to the single items of this tree: those with ``least`` items left, and the items."""
        flat, row, codes, root = self._starts(baskets, items)
        kept = self.step(len(self.groups), root[row], codes)[0]
        sizes = np.bincount(row[kept], minlength=baskets.num_rows)
        enough = sizes >= least
        kept = kept[enough[row[kept]]]
        offsets = np.concatenate([[0], np.cumsum(sizes[enough])]).astype(np.int32)
        return pa.array(np.flatnonzero(enough)), pa.ListArray.from_arrays(pa.array(offsets), flat.take(pa.array(kept)))

    def found(self, baskets: pa.Table, items: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of baskets, and beside each the number of a wanted itemset that it holds."""
        if not len(self.leaves):
            return
        _, row, codes, root = self._starts(baskets, items)
        kept = codes >= 0
        codes, row = codes[kept], row[kept]
        ends = _ends(row)
        at, node = self.step(len(self.groups), root[row], codes)

        def walk(at: np.ndarray, node: np.ndarray, taken: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if taken == self.size:
                yield row[at], self.leaves[node]
                return
            after = ends[at] - at - 1
            enough = after >= self.size - taken
            at, node, after = at[enough], node[enough], after[enough]
            total = np.cumsum(after)
            first = 0
            while first < len(at):
                done = total[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(total, done + _STEPS, side="right")))
                n = after[first:last]
                start = np.repeat(at[first:last] + 1 - (total[first:last] - n - done), n)
                following = start + np.arange(len(start))
                there, to = self.step(len(self.groups) + taken, np.repeat(node[first:last], n), codes[following])
                yield from walk(following[there], to, taken + 1)
                first = last

        yield from walk(at, node, 1)


def count_pairs(baskets: pa.Table, groups: list[str], items: str) -> Iterator[tuple[pa.Table, pa.Array, np.ndarray]]:
    """Group columns, pairs and in how many of the baskets each is, in parts; a pair may be in several parts."""
    flat, row = _spread(_column(baskets, items))
    names = flat.unique()
    codes = _codes(flat, names)
    group = np.zeros(baskets.num_rows, np.int64)
    for name in groups:
        column = _column(baskets, name)
        group = np.unique(group * baskets.num_rows + _codes(column, column.unique()), return_inverse=True)[1]
    of_group = np.zeros(int(group.max(initial=0)) + 1, np.int64)
    of_group[group] = np.arange(len(group))
    width = len(names)
    ends, at, lag = _ends(row), np.arange(len(row)), 1
    held, n = [], 0

    def counted() -> tuple[pa.Table, pa.Array, np.ndarray]:
        keys = np.concatenate(held)
        if len(of_group) * width * width <= _STEPS:
            counts = np.bincount(keys)
            keys = np.flatnonzero(counts)
            counts = counts[keys]
        else:
            keys, counts = np.unique(keys, return_counts=True)
        both = np.stack([keys // width % width, keys % width], 1).ravel()
        pairs = pa.ListArray.from_arrays(pa.array(np.arange(0, len(both) + 1, 2, dtype=np.int32)), names.take(pa.array(both)))
        return baskets.select(groups).take(pa.array(of_group[keys // width // width])), pairs, counts

    while True:
        at = at[at + lag < ends[at]]
        if not len(at):
            break
        held.append((group[row[at]] * width + codes[at]) * width + codes[at + lag])
        n += len(at)
        lag += 1
        if n > _STEPS:
            yield counted()
            held, n = [], 0
    if held:
        yield counted()
