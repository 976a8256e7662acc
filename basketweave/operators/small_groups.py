"""Frequent itemsets of many small groups of baskets, such as one group for each delivered file.

Level by level, every group adds candidates that all tasks need, so thousands
of groups cost far more than their baskets do.  Here the baskets of each small
group are brought together instead, and a task mines many groups at once, from
single items to the longest itemsets.  An itemset grows by a later item of the
baskets that hold it, and only as long as it is frequent in its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketweave.operators.levels import COUNT, ITEMS, ITEMSET, SUPPORT, Thresholds, maybe_broadcast
from basketweave.operators.walks import gathered, item_places

#: A group of at most this many baskets is small.
GROUP_BASKETS = 10_000
#: Steps from an item to a later one of its basket that are taken together.
_STEPS = 1 << 21

_NUMBER = "_number"


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches of a task, which are in order of their groups, in tables that cut no group."""
    held = None
    for table in gathered(batches):
        table = table if held is None else pa.concat_tables([held, table])
        last = int(np.searchsorted(table[_NUMBER].to_numpy(), table[_NUMBER][-1].as_py()))
        if last:
            yield table.slice(0, last).combine_chunks()
        held = table.slice(last)
    if held is not None:
        yield held.combine_chunks()


def grown_itemsets(baskets: pa.Table, largest: int | None = None) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    """For each itemset a row of its group, its items and its count; every frequent itemset of the groups comes once."""
    flat, row = item_places(baskets, ITEMS)
    names = flat.unique()
    names = names.take(pc.sort_indices(names))
    group_rows, group = np.unique(baskets[_NUMBER].to_numpy(), return_index=True, return_inverse=True)[1:]
    least = baskets["threshold"].to_numpy()[group_rows]
    # an item of one group is another item than the same one of the next group
    places = pc.index_in(flat, value_set=names).to_numpy(zero_copy_only=False)
    keys, item, counts = np.unique(group[row] * len(names) + places, return_inverse=True, return_counts=True)
    enough = counts >= least[keys // max(1, len(names))]
    kept = enough[item]
    row, item = row[kept], (np.cumsum(enough) - 1)[item[kept]]
    keys, counts = keys[enough], counts[enough]
    n_items = len(keys)
    if not n_items:
        return
    of_group, name = keys // len(names), keys % len(names)
    ends = np.searchsorted(row, row, side="right")

    def found(sets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        offsets = np.arange(0, sets.size + 1, sets.shape[1], dtype=np.int32)
        return group_rows[of_group[sets[:, 0]]], pa.ListArray.from_arrays(pa.array(offsets), names.take(pa.array(name[sets.ravel()]))), counts

    def grow(sets: np.ndarray, at: np.ndarray, of: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
        """Longer itemsets; ``at`` is where a basket has the last item of its itemset ``of``, in order of itemsets."""
        after = ends[at] - at - 1
        at, of, after = at[after > 0], of[after > 0], after[after > 0]
        total = np.cumsum(after)
        first = 0
        while first < len(at):
            done = total[first - 1] if first else 0
            # all baskets of an itemset stay together, so that its counts are whole
            last = int(np.searchsorted(total, done + _STEPS, side="right"))
            last = int(np.searchsorted(of, of[last])) if last < len(at) else last
            last = last if last > first else int(np.searchsorted(of, of[first], side="right"))
            n = after[first:last]
            to = np.repeat(at[first:last] + 1 - (total[first:last] - n - done), n)
            to += np.arange(len(to))
            keys, which, counts = np.unique(np.repeat(of[first:last], n) * n_items + item[to], return_inverse=True, return_counts=True)
            enough = counts >= least[of_group[keys % n_items]]
            keys, counts = keys[enough], counts[enough]
            if len(keys):
                longer = np.column_stack([sets[keys // n_items], keys % n_items])
                yield found(longer, counts)
                if longer.shape[1] != largest:
                    to, which = to[enough[which]], (np.cumsum(enough) - 1)[which[enough[which]]]
                    order = np.argsort(which, kind="stable")
                    yield from grow(longer, to[order], which[order])
            first = last

    single = np.arange(n_items).reshape(-1, 1)
    yield found(single, counts)
    if largest != 1:
        order = np.argsort(item, kind="stable")
        yield from grow(single, order, item[order])


def small_group_itemsets(baskets: DataFrame, thresholds: Thresholds, max_size: int | None = None) -> DataFrame:
    """``(group..., itemset, support_count, support)`` of the groups of at most GROUP_BASKETS baskets."""
    g = thresholds.group_cols
    small = thresholds.table.where((F.col("baskets") <= GROUP_BASKETS) & (F.col("baskets") >= F.col("threshold")))
    numbered = small.select(*g, "baskets", "threshold", F.monotonically_increasing_id().alias(_NUMBER))
    together = (
        baskets.join(maybe_broadcast(numbered, thresholds.groups), g)
        .select(*g, "baskets", "threshold", _NUMBER, ITEMS).repartition(_NUMBER).sortWithinPartitions(_NUMBER)
    )

    def mined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            for rows, itemsets, counts in grown_itemsets(table, max_size):
                groups = table.select([*g, "baskets"]).take(pa.array(rows))
                yield from pa.table([*groups.columns, itemsets, pa.array(counts, pa.int64())], names=[*g, "baskets", ITEMSET, COUNT]).to_batches()

    found = [T.StructField("baskets", T.LongType()), T.StructField(ITEMSET, T.ArrayType(T.StringType())), T.StructField(COUNT, T.LongType())]
    schema = T.StructType([*(baskets.schema[c] for c in g), *found])
    support = F.col(COUNT).cast("double") / F.col("baskets").cast("double")
    return together.mapInArrow(mined, schema).select(*g, ITEMSET, COUNT, support.alias(SUPPORT))
