"""Itemsets of many small groups of baskets against a plain search, and that no job is needed for each level."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from basketweave.operators import miners, small_groups
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.session import LevelStore


class Names(LevelStore):
    """Remembers which tables were kept."""

    def __init__(self):
        super().__init__()
        self.names = []

    def save(self, df, name="table"):
        self.names.append(name)
        return super().save(df, name)


def made_up_baskets(groups=60):
    rng = random.Random(8)
    rows = [(n % groups, sorted(i for i in "aäbcdefg" if rng.random() < 0.5)) for n in range(groups * 20)]
    return [*rows, *((0, ["a", "b", "g"]) for _ in range(50)), (None, ["a"]), (None, ["a"])]


def itemsets_of(rows, least, largest=8):
    baskets, counts = Counter(g for g, items in rows if items), defaultdict(int)
    for g, items in rows:
        for size in range(1, min(largest, len(items)) + 1):
            for found in combinations(items, size):
                counts[g, found] += 1
    return {(*key, n, n / baskets[key[0]]) for key, n in counts.items() if n >= least and key[0] is not None}


@pytest.mark.parametrize(("small", "largest"), [(10_000, None), (40, None), (40, 2)])
def test_itemsets_of_many_groups(spark, monkeypatch, small, largest):
    for module in (miners, small_groups):
        monkeypatch.setattr(module, "GROUP_BASKETS", small)
    rows, store = made_up_baskets(), Names()
    baskets = spark.createDataFrame(rows, "g long, items array<string>")
    mined = mine_frequent_itemsets(baskets, 5, group_cols=["g"], store=store, max_size=largest).collect()
    got = [(r["g"], tuple(r["itemset"]), r["support_count"], r["support"]) for r in mined]
    assert len(got) == len(set(got)) and set(got) == itemsets_of(rows, 5, largest or 8)
    if small == 10_000:
        assert store.names == ["baskets", "thresholds", "small-groups"]


@pytest.mark.parametrize("steps", [1, 50, 1 << 21])
def test_itemsets_grow_in_parts(monkeypatch, steps):
    monkeypatch.setattr(small_groups, "_STEPS", steps)
    rows = sorted((row for row in made_up_baskets(6) if row[0] is not None), key=lambda row: row[0])
    columns = {"_number": [g for g, _ in rows], "items": [items for _, items in rows], "threshold": [5] * len(rows)}
    got = [
        (rows[at][0], tuple(itemset), n)
        for places, itemsets, counts in small_groups.grown_itemsets(pa.table(columns))
        for at, itemset, n in zip(places, itemsets.to_pylist(), counts, strict=True)
    ]
    assert len(got) == len(set(got)) and set(got) == {row[:3] for row in itemsets_of(rows, 5)}


def test_groups_are_not_cut(monkeypatch):
    monkeypatch.setattr("basketweave.operators.walks.BASKETS", 2)
    batches = pa.table({"_number": [1, 1, 1, 4, 5, 5, 5, 5, 6]}).to_batches(max_chunksize=1)
    assert [t["_number"].to_pylist() for t in small_groups.whole_groups(iter(batches))] == [[1, 1, 1], [4], [5, 5, 5, 5], [6]]
