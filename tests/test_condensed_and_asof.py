"""Closed, top and frequency-ordered items and the as-of join against brute force on made-up input."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import pytest

from basketweave.operators.condensed import closed_itemsets, top_itemsets
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.plans.events import event_before_purchase
from basketweave.plans.items import frequency_ordered_baskets


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(12)
    bundle = ["x", "y", "z"]
    return [sorted({i for i in "abcdef" if rng.random() < 0.5} | set(bundle if rng.random() < 0.3 else [])) for _ in range(200)]


@pytest.fixture(scope="module")
def counts(baskets):
    return Counter(s for b in baskets for k in range(1, len(b) + 1) for s in itertools.combinations(b, k))


def table(spark, baskets):
    return spark.createDataFrame([(b,) for b in baskets], "items array<string>").repartition(3)


def test_closed_itemsets(spark, baskets, counts):
    held = sum(map(bool, baskets))
    frequent = {s: n for s, n in counts.items() if n >= 0.1 * held}
    expected = set()
    for s, n in frequent.items():
        around = [m for t, m in frequent.items() if set(s) < set(t)]
        if all(m < n for m in around):
            expected.add((s, n, not around))
    got = closed_itemsets(mine_frequent_itemsets(table(spark, baskets), 0.1)).collect()
    assert {(tuple(r["itemset"]), r["support_count"], r["maximal"]) for r in got} == expected and len(expected) < len(frequent)
    for s, n in frequent.items():
        assert n == max(r["support_count"] for r in got if set(s) <= set(r["itemset"]))


@pytest.mark.parametrize(("top", "beam"), [(7, 400), (10, 3), (100, 400)])
def test_top_itemsets(spark, baskets, counts, top, beam):
    expected = []
    for size in (2, 3, 4):
        ordered = sorted((-n, s) for s, n in counts.items() if len(s) == size)[:top]
        expected += [(size, rank, list(s), -n) for rank, (n, s) in enumerate(ordered, 1)]
    got = top_itemsets(table(spark, baskets), top, range(2, 5), beam).orderBy("size", "rank").collect()
    assert [(r["size"], r["rank"], r["itemset"], r["support_count"]) for r in got] == expected


def test_no_top_itemsets(spark):
    assert top_itemsets(table(spark, [[], ["a"]])).count() == 0


def test_frequency_order(spark, baskets, tmp_path):
    rows = [(n, ",".join(b)) for n, b in enumerate([*baskets, ["rare", "a"], ["a", "b"]])]
    spark.createDataFrame(rows, "line_id long, value string").write.parquet(f"{tmp_path}/basket_lines.parquet")
    counts = Counter(i for _, line in rows for i in line.split(",") if i)
    rank = {i: (-n, i) for i, n in counts.items() if n >= 0.05 * sum(bool(v) for _, v in rows)}
    expected = {n: sorted((i for i in line.split(",") if i in rank), key=rank.get) for n, line in rows}
    got = frequency_ordered_baskets(spark, str(tmp_path), 0.05).collect()
    assert {r["line_id"]: r["items"] for r in got} == {n: items for n, items in expected.items() if len(items) > 1}


def test_event_before_purchase(spark, tmp_path):
    rng = random.Random(13)
    begin = datetime.datetime(2026, 1, 1)
    kinds = ["purchase", "view", "click", None]
    rows = [(n % 250, rng.choice([1, 2, 3, 3, 3, None]), begin + datetime.timedelta(hours=rng.randrange(300), microseconds=rng.randrange(2)), rng.choice(kinds)) for n in range(400)]
    rows += [(500, 9, begin, "purchase"), (501, 9, begin, "view"), (502, 8, None, "purchase"), (503, 7, begin, "view"), (503, 7, begin + datetime.timedelta(90), "purchase")]
    rows += rows[:30]
    spark.createDataFrame(rows, "event_id long, user_id long, ts timestamp, event_type string").repartition(3).write.parquet(f"{tmp_path}/events.parquet")
    expected = Counter()
    for event, user, at, kind in rows:
        if kind == "purchase":
            earlier = [(t, e, k) for e, u, t, k in rows if None not in (u, t, k, at) and u == user and k != kind and t < at]
            last = max(earlier, default=None)
            expected[event, user, *(last[1:] if last else (None, None)), (at - last[0]).total_seconds() if last else None] += 1
    assert Counter(map(tuple, event_before_purchase(spark, str(tmp_path)).collect())) == expected
