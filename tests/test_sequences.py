"""Frequent sequences against a plain search over small made-up purchases."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest

from basketweave.operators import sequences
from basketweave.operators.sequences import frequent_sequences
from basketweave.plans.orders import brand_sequences
from basketweave.session import LevelStore

PURCHASES = "who string, day int, what string, item int"


def supports(days: dict[int, set], sequence) -> bool:
    at = iter(sorted(days))
    return all(any(wanted <= days[d] for d in at) for wanted in sequence)


def search(buyers: list[dict[int, set]], least: int) -> dict[tuple, int]:
    """Grow every frequent sequence by one item, in its last set or in a new one."""
    items = sorted({i for days in buyers for taken in days.values() for i in taken})
    found, level = {}, [()]
    while level:
        longer = set()
        for s in level:
            longer |= {(*s, (i,)) for i in items}
            if s:
                longer |= {(*s[:-1], (*s[-1], i)) for i in items if i > s[-1][-1]}
        counts = {s: sum(supports(days, list(map(set, s))) for days in buyers) for s in longer}
        level = [s for s, n in counts.items() if n >= least]
        found |= {s: counts[s] for s in level}
    return found


def test_sequences(spark):
    rng = random.Random(11)
    rows = [(f"b{b}", rng.randrange(6), rng.choice("aaabbcde"), 0) for b in range(25) for _ in range(rng.randint(1, 14))]
    rows += [("hot", d, i, 0) for d in range(40) for i in "abc"]
    buyers = defaultdict(lambda: defaultdict(set))
    for who, day, what, _ in rows:
        buyers[who][day].add(what)
    odd = [(None, 1, "a", 0), ("nobody", None, "a", 0), ("nothing", 1, None, 0)]
    table = spark.createDataFrame([*rows, *rows[:40], *odd], PURCHASES).repartition(4)
    for support, least in ((0.3, 8), (5, 5)):
        got = frequent_sequences(table, support, "who", "day", "what").collect()
        expected = search(list(buyers.values()), least)
        assert any(len(s) > 2 for s in expected) and any(len(s[0]) > 1 for s in expected)
        assert {tuple(map(tuple, r["sequence"])): r["support_count"] for r in got} == expected and len(got) == len(expected)
        assert all(r["support"] == r["support_count"] / 26 for r in got)


def test_no_table_grows_with_buyers_and_sequences(spark, monkeypatch):
    """300 buyers who take a, b and c on each of three days, so that any of the seven sets can follow any other."""
    monkeypatch.setattr(sequences, "BLOCK_ROWS", 5_000)
    monkeypatch.setattr(sequences, "BLOCK_CANDIDATES", 100)
    written = []

    class Recorder(LevelStore):
        def save(self, df, name="table"):
            table, rows = super().save(df, name)
            written.append(rows)
            return table, rows

    table = spark.range(300).selectExpr("id as buyer", "explode(sequence(1, 3)) as time").selectExpr("*", "explode(array('a', 'b', 'c')) as item")
    got = frequent_sequences(table, 1.0, store=Recorder())
    assert {r["support_count"] for r in got.collect()} == {300}
    assert got.count() == 7 + 7**2 + 7**3
    assert max(written) <= 300 * 3 * 7  # each set of each purchase once


def test_no_sequences(spark):
    assert frequent_sequences(spark.createDataFrame([], PURCHASES), 0.5, "who", "day", "what").count() == 0
    one = spark.createDataFrame([("a", 1, "x", 0), ("b", 1, "y", 0)], PURCHASES)
    assert frequent_sequences(one, 1.0, "who", "day", "what").count() == 0
    with pytest.raises(ValueError):
        frequent_sequences(one, 0, "who", "day", "what")


def test_brands_of_orders(spark, tmp_path):
    """Customer 1 buys X, then Y with Z; customer 2 X and Y on one date, in two orders, then Z."""
    day = datetime.datetime(2026, 1, 1, 9)
    orders = [(1, 1, day), (2, 1, day + datetime.timedelta(1)), (3, 2, day), (4, 2, day + datetime.timedelta(hours=9)), (5, 2, day + datetime.timedelta(5)), (6, None, day), (7, 3, None), (8, 4, day)]
    lines = [(1, 1), (1, 1), (2, 2), (2, 3), (3, 1), (4, 2), (5, 3), (6, 1), (7, 1), (8, 4), (8, 9), (9, 1), (None, 1)]
    parts = [(1, " X　"), (2, "Y"), (3, "Z"), (4, " "), (5, None)]
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderdate timestamp").write.parquet(f"{tmp_path}/orders.parquet")
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long").write.parquet(f"{tmp_path}/lineitem.parquet")
    spark.createDataFrame(parts, "p_partkey long, p_brand string").write.parquet(f"{tmp_path}/part.parquet")
    got = {tuple(map(tuple, r["sequence"])): (r["support_count"], r["support"]) for r in brand_sequences(spark, str(tmp_path), 1.0).collect()}
    assert got == {s: (2, 1.0) for s in [(("X",),), (("Y",),), (("Z",),), (("X",), ("Z",))]}
