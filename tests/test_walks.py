"""Itemsets found in many baskets at once, against a plain search, and what it costs to get there."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketweave.operators import levels
from basketweave.operators.baskets import ITEMS, parse_baskets
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.session import LevelStore

BASKETS = [("x", "abcd"), ("x", "abd"), ("x", "bd"), ("y", "abcd"), ("y", ""), ("y", "acd"), ("z", "abd"), (None, "abd")]
ROWS = [(n, shop, list(items)) for n, (shop, items) in enumerate(BASKETS)]


@pytest.fixture()
def baskets(spark):
    return spark.createDataFrame(ROWS, "id long, shop string, items array<string>").repartition(3)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pairs_of_each_group(baskets):
    found = {(r["shop"], *r["itemset"]): r["support_count"] for r in levels.pair_counts(baskets, ["shop"]).collect()}
    assert found == Counter((shop, *pair) for _, shop, items in ROWS for pair in combinations(items, 2))


@pytest.mark.parametrize("limit", [0, 1000])
def test_wanted_itemsets_of_each_group(spark, baskets, monkeypatch, limit):
    monkeypatch.setattr(levels, "BROADCAST_ROW_LIMIT", limit)
    wanted = [("x", "abd"), ("x", "bcd"), ("y", "acd"), ("y", "abe"), ("z", "abc")]
    candidates = spark.createDataFrame([(shop, list(items)) for shop, items in wanted], "shop string, itemset array<string>")
    held = levels.contained_candidates(baskets, candidates, len(wanted), ["shop"], 3, ["id"])
    expected = [(n, shop, w) for n, shop, items in ROWS for of, w in wanted if of == shop and set(w) <= set(items)]
    assert sorted((r["id"], r["shop"], "".join(r["itemset"])) for r in held.collect()) == sorted(expected)
    counts = levels.candidate_support(baskets, candidates, len(wanted), ["shop"], 3)
    assert {(r["shop"], "".join(r["itemset"])): r["support_count"] for r in counts.collect()} == Counter((s, w) for _, s, w in expected)


@pytest.mark.parametrize("limit", [0, 1000])
def test_baskets_cut_to_the_items_of_their_group(spark, baskets, monkeypatch, limit):
    monkeypatch.setattr(levels, "BROADCAST_ROW_LIMIT", limit)
    listed = [("x", "a"), ("x", "d"), ("y", "b"), ("y", "c"), ("y", "d")]
    universe = spark.createDataFrame(listed, "shop string, item string")
    cut = levels.restrict_baskets(baskets, universe, len(listed), ["shop"], 2)
    assert {(r["id"], r["shop"], "".join(r["items"])) for r in cut.collect()} == {(0, "x", "ad"), (1, "x", "ad"), (3, "y", "bcd"), (5, "y", "cd")}
    assert cut.columns == ["id", "shop", "items"]
    assert ("Exchange hashpartitioning" in plan_of(cut)) == (limit == 0)
    nothing = levels.restrict_baskets(baskets, universe.where("false"), 0, ["shop"], 2)
    assert nothing.count() == 0


def test_a_condition_on_baskets_does_not_parse_lines_again(spark, scratch):
    spark.createDataFrame([("a, b",), (" ,",), (None,)], "value string").write.parquet(scratch)
    full = parse_baskets(spark.read.parquet(scratch)).where(F.size(ITEMS) > 0)
    assert [r["items"] for r in full.collect()] == [["a", "b"]]
    assert plan_of(full).count("split(") == 1
    named = parse_baskets(spark.read.parquet(scratch), keep=[F.length("value").alias("length")])
    assert {(r["length"], *r["items"]) for r in named.collect()} == {(4, "a", "b"), (2,), (None,)}


def test_rare_items_are_dropped_before_they_are_counted(spark):
    """Nearly every item is a different one, as where lines hold no delimiter."""
    baskets = spark.range(40_000).selectExpr("id % 2 as g", "array(concat('line ', id), if(id % 4 < 2, 'often', 'x')) as items")
    th = levels.basket_thresholds(baskets, ["g"], 0.5)
    items = baskets.selectExpr("g", "explode(items) as item")
    left = levels.without_rare_items(items, th)
    assert left.where("item in ('often', 'x')").count() == 40_000
    assert left.count() < 40_100
    assert sorted(map(tuple, levels.frequent_items(baskets, th).collect())) == [(g, [i], 10_000) for g in (0, 1) for i in ("often", "x")]


def test_groups_without_a_threshold_are_not_kept(spark):
    saved = []

    class Store(LevelStore):
        def save(self, df, name="table"):
            table, rows = super().save(df, name)
            saved.append((name, rows))
            return table, rows

    baskets = spark.range(100).selectExpr("id % 4 as g", "array('a') as items")
    wanted = spark.createDataFrame([(1, 20)], "g long, threshold long")
    mined = mine_frequent_itemsets(baskets, None, group_cols=["g"], group_thresholds=wanted, store=Store())
    assert [tuple(r) for r in mined.collect()] == [(1, ["a"], 25, 1.0)]
    assert saved[0] == ("baskets", 25)
