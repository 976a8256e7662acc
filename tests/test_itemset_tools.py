"""Basket trimming, rules of large itemsets, and what is done with mined rules."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from basketweave.operators.levels import restrict_baskets
from basketweave.operators.rules import association_rules
from basketweave.plans import insights

BASKETS = "line_id long, value string, file_name string"


def test_trim_keeps_listed_items_and_other_columns(spark):
    baskets = spark.createDataFrame([(0, 7, ["a", "b", "c"]), (0, 7, ["a", "b", "c"]), (0, 8, ["c", "d"]), (1, 9, ["a", "c"])], "g int, id int, items array<string>")
    listed = spark.createDataFrame([(0, "a"), (0, "c"), (1, "c"), (1, "a")], "g int, item string")
    got = sorted((r["g"], r["id"], r["items"]) for r in restrict_baskets(baskets, listed, 4, ["g"], 2).collect())
    assert got == [(0, 7, ["a", "c"]), (0, 7, ["a", "c"]), (1, 9, ["a", "c"])]


def test_rules_of_a_large_itemset(spark):
    """Only antecedents that are in the table give a rule, however many splits there are."""
    large = [f"i{n:02d}" for n in range(31)]
    rows = [(large, 90, 0.9), (large[:30], 95, 0.95), (large[3:5], 100, 1.0), (["x"], 90, 0.9), ([large[0], "x"], 90, 0.9)]
    got = association_rules(spark.createDataFrame(rows, "itemset array<string>, support_count long, support double"), 0.85).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in got} == {
        (tuple(large[:30]), (large[30],)), (tuple(large[3:5]), tuple(i for i in large if i not in large[3:5])),
        (tuple(large[3:5]), tuple(i for i in large[:30] if i not in large[3:5])), (("x",), (large[0],)),
    }


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    """A folder with 300 made-up basket lines over six items."""
    rng = random.Random(4)
    baskets = [{i for i in "abcdef" if rng.random() < 0.4} | ({"b"} if rng.random() < 0.5 else set()) for _ in range(300)]
    folder = str(tmp_path_factory.mktemp("sales"))
    rows = [(n, ",".join(sorted(b)), f"inbox/d=2026-03-{20 + n % 10}/s/{n}.txt") for n, b in enumerate(baskets)]
    spark.createDataFrame(rows, BASKETS).write.parquet(f"{folder}/basket_lines.parquet")
    return folder, baskets


def rules_of(baskets, least, confidence):
    held = [b for b in baskets if b]

    def count(items):
        return sum(set(items) <= b for b in held)

    for k in range(2, 7):
        for z in itertools.combinations("abcdef", k):
            if count(z) >= least * len(held):
                for a in (a for j in range(1, k) for a in itertools.combinations(z, j)):
                    if count(z) / count(a) >= confidence:
                        yield a, tuple(i for i in z if i not in a), count


def test_concise_rules(spark, sales):
    folder, baskets = sales
    expected = set()
    for a, b, count in rules_of(baskets, 0.05, 0.3):
        fewer = [s for j in range(len(a)) for s in itertools.combinations(a, j)]
        if all(count(a + b) * count(s) > count(s + b) * count(a) for s in fewer):
            expected.add((a, b))
    got = insights.concise_rules(spark, folder, 0.05, 0.3).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])) for r in got} == expected
    assert all(r["lift"] > 1 for r in got)


def test_suggestions(spark, sales):
    folder, baskets = sales
    best = {}
    for a, b, count in rules_of(baskets, 0.05, 0.5):
        for n, basket in enumerate(baskets):
            if len(b) == 1 and set(a) <= basket and b[0] not in basket:
                best[n, b[0]] = max(count(a + b) / count(a), best.get((n, b[0]), 0))
    got = {(r["line_id"], r["item"]): r["confidence"] for r in insights.basket_suggestions(spark, folder, 0.05, 0.5).collect()}
    assert got == pytest.approx(best)


def test_rules_on_later_baskets(spark, sales):
    folder, baskets = sales
    early, later = [b for n, b in enumerate(baskets) if n % 10 < 5], [b for n, b in enumerate(baskets) if n % 10 >= 5]
    expected = {(a, b): (sum(set(a) <= x for x in later), sum({*a, *b} <= x for x in later)) for a, b, _ in rules_of(early, 0.1, 0.5)}
    got = insights.rules_on_later_baskets(spark, folder, 0.1, 0.5).collect()
    assert {(tuple(r["antecedent"]), tuple(r["consequent"])): (r["later_antecedent_count"], r["later_support_count"]) for r in got} == expected
