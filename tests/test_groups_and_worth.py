"""Product groups and valuable itemsets against plain counts over small made-up rows."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from basketweave.operators.groups import linked_groups
from basketweave.operators.worth import valuable_itemsets
from basketweave.plans.insights import product_groups
from basketweave.plans.orders import revenue_itemsets


def plain_groups(links):
    """Item to its group's first item and size."""
    groups = {x: {x} for link in links for x in link}
    for a, b in links:
        merged = groups[a] | groups[b]
        for x in merged:
            groups[x] = merged
    return {x: (min(group), len(group)) for x, group in groups.items() if len(group) > 1}


def grouped(rows):
    return {r["item"]: (r["group_item"], r["group_size"]) for r in rows.collect()}


def test_groups_over_chains_and_hubs(spark):
    rng = random.Random(5)
    names = [f"n{i:03}" for i in range(120)]
    chain = rng.sample(names[:60], 60)
    links = [*zip(chain, chain[1:]), *((names[60], x) for x in names[61:90]), ("é", "z"), ("z", "é"), ("q", "q"), (names[100], names[99])]
    assert grouped(linked_groups(spark.createDataFrame(links, "x string, y string"))) == plain_groups(links)


def test_no_links_give_no_groups(spark):
    assert linked_groups(spark.createDataFrame([("a", "a")], "x string, y string")).count() == 0


def test_product_groups_from_lines(spark, tmp_path):
    rng = random.Random(8)
    bundles = [["a", "b"], ["b", "c", " c"], ["d", "e"], ["f"], ["g", "a", ""], ["f", "d", "e"], []]
    lines = [",".join(rng.choice(bundles) + rng.choice([[], [], ["h"]])) for _ in range(400)]
    spark.createDataFrame(list(enumerate(lines)), "line_id long, value string").write.parquet(f"{tmp_path}/basket_lines.parquet")
    baskets = [b for b in ({x.strip() for x in line.split(",")} - {""} for line in lines) if b]
    count = defaultdict(int)
    for basket in baskets:
        for x in [*itertools.combinations(sorted(basket), 1), *itertools.combinations(sorted(basket), 2)]:
            count[x] += 1
    n = len(baskets)
    links = [x for x in count if len(x) == 2 and count[x] >= 0.1 * n and any((count[x] / n) / (count[y,] / n) >= 0.6 for y in x)]
    expected = plain_groups(links)
    assert len({group for group, _ in expected.values()}) > 1
    assert grouped(product_groups(spark, str(tmp_path), 0.1, 0.6)) == expected


def plain_worth(sold, share):
    baskets = defaultdict(lambda: defaultdict(float))
    for basket, item, worth in sold:
        baskets[basket][item] += worth
    found = defaultdict(lambda: [0, 0.0])
    for bought in baskets.values():
        for size in range(1, len(bought) + 1):
            for itemset in itertools.combinations(sorted(bought), size):
                found[itemset][0] += 1
                found[itemset][1] += sum(bought[x] for x in itemset)
    least = share * sum(worth for *_, worth in sold)
    return {x: (n, pytest.approx(worth)) for x, (n, worth) in found.items() if worth >= least}


@pytest.mark.parametrize("share", [0.02, 0.06, 0.3])
def test_valuable_itemsets(spark, share):
    rng = random.Random(3)
    # prices are eighths, so that sums are exact; some sales are refunds
    sold = [(rng.randrange(60), rng.choice("aabcdefg"), rng.choice([-16, 1, 3, 20, 90]) / 8) for _ in range(260)]
    sold += [(99, x, 40.0) for x in "vwxyz"]  # a set that is worth more than its subsets
    got = {tuple(r["itemset"]): (r["support_count"], r["worth"]) for r in valuable_itemsets(spark.createDataFrame(sold, "basket long, item string, worth double"), share).collect()}
    assert got == plain_worth(sold, share)


def test_nothing_sold(spark):
    assert valuable_itemsets(spark.createDataFrame([], "basket long, item string, worth double"), 0.1).count() == 0


def test_revenue_of_brands(spark, tmp_path):
    nan = float("nan")
    parts = [(1, " A"), (2, "B"), (3, "A"), (4, ""), (5, None)]
    lines = [(1, 1, 8.0, 0.5), (1, 2, 4.0, None), (1, 2, 4.0, None), (2, 3, nan, 0.0), (2, 2, 2.0, nan), (3, 4, 99.0, 0.0), (3, 5, 99.0, 0.0), (3, None, 9.0, 0.0), (4, 9, 9.0, 0.0)]
    spark.createDataFrame(parts, "p_partkey long, p_brand string").write.parquet(f"{tmp_path}/part.parquet")
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_extendedprice double, l_discount double").write.parquet(f"{tmp_path}/lineitem.parquet")
    got = {tuple(r["itemset"]): (r["order_count"], r["revenue"]) for r in revenue_itemsets(spark, str(tmp_path), 0.3).collect()}
    assert got == {("B",): (2, 10.0), ("A", "B"): (2, 14.0)}
