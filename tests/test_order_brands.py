"""Buyers and affinity of brand pairs against plain counts over small made-up orders."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import defaultdict

import pytest

from basketweave.plans.orders import brand_affinity_by_market, brand_pair_buyers

NATIONS = {1: ("Ada", 1), 2: ("Bel", 1), 3: ("Cil", 2)}


@pytest.fixture(scope="module")
def orders(spark, tmp_path_factory):
    """Orders as (customer, date, brands), and a folder with their tables."""
    rng = random.Random(14)
    folder = str(tmp_path_factory.mktemp("orders"))
    made = [(n, rng.choice([*range(1, 41), None]), rng.choice([*(datetime.datetime(2020 + y, 5, d) for y in (0, 1, 3) for d in (1, 2)), None])) for n in range(500)]
    lines = [(n % 520, rng.choice([1, 2, 3, 4, 5, 6, None])) for n in range(1600)]
    brands = {1: "X ", 2: "Y", 3: "Z", 4: "X", 5: "", 6: None}
    tables = {
        "orders": ([*made, made[0]], "o_orderkey long, o_custkey long, o_orderdate timestamp"),
        "lineitem": ([*lines, *lines[:50]], "l_orderkey long, l_partkey long"),
        "part": (list(brands.items()), "p_partkey long, p_brand string"),
        "customer": ([(c, c % 5) for c in range(1, 40)], "c_custkey long, c_nationkey long"),  # nations 0 and 4 are unknown
        "nation": ([(k, name, region) for k, (name, region) in NATIONS.items()], "n_nationkey long, n_name string, n_regionkey long"),
        "region": ([(1, "North"), (2, "South")], "r_regionkey long, r_name string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    held = defaultdict(set)
    for order, part in lines:
        if (brands.get(part) or "").strip():
            held[order].add(brands[part].strip())
    return folder, [(customer, day, sorted(held[n])) for n, customer, day in made if customer and day and held[n]]


def test_pair_buyers(spark, orders, tmp_path):
    folder, sold = orders
    expected = defaultdict(set)
    for start, end in itertools.combinations_with_replacement((2020, 2021, 2023), 2):
        for customer, day, brands in sold:
            if start <= day.year <= end:
                for pair in itertools.combinations(brands, 2):
                    expected[start, end, *pair].add(customer)
    got = brand_pair_buyers(spark, folder, f"{tmp_path}/daily").collect()
    assert {tuple(r[:4]): r["buyers"] for r in got} == {k: len(v) for k, v in expected.items()}  # so few are counted exactly
    assert spark.read.parquet(f"{tmp_path}/daily").select("order_date").distinct().count() == 6


def test_affinity_by_market(spark, orders):
    folder, sold = orders
    groups = defaultdict(list)
    for customer, day, brands in sold:
        if customer < 40 and customer % 5 in NATIONS:
            name, region = NATIONS[customer % 5]
            for market in (("all", "all"), ("region", ["North", "South"][region - 1]), ("nation", name)):
                for year in (day.year, 0):
                    groups[*market, year].append(brands)
    expected = {}
    for group, baskets in groups.items():
        for a, b in itertools.combinations("XYZ", 2):
            n, n_a, n_b = (sum(s <= set(basket) for basket in baskets) for s in ({a, b}, {a}, {b}))
            if n:
                expected[*group, a, b] = n, n / len(baskets), n * len(baskets) / (n_a * n_b)
    got = {tuple(r[:5]): tuple(r[5:]) for r in brand_affinity_by_market(spark, folder).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(v) for k, v in expected.items())
