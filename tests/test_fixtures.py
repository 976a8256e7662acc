"""Hand-checkable cases for parsing, thresholds, miners and rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from basketweave.functions.formatting import itemset_line, rule_line
from basketweave.functions.text import UNICODE_WHITESPACE, WHITESPACE_MODE
from basketweave.operators.baskets import basket_records, parse_baskets, resolve_basket_column
from basketweave.operators.miners import mine_frequent_itemsets
from basketweave.operators.ordering import itemset_order, rule_order, with_positions
from basketweave.operators.rules import association_rules

NINE = ["abe", "bd", "bc", "abd", "ac", "bc", "ac", "abce", "abc"]
ALGORITHMS = ["apriori", "apriori_tid", "eclat"]


def baskets_of(spark, words):
    return spark.createDataFrame([(list(w),) for w in words], "items array<string>")


def mined(df):
    return {("".join(r.itemset), r.support_count) for r in df.collect()}


def test_python_whitespace_set():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(UNICODE_WHITESPACE) == python_ws
    assert "​" not in UNICODE_WHITESPACE


@pytest.mark.parametrize("algorithm", ALGORITHMS)
def test_nine_baskets(spark, algorithm):
    got = mined(mine_frequent_itemsets(baskets_of(spark, NINE), 2, algorithm))
    assert got == {
        ("a", 6), ("b", 7), ("c", 6), ("d", 2), ("e", 2),
        ("ab", 4), ("ac", 4), ("ae", 2), ("bc", 4), ("bd", 2), ("be", 2),
        ("abc", 2), ("abe", 2),
    }


def test_nine_rules(spark):
    itemsets = mine_frequent_itemsets(baskets_of(spark, NINE), 2)
    assert association_rules(itemsets, 0.0).count() == 24
    strong = association_rules(itemsets, 0.7).orderBy(*rule_order()).collect()
    assert [("".join(r.antecedent), "".join(r.consequent)) for r in strong] == [
        ("d", "b"), ("e", "a"), ("e", "b"), ("ae", "b"), ("be", "a"), ("e", "ab"),
    ]
    assert all(r.confidence == 1.0 for r in strong)


def test_confidence_is_a_quotient_of_fractions(spark):
    itemsets = mine_frequent_itemsets(baskets_of(spark, ["ab", "ab", "ab", "a", "c"]), 2)
    rules = association_rules(itemsets, 0.75).collect()
    assert [("".join(r.antecedent), "".join(r.consequent)) for r in rules] == [("b", "a")]
    assert (3 / 5) / (4 / 5) < 0.75


def test_multi_item_consequents(spark):
    itemsets = mine_frequent_itemsets(baskets_of(spark, ["abc", "abc"]), 2)
    assert association_rules(itemsets, 0.0).count() == 12


def test_empty_and_unreachable(spark):
    empty = spark.createDataFrame([], "items array<string>")
    for algorithm in ALGORITHMS:
        assert mine_frequent_itemsets(empty, 0.5, algorithm).count() == 0
        out = mine_frequent_itemsets(baskets_of(spark, ["ab"]), 5, algorithm)
        assert out.count() == 0
        assert out.columns == ["itemset", "support_count", "support"]


def test_parse_lines(spark):
    # Made-up lines with tabs, blanks and repeated items.
    lines = spark.createDataFrame([("\tb ,a,,b",), ("a b",), ("",), (",,",), ("a.b",), ("a::b",), ("a|b",)], "value string")
    comma = [r.items for r in parse_baskets(lines, ",").collect()]
    assert comma[0] == ["a", "b"] and comma[2] == [] and comma[3] == []
    assert [r.items for r in parse_baskets(lines, WHITESPACE_MODE).collect()][1] == ["a", "b"]
    assert parse_baskets(lines.limit(7), ".").collect()[4].items == ["a", "b"]
    assert parse_baskets(lines, "::").collect()[5].items == ["a", "b"]
    assert parse_baskets(lines, "|").collect()[6].items == ["a", "b"]
    order = spark.createDataFrame([("feat_2,feat_10,B,a",)], "value string")
    assert parse_baskets(order).first().items == ["B", "a", "feat_10", "feat_2"]


def test_converter_records(spark):
    lines = spark.createDataFrame([("b, a,b",), (",,,",), ("\t",), ("  ",)], "value string")
    rows = basket_records(lines).orderBy("raw_line").collect()
    got = {r.raw_line: (r.items, r.item_count) for r in rows}
    assert got == {"b, a,b": (["b", "a", "b"], 3), ",,,": ([], 0), "\t": (["\t"], 1)}
    assert len({r.transaction_id for r in rows}) == 3


def test_resolve_column(spark):
    df = spark.createDataFrame([(["a", None, ""],), (None,)], "items array<string>")
    assert [r.items for r in resolve_basket_column(df).collect()] == [["a"], []]
    with pytest.raises(ValueError):
        resolve_basket_column(spark.createDataFrame([(1,)], "x int"))


def test_six_decimals(spark):
    df = spark.createDataFrame([(["a"], 1, 1 / 128), (["a", "b"], 3, 3 / 640)], "itemset array<string>, c long, s double")
    lines = [r[0] for r in df.select(itemset_line(F.col("itemset"), F.col("c"), F.col("s"))).collect()]
    assert lines == ["a\tcount=1\tsupport=0.007812", "a,b\tcount=3\tsupport=0.004687"]
    assert f"{1 / 640:.6f}" == "0.001563"
    rule = df.select(rule_line(F.array(F.lit("a")), F.col("itemset"), F.col("s"), F.col("c"), F.col("s"))).first()[0]
    assert rule.startswith("a -> a\tconfidence=0.007812")


def test_positions_follow_the_order(spark):
    itemsets = mine_frequent_itemsets(baskets_of(spark, NINE), 2)
    numbered = with_positions(itemsets, itemset_order()).orderBy("position").collect()
    assert [r.position for r in numbered] == list(range(1, 14))
    keys = [(len(r.itemset), r.itemset) for r in numbered]
    assert keys == sorted(keys)


def test_grouped_mining_matches_separate_runs(spark):
    rows = [("x", list(w)) for w in NINE] + [("y", list(w)) for w in ["ab", "ab", "b", "cd"]]
    df = spark.createDataFrame(rows, "g string, items array<string>")
    grouped = {(r.g, "".join(r.itemset), r.support_count) for r in mine_frequent_itemsets(df, 2, group_cols=["g"]).collect()}
    for g in ("x", "y"):
        alone = mined(mine_frequent_itemsets(df.where(F.col("g") == g), 2))
        assert {(a, b) for gg, a, b in grouped if gg == g} == alone


def test_brute_force_agreement(spark):
    import itertools
    import random

    rng = random.Random(7)
    words = ["".join(sorted(rng.sample("abcdefgh", rng.randint(1, 6)))) for _ in range(60)]
    expected = {}
    for k in range(1, 9):
        for combo in itertools.combinations("abcdefgh", k):
            count = sum(1 for w in words if set(combo) <= set(w))
            if count >= math.ceil(0.2 * len(words)):
                expected["".join(combo)] = count
    for algorithm in ALGORITHMS:
        got = dict(mined(mine_frequent_itemsets(baskets_of(spark, words), 0.2, algorithm)))
        assert got == expected
