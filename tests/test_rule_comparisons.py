"""Rules of two periods and rules beyond chance, against exact counts on made-up baskets."""

from __future__ import annotations

import itertools
import math
import random
from fractions import Fraction

import pytest

from basketweave.operators.significance import log10_tail
from basketweave.plans import insights

LINES = "line_id long, value string, file_name string"


def rules_of(baskets, support, confidence):
    """(antecedent, consequent): counts of both together, of each side, and of all baskets."""
    held = [b for b in baskets if b]
    count = {s: sum(set(s) <= b for b in held) for k in range(1, 6) for s in itertools.combinations("abcde", k)}
    for z, n in count.items():
        if len(z) > 1 and n >= math.ceil(support * len(held)):
            for a in (a for k in range(1, len(z)) for a in itertools.combinations(z, k)):
                b = tuple(i for i in z if i not in a)
                if n / count[a] >= confidence:
                    yield (a, b), (n, count[a], count[b], len(held))


@pytest.fixture(scope="module")
def sales(spark, tmp_path_factory):
    rng = random.Random(15)
    folder, rows = str(tmp_path_factory.mktemp("sales")), []
    for n in range(400):
        basket = {i for i in "abcde" if rng.random() < (0.3 if n % 31 < 15 else 0.4)}
        if "a" in basket and rng.random() < 0.4:
            basket.add("b")
        if n % 31 < 15 and "d" in basket and rng.random() < 0.5:
            basket.add("e")
        rows.append((n, ",".join(basket), f"inbox/d=2026-03-{n % 31 + 1:02d}/s/{n}.txt"))
    spark.createDataFrame(rows, LINES).write.parquet(f"{folder}/basket_lines.parquet")
    return folder, [(set(v.split(",")) - {""}, int(f[16:18])) for _, v, f in rows]


def test_rule_changes(spark, sales):
    folder, rows = sales
    periods = [{rule: n / a for rule, (n, a, *_) in rules_of([b for b, day in rows if (day >= 16) == later], 0.05, 0.4)} for later in (False, True)]
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r for r in insights.rule_changes(spark, folder, min_support=0.05, min_confidence=0.4).collect()}
    assert got.keys() == periods[0].keys() | periods[1].keys()
    assert {r["change"] for r in got.values()} == {"lost", "gained", "kept"}
    for rule, r in got.items():
        for confidence, period in zip((r["earlier_confidence"], r["later_confidence"]), periods, strict=True):
            assert confidence is None if rule not in period else confidence == pytest.approx(period[rule])
        assert r["change"] == ("kept" if rule in periods[0] and rule in periods[1] else "lost" if rule in periods[0] else "gained")


def exact_tail(both, a, b, n):
    return Fraction(sum(math.comb(a, k) * math.comb(n - a, b - k) for k in range(both, min(a, b) + 1)), math.comb(n, b))


def log10(p: Fraction) -> float:
    return math.log10(p.numerator) - math.log10(p.denominator)


def test_tails_match_whole_numbers():
    for n in (1, 7, 30):
        for a, b in itertools.product(range(1, n + 1, 3), repeat=2):
            for both in range(max(0, a + b - n), min(a, b) + 1):
                assert log10_tail(both, a, b, n) == pytest.approx(log10(exact_tail(both, a, b, n)), rel=1e-9, abs=1e-12)
    assert log10_tail(900, 1000, 950, 20_000) == pytest.approx(log10(exact_tail(900, 1000, 950, 20_000)), rel=1e-9)


def test_significant_rules(spark, sales):
    folder, rows = sales
    tested = {rule: log10(exact_tail(*counts)) for rule, counts in rules_of([b for b, _ in rows], 0.03, 0)}
    ranked = sorted(tested.values())
    last = max(p for k, p in enumerate(ranked, 1) if p <= math.log10(0.05 * k / len(ranked)))
    expected = {rule: p for rule, p in tested.items() if p <= last + 1e-9}
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["log10_p"] for r in insights.significant_rules(spark, folder, 0.03).collect()}
    assert got == pytest.approx(expected) and 0 < len(expected) < len(tested)


def test_chance_alone_gives_no_rules(spark, tmp_path):
    """Independent items: with so few rules tested, one false rule would be too many."""
    found = 0
    for seed in range(3):
        rng = random.Random(seed)
        rows = [(n, ",".join(i for i in "abcde" if rng.random() < 0.4), "") for n in range(500)]
        spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/{seed}/basket_lines.parquet")
        found += insights.significant_rules(spark, f"{tmp_path}/{seed}", 0.05).count() > 0
    assert found <= 1
