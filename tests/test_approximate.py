"""Error bounds of the bounded-memory item summary and the sample size rule."""

from __future__ import annotations

import random
from collections import Counter

from basketweave.plans.approximate import item_frequency_summary, sample_size


def test_summary_undercounts_within_bound(spark):
    rng = random.Random(3)
    items = ["hot"] * 3000 + [f"i{rng.randint(0, 400)}" for _ in range(7000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(4)
    counters = 50
    estimates = {r.item: r.estimate for r in item_frequency_summary(df, counters).collect()}
    truth = Counter(items)
    bound = len(items) / (counters + 1)
    for item, est in estimates.items():
        assert est <= truth[item]
        assert truth[item] - est <= bound
    for item, count in truth.items():
        if count > bound:
            assert item in estimates


def test_sample_size_grows_with_accuracy():
    assert sample_size(0.005, 0.01, 1_000_000) > sample_size(0.01, 0.01, 1_000_000)
    assert sample_size(0.005, 0.01, 10) < sample_size(0.005, 0.01, 1_000_000)
