"""Flows that start from files, and the classifier, on small made-up inputs."""

from __future__ import annotations

import logging
import os
import random

import pytest

from basketweave.plans.classify import classify
from basketweave.plans.conversion import comma_lines_to_records
from basketweave.plans.features import feature_basket_text, rules_from_csv
from basketweave.streaming.running import running_itemsets, start_collecting_stream


def test_csv_to_rule_lines(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("id,feat_2,feat_1,target\n1,1,2.5,x\n2,3,,x\n3,-1,NaN,\n4,0,1,y\n5,1,1, x\n")
    out = str(tmp_path / "out")
    got = rules_from_csv(spark, str(tmp_path / "wide.csv"), out, 0.5, 0.6)
    assert sorted(r["value"] for r in spark.read.text(f"{out}/baskets").collect()) == [
        "", "feat_1,target_y", "feat_2,feat_1,target_ x", "feat_2,feat_1,target_x", "feat_2,target_x",
    ]
    expected = [
        ("feat_1 -> feat_2", "0.666667"), ("feat_2 -> feat_1", "0.666667"),
        ("feat_2 -> target_x", "0.666667"), ("target_x -> feat_2", "1.000000"),
    ]
    lines = [f"{rule}\tconfidence={c}\tsupport_count=2\tsupport=0.500000" for rule, c in expected]
    assert [r["line"] for r in got.orderBy("position").collect()] == lines
    assert [r["value"] for r in spark.read.text(f"{out}/rules").collect()] == lines
    with pytest.raises(Exception, match="exists"):
        rules_from_csv(spark, str(tmp_path / "wide.csv"), out, 0.5, 0.6)


def test_written_text_and_reported_rows(spark, tmp_path, caplog):
    spark.createDataFrame([(1.0, 0.0), (None, 2.0), (0.0, -1.0)], "feat_1 double, feat_2 double").write.parquet(f"{tmp_path}/feature_rows.parquet")
    assert sorted(r["value"] for r in feature_basket_text(spark, str(tmp_path)).collect()) == ["", "feat_1", "feat_2"]
    spark.createDataFrame([("a,b",), ("  ",), (",",)], "value string").write.parquet(f"{tmp_path}/basket_lines.parquet")
    with caplog.at_level(logging.INFO, "basketweave"):
        assert comma_lines_to_records(spark, str(tmp_path)).count() == 2
    assert "2 basket records written" in caplog.text


def test_running_itemsets_over_restarts_and_second_deliveries(spark, tmp_path):
    inbox, seen = tmp_path / "inbox", str(tmp_path / "seen")
    inbox.mkdir()

    def deliver(name, text, second):
        (inbox / name).write_text(text)
        os.utime(inbox / name, (1_000_000_000 + second,) * 2)

    def run():
        start_collecting_stream(spark, str(inbox), seen, str(tmp_path / "progress"), max_files_per_trigger=1).awaitTermination()
        return {("".join(r["itemset"]), r["support_count"]) for r in running_itemsets(spark, seen, 0.5).collect()}

    assert running_itemsets(spark, seen, 0.5).count() == 0
    deliver("1-resent.txt", "a,b\na", 0)
    deliver("2.txt", "b, a \n,,", 1)
    assert run() == {("a", 3), ("b", 2), ("ab", 2)}
    deliver("1.txt", "a,b\na", 2)  # its second delivery came first and counts no more
    deliver("3-resent.txt", "c\nc\nc", 3)
    assert run() == {("a", 3), ("c", 3)}
    assert run() == {("a", 3), ("c", 3)}


def test_small_class_is_predicted(spark):
    """Class rare has 4% of the rows; its rows hold feat_3 and feat_4, which others seldom hold together."""
    rng = random.Random(8)
    rows = []
    for n in range(1000):
        label = "rare" if n % 25 == 0 else rng.choice(["One", "one", "two"])
        own = {"rare": (3, 4), "two": (2, 5)}.get(label, (1, 5))
        rows.append((n, label if n % 7 else None, *[float(f in own or rng.random() < 0.05) for f in range(1, 6)]))
    schema = "id long, target string, " + ", ".join(f"feat_{f} double" for f in range(1, 6))
    got = {r["id"]: r for r in classify(spark.createDataFrame(rows, schema)).collect()}
    assert len(got) == 1000
    held_out = [r for r in got.values() if r["held_out"] and r["target"]]
    assert sum(r["predicted"] == r["target"].lower() for r in held_out) > 0.85 * len(held_out)
    rare = [got[n] for n in range(0, 1000, 25)]
    assert sum(r["predicted"] == "rare" for r in rare) > 0.8 * len(rare)
    # a single row without a class teaches nothing
    assert {r["predicted"] for r in classify(spark.createDataFrame(rows[:1], schema)).collect()} == {None}
