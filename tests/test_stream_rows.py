"""Where a stream that mines every file on its own keeps its typed rows."""

from __future__ import annotations

import os
from basketweave.streaming.sources import DEFAULT_LISTING_TASKS, LISTING_TASKS, read_basket_stream, start_draining


def test_files_are_listed_by_few_tasks(spark, tmp_path):
    os.makedirs(tmp_path / "inbox")
    files = 10 * spark.sparkContext.defaultParallelism
    for n in range(files):
        (tmp_path / "inbox" / f"{n}.txt").write_text("a,b\n")
    rows, before = [], spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, DEFAULT_LISTING_TASKS)
    try:
        writer = read_basket_stream(spark, str(tmp_path / "inbox")).writeStream.foreachBatch(lambda df, _: rows.append(df.count()))
        query = start_draining(spark, writer.option("checkpointLocation", str(tmp_path / "checkpoint")))
        query.awaitTermination()
    finally:
        spark.conf.set(LISTING_TASKS, before)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert rows == [files] and 4 * spark.sparkContext.defaultParallelism in tasks and max(tasks) < files
