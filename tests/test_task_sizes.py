"""What one task holds stays bounded as tables grow."""

from __future__ import annotations

import pandas as pd
from probewatch.operators import copresence
from probewatch.plans import history
from probewatch.session import materialise, work_path


def test_pairs_are_cut_into_tasks_by_their_number(spark):
    slots = spark.range(2000).selectExpr("int(id % 2) AS id_counter", "0L AS minute_ms", "string(id) AS co_mac")
    n_pairs = 2 * 1000 * 999 // 2
    assert copresence.pair_tasks(slots, 10_000) == n_pairs // 10_000 + 1
    assert copresence.pair_tasks(slots) == copresence.pair_tasks(slots.limit(0)) == spark.sparkContext.defaultParallelism


def test_points_are_not_shuffled_by_batch(spark):
    table = history.TrackTable(spark, work_path(spark, "tracks"))
    points = spark.range(1000).selectExpr("string(id % 3) AS batch_id", "int(id % 2) AS apply_no", "1 AS id_counter",
                                          "string(id) AS co_mac", "id * 1000 AS time", "-50 AS qt_rssi", "1L AS qt_tracks")
    table.merge(points.where("batch_id = '0'"))
    fresh = table._not_taken(materialise(points.selectExpr("*", "0L AS epoch_day"), "batches"))
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan
    assert {r.batch_id for r in fresh.collect()} == {"1", "2"} and fresh.count() == 333
