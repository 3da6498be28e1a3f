"""Streaming totals equal the batch totals, also across a stop and restart."""

from __future__ import annotations

import tempfile
from dropscope.operators.compare import overall_kpi, wow_change_report
from dropscope.sources.tables import RecentVersions, table_replace, table_scan
from dropscope.streaming import aggregates as agg


def test_alert_log_follows_each_crossing(spark):
    root = tempfile.mkdtemp(prefix="alerts-")
    track = agg.alert_tracker(spark, root)
    events = []
    for batch, change in enumerate([-30.0, -5.0, -4.0, -40.0]):
        track(spark.createDataFrame([("North", "Dairy", change)], "region string, category string, revenue_pct_change double"), batch)
        events.append([r["event"] for r in spark.read.parquet(f"{root}/log/batch={batch}").collect()])
    assert events == [["alert"], ["clear"], [], ["alert"]]


def test_a_long_stream_leaves_few_versions(spark):
    import os
    root = tempfile.mkdtemp(prefix="versions-")
    rows = spark.createDataFrame([("2025-W47", 1)], "week string, n int")
    earlier = table_replace(rows, f"{root}/t")
    recent = RecentVersions(spark, keep=3)
    for _ in range(8):
        recent.add(table_replace(rows, f"{root}/t"))
    assert len(os.listdir(f"{root}/t")) == 4 and os.path.exists(earlier)
    assert table_scan(spark, f"{root}/t").count() == 1
