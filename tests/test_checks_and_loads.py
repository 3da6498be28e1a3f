"""Strict modes, loading behaviour and the back-test against a brute-force version."""

from __future__ import annotations

import tempfile

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from dropscope.model import REVENUE_ONLY, SALES_SCHEMA, Periods
from dropscope.operators import compare as cmp
from dropscope.operators import prepare as prep
from dropscope.plans import backtest, jobs, loading
from dropscope.sources.tables import table_scan


def test_strict_price_lookup_raises_on_unknown(spark):
    prices = spark.createDataFrame([("Dairy", "Milk", None)], "category string, product_name string, unit_price decimal(10,2)")
    sales = spark.createDataFrame([(1, "Dairy", "Cheese")], "txn_id bigint, category string, product_name string")
    with pytest.raises(Exception):
        prep.price_lookup(sales, prices, strict=True).collect()


def test_load_twice_same_table_and_refusals(spark, data_root):
    src = f"{data_root}/sf0.001/feed_lines.parquet"
    lines = table_scan(spark, src)
    root = tempfile.mkdtemp(prefix="load-")
    paths = loading.LoadPaths(f"{root}/t", f"{root}/q", f"{root}/s")
    first = sorted(map(tuple, loading.load_sales_csv(spark, lines, paths, (src,)).collect()))
    second = sorted(map(tuple, loading.load_sales_csv(spark, lines, paths, (src,)).collect()))
    assert first == second and [r[0] for r in first] == list(range(1, len(first) + 1))
    with pytest.raises(ValueError):
        loading.load_sales_csv(spark, lines, loading.LoadPaths(src, f"{root}/q", f"{root}/s"), (src,))
    with pytest.raises(FileNotFoundError):
        table_scan(spark, f"{root}/no_such_feed")
    assert table_scan(spark, f"{root}/t").count() == len(first)  # the stored table is still there


def test_backtest_equals_one_shock_per_scenario(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/pos_transactions.parquet")
    scenarios = spark.read.parquet(f"{data_root}/sf0.001/drop_scenarios.parquet")
    got = {r["scenario_id"]: r for r in backtest.drop_backtest(df, scenarios).collect()}
    from dropscope.functions.calendar import shift_iso_week
    for s in scenarios.collect():
        shocked = prep.segment_shock(df, {"region": s["region"], "category": s["category"], "week": s["week"]},
                                     s["drop_rate"], s["jitter"], s["shock_seed"])
        periods = Periods("week", shift_iso_week(s["week"], -1), s["week"])
        c = cmp.compare(shocked, ["region", "category"], periods, REVENUE_ONLY)
        worst = cmp.worst_segment(c).collect()
        seg = c.where((F.col("region") == s["region"]) & (F.col("category") == s["category"])).collect()
        row = got[s["scenario_id"]]
        assert row["segment_change"] == (seg[0]["revenue_pct_change"] if seg else None)
        assert (row["detected_region"], row["detected_category"]) == (
            (worst[0]["region"], worst[0]["category"]) if worst else (None, None))


def test_shock_check_leaves_the_number_of_tasks_to_spark(spark, tmp_path):
    spark.createDataFrame([], SALES_SCHEMA).write.parquet(f"{tmp_path}/pos_transactions.parquet")
    found = jobs.shock_determinism_check(spark, str(tmp_path))
    assert "REPARTITION_BY_NUM" not in found._jdf.queryExecution().toString()
    assert tuple(found.first()) == (0, 0)


def test_split_is_stored_without_sorting_rows_by_part(spark):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    writers = F.udf(lambda: TaskContext.get().getLocalProperty(name))
    rows = spark.createDataFrame([(1, None), (2, "zero_units"), (3, None)], "n int, reason string").withColumn("writers", writers())
    stored = jobs._stored_split(spark, rows, "split-test")
    assert sorted((r["n"], r["clean"], r["writers"]) for r in stored.collect()) == [(1, True, "2"), (2, False, "2"), (3, True, "2")]
    assert spark.conf.get(name) == before
