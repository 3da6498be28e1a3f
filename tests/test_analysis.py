"""Drill verdicts, scope and the whole analysis on hand-built segments."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropscope.model import Periods
from dropscope.operators.prepare import segment_shock
from dropscope.plans.analysis import findings_summary, root_cause_analysis, uniformity

PERIODS = Periods("week", "Week_1", "Week_2")
SCHEMA = "region string, category string, store_id string, product_name string, week string, revenue decimal(18,2), units_sold bigint"


def _cells(spark, week2):
    rows = []
    for s in ("S1", "S2"):
        for p in ("P1", "P2"):
            rows.append(("R", "C", s, p, "Week_1", D("100.00"), 10))
            rows.append(("R", "C", s, p, "Week_2", D(week2(s, p)), 10))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("week2, change, scope", [
    (lambda s, p: "60.00", -40.0, "systemic"),
    (lambda s, p: "40.00" if s == "S1" else "100.00", -30.0, "store_specific"),
    (lambda s, p: "40.00" if p == "P1" else "100.00", -30.0, "product_specific"),
    (lambda s, p: "0.00" if (s, p) == ("S1", "P1") else "100.00", -25.0, "mixed"),
    (lambda s, p: "95.00", -5.0, "no_anomaly"),
])
def test_scope_verdicts(spark, week2, change, scope):
    analysis = root_cause_analysis(_cells(spark, week2), drill_by=("store_id", "product_name"), periods=PERIODS)
    row = findings_summary(analysis).first()
    assert row["worst_change"] == change
    assert row["scope"] == scope
    assert row["rows_analysed"] == 8


def test_uniformity_counts(spark):
    analysis = root_cause_analysis(_cells(spark, lambda s, p: "40.00" if s == "S1" else "100.00"), periods=PERIODS)
    got = {r["level"]: r.asDict() for r in uniformity(analysis).collect()}
    assert got["store"]["members"] == 2 and got["store"]["members_flagged"] == 1
    assert got["store"]["verdict"] == "concentrated" and got["product"]["verdict"] == "uniform"


def test_planted_drop_is_found_with_its_stores(spark):
    """A shocked segment in an otherwise flat table is the worst one, with every store falling."""
    rows = []
    for region in ("North", "South", "East"):
        for category in ("Dairy", "Bakery"):
            for store in range(4):
                for week in ("Week_1", "Week_2"):
                    for product in range(3):
                        units = 50 + (store * 7 + product * 3) % 11
                        rows.append((region, category, f"{region[:1]}{store}", f"{category}-{product}", week,
                                     D(units) * D("2.50"), units, D("2.50")))
    df = spark.createDataFrame(rows, SCHEMA + ", unit_price decimal(10,2)")
    df = df.withColumn("cost", F.lit(None).cast("decimal(18,2)"))
    shocked = segment_shock(df, {"region": "South", "category": "Dairy", "week": "Week_2"}, 0.40, 0.05, seed=42)
    analysis = root_cause_analysis(shocked, periods=PERIODS)
    worst = analysis.worst.first()
    assert (worst["region"], worst["category"]) == ("South", "Dairy")
    assert -50.0 < worst["revenue_pct_change"] < -30.0
    stores = analysis.drilldown("store_id").collect()
    assert len(stores) == 4 and all(r["revenue_pct_change"] < 0 for r in stores)


def test_findings_of_an_analysis_by_one_key(spark):
    analysis = root_cause_analysis(_cells(spark, lambda s, p: "60.00"), keys=("region",), periods=PERIODS)
    row = findings_summary(analysis).first()
    assert (row["worst_region"], row["worst_category"], row["worst_change"]) == ("R", None, -40.0)
