"""Comparison semantics: exact rounding, zero and negative baselines, ties, ranks and flags."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropscope.functions.change import pct_change
from dropscope.model import REVENUE_ONLY, Periods
from dropscope.operators import compare as cmp

PERIODS = Periods("week", "Week_1", "Week_2")

# Edge cases: (segment, Week_1 revenue or None, Week_2 revenue or None, change, rank, flagged).
EDGES = [
    ("A", "100.00", "50.00", -50.0, 2, True),
    ("B", "200.00", "100.00", -50.0, 2, True),
    ("C", "80.00", None, -100.0, 1, True),
    ("D", None, "40.00", None, 10, False),
    ("E", "1000.00", "800.00", -20.0, 6, False),
    ("F", "100000.00", "79999.00", -20.0, 5, False),
    ("G", "200.00", "202.01", 1.01, 9, False),
    ("H", "100000.00", "99999.00", 0.0, 7, False),
    ("I", None, None, None, 10, False),
    ("J", "-100.00", "-50.00", -50.0, 2, True),
    ("K", "1000000000.00", "1001249999.99", 0.12, 8, False),
]


@pytest.fixture(scope="module")
def edges(spark):
    rows = []
    for seg, w1, w2, *_ in EDGES:
        if w1 is not None:
            rows.append((seg, "Week_1", D(w1)))
        if w2 is not None:
            rows.append((seg, "Week_2", D(w2)))
        if w1 is None and w2 is None:
            rows.append((seg, "Week_3", D("5.00")))
    return spark.createDataFrame(rows, "segment string, week string, revenue decimal(18,2)")


def test_changes_ranks_and_flags(edges):
    ranked = cmp.anomaly_flag(cmp.drop_rank(cmp.compare(edges, ["segment"], PERIODS, REVENUE_ONLY)))
    got = {r["segment"]: (r["revenue_pct_change"], r["drop_rank"], r["flagged"]) for r in ranked.collect()}
    for seg, _, _, change, rank, flagged in EDGES:
        assert got[seg] == (change, rank, flagged), seg
    h = got["H"][0]
    assert str(h) == "0.0"  # never -0.0


def test_worst_and_top_skip_null_changes(edges):
    c = cmp.compare(edges, ["segment"], PERIODS, REVENUE_ONLY)
    assert [r["segment"] for r in cmp.worst_segment(c, ["segment"]).collect()] == ["C"]
    top = cmp.top_drops(c, ["segment"], 5).orderBy("position").collect()
    assert [r["segment"] for r in top] == ["C", "A", "B", "J", "F"]


def test_empty_table_gives_empty_results_and_one_overall_row(spark):
    empty = spark.createDataFrame([], "region string, category string, week string, revenue decimal(18,2), units_sold bigint")
    assert cmp.wow_change(empty, ["region", "category"], PERIODS).count() == 0
    assert cmp.worst_segment(cmp.compare(empty, ["region", "category"], PERIODS)).count() == 0
    row = cmp.overall_change(empty, PERIODS).collect()
    assert len(row) == 1 and row[0]["revenue_pct_change"] is None and row[0]["w1_revenue"] == D("0.00")


def test_null_keys_and_quotes_are_plain_values(spark):
    rows = [(None, "it's", "Week_1", D("10.00"), 1), (None, "it's", "Week_2", D("5.00"), 1),
            ("R", None, "Week_1", D("10.00"), 1), ("R", None, "Week_2", D("9.00"), 1)]
    df = spark.createDataFrame(rows, "region string, category string, week string, revenue decimal(18,2), units_sold bigint")
    worst = cmp.worst_segment(cmp.compare(df, ["region", "category"], PERIODS)).collect()
    assert (worst[0]["region"], worst[0]["category"], worst[0]["revenue_pct_change"]) == (None, "it's", -50.0)


# Published comparisons (baseline, current, rounded change) from the original report.
PUBLISHED = [
    ("346260.47", "203646.14", -41.19, 2), ("124245", "72907", -41.32, 0),
    ("8194800.45", "8037025.19", -1.93, 2), ("2619902", "2563159", -2.17, 0),
    ("30295.13", "17000.47", -43.88, 2), ("10711", "6145", -42.63, 0),
    ("15950.08", "8947.20", -43.9, 2), ("12461", "6990", -43.9, 0),
    ("468761.17", "464355.36", -0.94, 2), ("99556", "98780", -0.78, 0),
    ("329285.27", "326191.56", -0.94, 2), ("100502", "99967", -0.53, 0),
    ("215979.68", "220110.04", 1.91, 2), ("99523", "100618", 1.1, 0),
]


def test_published_percentages(spark):
    rows = [(D(b), D(c)) for b, c, _, _ in PUBLISHED]
    df = spark.createDataFrame(rows, "b decimal(20,2), c decimal(20,2)")
    got = df.select(*[pct_change(F.col("b"), F.col("c"), 2).alias("p")]).collect()
    for (b, c, want, scale), r in zip(PUBLISHED, got):
        assert r["p"] == want, (b, c)


def test_published_rank_uses_unrounded_change(spark):
    # Both round to -0.94; the raw ratios order them 3 then 4 in the report.
    rows = [("Berlin", "Bakery", "Week_1", D("468761.17"), 1), ("Berlin", "Bakery", "Week_2", D("464355.36"), 1),
            ("Cologne", "Dairy", "Week_1", D("329285.27"), 1), ("Cologne", "Dairy", "Week_2", D("326191.56"), 1)]
    df = spark.createDataFrame(rows, "region string, category string, week string, revenue decimal(18,2), units_sold bigint")
    ranked = {r["region"]: r["drop_rank"] for r in cmp.wow_change(df, ["region", "category"], PERIODS).collect()}
    assert ranked == {"Berlin": 1, "Cologne": 2}


def test_results_do_not_depend_on_partitioning(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/pos_transactions.parquet")
    a = cmp.wow_change_report(df, ["region", "category"], Periods("week", "2025-W47", "2025-W48"))
    b = cmp.wow_change_report(df.repartition(13, "store_id"), ["region", "category"],
                              Periods("week", "2025-W47", "2025-W48"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
