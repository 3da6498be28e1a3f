"""Estimates and the significance test, held against what they promise over many made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dropscope.model import Periods
from dropscope.operators import estimate

WEEKS = ["2025-W45", "2025-W46", "2025-W47", "2025-W48"]
REVIEW = Periods("week", "2025-W47", "2025-W48")


def invented_sales(spark, tables, segments, drop=None):
    """Sales of several tables: segments from 20 to 2000 records a week, which wobble by 4% from week to week."""
    import pandas as pd
    rng = np.random.default_rng(8)
    parts = []
    for t in range(tables):
        for s in range(segments):
            size = 20 * 100 ** (s / (segments - 1))
            for w in WEEKS:
                level = size * (1 + 0.04 * rng.normal()) * (1 - drop if drop and w == WEEKS[-1] and s == segments - 3 else 1)
                n = rng.poisson(level)
                parts.append(pd.DataFrame({"run": t, "region": f"r{s:02}", "category": "c", "week": w, "revenue": rng.lognormal(1, 0.6, n).round(2)}))
    return spark.createDataFrame(pd.concat(parts, ignore_index=True))


def test_few_tables_without_a_drop_have_a_significant_segment(spark):
    found = estimate.drop_significance(invented_sales(spark, 120, 25), periods=REVIEW, within=["run"])
    tables = found.groupBy("run").agg(F.max("significant").alias("any"), F.count("*").alias("n")).collect()
    assert all(r["n"] == 25 for r in tables) and len(tables) == 120
    # 6 of 120 are expected; more than 14 would happen by chance in less than one case of 500.
    assert sum(r["any"] for r in tables) <= 14


def test_a_planted_drop_is_found(spark):
    found = estimate.drop_significance(invented_sales(spark, 15, 25, drop=0.4), periods=REVIEW, within=["run"])
    hits = {r["run"] for r in found.where("significant AND region = 'r22'").collect()}
    assert len(hits) == 15


def test_normal_tail(spark):
    z = [0.0, -1.0, -1.959964, -3.0, -5.0]
    got = [r[0] for r in spark.createDataFrame([(x,) for x in z], "z double").select(estimate.normal_tail(F.col("z"))).collect()]
    assert got == pytest.approx([0.5, 0.1586553, 0.025, 0.0013499, 2.87e-7], abs=1e-7)


def test_intervals_hold_the_exact_change(spark):
    import pandas as pd
    rng = np.random.default_rng(4)
    n = 12_000
    units = pd.DataFrame({"txn_id": np.arange(n), "region": rng.choice(["n", "s"], n), "category": "c",
                          "week": rng.choice(WEEKS[2:], n, p=[0.55, 0.45]), "revenue": rng.lognormal(1, 0.8, n).round(2)})
    # A third of the transactions came several times.
    rows = pd.concat([units, *[units[units.txn_id % 3 == 0]] * 3], ignore_index=True)
    exact = rows.pivot_table(index="region", columns="week", values="revenue", aggfunc="sum")
    change = {r: 100 * (exact.loc[r, WEEKS[3]] / exact.loc[r, WEEKS[2]] - 1) for r in "ns"}
    df = spark.createDataFrame(rows).coalesce(2).cache()
    held = []
    for seed in range(40):
        for r in estimate.sampled_wow_estimate(df, periods=REVIEW, seed=seed).collect():
            held.append(r["ci_low"] <= change[r["region"]] <= r["ci_high"])
    df.unpersist()
    # 95% are expected; fewer than 88% of 80 would happen in one case of 200.
    assert len(held) == 80 and np.mean(held) >= 0.88


def test_the_sample_reads_only_needed_columns(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/pos_transactions.parquet")
    plan = estimate.sampled_wow_estimate(df, periods=REVIEW)._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema"):].splitlines()[0]
    assert "txn_id" in schema and "product_name" not in schema and "cost" not in schema and "store_id" not in schema
