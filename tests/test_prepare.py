"""Preparation operators checked against brute-force versions on small inputs."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from dropscope.operators import prepare as prep

SHOCK = {"region": "Eastmoor", "category": "Drinks", "week": "2025-W48"}


def test_surrogate_key_is_dense_and_ordered(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/pos_transactions.parquet")
    ids = prep.surrogate_key(df, ["received_at", "txn_id", "batch_id"], "id").collect()
    n = df.count()
    assert sorted(r["id"] for r in ids) == list(range(1, n + 1))
    by_id = sorted(ids, key=lambda r: r["id"])
    keys = [(r["received_at"], r["txn_id"], r["batch_id"]) for r in by_id]
    assert keys == sorted(keys)


def test_derived_cost_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1, D("3.50")), (-1, D("3.50")), (3, None)], "units_sold bigint, unit_price decimal(10,2)")
    got = [(r["revenue_calc"], r["cost_calc"]) for r in prep.derived_measures(df).collect()]
    assert got == [(D("3.50"), D("1.23")), (D("-3.50"), D("-1.23")), (None, None)]


def test_dimension_grid_equals_brute_force(spark):
    stores = spark.createDataFrame([("N", "N-1"), ("N", "N-2"), ("S", "S-1")], "region string, store_id string")
    products = spark.createDataFrame([("Dairy", "Milk"), ("Dairy", "Butter"), ("Bakery", "Milk")],
                                     "category string, product_name string")
    grid = prep.dimension_grid(spark, dt.date(2025, 11, 3), 4, stores, products, ["early", "late"], buckets=2)
    got = sorted(tuple(r) for r in grid.select("sale_date", "store_id", "category", "product_name", "shift").collect())
    want = sorted((dt.date(2025, 11, 3) + dt.timedelta(days=d), s, c, p, sh)
                  for d in range(4) for (_, s) in stores.collect() for (c, p) in products.collect()
                  for sh in ("early", "late"))
    assert got == want


def test_current_versions_keep_latest(spark):
    rows = [(1, dt.datetime(2025, 11, 1), 5), (1, dt.datetime(2025, 11, 3), 7), (1, dt.datetime(2025, 11, 3), 7),
            (2, dt.datetime(2025, 11, 2), 1)]
    df = spark.createDataFrame(rows, "txn_id bigint, received_at timestamp_ntz, units_sold bigint")
    got = {r["txn_id"]: r["units_sold"] for r in prep.current_versions(df).collect()}
    assert got == {1: 7, 2: 1}


def test_price_lookup_statuses(spark):
    prices = spark.createDataFrame([("Dairy", "Milk", D("1.00")), ("Dairy", "Milk", D("1.10")),
                                    ("Dairy", "Butter", None), ("Bakery", "Bread", D("2.00"))],
                                   "category string, product_name string, unit_price decimal(10,2)")
    sales = spark.createDataFrame([(1, "Dairy", "Milk"), (2, "Dairy", "Butter"), (3, "Bakery", "Bread"),
                                   (4, "Bakery", "Cake"), (5, None, "Bread")],
                                  "txn_id bigint, category string, product_name string")
    got = {r["txn_id"]: (r["price_status"], r["list_price"]) for r in prep.price_lookup(sales, prices).collect()}
    assert got == {1: ("ambiguous", None), 2: ("unpriced", None), 3: ("ok", D("2.00")), 4: ("unknown", None),
                   5: ("unknown", None)}


def test_period_label_drops_other_dates(spark):
    df = spark.createDataFrame([(dt.date(2025, 11, 16),), (dt.date(2025, 11, 17),), (dt.date(2025, 11, 23),),
                                (dt.date(2025, 11, 24),), (dt.date(2025, 11, 30),), (dt.date(2025, 12, 1),), (None,)],
                               "sale_date date")
    got = [(r["sale_date"].day, r["period"]) for r in prep.period_label(df, "sale_date", dt.date(2025, 11, 17)).orderBy("sale_date").collect()]
    assert got == [(17, "Week_1"), (23, "Week_1"), (24, "Week_2"), (30, "Week_2")]


def test_dimension_grid_is_made_by_many_tasks(spark):
    stores = spark.createDataFrame([("North", f"N-{i}") for i in range(8)], "region string, store_id string")
    products = spark.createDataFrame([("Dairy", f"Milk {i}") for i in range(8)], "category string, product_name string")
    grid = prep.dimension_grid(spark, dt.date(2025, 11, 3), 4, stores, products, ["early", "late"])
    assert grid.select(F.spark_partition_id()).distinct().count() > 20 and grid.count() == 8 * 8 * 4 * 2
