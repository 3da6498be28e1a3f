"""Incidents, scopes, outages and repairs on small invented sales, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from dropscope.model import Periods
from dropscope.operators import incidents, outages, repair

FIRST = dt.date(2025, 3, 3)
day = lambda n: FIRST + dt.timedelta(days=n)


def test_low_days_keep_the_usual_revenue_of_their_weekday(spark):
    usual = {n: D(100) for n in range(21)}
    usual |= {8: D(79), 9: D(0), 11: D(80), 15: D(50), 20: D(10)}
    rows = [(day(n), "n", "c", v) for n, v in usual.items() if v] + [(day(12), None, "c", D(5)), (None, "n", "c", D(5))]
    df = spark.createDataFrame(rows, "sale_date date, region string, category string, revenue decimal(18,2)")
    got = sorted(tuple(r) for r in incidents.drop_incidents(df, FIRST, 21).collect())
    # Day 11 fell by exactly the threshold; day 15 is held against day 1, since day 8 was low itself.
    assert got == [
        ("n", "c", day(8), day(9), 2, D(200), D(79), D(121), True),
        ("n", "c", day(15), day(15), 1, D(100), D(50), D(50), True),
        ("n", "c", day(20), day(20), 1, D(100), D(10), D(90), False)]


def test_only_the_widest_scope_of_a_fall_is_returned(spark):
    # Product p fell everywhere, and store n2 in all it sells. Both regions are steady on the whole, but p is all
    # that s sells of category c, and n2 is all that sells category d in n; neither is a part of the first two.
    sales = [("n", "n1", "c", "p", 100, 50), ("n", "n1", "c", "q", 2000, 2000), ("n", "n2", "c", "q", 100, 20), ("n", "n2", "d", "r", 100, 70),
             ("s", None, "c", "p", 100, 50), ("s", None, "d", "r", 800, 800), ("s", "s1", "d", None, 1, 0)]
    rows = [(*keys, week, D(v)) for *keys, a, b in sales for week, v in (("a", a), ("b", b), ("other", 9))]
    df = spark.createDataFrame(rows, "region string, store_id string, category string, product_name string, week string, revenue decimal(18,2)")
    got = {tuple(r) for r in incidents.drop_scopes(df, Periods("week", "a", "b")).collect()}
    assert got == {("all", "product", None, None, "c", "p", D(200), D(100), -50.0),
                   ("store", "all", "n", "n2", None, None, D(200), D(90), -55.0),
                   ("region", "category", "s", None, "c", None, D(100), D(50), -50.0),
                   ("region", "category", "n", None, "d", None, D(100), D(70), -30.0)}
    small = {tuple(r) for r in incidents.drop_scopes(df, Periods("week", "a", "b"), least_share="0.000").collect()}
    assert small - got == {("store", "all", "s", "s1", None, None, D(1), D(0), -100.0),
                           ("all", "product", None, None, "d", None, D(1), D(0), -100.0)}


def test_outages_follow_trading_days_and_count_the_regions_stores(spark):
    rows = []
    def sell(store, product, days, units=1):
        rows.extend((store, product, day(n), units) for n in days)
    for store in "abx":
        sell(store, "always", [n for n in range(14) if n != 8])
    sell("a", "p", [*range(7), 11, 11])
    sell("b", "p", [*range(10)])
    sell("b", "p", [10], units=-1)
    sell("x", "p", range(7))
    sell("a", "short", [*range(1, 7), 12])
    sell("a", "one day", [*range(8), 10])
    sell("a", None, range(7))
    df = spark.createDataFrame(rows, "store_id string, product_name string, sale_date date, units_sold bigint")
    stores = spark.createDataFrame([("a", "n"), ("b", "n")], "store_id string, region string")
    got = {tuple(r) for r in outages.stock_outages(df, stores, FIRST, day(13)).collect()}
    # Nobody sold anything else on day 8, but b sold p, so it is a trading day of b alone.
    assert got == {("n", "a", "p", day(7), day(10), 3, True, 1), ("n", "b", "p", day(10), day(13), 4, False, 2),
                   (None, "x", "p", day(7), day(13), 6, False, None)}


def test_missing_values_are_restored_only_where_they_are_certain(spark):
    full = dict(sale_date=dt.date(2024, 12, 30), week=None, region="wrong", store_id="a", category=" FOOD", product_name="p",
                shift="mid", units_sold=3, unit_price=D("1.50"), revenue=D("4.50"), cost=D("1.00"))
    changes = [{}, {"units_sold": None}, {"unit_price": None}, {"revenue": None, "cost": None}, {"category": None},
               {"units_sold": None, "revenue": D("4.60")}, {"units_sold": None, "unit_price": D(0), "revenue": D(0)},
               {"units_sold": None, "revenue": None}, {"product_name": "twice", "category": None}, {"product_name": "twice", "category": "toys"},
               {"product_name": "new"}, {"store_id": "b"}, {"revenue": D("9.99")}, {"product_name": None}, {"sale_date": None}]
    schema = ("txn_id bigint, sale_date date, week string, region string, store_id string, category string, product_name string, "
              "shift string, units_sold bigint, unit_price decimal(10,2), revenue decimal(18,2), cost decimal(18,2)")
    df = spark.createDataFrame([(i, *(full | c).values()) for i, c in enumerate(changes)], schema)
    stores = spark.createDataFrame([("a", "n")], "store_id string, region string")
    catalog = spark.createDataFrame([(1, "p", "Food"), (2, "twice", "Food"), (3, "twice", "Toys")], "sku bigint, product_name string, category string")
    got = {r["txn_id"]: r for r in repair.repaired_sales(df, stores, catalog).collect()}
    assert [got[i]["reason"] for i in range(len(changes))] == [
        None, None, None, None, None, "units_sold missing", "units_sold missing", "units_sold missing", "several catalog entries", None,
        "not in the catalog", "region missing", None, "product_name missing", "sale_date missing"]
    whole = (dt.date(2024, 12, 30), "2025-W01", "n", "a", 1, "Food", "p", "mid", 3, D("1.50"), D("4.50"))
    assert all(tuple(got[i])[1:12] == whole for i in range(5))
    assert got[3]["cost"] == D("1.58") and got[9]["sku"] == 3 and got[12]["revenue"] == D("9.99")
