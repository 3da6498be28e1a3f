"""Jobs over a folder of a few made-up records, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from dropscope.model import CSV_COLUMNS, SALES_SCHEMA
from dropscope.plans import jobs

FIRST, SECOND, EARLIER = (dt.date(2025, 11, 18), "2025-W47"), (dt.date(2025, 11, 25), "2025-W48"), (dt.date(2025, 11, 11), "2025-W46")
# Region, category, store, product, units of both weeks; each unit costs 1.00.
SOLD = [("N", "a", "s1", "p", 10, 2), ("N", "a", "s1", "q", 5, 5), ("N", "a", "s2", "p", 5, 5), ("S", "b", "s3", "p", 10, 10)]


def record(txn, when, region, category, store, product, units, **other):
    money = D(units or 0)
    row = dict(txn_id=txn, sale_date=when[0], week=when[1], region=region, store_id=store, category=category, product_name=product,
               shift="early", units_sold=units, unit_price=D(1), revenue=money, cost=D("0.35") * money,
               received_at=dt.datetime(2025, 11, 26), batch_id=1)
    return tuple((row | other)[c] for c in SALES_SCHEMA.fieldNames())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("feed"))
    rows = [record(10 * i + k, when, *r[:4], r[4 + k]) for i, r in enumerate(SOLD) for k, when in enumerate((FIRST, SECOND))]
    bad = [record(90, EARLIER, "X", "x", "s1", "p", 1, shift=None)] * 2 + [
        record(91, EARLIER, "X", "x", "s1", "p", 1, week="2025-W45"), record(92, EARLIER, "X", "x", "s1", "p", 0),
        record(93, EARLIER, "X", "x", "s1", "p", 1, revenue=D("1.01")), record(94, EARLIER, "X", "x", "s9", "p", 1)]
    spark.createDataFrame(rows + bad, SALES_SCHEMA).write.parquet(f"{out}/pos_transactions.parquet")
    spark.createDataFrame([("s1",), ("s2",), ("s3",)], "store_id string").write.parquet(f"{out}/outlets.parquet")
    names = SALES_SCHEMA.fieldNames()
    lines = [",".join(CSV_COLUMNS)] + [",".join(str(r[names.index({"date": "sale_date"}.get(c, c))]) for c in CSV_COLUMNS) for r in rows]
    spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate([*lines, "broken"])],
                          "file_name string, line_no bigint, line string").write.parquet(f"{out}/feed_lines.parquet")
    return out


def test_named_segment(spark, folder):
    got = {(r["level"], r["member"]): (r["w1_revenue"], r["w2_revenue"], r["revenue_pct_change"], r["w2_units"])
           for r in jobs.named_segment_drilldown(spark, folder, "N", "a").collect()}
    assert got == {("store", "s1"): (15, 7, -53.33, 7), ("store", "s2"): (5, 5, 0.0, 5),
                   ("product", "p"): (15, 7, -53.33, 7), ("product", "q"): (5, 5, 0.0, 5)}


def test_quarantine(spark, folder):
    got = {tuple(r) for r in jobs.quarantine_invalid_rows(spark, folder).collect()}
    assert got == {(90, 1, "missing_value", 2), (91, 1, "week_mismatch", 1), (92, 1, "zero_units", 1),
                   (93, 1, "revenue_mismatch", 1), (94, 1, "unknown_store", 1)}
    clean = jobs.quarantine_clean_rows(spark, folder)
    assert clean.columns == SALES_SCHEMA.fieldNames() and {r["txn_id"] for r in clean.collect()} == {0, 1, 10, 11, 20, 21, 30, 31}


def test_descent_follows_the_worst_member(spark, folder):
    got = [tuple(r) for r in jobs.iterative_root_cause_descent(spark, folder).orderBy("depth").collect()]
    assert got == [(1, "region", "N", -40.0, 3), (2, "category", "a", -40.0, 1), (3, "store_id", "s1", -53.33, 2),
                   (4, "product_name", "p", -80.0, 2)]


def test_sketches(spark, folder):
    members = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.approx_distinct_members(spark, folder).collect()}
    assert members == {("N", "a"): (2, 2), ("S", "b"): (1, 1), ("X", "x"): (2, 1)}
    quantiles = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.approx_change_quantiles(spark, folder).collect()}
    assert quantiles[("N", "a")] == pytest.approx((-160 / 3, -160 / 3, 0)) and quantiles[("X", "x")] == (None, None, None)


def test_files_to_findings(spark, folder):
    assert jobs.end_to_end_run(spark, folder).first().asDict() == {
        "rows_analysed": 8, "overall_revenue_change": -26.67, "worst_region": "N", "worst_category": "a", "worst_change": -40.0,
        "flagged_segments": 1, "store_verdict": "concentrated", "product_verdict": "concentrated", "scope": "mixed"}
