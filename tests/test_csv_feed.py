"""Strict CSV parsing of delivered files held as lines.

All file contents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from dropscope.sources import csv_feed

HEADER = "date,week,region,store_id,category,product_name,shift,units_sold,unit_price,revenue,cost"
FILES = {
    # BOM on the header, carriage returns, a quoted label with a comma and doubled quotes, a blank line.
    "in/a.csv": ["﻿" + HEADER + "\r",
                 '2025-11-17,2025-W47,North, N-1 ,Dairy,"Milk ""Fresh"", 1L ",early,2,1.50,3.00,1.05\r',
                 "",
                 "2025-11-18,2025-W47,North,N-1,Dairy,Butter,mid,1,2.00,2.00,0.70"],
    # Columns in another order plus an extra column; one bad line of each kind.
    "in/b.csv": ["promo_flag,cost,revenue,unit_price,units_sold,shift,product_name,category,store_id,region,week,date",
                 "0,0.35,1.00,1.00,1,late,Bread,Bakery,S-2,South,2025-W48,2025-11-24",
                 "0,0.35,1.00,1.00,3x,late,Bread,Bakery,S-2,South,2025-W48,2025-11-24",
                 "0,0.35,1.00,1.00,1,late,Bread,Bakery,S-2,South,2025-W48,24.11.2025",
                 "0,0.35,1,00,1.00,1,late,Bread,Bakery,S-2,South,2025-W48,2025-11-24",
                 "0,,1.00,1.00,1,late,Bread,Bakery,S-2,South,2025-W48,2025-11-24",
                 "0,0.35,1.005,1.00,1,late,Bread,Bakery,S-2,South,2025-W48,2025-11-24"],
    # Header lacks cost: the whole file is refused.
    "in/c.csv": ["date,week,region,store_id,category,product_name,shift,units_sold,unit_price,revenue",
                 "2025-11-24,2025-W48,East,E-1,Dairy,Milk,early,1,1.00,1.00"],
    # A header naming a column twice is refused too.
    "in/d.csv": [HEADER + ",cost", "2025-11-24,2025-W48,East,E-1,Dairy,Milk,early,1,1.00,1.00,0.35,0.35"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(f, i + 1, text) for f, body in FILES.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_accepted_rows_keep_text_and_parse_types(lines):
    got = {(r["file_name"], r["line_no"]): r for r in csv_feed.accepted_rows(csv_feed.parsed_lines(lines)).collect()}
    assert set(got) == {("in/a.csv", 2), ("in/a.csv", 4), ("in/b.csv", 2)}
    a2 = got[("in/a.csv", 2)]
    assert a2["store_id"] == " N-1 " and a2["product_name"] == 'Milk "Fresh", 1L '
    assert a2["date"] == dt.date(2025, 11, 17) and a2["units_sold"] == 2 and a2["cost"] == D("1.05")
    assert got[("in/b.csv", 2)]["region"] == "South"  # matched by name, not position


def test_reasons(lines):
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in csv_feed.rejected_lines(
        csv_feed.parsed_lines(lines)).collect()}
    assert reasons[("in/b.csv", 3)] == "bad_units"
    assert reasons[("in/b.csv", 4)] == "bad_date"
    assert reasons[("in/b.csv", 5)] == "field_count"
    assert reasons[("in/b.csv", 6)] == "empty_field"
    assert reasons[("in/b.csv", 7)] == "bad_money"
    assert reasons[("in/c.csv", 2)] == "bad_header" and reasons[("in/d.csv", 2)] == "bad_header"


def test_line_ends_inside_a_field_are_part_of_it(spark):
    start = "2025-11-24,2025-W48,East,E-1,Dairy,Milk,early"
    body = [HEADER, f'{start},"5\n",1.00,5.00,1.75', f"{start},5,1.00,5.00,1.75\r\r", f"{start},5,1.00,5.00,1.75\r"]
    lines = spark.createDataFrame([("f", i + 1, x) for i, x in enumerate(body)], "file_name string, line_no bigint, line string")
    reasons = {r["line_no"]: r["reason"] for r in csv_feed.rejected_lines(csv_feed.parsed_lines(lines)).collect()}
    assert reasons == {2: "bad_units", 3: "bad_money"}


def test_audit_and_strict_scan(lines):
    audit = {r["file_name"]: r.asDict() for r in csv_feed.file_audit(lines).collect()}
    assert audit["in/a.csv"] == {"file_name": "in/a.csv", "header_ok": True, "data_lines": 2, "blank_lines": 1,
                                 "accepted": 2, "rejected": 0}
    assert audit["in/b.csv"]["accepted"] == 1 and audit["in/b.csv"]["rejected"] == 5
    assert audit["in/c.csv"]["header_ok"] is False and audit["in/c.csv"]["accepted"] == 0
    assert audit["in/d.csv"]["header_ok"] is False
    scanned = csv_feed.csv_scan(lines).collect()
    assert {r["file_name"] for r in scanned} == {"in/a.csv"} and len(scanned) == 2
