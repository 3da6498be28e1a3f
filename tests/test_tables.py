"""Stored tables: full replace, verification, CSV round trip, partition refresh, upsert."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from dropscope.model import SALES_SCHEMA
from dropscope.operators.prepare import current_versions
from dropscope.session import setting
from dropscope.sources import tables, upsert


def _rows():
    # Made-up records with awkward text: edge spaces, quotes, commas, a line break, non-ASCII, empty and null.
    base = dict(txn_id=1, sale_date=dt.date(2025, 11, 17), week="2025-W47", region="North", store_id="N-1",
                category="Dairy", product_name="Milk", shift="early", units_sold=2, unit_price=D("1.50"),
                revenue=D("3.00"), cost=D("1.05"), received_at=dt.datetime(2025, 11, 17, 9, 0, 0, 123456), batch_id=10)
    labels = [" Milk ", 'Say "cheese", please', "two\nlines", "Łąka Złota", "", None, "a,b", "\ue000"]
    out = []
    for i, label in enumerate(labels):
        r = dict(base, txn_id=i + 1, product_name=label, week=None if i == 3 else base["week"])
        out.append(tuple(r[c] for c in SALES_SCHEMA.fieldNames()))
    out.append(out[0])  # an exact repeat
    return out


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(_rows(), SALES_SCHEMA)


def test_refusals_and_missing_paths(spark, sales):
    out = tempfile.mkdtemp(prefix="tbl-")
    with pytest.raises(ValueError):
        tables.table_replace(sales, out + "/x", sources=(out + "/x/",))
    with pytest.raises(FileNotFoundError):
        tables.table_scan(spark, out + "/missing")
    with pytest.raises(FileNotFoundError):
        tables.csv_read(spark, out + "/missing", SALES_SCHEMA)


def test_load_verify(spark, sales):
    out = tempfile.mkdtemp(prefix="tbl-") + "/sales"
    tables.table_replace(sales, out, ["week"])
    rows = tables.load_verify(spark, out, SALES_SCHEMA, expected_rows=9).orderBy("position").collect()
    assert [r["column_name"] for r in rows] == SALES_SCHEMA.fieldNames() and rows[0]["row_count"] == 9
    with pytest.raises(ValueError):
        tables.load_verify(spark, out, SALES_SCHEMA, expected_rows=8)


def test_refresh_rewrites_only_touched_partitions(spark, sales):
    root = tempfile.mkdtemp(prefix="refresh-")
    first = sales.where(F.col("txn_id") <= 3)
    later = sales.where(F.col("txn_id") > 3).withColumn("week", F.coalesce(F.col("week"), F.lit("2025-W48")))
    tables.table_replace(first.withColumn("week", F.when(F.col("txn_id") == 1, "2025-W46").otherwise(F.col("week"))),
                         root + "/t", ["week"])
    untouched = sorted(os.listdir(root + "/t/version-1/week_key=v2025-W46"))
    tables.refresh_partitions(spark, later, root + "/t", "week", root + "/staging")
    assert sorted(os.listdir(root + "/t/version-1/week_key=v2025-W46")) == untouched
    assert tables.read_back(spark, root + "/t", SALES_SCHEMA).count() == 9


def test_csv_text_quotes_edge_spaces_and_keeps_a_header(spark):
    out = tempfile.mkdtemp(prefix="csv-") + "/out"
    df = spark.createDataFrame([(" a", 1), ("b", None), ("", 2)], "name string, n int").coalesce(1)
    tables.csv_sink(df, out)
    assert [r[0] for r in spark.read.text(out).collect()] == ["name,n", '" a",1', "b,", '"",2']
    tables.csv_sink(df.limit(0), out)
    assert [r[0] for r in spark.read.text(out).collect()] == ["name,n"]


def test_merge_restarts_after_a_stop_in_its_first_record(spark, sales):
    target = tempfile.mkdtemp(prefix="ups-")
    os.makedirs(target + "/applied/run=1/_temporary")
    assert upsert.upsert_run(spark, sales, target)
    assert upsert.latest_state(spark, target, SALES_SCHEMA).count() == 8


def test_upsert_finds_rows_of_pending_batches_without_a_shuffle(spark, sales):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):  # as for a large table
        batches = upsert.pending_batches(sales, None, None, "received_at", "batch_id")
        few = upsert.rows_of(sales, batches, "batch_id")
        many = upsert.rows_of(sales, batches, "batch_id", most=0)
        assert "SortMergeJoin" not in few._jdf.queryExecution().executedPlan().toString()
        assert few.count() == many.count() == sales.count()
