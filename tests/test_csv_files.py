"""Loading real CSV files from a folder. All file contents are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from dropscope.model import CSV_COLUMNS
from dropscope.sources import csv_files

GOOD = {"date": "2025-11-17", "week": "2025-W47", "region": "North", "store_id": " N-1", "category": "Dairy",
        "product_name": '"Milk ""Fresh"", 1L"', "shift": "early", "units_sold": "2", "unit_price": "1.50",
        "revenue": "3.00", "cost": "1.05"}


def csv(names, *rows, end="\n"):
    return end.join([",".join(names), *[",".join({**GOOD, "promo": "x", **r}[n] for n in names) for r in rows]]) + end


def test_columns_are_matched_by_name_in_every_file(spark, tmp_path):
    other = ["promo", *reversed(CSV_COLUMNS)]
    files = {
        "a.csv": "﻿" + csv(CSV_COLUMNS, {"units_sold": "1"}, {"units_sold": "3x"}, end="\r\n"),
        "deep/b.csv": csv(other, {"units_sold": "4"}, {"units_sold": "4"}) + "\n\r\n" + "only,three,fields\n",
        "c.csv": csv(CSV_COLUMNS[:-1], {}), "d.csv": csv([*CSV_COLUMNS, "cost"], {}), "empty.csv": "",
        # A data line that equals the header is a bad line, not a second header.
        "part=1/e.csv": csv(CSV_COLUMNS, {"units_sold": "5"}) + ",".join(CSV_COLUMNS) + "\n",
    }
    for name, text in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(text, encoding="utf-8", newline="")
    got = csv_files.load_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert got.columns == CSV_COLUMNS
    rows = got.collect()
    assert sorted(r["units_sold"] for r in rows) == [1, 4, 4, 5]
    assert {(r["store_id"], r["product_name"]) for r in rows} == {(" N-1", 'Milk "Fresh", 1L')}
    refused = Counter((r["file"].rsplit("/", 1)[1], r["reason"]) for r in csv_files.rejected_csv_lines(spark, f"{tmp_path}/out").collect())
    assert refused == {("a.csv", "bad_units"): 1, ("b.csv", "field_count"): 1, ("c.csv", "bad_header"): 1, ("d.csv", "bad_header"): 1,
                       ("e.csv", "bad_date"): 1}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv").write_text(csv(list(reversed(CSV_COLUMNS)), *[{"units_sold": str(k)} for k in range(5000)]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert csv_files.parsed_files(spark, f"{tmp_path}/in").rdd.getNumPartitions() > 3
        rows = csv_files.load_csv_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(r["units_sold"] for r in rows) == list(range(5000))
    assert csv_files.rejected_csv_lines(spark, f"{tmp_path}/out").count() == 0


def test_a_missing_folder_is_reported(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.load_csv_files(spark, f"{tmp_path}/nothing", f"{tmp_path}/out")
