"""Causes behind a change, on small made-up tables with values worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from dropscope.model import Periods
from dropscope.operators import causes

WEEKS = Periods("week", "w1", "w2")
SCHEMA = ("region string, category string, store_id string, product_name string, week string, units_sold bigint, "
          "revenue decimal(18,2)")


def facts(spark, rows):
    return spark.createDataFrame([(*r[:-1], None if r[-1] is None else D(r[-1])) for r in rows], SCHEMA)


def test_effects_add_up(spark):
    rows = [("N", "a", "s", "milk", "w1", 3, "10.00"), ("N", "a", "s", "milk", "w2", 4, "12.00"),
            ("N", "a", "s", "new", "w2", 1, "5.00"), ("N", "a", "s", "gone", "w1", 2, "7.00"),
            # Only returns in the baseline.
            ("N", "a", "s", "back", "w1", -1, "-2.00"), ("N", "a", "s", "back", "w2", 1, "2.00"),
            (None, "b", "s", None, "w1", 1, None), ("N", "c", "s", "x", "w0", 1, "1.00")]
    got = {(r[0], r[1]): tuple(r)[2:] for r in causes.change_causes(facts(spark, rows), periods=WEEKS).collect()}
    # Milk: one more unit at 10 / 3 each is 3.33; the other -1.33 of its change of 2.00 is price.
    assert got == {("N", "a"): (D("4.00"), D("3.33"), D("-1.33"), D("2.00")),
                   (None, "b"): (D(0), D(0), D(0), D(0)), ("N", "c"): (D(0), D(0), D(0), D(0))}


def test_effects_round_halves_away_from_zero(spark):
    rows = [("N", "a", "s", "p", "w1", 2, "0.01"), ("N", "a", "s", "p", "w2", 3, "0.01"),
            ("N", "b", "s", "p", "w1", 2, "0.01"), ("N", "b", "s", "p", "w2", 1, "0.01")]
    got = {r["category"]: r["volume_effect"] for r in causes.change_causes(facts(spark, rows), periods=WEEKS).collect()}
    assert got == {"a": D("0.01"), "b": D("-0.01")}


@pytest.mark.parametrize("shares, scope", [
    ({("s1", "p1"): (50, 0), ("s2", "p2"): (50, 50)}, "mixed"),
    ({("s1", "p1"): (30, 0), ("s1", "p2"): (30, 0), ("s2", "p1"): (20, 20), ("s2", "p2"): (20, 20)}, "store_specific"),
    ({("s1", "p1"): (30, 0), ("s2", "p1"): (30, 0), ("s1", "p2"): (20, 20), ("s2", "p2"): (20, 20)}, "product_specific"),
    ({(s, p): (10, 5) for s in ("s1", "s2") for p in ("p1", "p2", None)}, "systemic"),
])
def test_scope_of_a_fall(spark, shares, scope):
    rows = [("N", "a", s, p, w, 1, f"{v}.00") for (s, p), values in shares.items() for w, v in zip(("w1", "w2"), values)]
    rows += [("N", "steady", "s1", "p1", w, 1, "9.00") for w in ("w1", "w2")] + [(None, "a", "s1", "p1", "w1", 1, "3.00")]
    found = causes.drop_diagnosis(facts(spark, rows), periods=WEEKS)
    assert [(r["category"], r["scope"], r["top_store"], r["top_product"]) for r in found.segments.collect()] == [("a", scope, "s1", "p1")]
    assert tuple(found.left_out.first()) == (1, D("3.00"), D("0.00"))


def test_dimensions_of_any_table_add_up(spark):
    rows = [("N", "A ", "s1", "milk", "w1", 2, "8.00"), ("N", "A ", "s2", "milk", "w2", 1, "2.00"),
            ("N", "A ", "s9", "twice", "w1", 1, "4.00"), ("N", "b", "s1", "milk", "w1", 1, "1.00"), ("N", "b", "s1", "milk", "w2", 1, "1.00")]
    stores = spark.createDataFrame([("s1", "big", "x"), ("s2", "small", "y")], "store_id string, size string, region string")
    goods = spark.createDataFrame([("milk", "a", "Moo"), ("milk", "b", "Baa"), ("twice", "a", "One"), ("twice", "A", "Two")],
                                  "product_name string, category string, brand string")
    masters = {"stores": causes.MasterTable(stores, "store_id"), "goods": causes.MasterTable(goods, "product_name", "category")}
    found = causes.dimension_drilldown(facts(spark, rows), ("brand", "size", "stores.region", "region"), masters, periods=WEEKS)
    got = {(r["dimension"], r["member"]): (r["w1_revenue"], r["w2_revenue"]) for r in found.collect()}
    assert got == {("brand", "Moo"): (8, 2), ("brand", None): (4, 0), ("size", "big"): (8, 0), ("size", "small"): (0, 2),
                   ("size", None): (4, 0), ("stores.region", "x"): (8, 0), ("stores.region", "y"): (0, 2),
                   ("stores.region", None): (4, 0), ("region", "N"): (12, 2)}
    with pytest.raises(ValueError, match="no column colour"):
        causes.dimension_drilldown(facts(spark, rows), ("colour",), masters, periods=WEEKS)
