"""Physical plans: filters reach the scan, only needed columns are read, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

from dropscope.plans import jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_segment_filter_pushes_equalities_to_the_scan(spark, data_root):
    plan = _plan(jobs.segment_filter(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for needle in ("EqualTo(region,Harbourside)", "EqualTo(category,Fresh Produce)", "EqualTo(week,2025-W48)"):
        assert needle in pushed


def test_comparison_reads_only_its_columns(spark, data_root):
    plan = _plan(jobs.wow_change(spark, f"{data_root}/sf0.001"))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "txn_id" not in schema and "product_name" not in schema and "received_at" not in schema
    assert "region" in schema and "revenue" in schema


def test_no_python_evaluation_in_headline_jobs(spark, data_root):
    for name in ("wow_change", "root_cause_analysis", "csv_scan", "drop_backtest", "price_lookup"):
        plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan, name


def test_date_period_filter_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.date_period_wow_change(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    assert "GreaterThanOrEqual(sale_date" in pushed and "LessThan(sale_date" in pushed


def test_weekly_series_and_contract_read_the_sales_once(spark, data_root):
    assert _plan(jobs.weekly_change_series(spark, f"{data_root}/sf0.001")).count("Location:") == 1
    # The contract's counts are taken in one pass before; only the lists of allowed values are read later.
    assert "pos_transactions" not in _plan(jobs.contract_check(spark, f"{data_root}/sf0.001"))
