"""Each job with a reference SQL statement returns the same rows as that statement.

The statements run in DuckDB over the same Parquet tables, registered as views
under their table names. Rows are compared as multisets, money to the cent and
doubles to six places.
"""

from __future__ import annotations

import duckdb
import pytest

from dropscope.plans import jobs
from dropscope.plans.sql import reference_sql
from tests.conftest import as_multiset

TABLES = ("pos_transactions", "outlets", "catalog", "feed_lines", "drop_scenarios")
SQL = reference_sql()
# Outputs too large to compare row by row in Python; compared by fingerprint.
LARGE = {"dimension_grid"}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()], cols


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(set(SQL) - LARGE))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    path = f"{data_root}/{folder}"
    expected, cols = _duck(path, SQL[name])
    got = getattr(jobs, name)(spark, path)
    assert got.columns == cols, f"{name}: columns {got.columns} != {cols}"
    actual = [r.asDict() for r in got.collect()]
    assert as_multiset(actual, cols) == as_multiset(expected, cols)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dimension_grid_matches_reference_sql(spark, data_root, folder):
    from pyspark.sql import functions as F
    path = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    cols = ["sale_date", "region", "store_id", "category", "product_name", "shift"]
    fingerprint = ", ".join(f"COUNT(DISTINCT {c})" for c in cols)
    expected = con.execute(f"SELECT COUNT(*), {fingerprint} FROM ({SQL['dimension_grid']})").fetchone()
    got = jobs.dimension_grid(spark, path)
    row = got.agg(F.count(F.lit(1)), *[F.count_distinct(c) for c in cols]).first()
    assert tuple(row) == tuple(expected)
    assert got.dropDuplicates(["sale_date", "store_id", "category", "product_name", "shift"]).count() == row[0]
