"""Alerts as known at each day's cut-off, against a plain run for every day."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from dropscope.operators import alerts

DAY = dt.timedelta(days=1)


def change(sums):
    before, now = sums
    return None if not before else round(float((now - before) * 100 / before), 2)


def test_equals_a_run_for_every_day(spark):
    # Invented transactions in up to four versions; later ones may move to another segment or lose their date.
    rng = random.Random(3)
    first, rows = dt.date(2025, 3, 1), []
    for txn in range(400):
        arrival = dt.datetime(2025, 3, 1) + DAY * rng.randrange(20)
        for batch in range(rng.choice([1, 1, 2, 4])):
            date = rng.choice([first + DAY * rng.randrange(22), None]) if rng.random() < 0.2 else arrival.date()
            rows.append((txn, arrival, batch, date, rng.choice(["n", "s", None]), "c", rng.choice([None, D(rng.randrange(-2, 30))])))
            arrival += dt.timedelta(hours=rng.choice([0, 1, 12, 24, 100]))
    rows += rows[:30]
    df = spark.createDataFrame(rows, "txn_id bigint, received_at timestamp_ntz, batch_id bigint, sale_date date, region string, "
                                     "category string, revenue decimal(18,2)")
    want = set()
    for day in (first + DAY * k for k in range(6, 22)):
        sums = []
        for until in (dt.datetime.combine(day + 2 * DAY, dt.time()), dt.datetime.max):
            latest = {}
            for r in sorted((r for r in rows if r[1] < until), key=lambda r: r[1:3]):
                latest[r[0]] = r
            by = defaultdict(lambda: [D(0), D(0)])
            for _, _, _, date, region, category, revenue in latest.values():
                if None not in (date, region, revenue) and day - 13 * DAY <= date <= day:
                    by[region, category][date > day - 7 * DAY] += revenue
            sums.append(by)
        for key in sums[0]:
            known, final = change(sums[0][key]), change(sums[1][key])
            if known is not None and known < -20:
                want.add((day, *key, known, final, final is not None and final < -20))
    got = alerts.drop_alerts(df, first + 6 * DAY, first + 21 * DAY).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 5


def test_facts_are_read_once(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/pos_transactions.parquet")
    plan = alerts.drop_alerts(df, dt.date(2025, 11, 16), dt.date(2025, 11, 30))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
