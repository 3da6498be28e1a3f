"""Daily alerts as they could have been raised: with the records known at each cut-off, and with all of them.

Records of a transaction arrive in versions. Each version counts from its arrival until
the next one, so what was known on any day is a sum of additions and withdrawals. These
are summed per segment, sale date and day of arrival in one pass over the facts; every
day's comparison is then taken from that small table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.change import pct_change
from dropscope.model import ANOMALY_THRESHOLD, SEGMENT_KEYS


def known_revenue(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Revenue by group, sale date and the day from which it was known at midnight.

    ``revenue`` is what that day's midnight added to or withdrew from the sum known before;
    ``final_revenue`` is the part of current versions. A transaction's later version, by
    received_at and then batch_id, replaces the earlier one, also when it has another group
    or date. Rows without a date, a key or revenue add nothing, but still replace.
    """
    order = Window.partitionBy("txn_id").orderBy("received_at", "batch_id")
    # The first midnight after an arrival.
    midnight = F.date_add(F.to_date("received_at"), 1)
    versions = (df.select("txn_id", "received_at", "batch_id", "sale_date", *keys, "revenue")
                .withColumn("_from", midnight).withColumn("_until", F.lead("_from").over(order)))
    counted = versions.dropna(subset=["sale_date", *keys, "revenue"])
    changes = F.array(
        F.struct(F.col("_from").alias("known_on"), F.col("revenue").alias("known"),
                 F.when(F.col("_until").isNull(), F.col("revenue")).alias("final")),
        F.struct(F.col("_until").alias("known_on"), (-F.col("revenue")).cast("decimal(18,2)").alias("known"),
                 F.lit(None).cast("decimal(18,2)").alias("final")))
    # A version that was replaced before the next midnight was never known at one.
    seen = counted.where(F.col("_until").isNull() | (F.col("_until") > F.col("_from")))
    return (seen.select("sale_date", *keys, F.explode(changes).alias("_c")).where(F.col("_c.known_on").isNotNull())
            .groupBy(*keys, "sale_date", F.col("_c.known_on").alias("known_on"))
            .agg(F.sum("_c.known").cast("decimal(28,2)").alias("revenue"),
                 F.coalesce(F.sum("_c.final"), F.lit(0)).cast("decimal(28,2)").alias("final_revenue")))


def drop_alerts(df: DataFrame, first_day: dt.date, last_day: dt.date, keys: Sequence[str] = SEGMENT_KEYS, span: int = 7,
                wait_days: int = 1, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Groups whose revenue had fallen past the threshold as known ``wait_days`` after each day's end.

    For each day, the ``span`` sale dates that end with it are compared with the ``span``
    before. ``known_change`` uses the records received by then, ``final_change`` all of
    them; ``confirmed`` says whether the fall is past the threshold with all records too.
    """
    known = known_revenue(df, keys)
    # Each sum counts for the days whose two spans hold its sale date, which are 2 * span at most.
    start = F.greatest(F.col("sale_date"), F.lit(first_day))
    end = F.least(F.date_add("sale_date", 2 * span - 1), F.lit(last_day))
    days = known.where(start <= end).withColumn("day", F.explode(F.sequence(start, end)))
    current = F.col("sale_date") > F.date_sub("day", span)
    by_then = F.col("known_on") <= F.date_add("day", 1 + wait_days)
    total = lambda condition, column: F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast("decimal(28,2)")
    sums = days.groupBy("day", *keys).agg(
        total(~current & by_then, "revenue").alias("known_before"), total(current & by_then, "revenue").alias("known_now"),
        total(~current, "final_revenue").alias("final_before"), total(current, "final_revenue").alias("final_now"))
    changes = sums.select("day", *keys, pct_change(F.col("known_before"), F.col("known_now"), 2).alias("known_change"),
                          pct_change(F.col("final_before"), F.col("final_now"), 2).alias("final_change"))
    past = lambda column: F.coalesce(F.col(column) < F.lit(threshold), F.lit(False))
    return changes.where(past("known_change")).withColumn("confirmed", past("final_change"))
