"""Products that stopped selling in a store, and how many stores of the region ran out with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.operators.prepare import master_attribute
from dropscope.session import materialize


def _gaps(sold: Column, trading: Column, steady_days: int, least_days: int) -> Column:
    """Gaps in the sorted positions ``sold`` among a store's trading days: first and last position, and whether sales came back."""
    def gap(at: Column, i: Column) -> Column:
        back = F.get(sold, i + 1)
        steady = F.get(sold, i - (steady_days - 1)) == at - (steady_days - 1)
        last = F.coalesce(back, F.size(trading) + F.lit(1)) - 1
        return F.when(steady & (last - at >= least_days), F.struct(
            (at + 1).cast("int").alias("first"), last.cast("int").alias("last"), back.isNotNull().alias("ended")))

    return F.array_compact(F.transform(sold, gap))


def stock_outages(df: DataFrame, outlets: DataFrame, first_day: dt.date, last_day: dt.date, steady_days: int = 7,
                  least_days: int = 2) -> DataFrame:
    """Runs of a store's trading days without a sale of a product that had sold on each day before.

    A run counts from ``least_days`` on, after ``steady_days`` successive trading days with a sale.
    ``stores_out`` is the number of stores in the region whose outage of the product includes the
    run's first day: 1 for a store's own shortage, many for a supply failure. Stores that ``outlets``
    doesn't know have no region and no such number. Products without a name are left out.
    """
    # One pass over the facts; each list holds the days of the span at most.
    sold = F.collect_set(F.when(F.col("units_sold") > 0, F.col("sale_date")))
    pairs = materialize(df.where(F.col("sale_date").between(F.lit(first_day), F.lit(last_day)))
                        .groupBy("store_id", "product_name").agg(sold.alias("sold"), F.collect_set("sale_date").alias("seen")))
    trading = (pairs.select("store_id", F.explode("seen").alias("day")).groupBy("store_id")
               .agg(F.sort_array(F.collect_set("day")).alias("trading")))
    steady = pairs.where(F.col("product_name").isNotNull() & (F.size("sold") >= steady_days))
    positions = F.sort_array(F.transform("sold", lambda day: F.array_position("trading", day)))
    gaps = (steady.join(trading, "store_id").withColumn("at", positions)
            .select("store_id", "product_name", "trading",
                    F.explode(_gaps(F.col("at"), F.col("trading"), steady_days, least_days)).alias("gap")))
    day = lambda position: F.element_at("trading", F.col(position))
    found = gaps.select("store_id", "product_name", day("gap.first").alias("first_day"), day("gap.last").alias("last_day"),
                        (F.col("gap.last") - F.col("gap.first") + 1).alias("days"), "gap.ended")
    outages = materialize(master_attribute(found, outlets, "store_id", "region"))
    # A store has one outage of a product on a day at most, so rows are stores.
    out = (outages.where("region IS NOT NULL")
           .select("region", "product_name", F.explode(F.sequence("first_day", "last_day")).alias("first_day"))
           .groupBy("region", "product_name", "first_day").agg(F.count("*").alias("stores_out")))
    return outages.join(out, ["region", "product_name", "first_day"], "left").select(
        "region", "store_id", "product_name", "first_day", "last_day", "days", "ended", "stores_out")
