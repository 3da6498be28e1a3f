"""Falls over time and over scopes: daily incidents per segment, and the widest scope behind each weekly fall."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.change import pct_change
from dropscope.model import ANOMALY_THRESHOLD, SEGMENT_KEYS, Periods
from dropscope.session import materialize

_MONEY = "decimal(28,2)"


def _judged_days(revenue: Column, first_day: dt.date, days: int, threshold: float) -> Column:
    """Every day of the span with its own and its usual revenue, and whether it was low.

    ``revenue`` maps dates to sums. A day is held against the latest earlier same weekday that
    wasn't low itself, so each weekday is gone through in order, carrying its usual revenue.
    """
    def judge(carried: Column, number: Column) -> Column:
        day = F.date_add(F.lit(first_day), number)
        actual = F.coalesce(F.try_element_at(revenue, day), F.lit(0)).cast(_MONEY)
        usual = carried["usual"]
        low = F.coalesce((usual > 0) & (pct_change(usual, actual, 2) < threshold), F.lit(False))
        row = F.struct(day.alias("day"), usual.alias("usual"), actual.alias("actual"), low.alias("low"))
        return F.struct(F.when(low, usual).otherwise(actual).alias("usual"), F.concat(carried["days"], F.array(row)).alias("days"))

    none = F.struct(F.lit(None).cast(_MONEY).alias("usual"),
                    F.array().cast(f"array<struct<day:date,usual:{_MONEY},actual:{_MONEY},low:boolean>>").alias("days"))
    return F.concat(*[
        F.aggregate(F.sequence(F.lit(weekday), F.lit(days - 1), F.lit(7)), none, judge)["days"] for weekday in range(min(7, days))])


def drop_incidents(df: DataFrame, first_day: dt.date, days: int, keys: Sequence[str] = SEGMENT_KEYS,
                   threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Runs of days on which a group's revenue was below what is usual for the weekday.

    ``df`` has one row per sale with sale_date, revenue and the keys; rows without a key are left
    out, days without sales have revenue 0. One row per run: its days, usual, actual and lost
    revenue, and whether it ended within the span.
    """
    last_day = first_day + dt.timedelta(days=days - 1)
    daily = (df.where(F.col("sale_date").between(F.lit(first_day), F.lit(last_day))).dropna(subset=list(keys))
             .groupBy(*keys, "sale_date").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(_MONEY).alias("revenue")))
    by_date = F.map_from_entries(F.collect_list(F.struct("sale_date", "revenue")))
    judged = (daily.groupBy(*keys).agg(by_date.alias("by_date"))
              .select(*keys, F.inline(_judged_days(F.col("by_date"), first_day, days, threshold))))
    # Neighbouring low days have the same distance to their position among the low days.
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    runs = judged.where("low").withColumn("run", F.date_sub("day", position)).groupBy(*keys, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.sum("usual").cast(_MONEY).alias("usual_revenue"), F.sum("actual").cast(_MONEY).alias("actual_revenue"))
    return runs.drop("run").withColumns({
        "lost_revenue": (F.col("usual_revenue") - F.col("actual_revenue")).cast("decimal(29,2)"),
        "ended": F.col("last_day") < F.lit(last_day)})


#: Each level of place and goods with the columns that fix it, from the widest to the narrowest.
PLACES = {"all": (), "region": ("region",), "store": ("region", "store_id")}
GOODS = {"all": (), "category": ("category",), "product": ("category", "product_name")}
_SCOPE = ("place", "goods", "region", "store_id", "category", "product_name")


def _widened() -> Column:
    """All wider scopes of a scope, itself left out."""
    def scope(place: str, goods: str) -> Column:
        fixed = (*PLACES[place], *GOODS[goods])
        free = lambda c: F.when(F.lit(c in fixed), F.col(c)).alias(c)
        return F.struct(F.lit(place).alias("place"), F.lit(goods).alias("goods"), *[free(c) for c in _SCOPE[2:]])

    places, goods = list(PLACES), list(GOODS)
    wider = [F.when((F.array_position(F.array(*map(F.lit, places)), F.col("place")) > i)
                    & (F.array_position(F.array(*map(F.lit, goods)), F.col("goods")) > j)
                    & ~((F.col("place") == p) & (F.col("goods") == g)), scope(p, g))
             for i, p in enumerate(places) for j, g in enumerate(goods)]
    return F.array_compact(F.array(*wider))


def drop_scopes(df: DataFrame, periods: Periods = Periods(), threshold: float = ANOMALY_THRESHOLD,
                least_share: str = "0.001") -> DataFrame:
    """The widest scopes whose revenue fell past the threshold.

    A scope is a place (all, one region, one store) with goods (all, one category, one product);
    everything together is none. A fall counts when it costs at least ``least_share`` of the whole
    baseline revenue, and is left out when a wider scope fell as well. Null is a value like any other.
    """
    week, columns = F.col(periods.column), _SCOPE[2:]
    total = lambda when, value: F.coalesce(F.sum(F.when(when, F.col(value))), F.lit(0)).cast(_MONEY)
    # The facts are summed once; all scopes are added up from these sums.
    fine = materialize(df.where(week.isin(periods.baseline, periods.current)).groupBy(*columns).agg(
        total(week == periods.baseline, "revenue").alias("w1_revenue"), total(week == periods.current, "revenue").alias("w2_revenue")))
    whole = fine.agg(total(F.lit(True), "w1_revenue")).first()[0]
    sets = {(p, g): (*PLACES[p], *GOODS[g]) for p in PLACES for g in GOODS if (p, g) != ("all", "all")}
    level = lambda levels: F.when(F.grouping(levels[2][-1]) == 0, F.lit(levels[1])).when(
        F.grouping(levels[2][0]) == 0, F.lit(levels[0])).otherwise(F.lit("all"))
    sums = fine.groupingSets([[F.col(c) for c in fixed] for fixed in sets.values()], *columns).agg(
        level(("region", "store", PLACES["store"])).alias("place"), level(("category", "product", GOODS["product"])).alias("goods"),
        F.sum("w1_revenue").cast(_MONEY).alias("w1_revenue"), F.sum("w2_revenue").cast(_MONEY).alias("w2_revenue"))
    change = pct_change(F.col("w1_revenue"), F.col("w2_revenue"), 2)
    lost = (F.col("w1_revenue") - F.col("w2_revenue")).cast("decimal(29,2)")
    fell = materialize(sums.withColumn("revenue_pct_change", change).where(
        (F.col("w1_revenue") > 0) & (F.col("revenue_pct_change") < threshold)
        & (lost >= F.lit(whole) * F.lit(least_share).cast("decimal(4,3)"))).withColumn("scope", F.struct(*_SCOPE)))
    above = fell.select("scope", F.explode(_widened()).alias("wider"))
    covered = above.join(fell.select(F.col("scope").alias("wider")), "wider", "left_semi").select("scope")
    return fell.join(covered, "scope", "left_anti").select(*_SCOPE, "w1_revenue", "w2_revenue", "revenue_pct_change")
