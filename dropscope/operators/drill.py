"""Isolate and confirm: filter a segment, drill into the worst one, assess its spread.

Drill-downs never scan the facts twice. The facts are summed once at the
segment x member grain (grouping sets when several member dimensions are
wanted) and that small aggregate is checkpointed; the segment totals that pick
the worst segment are rolled up from it, and the worst segment (one row, so a
proven broadcast bound) is semi-joined back onto it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.frames import semi_join_on
from dropscope.session import materialize
from dropscope.model import (ANOMALY_THRESHOLD, DEFAULT_MEASURES, REVENUE_ONLY, SEGMENT_KEYS,
                             Measures, Periods)
from dropscope.operators.compare import (CHANGE, comparison_columns, period_sums, rollup_sums,
                                         with_changes, worst_segment)


def segment_filter(df: DataFrame, segment: Mapping[str, object]) -> DataFrame:
    """Keep rows equal to every given value. Values are bound as literals, never code.

    A null value in the data never matches; passing None as a value keeps the
    rows where that column is null.
    """
    conds = [F.col(k).isNull() if v is None else F.col(k) == F.lit(v) for k, v in segment.items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def segment_period_totals(df: DataFrame, segment: Mapping[str, object], period_col: str = "week",
                          measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Totals per period label for one segment, in long form (null when all values are null)."""
    aggs = [F.sum(m.column).cast(m.total_type).alias(f"total_{m.alias}") for m in measures.items]
    return segment_filter(df, segment).groupBy(period_col).agg(*aggs)


def worst_of(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
             measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """The worst segment of a fact table as a one-row frame (empty when none)."""
    return worst_segment(with_changes(period_sums(df, keys, periods, measures), measures), keys)


def worst_segment_rows(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                       measures: Measures = REVENUE_ONLY) -> DataFrame:
    """Every fact row of the worst segment, unchanged, repeats kept."""
    return semi_join_on(df, worst_of(df, keys, periods, measures), keys, chosen_is_tiny=True)


def _member(by: str | Column, name: str | None) -> tuple[Column, str]:
    if isinstance(by, str):
        return F.col(by), name or by
    if name is None:
        raise ValueError("a Column drill dimension needs a name")
    return by, name


def drilldown(df: DataFrame, by: str | Column, keys: Sequence[str] = SEGMENT_KEYS,
              periods: Periods = Periods(), measures: Measures = DEFAULT_MEASURES,
              name: str | None = None) -> DataFrame:
    """Comparison per member of ``by`` inside the worst segment, with no rank.

    ``by`` is a column name or an expression (then ``name`` labels it). Empty
    when no segment has a non-null change.
    """
    col, label = _member(by, name)
    fine = materialize(period_sums(df.withColumn(label, col), [*keys, label], periods, measures))
    worst = worst_segment(with_changes(rollup_sums(fine, keys, measures), measures), keys)
    rows = semi_join_on(fine, worst, keys, chosen_is_tiny=True)
    return with_changes(rows, measures).select(label, *comparison_columns(measures), CHANGE)


def member_sums(df: DataFrame, members: Sequence[str], keys: Sequence[str] = SEGMENT_KEYS,
                periods: Periods = Periods(), measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Period sums per (segment, level, member) for several member dimensions in one scan.

    Grouping sets sum each ``keys + [member]`` combination in one aggregation;
    ``level`` names the dimension and ``member`` holds its value (null is a
    member of its own, told apart from the other sets' placeholders); ``_rows``
    counts the fact rows behind each member.
    """
    period = F.col(periods.column)
    aggs = []
    for m in measures.items:
        aggs.append(F.sum(F.when(period == F.lit(periods.baseline), F.col(m.column))).alias(f"w1_{m.alias}"))
        aggs.append(F.sum(F.when(period == F.lit(periods.current), F.col(m.column))).alias(f"w2_{m.alias}"))
    sets = [[*keys, m] for m in members]
    grouped = df.groupingSets(sets, *keys, *members).agg(
        *aggs, F.count(F.lit(1)).alias("_rows"), *[F.grouping(m).alias(f"_g_{m}") for m in members])
    level = reduce(lambda acc, m: acc.when(F.col(f"_g_{m}") == 0, F.lit(m)),
                   members[1:], F.when(F.col(f"_g_{members[0]}") == 0, F.lit(members[0])))
    member = reduce(lambda acc, m: acc.when(F.col(f"_g_{m}") == 0, F.col(m).cast("string")),
                    members[1:], F.when(F.col(f"_g_{members[0]}") == 0, F.col(members[0]).cast("string")))
    sums = [f"{w}_{m.alias}" for m in measures.items for w in ("w1", "w2")]
    return grouped.select(*keys, level.alias("level"), member.alias("member"), *sums, "_rows")


def drill_uniformity(drill: DataFrame, level: str, threshold: float = ANOMALY_THRESHOLD,
                     change_col: str = "revenue_pct_change") -> DataFrame:
    """Whether a fall covers all members of a drill-down or only some.

    Counts members, members falling, members past the threshold (rounded change,
    strict) and the change range. Only members with a non-null change vote:
    'uniform' when there are some and all are past the threshold,
    'concentrated' when only some are, 'none' otherwise.
    """
    pct = F.col(change_col)
    stats = drill.agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(pct < 0).alias("members_falling"),
        F.count_if(pct < F.lit(threshold)).alias("members_flagged"),
        F.min(pct).alias("min_change"),
        F.max(pct).alias("max_change"),
        F.count(pct).alias("_voting"),
    )
    verdict = (F.when((F.col("_voting") > 0) & (F.col("members_flagged") == F.col("_voting")), F.lit("uniform"))
               .when(F.col("members_flagged") > 0, F.lit("concentrated"))
               .otherwise(F.lit("none")))
    return stats.select(F.lit(level).alias("level"), "members", "members_falling", "members_flagged",
                        "min_change", "max_change", verdict.alias("verdict"))


def contribution(member_totals: DataFrame, scale: int = 2) -> DataFrame:
    """Each member's revenue change and its share of the segment's change.

    ``member_totals`` holds level, member, w1_revenue and w2_revenue for every
    member of one segment. Every fact row has exactly one member per level, so
    the member deltas of a level add up to the segment delta; the share is
    delta / segment delta, null when the segment did not change.
    """
    delta = (F.col("w2_revenue") - F.col("w1_revenue")).cast(f"decimal(29,{scale})")
    seg_delta = F.sum("delta").over(Window.partitionBy("level"))
    share = F.when(seg_delta != 0, F.col("delta").cast("double") / seg_delta.cast("double"))
    return member_totals.withColumn("delta", delta).withColumn("share", share)


def descent(df: DataFrame, dims: Sequence[str] = ("region", "category", "store_id", "product_name"),
            periods: Periods = Periods(), threshold: float = ANOMALY_THRESHOLD,
            measures: Measures = REVENUE_ONLY) -> DataFrame:
    """Walk down ``dims``, each time into the worst-falling member, while the fall stays anomalous.

    The facts are summed once at the full ``dims`` grain; every depth rolls up
    the part of that table kept so far and keeps the worst member (lowest
    unrounded change, ties to the smaller member, nulls excluded). Depth d+1 is
    recorded only when depths 1..d all fell past the threshold; a depth whose
    members all have a null change ends the walk. All depths are planned
    lazily; the stop rule is a filter, not driver-side control flow.
    """
    fine = materialize(period_sums(df, list(dims), periods, measures))
    kept = fine
    depths = []
    for d, dim in enumerate(dims, start=1):
        rolled = with_changes(rollup_sums(kept, [dim], measures), measures)
        rolled = rolled.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy()))
        chosen = (rolled.where(F.col(CHANGE).isNotNull())
                  .orderBy(F.col(CHANGE).asc(), F.col(dim).asc_nulls_last()).limit(1))
        depths.append(chosen.select(
            F.lit(d).alias("depth"), F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("member"),
            F.col(f"{measures.primary.alias}_pct_change").alias("revenue_pct_change"),
            F.col("members").cast("bigint").alias("members")))
        kept = semi_join_on(kept, chosen, [dim], chosen_is_tiny=True)
    stacked = reduce(lambda a, b: a.unionByName(b), depths)
    anomalous = F.when(F.col("revenue_pct_change") < F.lit(threshold), 0).otherwise(1)
    before = Window.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    gate = F.coalesce(F.max(anomalous).over(before), F.lit(0))
    return stacked.withColumn("_stop", gate).where(F.col("_stop") == 0).drop("_stop")


