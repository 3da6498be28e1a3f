"""Period comparison: totals per period, week-over-week change, ranking and top-k.

Every comparison is one pass over the facts: each measure is summed twice under
a condition on the period column (``sum(when(period = baseline, m))``), so one
hash aggregation with a map-side partial step and a single exchange computes
both periods. A segment with no rows in a period gets 0 for it, as in the
classic ``CASE ... ELSE 0`` pivot, rather than the null ``pivot()`` would give.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.calendar import shift_iso_week
from dropscope.functions.change import change_ratio, pct_change
from dropscope.model import (ANOMALY_THRESHOLD, DEFAULT_MEASURES, REVENUE_ONLY, SEGMENT_KEYS,
                             Measures, Periods)

# Name of the unrounded change of the primary measure, kept for ranking.
CHANGE = "_change"


def period_sums(df: DataFrame, keys: Sequence[str], periods: Periods = Periods(),
                measures: Measures = DEFAULT_MEASURES, others: Sequence[Column] = ()) -> DataFrame:
    """Raw baseline and current sums per group (null where no value was summed), and ``others``, more aggregates.

    Rows of other periods or with a null period add nothing, but their groups
    still appear. With no keys the result is exactly one row.
    """
    period = F.col(periods.column)
    aggs = []
    for m in measures.items:
        aggs.append(F.sum(F.when(period == F.lit(periods.baseline), F.col(m.column))).alias(f"w1_{m.alias}"))
        aggs.append(F.sum(F.when(period == F.lit(periods.current), F.col(m.column))).alias(f"w2_{m.alias}"))
    aggs += others
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def rollup_sums(sums: DataFrame, keys: Sequence[str], measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Re-aggregate ``period_sums`` output to coarser keys (sums are additive)."""
    aggs = [F.sum(f"{w}_{m.alias}").alias(f"{w}_{m.alias}") for m in measures.items for w in ("w1", "w2")]
    return sums.groupBy(*keys).agg(*aggs) if keys else sums.agg(*aggs)


def with_changes(sums: DataFrame, measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Turn raw sums into totals (0 when empty), rounded changes and the ranking ratio."""
    out = sums
    for m in measures.items:
        w1, w2 = f"w1_{m.alias}", f"w2_{m.alias}"
        out = out.withColumns({
            w1: F.coalesce(F.col(w1), F.lit(0)).cast(m.total_type),
            w2: F.coalesce(F.col(w2), F.lit(0)).cast(m.total_type),
        })
        out = out.withColumn(f"{m.alias}_pct_change", pct_change(F.col(w1), F.col(w2), m.scale))
    p = measures.primary
    return out.withColumn(CHANGE, change_ratio(F.col(f"w1_{p.alias}"), F.col(f"w2_{p.alias}"), p.scale))


def comparison_columns(measures: Measures = DEFAULT_MEASURES) -> list[str]:
    """Output columns of a comparison, in the order reports use."""
    cols = []
    for m in measures.items:
        cols += [f"w1_{m.alias}", f"w2_{m.alias}", f"{m.alias}_pct_change"]
    return cols


def compare(df: DataFrame, keys: Sequence[str], periods: Periods = Periods(),
            measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Baseline and current totals with exact rounded changes per group.

    Keeps the unrounded primary change in ``_change`` for ranking; callers
    select the public columns.
    """
    return with_changes(period_sums(df, keys, periods, measures), measures)


def drop_rank(cmp: DataFrame, name: str = "drop_rank", partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank groups by unrounded change, steepest fall first; ties share a rank.

    Groups with a null change (zero baseline) all rank after the others. With no
    partition the window runs in one task, which holds only the compared
    groups, never facts.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(CHANGE).asc_nulls_last())
    return cmp.withColumn(name, F.rank().over(w))


def wow_change(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
               measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Week-over-week change per segment with ``drop_rank`` (the flagship result)."""
    return drop_rank(compare(df, keys, periods, measures))


def wow_change_report(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                      measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """``wow_change`` with its public columns only, steepest fall first."""
    ranked = wow_change(df, keys, periods, measures)
    return (ranked.orderBy(F.col(CHANGE).asc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])
            .select(*keys, *comparison_columns(measures), "drop_rank"))


def overall_kpi(df: DataFrame, period_col: str = "week", measures: Measures = DEFAULT_MEASURES,
                count_name: str = "transaction_count") -> DataFrame:
    """Totals of each measure and the row count for every period label present."""
    aggs = [F.sum(m.column).cast(m.total_type).alias(f"total_{m.alias}") for m in measures.items]
    return df.groupBy(period_col).agg(*aggs, F.count(F.lit(1)).alias(count_name))


def weekly_summary(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                   measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Baseline and current totals side by side per segment (0 when a side is empty)."""
    sums = with_changes(period_sums(df, keys, periods, measures), measures)
    cols = []
    for w, label in (("w1", "week1"), ("w2", "week2")):
        cols += [F.col(f"{w}_{m.alias}").alias(f"{label}_{m.alias}") for m in measures.items]
    ordered = [c for m in measures.items for c in (f"week1_{m.alias}", f"week2_{m.alias}")]
    return sums.select(*keys, *cols).select(*keys, *sorted(ordered, key=_summary_order(measures)))


def _summary_order(measures: Measures):
    rank = {f"week{w}_{m.alias}": (i, w) for i, m in enumerate(measures.items) for w in (1, 2)}
    return lambda c: rank[c]


def overall_change(df: DataFrame, periods: Periods = Periods(), measures: Measures = DEFAULT_MEASURES,
                   count_alias: str = "rows") -> DataFrame:
    """Whole-table change of every measure and of the row count; always one row."""
    period = F.col(periods.column)
    base = df.agg(
        *[F.sum(F.when(period == F.lit(periods.baseline), F.col(m.column))).alias(f"w1_{m.alias}") for m in measures.items],
        *[F.sum(F.when(period == F.lit(periods.current), F.col(m.column))).alias(f"w2_{m.alias}") for m in measures.items],
        F.count_if(period == F.lit(periods.baseline)).alias(f"w1_{count_alias}"),
        F.count_if(period == F.lit(periods.current)).alias(f"w2_{count_alias}"),
    )
    out = with_changes(base, measures).drop(CHANGE)
    out = out.withColumn(f"{count_alias}_pct_change",
                         pct_change(F.col(f"w1_{count_alias}"), F.col(f"w2_{count_alias}")))
    return out.select(*comparison_columns(measures), f"w1_{count_alias}", f"w2_{count_alias}",
                      f"{count_alias}_pct_change")


def top_drops(cmp: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, k: int = 5) -> DataFrame:
    """The k steepest falls, numbered 1..k by change, then keys (binary order).

    Groups with a null change are skipped. The filter on the row number lets
    Spark keep only k rows per task before the single-partition window.
    """
    w = Window.orderBy(F.col(CHANGE).asc(), *[F.col(c).asc_nulls_last() for c in keys])
    return (cmp.where(F.col(CHANGE).isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k))


def worst_segment(cmp: DataFrame, keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """The single group with the steepest fall (lowest unrounded change).

    Ties go to the smaller keys in binary order. Returned even if nothing fell;
    empty when every change is null. A group with a zero baseline is never chosen.
    """
    return (cmp.where(F.col(CHANGE).isNotNull())
            .orderBy(F.col(CHANGE).asc(), *[F.col(c).asc_nulls_last() for c in keys])
            .limit(1))


def anomaly_flag(cmp: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                 change_col: str = "revenue_pct_change") -> DataFrame:
    """Flag groups whose rounded change is strictly below the threshold (null -> false)."""
    return cmp.withColumn("flagged", F.coalesce(F.col(change_col) < F.lit(threshold), F.lit(False)))


def stacked_period_changes(df: DataFrame, keys: Sequence[str], weeks: Sequence[str],
                           period_col: str = "week", measures: Measures = REVENUE_ONLY) -> DataFrame:
    """Change of each week against the ISO week before it, for every group and week.

    All needed weeks are summed in one aggregation (one conditional sum per week
    and measure), then each requested week is paired with its predecessor.
    """
    labels = sorted(set(weeks) | {shift_iso_week(w, -1) for w in weeks})
    period = F.col(period_col)
    aggs = [F.sum(F.when(period == F.lit(lbl), F.col(m.column))).alias(f"s{i}_{m.alias}")
            for i, lbl in enumerate(labels) for m in measures.items]
    sums = df.groupBy(*keys).agg(*aggs)
    index = {lbl: i for i, lbl in enumerate(labels)}

    def pair(week: str) -> Column:
        prev = shift_iso_week(week, -1)
        return F.struct(F.lit(week).alias("week"), F.lit(prev).alias("prev_week"), *[
            F.col(f"s{index[label]}_{m.alias}").alias(f"{name}_{m.alias}")
            for m in measures.items for name, label in (("w1", prev), ("w2", week))])

    pairs = sums.select(*keys, F.explode(F.array(*map(pair, weeks))).alias("_p"))
    return with_changes(pairs.select(*keys, "_p.*"), measures)


def weekly_change_series(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS,
                         weeks: Sequence[str] = ("2025-W46", "2025-W47", "2025-W48"),
                         period_col: str = "week") -> DataFrame:
    """Revenue change against the previous ISO week for every segment and week."""
    out = stacked_period_changes(df, keys, weeks, period_col)
    return out.select(*keys, "week", "prev_week", F.col("w1_revenue").alias("prev_revenue"),
                      F.col("w2_revenue").alias("cur_revenue"), "revenue_pct_change")


def ranked_within(cmp: DataFrame, partition_keys: Sequence[str], name: str) -> DataFrame:
    """Rank members within each partition group by unrounded change (nulls last)."""
    return drop_rank(cmp, name=name, partition_by=partition_keys)


def top_per_group(cmp: DataFrame, group_keys: Sequence[str], member: str, k: int = 3) -> DataFrame:
    """The k steepest falls within each group, ties by member in binary order.

    ``row_number() <= k`` over a partitioned window plans a group limit on each
    task before the exchange, so each group ships at most k rows per task.
    """
    w = Window.partitionBy(*group_keys).orderBy(F.col(CHANGE).asc(), F.col(member).asc_nulls_last())
    return (cmp.where(F.col(CHANGE).isNotNull())
            .withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k))


def change_cube(df: DataFrame, dims: Sequence[str] = ("region", "category", "shift"),
                periods: Periods = Periods(), measures: Measures = REVENUE_ONLY) -> DataFrame:
    """Change for every subset of ``dims``: full detail, all subtotals and the grand total.

    The facts are first summed at full detail; the 2^n subsets are then rolled
    up from that small table, so the facts are scanned and shuffled once.
    ``dims`` names the subset's columns joined by ',' ('' for the grand total);
    columns outside the subset are null, a null inside it is a real value.
    """
    detail = period_sums(df, dims, periods, measures)
    parts = []
    for r in range(len(dims), -1, -1):
        for subset in combinations(dims, r):
            rolled = rollup_sums(detail, list(subset), measures)
            cols = [F.lit(",".join(subset)).alias("dims")]
            cols += [F.col(d) if d in subset else F.lit(None).cast("string").alias(d) for d in dims]
            sums = [c for m in measures.items for c in (f"w1_{m.alias}", f"w2_{m.alias}")]
            parts.append(rolled.select(*cols, *sums))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return with_changes(stacked, measures)
