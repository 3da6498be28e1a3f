"""The whole detect, isolate, confirm analysis as one lazy plan.

``root_cause_analysis`` sums the facts once, with grouping sets over
(segment, store) and (segment, product), and checkpoints that small aggregate;
the segment comparison, the worst segment, both drill-downs, the row count and
the overall change all derive from it. Only the per-period totals, which cover
every period label, read the facts a second time when they are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropscope.functions.change import pct_change
from dropscope.functions.frames import one_row, semi_join_on
from dropscope.model import ANOMALY_THRESHOLD, DEFAULT_MEASURES, SEGMENT_KEYS, Measures, Periods
from dropscope.operators.compare import (CHANGE, anomaly_flag, comparison_columns, drop_rank,
                                         overall_kpi, rollup_sums, with_changes, worst_segment)
from dropscope.operators.drill import drill_uniformity, member_sums
from dropscope.session import materialize


@dataclass(frozen=True)
class Analysis:
    """Lazy results of one analysis run; nothing is computed until an action."""

    keys: tuple[str, ...]
    drill_by: tuple[str, ...]
    measures: Measures
    overall_kpi: DataFrame
    comparison: DataFrame          # public wow_change columns plus ``_change``
    worst: DataFrame               # zero or one row: keys, revenue_pct_change, ``_change``
    drills: dict[str, DataFrame]   # member column -> comparison per member of the worst segment
    rows: DataFrame                # one row: rows_analysed

    @property
    def weekly_summary(self) -> DataFrame:
        cols = [F.col(f"{w}_{m.alias}").alias(f"week{w[1]}_{m.alias}")
                for m in self.measures.items for w in ("w1", "w2")]
        return self.comparison.select(*self.keys, *cols)

    @property
    def wow_change(self) -> DataFrame:
        return self.comparison.select(*self.keys, *comparison_columns(self.measures), "drop_rank")

    @property
    def anomaly_segment(self) -> DataFrame:
        return self.worst.select(*self.keys, "revenue_pct_change")

    def drilldown(self, member: str) -> DataFrame:
        return self.drills[member].select(member, *comparison_columns(self.measures))

    def stacked(self) -> DataFrame:
        """Segment comparison and every drill-down in one frame, with a ``level`` column.

        Segment rows carry ``drop_rank`` and a null member; drill rows carry the
        worst segment's keys, their member and a null rank.
        """
        cols = comparison_columns(self.measures)
        parts = [self.comparison.select(F.lit("segment").alias("level"), *self.keys,
                                        F.lit(None).cast("string").alias("member"), *cols, "drop_rank")]
        for member, label in zip(self.drill_by, _levels(self.drill_by)):
            parts.append(self.drills[member].select(
                F.lit(label).alias("level"), *self.keys, F.col(member).cast("string").alias("member"),
                *cols, F.lit(None).cast("int").alias("drop_rank")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _levels(drill_by: Sequence[str]) -> list[str]:
    names = {"store_id": "store", "product_name": "product"}
    return [names.get(m, m) for m in drill_by]


def root_cause_analysis(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS,
                        drill_by: Sequence[str] = ("store_id", "product_name"),
                        periods: Periods = Periods(), measures: Measures = DEFAULT_MEASURES) -> Analysis:
    """Totals, segment comparison, worst segment and a drill-down per member column."""
    keys, drill_by = tuple(keys), tuple(drill_by)
    members = materialize(member_sums(df, drill_by, keys, periods, measures))
    segment_sums = rollup_sums(members.where(F.col("level") == F.lit(drill_by[0])), keys, measures)
    comparison = drop_rank(with_changes(segment_sums, measures))
    worst = worst_segment(comparison, keys)
    chosen = semi_join_on(members, worst, keys, chosen_is_tiny=True)
    drills = {}
    for m in drill_by:
        level_rows = chosen.where(F.col("level") == F.lit(m)).withColumnRenamed("member", m).drop("level", "_rows")
        drills[m] = with_changes(level_rows, measures)
    rows = members.where(F.col("level") == F.lit(drill_by[0])).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_analysed"))
    return Analysis(keys, drill_by, measures, overall_kpi(df, periods.column, measures), comparison,
                    worst, drills, rows)


def scope_of(worst_change: F.Column, store_verdict: F.Column, product_verdict: F.Column,
             threshold: float = ANOMALY_THRESHOLD) -> F.Column:
    """Name the likely scope of a fall from the drill verdicts.

    No anomaly unless the worst change is below the threshold; then 'systemic'
    when stores and products both fall uniformly, 'store_specific' or
    'product_specific' when one side is concentrated and the other uniform,
    otherwise 'mixed'.
    """
    uniform_s = store_verdict == F.lit("uniform")
    uniform_p = product_verdict == F.lit("uniform")
    return (F.when(worst_change.isNull() | ~(worst_change < F.lit(threshold)), F.lit("no_anomaly"))
            .when(uniform_s & uniform_p, F.lit("systemic"))
            .when((store_verdict == F.lit("concentrated")) & uniform_p, F.lit("store_specific"))
            .when(uniform_s & (product_verdict == F.lit("concentrated")), F.lit("product_specific"))
            .otherwise(F.lit("mixed")))


def uniformity(analysis: Analysis, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """The drill verdict of every drill-down level of an analysis."""
    parts = [drill_uniformity(analysis.drills[m], level, threshold)
             for m, level in zip(analysis.drill_by, _levels(analysis.drill_by))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def findings_summary(analysis: Analysis, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """One row of the facts a report on the analysis states, all computed from data.

    Rows analysed, whole-table revenue change, the worst segment and its change,
    how many segments are flagged, the store and product verdicts and the
    likely scope. No run time and no fixed prose.
    """
    primary = analysis.measures.primary
    rows = analysis.rows
    overall = analysis.comparison.agg(
        F.sum(f"w1_{primary.alias}").alias("_w1"), F.sum(f"w2_{primary.alias}").alias("_w2"))
    overall = overall.select(pct_change(F.coalesce("_w1", F.lit(0)), F.coalesce("_w2", F.lit(0)),
                                        primary.scale).alias("overall_revenue_change"))
    # An analysis by one key has no second part of the segment.
    second = F.col(analysis.keys[1]) if len(analysis.keys) > 1 else F.lit(None).cast("string")
    worst = analysis.worst.select(F.col(analysis.keys[0]).alias("worst_region"), second.alias("worst_category"),
                                  F.col("revenue_pct_change").alias("worst_change"))
    flagged = anomaly_flag(analysis.comparison, threshold).agg(
        F.count_if("flagged").alias("flagged_segments"))
    verdicts = uniformity(analysis, threshold).agg(
        F.max(F.when(F.col("level") == "store", F.col("verdict"))).alias("store_verdict"),
        F.max(F.when(F.col("level") == "product", F.col("verdict"))).alias("product_verdict"))
    row = one_row(rows, overall, worst, flagged, verdicts)
    return row.select(
        "rows_analysed", "overall_revenue_change", "worst_region", "worst_category", "worst_change",
        "flagged_segments", "store_verdict", "product_verdict",
        scope_of(F.col("worst_change"), F.col("store_verdict"), F.col("product_verdict"), threshold).alias("scope"))


__all__ = ["Analysis", "root_cause_analysis", "findings_summary", "uniformity", "scope_of", "CHANGE"]
