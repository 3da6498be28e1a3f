"""Back-test the drop detector with what-if shocks taken from a scenario table.

A loop that shocks and re-analyses the whole table once per scenario would
scan the facts once per scenario. Here every scenario is evaluated in one job:

1. the facts are summed once per (segment, week);
2. only the rows each scenario shocks are joined to it (an equi-join on
   region, category and week), and their revenue before and after the shock
   is summed per scenario;
3. each scenario's comparison is the segment x week totals of its own two
   weeks, with its shocked segment's current total corrected by that
   difference; the detected segment is the lowest change per scenario.

The shock is ``segment_shock``'s: a hash-seeded share per row, so results do
not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.calendar import previous_iso_week
from dropscope.functions.change import change_ratio, pct_change
from dropscope.functions.hashing import seeded_uniform
from dropscope.model import SEGMENT_KEYS
from dropscope.operators.prepare import derived_revenue
from dropscope.session import materialize


def shocked_units(units: F.Column, rate: F.Column, jitter: F.Column, seed: F.Column, row_cols: Sequence[str]) -> F.Column:
    """max(1, floor(units x (1 - s))) with s drawn in [rate - jitter, rate + jitter] from the row's hash."""
    share = rate - jitter + F.lit(2.0) * jitter * seeded_uniform(seed, *row_cols)
    return F.greatest(F.lit(1).cast("bigint"), F.floor(units * (F.lit(1.0) - share)).cast("bigint"))


def drop_backtest(facts: DataFrame, scenarios: DataFrame, keys: Sequence[str] = SEGMENT_KEYS,
                  period_col: str = "week") -> DataFrame:
    """One row per scenario: rows shocked, the shocked segment's change, what the detector found."""
    row_cols = facts.columns
    sc = scenarios.select("scenario_id", *[F.col(k).alias(f"s_{k}") for k in keys], F.col("week").alias("s_week"),
                          "drop_rate", "jitter", "shock_seed", "expect_low", "expect_high")
    sc = sc.withColumn("s_prev", previous_iso_week(F.col("s_week")))

    # 2. Revenue of the shocked rows before and after, per scenario.
    hit = facts.where(F.col("units_sold") >= 1)
    cond = (hit[period_col] == sc["s_week"])
    for k in keys:
        cond = cond & (hit[k] == sc[f"s_{k}"])
    matched = hit.join(sc.select("scenario_id", *[f"s_{k}" for k in keys], "s_week", "drop_rate", "jitter",
                                 "shock_seed"), cond, "inner")
    new_units = shocked_units(F.col("units_sold"), F.col("drop_rate"), F.col("jitter"), F.col("shock_seed"),
                              [matched[c] for c in row_cols])
    shock = materialize(matched.groupBy("scenario_id").agg(
        F.count(F.lit(1)).alias("shocked_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("_before"),
        F.coalesce(F.sum(derived_revenue(new_units, F.col("unit_price"))), F.lit(0)).alias("_after")))

    # 1 and 3. Segment totals of each scenario's two weeks, corrected for the shock.
    weekly = facts.groupBy(*keys, period_col).agg(F.sum("revenue").alias("_rev"))
    roles = sc.select("scenario_id", F.explode(F.array(
        F.struct(F.col("s_prev").alias("label"), F.lit(1).alias("role")),
        F.struct(F.col("s_week").alias("label"), F.lit(2).alias("role")))).alias("r")).select("scenario_id", "r.*")
    paired = weekly.join(roles, weekly[period_col] == roles["label"], "inner")
    seg = paired.groupBy("scenario_id", *keys).agg(
        F.sum(F.when(F.col("role") == 1, F.col("_rev"))).alias("w1"),
        F.sum(F.when(F.col("role") == 2, F.col("_rev"))).alias("w2"))
    seg = seg.join(sc.select("scenario_id", *[f"s_{k}" for k in keys]), "scenario_id").join(shock, "scenario_id", "left")
    is_target = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"s_{k}"))
        is_target = c if is_target is None else is_target & c
    w1 = F.coalesce(F.col("w1"), F.lit(0)).cast("decimal(28,2)")
    w2 = F.coalesce(F.col("w2"), F.lit(0))
    w2 = F.when(is_target, w2 - F.coalesce(F.col("_before"), F.lit(0)) + F.coalesce(F.col("_after"), F.lit(0))) \
        .otherwise(w2).cast("decimal(28,2)")
    seg = seg.select("scenario_id", *keys, is_target.alias("_target"), w1.alias("w1"), w2.alias("w2"))
    seg = seg.withColumn("_change", change_ratio(F.col("w1"), F.col("w2"), 2)) \
        .withColumn("_pct", pct_change(F.col("w1"), F.col("w2"), 2))

    order = Window.partitionBy("scenario_id").orderBy(F.col("_change").asc_nulls_last(),
                                                     *[F.col(k).asc_nulls_last() for k in keys])
    detected = (seg.where(F.col("_change").isNotNull()).withColumn("_pos", F.row_number().over(order))
                .where(F.col("_pos") == 1)
                .select("scenario_id", *[F.col(k).alias(f"detected_{k}") for k in keys]))
    target = seg.where(F.col("_target")).select("scenario_id", F.col("_pct").alias("segment_change"),
                                                F.col("_change").alias("_target_change"))
    out = (sc.join(shock.select("scenario_id", "shocked_rows"), "scenario_id", "left")
           .join(target, "scenario_id", "left").join(detected, "scenario_id", "left"))
    recovered = None
    for k in keys:
        c = F.col(f"detected_{k}").eqNullSafe(F.col(f"s_{k}")) & F.col(f"detected_{k}").isNotNull()
        recovered = c if recovered is None else recovered & c
    in_range = F.coalesce((F.col("expect_low") < F.col("_target_change")) &
                          (F.col("_target_change") < F.col("expect_high")), F.lit(False))
    return out.select("scenario_id", F.coalesce("shocked_rows", F.lit(0)).cast("bigint").alias("shocked_rows"),
                      "segment_change", *[f"detected_{k}" for k in keys],
                      F.coalesce(recovered, F.lit(False)).alias("recovered"), in_range.alias("in_range"))
