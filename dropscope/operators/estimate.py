"""Approximate and statistical answers for very large tables.

Sketches (HyperLogLog++ and Greenwald-Khanna quantile summaries) merge
map-side, so their cost does not grow with skew. The sampled estimate keeps a
transaction when a hash of its id and a seed falls under the sampling fraction, so
the same ones are drawn however the table is partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropscope.functions.calendar import shift_iso_week
from dropscope.functions.hashing import seeded_uniform
from dropscope.model import SEGMENT_KEYS, Periods
from dropscope.operators.compare import CHANGE
from dropscope.session import materialize


def approx_distinct_members(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS,
                            members: dict[str, str] | None = None, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null members per group (HyperLogLog++, ``rsd`` relative error)."""
    members = members or {"approx_stores": "store_id", "approx_products": "product_name"}
    return df.groupBy(*keys).agg(*[F.approx_count_distinct(c, rsd).cast("bigint").alias(name)
                                   for name, c in members.items()])


def approx_change_quantiles(member_changes: DataFrame, keys: Sequence[str] = SEGMENT_KEYS,
                            quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                            names: Sequence[str] = ("p10", "p50", "p90"), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of member-level changes within each group.

    ``member_changes`` holds one unrounded change per member in ``_change``
    (null for a zero baseline, ignored). Each answer is an observed change whose
    rank is within n / ``accuracy`` of the exact one; null when a group has no
    non-null change.
    """
    q = F.percentile_approx(F.col(CHANGE), list(quantiles), accuracy)
    grouped = member_changes.groupBy(*keys).agg(q.alias("_q"))
    return grouped.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def sampled_wow_estimate(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                         fraction: float = 0.1, seed: int = 17, z: float = 1.96, unit: str = "txn_id") -> DataFrame:
    """Estimate segment revenue change from a sample of whole transactions.

    A transaction is kept with probability ``fraction``, by a hash of the seed and its id, with
    all its copies and versions; only the id, the keys, the period and the revenue are read.
    Totals are scaled by 1 / ``fraction``. The error of their ratio comes from the differences
    between transactions, so records that belong together don't make it look smaller than it is.
    ``ci_low`` and ``ci_high`` hold the exact change in about 95% of samples (for ``z`` = 1.96);
    they are null where no baseline was sampled.
    """
    sample = df.select(*keys, unit, periods.column, "revenue").where(seeded_uniform(seed, unit) < F.lit(fraction))
    revenue = lambda label: F.coalesce(F.sum(F.when(F.col(periods.column) == F.lit(label), F.col("revenue").cast("double"))), F.lit(0.0))
    units = sample.groupBy(*keys, unit).agg(revenue(periods.baseline).alias("_b"), revenue(periods.current).alias("_c"),
                                            F.count(F.lit(1)).alias("_rows"))
    b, c = F.col("_b"), F.col("_c")
    sums = units.groupBy(*keys).agg(
        F.sum("_rows").alias("sampled_rows"), F.count(F.lit(1)).alias("sampled_transactions"),
        (F.sum(b) / fraction).alias("est_w1_revenue"), (F.sum(c) / fraction).alias("est_w2_revenue"),
        F.sum(b * b).alias("_bb"), F.sum(b * c).alias("_bc"), F.sum(c * c).alias("_cc"))
    known = F.col("est_w1_revenue") != 0
    ratio = F.try_divide(F.col("est_w2_revenue"), F.col("est_w1_revenue"))
    spread = (1.0 - fraction) / fraction ** 2 * (F.col("_cc") - 2 * ratio * F.col("_bc") + ratio * ratio * F.col("_bb"))
    error = F.when(known, F.try_divide(F.sqrt(F.greatest(spread, F.lit(0.0))), F.abs(F.col("est_w1_revenue"))) * 100.0)
    change = F.when(known, (ratio - 1.0) * 100.0)
    return sums.select(
        *keys, "sampled_rows", "sampled_transactions", F.round("est_w1_revenue", 2).alias("est_w1_revenue"),
        F.round("est_w2_revenue", 2).alias("est_w2_revenue"),
        F.round(change, 2).alias("est_revenue_pct_change"), F.round(error, 2).alias("std_error"),
        F.round(change - z * error, 2).alias("ci_low"), F.round(change + z * error, 2).alias("ci_high"),
        F.lit(fraction).alias("fraction"))


def normal_tail(z: Column) -> Column:
    """The chance that a standard normal value is ``z`` or less, for z <= 0 (error below 1e-7)."""
    # Coefficients of the usual polynomial approximation of the normal distribution.
    t = F.lit(1.0) / (F.lit(1.0) - 0.2316419 * z)
    polynomial = F.lit(0.0)
    for k in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        polynomial = (polynomial + k) * t
    return F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial


def drop_significance(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                      history: Sequence[str] = ("2025-W46", "2025-W47"), alpha: float = 0.05,
                      within: Sequence[str] = ()) -> DataFrame:
    """Which falls are larger than chance explains, given that the worst of many segments was looked at?

    A segment's change is compared with that of all segments together. Two things make it
    vary without a cause: the number and size of its sales, whose share follows from the sum of
    squared revenues, and a wobble from week to week that is alike for all segments, which is
    measured in the ``history`` weeks. ``p_value`` is the chance of such a fall in this segment,
    ``p_any`` that of one like it in any of the segments; a fall is significant when that is
    at most ``alpha``. So a table without any drop has a significant segment in about 5% of
    cases. Segments without a baseline are left out.

    Returns one row per segment; the worst by revenue change has ``drop_rank`` 1. With
    ``within``, each value of these columns is a table of its own. The facts are summed once;
    what is joined to the segments has one row per table and week.
    """
    compared = [*history, periods.current]
    weeks = sorted({*compared, *(shift_iso_week(w, -1) for w in compared)})
    week, revenue = F.col(periods.column), F.col("revenue").cast("double")
    total = lambda value, w: F.coalesce(F.sum(F.when(week == F.lit(w), value)), F.lit(0.0))
    sums = (df.where(week.isin(weeks)).withColumn("_table", F.struct(F.lit(1), *within)).groupBy("_table", *within, *keys)
            .agg(*[x for i, w in enumerate(weeks) for x in (total(revenue, w).alias(f"_s{i}"), total(revenue * revenue, w).alias(f"_q{i}"))]))
    pair = lambda w, b, c: F.struct(F.lit(w).alias("week"), F.col(f"_s{b}").alias("b"), F.col(f"_s{c}").alias("c"),
                                    F.col(f"_q{b}").alias("bb"), F.col(f"_q{c}").alias("cc"))
    pairs = F.explode(F.array(*[pair(w, weeks.index(shift_iso_week(w, -1)), weeks.index(w)) for w in compared]))
    changes = materialize(sums.select("_table", *within, *keys, pairs.alias("_p")).select("_table", *within, *keys, "_p.*").where("b > 0"))
    every = changes.groupBy("_table", "week").agg(F.try_divide(F.sum("c"), F.sum("b")).alias("_all"), F.count(F.lit(1)).alias("segments"))
    # How far a segment is from moving like all others, and how far the size of its sales lets it be.
    off = (changes.join(F.broadcast(every), ["_table", "week"]).withColumn("_off", F.col("c") - F.col("_all") * F.col("b"))
           .withColumn("_noise", F.col("cc") + F.col("_all") ** 2 * F.col("bb")))
    wobble = (off.where(F.col("week") != F.lit(periods.current)).groupBy("_table")
              .agg(F.greatest(F.lit(0.0), F.sum(F.col("_off") ** 2 - F.col("_noise")) / F.sum(F.col("b") ** 2)).alias("_wobble")))
    tested = off.where(F.col("week") == F.lit(periods.current)).join(F.broadcast(wobble), "_table", "left")
    z = F.try_divide(F.col("_off"), F.sqrt(F.col("_noise") + F.coalesce("_wobble", F.lit(0.0)) * F.col("b") ** 2))
    change = (F.col("c") / F.col("b") - 1) * 100
    one = normal_tail(F.least(F.col("z_score"), F.lit(0.0)))
    rank = F.rank().over(Window.partitionBy("_table").orderBy("_change"))
    return (tested.withColumn("z_score", F.coalesce(z, F.lit(0.0))).withColumn("_change", change).withColumn("_p", one)
            .withColumn("_any", 1 - F.pow(1 - F.col("_p"), F.col("segments"))).withColumn("drop_rank", rank)
            .select(*within, *keys, F.round("_change", 2).alias("revenue_pct_change"), "drop_rank", F.round("z_score", 3).alias("z_score"),
                    F.round("_p", 6).alias("p_value"), F.round("_any", 6).alias("p_any"), (F.col("_any") <= F.lit(alpha)).alias("significant"))
            .orderBy(*within, "drop_rank", *keys))
