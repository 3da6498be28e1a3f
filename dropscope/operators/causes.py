"""Why a segment's revenue changed: effects that add up, single culprits, and any dimension of the master tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.functions.change import pct_change
from dropscope.functions.frames import semi_join_on
from dropscope.model import (ANOMALY_THRESHOLD, DEFAULT_MEASURES, REVENUE_ONLY, SEGMENT_KEYS, Measures, Periods)
from dropscope.operators.compare import comparison_columns, period_sums, rollup_sums, with_changes, worst_segment
from dropscope.operators.drill import member_sums
from dropscope.session import materialize

_MONEY = "decimal(29,2)"


def _volume_effect(w1_units: Column, w2_units: Column, w1_revenue: Column) -> Column:
    """(units change) x (baseline revenue per unit), from whole cents, halves rounded away from zero."""
    cents = (w1_revenue * 100).cast("decimal(38,0)")
    product = (w2_units - w1_units).cast("decimal(19,0)") * cents
    numerator, denominator = F.abs(product) * 2 + w1_units, w1_units.cast("decimal(20,0)") * 2
    size = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    return (F.when(product < 0, -size).otherwise(size) / 100).cast(_MONEY)


def change_causes(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, product: str = "product_name",
                  periods: Periods = Periods()) -> DataFrame:
    """Split each group's revenue change into volume, price and range effects, which add up to it exactly.

    A product sold in both periods has a volume effect, its change in units at the baseline's
    revenue per unit, and a price effect, the rest of its change. The whole change of any other
    product (new, gone, or with returns only) is range effect. The facts are summed once per
    group and product.
    """
    per_product = with_changes(period_sums(df, [*keys, product], periods))
    u1, u2, r1, r2 = (F.col(c) for c in ("w1_units", "w2_units", "w1_revenue", "w2_revenue"))
    change = (r2 - r1).cast(_MONEY)
    sold = (u1 > 0) & (u2 > 0)
    split = per_product.select(*keys, change.alias("_change"), sold.alias("_sold"),
                               F.when(sold, _volume_effect(u1, u2, r1)).alias("_volume"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(_MONEY)
    return split.groupBy(*keys).agg(
        total(F.col("_change")).alias("revenue_change"), total(F.col("_volume")).alias("volume_effect"),
        total(F.when(F.col("_sold"), F.col("_change") - F.col("_volume"))).alias("price_effect"),
        total(F.when(~F.col("_sold"), F.col("_change"))).alias("range_effect"))


@dataclass
class Diagnosis:
    """Anomalous segments with their scope, and one row on the records that belong to no segment."""

    segments: DataFrame
    left_out: DataFrame


def drop_diagnosis(df: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, store: str = "store_id", product: str = "product_name",
                   periods: Periods = Periods(), threshold: float = ANOMALY_THRESHOLD) -> Diagnosis:
    """Every group that fell past the threshold, and whether one store or one product explains it.

    The change without a group's largest loser comes from the group's totals by subtraction.
    A store or product explains the fall if the rest did not fall past the threshold or had no
    baseline: 'store_specific', 'product_specific', 'mixed' (each does alone) or 'systemic'
    (neither does). Equal losses go to the smaller name, null last. Rows without a key belong to
    no group; ``left_out`` has their count and their revenue in both periods. The facts are summed once.
    """
    sums = materialize(member_sums(df, [store, product], keys, periods, REVENUE_ONLY))
    whole = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    w1, w2 = (F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)") for c in ("w1_revenue", "w2_revenue"))
    rows = sums.where(whole).select(*keys, "level", "member", w1.alias("w1"), w2.alias("w2"))
    loser = lambda level: F.min(F.when(F.col("level") == level, F.struct(
        (F.col("w2") - F.col("w1")).alias("change"), F.col("member").isNull().alias("unnamed"), "member", "w1", "w2")))
    total = lambda c: F.sum(F.when(F.col("level") == store, F.col(c))).cast("decimal(28,2)")
    groups = rows.groupBy(*keys).agg(total("w1").alias("w1_revenue"), total("w2").alias("w2_revenue"),
                                     loser(store).alias("_store"), loser(product).alias("_product"))
    without = lambda top: pct_change(F.col("w1_revenue") - F.col(f"{top}.w1"), F.col("w2_revenue") - F.col(f"{top}.w2"), 2)
    fallen = (groups.withColumn("revenue_pct_change", pct_change(F.col("w1_revenue"), F.col("w2_revenue"), 2))
              .where((F.col("w1_revenue") > 0) & (F.col("revenue_pct_change") < threshold)))
    named = fallen.select(*keys, "w1_revenue", "w2_revenue", "revenue_pct_change",
                          F.col("_store.member").alias("top_store"), without("_store").alias("change_without_store"),
                          F.col("_product.member").alias("top_product"), without("_product").alias("change_without_product"))
    explains = lambda c: F.col(c).isNull() | (F.col(c) >= threshold)
    by_store, by_product = explains("change_without_store"), explains("change_without_product")
    scope = (F.when(by_store & by_product, "mixed").when(by_store, "store_specific")
             .when(by_product, "product_specific").otherwise("systemic"))
    homeless = sums.where((F.col("level") == store) & ~whole)
    total_of = lambda c: F.coalesce(F.sum(c), F.lit(0))
    left_out = homeless.agg(total_of("_rows").alias("rows"), total_of("w1_revenue").cast("decimal(28,2)").alias("w1_revenue"),
                            total_of("w2_revenue").cast("decimal(28,2)").alias("w2_revenue"))
    return Diagnosis(named.withColumn("scope", scope), left_out)


@dataclass(frozen=True)
class MasterTable:
    """A table of attributes, and how its rows belong to the facts.

    ``member`` is the fact column that equals the column of the same name here. ``within``
    names a key column that must be equal too, apart from case and outer spaces.
    """

    rows: DataFrame
    member: str
    within: str | None = None


def _plain(column: Column) -> Column:
    return F.lower(F.trim(column))


def dimension_drilldown(df: DataFrame, dimensions: Sequence[str], masters: Mapping[str, MasterTable] | None = None,
                        keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                        measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Comparison inside the worst segment along any columns of the facts or of the master tables.

    A dimension is a column name, or ``table.column`` to take it from one of ``masters``. A
    plain name is looked for in the facts first. Members are null where no row of a master
    table matches or several do, so each dimension adds up to the segment. The facts are
    summed once, at the grain of each needed column.
    """
    masters = masters or {}
    # Where each dimension comes from: the fact column it hangs on, and the table with its values.
    sources: dict[str, tuple[str, str | None, str]] = {}
    for name in dimensions:
        table, _, column = name.rpartition(".")
        if not table and name in df.columns:
            sources[name] = (name, None, name)
            continue
        found = [t for t, m in masters.items() if column in m.rows.columns and (not table or t == table)]
        if not found:
            raise ValueError(f"no column {name} in the facts or the master tables")
        sources[name] = (masters[found[0]].member, found[0], column)
    members = list(dict.fromkeys(member for member, _, _ in sources.values()))
    # A copy of each column, as a dimension may itself be a key of the segment.
    facts = df.withColumns({f"_by_{m}": F.col(m) for m in members})
    sums = materialize(member_sums(facts, [f"_by_{m}" for m in members], keys, periods, measures))
    worst = worst_segment(with_changes(rollup_sums(sums.where(F.col("level") == f"_by_{members[0]}"), keys, measures), measures), keys)
    rows = semi_join_on(sums, worst, keys, chosen_is_tiny=True)
    parts = []
    for name, (member, table, column) in sources.items():
        own = rows.where(F.col("level") == f"_by_{member}")
        if table:
            own = _with_attribute(own, masters[table], column)
        parts.append(rollup_sums(own.withColumn("dimension", F.lit(name)), ["dimension", "member"], measures))
    return with_changes(reduce(DataFrame.unionByName, parts), measures).select("dimension", "member", *comparison_columns(measures))


def _with_attribute(rows: DataFrame, master: MasterTable, column: str) -> DataFrame:
    """Replace each member by its attribute, null unless exactly one row of the master table matches."""
    keyed = master.rows.select(F.col(master.member).alias("_member"), F.col(column).cast("string").alias("_value"),
                               (_plain(F.col(master.within)) if master.within else F.lit("")).alias("_within"))
    single = (keyed.groupBy("_member", "_within").agg(F.count(F.lit(1)).alias("_n"), F.first("_value").alias("_value"))
              .where(F.col("_n") == 1).drop("_n"))
    within = _plain(F.col(master.within)) if master.within else F.lit("")
    return (rows.withColumn("_within", within).withColumnRenamed("member", "_member")
            .join(single, ["_member", "_within"], "left").withColumn("member", F.col("_value")).drop("_member", "_within", "_value"))
