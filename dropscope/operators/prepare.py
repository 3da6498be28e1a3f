"""Preparation: period labels, derived measures, what-if shocks, lookups and keys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropscope.functions.hashing import seeded_uniform
from dropscope.model import COST_RATIO


def period_label(df: DataFrame, date_col: str, start: dt.date, days: int = 7,
                 labels: tuple[str, str] = ("Week_1", "Week_2"), name: str = "period") -> DataFrame:
    """Label rows baseline or current from their date; drop rows outside both.

    Baseline is ``start <= date < start + days``, current the ``days`` after it.
    The range filter sits on the raw date column, so it reaches the Parquet scan
    (and prunes partitions when the table is partitioned by date).
    """
    d = F.col(date_col)
    first, mid, end = F.lit(start), F.lit(start + dt.timedelta(days=days)), F.lit(start + dt.timedelta(days=2 * days))
    kept = df.where((d >= first) & (d < end))
    return kept.withColumn(name, F.when(d < mid, F.lit(labels[0])).otherwise(F.lit(labels[1])))


def derived_revenue(units: Column, price: Column, precision: int = 18) -> Column:
    """units x price exactly, to the cent; null when either is null."""
    return (units.cast("decimal(20,0)") * price).cast(f"decimal({precision},2)")


def derived_cost(revenue: Column, ratio: str = COST_RATIO, precision: int = 18) -> Column:
    """round(revenue x ratio, 2), halves away from zero (1.225 -> 1.23, -1.225 -> -1.23)."""
    return F.round(revenue * F.lit(ratio).cast("decimal(4,2)"), 2).cast(f"decimal({precision},2)")


def derived_measures(df: DataFrame, units: str = "units_sold", price: str = "unit_price",
                     ratio: str = COST_RATIO) -> DataFrame:
    """Add ``revenue_calc`` = units x price and ``cost_calc`` = its rounded share."""
    rev = derived_revenue(F.col(units), F.col(price))
    return df.withColumn("revenue_calc", rev).withColumn("cost_calc", derived_cost(F.col("revenue_calc"), ratio))


def distinct_records(df: DataFrame, keys: Sequence[str] = ("txn_id", "batch_id")) -> DataFrame:
    """One row per record key. Rows sharing the key are exact copies, so any one serves.

    A hash aggregation with a map-side step collapses copies before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def segment_shock(df: DataFrame, where: Mapping[str, object], rate: float = 0.40, jitter: float = 0.05,
                  seed: int = 42, units: str = "units_sold", price: str = "unit_price",
                  revenue: str = "revenue", cost: str = "cost", ratio: str = COST_RATIO) -> DataFrame:
    """Cut units in one segment and period by a seeded share, to back-test a detector.

    Rows equal to every value in ``where`` with at least one unit get a share
    s in [rate - jitter, rate + jitter], drawn from a hash of the seed and the
    whole row, so equal rows get equal shares and the output does not depend
    on partitioning. Units become max(1, floor(units x (1 - s))); revenue and
    cost are recomputed from them. Other rows and the row count are unchanged.
    """
    hit = F.col(units) >= 1
    for k, v in where.items():
        hit = hit & (F.col(k) == F.lit(v))
    share = F.lit(rate - jitter) + F.lit(2 * jitter) * seeded_uniform(seed, *df.columns)
    new_units = F.greatest(F.lit(1).cast("bigint"), F.floor(F.col(units) * (F.lit(1.0) - share)).cast("bigint"))
    new_rev = derived_revenue(F.col(units), F.col(price))
    return (df.withColumn("_hit", F.coalesce(hit, F.lit(False)))
            .withColumn(units, F.when(F.col("_hit"), new_units).otherwise(F.col(units)))
            .withColumn(revenue, F.when(F.col("_hit"), new_rev).otherwise(F.col(revenue)))
            .withColumn(cost, F.when(F.col("_hit"), derived_cost(F.col(revenue), ratio)).otherwise(F.col(cost)))
            .drop("_hit"))


def shocked_rows(df: DataFrame, where: Mapping[str, object], units: str = "units_sold") -> Column:
    """Condition selecting the rows ``segment_shock`` would change."""
    hit = F.col(units) >= 1
    for k, v in where.items():
        hit = hit & (F.col(k) == F.lit(v))
    return F.coalesce(hit, F.lit(False))


def price_lookup(df: DataFrame, prices: DataFrame, on: Sequence[str] = ("category", "product_name"),
                 price: str = "unit_price", strict: bool = False) -> DataFrame:
    """Attach each record's list price; ``price_status`` says how the lookup went.

    'ok' when exactly one price row matches and it has a price, 'unpriced' when
    it has none, 'ambiguous' when several rows match, 'unknown' when none does.
    Matching is exact and a null never matches. The price table is reduced to
    one row per key first, so the join cannot multiply records; Spark
    broadcasts it when its measured size is under the broadcast threshold.
    With ``strict`` the query fails on the first unknown record.
    """
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in on])
    keyed = prices.where(present).groupBy(*on).agg(F.count(F.lit(1)).alias("_matches"), F.max(price).alias("_price"))
    joined = df.join(keyed, list(on), "left")
    status = (F.when(F.col("_matches").isNull(), F.lit("unknown"))
              .when(F.col("_matches") > 1, F.lit("ambiguous"))
              .when(F.col("_price").isNull(), F.lit("unpriced"))
              .otherwise(F.lit("ok")))
    out = joined.withColumn("price_status", status).withColumn(
        "list_price", F.when(F.col("price_status") == "ok", F.col("_price")).cast(prices.schema[price].dataType))
    if strict:
        out = out.withColumn("price_status", F.when(
            F.col("price_status") == "unknown",
            F.raise_error(F.concat(F.lit("unknown product: "), F.coalesce(F.col(on[-1]), F.lit("null"))))
        ).otherwise(F.col("price_status")))
    return out.drop("_matches", "_price")


def dimension_grid(spark: SparkSession, start: dt.date, days: int, stores: DataFrame, products: DataFrame,
                   shifts: Sequence[str], buckets: int = 64) -> DataFrame:
    """Every date x store x product x shift a complete feed could hold.

    Dates and shifts are a fixed parameter list, exploded onto each pair. The
    store x product product has no join key, so products are spread over
    ``buckets`` hash buckets and each store row is replicated once per bucket:
    an equi-join on the bucket then yields every pair exactly once while the
    work splits evenly across tasks, with no nested-loop join and no side that
    has to fit in memory.
    """
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1)))
    replicated = stores.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    keyed = products.withColumn("_b", F.pmod(F.xxhash64(*products.columns), F.lit(buckets)).cast("int"))
    pairs = replicated.join(keyed, "_b").drop("_b")
    # The pairs are few bytes, which Spark would leave to one task; dates and shifts multiply them there.
    tasks = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return (pairs.repartition(tasks).withColumn("sale_date", F.explode(dates))
            .withColumn("shift", F.explode(F.array(*[F.lit(s) for s in shifts]))))


def surrogate_key(df: DataFrame, order_by: Sequence[str | Column], name: str = "id",
                  checkpoint: bool = True) -> DataFrame:
    """Number rows 1..N densely in the given order, without one global window.

    Rows are range-partitioned on the order (Spark samples the bounds, so
    partitions come out balanced), sorted within each partition and given a
    position inside it; a table of per-partition row counts, one row per
    partition, turns those positions into global ids through a running sum.
    The partitioned data is checkpointed so the counts and the ids read the
    same rows even if an executor is lost. Rows equal in every order column
    must be interchangeable, since their relative order is arbitrary.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # A per-row tiebreaker lets the range bounds split even a run of identical
    # keys (say, a large group of copies) over several tasks.
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(*cols, F.col("_tie")).sortWithinPartitions(*cols, F.col("_tie"))
    local = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * F.lit(1 << 33)))
    if checkpoint:
        local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    # One row per partition: a proven bound for the broadcast.
    numbered = local.join(F.broadcast(offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))),
                          "_part")
    ident = (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(name)
    return numbered.select(ident, *df.columns)


def current_versions(df: DataFrame, key: str | Sequence[str] = "txn_id", version: str = "received_at") -> DataFrame:
    """One row per key (a column or several): the version with the latest ``version`` value.

    ``max_by`` over a struct of the row is a plain hash aggregation with a
    map-side partial step, so repeated and superseded rows collapse before the
    shuffle. Versions of one key must not share a ``version`` value unless
    they are exact copies.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(version)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def master_attribute(facts: DataFrame, master: DataFrame, key: str, attribute: str,
                     name: str | None = None) -> DataFrame:
    """Attach one attribute from a master table by exact key (null when unknown).

    The master is reduced to one row per key. Spark chooses a broadcast when the
    master's measured size allows, and a shuffle join otherwise; adaptive skew
    handling splits a hot key such as a flagship store.
    """
    lookup = master.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(attribute).alias(name or attribute))
    base = facts.drop(name or attribute) if (name or attribute) in facts.columns else facts
    return base.join(lookup, key, "left")
