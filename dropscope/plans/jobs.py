"""Ready-to-run jobs: each binds the tables in one folder to an operator.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the sales feed's
Parquet tables (``pos_transactions``, ``outlets``, ``catalog``, ``feed_lines``,
``drop_scenarios``), and returns a lazy DataFrame. The parameters are those of
the November 2025 review: baseline ISO week 2025-W47 against current week
2025-W48, an anomaly threshold of -20 %.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.functions.calendar import iso_weekday
from dropscope.functions.frames import one_row, semi_join_on
from dropscope.model import DEFAULT_MEASURES, REVENUE_ONLY, SALES_COLUMNS, SALES_SCHEMA, SEGMENT_KEYS, Periods
from dropscope.operators import alerts, causes, checks, incidents, outages, repair
from dropscope.operators import compare as cmp
from dropscope.operators import drill
from dropscope.operators import estimate as est
from dropscope.operators import prepare as prep
from dropscope.plans import analysis as an
from dropscope.plans import backtest, loading
from dropscope.session import materialize, scratch_path, setting
from dropscope.sources import csv_feed, tables, upsert
from dropscope.sources.tables import table_scan

# The review compares ISO week 47 (baseline) with week 48 (current) of 2025.
REVIEW = Periods("week", "2025-W47", "2025-W48")
# Segment named for the focused totals and filters.
FOCUS = {"region": "Harbourside", "category": "Fresh Produce"}
# What-if shock: Eastmoor x Drinks in the current week.
SHOCK = {"region": "Eastmoor", "category": "Drinks", "week": "2025-W48"}
# The feed's span (ISO weeks 45 to 48 of 2025) and its shifts.
SPAN_START, SPAN_DAYS = dt.date(2025, 11, 3), 28
SHIFTS = ("early", "mid", "late")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_scan(spark, f"{data_dir.rstrip('/')}/pos_transactions.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return table_scan(spark, f"{data_dir.rstrip('/')}/{name}.parquet")


WOW_COLUMNS = ["region", "category", "w1_revenue", "w2_revenue", "revenue_pct_change",
               "w1_units", "w2_units", "units_pct_change"]


def overall_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, units and record count per period label, repeats counted."""
    return cmp.overall_kpi(sales(spark, data_dir)).orderBy(F.col("week").asc_nulls_last())


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current totals side by side per region and category."""
    return cmp.weekly_summary(sales(spark, data_dir), SEGMENT_KEYS, REVIEW).orderBy("region", "category")


def wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change per region and category, ranked from the steepest fall."""
    return cmp.wow_change_report(sales(spark, data_dir), SEGMENT_KEYS, REVIEW)


def wow_change_on(df: DataFrame, periods: Periods = REVIEW) -> DataFrame:
    """The flagship comparison on any sales-shaped frame."""
    return cmp.wow_change_report(df, SEGMENT_KEYS, periods)


def store_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison per store inside the worst segment."""
    return _drill(sales(spark, data_dir), "store_id")


def product_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison per product inside the worst segment."""
    return _drill(sales(spark, data_dir), "product_name")


def named_segment_drilldown(spark: SparkSession, data_dir: str, region: str = FOCUS["region"],
                            category: str = FOCUS["category"]) -> DataFrame:
    """Comparison per store and per product inside a named segment, whatever its change."""
    rows = drill.segment_filter(sales(spark, data_dir), {"region": region, "category": category})
    sums = drill.member_sums(rows, ["store_id", "product_name"], SEGMENT_KEYS, REVIEW)
    level = F.when(F.col("level") == "store_id", "store").otherwise("product")
    return cmp.with_changes(sums.withColumn("level", level)).select("level", "member", *cmp.comparison_columns())


def shift_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison per shift inside the worst segment."""
    return _drill(sales(spark, data_dir), "shift")


def _drill(df: DataFrame, by: str) -> DataFrame:
    out = drill.drilldown(df, by, SEGMENT_KEYS, REVIEW, DEFAULT_MEASURES)
    return out.orderBy(F.col(cmp.CHANGE).asc_nulls_last(), F.col(by).asc_nulls_last()).drop(cmp.CHANGE)


def overall_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table change of revenue, units and record count."""
    return cmp.overall_change(sales(spark, data_dir), REVIEW)


def segment_period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and units per period label for the Harbourside x Fresh Produce segment."""
    return drill.segment_period_totals(sales(spark, data_dir), FOCUS, "week")


def worst_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region and category whose revenue fell most, with its change."""
    cmp_df = cmp.compare(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, REVENUE_ONLY)
    return cmp.worst_segment(cmp_df).select("region", "category", "revenue_pct_change")


def top_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five steepest segment falls with their wow_change figures and position."""
    ranked = cmp.wow_change(sales(spark, data_dir), SEGMENT_KEYS, REVIEW)
    return (cmp.top_drops(ranked, SEGMENT_KEYS, 5).orderBy("position")
            .select(*WOW_COLUMNS, "drop_rank", F.col("position").cast("int")))


def anomaly_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment with a flag for a rounded revenue change below -20 %."""
    cmp_df = cmp.compare(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, REVENUE_ONLY)
    return cmp.anomaly_flag(cmp_df).select("region", "category", "revenue_pct_change", "flagged")


def _analysis(spark: SparkSession, data_dir: str) -> an.Analysis:
    return an.root_cause_analysis(sales(spark, data_dir), SEGMENT_KEYS, ("store_id", "product_name"), REVIEW)


def drill_uniformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the worst segment's fall covers all its stores and products."""
    return an.uniformity(_analysis(spark, data_dir))


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of computed findings with the likely scope of the fall."""
    return an.findings_summary(_analysis(spark, data_dir))


def root_cause_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment comparison and both drill-downs of the worst segment, stacked."""
    return _analysis(spark, data_dir).stacked()


def worst_segment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales rows of the worst segment, unchanged."""
    return drill.worst_segment_rows(sales(spark, data_dir), SEGMENT_KEYS, REVIEW)


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows of Harbourside x Fresh Produce in the current week."""
    return drill.segment_filter(sales(spark, data_dir), {**FOCUS, "week": REVIEW.current})


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact number of distinct stores."""
    return checks.table_profile(sales(spark, data_dir), {"distinct_stores": "store_id"})


def stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every segment within +-15 % except Harbourside x Fresh Produce, expected at -50 % to -30 %."""
    cmp_df = cmp.compare(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, REVENUE_ONLY)
    expected = {(FOCUS["region"], FOCUS["category"]): (-50.0, -30.0)}
    return checks.stability_check(cmp_df, SEGMENT_KEYS, 15.0, expected)


def weekday_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ISO weekday of the baseline week against the same weekday of the current week, worst segment."""
    df = sales(spark, data_dir)
    out = drill.drilldown(df, iso_weekday(F.col("sale_date")), SEGMENT_KEYS, REVIEW, REVENUE_ONLY, name="weekday")
    return (out.where(F.col("weekday").isNotNull()).orderBy("weekday")
            .select(F.col("weekday").cast("int"), "w1_revenue", "w2_revenue", "revenue_pct_change"))


def drop_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's and product's share of the worst segment's revenue change."""
    members = materialize(drill.member_sums(sales(spark, data_dir), ["store_id", "product_name"], SEGMENT_KEYS,
                                            REVIEW, REVENUE_ONLY))
    seg = cmp.with_changes(cmp.rollup_sums(members.where(F.col("level") == "store_id"), SEGMENT_KEYS, REVENUE_ONLY),
                           REVENUE_ONLY)
    worst = cmp.worst_segment(seg, SEGMENT_KEYS)
    rows = cmp.with_changes(semi_join_on(members.drop("_rows"), worst, SEGMENT_KEYS, chosen_is_tiny=True), REVENUE_ONLY)
    level = F.when(F.col("level") == "store_id", F.lit("store")).otherwise(F.lit("product"))
    return (drill.contribution(rows.select(level.alias("level"), "member", "w1_revenue", "w2_revenue"))
            .select("level", "member", "w1_revenue", "w2_revenue", "delta", "share"))


def master_region_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment comparison with each store's region taken from the store master.

    Facts are summed per (store, category) first; only that small table is
    joined to the store master, so the flagship store's skew never reaches a join.
    """
    per_store = cmp.period_sums(sales(spark, data_dir), ["store_id", "category"], REVIEW)
    placed = prep.master_attribute(per_store, table(spark, data_dir, "outlets"), "store_id", "region")
    ranked = cmp.drop_rank(cmp.with_changes(cmp.rollup_sums(placed, SEGMENT_KEYS)))
    return ranked.select(*WOW_COLUMNS, "drop_rank")


def current_state_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment comparison over the current version of each transaction only."""
    # Only the columns the comparison reads travel through the shuffle by txn_id.
    needed = sales(spark, data_dir).select("txn_id", "received_at", "week", "region", "category", "revenue",
                                           "units_sold")
    return wow_change_on(prep.current_versions(needed))


def weekly_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change against the previous ISO week for every segment, weeks 46 to 48."""
    return cmp.weekly_change_series(sales(spark, data_dir), SEGMENT_KEYS, ("2025-W46", "2025-W47", "2025-W48"))


def next_day_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments past the threshold a day after each day from 16 to 30 November 2025, confirmed by later records or not."""
    df = sales(spark, data_dir)
    plain = df.withColumns({k: F.lower(F.trim(F.col(k))) for k in SEGMENT_KEYS})
    return alerts.drop_alerts(plain, dt.date(2025, 11, 16), dt.date(2025, 11, 30))


def _current_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of each transaction's latest version, the larger batch first among equals."""
    version = F.struct("received_at", "batch_id").alias("version")
    return prep.current_versions(sales(spark, data_dir).select("txn_id", version, *columns), "txn_id", "version").drop("version")


def _plain_segments(df: DataFrame) -> DataFrame:
    return df.withColumns({k: F.lower(F.trim(k)) for k in SEGMENT_KEYS})


def drop_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days in November 2025 on which a segment sold far less than usual for the weekday, and what they cost."""
    current = _current_sales(spark, data_dir, "sale_date", *SEGMENT_KEYS, "revenue")
    return incidents.drop_incidents(_plain_segments(current), SPAN_START, SPAN_DAYS)


def drop_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The widest places and goods whose revenue fell: a region, a store, a category, a product or a combination."""
    current = _current_sales(spark, data_dir, "week", "region", "store_id", "category", "product_name", "revenue")
    return incidents.drop_scopes(_plain_segments(current), REVIEW)


def stock_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that suddenly stopped selling in a store in November 2025, and how many stores of the region had none."""
    last = SPAN_START + dt.timedelta(days=SPAN_DAYS - 1)
    return outages.stock_outages(sales(spark, data_dir), table(spark, data_dir, "outlets"), SPAN_START, last)


def repaired_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trusted row per transaction; those that can't be repaired are stored apart with a reason."""
    current = _current_sales(spark, data_dir, *[c for c in SALES_COLUMNS if c not in ("txn_id", "received_at", "batch_id")])
    repaired = repair.repaired_sales(current, table(spark, data_dir, "outlets"), table(spark, data_dir, "catalog"))
    return _stored_split(spark, repaired, "repaired-sales").where("clean").select(*repair.REPAIRED_COLUMNS)


def revenue_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, price and range effects behind each segment's revenue change."""
    return causes.change_causes(sales(spark, data_dir), SEGMENT_KEYS, "product_name", REVIEW)


def drop_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered records to causes: current versions, master regions, anomalous segments and their scope.

    Current records without a region or category are left out; a log message has their number and revenue.
    """
    needed = sales(spark, data_dir).select("txn_id", F.struct("received_at", "batch_id").alias("version"), "week", "store_id",
                                           "category", "product_name", "revenue")
    placed = prep.master_attribute(prep.current_versions(needed, "txn_id", "version"), table(spark, data_dir, "outlets"),
                                   "store_id", "region")
    found = causes.drop_diagnosis(placed.withColumn("category", F.lower(F.trim("category"))), periods=REVIEW)
    left = found.left_out.first()
    logging.getLogger(__name__).warning("%s current records without region or category left out, revenue %s and %s",
                                        left["rows"], left["w1_revenue"], left["w2_revenue"])
    return found.segments


def drilldown_by_any_dimension(spark: SparkSession, data_dir: str,
                               dimensions: tuple[str, ...] = ("brand", "store_format", "shift")) -> DataFrame:
    """Comparison inside the worst segment along any columns of the sales, the store master or the catalog."""
    masters = {"outlets": causes.MasterTable(table(spark, data_dir, "outlets"), "store_id"),
               "catalog": causes.MasterTable(table(spark, data_dir, "catalog"), "product_name", "category")}
    return causes.dimension_drilldown(sales(spark, data_dir), dimensions, masters, SEGMENT_KEYS, REVIEW)


def all_segment_store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store-level comparison for every segment, ranked within its segment."""
    keys = [*SEGMENT_KEYS, "store_id"]
    ranked = cmp.ranked_within(cmp.compare(sales(spark, data_dir), keys, REVIEW), SEGMENT_KEYS, "rank_in_segment")
    return ranked.select(*keys, *cmp.comparison_columns(), "rank_in_segment")


def top_drops_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the steepest revenue fall in each region."""
    cmp_df = cmp.compare(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, REVENUE_ONLY)
    return cmp.top_per_group(cmp_df, ["region"], "category", 3).select(
        "region", F.col("position").cast("int"), "category", "revenue_pct_change")


def change_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue change for every subset of region, category and shift, with subtotals."""
    out = cmp.change_cube(sales(spark, data_dir), ("region", "category", "shift"), REVIEW)
    return out.select("dims", "region", "category", "shift", "w1_revenue", "w2_revenue", "revenue_pct_change")


def iterative_root_cause_descent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, category, store, product: follow the worst-falling member while the fall is anomalous."""
    return drill.descent(sales(spark, data_dir), ("region", "category", "store_id", "product_name"), REVIEW)


def approx_distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct stores and products per segment."""
    return est.approx_distinct_members(sales(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of store-level change per segment."""
    stores = cmp.compare(sales(spark, data_dir), [*SEGMENT_KEYS, "store_id"], REVIEW, REVENUE_ONLY)
    return est.approx_change_quantiles(stores, SEGMENT_KEYS)


def sampled_wow_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment revenue change estimated from a tenth of the transactions."""
    return est.sampled_wow_estimate(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, fraction=0.1)


def drop_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which segments' falls stand out from normal week-to-week variation, the worst first."""
    return est.drop_significance(sales(spark, data_dir), SEGMENT_KEYS, REVIEW, ("2025-W46", "2025-W47"))


def store_format_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison per store format inside the worst segment, formats from the store master."""
    df = sales(spark, data_dir)
    fine = materialize(cmp.period_sums(df, [*SEGMENT_KEYS, "store_id"], REVIEW))
    worst = cmp.worst_segment(cmp.with_changes(cmp.rollup_sums(fine, SEGMENT_KEYS)), SEGMENT_KEYS)
    stores = semi_join_on(fine, worst, SEGMENT_KEYS, chosen_is_tiny=True)
    formatted = prep.master_attribute(stores, table(spark, data_dir, "outlets"), "store_id", "store_format")
    return (cmp.with_changes(cmp.rollup_sums(formatted, ["store_format"]))
            .select("store_format", *cmp.comparison_columns()))


def date_period_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment comparison with periods from sale dates (weeks of 17 and 24 November 2025)."""
    labelled = prep.period_label(sales(spark, data_dir), "sale_date", dt.date(2025, 11, 17), 7)
    return wow_change_on(labelled, Periods("period", "Week_1", "Week_2"))


def period_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows labelled Week_1 / Week_2 from their date, others dropped."""
    return prep.period_label(sales(spark, data_dir), "sale_date", dt.date(2025, 11, 17), 7)


def derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue recomputed as units x price and cost as 35 % of it, per distinct record."""
    out = prep.derived_measures(prep.distinct_records(sales(spark, data_dir)))
    return out.select("txn_id", "batch_id", "revenue_calc", "cost_calc")


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List price of each distinct record from the catalog, with the lookup status."""
    out = prep.price_lookup(prep.distinct_records(sales(spark, data_dir)), table(spark, data_dir, "catalog"))
    return out.select("txn_id", "batch_id", "list_price", "price_status")


def dimension_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date of November 2025 x store x catalog product x shift."""
    stores = table(spark, data_dir, "outlets").select("region", "store_id")
    products = table(spark, data_dir, "catalog").select("category", "product_name").distinct()
    grid = prep.dimension_grid(spark, SPAN_START, SPAN_DAYS, stores, products, SHIFTS)
    return grid.select("sale_date", "region", "store_id", "category", "product_name", "shift")


def feed_completeness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open store-day-shift slots in November 2025 with no sales record."""
    return checks.feed_completeness_gaps(sales(spark, data_dir), table(spark, data_dir, "outlets"),
                                         SPAN_START, SPAN_DAYS, SHIFTS)


def segment_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if: Eastmoor x Drinks loses 40 % +- 5 % of its units in week 48 (seed 42)."""
    return prep.segment_shock(sales(spark, data_dir), SHOCK, rate=0.40, jitter=0.05, seed=42)


def shock_determinism_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same seeded shock on two differently partitioned copies gives identical rows."""
    df = sales(spark, data_dir)
    # Without fixed numbers of partitions, so that tasks don't grow with the table.
    a = prep.segment_shock(df.repartition("txn_id"), SHOCK, 0.40, 0.05, seed=7)
    b = prep.segment_shock(df.repartition("store_id", "txn_id"), SHOCK, 0.40, 0.05, seed=7)
    counted = df.agg(F.count_if(prep.shocked_rows(df, SHOCK)).alias("shocked_rows"))
    differing = checks.multiset_diff(a, b).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("differing_rows"))
    return one_row(counted, differing)


def drop_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each what-if scenario, shock its segment and check the detector finds it."""
    return backtest.drop_backtest(sales(spark, data_dir), table(spark, data_dir, "drop_scenarios"))


def price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose price, revenue or cost disagree with the catalog or each other."""
    return checks.price_mismatches(sales(spark, data_dir), table(spark, data_dir, "catalog"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes and products the store master or catalog does not know."""
    return checks.orphan_references(sales(spark, data_dir), table(spark, data_dir, "outlets"),
                                    table(spark, data_dir, "catalog"))


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table against its data contract, one row per rule."""
    df = sales(spark, data_dir)
    allowed = {
        "week": ["2025-W45", "2025-W46", "2025-W47", "2025-W48"],
        "region": table(spark, data_dir, "outlets").select("region"),
        "category": table(spark, data_dir, "catalog").select("category"),
        "shift": list(SHIFTS),
    }
    rules = {"units_at_least_1": F.col("units_sold") < 1, "revenue_positive": F.col("revenue") <= 0}
    return checks.contract_check(spark, df, SALES_COLUMNS, allowed, rules)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once in the same batch."""
    return checks.exact_duplicate_rows(sales(spark, data_dir))


def txn_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered in several batches and whether the amounts changed."""
    return checks.version_conflicts(sales(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale date, records and revenue that arrived after their week closed."""
    return checks.late_arrivals(sales(spark, data_dir))


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores under several regions and products under several categories."""
    return checks.hierarchy_conflicts(sales(spark, data_dir))


def _quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the sales records once and store them split into clean and quarantined ones; returns the stored rows."""
    tagged = checks.quarantine_reason(sales(spark, data_dir), table(spark, data_dir, "outlets"), SALES_COLUMNS)
    return _stored_split(spark, tagged, "quarantine")


def _stored_split(spark: SparkSession, tagged: DataFrame, purpose: str) -> DataFrame:
    """Store rows in one write, split by whether they lack a ``reason`` to reject them; returns them with ``clean``."""
    out = scratch_path(spark, purpose)
    # With a file open for each part, tasks needn't sort their rows by part first.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
        tagged.withColumn("clean", F.col("reason").isNull()).write.partitionBy("clean").parquet(out)
    return spark.read.schema(tagged.schema.add("clean", "boolean")).parquet(out)


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into a clean and a quarantined part in one write; return the quarantined records."""
    return checks.quarantine_summary(_quarantine_split(spark, data_dir).where("NOT clean").drop("clean"))


def quarantine_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records that pass all checks of the quarantine, read back from where it stores them."""
    return _quarantine_split(spark, data_dir).where("clean").select(*SALES_COLUMNS)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered CSV files that are valid in every line, parsed."""
    return csv_feed.csv_scan(table(spark, data_dir, "feed_lines"))


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: header validity and line counts."""
    return csv_feed.file_audit(table(spark, data_dir, "feed_lines"))


def _load_paths(spark: SparkSession, purpose: str) -> loading.LoadPaths:
    root = scratch_path(spark, purpose)
    return loading.LoadPaths(f"{root}/sales", f"{root}/quarantine", f"{root}/staging")


def sales_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a typed, numbered sales table and return it."""
    src = f"{data_dir.rstrip('/')}/feed_lines.parquet"
    return loading.load_sales_csv(spark, table_scan(spark, src), _load_paths(spark, "csv-load"), (src,))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files, analyse the loaded sales and return the findings row."""
    src = f"{data_dir.rstrip('/')}/feed_lines.parquet"
    paths = _load_paths(spark, "end-to-end")
    results = paths.table.rsplit("/", 1)[0] + "/results"
    return loading.end_to_end_run(spark, table_scan(spark, src), paths, results, REVIEW, (src,))


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales table as CSV and return the files read back with its schema."""
    src = f"{data_dir.rstrip('/')}/pos_transactions.parquet"
    out = scratch_path(spark, "csv-export") + "/sales_csv"
    tables.csv_sink(table_scan(spark, src), out, (src,))
    return tables.csv_read(spark, out, SALES_SCHEMA)


def csv_roundtrip_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the sales table that do not survive a CSV export and re-read unchanged."""
    src = f"{data_dir.rstrip('/')}/pos_transactions.parquet"
    out = scratch_path(spark, "csv-roundtrip") + "/sales_csv"
    df = table_scan(spark, src)
    tables.csv_sink(df, out, (src,))
    return checks.multiset_diff(df, tables.csv_read(spark, out, SALES_SCHEMA), ("source_only", "copy_only"))


def partitioned_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the sales table partitioned by week; returns the stored table."""
    src = f"{data_dir.rstrip('/')}/pos_transactions.parquet"
    out = scratch_path(spark, "sales-table") + "/sales"
    df = table_scan(spark, src)
    tables.table_replace(df, out, ["week"], ["region", "category", "store_id"], (src,))
    return tables.read_back(spark, out, df.schema)


def load_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sales table as partitioned_table_write does, then report count and columns."""
    src = f"{data_dir.rstrip('/')}/pos_transactions.parquet"
    out = scratch_path(spark, "sales-verify") + "/sales"
    df = table_scan(spark, src)
    tables.table_replace(df, out, ["week"], ["region", "category", "store_id"], (src,))
    return tables.load_verify(spark, out, df.schema, expected_rows=df.count())


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sales row numbered 1..N by arrival (received_at, txn_id, batch_id)."""
    scratch_path(spark, "ids")
    return prep.surrogate_key(sales(spark, data_dir), ["received_at", "txn_id", "batch_id"], "id")


# Cut-offs of the successive merge runs: one per week of arrivals, then the rest.
UPSERT_RUNS = (dt.datetime(2025, 11, 10), dt.datetime(2025, 11, 17), dt.datetime(2025, 11, 24),
               dt.datetime(2025, 12, 1), None)


def transaction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered batches run by run into a current-state table keyed by txn_id."""
    df = sales(spark, data_dir)
    target = scratch_path(spark, "current-state")
    for until in UPSERT_RUNS:
        upsert.upsert_run(spark, df, target, until)
    # A repeated run finds every batch applied and changes nothing.
    upsert.upsert_run(spark, df, target, None)
    upsert.settle(spark, target, df.schema)
    return upsert.latest_state(spark, target, df.schema)


def upsert_current_wow_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment comparison over the stored table that the merge leaves."""
    return wow_change_on(transaction_upsert(spark, data_dir))
