"""Load delivered sales CSV files into the typed sales table, then analyse them.

The load validates first and replaces last: lines are parsed and numbered,
accepted rows are written to a staging folder and verified there, refused
lines go to the quarantine with their file, line and reason, and only then is
the target table replaced from the verified staging copy. A load that fails
while parsing, numbering or verifying leaves the previous table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dropscope.model import CSV_COLUMNS, Periods
from dropscope.operators.prepare import surrogate_key
from dropscope.plans.analysis import findings_summary, root_cause_analysis
from dropscope.session import materialize
from dropscope.sources import csv_feed
from dropscope.sources.tables import load_verify, read_back, refuse_overwrite_of_source, table_replace

# Stored schema of the loaded sales table.
LOADED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("week", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("shift", T.StringType()),
    T.StructField("units_sold", T.LongType()),
    T.StructField("unit_price", T.DecimalType(10, 2)),
    T.StructField("revenue", T.DecimalType(18, 2)),
    T.StructField("cost", T.DecimalType(18, 2)),
])


@dataclass(frozen=True)
class LoadPaths:
    """Where a load writes: the table, its quarantine and a staging folder."""

    table: str
    quarantine: str
    staging: str


def load_sales_csv(spark: SparkSession, lines: DataFrame, paths: LoadPaths,
                   sources: tuple[str, ...] = ()) -> DataFrame:
    """Parse, number, stage, verify and store the accepted lines; return the stored table.

    ``id`` numbers accepted rows 1..N by file name, then line number. Repeated
    lines are kept. Refuses to write over one of ``sources``.
    """
    refuse_overwrite_of_source(paths.table, sources)
    refuse_overwrite_of_source(paths.quarantine, sources)
    refuse_overwrite_of_source(paths.staging, (*sources, paths.table, paths.quarantine))
    parsed = materialize(csv_feed.parsed_lines(lines))
    accepted = csv_feed.accepted_rows(parsed)
    numbered = surrogate_key(accepted, ["file_name", "line_no"], "id").select("id", *CSV_COLUMNS)
    numbered.write.mode("overwrite").parquet(paths.staging)
    staged = load_verify(spark, paths.staging, LOADED_SCHEMA)
    rows = staged.first()["row_count"]
    csv_feed.rejected_lines(parsed).write.mode("overwrite").parquet(paths.quarantine)
    table_replace(read_back(spark, paths.staging, LOADED_SCHEMA), paths.table, sort_by=["id"])
    load_verify(spark, paths.table, LOADED_SCHEMA, expected_rows=rows)
    return read_back(spark, paths.table, LOADED_SCHEMA)


def end_to_end_run(spark: SparkSession, lines: DataFrame, paths: LoadPaths, results: str,
                   periods: Periods, sources: tuple[str, ...] = ()) -> DataFrame:
    """Load the files, analyse the loaded sales, store the results and return the findings row.

    A failed load raises before any analysis runs.
    """
    loaded = load_sales_csv(spark, lines, paths, sources)
    analysis = root_cause_analysis(loaded, ("region", "category"), ("store_id", "product_name"), periods)
    analysis.stacked().write.mode("overwrite").parquet(f"{results}/comparison")
    findings_summary(analysis).write.mode("overwrite").parquet(f"{results}/findings")
    return spark.read.parquet(f"{results}/findings")
