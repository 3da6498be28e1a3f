"""Load folders of sales CSV files from a path, with columns matched by header name in each file.

Files may name their columns in any order. A large file is cut into splits that several
tasks read; its header is the first line of the split that starts at byte 0. Headers are
written out first, so Spark knows how small they are when it joins them to the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropscope.model import CSV_COLUMNS
from dropscope.session import scratch_path
from dropscope.sources.csv_feed import clean_line, header_columns, judged_lines
from dropscope.sources.tables import is_missing


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file below ``path``: file, start of its split, its order within the file's first split, text."""
    try:
        # Only line feeds end a line; folder names are not read as columns.
        raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    except AnalysisException as err:
        if is_missing(err):
            raise FileNotFoundError(f"no CSV files at {path}") from err
        raise
    return raw.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split_start"),
                      F.monotonically_increasing_id().alias("_order"), F.col("value").alias("line"))


def read_headers(lines: DataFrame, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """One row per file: its header's names, whether each required one is there once, and the header's place."""
    first = (lines.where(F.col("split_start") == 0).groupBy("file")
             .agg(F.min(F.struct("_order", "line")).alias("_first")))
    names, ok = header_columns(clean_line(F.col("_first.line"), F.lit(1)), required)
    return first.select("file", names.alias("names"), F.col("_first._order").alias("_header")).withColumn("header_ok", ok)


def parsed_files(spark: SparkSession, path: str, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """Every data line below ``path`` with its file, text, typed fields and ``reason`` (null when accepted).

    Reasons are those of ``csv_feed.parsed_lines``; the lines of a file whose header lacks or
    repeats a required column all have the reason 'bad_header'. A missing path raises
    ``FileNotFoundError``.
    """
    lines = _lines(spark, path)
    kept = scratch_path(spark, "csv-headers")
    read_headers(lines, required).write.parquet(kept)
    headers = spark.read.parquet(kept)
    joined = lines.join(headers, "file", "left")
    # The header is a line of the first split, where the order of lines is that of the file.
    data = joined.where((F.col("split_start") != 0) | (F.col("_order") != F.col("_header")))
    text = clean_line(F.col("line"), F.lit(2))
    return judged_lines(data.withColumn("_text", text), ["file", "line"], required)


def load_csv_files(spark: SparkSession, path: str, rejects: str, required: Sequence[str] = CSV_COLUMNS) -> DataFrame:
    """The accepted rows of all CSV files below ``path``, repeats kept.

    Both outcomes are written in one pass below ``rejects``, a new folder: refused lines stay
    there as ``accepted=false`` with file, line and reason. Empty lines are skipped.
    """
    parsed = parsed_files(spark, path, required).where(~F.col("blank")).drop("blank", "header_ok")
    ok = F.col("reason").isNull()
    # Accepted lines are kept as typed columns, refused ones as text.
    (parsed.withColumn("accepted", ok).withColumn("line", F.when(~ok, F.col("line")))
     .write.partitionBy("accepted").parquet(rejects))
    stored = spark.read.schema(parsed.schema.add("accepted", "boolean")).parquet(rejects)
    return stored.where("accepted").select(*required)


def rejected_csv_lines(spark: SparkSession, rejects: str) -> DataFrame:
    """The refused lines of a load: file, line and reason."""
    schema = "file string, line string, reason string, accepted boolean"
    return spark.read.schema(schema).parquet(rejects).where("NOT accepted").drop("accepted")
