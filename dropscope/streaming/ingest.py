"""Load delivered CSV files continuously, each file exactly once.

The stream carries raw lines (``file_name``, ``line_no``, ``line``), and every
source file must hold whole delivered files, so each micro-batch sees complete
files with their headers. Each batch is parsed with the same strict rules as
the batch loader: accepted rows are appended to the stored table and refused
lines to the quarantine, both under the batch id with overwrite, so a batch
replayed after a restart replaces its own output instead of adding it twice.
The file source's checkpoint makes sure no file is processed in two batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dropscope.model import CSV_COLUMNS
from dropscope.sources import csv_feed
from dropscope.sources.tables import table_scan


def start_ingest(lines: DataFrame, table: str, quarantine: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Start the ingest query over a stream of CSV lines."""
    def load(batch: DataFrame, batch_id: int) -> None:
        parsed = csv_feed.parsed_lines(batch).persist()
        csv_feed.accepted_rows(parsed).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        csv_feed.rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        parsed.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """Every row loaded so far, with its file and line."""
    return table_scan(spark, table).select("file_name", "line_no", *CSV_COLUMNS)
