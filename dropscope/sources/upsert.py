"""Merge delivered batches into a current-state table keyed by transaction.

Rows are spread over hash buckets by key. A run adds the current versions among its own
batches to the buckets that they touch, so its work grows with the batches and not with the
table. ``settle`` then rewrites those buckets with one row per key; until it has run,
``latest_state`` picks the current versions when it reads. The target folder holds:

- ``data/<name>/bucket=<b>``: the files that a run wrote for a bucket,
- ``applied``: one file per finished run, with the batches it merged, the buckets it
  wrote and whether it wrote them whole. It is the run's commit record and is written last,
  in one step.

A bucket's current files are those of the last finished run that wrote it whole and of the
runs after that one. A run that is
stopped early leaves no record, so its files are never read and the next run merges the same
batches again. Stopping and restarting at any point thus gives the same final table, and
re-delivering an applied batch changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dropscope.functions.frames import semi_join_on
from dropscope.operators.prepare import current_versions
from dropscope.session import materialize
from dropscope.sources.tables import table_scan

BUCKETS = 64
#: Ids of 8 bytes that are sent to every task at most.
BROADCAST_BATCHES = 2_000_000
_RECORD = "run long, folder string, buckets int, bucket int, batch long, whole boolean"


def _records(spark: SparkSession, target: str) -> DataFrame | None:
    """What all finished runs merged and wrote; None before the first."""
    try:
        found = table_scan(spark, f"{target}/applied", StructType.fromDDL(_RECORD))
    except FileNotFoundError:
        return None
    return None if found.isEmpty() else found


def _bucket_files(records: DataFrame) -> dict[int, list[str]]:
    """The folders of each bucket's current files, one entry per bucket."""
    written = records.where("bucket IS NOT NULL")
    # Records without the column are of runs that wrote whole buckets.
    since = written.groupBy("bucket").agg(F.max(F.when(F.coalesce("whole", F.lit(True)), F.col("run"))).alias("since"))
    current = written.join(since, "bucket").where("since IS NULL OR run >= since")
    return {r["bucket"]: [f"data/{folder}/bucket={r['bucket']}" for folder in r["folders"]]
            for r in current.groupBy("bucket").agg(F.collect_set("folder").alias("folders")).collect()}


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, target: str, schema: StructType, files: list[list[str]]) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{target}/{folder}" for folders in files for folder in folders])


def latest_state(spark: SparkSession, target: str, schema: StructType, key: str = "txn_id",
                 version: str = "received_at") -> DataFrame | None:
    """The current-state table as of the last finished run, or None before the first."""
    records = _records(spark, target)
    if records is None:
        return None
    files = list(_bucket_files(records).values())
    rows = _read(spark, target, schema, files)
    return rows if all(len(folders) == 1 for folders in files) else current_versions(rows, key, version)


def _write(rows: DataFrame, target: str, bucket: Column, key: str, version: str) -> str:
    """Write the current versions among ``rows`` by bucket; returns the name of their folder."""
    folder = uuid.uuid4().hex
    # One shuffle serves both the merge by key and the files by bucket; ranges keep tasks even, whatever the number of buckets.
    placed = rows.withColumn("bucket", bucket).repartitionByRange("bucket", key)
    current_versions(placed, ["bucket", key], version).write.partitionBy("bucket").parquet(f"{target}/data/{folder}")
    return folder


def _record(spark: SparkSession, records: DataFrame | None, target: str, folder: str, buckets: int, wrote: list[int], whole: bool,
            took: DataFrame | None = None) -> None:
    """Record a finished run: the buckets it wrote and the batches it merged, in column ``batch``."""
    run = 1 if records is None else records.agg(F.max("run")).first()[0] + 1
    rows = spark.createDataFrame([(b, None) for b in wrote], "bucket int, batch long")
    if took is not None:
        rows = rows.unionByName(took.withColumn("bucket", F.lit(None).cast("int")))
    (rows.select(F.lit(run).cast("long").alias("run"), F.lit(folder).alias("folder"), F.lit(buckets).alias("buckets"),
                 "bucket", "batch", F.lit(whole).alias("whole"))
     .coalesce(1).write.mode("append").parquet(f"{target}/applied"))


def pending_batches(source: DataFrame, records: DataFrame | None, until: dt.datetime | None, version: str, batch: str) -> DataFrame:
    """The ids of the batches that a run has to merge, worked out once."""
    found = source.groupBy(batch).agg(F.min(version).alias("_first"))
    if records is not None:
        done = records.where("batch IS NOT NULL").select(F.col("batch").alias(batch)).distinct()
        found = found.join(done, batch, "left_anti")
    if until is not None:
        found = found.where(F.col(batch).isNotNull() & (F.col("_first") < F.lit(until).cast("timestamp_ntz")))
    return materialize(found.select(batch))


def rows_of(source: DataFrame, batches: DataFrame, batch: str, most: int = BROADCAST_BATCHES) -> DataFrame:
    """The rows of some batches; up to ``most`` ids go to the rows, which then needn't be shuffled to meet them."""
    return semi_join_on(source, batches, [batch], chosen_is_tiny=batches.count() <= most)


def upsert_run(spark: SparkSession, source: DataFrame, target: str, until: dt.datetime | None = None,
               key: str = "txn_id", version: str = "received_at", batch: str = "batch_id", buckets: int = BUCKETS) -> bool:
    """Merge the pending batches of ``source`` into the target; True when a run was finished.

    A batch is pending when its id is not yet recorded as applied; with
    ``until`` only batches whose first row arrived before it are taken. The
    latest ``version`` of each ``key`` wins, so an older or repeated version
    never replaces a newer one. A target keeps the number of buckets of its first run.
    """
    records = _records(spark, target)
    if records is not None:
        buckets = records.agg(F.max("buckets")).first()[0]
    batches = pending_batches(source, records, until, version, batch)
    pending = rows_of(source, batches, batch)
    bucket = _bucket(key, buckets)
    touched = [r[0] for r in pending.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return False
    folder = _write(pending, target, bucket, key, version)
    took = batches.select(F.col(batch).cast("long").alias("batch"))
    _record(spark, records, target, folder, buckets, touched, whole=False, took=took)
    return True


def settle(spark: SparkSession, target: str, schema: StructType, key: str = "txn_id", version: str = "received_at") -> bool:
    """Rewrite the buckets that several runs have written, so that they hold one row per key; True when there were any."""
    records = _records(spark, target)
    files = {} if records is None else {b: folders for b, folders in _bucket_files(records).items() if len(folders) > 1}
    if not files:
        return False
    buckets = records.agg(F.max("buckets")).first()[0]
    folder = _write(_read(spark, target, schema, list(files.values())), target, _bucket(key, buckets), key, version)
    _record(spark, records, target, folder, buckets, list(files), whole=True)
    return True
