"""Stored tables: open, replace, verify and refresh Parquet tables.

``table_replace`` writes each version of a table to a folder of its own,
``version-<n>``. Readers take the newest one that was written to the end, so a
write that fails leaves the table as it was. Older versions stay until they are
cleared away.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def is_missing(err: AnalysisException) -> bool:
    """Whether reading failed because there is nothing at the path."""
    cond = getattr(err, "getCondition", None)
    name = cond() if callable(cond) else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Versions of the table at ``path``, and whether each was written to the end."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(folder):
        return {}
    found = {}
    for entry in store.listStatus(folder):
        name = entry.getPath().getName()
        if re.fullmatch(r"version-\d+", name):
            found[int(name[8:])] = store.exists(hadoop.Path(entry.getPath(), "_SUCCESS"))
    return found


def stored_at(spark: SparkSession, path: str) -> str:
    """The folder with the current files of a table: its newest whole version, or ``path`` itself."""
    whole = [n for n, done in _versions(spark, path).items() if done]
    return f"{path.rstrip('/')}/version-{max(whole)}" if whole else path


def table_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Open a stored Parquet table; a missing one raises ``FileNotFoundError``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(stored_at(spark, path))
    except AnalysisException as err:
        if is_missing(err):
            raise FileNotFoundError(f"no table at {path}") from err
        raise


def _overlap(a: str, b: str) -> bool:
    """Whether two paths are equal or one lies inside the other."""
    def norm(p: str) -> str:
        p = p[len("file:"):] if p.startswith("file:") else p
        return "/" + "".join(f"{x}/" for x in p.split("/") if x and x != ".")
    return norm(a).startswith(norm(b)) or norm(b).startswith(norm(a))


def refuse_overwrite_of_source(target: str, sources: Sequence[str]) -> None:
    """Raise before anything is written when the target is, holds or lies in one of the inputs."""
    for s in sources:
        if _overlap(target, s):
            raise ValueError(f"refusing to overwrite {target}: it overlaps {s}, an input of this write")


def table_replace(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                  sources: Sequence[str] = ()) -> str:
    """Full refresh of a Parquet table: writing the same input twice gives the same table.

    Returns the folder of the version that was written.

    Rows are range-partitioned on the partition and sort columns plus a per-row
    tiebreaker (Spark samples balanced bounds, so even one hot key value is
    split over several tasks), then sorted within each task, so every file covers a narrow key range and
    its min/max statistics let filters skip it. Each partition column is kept in the
    files, and folders are named by a copy of it (``<column>_key``), in which an
    empty string differs from a null. Refuses to overwrite one of ``sources``.
    """
    refuse_overwrite_of_source(path, sources)
    order = [*partition_by, *sort_by]
    laid_out = _keyed(_ranged(df, order) if order else df, partition_by)
    version = max(_versions(df.sparkSession, path), default=0) + 1
    writer = laid_out.write.partitionBy(*[f"{c}_key" for c in partition_by]) if partition_by else laid_out.write
    folder = f"{path.rstrip('/')}/version-{version}"
    writer.parquet(folder)
    return folder


class RecentVersions:
    """Keeps the last few folders that one running job writes, and removes the older of them.

    Only folders that were handed over by the job itself are removed, so versions from
    earlier runs stay.
    """

    def __init__(self, spark: SparkSession, keep: int = 3):
        self.spark, self.keep, self.written = spark, keep, []

    def add(self, folder: str) -> None:
        if folder not in self.written:
            self.written.append(folder)
        while len(self.written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.written.pop(0))
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)


def _keyed(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Add the folder name of each partition column; null stays null."""
    return df.withColumns({f"{c}_key": F.concat(F.lit("v"), F.col(c).cast("string")) for c in partition_by})


def _ranged(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition on ``order`` plus a per-row tiebreaker, then sort each task by ``order``.

    The tiebreaker lets Spark's sampled bounds split one hot key value (a
    flagship store, a large group of copies) over several tasks.
    """
    tie = F.monotonically_increasing_id()
    return (df.repartitionByRange(*[F.col(c) for c in order], tie)
            .sortWithinPartitions(*order))


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with the schema it was written from, columns in that order."""
    return table_scan(spark, path, schema).select(*schema.fieldNames())


def load_verify(spark: SparkSession, path: str, schema: StructType,
                expected_rows: int | None = None) -> DataFrame:
    """Post-load check: stored row count and each stored column's position, name and type.

    Runs one count over the stored table. Raises when the stored columns or
    types differ from ``schema`` or the count differs from ``expected_rows``.
    """
    stored = table_scan(spark, path)
    stored_types = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    for f in schema.fields:
        if stored_types.get(f.name) != f.dataType.simpleString():
            raise ValueError(f"stored column {f.name} is {stored_types.get(f.name)}, "
                             f"expected {f.dataType.simpleString()}")
    rows = stored.count()
    if expected_rows is not None and rows != expected_rows:
        raise ValueError(f"stored {rows} rows, expected {expected_rows}")
    meta = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(meta, "position int, column_name string, data_type string, row_count bigint")


# CSV options that make text round-trip exactly: no trimming, nulls as empty
# unquoted fields, six fraction digits for timestamps. Values with commas,
# quotes or line breaks are quoted; an empty string is written as "" (and read
# back as an empty string, while an empty unquoted field reads as null).
CSV_OPTIONS = {
    "header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "multiLine": "true",
}


#: A quoted line break keeps a CSV file from being split between tasks, so files stay small.
ROWS_PER_FILE = 500_000


def csv_sink(df: DataFrame, path: str, sources: Sequence[str] = (), rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write CSV files with one header line, replacing earlier output in ``path``.

    Missing directories are created. Nulls become empty fields, empty strings
    are written as "", values with commas, quotes or line breaks are quoted with
    inner quotes doubled, and edge spaces are kept, so every value reads back
    unchanged with ``csv_read``. No file holds more than ``rows_per_file`` rows.
    """
    refuse_overwrite_of_source(path, sources)
    header = ",".join(map(_quoted, df.columns))
    line = F.concat_ws(",", *[_csv_field(f) for f in df.schema.fields])
    # The low 33 bits number the rows of a task, which begins a file every ``rows_per_file`` rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % rows_per_file == 0
    lines = df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    lines.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).text(path)


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if re.search(r'[",\r\n]|^\s|\s$|^$', name) else name


def _csv_field(column: StructField) -> Column:
    """One value as CSV text: null as nothing, text in quotes when it is empty or could be misread without."""
    value, kind = F.col(f"`{column.name}`"), column.dataType.simpleString()
    if kind == "string":
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        value = F.when(value.rlike(r'[",\r\n]|^\s|\s$|^$'), quoted).otherwise(value)
    elif kind.startswith("timestamp"):
        value = F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.coalesce(value.cast("string"), F.lit(""))


def csv_read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``csv_sink`` back with the table's schema, by header name."""
    # Spark's reader turns a quoted empty field into null unless it gets a value to put there.
    empty = uuid.uuid4().hex
    try:
        raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", empty)
               .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))
    except AnalysisException as err:
        if is_missing(err):
            raise FileNotFoundError(f"no CSV files at {path}") from err
        raise
    strings = {f.name for f in schema.fields if f.dataType.simpleString() == "string"}
    return raw.select(*[F.when(F.col(c) == F.lit(empty), F.lit("")).otherwise(F.col(c)).alias(c)
                        if c in strings else F.col(c) for c in schema.fieldNames()])


def refresh_partitions(spark: SparkSession, delivery: DataFrame, path: str, partition_col: str,
                       staging: str, sort_by: Sequence[str] = ()) -> None:
    """Merge a later delivery into a partitioned table, rewriting only the affected partitions.

    Each partition whose value occurs in the delivery is rebuilt from its old
    rows plus the new ones; other partitions' files are not touched (dynamic
    partition overwrite). The merged partitions are staged first, because a
    job must not overwrite files it is still reading.
    """
    schema, key = delivery.schema, f"{partition_col}_key"
    refuse_overwrite_of_source(staging, [path])
    # One value per partition that the delivery touches, so the scan reads only those folders.
    touched = [r[0] for r in _keyed(delivery, [partition_col]).select(key).distinct().collect()]
    wanted = F.col(key).isin([k for k in touched if k is not None])
    if None in touched:
        wanted = wanted | F.col(key).isNull()
    old_rows = table_scan(spark, path, schema).where(wanted).select(*schema.fieldNames())
    merged = old_rows.unionByName(delivery)
    table_replace(merged, staging, [partition_col], sort_by)
    staged = read_back(spark, staging, schema)
    (_keyed(_ranged(staged, [partition_col, *sort_by]), [partition_col]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(key).parquet(stored_at(spark, path)))
