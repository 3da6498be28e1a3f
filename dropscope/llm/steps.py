"""Steps of longer jobs, written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to the new folder ``path`` and read them back.

    Later steps start from these files, so what Spark exchanged to make them is
    deleted at once and the job's disk use is that of its largest step.
    """
    spark = rows.sparkSession
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
