"""Keep the headline numbers current while sales records stream in.

The streaming queries hold one running sum per (group, period) in Spark's
checkpointed state store, with no watermark: a late record updates its week
whenever it arrives and nothing is dropped. The state holds one row per group,
never records. After each micro-batch the complete, finalized result replaces
the output table (``foreachBatch`` in complete mode). Each result is a new version
of that table, so readers that open it with ``table_scan`` always see the numbers
as of the last batch, and a restart resumes from the checkpoint
without losing or double-counting records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dropscope.model import ANOMALY_THRESHOLD, DEFAULT_MEASURES, SEGMENT_KEYS, Measures, Periods
from dropscope.operators.compare import comparison_columns, overall_kpi, period_sums, with_changes
from dropscope.sources.tables import RecentVersions, table_replace, table_scan


def running_kpi(stream: DataFrame, period_col: str = "week", measures: Measures = DEFAULT_MEASURES) -> DataFrame:
    """Streaming totals and record count per period label."""
    return overall_kpi(stream, period_col, measures)


def running_comparison(stream: DataFrame, keys: Sequence[str] = SEGMENT_KEYS, periods: Periods = Periods(),
                       measures: Measures = DEFAULT_MEASURES, latest: str | None = None) -> DataFrame:
    """Streaming baseline and current sums per group (finalize with ``with_changes``).

    ``latest`` names a time column whose latest value per group is kept too.
    """
    return period_sums(stream, keys, periods, measures, [F.max(latest).alias(latest)] if latest else [])


def publish(agg: DataFrame, output: str, checkpoint: str, finalize: Callable[[DataFrame], DataFrame] | None = None,
            available_now: bool = True, query_name: str | None = None,
            on_batch: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start a complete-mode query that rewrites ``output`` with the finalized result after each batch.

    ``available_now`` processes everything that has arrived, in as many
    micro-batches as the source allows, then stops; otherwise the query keeps
    running. ``on_batch`` runs after each publish with the finalized batch
    result and the batch id. Of the versions that this query writes, the last few
    stay, so readers can finish with the one they have opened.
    """
    versions = RecentVersions(agg.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        out = finalize(batch) if finalize else batch
        versions.add(table_replace(out, output))
        if on_batch is not None:
            on_batch(table_scan(batch.sparkSession, output), batch_id)

    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def finalize_comparison(measures: Measures = DEFAULT_MEASURES, keys: Sequence[str] = SEGMENT_KEYS,
                        carry: Sequence[str] = ()):
    """Finalizer turning running sums into the comparison's public columns, with the columns ``carry`` kept."""
    def run(sums: DataFrame) -> DataFrame:
        return with_changes(sums, measures).select(*keys, *comparison_columns(measures), *carry)
    return run


def alert_tracker(spark: SparkSession, events: str, threshold: float = ANOMALY_THRESHOLD,
                  keys: Sequence[str] = SEGMENT_KEYS, arrival: str | None = None) -> Callable[[DataFrame, int], None]:
    """Per batch, record 'alert' for groups that crossed below the threshold and 'clear' for recovered ones.

    The flagged sets of the last few batches are kept in ``events``/flagged
    (partitioned by batch); events are written per batch id with overwrite, so replaying a batch
    after a restart writes the same events again rather than twice. ``arrival``
    names a column with the time of each group's latest record; events then carry
    the day of the latest record of all, ``received_on``.
    """
    sets = RecentVersions(spark)

    def track(result: DataFrame, batch_id: int) -> None:
        flagged = F.coalesce(F.col("revenue_pct_change") < F.lit(threshold), F.lit(False))
        now = result.select(*keys, "revenue_pct_change", flagged.alias("_is"))
        if arrival:
            day = result.agg(F.max(F.to_date(arrival))).first()[0]
            now = now.withColumn("received_on", F.lit(day).cast("date"))
        held = now.where("_is").select(*keys)
        try:
            previous = table_scan(spark, f"{events}/flagged/batch={batch_id - 1}", held.schema).select(*keys)
        except FileNotFoundError:
            previous = held.limit(0)
        was = previous.select(*[F.col(k).alias(f"_was_{k}") for k in keys], F.lit(True).alias("_was"))
        same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_was_{k}")) for k in keys])
        # Groups never leave a running comparison, so recovered ones are among its rows.
        changed = now.join(was, same, "left").where(F.col("_is") != F.coalesce("_was", F.lit(False)))
        (changed.withColumn("event", F.when(F.col("_is"), "alert").otherwise("clear"))
         .select(*["received_on"] * bool(arrival), *keys, "event", "revenue_pct_change")
         .write.mode("overwrite").parquet(f"{events}/log/batch={batch_id}"))
        held.write.mode("overwrite").parquet(f"{events}/flagged/batch={batch_id}")
        sets.add(f"{events}/flagged/batch={batch_id}")
    return track


def alert_log(spark: SparkSession, events: str) -> DataFrame:
    """All events that ``alert_tracker`` has recorded, in no order."""
    return spark.read.parquet(f"{events}/log").drop("batch")


def current_alerts(result: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                   keys: Sequence[str] = SEGMENT_KEYS) -> DataFrame:
    """Groups whose rounded revenue change is strictly below the threshold."""
    return result.where(F.col("revenue_pct_change") < F.lit(threshold)).select(*keys, "revenue_pct_change")

