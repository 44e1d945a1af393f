"""Continuously maintained weekly usage per customer from the usage report stream.

Rules, applied per row so the result does not depend on batching or order:

* a report is *too late*, and ignored, when the calendar date it was loaded
  is more than ``lateness_days`` (14) after the Sunday ending its week;
* among the remaining reports, an ``event_id`` counts once, through its row
  with the earliest ``loaded_at``.

Each micro-batch files the reports that are new, or earlier than the copy known so far,
under their weeks, and computes only those weeks anew. A report that moves to another week is
filed under both, so that the week it leaves is corrected too. A week stops changing
once the lateness limit has passed. Both writes carry the batch id and are skipped when
that batch has a committed version, so a batch that Spark replays after a restart neither
doubles nor loses rows. The stream's own progress lives in its checkpoint folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from recurra.functions.dates import stored_date
from recurra.plans.engagement import week_start
from recurra.sources import RAW_SCHEMAS, table_path
from recurra.sources.store import PartitionVersions, SnapshotStore, new_version, shared_root
from recurra.streaming.deliveries import first_deliveries, read_reports, start_stateful

ACCEPTED_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("week_start", DateType()),
    StructField("login_count", IntegerType()),
    StructField("active_users_count", IntegerType()),
    StructField("loaded_at", RAW_SCHEMAS["usage_events"]["loaded_at"].dataType),
])
# ``filed_under`` is a week that some copy of the report names, ``week_start`` that of its earliest copy.
FILED_SCHEMA = StructType([*ACCEPTED_SCHEMA.fields, StructField("filed_under", DateType())])
WEEKLY_SCHEMA = StructType([
    StructField("customer_id", StringType()),
    StructField("week_start", DateType()),
    StructField("events", LongType()),
    StructField("logins", LongType()),
    StructField("max_active_users", IntegerType()),
])


def accepted_reports(reports: DataFrame, lateness_days: int = 14) -> DataFrame:
    """Reports within the lateness limit, with their Monday ``week_start``."""
    with_week = reports.withColumn("week_start", week_start(F.col("event_date")))
    deadline = F.date_add(F.col("week_start"), 6 + lateness_days)
    return with_week.where(stored_date("loaded_at") <= deadline).select(*ACCEPTED_SCHEMA.fieldNames())


def weekly_from_reports(accepted: DataFrame) -> DataFrame:
    """Weekly rows from accepted reports, each event_id once by its earliest loaded_at."""
    first = accepted.groupBy("event_id").agg(
        F.min_by(F.struct("customer_id", "week_start", "login_count", "active_users_count"),
                 F.col("loaded_at")).alias("r"))
    rows = first.select("r.*")
    return rows.groupBy("customer_id", "week_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("login_count").cast("long")).alias("logins"),
        F.max("active_users_count").cast("int").alias("max_active_users"),
    )


class WeeklyUsageStream:
    """The streaming job and its tables under one state folder."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str | None = None,
                 lateness_days: int = 14, files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        key = hashlib.sha1(source.encode()).hexdigest()[:12]
        self.state_dir = state_dir or f"{shared_root(spark)}/streams/weekly_logins/{key}"
        self.store = SnapshotStore(spark, self.state_dir)
        self.lateness_days = lateness_days
        self.files_per_batch = files_per_batch
        self.filed = PartitionVersions(self.store, "filed", "filed_under")
        self.weekly = PartitionVersions(self.store, "weekly", "week_start")

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}-"
        filed = batch.withColumn("filed_under", F.explode("days")).select(*FILED_SCHEMA.fieldNames())
        if not self.store.committed("filed", tag):
            self.filed.append(filed, version=tag + new_version())
        weeks = [r[0] for r in filed.select("filed_under").distinct().collect()]
        if not weeks or self.store.committed("weekly", tag):
            return
        # A week holds the earliest copy of every report it ever had, also where that copy names another week.
        touched = self.filed.read_partitions([w.isoformat() for w in weeks], FILED_SCHEMA)
        rows = weekly_from_reports(touched).where(F.col("week_start").isin(weeks))
        # A row without a customer stands for each week, so that one left without reports is replaced too.
        marks = self.spark.createDataFrame([(w,) for w in weeks], "week_start date")
        self.weekly.write(rows.unionByName(marks, allowMissingColumns=True), version=tag + new_version())

    def start(self, available_now: bool = True):
        accepted = accepted_reports(read_reports(self.spark, self.source, self.files_per_batch), self.lateness_days)
        return start_stateful(first_deliveries(accepted, "week_start"), self._process, self.checkpoint, available_now)

    def run_to_end(self) -> None:
        """Process everything currently in the source, then stop."""
        self.start().awaitTermination()

    def table(self) -> DataFrame:
        """The weekly rows as the batches so far left them."""
        return self.weekly.read(WEEKLY_SCHEMA).where("events IS NOT NULL")


def streaming_weekly_usage_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored usage table to its end and return the weekly rows."""
    job = WeeklyUsageStream(spark, table_path(base_dir, "usage_events"), state_dir)
    job.run_to_end()
    return job.table()
