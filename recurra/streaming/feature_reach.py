"""Customers reached by each feature over any run of months, from small stored summaries.

Distinct customers can't be added up over months, since one customer uses a feature in
several of them. So each batch of new usage rows leaves one summary per month and feature: the
number of rows, and a theta sketch of the customers, which merges with others without
counting anyone twice. No usage row is read again. A sketch keeps at most 16,384 hashes:
up to that many customers it is exact, and beyond it is off by about 0.8 %.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.sources import table_path
from recurra.sources.store import SnapshotStore, new_version, shared_root
from recurra.streaming.deliveries import read_reports

SUMMARY_SCHEMA = "month_start date, feature_used string, events bigint, customers binary"
_LOG_HASHES = 14


def summarise(usage_events: DataFrame) -> DataFrame:
    """One summary per month and feature; missing features form a group."""
    return usage_events.groupBy(F.trunc("event_date", "month").alias("month_start"), "feature_used").agg(
        F.count(F.lit(1)).alias("events"), F.theta_sketch_agg("customer_id", _LOG_HASHES).alias("customers"))


def trailing_reach(summaries: DataFrame, months: int = 12) -> DataFrame:
    """Per month and feature: rows and distinct customers of that month and the ``months - 1`` before it."""
    merged = summaries.groupBy("feature_used", "month_start").agg(
        F.sum("events").alias("events"), F.theta_union_agg("customers", _LOG_HASHES).alias("customers"))
    ends = merged.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    # Empty months make the run gapless; there are a few dozen months to a feature.
    empty = merged.select("feature_used").distinct().select(
        "feature_used", F.explode(F.sequence(ends.select("first").scalar(), ends.select("last").scalar(),
                                             F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    every = merged.unionByName(empty, allowMissingColumns=True).groupBy("feature_used", "month_start").agg(
        F.max("events").alias("events"), F.max("customers").alias("customers"))
    run = Window.partitionBy("feature_used").orderBy("month_start").rowsBetween(1 - months, 0)
    return every.select(
        F.date_format("month_start", "yyyy-MM").alias("month"), "feature_used", F.sum("events").over(run).alias("events"),
        F.theta_sketch_estimate(F.theta_union_agg("customers", _LOG_HASHES).over(run)).alias("approx_customers"),
    ).where("events > 0")


class FeatureReach:
    """The summaries of one usage table, and the stream that keeps them current."""

    def __init__(self, spark: SparkSession, source: str, state_dir: str | None = None,
                 files_per_batch: int | None = None):
        self.spark, self.source, self.files_per_batch = spark, source, files_per_batch
        key = hashlib.sha1(source.encode()).hexdigest()[:12]
        self.state_dir = state_dir or f"{shared_root(spark)}/streams/feature_reach/{key}"
        self.store = SnapshotStore(spark, self.state_dir)

    def _add(self, batch: DataFrame, batch_id: int) -> None:
        # A batch that is repeated after a stop must not count twice.
        tag = f"b{batch_id:012d}-"
        if not self.store.committed("summaries", tag):
            self.store.write("summaries", summarise(batch), version=tag + new_version())

    def update(self) -> None:
        """Summarise the files that are new since the last run."""
        reports = read_reports(self.spark, self.source, self.files_per_batch)
        query = (reports.writeStream.foreachBatch(self._add)
                 .option("checkpointLocation", f"{self.state_dir}/checkpoint").trigger(availableNow=True).start())
        query.awaitTermination()

    def summaries(self) -> DataFrame:
        if not self.store.versions("summaries"):
            return self.spark.createDataFrame([], SUMMARY_SCHEMA)
        return self.store.read_all("summaries", SUMMARY_SCHEMA)


def feature_reach_trailing_year_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Bring the summaries up to date and report the trailing twelve months."""
    reach = FeatureReach(spark, table_path(base_dir, "usage_events"), state_dir)
    reach.update()
    return trailing_reach(reach.summaries())
