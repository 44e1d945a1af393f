"""Incremental ingest of raw usage reports into the clean usage table.

Two streams read the raw reports. One sets aside those of unknown accounts. The other repairs
the rest as the batch cleaning does (missing feature filled, negative counts clipped) and
keeps one row per ``event_id``, that with the earliest ``loaded_at``, in the clean
table, which is partitioned by event date. Ids not stored yet are appended and redeliveries are
skipped. In the rare case that a copy loaded *earlier* than the stored row arrives later, only
the dates it touches are rewritten. Late reports are accepted however late.

Which ids are stored is known from the stream's state, so no batch reads the clean table to find
out. Writes are tagged with the micro-batch id and skipped when a committed version for that batch
exists, so a batch replayed after a restart is applied once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.cleaning import clip_lower, fill_constant
from recurra.operators.skew import join_spread
from recurra.sources import CLEAN_SCHEMAS, RAW_SCHEMAS, read_table, table_path
from recurra.sources.store import PartitionVersions, SnapshotStore, new_version, shared_root
from recurra.streaming.deliveries import first_deliveries, read_reports, start_stateful

USAGE_COLUMNS = [f.name for f in CLEAN_SCHEMAS["usage_events"].fields]


def repair_usage(df: DataFrame) -> DataFrame:
    """Fill a missing feature with 'Unspecified' and clip negative counts to 0."""
    filled = fill_constant(df, {"feature_used": "Unspecified"})
    return clip_lower(filled, ["active_users_count", "login_count"]).select(USAGE_COLUMNS)


class UsageIngest:
    """The ingest streams and their tables under one state folder."""

    def __init__(self, spark: SparkSession, source: str, customers: DataFrame,
                 state_dir: str | None = None, files_per_batch: int | None = None):
        self.spark = spark
        self.source = source
        self.customer_ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
        key = hashlib.sha1(source.encode()).hexdigest()[:12]
        self.state_dir = state_dir or f"{shared_root(spark)}/streams/clean_usage/{key}"
        self.store = SnapshotStore(spark, self.state_dir)
        self.clean = PartitionVersions(self.store, "clean_usage_events", "event_date")
        self.files_per_batch = files_per_batch

    @property
    def checkpoint(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def _reports(self, how: str) -> DataFrame:
        """The stream's reports of known accounts (``left_semi``) or of unknown ones (``left_anti``)."""
        reports = read_reports(self.spark, self.source, self.files_per_batch)
        return join_spread(reports, self.customer_ids, "customer_id", ["event_id"], how=how)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}-"
        replace_tag, append_tag = tag + "1-", tag + "2-"
        if not self.store.committed("clean_usage_events", replace_tag):
            earlier = batch.where(~F.col("is_new"))
            touched = [r[0] for r in earlier.select(F.explode("days")).distinct().collect()]
            if touched:
                old = self.clean.read_partitions([d.isoformat() for d in touched], CLEAN_SCHEMAS["usage_events"])
                # A row without an event_id stands for a date, so that one left without reports is replaced too.
                dates = self.spark.createDataFrame([(d,) for d in touched], "event_date date")
                content = (old.join(earlier.select("event_id"), "event_id", "left_anti")
                           .where(F.col("event_id").isNotNull()).unionByName(earlier.select(USAGE_COLUMNS))
                           .unionByName(dates, allowMissingColumns=True))
                self.clean.write(content.select(USAGE_COLUMNS), version=replace_tag + new_version())
        if not self.store.committed("clean_usage_events", append_tag):
            self.clean.append(batch.where("is_new").select(USAGE_COLUMNS), version=append_tag + new_version())

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:012d}-"
        if not self.store.committed("quarantine", tag):
            self.store.write("quarantine", batch, version=tag + new_version())

    def start(self, available_now: bool = True) -> list:
        """Start both streams."""
        orphans = self._reports("left_anti").select(
            *RAW_SCHEMAS["usage_events"].fieldNames(), F.lit("orphan").alias("reason"))
        writer = orphans.writeStream.foreachBatch(self._set_aside).option(
            "checkpointLocation", f"{self.state_dir}/checkpoint_quarantine")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        deliveries = first_deliveries(repair_usage(self._reports("left_semi")), "event_date")
        return [start_stateful(deliveries, self._merge, self.checkpoint, available_now), writer.start()]

    def run_to_end(self) -> None:
        """Process everything currently in the source, then stop."""
        for query in self.start():
            query.awaitTermination()

    def table(self) -> DataFrame:
        """The clean usage table as stored so far."""
        stored = self.clean.read(CLEAN_SCHEMAS["usage_events"]).select(USAGE_COLUMNS)
        return stored.where(F.col("event_id").isNotNull())

    def quarantined(self) -> DataFrame:
        if not self.store.versions("quarantine"):
            return self.spark.createDataFrame([], f"{RAW_SCHEMAS['usage_events'].toDDL()}, reason string")
        return self.store.read_all("quarantine")


def incremental_usage_ingest_job(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stream the stored usage table into the clean usage table and return it."""
    customers = read_table(spark, base_dir, "customers")
    job = UsageIngest(spark, table_path(base_dir, "usage_events"), customers, state_dir)
    job.run_to_end()
    return job.table()
