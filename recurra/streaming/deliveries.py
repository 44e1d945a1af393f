"""Usage reports as a stream in which every report counts once, however often it is delivered.

Spark's state store keeps the earliest copy of each event id. A batch looks up the ids it
brings and nothing else, so its cost follows the batch and not the history.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurra.sources import RAW_SCHEMAS

_ADAPTIVE = "spark.sql.adaptive.enabled"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source_path(table_path: str) -> str:
    """A path a file stream can watch for a stored table.

    A table stored as a folder is watched as is; a table stored as a single
    file is watched through a glob matching exactly that file.
    """
    if table_path.endswith(".parquet") and not table_path.endswith("/"):
        return table_path[:-1] + "[t]"
    return table_path


def read_reports(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The usage reports under ``source`` as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMAS["usage_events"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_source_path(source))


def first_deliveries(reports: DataFrame, day: str) -> DataFrame:
    """The event ids whose earliest copy by ``loaded_at`` came with the current batch.

    Gives that copy, with ``is_new`` for ids never seen before, and ``days``: all values that the
    id's copies have in the column ``day``, so that a copy stored under another one can be replaced.
    Of copies loaded at the same time the one that came first stays. For update mode.
    """
    columns = [c for c in reports.columns if c not in ("event_id", "loaded_at")]
    # Spark gives one time to a whole batch, and the same one when it repeats the batch.
    now = F.current_timestamp()
    ids = reports.withColumn("_batch", now).groupBy("event_id").agg(
        F.min(F.struct(F.col("loaded_at").isNull().alias("_undated"), "loaded_at", "_batch", *columns)).alias("_copy"),
        F.collect_set(day).alias("days"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    return ids.where(F.col("_copy._batch") == now).select(
        "event_id", *(f"_copy.{c}" for c in reports.columns if c != "event_id"), "days",
        ((F.col("_first") == now) & (F.col("_last") == now)).alias("is_new"))


def start_stateful(deliveries: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Start a stream of :func:`first_deliveries`, with its state in RocksDB.

    RocksDB keeps the ids on the executors' disks, backed up in the checkpoint folder, so they needn't
    fit in memory. ``spark.sql.shuffle.partitions`` at the first start sets the number of state partitions for good.
    """

    def whole(batch: DataFrame, batch_id: int) -> None:
        # Counting reads the batch to its end, which commits the state of every partition exactly once.
        batch.persist().count()
        # A stateful stream runs without adaptive execution, which its state can't bear. The writes need it,
        # to give each partition of a table few files.
        settings = batch.sparkSession.conf
        fixed = settings.get(_ADAPTIVE)
        settings.set(_ADAPTIVE, "true")
        try:
            process(batch, batch_id)
        finally:
            settings.set(_ADAPTIVE, fixed)
            batch.unpersist()

    writer = deliveries.writeStream.outputMode("update").foreachBatch(whole).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    conf = deliveries.sparkSession.conf
    before = conf.get(_PROVIDER)
    conf.set(_PROVIDER, _ROCKSDB)  # a stream takes the settings that hold when it starts
    try:
        return writer.start()
    finally:
        conf.set(_PROVIDER, before)
