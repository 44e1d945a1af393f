"""Cleaning of CSV exports into clean CSV files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from recurra.plans.quality import TABLES, clean_all_tables
from recurra.sources import CLEAN_SCHEMAS
from recurra.sources.files import CSV_OPTIONS, read_raw, to_typed
from recurra.sources.store import SnapshotStore


def clean_csv_exports(spark: SparkSession, export_dir: str, output_dir: str,
                      null_tokens: Iterable[str] = ()) -> DataFrame:
    """Clean the five exports ``<export_dir>/<table>.csv`` into CSV files; return the quality log.

    Each export is a headed CSV file or a folder of them, with columns in any order. It is parsed once,
    into a typed table that everything else reads. A missing column or a value that doesn't
    fit its column fails the run. A field left empty is missing, while a quoted empty one is empty text;
    ``null_tokens`` names further texts that mean missing (see :data:`recurra.sources.files.NULL_TOKENS`).

    Every clean table is written as ``csv/<table>`` under ``output_dir``, with a header. A new run's files
    replace the last one's all at once: they go to a new folder, and
    ``SnapshotStore(spark, output_dir).latest("csv/<table>")`` is the newest that is complete.
    """
    store = SnapshotStore(spark, output_dir)
    raw = {}
    for table in TABLES:
        # Of customers with the same id the first one counts, so their order is kept.
        export = read_raw(spark, f"{export_dir.rstrip('/')}/{table}.csv", table, null_tokens,
                          with_input_order=table == "customers")
        typed = to_typed(export, table)
        raw[table] = spark.read.schema(typed.schema).parquet(store.write(f"raw/{table}", typed))
    log = clean_all_tables(spark, raw, output_dir)
    for table in TABLES:
        store.write(f"csv/{table}", store.read(f"clean/{table}", CLEAN_SCHEMAS[table]), fmt="csv", options=CSV_OPTIONS)
    return log
