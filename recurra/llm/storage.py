"""Intermediate tables that several steps of one job read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recurra.sources.store import shared_root
from recurra.sources.tables import table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so a lost executor costs a read of shared files and
    not a recomputation, and the steps that follow plan from plain scans.
    """
    path = f"{shared_root(df.sparkSession, 'llm')}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
