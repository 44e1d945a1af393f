"""Snapshot storage for tables the jobs write.

Every write goes to a new folder ``<root>/<table>/v=<version>``; Spark's
commit protocol writes ``_SUCCESS`` only once all tasks have committed, and
readers take the newest committed version. So

* a job that stops part-way leaves an uncommitted folder that readers ignore,
  and a rerun simply commits a newer version (restarts never double rows);
* "replacing" a table never deletes anything: older versions stay readable
  until an operator prunes them;
* append-only tables (quality logs, quarantine) are read as the union of all
  committed versions.

The root defaults to a folder under the session's ``spark.checkpoint.dir``,
which on a cluster names shared storage every executor can reach.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"


def shared_root(spark: SparkSession, subdir: str = "recurra") -> str:
    """A folder under the cluster's shared checkpoint directory."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir is not set; pass an explicit output folder")
    return f"{base.rstrip('/')}/{subdir}"


def dataset_root(spark: SparkSession, base_dir: str, purpose: str) -> str:
    """A shared folder for the tables one job derives from the tables under ``base_dir``."""
    import hashlib

    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/{purpose}/{key}"


def new_version() -> str:
    """A version id that sorts after every earlier one written from this clock."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class SnapshotStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, *, partition_by: list[str] | None = None,
              version: str | None = None, fmt: str = "parquet", options: dict | None = None) -> str:
        """Write ``df`` as a new committed version of ``name``; return its folder."""
        path = f"{self.table_dir(name)}/v={version or new_version()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.format(fmt).options(**(options or {})).save(path)
        return path

    def versions(self, name: str) -> list[str]:
        """Committed version folders of ``name``, oldest first."""
        d = self._Path(self.table_dir(name))
        if not self._fs.exists(d):
            return []
        out = []
        for status in self._fs.listStatus(d):
            p = status.getPath()
            if status.isDirectory() and p.getName().startswith("v=") and self._fs.exists(
                    self._Path(p, _SUCCESS)):
                out.append(p.toString())
        return sorted(out)

    def latest(self, name: str) -> str | None:
        v = self.versions(name)
        return v[-1] if v else None

    def read(self, name: str, schema=None) -> DataFrame:
        """The newest committed version of ``name``."""
        path = self.latest(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def read_all(self, name: str, schema=None) -> DataFrame:
        """Union of every committed version, for append-only tables."""
        paths = self.versions(name)
        if not paths:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    def committed(self, name: str, version_prefix: str) -> bool:
        """Whether some committed version of ``name`` starts with ``version_prefix``."""
        return any(v.rsplit("/", 1)[-1].startswith(f"v={version_prefix}") for v in self.versions(name))

    def marker_exists(self, relative: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/{relative}"))

    def list_dirs(self, relative: str) -> list[str]:
        d = self._Path(f"{self.root}/{relative}")
        if not self._fs.exists(d):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(d) if s.isDirectory())


class PartitionVersions:
    """A table whose partitions are appended to or replaced independently, by version.

    Each write puts the rows of the partitions it touches under a new
    version folder, split by the partition column. A *replace* version holds
    a partition's whole new content; an *append* version adds rows to it. A
    partition's content is its newest replace version plus every append
    version committed after it. Rows keep the partition column in the files,
    so leaf folders are read directly. Nothing is ever deleted.
    """

    _PART = "_part"
    _APPEND = "-append-"

    def __init__(self, store: SnapshotStore, name: str, partition_col: str):
        self.store = store
        self.name = name
        self.partition_col = partition_col

    def _write(self, df: DataFrame, version: str) -> str:
        from pyspark.sql import functions as F

        path = f"{self.store.table_dir(self.name)}/v={version}"
        # Rebalancing by the partition value lets adaptive execution give each
        # value few, evenly sized files: large values are split, small ones merged.
        (df.withColumn(self._PART, F.col(self.partition_col).cast("string"))
         .hint("rebalance", self._PART)
         .write.mode("errorifexists").partitionBy(self._PART).parquet(path))
        return path

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Replace the partitions present in ``df`` with its rows."""
        return self._write(df, version or new_version())

    def append(self, df: DataFrame, version: str | None = None) -> str:
        """Add ``df``'s rows to their partitions."""
        return self._write(df, (version or new_version()) + self._APPEND + "rows")

    def leaf_paths(self) -> list[str]:
        """Folders that make up the current content of every partition value."""
        fs, P = self.store._fs, self.store._Path
        content: dict[str, list[str]] = {}
        for version in self.store.versions(self.name):
            appending = self._APPEND in version.rsplit("/", 1)[-1]
            for status in fs.listStatus(P(version)):
                name = status.getPath().getName()
                if status.isDirectory() and name.startswith(f"{self._PART}="):
                    leaf = status.getPath().toString()
                    content[name] = content.get(name, []) + [leaf] if appending else [leaf]
        return [leaf for k in sorted(content) for leaf in content[k]]

    def read(self, schema) -> DataFrame:
        paths = self.leaf_paths()
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)

    def read_partitions(self, values: list[str], schema) -> DataFrame:
        wanted = {f"{self._PART}={v}" for v in values}
        paths = [p for p in self.leaf_paths() if p.rsplit("/", 1)[-1] in wanted]
        if not paths:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.schema(schema).parquet(*paths)
