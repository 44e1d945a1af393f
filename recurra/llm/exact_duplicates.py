"""Groups of documents with the same text, found by sorting the texts.

Texts are range-partitioned by sampled splitters and sorted, so that equal
texts lie next to each other, and neighbours are compared in full. Order is by
a text's first characters, then a hash of it, then the text itself: splitters
stay short however long texts are. The identifier is the last part of a
splitter, so a text that fills many partitions is split among them; the few
groups that reach over a partition's end are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents, shuffle_partitions, stored

_HEAD = 24
_ROWS = 4096


def _equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per input row with its run of equal neighbours; the first and last run are marked."""
    rows: list[tuple] = []
    text, ids, first = None, [], True

    def close(last: bool) -> None:
        if ids:
            digest = hashlib.sha256(text).hexdigest()
            rows.extend((i, digest, ids[0], len(ids), (first or last) and k == 0) for k, i in enumerate(ids))

    def table() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in zip(
                zip(*rows) if rows else ((),) * 5, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()))],
            names=["doc_id", "text_sha256", "keep_id", "group_size", "open"])
        rows.clear()
        return out

    for batch in batches:
        for i, now in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            now = now.as_py()
            if now != text or not ids:
                close(last=False)
                first = first and not ids
                text, ids = now, []
            ids.append(i)
            if len(rows) >= _ROWS:
                yield table()
    close(last=True)
    yield table()


def exact_duplicate_groups(docs: DataFrame, keep: str = "smallest", partitions: int | None = None) -> DataFrame:
    """Each row's group of documents with the same text.

    Takes columns ``doc_id`` (whole numbers) and ``text``; others, whatever
    their names, are ignored. Texts are equal when their bytes are; null counts
    as empty. Returns one row per input row: ``doc_id``, ``keep_id`` (the
    ``smallest`` or ``largest`` doc_id of the group), ``group_size``, ``kept``
    (doc_id = keep_id) and ``text_sha256``. Rows that repeat both doc_id and
    text count as members and are all kept or all dropped. A null doc_id is
    kept only where no row of the group has another. An empty table gives an
    empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    best = F.min if keep == "smallest" else F.max
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"),
                        F.substring(text, 1, _HEAD).alias("head"), F.xxhash64(text).alias("hash"))
    runs = stored(
        keyed.repartitionByRange(partitions or shuffle_partitions(docs.sparkSession), "head", "hash", "doc_id")
        .sortWithinPartitions("head", "hash", "text", order).select("doc_id", "text")
        .mapInArrow(_equal_runs, "doc_id long, text_sha256 string, keep_id long, group_size long, open boolean"),
        "equal-runs")
    # At most two runs a partition are open, one row each.
    joined = (runs.filter("open").groupBy("text_sha256")
              .agg(best("keep_id").alias("all_keep"), F.sum("group_size").alias("all_size")))
    keep_id = F.coalesce("all_keep", "keep_id")
    return runs.join(F.broadcast(joined), "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("all_size", "group_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def exact_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies among all documents; of equal texts the latest (largest doc_id) stays."""
    return exact_duplicate_groups(read_documents(spark, base_dir), keep="largest")
