"""Documents placed into shards on a consistent-hash ring with bounded loads.

Every shard has many points on a ring. A document's key falls somewhere on the
ring and goes to the shard of the next point clockwise. A shard takes no more
than its capacity; what doesn't fit continues clockwise to the next shard with
room. Only keys near the points of a new or full shard move when shards or
documents are added.

The ring is a fixed number of cells. Documents are counted per cell, the walk
around the ring places whole counts, and a document's rank within its cell
then says which part of its cell's documents it belongs to. So the walk works
on a table of fixed size, and no step gathers a shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents

CELLS = 1 << 14


def ring_owners(shards: int, points: int = 128, cells: int = CELLS) -> list[int]:
    """The shard whose point comes next clockwise, for each cell of the ring."""
    at: dict[int, int] = {}
    for shard in range(shards):
        for k in range(points):
            cell = int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big") % cells
            at.setdefault(cell, shard)
    owner, owners = at[min(at)], [0] * cells
    for cell in reversed(range(cells)):
        owner = at.get(cell, owner)
        owners[cell] = owner
    return owners


def walk_ring(counts: dict[int, int], owners: list[int], capacity: list[int]) -> list[tuple[int, int, int, int]]:
    """Place each cell's documents: (cell, rank of the first, shard, its slot there), in ring order."""
    used, placed = [0] * len(capacity), []
    for cell in sorted(counts):
        left, rank, at = counts[cell], 0, cell
        while left:
            shard = owners[at]
            fits = min(left, capacity[shard] - used[shard])
            if fits:
                placed.append((cell, rank, shard, used[shard]))
                used[shard] += fits
                rank, left = rank + fits, left - fits
            at = (at + 1) % len(owners)
    return placed


def shard_documents(docs: DataFrame, shards: int, slack: float = 0.0) -> DataFrame:
    """Add ``shard`` and ``slot`` to each row.

    Takes column ``doc_id``; other columns pass through, but for any that are
    already named ``shard`` or ``slot``. A shard holds at most
    ``(1 + slack) * rows / shards`` rows, rounded up; without slack the shards'
    row counts differ by one at most. Slots count from 0 in each shard, without
    gaps. Rows with equal doc_id lie in one cell in no set order; a null doc_id
    is a key like any other. An empty table gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    keyed = docs.withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int"))
    counts = {row[0]: row[1] for row in keyed.groupBy("_cell").count().collect()}  # CELLS rows at most
    total = sum(counts.values())
    capacity = [total // shards + (k < total % shards) for k in range(shards)] if not slack else \
        [-int(-(1 + slack) * total // shards)] * shards
    placed = walk_ring(counts, ring_owners(shards), capacity)
    parts: dict[int, list] = {}
    for cell, rank, shard, slot in placed:
        parts.setdefault(cell, []).append((rank, shard, slot))
    plan = docs.sparkSession.createDataFrame(
        list(parts.items()), "_cell int, _parts array<struct<rank: long, shard: int, slot: long>>")
    order = Window.partitionBy("_cell").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    part = F.element_at(F.filter("_parts", lambda p: p["rank"] <= F.col("_rank")), -1)
    return (keyed.withColumn("_rank", F.row_number().over(order) - F.lit(1).cast("long"))
            .join(F.broadcast(plan), "_cell").withColumn("_part", part)
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.col("_part.shard").alias("shard"),
                    (F.col("_part.slot") + F.col("_rank") - F.col("_part.rank")).alias("slot")))


def shards_job(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, base_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
