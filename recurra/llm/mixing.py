"""Documents of several sources mixed in given proportions.

The words of a source's documents, one after the other, are cut into blocks of
a fixed length. The mix consists of slots, each filled with one block. A
source's slots are dealt to the output shards at random (a multinomial draw),
and slot ``i`` takes the block that a pseudorandom permutation of the source's
blocks puts at place ``i``. A source that is taken more than once starts its
permutation again, so no block is taken twice more than any other.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents, stored

WORD = r"[^\x20\x09-\x0D]+"
_CELL_ROWS = 2_000


def word_count(text: str = "text") -> F.Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Add each source's ``target`` to a table of ``source`` and ``source_size``, one row a source.

    Sources in order of their names' code points, null last, take the weights
    in turn. Targets share the sum of all sizes by weight, but none is above
    ``most`` times its source's size: what is over goes to the others by
    weight. Filling sources by rising ``most * size / weight`` gives this in one pass.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(most))
    by_cap = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    after = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) \
        / F.sum("_weight").over(after)
    # The first source that its cap does not hold sets the level for itself and all after it.
    free = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(Window.partitionBy())
    return (sources.withColumn("_weight", weight).withColumn("_cap", cap)
            .withColumn("_ratio", F.col("_cap") / F.col("_weight")).withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.coalesce(free["_level"], F.lit(math.inf)) * F.col("_weight")))
            .drop("_weight", "_cap", "_ratio", "_level"))


def _plans(block_words: int, shards: int, seed: int):
    """For each source: its number of blocks, its permutation and its slots' shards."""
    def plan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for name, size, target in zip(frame["source"], frame["source_size"], frame["target"]):
                rng = np.random.default_rng([seed, zlib.crc32(repr(name).encode())])
                blocks = max(1, -(-int(size) // block_words))
                step = 1
                while blocks > 2 and (step == 1 or math.gcd(step, blocks) > 1):
                    step = int(rng.integers(1, blocks))
                    if blocks <= 6 and math.gcd(step, blocks) == 1:
                        break
                words = round(target)
                passes, rest = divmod(words, int(size)) if size else (0, 0)
                slots = passes * blocks + -(-rest // block_words)
                dealt = np.cumsum(rng.multinomial(slots, np.full(shards, 1 / shards)))
                rows.append((name, size, target, blocks, step, int(rng.integers(0, blocks)), passes, rest,
                             dealt.tolist()))
            yield pd.DataFrame(rows, columns=["source", "source_size", "target", "blocks", "step", "shift", "passes",
                                              "rest", "dealt"])
    return plan


def mix_blocks(docs: DataFrame, block_words: int = 64, shards: int = 16, seed: int = 0,
               weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """What the mix takes of each document, in which slot of which output shard.

    Takes columns ``doc_id``, ``source`` and ``size`` (words); others are
    ignored. Returns one row for each block that the mix takes and document
    with words in it: ``doc_id``, ``size``, ``source``, ``source_size``,
    ``target``, ``shard``, ``slot`` (within the source), ``first`` (index in
    the document of the first word taken) and ``taken`` (number of words). A
    document of which nothing is taken has one row with ``taken`` 0. A source's
    taken words differ from its target by less than one. The same table gives
    the same mix. An empty table gives an empty result.
    """
    docs = stored(docs.select(F.col("doc_id"), F.col("source"), F.col("size").cast("long").alias("size"))
                  .withColumn("_source", F.struct(F.isnull("source"), F.coalesce("source", F.lit("")))), "sizes")
    sources = docs.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, most)
    plans = stored(targets.select("source", "source_size", "target").mapInPandas(
        _plans(block_words, shards, seed),
        "source string, source_size long, target double, blocks long, step long, shift long, passes long, "
        "rest long, dealt array<long>"), "plans")
    plans = plans.withColumn("_source", F.struct(F.isnull("source"), F.coalesce("source", F.lit("")))).drop("source")

    # Where a document begins among its source's words: cells of bounded size are summed up on their own.
    cells = max(1, docs.count() // _CELL_ROWS)
    docs = docs.withColumn("_cell", F.pmod(F.xxhash64("doc_id"), F.lit(cells)))
    earlier = Window.partitionBy("_source").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = docs.groupBy("_source", "_cell").agg(F.sum("size").alias("_n")).select(
        "_source", "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_source", "_cell").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = (docs.withColumn("_at", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, ["_source", "_cell"]).withColumn("_at", F.col("_at") + F.col("_start"))
              .join(plans, "_source"))

    length = F.lit(block_words)
    last = F.floor((F.col("_at") + F.col("size") - 1) / length)
    block = F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(F.col("_at") / length), last)))
    parts = (placed.withColumn("block", block)
             .withColumn("_from", F.greatest("_at", F.col("block") * length))
             .withColumn("_to", F.least(F.col("_at") + F.col("size"), (F.col("block") + 1) * length)))
    # Place of the block in the permutation, and words of the last, partial pass that stand before it.
    wide = "decimal(38,0)"

    def spot(b) -> F.Column:
        return ((b.cast("decimal(18,0)") * F.col("step").cast("decimal(18,0)") + F.col("shift")).cast(wide)
                % F.col("blocks").cast("decimal(18,0)")).cast("long")

    gap = F.col("blocks") * length - F.col("source_size")
    parts = parts.withColumn("_spot", spot(F.col("block"))).withColumn(
        "_before", F.col("_spot") * length - F.when(spot(F.col("blocks") - 1) < F.col("_spot"), gap).otherwise(0))
    open_to = F.least(F.col("_to"), F.col("block") * length + F.greatest(F.col("rest") - F.col("_before"), F.lit(0)))
    uses = F.transform(F.sequence(F.lit(0).cast("long"), F.col("passes")), lambda k: F.struct(
        (k * F.col("blocks") + F.col("_spot")).alias("slot"),
        F.greatest(F.when(k < F.col("passes"), F.col("_to")).otherwise(open_to) - F.col("_from"),
                   F.lit(0)).alias("taken")))
    none = F.array(F.struct(F.lit(None).cast("long").alias("slot"), F.lit(0).cast("long").alias("taken")))
    real = F.filter(uses, lambda u: u["taken"] > 0)
    parts = parts.withColumn("_use", F.explode(F.when(F.size(real) > 0, real).otherwise(none)))
    slot = F.col("_use.slot")
    return parts.select(
        "doc_id", "size", "source", "source_size", "target",
        F.when(slot.isNotNull(), F.size(F.filter("dealt", lambda bound: bound <= slot))).alias("shard"),
        slot.alias("slot"), F.when(slot.isNotNull(), F.col("_from") - F.col("_at")).alias("first"),
        F.col("_use.taken").alias("taken"))


def mix_documents(docs: DataFrame, block_words: int = 1024, **options) -> DataFrame:
    """The mixed texts, with the columns of ``docs``.

    Takes ``doc_id``, ``text``, ``source`` and any others; ``n_chars``, if it
    is there, is counted anew. Returns one row for each time that the mix goes
    over a document: with its whole text, or with the words taken and the white
    space after each. Documents of which nothing is taken are left out.
    """
    used = mix_blocks(docs.select("doc_id", "source", word_count().alias("size")), block_words, **options)
    ranges = (used.filter("taken > 0").withColumn("_pass", F.row_number().over(
        Window.partitionBy("doc_id", "first").orderBy("slot")))
        .groupBy("doc_id", "_pass").agg(F.first("size").alias("_size"), F.sum("taken").alias("_taken"),
                                        F.sort_array(F.collect_list(F.struct("first", "taken"))).alias("_ranges")))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_ranges", lambda r: F.slice(
        words, (r["first"] + 1).cast("int"), r["taken"].cast("int")))), "")
    mixed = docs.join(ranges, "doc_id").withColumn(
        "text", F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(cut))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all documents takes of each, with sources weighing 1, 2, 3 in turn."""
    docs = read_documents(spark, base_dir).select("doc_id", "source", word_count().alias("size"))
    return mix_blocks(docs).groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))
