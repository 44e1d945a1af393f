"""Groups of documents that share most of their word shingles.

A document's set holds its distinct runs of ``words`` words. Two documents are
linked when their sets' intersection is at least ``percent`` percent of the
union, and a group holds all documents that links connect.

1. SuperMinHash gives every document a signature: each shingle draws a random
   permutation of the signature's slots and offers slot number ``p[j]`` the
   value ``j + r``, with a new random fraction ``r`` for each ``j``. A slot
   keeps the smallest offer. Offers only grow with ``j``, so a document is
   finished as soon as all its slots hold less than the next ``j``. Slots of
   one signature are negatively correlated, which makes estimates from it more
   exact than those from as many independent minima.
2. Signatures are cut into bands; documents that agree on a whole band share a
   bucket. Documents with equal sets are represented by one of them.
3. In each bucket all members are compared with one member. Members that links
   join need no further comparison with each other, so a large group of near
   copies costs a few comparisons a document and not one for each pair. This
   repeats with other members; then what still stands apart from a bucket's
   largest component is compared with every member, block by block, unless the
   sizes of the two sets rule a link out.
4. Comparisons count intersections of the full sets. Links are grouped by a
   distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.components import connected_components
from recurra.llm.storage import read_documents, stored
from recurra.llm.words import mix, runs, shingles, split_words

SLOTS, BAND = 125, 5
_STAR_ROUNDS = 2
_BLOCK = 500
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.cumsum(np.full(SLOTS + 1, _STEP))
_LOW = np.uint64(0xFFFFFFFF)


def superminhash(owner: np.ndarray, element: np.ndarray, n_sets: int, slots: int = SLOTS) -> np.ndarray:
    """Signatures of ``n_sets`` sets, one row each; empty sets keep the largest value everywhere.

    ``owner`` is each element's set, ``element`` its 64-bit hash. A value holds
    the rank ``j`` in its high half and the random fraction in its low half.
    """
    best = np.full(n_sets * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranks = np.tile(np.arange(slots, dtype=np.uint8), len(owner))
    row = np.arange(len(owner)) * slots
    for j in range(slots):
        if not len(owner):
            break
        drawn = mix(element + _STEPS[j])
        pick = row + j + (((drawn & _LOW) * np.uint64(slots - j)) >> np.uint64(32)).astype(np.int64)
        slot = ranks[pick]
        ranks[pick] = ranks[row + j]
        np.minimum.at(best, owner * slots + slot, (np.uint64(j) << np.uint64(32)) | (drawn >> np.uint64(32)))
        open_sets = best.reshape(n_sets, slots).max(axis=1) >= (np.uint64(j + 1) << np.uint64(32))
        going = open_sets[owner]
        if not going.all():
            owner, element, row = owner[going], element[going], row[going]
    return best.reshape(n_sets, slots)


_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _signatures(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                n = run.num_rows
                owner, element = shingles(split_words(run.column("text")), words)
                sizes = np.bincount(owner, minlength=n)
                sums = np.zeros((2, n), dtype=np.uint64)
                np.add.at(sums[0], owner, mix(element))
                np.add.at(sums[1], owner, mix(element + _STEP))
                signature = superminhash(owner, element, n)
                folded = np.zeros((n, SLOTS // BAND), dtype=np.uint64)
                for k in range(BAND):
                    folded = mix(folded + signature[:, k::BAND])
                folded = mix(folded + np.arange(SLOTS // BAND, dtype=np.uint64) * _STEP)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * folded.shape[1]),
                                                 pa.array(folded.view(np.int64).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), bands],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sign


def _verified(words: int, percent: int):
    """Keep the pairs whose full sets are alike enough."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "both"):
                keep = []
                texts = [shingles(split_words(run.column(c)), words) for c in ("text_a", "text_b")]
                ends = [np.searchsorted(owner, np.arange(run.num_rows + 1)) for owner, _ in texts]
                for i in range(run.num_rows):
                    a, b = (s[1][e[i]:e[i + 1]] for s, e in zip(texts, ends))
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(100 * common >= percent * (len(a) + len(b) - common) > 0)
                yield run.select(["a", "b"]).filter(pa.array(keep))
    return verify


def _links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    a = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.select("a", "b").join(b, "b").join(a, "a")
    # 'both' only sizes the runs that are compared together.
    return both.withColumn("both", F.col("text_a")).mapInArrow(_verified(words, percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each row's group of near duplicates.

    Takes columns ``doc_id`` (whole numbers) and ``text``; others, whatever
    their names, are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id that links reach,
    itself included) and ``kept`` (doc_id = component_id). Null and empty
    texts, and texts of white space, have no shingles and no links. Rows that
    repeat a doc_id with another text are compared as texts of that document.
    Equal texts are always linked. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = stored(docs.mapInArrow(_signatures(words), _SIGNATURE_SCHEMA), "signatures")
    sets = stored(signed.filter("n_shingles > 0").groupBy("set_a", "set_b")
                  .agg(F.min("doc_id").alias("id"), F.min(F.struct("doc_id", "bands")).alias("first"))
                  .select("id", "set_a", "set_b", "first.bands"), "sets")

    members = sets.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    crowded = stored(members.join(shared.select("bucket"), "bucket"), "buckets")
    texts = stored(docs.join(crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .groupBy("doc_id").agg(F.min("text").alias("text")), "compared")

    components = None
    apart = crowded.withColumn("component", F.col("id"))
    for turn in range(_STAR_ROUNDS):
        centre = apart.groupBy("bucket").agg(
            F.min_by(F.struct("id", "component"), F.xxhash64("id", F.lit(turn))).alias("centre"))
        pairs = (apart.join(centre, "bucket").filter("component <> centre.component")
                 .select(F.greatest("id", "centre.id").alias("a"), F.least("id", "centre.id").alias("b")).distinct())
        components = _joined(components, _links(pairs, texts, words, percent))
        apart = _apart(crowded, components)
    components = _joined(components, _links_between(apart, sets, texts, words, percent))

    named = stored(sets.select("id", "set_a", "set_b").join(components, "id", "left")
                   .select("set_a", "set_b", F.coalesce("component", "id").alias("component_id")), "named")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def _joined(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after new links; the earlier ones stand for all links before."""
    links = stored(links, "links")
    return stored(connected_components(links if components is None else links.union(components)), "components")


def _apart(crowded: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that still hold more than one component, with their components."""
    labelled = crowded.join(components, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .filter("low <> high").select("bucket"))
    return stored(labelled.join(mixed, "bucket"), "apart")


def _links_between(apart: DataFrame, sets: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different components that share a bucket.

    Members outside a bucket's largest component meet all its members. Both
    sides are cut into blocks and every pair of blocks is one group, so no
    task gathers a bucket, and texts travel once a block and not once a pair.
    """
    sizes = apart.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("bucket").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("n"),
                                       F.max("n").alias("n_main"))
    blocks = apart.join(main.withColumn("columns", F.ceil(F.col("n") / _BLOCK))
                        .withColumn("rows", F.ceil((F.col("n") - F.col("n_main")) / _BLOCK)), "bucket")
    place = F.xxhash64("id")
    row, column = F.pmod(place, "rows"), F.pmod(place, "columns")
    every = blocks.select("bucket", "id", "component", F.lit(False).alias("outside"), column.alias("column"),
                          F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"))
    outside = blocks.filter("component <> main").select(
        "bucket", "id", "component", F.lit(True).alias("outside"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), row.alias("row"))
    full = (every.unionByName(outside).join(sets.select("id", "bands"), "id")
            .join(texts.select(F.col("doc_id").alias("id"), "text"), "id"))
    return full.groupBy("bucket", "row", "column").applyInArrow(_compared(words, percent), "a long, b long")


def _compared(words: int, percent: int):
    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, components, bucket = (block.column(c).to_numpy() for c in ("id", "component", "bucket"))
        bands = block.column("bands").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        outside = block.column("outside").to_numpy()
        members = np.flatnonzero(~outside)
        sets: list[np.ndarray] = []
        for batch in block.select(["text"]).to_batches():
            for run in runs(batch, "text"):
                owner, element = shingles(split_words(run.column("text")), words)
                sets += np.split(element, np.searchsorted(owner, np.arange(1, run.num_rows)))
        sizes = np.array([len(s) for s in sets])
        # Shingles are numbered, so that a table of marks counts an intersection without sorting.
        distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        sets = np.split(numbers, np.cumsum(sizes)[:-1])
        marked = np.zeros(len(distinct), dtype=bool)
        found = []
        for i in np.flatnonzero(outside):
            # An intersection is at most the smaller set, a union at least the larger one.
            small, large = np.minimum(sizes[members], sizes[i]), np.maximum(sizes[members], sizes[i])
            near = members[(100 * small >= percent * large) & (components[members] != components[i])]
            # A pair that shares several buckets is compared in the first of them only.
            same = bands[near] == bands[i]
            near = near[bands[i][same.argmax(axis=1)] == bucket[i]]
            linked = set()
            marked[sets[i]] = True
            for j in near:
                if components[j] not in linked:
                    common = np.count_nonzero(marked[sets[j]])
                    if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                        linked.add(components[j])
                        found.append((ids[i], ids[j]))
            marked[sets[i]] = False
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all documents: 85 % of the distinct runs of three words in common."""
    return near_duplicate_groups(read_documents(spark, base_dir), words=3, percent=85)
