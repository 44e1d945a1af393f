"""Hard negatives for training embeddings: vectors of another label that score close to an anchor's positives.

Scores are inner products of whole-number vectors, so they are exact. The search
for the best ones prunes by length and by coordinate. Vectors are cut into blocks
of bounded size, and each block into buckets of similar length. A bucket keeps, for
every coordinate, its unit vectors' values in order. A score that is still worth
having needs a certain angle to the anchor, which allows each of the anchor's focus
coordinates (those where it is largest) only a range of values. What lies in all
these ranges is compared in full.

Every anchor visits every block; blocks are worked on apart, and one merge picks
the best of what they found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.storage import shuffle_partitions, stored

_BLOCK_ROWS = 1 << 15
_BUCKET_ROWS = 1 << 12
_ANCHORS = 128
_FOCUS = 4
_EXACT = float(1 << 52)
_SLACK = 1e-5
_NEVER = np.iinfo(np.int64).max


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of a matrix; missing components are 0."""
    out = np.zeros((len(column), width), np.int64)
    sizes = np.asarray(column.value_lengths())
    at = np.arange(width) < sizes[:, None]
    out[at] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors.astype(np.float64)).sum(axis=1))


class Bucket:
    """Vectors of similar length, and for each coordinate their unit vectors' values in order."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        self.whole, self.longest = vectors, float(lengths.max())
        self.unit = (self.vectors / np.maximum(lengths, 1e-300)[:, None]).astype(np.float32)
        self.order = np.argsort(self.unit, axis=0).T
        # One ascending list for all coordinates: values lie within -1 and 1, so steps of 4 keep them apart.
        self.lists = (np.take_along_axis(self.unit.T, self.order, axis=1).astype(np.float64)
                      + 4.0 * np.arange(self.unit.shape[1])[:, None]).ravel()

    def candidates(self, units: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> list[np.ndarray | None]:
        """For each anchor the rows that may score at least ``least``; None stands for all rows."""
        n = len(self.ids)
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(least > 0, least / (lengths * self.longest), -1.0)
        cosine = np.where(np.isnan(cosine), np.inf, cosine)
        focus = np.argsort(-np.abs(units), axis=1)[:, :_FOCUS]
        angle = np.arccos(np.clip(np.take_along_axis(units, focus, axis=1), -1, 1))
        reach = np.arccos(np.clip(cosine - _SLACK, -1, 1))[:, None]
        low = np.cos(np.minimum(angle + reach, np.pi)) - _SLACK
        high = np.cos(np.maximum(angle - reach, 0)) + _SLACK
        begin = np.searchsorted(self.lists, low + 4.0 * focus, side="left")
        end = np.searchsorted(self.lists, high + 4.0 * focus, side="right")
        found: list[np.ndarray | None] = []
        for a in range(len(units)):
            if cosine[a] > 1 + _SLACK:
                found.append(np.zeros(0, np.int64))
                continue
            narrow = int(np.argmin(end[a] - begin[a])) if focus.shape[1] else -1
            if narrow < 0 or 2 * (end[a, narrow] - begin[a, narrow]) > n:
                found.append(None)  # ranges this wide rule out too little to pay
                continue
            column = focus[a, narrow]
            rows = self.order[column, begin[a, narrow] - column * n:end[a, narrow] - column * n]
            for k, other in enumerate(focus[a]):
                if k != narrow:
                    value = self.unit[rows, other]
                    rows = rows[(value >= low[a, k]) & (value <= high[a, k])]
            found.append(rows)
        return found

    def scores(self, anchors: np.ndarray, lengths: np.ndarray, rows: list[np.ndarray | None]
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Exact inner products of anchors with their candidates, as (anchor, row, score)."""
        exact = self.longest * float(lengths.max(initial=0.0)) < _EXACT
        vectors, asked = (self.vectors, anchors.astype(np.float64)) if exact else (self.whole, anchors)
        dense = np.array([a for a, r in enumerate(rows) if r is None], np.int64)
        parts = [(np.repeat(dense, len(self.ids)), np.tile(np.arange(len(self.ids)), len(dense)),
                  (asked[dense] @ vectors.T).ravel())]
        parts += [(np.full(len(r), a), r, vectors[r] @ asked[a]) for a, r in enumerate(rows)
                  if r is not None and len(r)]
        anchor, row, score = (np.concatenate(p) for p in zip(*parts))
        return anchor, row, score.astype(np.int64)


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Cut vectors into buckets by length, the longest first."""
    lengths = _lengths(vectors)
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(ids[part], labels[part], vectors[part], lengths[part])
            for part in (order[k:k + _BUCKET_ROWS] for k in range(0, len(order), _BUCKET_ROWS))]


def _best(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's ``count`` highest scores, ties by smaller id, ordered by group and score."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered, side="left")
    return order[rank < count]


def search(found: list[Bucket], ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray,
           high: np.ndarray, same_label: bool, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best rows of each request, as (request, row id, score).

    Anchor ``a`` has ``low.shape[1]`` requests, numbered on from ``a * low.shape[1]``:
    the ``count`` best scores from ``low`` to ``high`` among rows of its own label
    (other rows than itself) or of other labels.
    """
    n, width = low.shape
    lengths = _lengths(anchors)
    units = anchors / np.maximum(lengths, 1e-300)[:, None]
    request, row_id, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least = low.copy()
    for bucket in found:
        need = least.min(axis=1).astype(np.float64)
        a, row, value = bucket.scores(anchors, lengths, bucket.candidates(units, lengths, need))
        fits = value >= least.min(axis=1)[a]
        a, row, value = a[fits], row[fits], value[fits]
        same = bucket.labels[row] == labels[a]
        fits = same & (bucket.ids[row] != ids[a]) if same_label else ~same
        a, row, value = a[fits], row[fits], value[fits]
        parts = [(request, row_id, score)]
        for k in range(width):
            fits = (value >= least[a, k]) & (value <= high[a, k])
            parts.append((a[fits] * width + k, bucket.ids[row[fits]], value[fits]))
        request, row_id, score = (np.concatenate(p) for p in zip(*parts))
        keep = _best(request, score, row_id, count)
        request, row_id, score = request[keep], row_id[keep], score[keep]
        # Once a request has as many as it wants, only scores as high as its last one matter.
        full = np.flatnonzero(np.bincount(request, minlength=n * width) == count)
        last = np.searchsorted(request, full, side="right") - 1
        least.ravel()[full] = score[last]
    return request, row_id, score


def _visit(width: int, same_label: bool, count: int):
    """A task's work: read each block's rows, then stream the anchors that ask it."""
    schema = pa.schema([("anchor_id", pa.int64()), ("request", pa.int32()), ("other_id", pa.int64()),
                        ("score", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, found = None, [], None
        for batch in batches:
            keys = batch.column("block").to_numpy() * 2 + batch.column("asks").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                part = batch.slice(begin, end - begin)
                if keys[begin] // 2 != block:
                    block, parts, found = keys[begin] // 2, [], None
                ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
                vectors = _matrix(part.column("vector"), width)
                if not keys[begin] % 2:
                    parts.append((ids, labels, vectors))
                    continue
                if found is None:
                    found = buckets(*(np.concatenate(p) for p in zip(*parts))) if parts else []
                    parts = []
                requests = len(part.column("low")[0])
                low, high = _matrix(part.column("low"), requests), _matrix(part.column("high"), requests)
                for k in range(0, len(ids), _ANCHORS):
                    some = slice(k, k + _ANCHORS)
                    request, other, score = search(found, ids[some], labels[some], vectors[some], low[some],
                                                   high[some], same_label, count)
                    yield pa.record_batch([ids[some][request // requests], (request % requests).astype(np.int32),
                                           other, score], schema=schema)
    return work


def _ask(rows: DataFrame, requests: DataFrame, blocks: int, width: int, same_label: bool, count: int) -> DataFrame:
    """Send every request to every block of rows, and merge each request's best answers."""
    empty = F.array().cast("array<bigint>")
    placed = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("asks"),
                         "id", "label", "vector", empty.alias("low"), empty.alias("high"))
    asked = requests.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("asks"),
                            "id", "label", "vector", "low", "high")
    dealt = (placed.unionByName(asked).repartition(max(blocks, shuffle_partitions(rows.sparkSession)), "block")
             .sortWithinPartitions("block", "asks"))
    best = Window.partitionBy("anchor_id", "request").orderBy(F.col("score").desc(), "other_id")
    return (dealt.mapInArrow(_visit(width, same_label, count),
                             "anchor_id bigint, request int, other_id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of another label that aren't too close.

    ``vectors`` has ``id`` (long), ``label`` (long) and ``vector`` (array of long).
    Positives are the ``positives`` highest-scoring other rows of the anchor's label.
    Negatives score from ``low`` to ``high`` percent of the positive's score. Ties go
    to the smaller id.

    Rows with a null in any of the three columns take no part. A vector shorter than
    others counts as ending in zeros. A row that repeats an id counts on its own, but an
    anchor id asks once, with its smallest (label, vector), and never finds itself.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    rows = stored(vectors.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"),
                                 F.col("vector").cast("array<bigint>"), is_anchor.alias("is_anchor"))
                  .dropna(subset=["id", "label", "vector"]).filter(~F.exists("vector", F.isnull)), "vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(-(-total // _BLOCK_ROWS), min(shuffle_partitions(spark), -(-total // _BUCKET_ROWS)), 1)
    width = max(width or 0, 1)
    anchors = (rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("id", "row.*"))
    anything = [F.array(F.lit(-_NEVER)).alias("low"), F.array(F.lit(_NEVER)).alias("high")]
    near = _ask(rows, anchors.select("*", *anything), blocks, width, True, positives)
    chosen = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(
        F.struct("rank", F.col("other_id").alias("id"), "score"))).alias("positives"))
    asked = stored(anchors.join(chosen, anchors["id"] == chosen["anchor_id"]).drop("anchor_id"), "anchors")

    # Whole scores from the low share (rounded up) to the high one (down); without room between them, none.
    def limit(share: int, more: int) -> str:
        rest = "pmod(p.score, 100)"
        return f"(p.score - {rest}) div 100 * {share} + ({rest} * {share} + {more}) div 100"
    ranges = asked.withColumn("ranges", F.expr(
        f"transform(sequence(0, {positives - 1}), k -> get(transform(slice(positives, k + 1, 1), "
        f"p -> struct({limit(low, 99)} AS low, {limit(high, 0)} AS high)), 0))"))
    bounds = {"low": _NEVER, "high": -_NEVER}
    requests = ranges.select("id", "label", "vector", *(
        F.expr(f"transform(ranges, r -> if(r.low <= r.high, r.{name}, {none}))").alias(name)
        for name, none in bounds.items()))
    answers = _ask(rows, requests, blocks, width, False, negatives)
    pairs = asked.select(F.col("id").alias("anchor_id"), F.explode("positives").alias("positive")).select(
        "anchor_id", (F.col("positive.rank") - 1).alias("request"), F.col("positive.id").alias("positive_id"),
        F.col("positive.score").alias("positive_score"))
    return answers.join(pairs, ["anchor_id", "request"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
