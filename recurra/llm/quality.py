"""Documents chosen by importance resampling towards texts of known quality.

Two generative models count the words and word pairs of texts in a fixed number
of hash classes: one for texts known to be good, one for all texts. A document's
weight is the log of how much likelier the first makes it than the second.
Adding Gumbel noise to the weights and taking the largest ``k`` draws ``k``
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents, stored
from recurra.llm.words import mix, runs, split_words
from recurra.sources.tables import table_path

CLASSES = 1 << 16
TARGET_DOCUMENTS = 20_000
_PRIOR = 30
_NOISE_ROOM = 2.0
_PAIR = np.uint64(0x2545F4914F6CDD1D)


def _classes(run: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash class of every word and of every pair of neighbouring words."""
    words = split_words(run.column("text"))
    pair = words.text[1:] == words.text[:-1]
    pairs = mix(words.value[:-1] * _PAIR + words.value[1:])[pair]
    return (np.concatenate([words.text, words.text[1:][pair]]),
            (np.concatenate([words.value, pairs]) % np.uint64(CLASSES)).astype(np.int64))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """This task's counts in each class: of all texts, and of the target's."""
    counts = np.zeros((2, CLASSES), dtype=np.int64)
    for batch in batches:
        for run in runs(batch, "text"):
            text, value = _classes(run)
            target = np.asarray(run.column("target").to_numpy(zero_copy_only=False), dtype=bool)
            counts[0] += np.bincount(value, minlength=CLASSES)
            counts[1] += np.bincount(value[target[text]], minlength=CLASSES)
    some = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(c[some]) for c in counts)],
                                     names=["class", "n", "n_target"])


def importance_weights(docs: DataFrame, target: DataFrame, most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Each row's ``doc_id``, ``log_weight`` and whether it is a ``check``.

    ``docs`` has columns ``doc_id`` and ``text``, others are ignored;
    ``target`` has the ``doc_id`` of good documents, of which at most ``most``,
    chosen by a hash, fit the target's model. The other model counts all texts.
    The target's counts are mixed half and half with those of all texts, so a
    word that the target lacks weighs -log 2 at most, and less where all texts
    have few of its class: no document is condemned for a few rare words. A
    tenth of the chosen documents are left out of the target's model; these are
    marked as checks. Null and empty texts weigh 0, and so does everything when
    the target is empty.
    """
    chosen = (target.select(F.col("doc_id").alias("_good")).filter("_good is not null").distinct()
              .orderBy(F.xxhash64("_good")).limit(most))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    checks = F.coalesce(F.pmod(F.xxhash64("_good", F.lit(1)), F.lit(10)) == 0, F.lit(False))
    marked = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_good"), "left").select(
        "doc_id", "text", (F.col("_good").isNotNull() & ~checks).alias("target"),
        (F.col("_good").isNotNull() & checks).alias("check"))
    counts = (marked.select("text", "target").mapInArrow(_count, "class long, n long, n_target long")
              .groupBy("class").agg(F.sum("n"), F.sum("n_target")).collect())  # CLASSES rows at most
    every, good = np.zeros((2, CLASSES))
    for k, n, n_target in counts:
        every[k], good[k] = n, n_target
    weight = np.zeros(CLASSES, dtype=np.float32)
    if good.sum():
        expected = every * good.sum() / every.sum()
        weight[:] = np.log((good + expected + _PRIOR) / (2 * expected + _PRIOR))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, "text"):
                text, value = _classes(run)
                total = np.bincount(text, weights=weight[value], minlength=run.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), pa.array(total, pa.float64()), run.column("check")],
                    names=["doc_id", "log_weight", "check"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.drop("target").mapInArrow(score, f"doc_id {kind}, log_weight double, check boolean")


def largest(df: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest value of ``column``, found by counting ever narrower classes of values."""
    if k <= 0:
        return float("inf")
    low, high = df.agg(F.min(column), F.max(column)).first()
    while high is not None and high > low:
        width = (high - low) / 1024
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(1023))
        groups = (df.filter(F.col(column).between(low, high)).groupBy(place.alias("place"))
                  .agg(F.count("*"), F.min(column), F.max(column)).orderBy(F.desc("place")).collect())
        for _, n, least, most in groups:
            if k <= n:
                low, high = least, most
                break
            k -= n
    return float("-inf") if low is None else low


def resample(docs: DataFrame, target: DataFrame, keep_good: float = 0.998, seed: int = 0,
             most: int = TARGET_DOCUMENTS) -> DataFrame:
    """Each row's ``doc_id``, ``log_weight`` and whether it is ``kept``.

    As many documents are drawn as weigh no less than all but a share
    ``1 - keep_good`` of the good documents that the model has not seen, with
    some room for the noise. So with little to learn from, more is kept. Noise
    depends on seed and doc_id only, so reruns agree. Rows whose noisy weights
    tie at the edge are all kept. Without good documents everything is kept.
    An empty table gives an empty result.
    """
    noise = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighted = stored(importance_weights(docs, target, most)
                      .withColumn("_noisy", F.col("log_weight") - F.log(-F.log(noise))), "weights")
    least = weighted.filter("check").agg(F.percentile("log_weight", F.lit(1 - keep_good))).first()[0]
    drawn = weighted if least is None else weighted.filter(F.col("log_weight") >= min(least, 0.0) - _NOISE_ROOM)
    edge = largest(weighted, "_noisy", drawn.count())
    return weighted.select("doc_id", "log_weight", (F.col("_noisy") >= F.lit(edge)).alias("kept"))


def good_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that the ``labels`` table calls good."""
    return spark.read.parquet(table_path(base_dir, "labels")).filter("quality = 1").select("doc_id")


def quality_selection_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resample all documents towards those labelled as good."""
    return resample(read_documents(spark, base_dir), good_documents(spark, base_dir))
