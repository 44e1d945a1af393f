"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

A label says whether a document is toxic, not where. Each sentence has a
probability of being toxic, and the document is toxic unless none of its
sentences is (noisy-or): 1 minus the product of (1 - p) over its sentences.
Fitting that to the documents' labels teaches the model to tell sentences apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents
from recurra.llm.words import mix, runs, split_words
from recurra.sources.tables import table_path

CLASSES = 1 << 20
TRAINING_DOCUMENTS = 3_000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_STEMS = (4, 5)


@dataclass
class _Sentences:
    """``text`` of each sentence; ``sentence`` and hash class ``feature`` of each word and word stem."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray


def _sentences(texts: pa.Array) -> _Sentences:
    words = split_words(texts, _PUNCTUATION)
    ends = np.cumsum(np.isin(words.flat, np.frombuffer(b".!?\n", np.uint8)))
    after = np.concatenate([[0], ends])[words.begin] if len(words.begin) else words.begin
    new = np.ones(len(after), dtype=bool)
    new[1:] = (after[1:] != after[:-1]) | (words.text[1:] != words.text[:-1])
    sentence = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(after))[:len(first)] - 1
    features = [words.value]
    for n in _STEMS:
        features.append(mix(words.span_values(words.begin, np.minimum(words.begin + n, words.end)) + np.uint64(n)))
    return _Sentences(words.text[first], words.begin[first], words.end[last], np.tile(sentence, len(features)),
                      (np.concatenate(features) % np.uint64(CLASSES)).astype(np.int64))


@dataclass
class Model:
    """Log-odds of a sentence: ``bias`` plus the weights of its words and word stems."""

    bias: float
    weight: np.ndarray

    def sentences(self, found: _Sentences) -> np.ndarray:
        odds = np.bincount(found.sentence, weights=self.weight[found.feature], minlength=len(found.text))
        return 1 / (1 + np.exp(-(odds + self.bias)))


def _noisy_or(p: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    return -np.expm1(np.bincount(text, weights=np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=n_texts))


def fit(texts: pa.Array, toxic: np.ndarray, steps: int = 200) -> Model:
    """Fit sentence weights to document labels.

    Only words and stems that are commoner in toxic documents, and there in
    more than a few, take part; the rest cannot make a sentence toxic. Without
    documents of both kinds every sentence has a probability near 0.
    """
    n = len(toxic)
    parts, base = [], 0
    for run in runs(pa.RecordBatch.from_arrays([texts], names=["text"]), "text"):
        parts.append((base, _sentences(run.column("text"))))
        base += run.num_rows
    seen = [np.zeros(CLASSES) for _ in range(2)]
    for base, found in parts:
        owner = found.text[found.sentence] + base
        once = np.unique(owner * CLASSES + found.feature)
        for kind in (0, 1):
            seen[kind] += np.bincount((once % CLASSES)[toxic[once // CLASSES] == kind], minlength=CLASSES)
    share = [(s + 0.5) / (max(1, (toxic == kind).sum()) + 1) for kind, s in enumerate(seen)]
    contrast = np.log(share[1] / share[0])
    use = np.flatnonzero((seen[1] >= 4) & (contrast > 1.5))
    number = np.full(CLASSES, -1)
    number[use] = np.arange(len(use))

    text, sentence, feature, shift = [], [], [], 0
    for base, found in parts:
        used = number[found.feature] >= 0
        text.append(found.text + base)
        sentence.append(found.sentence[used] + shift)
        feature.append(number[found.feature[used]])
        shift += len(found.text)
    text, sentence, feature = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (text, sentence, feature))
    weight, bias = np.ones(len(use)), -7.0
    moment = np.zeros(len(use) + 1)
    toxic = toxic.astype(float)
    for _ in range(steps if 0 < toxic.sum() < n else 0):
        odds = bias + np.bincount(sentence, weights=weight[feature], minlength=len(text))
        p = 1 / (1 + np.exp(-odds))
        none = np.clip(1 - _noisy_or(p, text, n), 1e-12, 1 - 1e-9)
        pull = np.where(toxic == 1, -none / (1 - none), 1.0)[text] * p
        slope = np.append(np.bincount(feature, weights=pull[sentence], minlength=len(use)) + 0.02 * weight, pull.sum())
        moment += slope ** 2
        change = 0.3 * slope / np.sqrt(moment + 1e-9)
        weight, bias = np.maximum(weight - change[:-1], 0), min(bias - change[-1], -5.0)
    full = np.zeros(CLASSES, dtype=np.float32)
    full[use] = weight
    return Model(bias, full)


def training_sample(docs: DataFrame, labels: DataFrame, most: int) -> tuple[pa.Array, np.ndarray]:
    """Texts and labels of at most ``most`` documents of each label, chosen by a hash of doc_id."""
    order = F.xxhash64("doc_id")
    ids = [labels.filter(F.col("toxic") == kind).select("doc_id", "toxic").orderBy(order).limit(most)
           for kind in (0, 1)]
    table = docs.join(F.broadcast(ids[0].union(ids[1])), "doc_id").select("text", "toxic").toArrow().combine_chunks()
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    return texts, table.column("toxic").to_numpy().astype(np.int64)


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS,
                   threshold: float = 0.3) -> DataFrame:
    """Each row's ``doc_id``, toxicity ``score``, ``predicted`` label and ``offending`` sentences.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1), of which at most ``most`` of each kind are learned
    from. Other columns are ignored. Sentences end at ``.``, ``!``, ``?`` and
    line ends; those with a probability of ``threshold`` or more are offending.
    Null and empty texts score 0 and have none.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    labels = labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null")
    model = fit(*training_sample(docs, labels, most))
    bias, used = model.bias, np.flatnonzero(model.weight)
    weights = model.weight[used]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(bias, np.zeros(CLASSES, dtype=np.float32))
        own.weight[used] = weights
        for batch in batches:
            for run in runs(batch, "text"):
                found = _sentences(run.column("text"))
                p = own.sentences(found)
                total = _noisy_or(p, found.text, run.num_rows)
                offending: list[list[str]] = [[] for _ in range(run.num_rows)]
                flat = None
                for k in np.flatnonzero(p >= threshold):
                    flat = split_words(run.column("text")).flat if flat is None else flat
                    offending[found.text[k]].append(flat[found.begin[k]:found.end[k]].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), pa.array(total), pa.array((total >= threshold).astype(np.int32)),
                     pa.array(offending, pa.list_(pa.string()))], names=["doc_id", "score", "predicted", "offending"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(score, f"doc_id {kind}, score double, predicted int, offending array<string>")


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents; a quarter of the labels, picked by doc_id, is held out for measuring."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(table_path(base_dir, "labels")).filter(~held_out)
    return score_toxicity(read_documents(spark, base_dir), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "offending")
