"""Texts scored by a bigram language model with deleted interpolation.

The probability of a word after another mixes two maximum-likelihood estimates:
how often the pair occurs among what follows the first word, and how often the
second word occurs at all (with one added to each count, so that unknown words
have a probability too). How far the pair is trusted depends on how often the
first word was seen: there is one mixture weight for each class of context
counts. The weights are learned by expectation-maximisation on held-out counts:
every training text in turn is held out, its own words taken off the counts.

Counts travel packed. Texts lie in blocks of bounded size. A block asks once for
each distinct word and pair in it; requests are dealt out by ranges of the
words' hashes, where counts are summed up and sent back to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.storage import read_documents, stored
from recurra.llm.words import mix, runs, split_words

BLOCK_BYTES = 8 << 20
_CONTEXTS = 48
_PAIR = np.uint64(0x2545F4914F6CDD1D)
_ONE = np.uint64(1)
_END = np.uint64(2)
# Log ratios of the two estimates, in steps from the lowest; code 0 stands for a pair never seen.
_LOWEST, _STEP, _CODES = -12.0, 1 / 256, 1 << 14
_COARSE = 256
_KEY_BYTES = 6


def _dropped(ranges: int) -> np.uint64:
    """Low bits of a hash to leave out, so that its place in one of ``ranges`` takes ``_KEY_BYTES`` bytes."""
    return np.uint64(max(0, 64 - 8 * _KEY_BYTES - (ranges.bit_length() - 1)))


def _tokens(table: pa.Table, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash (even) and pair hash (odd) of every token, each text's end included."""
    rows, values, base = [], [], 0
    for batch in table.select(["text"]).to_batches():
        for run in runs(batch, "text"):
            words = split_words(run.column("text"))
            ends = np.cumsum(words.counts() + 1) - 1
            value = np.full(len(words.value) + run.num_rows, _END)
            is_word = np.ones(len(value), dtype=bool)
            is_word[ends] = False
            value[is_word] = words.value & ~_ONE
            values.append(value)
            rows.append(np.repeat(np.arange(run.num_rows), words.counts() + 1) + base)
            base += run.num_rows
    value = np.concatenate(values)
    before = np.concatenate([[_END], value[:-1]])
    drop = _dropped(ranges)
    return np.concatenate(rows), (value >> drop) & ~_ONE, (mix(before * _PAIR + value) >> drop) | _ONE


def _packed(keys: np.ndarray, ranges: int) -> tuple[np.ndarray, list[bytes]]:
    """Where sorted ``keys`` are cut into equal ranges of hashes, and each part's places in its range.

    Parts are stored byte by byte, highest first last: sorted, those compress well.
    """
    width = (1 << (64 - int(_dropped(ranges)))) // ranges
    starts = np.array([k * width for k in range(ranges)], dtype=np.uint64)
    cuts = np.searchsorted(keys, starts[1:])
    parts = [(part - start).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES].T.tobytes()
             for part, start in zip(np.split(keys, cuts), starts)]
    return cuts, parts


def _unpacked(part: pa.BinaryScalar) -> np.ndarray:
    """Places in their range, as :func:`_packed` stored them; the last bit still tells words from pairs."""
    planes = np.frombuffer(part.as_buffer(), np.uint8).reshape(_KEY_BYTES, -1)
    keys = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    keys[:, :_KEY_BYTES] = planes.T
    return keys.view("<u8").reshape(-1)


def _ask(ranges: int):
    def ask(block: pa.Table) -> pa.Table:
        row, word, pair = _tokens(block, ranges)
        trains = block.column("trains").to_numpy()[row].astype(np.int64)
        keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([trains, trains]), minlength=len(keys)).astype("<u4")
        cuts, parts = _packed(keys, ranges)
        return pa.table({
            "block": pa.array([block.column("block")[0].as_py()] * ranges, pa.int64()),
            "range": pa.array(range(ranges), pa.int64()),
            "keys": pa.array(parts, pa.binary()),
            "counts": pa.array([c.tobytes() for c in np.split(counts, cuts)], pa.binary())})
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    keys = [_unpacked(k) for k in asked.column("keys")]
    counts = [np.frombuffer(c.as_buffer(), "<u4") for c in asked.column("counts")]
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(at, weights=np.concatenate(counts), minlength=len(found)).astype(np.int64)
    words = (found & _ONE == 0) & (total > 0)
    answers = np.split(total[at], np.cumsum([len(k) for k in keys])[:-1])
    n = len(keys)
    return pa.table({
        "block": asked.column("block"), "range": asked.column("range"),
        "counts": pa.array([a.astype("<u4" if a.max(initial=0) < 1 << 32 else "<u8").tobytes() for a in answers],
                           pa.binary()),
        "wide": pa.array([a.max(initial=0) >= 1 << 32 for a in answers]),
        "n_tokens": pa.array(np.full(n, int(total[words].sum()))), "n_words": pa.array(np.full(n, int(words.sum())))})


_ESTIMATES = ("doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
              "contexts binary, ratios binary, held_out_counts array<struct<cell: int, n: long>>")


def _own(row: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """How often each token's key occurs in its own text."""
    _, where, times = np.unique(row * n + at, return_inverse=True, return_counts=True)
    return times[where]


def _ratio(pair: np.ndarray, before: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Class of the context's count, and code of the ratio of both estimates."""
    context = np.where(before > 0, np.frexp(before.astype(float))[1], 0).astype(np.uint8)
    with np.errstate(divide="ignore", invalid="ignore"):
        log = np.log(pair / before) - np.log((word + 1) / size)
    code = np.where(pair > 0, np.clip((log - _LOWEST) / _STEP, 1, _CODES - 1), 0)
    return np.minimum(context, _CONTEXTS - 1), code.astype("<u2")


def _estimate(block: pa.Table, answers: pa.Table) -> pa.Table:
    row, word, pair = _tokens(block, answers.num_rows)  # one answer from each range
    answers = answers.sort_by("range")
    counts = np.concatenate([np.frombuffer(c.as_buffer(), "<u8" if wide.as_py() else "<u4").astype(np.int64)
                             for c, wide in zip(answers.column("counts"), answers.column("wide"))])
    n_tokens, n_words = (int(answers.column(c).to_numpy().sum()) for c in ("n_tokens", "n_words"))
    size = n_tokens + n_words + 1
    keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
    word_at, pair_at = at[:len(word)], at[len(word):]
    n_word, n_pair = counts[word_at], counts[pair_at]
    n_before = np.concatenate([[n_word[-1]], n_word[:-1]])  # the last token is an end, as is what stands before a text
    context, ratio = _ratio(n_pair, n_before, n_word, size)

    own_word, own_pair = _own(row, word_at, len(keys)), _own(row, pair_at, len(keys))
    first = np.append(True, row[1:] != row[:-1])
    own_before = np.where(first, 1, np.append(1, own_word[:-1]))
    trains = block.column("trains").to_numpy()
    held = trains[row]
    cells = np.zeros(0, np.int64)
    if held.any():
        c, r = _ratio((n_pair - own_pair)[held], (n_before - own_before)[held], (n_word - own_word)[held], size)
        cells = c.astype(np.int64) * (_COARSE + 1) + np.where(r > 0, 1 + r // (_CODES // _COARSE), 0)
    cell, times = np.unique(cells, return_counts=True)

    n = block.num_rows
    per_text = np.bincount(row, minlength=n)
    ends = np.cumsum(per_text)[:-1]
    base = np.bincount(row, weights=np.log10((n_word + 1) / size), minlength=n)
    found = [[{"cell": int(a), "n": int(b)} for a, b in zip(cell, times)]] + [[]] * (n - 1)
    return pa.table({
        "doc_id": block.column("doc_id"), "trains": block.column("trains"), "n_tokens": pa.array(per_text),
        "n_known": pa.array(np.bincount(row[n_word > 0], minlength=n)),
        "train_tokens": pa.array(np.full(n, n_tokens)), "base_score": pa.array(base),
        "contexts": pa.array([c.tobytes() for c in np.split(context, ends)], pa.binary()),
        "ratios": pa.array([r.tobytes() for r in np.split(ratio, ends)], pa.binary()),
        "held_out_counts": pa.array(found, pa.list_(pa.struct([("cell", pa.int32()), ("n", pa.int64())])))})


def mixture_weights(cells: dict[int, int], rounds: int = 200) -> np.ndarray:
    """Weight of the pair's estimate for each class of context counts, by expectation-maximisation.

    ``cells`` holds how many held-out tokens have each class of context and
    ratio of the two estimates. A class without tokens has weight 0.
    """
    n = np.zeros((_CONTEXTS, _COARSE + 1))
    for cell, times in cells.items():
        n[divmod(cell, _COARSE + 1)] = times
    middle = _LOWEST + (np.arange(_COARSE) + 0.5) * (_CODES // _COARSE) * _STEP
    ratio = np.concatenate([[0.0], np.exp(middle)])
    total = n.sum(axis=1)
    weight = np.where(total > 0, 0.5, 0.0)[:, None]
    for _ in range(rounds):
        share = weight * ratio / (weight * ratio + 1 - weight)
        weight = ((n * share).sum(axis=1) / np.maximum(total, 1))[:, None]
    weight[0] = 0
    return np.minimum(weight[:, 0], 0.999)


def score_texts(docs: DataFrame, trains: F.Column) -> DataFrame:
    """Each row's log10 probability under a model of the rows for which ``trains`` holds.

    Takes ``doc_id`` (whole numbers) and ``text``; others are ignored. Words
    are runs of anything but ASCII white space, with A-Z as a-z; each text has
    an end as its last token. Returns ``doc_id``, ``trains``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (all training
    tokens), ``base_score`` (by counts of single words alone) and ``score``.
    Null texts count as empty and have one token. An empty table gives an
    empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(trains, F.lit(False)).alias("trains"))
    size = docs.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    ranges = 1 << (int(blocks) - 1).bit_length()
    placed = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    answers = (placed.groupBy("block").applyInArrow(_ask(ranges), "block long, range long, keys binary, counts binary")
               .groupBy("range").applyInArrow(_answer, "block long, range long, counts binary, wide boolean, "
                                                       "n_tokens long, n_words long"))
    estimates = stored(placed.groupBy("block").cogroup(answers.groupBy("block"))
                       .applyInArrow(_estimate, _ESTIMATES), "estimates")
    cells = {r[0]: r[1] for r in estimates.select(F.explode("held_out_counts").alias("c"))
             .groupBy("c.cell").agg(F.sum("c.n")).collect()}  # a fixed number of cells at most
    weight = mixture_weights(cells)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gained = []
            for contexts, ratios in zip(batch.column("contexts"), batch.column("ratios")):
                own = weight[np.frombuffer(contexts.as_buffer(), np.uint8)]
                code = np.frombuffer(ratios.as_buffer(), "<u2")
                ratio = np.where(code > 0, np.exp(_LOWEST + (code + 0.5) * _STEP), 0)
                gained.append(np.log10(own * ratio + 1 - own).sum())
            score = batch.column("base_score").to_numpy() + np.array(gained)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(score, pa.float64())],
                                             names=[*batch.schema.names[:-2], "score"])

    return estimates.drop("held_out_counts").mapInArrow(score, _ESTIMATES.split(" contexts")[0] + " score double")


def language_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; a seventh of them, picked by doc_id, is not learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(read_documents(spark, base_dir), ~held_out)
    return scored.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
