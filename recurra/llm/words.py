"""Words of many texts at once, found and hashed on their UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A-Z count as a-z. All work is on numpy arrays over
a run of texts of bounded size, so a task's memory does not depend on how many
texts it reads.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_RUN_BYTES = 1 << 21
_TEXT_BITS = np.uint64(14)
_RUN_TEXTS = 1 << 14

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class _Powers:
    """Powers of an odd number modulo 2**64, computed as far as needed."""

    def __init__(self, base: np.uint64):
        self.base, self.values = base, np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, _RUN_BYTES + 1), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps, dtype=np.uint64)
        return self.values[:n]


_POWERS, _INVERSES = _Powers(_BASE), _Powers(_BASE_INVERSE)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after the other, and where each begins (and the last ends).

    Null counts as empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] \
        else np.zeros(0, np.uint8)
    return flat, at - at[0]


def runs(batch: pa.RecordBatch, text_column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about 2 MB of text; a longer text is a run of its own."""
    _, at = text_bytes(batch.column(text_column))
    begin = 0
    while begin < batch.num_rows:
        end = int(np.searchsorted(at, at[begin] + _RUN_BYTES, side="right")) - 1
        end = min(max(end, begin + 1), begin + _RUN_TEXTS, batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


@dataclass
class Words:
    """``text``: index of each word's text; ``value``: its hash; ``begin`` and ``end``: its bytes."""

    n_texts: int
    text: np.ndarray
    value: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    prefix: np.ndarray
    flat: np.ndarray

    def span_values(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of arbitrary byte spans, comparable with each other and with ``value``."""
        return mix((self.prefix[end] - self.prefix[begin]) * _INVERSES.upto(len(self.prefix))[begin])

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=self.n_texts)


def split_words(texts: pa.Array, between: bytes = b"") -> Words:
    """Find and hash the words of each text; the ASCII characters in ``between`` part words too."""
    flat, at = text_bytes(texts)
    n = len(flat)
    apart = _IS_SPACE.copy()
    apart[list(between)] = True
    is_word = np.zeros(n + 2, dtype=bool)
    is_word[1:-1] = ~apart[flat]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    begin = np.flatnonzero(is_word[1:] & (~is_word[:-1] | edge))
    end = np.flatnonzero(is_word[:-1] & (~is_word[1:] | edge))
    prefix = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[flat] * _POWERS.upto(n), out=prefix[1:])
    text = np.searchsorted(at, begin, side="right") - 1
    words = Words(len(texts), text, begin, begin, end, prefix, flat)
    words.value = words.span_values(begin, end)
    return words


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of ``size`` words, as (text index, hash), ordered by both.

    A text with fewer words gives its whole sequence as one run, a text
    without words none. Hashes have 50 significant bits. Takes at most 2**14
    texts, as :func:`runs` cuts them.
    """
    text, value = words.text, words.value
    per_text = words.counts()
    shift = np.uint64(0x2545F4914F6CDD1D)
    full = max(len(value) - size + 1, 0)
    inside = text[:full] == text[size - 1:size - 1 + full]
    joined = np.zeros(full, dtype=np.uint64)
    for k in range(size):
        joined = joined * shift + value[k:k + full]
    owner, joined = text[:full][inside], joined[inside]
    first = np.concatenate([[0], np.cumsum(per_text)[:-1]]) if len(per_text) else per_text
    short = np.flatnonzero((per_text > 0) & (per_text < size))
    whole = np.zeros(len(short), dtype=np.uint64)
    for k in range(size - 1):
        has = per_text[short] > k
        whole[has] = whole[has] * shift + value[first[short[has]] + k]
    owner = np.concatenate([owner, short]).astype(np.uint64)
    joined = mix(np.concatenate([joined, whole + per_text[short].astype(np.uint64)]))
    # One sort of plain integers orders by text, then by hash: the text's index takes the high bits.
    bits = _TEXT_BITS
    keys = np.sort((owner << (np.uint64(64) - bits)) | (joined >> bits))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), keys << bits
