"""Fingerprints of documents from prefix polynomial hashes.

A text's characters, each replaced by a random number, are the
coefficients of a polynomial. An array of its partial sums modulo a prime gives
the hash of any span by one subtraction and one multiplication, so any two
spans can be compared without reading them again, and the longest common
extension from two positions is found by binary search over its length. Two
primes make a chance match of different spans unlikely: modulo a power of two,
some texts would collide whatever the polynomial's argument.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.words import mix

SPAN, BINS = 8, 64
_EMPTY = 0xFFFF
#: Primes below 2**31, so that products fit into 64 bits, each with the argument of its polynomial.
_FIELDS = [((1 << 31) - 1, 1_103_515_245), ((1 << 31) - 19, 1_664_525_013)]


class _Powers:
    """Powers of a number modulo a prime, computed as far as needed."""

    def __init__(self, base: int, prime: int):
        self.base, self.prime, self.values = base, prime, np.ones(1, np.int64)

    def upto(self, n: int) -> np.ndarray:
        while len(self.values) < n:
            step = pow(self.base, len(self.values), self.prime)
            self.values = np.concatenate([self.values, self.values * step % self.prime])
        return self.values[:n]


_POWERS = [(prime, _Powers(base, prime), _Powers(pow(base, -1, prime), prime)) for prime, base in _FIELDS]


class PrefixHashes:
    """Hashes of all spans of one text, by code points."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        self.n = len(points)
        values = (mix(points + np.uint64(1)) >> np.uint64(33)).astype(np.int64)
        self.prefix = []
        for prime, powers, _ in _POWERS:
            sums = np.zeros(self.n + 1, np.int64)
            np.cumsum(values * powers.upto(self.n) % prime, out=sums[1:])
            self.prefix.append(sums % prime)

    def spans(self, begin, end) -> np.ndarray:
        """Hashes of the spans from ``begin`` up to ``end``; equal spans have equal hashes."""
        begin = np.atleast_1d(begin)
        one, two = ((sums[end] - sums[begin]) % prime * inverse.upto(self.n + 1)[begin] % prime
                    for sums, (prime, _, inverse) in zip(self.prefix, _POWERS))
        return (one << 31 | two).astype(np.uint64)

    def common_extension(self, other: PrefixHashes, here: int = 0, there: int = 0) -> int:
        """How many characters from ``here`` on equal those of ``other`` from ``there`` on."""
        low, high = 0, min(self.n - here, other.n - there)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(here, here + middle)[0] == other.spans(there, there + middle)[0]:
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> str:
        """Hash of the whole text, then the smallest hash of its spans in each of ``BINS`` classes, in hex.

        A text shorter than ``SPAN`` is its only span.
        """
        length = min(SPAN, self.n)
        begin = np.arange(self.n - length + 1 if self.n else 0)
        values = mix(self.spans(begin, begin + length)) if self.n else np.zeros(0, np.uint64)
        least = np.full(BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
        np.minimum.at(least, (values >> np.uint64(58)).astype(np.int64), values)
        short = np.where(least == np.iinfo(np.uint64).max, _EMPTY, mix(least) % np.uint64(_EMPTY)).astype(">u2")
        whole = mix(self.spans(0, self.n) + np.uint64(self.n)).astype(">u8")
        return whole.tobytes().hex() + short.tobytes().hex()


def fingerprint_documents(docs: DataFrame, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add column ``name`` with the fingerprint of each row's whole text.

    Equal texts have equal fingerprints, null counts as empty. Other columns
    pass through; one that is already called ``name`` is replaced.
    """
    docs = docs.drop(name)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_column)
            values = [PrefixHashes(texts[i].as_py() or "").fingerprint() for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.string())],
                                             names=[*batch.schema.names, name])

    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(sign, ", ".join([*columns, f"`{name}` string"]))


def likeness(one: str, two: str) -> F.Column:
    """Share of spans that two texts have in common, estimated from two fingerprint columns: 0 to 1.

    Equal fingerprints, two empty texts among them, are alike by 1.
    """
    def classes(name: str) -> F.Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda k: F.substring(F.col(name), 17 + 4 * k, 4))

    def of(pairs: F.Column, test) -> F.Column:
        return F.size(F.filter(pairs, test))

    pairs = F.arrays_zip(classes(one).alias("a"), classes(two).alias("b"))
    filled = of(pairs, lambda p: (p["a"] != "ffff") | (p["b"] != "ffff"))
    same = of(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != "ffff"))
    return F.when(F.col(one) == F.col(two), 1.0).when(filled == 0, 0.0).otherwise(same / filled)
