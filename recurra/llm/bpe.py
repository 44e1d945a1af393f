"""Byte-level BPE encoding and decoding with a given table of ranks.

The merges of a byte-level BPE are compiled into a finite-state transducer
that reads a piece of text byte by byte and writes token ids.

For every prefix of a piece, the encoding of the prefix has one definite last
token: the one token that ends there, follows the encoding of what stands
before it, and may follow it. Two tokens may stand side by side exactly if
merging their bytes together gives the two back. So after some bytes only few
readings of the input are open: one for each earlier position from which the
bytes since then begin a token. A state is the set of open readings, each with
its place in the tree of tokens, its last token and the tokens not yet written.
Tokens that all readings share are written at once, so output lags input by no
more than the longest token. States and transitions are made when the input
first needs them.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from recurra.llm.storage import read_documents
from recurra.llm.words import runs

# How texts are cut into pieces before merging, as published with the rank files.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

_MAX_STATES = 200_000
_MAX_PIECES = 300_000


def read_ranks(content: bytes) -> list[bytes]:
    """Token bytes by id from a rank file: a base64 token and its id on each line."""
    pairs = [line.split() for line in content.splitlines() if line]
    tokens = [b""] * len(pairs)
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class Transducer:
    """Encodes pieces of text; built lazily, and forgotten when it grows past a fixed size."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[int] = [-1]
        for i, token in enumerate(tokens):
            node = 0
            for byte in token:
                after = self.children[node].get(byte)
                if after is None:
                    after = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = after
            self.token_at[node] = i
        self.parts = [self._parts(token) for token in tokens]
        self.reachable = [parts != (-1, -1) for parts in self.parts]
        self._reset()

    def _reset(self) -> None:
        self.states: dict[tuple, int] = {}
        self.steps: list[dict[int, tuple[int, tuple[int, ...]]]] = []
        self.readings: list[tuple] = []
        self.follows: dict[tuple[int, int], bool] = {}
        self._state(((0, -1, ()),))

    def merged(self, piece: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first and leftmost among equals, until none is left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, 1 << 31) for a, b in zip(parts, parts[1:])]
            low = min(ranks)
            if low == 1 << 31:
                break
            i = ranks.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _parts(self, token: bytes) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        if len(token) == 1:
            return None
        own = self.rank.pop(token)
        parts = self.merged(token)
        self.rank[token] = own
        return (self.rank[parts[0]], self.rank[parts[1]]) if len(parts) == 2 else (-1, -1)

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two tokens.

        It does unless, at some time while the two are put together, the parts
        that then touch would merge with each other before anything else takes
        them up. Goes back in time, undoing the later of both sides' merges.
        """
        known = self.follows.get((left, right))
        if known is not None:
            return known
        tokens, parts, free = self.tokens, self.parts, True
        a, b, a_until, b_until = left, right, 1 << 31, 1 << 31
        while free:
            across = self.rank.get(tokens[a] + tokens[b])
            if across is not None and across < a_until and across <= b_until:
                free = False
            elif parts[a] and (not parts[b] or a > b):
                a_until, a = a, parts[a][1]
            elif parts[b]:
                b_until, b = b, parts[b][0]
            else:
                break
        self.follows[left, right] = free
        return free

    def _state(self, readings: tuple) -> int:
        number = self.states.get(readings)
        if number is None:
            number = self.states[readings] = len(self.steps)
            self.steps.append({})
            self.readings.append(readings)
        return number

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Make the transition of ``state`` on ``byte``: the next state and the tokens it writes."""
        after, ended = [], None
        for node, last, waiting in self.readings[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            after.append((node, last, waiting))
            token = self.token_at[node]
            if token >= 0 and ended is None and self.reachable[token] and (
                    last < 0 or self.may_follow(last, token)):
                ended = (0, token, waiting + (token,))
        if ended:
            after.append(ended)
        after = [r for r in after if r[0] == 0 or self.children[r[0]]]
        shared = os.path.commonprefix([waiting for _, _, waiting in after])
        n = len(shared)
        step = self._state(tuple((node, last, waiting[n:]) for node, last, waiting in after)), tuple(shared)
        self.steps[state][byte] = step
        return step

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        whole = self.rank.get(piece)
        if whole is not None:
            return [whole]
        if len(self.steps) > _MAX_STATES:
            self._reset()
        out: list[int] = []
        state, steps = 0, self.steps
        for byte in piece:
            step = steps[state].get(byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                out.extend(step[1])
        # The reading that ended a token with the last byte is the encoding.
        out.extend(next(waiting for node, _, waiting in self.readings[state] if node == 0))
        return out


class Encoder(dict):
    """Ids of whole texts. Maps each piece of text to the bytes of its ids (little-endian, 32 bits each)."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.transducer = Transducer(tokens)
        self.split = regex.compile(pattern).findall

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.transducer.encode(piece.encode()), dtype="<u4").tobytes()
        if len(self) < _MAX_PIECES:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.split(text)))


class Utf8Machine:
    """Characters from UTF-8 bytes as they arrive.

    Between two bytes it knows how many more the character needs, which ones may come next, and
    the bits so far. Bytes that can't belong to any character give U+FFFD.
    """

    #: First bytes of longer characters: (first, last, bytes to come, and the range of the next one).
    LEADS = [(0xC2, 0xDF, 1, 0x80, 0xBF), (0xE0, 0xE0, 2, 0xA0, 0xBF), (0xE1, 0xEC, 2, 0x80, 0xBF),
             (0xED, 0xED, 2, 0x80, 0x9F), (0xEE, 0xEF, 2, 0x80, 0xBF), (0xF0, 0xF0, 3, 0x90, 0xBF),
             (0xF1, 0xF3, 3, 0x80, 0xBF), (0xF4, 0xF4, 3, 0x80, 0x8F)]

    def __init__(self):
        self.leads = {byte: (n, low, high) for first, last, n, low, high in self.LEADS for byte in range(first, last + 1)}
        self.missing, self.low, self.high, self.value = 0, 0, 0, 0

    def feed(self, data: bytes) -> str:
        """The characters that these bytes complete."""
        out = []
        for byte in data:
            if self.missing:
                if self.low <= byte <= self.high:
                    self.missing, self.low, self.high = self.missing - 1, 0x80, 0xBF
                    self.value = self.value << 6 | byte & 0x3F
                    if not self.missing:
                        out.append(chr(self.value))
                    continue
                out.append("\uFFFD")
                self.missing = 0
            if byte < 0x80:
                out.append(chr(byte))
            elif byte in self.leads:
                self.missing, self.low, self.high = self.leads[byte]
                self.value = byte & 0x3F >> self.missing
            else:
                out.append("\uFFFD")
        return "".join(out)

    def end(self) -> str:
        """What is left of a character that never came to its end."""
        left, self.missing = "\uFFFD" if self.missing else "", 0
        return left


class Decoder:
    """Bytes and text of token ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.texts: list[str | None] = []
        machine = Utf8Machine()
        for token in tokens:
            text = machine.feed(token) + machine.end()
            self.texts.append(None if "\uFFFD" in text else text)
        self.partial = np.array([text is None for text in self.texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def characters(self, ids: Iterator[int]) -> Iterator[str]:
        """Text as the ids arrive: each id gives the characters that it completes.

        A character split over several tokens comes out with its last byte.
        """
        machine = Utf8Machine()
        for i in ids:
            yield machine.feed(self.tokens[i])
        yield machine.end()

    def text(self, ids: bytes) -> str:
        """The whole text of some ids.

        Between characters, a token of whole characters leaves the machine where it was. So only
        tokens with a part of one pass through it, and those after them up to the character's end.
        """
        numbers = np.frombuffer(ids, dtype="<u4")
        parts, found, machine, done = np.flatnonzero(self.partial[numbers]).tolist(), [], Utf8Machine(), 0
        numbers = numbers.tolist()
        for part in parts:
            if part < done:
                continue
            found += map(self.texts.__getitem__, numbers[done:part])
            done = part
            while done == part or machine.missing and done < len(numbers):
                found.append(machine.feed(self.tokens[numbers[done]]))
                done += 1
        found += map(self.texts.__getitem__, numbers[done:])
        return "".join(found) + machine.end()


def encode_documents(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN,
                     text_column: str = "text") -> DataFrame:
    """Add column ``token_ids`` to each row: its text's ids as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Every other column passes through; one
    that is already named ``token_ids`` is replaced. Strings that name special
    tokens are ordinary text. ``ranks`` is the content of a rank file.
    """
    docs = docs.drop("token_ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks), pattern)
        for batch in batches:
            for run in runs(batch, text_column):
                ids = [encoder.encode(text or "") for text in run.column(text_column).to_pylist()]
                yield pa.RecordBatch.from_arrays([*run.columns, pa.array(ids, pa.binary())],
                                                 names=[*run.schema.names, "token_ids"])

    return docs.mapInArrow(encode, _with(docs, token_ids="binary"))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add column ``decoded`` with the bytes that each row's ``token_ids`` stand for.

    Null ``token_ids`` count as none. Every other column passes through.
    """
    encoded = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(read_ranks(ranks))
        for batch in batches:
            decoded = [decoder.decode(ids or b"") for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, _with(encoded, decoded="binary"))


def _with(df: DataFrame, **more: str) -> str:
    columns = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in df.schema.fields]
    return ", ".join([*columns, *(f"`{name}` {kind}" for name, kind in more.items())])


def token_digests_job(spark: SparkSession, base_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return token counts and digests of both.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(read_ranks(ranks))
        decoder = Decoder(encoder.transducer.tokens)
        for batch in batches:
            for run in runs(batch, "text"):
                ids = [encoder.encode(text or "") for text in run.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [run.column("doc_id"), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                     pa.array([hashlib.sha256(decoder.text(x).encode()).hexdigest() for x in ids])],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_documents(spark, base_dir).select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
