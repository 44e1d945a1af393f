"""Repair of chat conversations whose turns are missing, repeated, empty, cut off or out of turn.

A sound conversation may open with a system turn, and then alternates between user and
assistant, ending with the assistant. Repair keeps, re-roles or deletes each turn, and
inserts turns, at the least total cost.

It is found by parsing intervals of turns. After any turn a conversation is in one of four
states, and the grammar has a symbol for each pair of them: ``(p, q)`` derives whatever
leads from state p to q. All rules are of the form ``(p, q) -> (p, r) (r, q)``, so a span's
cells follow from those of its two halves, wherever it is cut. Inserted turns enter by a
closure on the cells of single turns. Spans are combined bottom-up by length, first within
the ordered pieces into which Spark cuts the turns, then over the pieces, so no task needs
a whole conversation's texts, however long it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.storage import stored

#: What edits cost, by the letter that stands for them: keep, re-role, delete, insert. Keeping or
#: re-roling a turn that is cut off costs more.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
CUT_OFF = 3

_START, _SYSTEM, _USER, _ASSISTANT = _STATES = range(4)
#: What a turn of each role leads to, by the state before it.
_STEPS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_SOUND = {"su", "ua", "au"}
_BLANKS = r"\x20\x09-\x0D"

#: A span's cells: for each pair of states the cheapest (cost, edits), ties by edits; or None.
Cells = tuple[tuple[tuple[int, str] | None, ...], ...]
_SPAN = 8


def _product(left: Cells, right: Cells) -> Cells:
    """Cells of two spans, one after the other."""
    out = []
    for row in left:
        reached = [(r, cell) for r, cell in enumerate(row) if cell]
        out.append(tuple(min(((cell[0] + then[0], cell[1] + then[1]) for r, cell in reached
                              if (then := right[r][q])), default=None) for q in _STATES))
    return tuple(out)


def _cells(options: list[tuple[int, int, int, str]]) -> Cells:
    """Cells from single edits, given as (state before, state after, cost, letter)."""
    return tuple(tuple(min(((cost, edit) for a, b, cost, edit in options if (a, b) == (p, q)), default=None)
                       for q in _STATES) for p in _STATES)


_NOTHING = _cells([(p, p, 0, "") for p in _STATES])
_INSERT = _cells([(p, p, 0, "") for p in _STATES]
                 + [(p, q, COSTS["I"], "I") for role in "ua" for p, q in _STEPS[role].items()])
#: Two inserted turns in a row are the most that can help, as a third leads where the first did.
_INSERTS = _product(_INSERT, _INSERT)


@lru_cache(maxsize=None)
def _turn(symbol: str) -> Cells:
    """Cells of one turn after any inserted ones.

    ``symbol`` is the role's initial (``x`` if it is none of the three), upper case if the
    turn is cut off, or ``d`` if it must go.
    """
    options = [(p, p, COSTS["D"], "D") for p in _STATES]
    if symbol != "d":
        more = CUT_OFF if symbol.isupper() else 0
        options += [(p, q, COSTS["K"] + more, "K") for p, q in _STEPS.get(symbol.lower(), {}).items()]
        options += [(p, q, COSTS["R"] + more, "R") for role in "ua" for p, q in _STEPS[role].items()]
    return _product(_INSERTS, _cells(options))


@lru_cache(maxsize=1 << 16)
def _short_span(symbols: str) -> Cells:
    """Cells of a few turns; the same ones occur in many conversations."""
    half = len(symbols) // 2
    return _product(_short_span(symbols[:half]), _short_span(symbols[half:])) if half else _turn(symbols)


class Spans:
    """Cells of a growing run of turns, kept as spans of falling length and joined when two are equally long."""

    def __init__(self):
        self.symbols, self.done = "", []

    def add(self, symbol: str) -> None:
        self.symbols += symbol
        if len(self.symbols) == _SPAN:
            cells, size = _short_span(self.symbols), 1
            while self.done and self.done[-1][1] == size:
                cells, size = _product(self.done.pop()[0], cells), 2 * size
            self.done.append((cells, size))
            self.symbols = ""

    def cells(self) -> Cells:
        cells = _short_span(self.symbols) if self.symbols else _NOTHING
        for earlier, _ in reversed(self.done):
            cells = _product(earlier, cells)
        return cells


def cheapest_edits(cells: Cells) -> tuple[int, str]:
    """The least cost of a sound (or empty) conversation, and its edits in order."""
    ended = _product(cells, _INSERTS)[_START]
    return min(ended[q] for q in (_START, _ASSISTANT) if ended[q])


_PIECE = pa.schema([
    ("conv_id", pa.int64()), ("piece", pa.int64()), ("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string())),
    ("first_role", pa.string()), ("last_role", pa.string()), ("first_turn", pa.int64()), ("last_turn", pa.int64()),
    ("turns", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()),
    ("illegal", pa.int64())])
_FAULTS = ("blank", "duplicate", "truncated")


def _flat(cells: Cells, part: int) -> list:
    return [cell[part] if cell else None for row in cells for cell in row]


def _parse_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse runs of turns of one conversation and one piece, which come in order."""
    key, piece, spans, done = None, {}, None, []

    def close() -> None:
        if piece:
            cells = spans.cells()
            done.append(piece | {"costs": _flat(cells, 0), "edits": _flat(cells, 1)})
    for batch in batches:
        for conv_id, number, turn, role, symbol, fault in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "piece", "turn", "initial", "symbol", "fault"))):
            if (conv_id, number) != key:
                close()
                key, spans = (conv_id, number), Spans()
                piece = {"conv_id": conv_id, "piece": number, "first_role": role, "last_role": None,
                         "first_turn": turn, "last_turn": None, "turns": 0, "illegal": 0, **dict.fromkeys(_FAULTS, 0)}
            spans.add(symbol)
            if fault:
                piece[fault] += 1
            if piece["last_role"] is not None and piece["last_role"] + role not in _SOUND:
                piece["illegal"] += 1
            if turn is not None and turn != piece["last_turn"]:
                piece["first_turn"] = turn if piece["last_turn"] is None else piece["first_turn"]
                piece["turns"] += 1
                piece["last_turn"] = turn
            piece["last_role"] = role
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_PIECE)
            done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=_PIECE)


_AUDIT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), *((f, pa.int64()) for f in _FAULTS),
                    ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine each conversation's pieces, which come in order, into its audit."""
    whole, cells, done = None, _NOTHING, []

    def close() -> None:
        if whole:
            cost, edits = cheapest_edits(cells)
            seen = whole["turns"] > 0
            gaps = whole["last_turn"] - whole["first_turn"] + 1 - whole["turns"] if seen else 0
            done.append({c: whole[c] for c in ("conv_id", *_FAULTS, "illegal")}
                        | {"gaps": gaps, "cost": cost, "audit": edits})
    for batch in batches:
        for piece in batch.to_pylist():
            pairs = [None if c is None else (c, e) for c, e in zip(piece["costs"], piece["edits"])]
            own = tuple(tuple(pairs[4 * p:4 * p + 4]) for p in _STATES)
            if not whole or whole["conv_id"] != piece["conv_id"]:
                close()
                whole, cells = piece, (own[_START], *_NOTHING[1:])
                continue
            cells = (_product((cells[_START],), own)[0], *_NOTHING[1:])
            whole["illegal"] += piece["illegal"] + (whole["last_role"] + piece["first_role"] not in _SOUND)
            whole["last_role"] = piece["last_role"]
            for fault in _FAULTS:
                whole[fault] += piece[fault]
            if piece["turns"]:
                whole["turns"] += piece["turns"] - (whole["turns"] > 0 and whole["last_turn"] == piece["first_turn"])
                whole["first_turn"] = piece["first_turn"] if whole["last_turn"] is None else whole["first_turn"]
                whole["last_turn"] = piece["last_turn"]
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_AUDIT)
            done.clear()
    close()
    if done:
        yield pa.RecordBatch.from_pylist(done, schema=_AUDIT)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int64(): "bigint", pa.string(): "string"}
    return ", ".join(f"{f.name} " + (f"array<{names[f.type.value_type]}>" if pa.types.is_list(f.type)
                                     else names[f.type]) for f in schema)


def _in_order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def _readable(turns: DataFrame) -> DataFrame:
    """The columns in use, without nulls but in ``turn``; equal texts have equal digests."""
    text = F.coalesce("text", F.lit(""))
    return turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("digest"))


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has conv_id (long), turn (long), role and text. A conversation's rows count in
    order of turn, nulls first; ties by role, then by a hash of the text. Null roles and texts
    count as empty. Rows with a null conv_id belong to no conversation.

    Returns, per conv_id: ``gaps``, the turn numbers missing between the smallest and the
    largest; how many turns have ``blank`` text, or else are ``duplicate`` (role and text were there before),
    or else are ``truncated`` (don't end in one of ``.!?``); ``illegal``, neighbours whose roles can't follow each
    other; ``cost``; and ``audit``, a letter per edit: K keeps, R re-roles, D deletes, I inserts. Of equally
    cheap repairs it is the first by alphabet.
    """
    text = F.col("text")
    slim = _readable(turns).select(
        "conv_id", "turn", "role", "digest", (~text.rlike(f"[^{_BLANKS}]")).alias("is_blank"),
        (~text.rlike(rf"[.!?][{_BLANKS}]*\z")).alias("is_cut"))
    # Row numbers rise with the order, and their high bits tell the partition: that is a piece.
    ordered = stored(slim.repartitionByRange("conv_id", F.col("turn").asc_nulls_first(), "role")
                     .sortWithinPartitions("conv_id", *_in_order())
                     .withColumn("at", F.monotonically_increasing_id()), "turns")
    firsts = ordered.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(1).alias("new"))
    fault = F.when(F.col("is_blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("is_cut"), "truncated")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known))
              .otherwise(known))
    marked = (ordered.join(firsts, "at", "left").withColumn("fault", fault)
              .select("conv_id", F.shiftright("at", 33).alias("piece"), "at", "turn", initial.alias("initial"),
                      symbol.alias("symbol"), "fault"))
    pieces = (marked.repartition("piece").sortWithinPartitions("piece", "at")
              .mapInArrow(_parse_pieces, _ddl(_PIECE)))
    return (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(_join_pieces, _ddl(_AUDIT)))


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit the turns of each conversation, which follow its audit in order."""
    edits, at, state = "", 0, _START

    def emit(out: list, conv_id: int, edit: str, role: str | None, text: str) -> None:
        nonlocal state
        initial = role[:1] if role is not None else "a" if state == _USER else "u"
        state = _STEPS[initial][state]
        out.append((conv_id, edit, {"u": "user", "a": "assistant"}[initial] if role is None else role, text))

    def inserted(out: list, conv_id: int) -> None:
        nonlocal at
        while edits[at:at + 1] == "I":
            emit(out, conv_id, "I", None, "")
            at += 1
    conv = None
    for batch in batches:
        out: list = []
        for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "audit", "role", "text"))):
            if audit is not None:
                conv, edits, at, state = conv_id, audit, 0, _START
                inserted(out, conv)
                continue
            edit = edits[at]
            at += 1
            if edit != "D":
                emit(out, conv_id, edit, role if edit == "K" else None, text)
            inserted(out, conv_id)
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), _REPAIRED.types)], schema=_REPAIRED)


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, edit, role and text.

    Each conversation's turns are neighbours in one partition and in order, which also holds
    for what :func:`conversation_digests` reads.
    """
    nothing = F.lit(None).cast("string")
    edits = audits.select("conv_id", "audit", F.lit(None).cast("bigint").alias("turn"), nothing.alias("role"),
                          nothing.alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _readable(turns).select("conv_id", nothing.alias("audit"), "turn", "role", "text", "digest")
    return (edits.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_in_order())
            .mapInArrow(_apply_edits, _ddl(_REPAIRED)))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, state, done = None, None, []
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if state is None or conv_id != conv:
                if state:
                    done.append({"conv_id": conv, "sha256": state.hexdigest()})
                conv, state = conv_id, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(f"{role}:{text}".encode())
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=schema)
            done.clear()
    if state:
        yield pa.RecordBatch.from_pylist([{"conv_id": conv, "sha256": state.hexdigest()}], schema=schema)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation's ``role:text`` lines; empty conversations have no row."""
    return repaired.mapInArrow(_digest, "conv_id bigint, sha256 string")
