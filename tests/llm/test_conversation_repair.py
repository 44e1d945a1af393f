"""Conversation repair against a cheapest-first search, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

import pytest

from recurra.llm import conversation_repair as cr

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string"


def follows(last, role):
    return last in {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}.get(role, ())


def cheapest(symbols):
    """Search edits in order of (cost, letters)."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(symbols) and last in ("", "a"):
            return cost, edits
        new = [r for r in "ua" if follows(last, r)]
        for r in new:
            heapq.heappush(heap, (cost + 3, edits + "I", i, r))
        if i < len(symbols):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last))
            role, more = symbols[i].lower(), 3 * symbols[i].isupper()
            if role != "d":
                for r in new:
                    heapq.heappush(heap, (cost + 3 + more, edits + "R", i + 1, r))
                if follows(last, role):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role))


def parsed(symbols):
    spans = cr.Spans()
    for s in symbols:
        spans.add(s)
    return cr.cheapest_edits(spans.cells())


def test_parse_finds_the_cheapest_edits():
    for n in range(4):
        for symbols in itertools.product("suaxSUAXd", repeat=n):
            assert parsed(symbols) == cheapest(symbols), symbols
    rng = random.Random(1)
    for n in (7, 8, 9, 16, 61, 200):
        symbols = rng.choices("suaxSUAXd", k=n)
        assert parsed(symbols) == cheapest(symbols)


TURNS = [
    (1, 0, "user", "Hi there.", ""), (1, 1, "assistant", "Hello!", ""),
    (2, 0, "system", "Be brief.", ""), (2, 2, "user", "Why", ""), (2, 3, "user", "Why?", ""), (2, 3, "user", "Why?", ""),
    (3, None, None, None, ""), (3, None, "user", " \t", ""),
    (4, 5, "tool", "42.", ""), (None, 1, "user", "Lost.", ""),
]


def repair(spark, rows):
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = cr.conversation_audits(turns)
    repaired = cr.repaired_turns(turns, audits)
    return ({r.conv_id: tuple(r)[1:] for r in audits.collect()}, repaired,
            {r.conv_id: r.sha256 for r in cr.conversation_digests(repaired).collect()})


def test_faults_edits_and_repaired_text(spark):
    audits, repaired, digests = repair(spark, TURNS)
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert audits == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 1, 2, *cheapest("sUud")),
                      3: (0, 2, 0, 0, 1, 8, "DD"), 4: (0, 0, 0, 0, 0, 4, "D")}
    assert set(digests) == {1, 2}
    assert digests[1] == hashlib.sha256(b"user:Hi there.\nassistant:Hello!").hexdigest()
    lines = "\n".join(f"{r.role}:{r.text}" for r in repaired.filter("conv_id = 2").collect())
    assert digests[2] == hashlib.sha256(lines.encode()).hexdigest()


@pytest.mark.parametrize("parts", [1, 7])
def test_a_long_conversation_is_parsed_in_pieces(spark, parts):
    rng = random.Random(5)
    rows = [(9, k, rng.choice(["user", "assistant", "system"]), f"Turn {k}" + rng.choice([".", ""]), "")
            for k in range(700)]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        audits, repaired, _ = repair(spark, rows)
        texts = [r.text for r in repaired.collect() if r.text]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    symbols = [r[2][0] if r[3].endswith(".") else r[2][0].upper() for r in rows]
    assert audits[9][-2:] == cheapest(symbols)
    assert audits[9][0] == 0
    assert texts == sorted(texts, key=lambda t: int(t.split()[1].strip(".")))


def test_no_turns(spark):
    assert repair(spark, [])[0] == {}
