"""License notices in texts made up for the test."""

from __future__ import annotations

import re

from recurra.llm.licenses import MARKS, NOTICES, Template, license_blocks

TEXTS = [
    None, "", " ...", "CC BY", "cc-by 4.0, then CC\nBY again", "ccc by", "All Rights\tReserved. all rights", "GNU General Public License",
    "under the MIT license, released", "Released under the MIT License.", "released under the BSD license",
    "é all rights reserved é " * 40, "worK for all", "Permission is hereby granted, for free, to any person "
    "obtaining a copy of this software and the documentation files",
]


def words_of(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, templates):
    words, found = words_of(text), []
    for t in templates:
        sequence = t.text.split()
        different = set(sequence)
        for k in range(len(words)):
            block = words[k:k + len(sequence)]
            held = len(different & set(block))
            if words[k] in different and 100 * held >= t.percent * len(different) and (
                    not t.in_order or block == sequence):
                found.append((t.label, k, held))
    return len(words), sorted(found)


def test_blocks_equal_a_scan_of_every_run_of_words(spark):
    docs = spark.createDataFrame([(i, t, "mine", 0) for i, t in enumerate(TEXTS + TEXTS[3:5])],
                                 "id int, text string, words string, n_words int")
    for templates in (MARKS + NOTICES, [Template("loose", "copy of this software for free", 60)]):
        rows = license_blocks(docs, templates).collect()
        assert len(rows) == docs.count() and rows[0].words == "mine"
        for r in rows:
            assert (r.n_words, sorted((b.label, b.first_word, b.held) for b in r.blocks)) == expected(r.text, templates)


def test_no_documents(spark):
    assert license_blocks(spark.createDataFrame([], "text string"), MARKS).collect() == []


def test_plan_stays_in_the_jvm(spark):
    plan = license_blocks(spark.createDataFrame([("x",)], "text string"), MARKS)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
