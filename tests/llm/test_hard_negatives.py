"""Hard negatives against a search that compares everything, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recurra.llm import hard_negatives as hn

SCHEMA = "id bigint, label bigint, vector array<bigint>"


def expected(rows, anchors, positives=5, negatives=10, low=30, high=90):
    out = []
    for a, a_label, a_vector in rows:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a_vector, v)), i, label) for i, label, v in rows)
        near = [(i, -s) for s, i, label in scored if label == a_label and i != a][:positives]
        for positive, score in near:
            fits = [(i, -s) for s, i, label in scored
                    if label != a_label and low * score <= 100 * -s <= high * score][:negatives]
            out += [(a, positive, k + 1, i, score, s) for k, (i, s) in enumerate(fits)]
    return sorted(out)


def mined(spark, rows, **options):
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") % 10 == 0, **options)
    return sorted(tuple(r) for r in found.collect())


@pytest.mark.parametrize("spread", [3, 40, 100_000_000])
def test_equals_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(hn, "_BUCKET_ROWS", 64)
    rng = np.random.default_rng(spread)
    centres = rng.normal(size=(6, 5))
    rows = [(i, int(i % 4), [int(x * spread) for x in centres[rng.integers(6)] + rng.normal(size=5) / 4])
            for i in range(400)]
    assert mined(spark, rows) == expected(rows, set(range(0, 400, 10)))


def test_ties_short_vectors_nulls_and_single_labels(spark):
    rows = [(0, 1, [2, 2]), (1, 1, [2, 2]), (2, 1, [2]), (3, 2, [1, 2]), (4, 2, [2, 1]), (5, 2, []), (10, 3, [1, 1])]
    odd = [(None, 1, [2, 2]), (6, None, [2, 2]), (7, 2, None), (8, 2, [1, None])]
    whole = [(i, label, v + [0] * (2 - len(v))) for i, label, v in rows]
    assert mined(spark, rows + odd) == expected(whole, {0, 10})
    assert mined(spark, []) == []


def test_buckets_rule_out_rows_by_their_coordinates():
    vectors = np.vstack([np.eye(8, dtype=np.int64)[k % 8] * 100 for k in range(800)])
    bucket = hn.buckets(np.arange(800), np.zeros(800), vectors)[0]
    found = bucket.candidates(np.eye(8)[:1], np.array([100.0]), np.array([9000.0]))[0]
    assert sorted(found) == list(range(0, 800, 8))
