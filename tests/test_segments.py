"""Handing out accounts one by one gives the same plan, and usage summaries may come in any order."""

from __future__ import annotations

import random
from recurra.sources import Tables
from recurra.streaming.feature_reach import FeatureReach, summarise, trailing_reach
from tests.helpers import spark_rows


def handed_out(books: dict[str, int], waiting: list[tuple[str, float]]):
    plan = []
    for customer, mrr in sorted(waiting, key=lambda c: (-c[1], c[0])):
        name = min(books, key=lambda m: (books[m], m), default=None)
        if name:
            books[name] += 1
        plan.append((customer, mrr, name, books.get(name)))
    return sorted(plan)


def test_feature_reach_from_several_runs(spark, sf0001, tmp_path):
    usage = Tables(spark, sf0001).raw("usage_events")
    want = spark_rows(trailing_reach(summarise(usage)))
    parts = usage.randomSplit([1.0, 2.0, 1.0], 4)
    reach = FeatureReach(spark, str(tmp_path / "usage"), str(tmp_path / "state"), files_per_batch=2)
    for part in reversed(parts):
        part.repartition(3).write.mode("append").parquet(str(tmp_path / "usage"))
        reach.update()
        reach.update()
    assert spark_rows(trailing_reach(reach.summaries())) == want
