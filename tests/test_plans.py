"""Physical plans stay JVM-side and pair-free; results do not depend on partitioning."""

from __future__ import annotations

import re

import pytest

from recurra.plans.catalog import REPORTS
from recurra.plans import retention
from recurra.sources import Tables
from tests.helpers import spark_rows

FORBIDDEN = {
    "Python UDF": r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas",
    "all pairs": r"CartesianProduct|BroadcastNestedLoopJoin",
}


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_python_udf_or_pairs(spark, sf0001, name):
    plan = REPORTS[name](spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for what, pattern in FORBIDDEN.items():
        assert not re.search(pattern, plan), f"{name} plan contains {what}"


def test_churn_by_segment_counts_each_customer_once(spark, sf0001):
    t = Tables(spark, sf0001)
    cust, subs = t.ordered("customers"), t.raw("subscriptions")
    total = retention.customer_status_as_of(cust, subs).where("status in ('active', 'churned')").count()
    by_band = retention.churn_by_segment(cust, subs, ["company_size_band"]).collect()
    assert sum(r.customers for r in by_band) == total


def _subscription_rows(spark):
    """Made-up subscriptions: same-day starts, a hot customer, ends before starts, no customer."""
    from datetime import date
    from decimal import Decimal
    rows = [
        ("s01", "c1", "Basic", Decimal("10.00"), date(2024, 1, 1), None),
        ("s03", "c1", "Pro", Decimal("30.00"), date(2024, 1, 1), date(2024, 6, 1)),
        ("s02", "c1", "Growth", Decimal("20.00"), date(2024, 1, 1), None),
        ("s04", "c1", "Basic", Decimal("12.00"), date(2024, 3, 1), date(2024, 2, 1)),
        ("s05", "c1", "Enterprise", Decimal("99.00"), date(2024, 9, 1), None),
        ("s06", "c2", "Pro", Decimal("30.00"), date(2023, 5, 5), date(2023, 12, 31)),
        ("s07", None, "Pro", Decimal("30.00"), date(2023, 5, 5), None),
        ("s08", "c3", "Basic", Decimal("-5.00"), date(2022, 2, 2), None),
        ("s09", "c3", "Pro", Decimal("25.00"), date(2022, 2, 2), date(2022, 2, 1)),
    ]
    # c4 holds many rows spread over a few days, to exercise several groups per day.
    rows += [(f"h{i:03d}", "c4", "Pro", Decimal(i), date(2024, 1 + i % 3, 1 + i % 5), None)
             for i in range(60)]
    schema = ("subscription_id string, customer_id string, plan_tier string, "
              "mrr_amount decimal(10,2), start_date date, end_date date")
    return spark.createDataFrame(rows, schema).repartition(4)


def test_effective_periods_equal_a_per_customer_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from recurra.operators.periods import effective_periods
    subs = _subscription_rows(spark)
    w = Window.partitionBy("customer_id").orderBy("start_date", "subscription_id")
    brute = subs.where("customer_id is not null").select(
        "subscription_id", "customer_id", "plan_tier", "mrr_amount",
        F.col("start_date").alias("valid_from"),
        F.least("end_date", F.lead("start_date").over(w)).alias("valid_to"))
    got = effective_periods(subs)
    assert got.columns == brute.columns
    assert spark_rows(got) == spark_rows(brute)


def test_previous_row_equals_a_per_customer_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from recurra.operators.periods import with_previous_row
    subs = _subscription_rows(spark)
    w = Window.partitionBy("customer_id").orderBy("start_date", "subscription_id")
    brute = subs.where("customer_id is not null").select(
        "*", F.lag("plan_tier").over(w).alias("_prev_plan_tier"),
        F.lag("mrr_amount").over(w).alias("_prev_mrr_amount"))
    got = with_previous_row(subs, "plan_tier", "mrr_amount")
    assert got.columns == brute.columns
    assert spark_rows(got) == spark_rows(brute)
