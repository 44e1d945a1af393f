"""Joins with an account that holds most of the rows."""

from pyspark.sql import functions as F
from recurra.plans.retention import label_pre_cancellation


def broadcasts(frame):
    return "BroadcastExchange" in frame._jdf.queryExecution().executedPlan().toString()


def test_repeated_and_undated_usage_rows_are_all_labelled(spark):
    usage = spark.createDataFrame(
        [("e1", "a", "2025-03-01"), ("e1", "a", "2025-03-01"), (None, "a", None), ("e2", "b", "2025-03-01"),
         ("e3", None, "2025-03-01")], "event_id string, customer_id string, event_date string",
    ).withColumn("event_date", F.to_date("event_date"))
    subscriptions = spark.createDataFrame(
        [("a", "Cancelled", "2025-03-15"), ("a", "Cancelled", "2025-02-01"), ("b", "Active", None)],
        "customer_id string, status string, end_date string").withColumn("end_date", F.to_date("end_date"))
    got = label_pre_cancellation(usage, subscriptions).select("event_id", "days_to_cancel", "weeks_to_cancel").collect()
    assert sorted(map(tuple, got), key=str) == [("e1", 14, 2), ("e1", 14, 2), (None, None, None)]
