"""Subscription revenue and churn analytics on Spark.

The package turns five operational tables (customers, subscriptions, invoices,
usage_events, support_tickets) plus a plan price list into cleaned tables, a
data-quality log and business reports: recurring revenue, revenue movement,
retention and cohorts, billing reconciliation, churn diagnostics and ranked
at-risk accounts.

Every report is a pure function from DataFrames to a DataFrame, so Catalyst
plans the whole computation; ``*_job(spark, base_dir)`` wrappers read the
tables stored under a folder and call them.

Sub-packages:

* ``functions`` - column expressions (exact rounding, money parsing, text).
* ``sources``   - table schemas, readers and writers.
* ``operators`` - reusable table operators (cleaning checks, periods in force,
  calendars, repeatable sampling and fault injection).
* ``plans``     - the reports themselves.
* ``streaming`` - Structured Streaming jobs over usage reports.
"""

DEFAULT_AS_OF = "2025-12-31"
