"""Periods in force: when each subscription row really applies.

A plan change writes a new row but leaves the old one ``Active`` with no end
date, so summing ``Active`` rows counts both plans. :func:`effective_periods`
ends every row at its own end date or at the customer's next row, whichever
comes first. Periods of one customer never overlap, which lets later steps
count rows instead of distinct customers.

A customer may hold a large share of all subscription rows, so no step sorts
one customer's rows in one task. Rows are ordered by start day, then
subscription id: within a (customer, start day) group the neighbours come
from aggregates and a window keyed by customer and day, and across days
from a window over each customer's distinct start days, whose length the
calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra import DEFAULT_AS_OF
from recurra.functions import as_date


def _start_days(rows: DataFrame, *last_values: str) -> DataFrame:
    """One row per customer and start day, with the day's first and last ids.

    ``_last`` holds ``last_values`` of the day's last row; ``_next_day`` and
    ``_prev_last`` are the customer's next start day and the previous day's
    ``_last``. The window runs over distinct days, at most one row per
    calendar day for any customer.
    """
    aggs = [F.min("subscription_id").alias("_first_id"), F.max("subscription_id").alias("_last_id")]
    if last_values:
        aggs.append(F.max_by(F.struct(*last_values), F.col("subscription_id")).alias("_last"))
    days = rows.groupBy("customer_id", "start_date").agg(*aggs)
    w = Window.partitionBy("customer_id").orderBy("start_date")
    extra = [F.lag("_last").over(w).alias("_prev_last")] if last_values else []
    return days.select("*", F.lead("start_date").over(w).alias("_next_day"), *extra)


def _with_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` joined to their (customer, start day) group; a null day matches a null day."""
    r, d = rows.alias("_r"), days.alias("_d")
    cond = (F.col("_r.customer_id") == F.col("_d.customer_id")) & \
        F.col("_r.start_date").eqNullSafe(F.col("_d.start_date"))
    return r.join(d, cond).select("_r.*", *[F.col(f"_d.{c}") for c in days.columns
                                            if c not in ("customer_id", "start_date")])


def effective_periods(subscriptions: DataFrame) -> DataFrame:
    """Add ``valid_from`` and ``valid_to`` to every row with a customer.

    ``valid_to`` is the earlier of ``end_date`` and the start of the
    customer's next row (ordered by start date, then subscription id); null
    means open. ``status`` is ignored. A row with ``valid_to <= valid_from``
    is never in force but is still listed.

    The next row of any but the day's last row starts on the same day; the
    day's last row is followed by the customer's next start day.
    """
    rows = subscriptions.where(F.col("customer_id").isNotNull())
    joined = _with_days(rows, _start_days(rows))
    next_start = F.when(F.col("subscription_id") < F.col("_last_id"), F.col("start_date")) \
        .otherwise(F.col("_next_day"))
    return joined.select(
        "subscription_id", "customer_id", "plan_tier", "mrr_amount",
        F.col("start_date").alias("valid_from"),
        F.least(F.col("end_date"), next_start).alias("valid_to"),
    )


def with_previous_row(subscriptions: DataFrame, *cols: str) -> DataFrame:
    """Rows with a customer, plus ``_prev_<col>`` from the customer's previous row.

    Rows are ordered by start date, then subscription id. The first row of a
    start day takes the previous day's last row; later rows of the day take
    the row before them through a window keyed by customer and start day.
    """
    rows = subscriptions.where(F.col("customer_id").isNotNull())
    joined = _with_days(rows, _start_days(rows, *cols))
    w = Window.partitionBy("customer_id", "start_date").orderBy("subscription_id")
    first_of_day = F.col("subscription_id") == F.col("_first_id")
    prev = [F.when(first_of_day, F.col(f"_prev_last.{c}")).otherwise(F.lag(c).over(w))
            .alias(f"_prev_{c}") for c in cols]
    return joined.select(*rows.columns, *prev)


def in_force(day: F.Column) -> F.Column:
    """Whether a period (``valid_from``, ``valid_to``) is in force on ``day``."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))


def in_force_on(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Periods in force on ``as_of``."""
    return effective_periods(subscriptions).where(in_force(as_date(as_of)))


def month_range(first: F.Column, last: F.Column) -> F.Column:
    """First days of the months from ``first``'s month through ``last``'s; empty if reversed."""
    a, b = F.trunc(first, "month"), F.trunc(last, "month")
    return F.when(b >= a, F.sequence(a, b, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>"))


def check_day(month_start: F.Column, as_of) -> F.Column:
    """The day a month is measured on: its last day, or ``as_of`` in ``as_of``'s month."""
    a = as_date(as_of)
    return F.when(month_start == F.trunc(a, "month"), a).otherwise(F.last_day(month_start))


def period_months(periods: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per period and month whose check day the period is in force on.

    Adds ``month_start`` (first day of the month). Months stop at ``as_of``'s
    month.
    """
    a = as_date(as_of)
    last = F.least(F.coalesce(F.col("valid_to"), a), a)
    exploded = periods.where(F.col("valid_from") <= a).select(
        "*", F.explode(month_range(F.col("valid_from"), last)).alias("month_start"))
    return exploded.where(in_force(check_day(F.col("month_start"), as_of)))


def customer_month_mrr(subscriptions: DataFrame, as_of=DEFAULT_AS_OF, *,
                       exact: bool = False) -> DataFrame:
    """Each customer's MRR on every month's check day, from periods in force.

    One row per customer and month with a period in force; ``mrr`` may be 0
    or negative. With ``exact`` the result keeps ``month_start`` and a
    decimal ``mrr`` for further arithmetic; otherwise ``month`` is
    ``'yyyy-MM'`` text and ``mrr`` a double.
    """
    months = period_months(effective_periods(subscriptions), as_of)
    agg = months.groupBy("customer_id", "month_start").agg(F.sum("mrr_amount").alias("mrr"))
    if exact:
        return agg
    return agg.select("customer_id", F.date_format("month_start", "yyyy-MM").alias("month"),
                      F.col("mrr").cast("double").alias("mrr"))


def paying_months(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer months with MRR above 0 (``customer_id``, ``month_start``, decimal ``mrr``)."""
    return customer_month_mrr(subscriptions, as_of, exact=True).where(F.col("mrr") > 0)
