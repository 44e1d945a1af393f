"""Customer-level standing and churn by segment.

A customer is *active* on a date when one of its periods is in force, and
*churned* when none is but one has been in force and ended. Every segment
report here counts each customer once, using the attributes of its first
``customers`` row in input order; this fixes the row-level rates of
:mod:`recurra.plans.churn`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra import DEFAULT_AS_OF
from recurra.functions import as_date, mean_half_up, money, normalize_category, ratio_half_up
from recurra.operators.first_rows import (
    earliest_per_key,
    first_in_input_order,
    latest_per_key,
)
from recurra.operators.periods import effective_periods, in_force
from recurra.operators.skew import join_spread
from recurra.sources import Tables

def customer_status_as_of(customers: DataFrame, subscriptions: DataFrame,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each customer's standing on ``as_of``: ``active``, ``churned`` or ``none``.

    ``current_mrr`` sums the periods in force; ``churn_date`` is the latest
    end of an ended period when churned; ``first_start`` is the earliest
    start of any of its subscriptions.
    """
    a = as_date(as_of)
    live = in_force(a)
    ended = (F.col("valid_from") < F.col("valid_to")) & (F.col("valid_to") <= a)
    per_customer = effective_periods(subscriptions).groupBy("customer_id").agg(
        F.max(live).alias("_live"),
        F.sum(F.when(live, F.col("mrr_amount"))).alias("_mrr"),
        F.max(F.when(ended, F.col("valid_to"))).alias("_ended_at"),
        F.min("valid_from").alias("first_start"),
    )
    ids = customers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    joined = ids.join(per_customer, "customer_id", "left")
    status = (F.when(F.col("_live"), "active")
              .when(F.col("_ended_at").isNotNull(), "churned")
              .otherwise("none"))
    return joined.select(
        "customer_id",
        status.alias("status"),
        F.coalesce(F.col("_mrr"), F.lit(0)).cast("double").alias("current_mrr"),
        F.when(status == "churned", F.col("_ended_at")).alias("churn_date"),
        "first_start",
    )


def _subscribed(customers: DataFrame, subscriptions: DataFrame, as_of) -> DataFrame:
    """Customers that are active or churned, with their first-row attributes."""
    status = customer_status_as_of(customers, subscriptions, as_of).where(
        F.col("status").isin("active", "churned"))
    attrs = first_in_input_order(customers)
    return status.join(attrs, "customer_id")


def _rate(churned: str, total: str) -> F.Column:
    return ratio_half_up(F.col(churned), F.col(total))


def churn_by_segment(customers: DataFrame, subscriptions: DataFrame, dims: list[str | F.Column],
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned share of customers who ever subscribed, per value of ``dims``.

    ``dims`` are column names or expressions over the customer's first
    customers row. Each customer counts once: ``customers`` is every
    customer that is active or churned on ``as_of``, ``churned`` those
    churned.
    """
    base = _subscribed(customers, subscriptions, as_of)
    agg = base.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "churned").alias("churned"))
    keys = [c for c in agg.columns if c not in ("customers", "churned")]
    return agg.select(*keys, "customers", "churned", _rate("churned", "customers").alias("churn_pct"))


def churn_by_industry(customers: DataFrame, subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned share of customers who ever subscribed, per standardised industry.

    Industry text is trimmed and title-cased as cleaning does, so case and
    padding do not split an industry; missing industry is ``Unknown``.
    """
    industry = F.coalesce(normalize_category(F.col("industry")), F.lit("Unknown")).alias("industry")
    return churn_by_segment(customers, subscriptions, [industry], as_of)


def csm_impact(customers: DataFrame, subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn with and without a success manager per size band, and their ratio."""
    base = _subscribed(customers, subscriptions, as_of)
    has = F.col("assigned_csm").isNotNull()
    churned = F.col("status") == "churned"
    agg = base.groupBy("company_size_band").agg(
        F.count_if(has).alias("with_csm"),
        F.count_if(~has).alias("without_csm"),
        F.count_if(has & churned).alias("churned_with_csm"),
        F.count_if(~has & churned).alias("churned_without_csm"),
    )
    # (cw_o / n_o) / (cw / n) from exact counts; null when a side is empty or the rate with is 0.
    ratio = F.when(
        (F.col("with_csm") > 0) & (F.col("without_csm") > 0) & (F.col("churned_with_csm") > 0),
        (F.col("churned_without_csm").cast("double") * F.col("with_csm").cast("double"))
        / (F.col("without_csm").cast("double") * F.col("churned_with_csm").cast("double")),
    )
    return agg.select(
        "company_size_band", "with_csm", "without_csm", "churned_with_csm", "churned_without_csm",
        _rate("churned_with_csm", "with_csm").alias("churn_pct_with_csm"),
        _rate("churned_without_csm", "without_csm").alias("churn_pct_without_csm"),
        ratio.alias("churn_ratio"),
    )


def _first_plan_priced(subscriptions: DataFrame, plan_prices: DataFrame) -> DataFrame:
    """Each customer's first plan (earliest start, smallest id) with its list price."""
    first = earliest_per_key(subscriptions, "customer_id", "start_date", "subscription_id")
    prices = plan_prices.select("plan_tier", "list_price")
    return first.join(prices, "plan_tier", "left")


def discount_retention(customers: DataFrame, subscriptions: DataFrame, plan_prices: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churn and realised share of list price by channel and first-plan discount band."""
    base = _subscribed(customers, subscriptions, as_of)
    plans = _first_plan_priced(subscriptions, plan_prices).where(F.col("list_price").isNotNull())
    joined = base.join(plans.select("customer_id", "mrr_amount", "list_price"), "customer_id")
    mrr, price = F.col("mrr_amount"), F.col("list_price")
    # discount = max(0, 100 * (1 - mrr / price)), compared exactly on decimals.
    band = (F.when(mrr >= price, "none")
            .when((price - mrr) * 5 < price, "under_20")
            .otherwise("20_plus"))
    agg = joined.groupBy("acquisition_channel", band.alias("discount_band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "churned").alias("churned"),
        F.sum("mrr_amount").alias("_mrr"),
        F.sum("list_price").alias("_list"),
    )
    return agg.select(
        "acquisition_channel", "discount_band", "customers", "churned",
        _rate("churned", "customers").alias("churn_pct"),
        ratio_half_up(F.col("_mrr"), F.col("_list")).alias("realised_pct"),
    )


def segment_cube(customers: DataFrame, subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, churn and current MRR for every subset of band, channel and tier.

    ``grouping_level`` has bit 4 for size band, 2 for channel and 1 for plan
    tier set when that dimension is rolled up; 7 is the grand total.
    """
    base = _subscribed(customers, subscriptions, as_of)
    latest = latest_per_key(subscriptions, "customer_id", "start_date", "subscription_id").select(
        "customer_id", "plan_tier")
    joined = base.join(latest, "customer_id")
    agg = joined.cube("company_size_band", "acquisition_channel", "plan_tier").agg(
        F.grouping_id().alias("grouping_level"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "churned").alias("churned"),
        F.sum(F.col("current_mrr").cast("decimal(22,2)")).alias("_mrr"),
    )
    return agg.select(
        "company_size_band", "acquisition_channel", "plan_tier",
        F.col("grouping_level").cast("int"), "customers", "churned",
        _rate("churned", "customers").alias("churn_pct"),
        money(F.col("_mrr")).alias("current_mrr"),
    )


def support_signal_churn(support_tickets: DataFrame, customers: DataFrame, subscriptions: DataFrame,
                         as_of=DEFAULT_AS_OF, days: int = 60) -> DataFrame:
    """Churn rate with and without a bad-support signal before churn (or ``as_of``).

    The signal is two or more ``High``/``Urgent`` tickets and a mean
    satisfaction below 3 among tickets in (reference - ``days``, reference].
    """
    status = customer_status_as_of(customers, subscriptions, as_of).where(
        F.col("status").isin("active", "churned"))
    ref = status.select("customer_id", "status",
                        F.coalesce(F.col("churn_date"), as_date(as_of)).alias("_ref"))
    tickets = support_tickets.select("customer_id", "created_date", "priority", "csat_score")
    windowed = tickets.join(ref.select("customer_id", "_ref"), "customer_id").where(
        (F.col("created_date") > F.date_sub(F.col("_ref"), days)) & (F.col("created_date") <= F.col("_ref")))
    per_customer = windowed.groupBy("customer_id").agg(
        F.count_if(F.col("priority").isin("High", "Urgent")).alias("_high"),
        F.sum("csat_score").alias("_cs"), F.count("csat_score").alias("_cn"))
    signal = ((F.col("_high") >= 2) & (F.col("_cn") > 0) & (F.col("_cs") < F.col("_cn") * 3))
    flagged = ref.join(per_customer, "customer_id", "left").select(
        "customer_id", "status", F.coalesce(signal, F.lit(False)).alias("signal"))
    agg = flagged.groupBy("signal").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("status") == "churned").alias("churned"))
    return agg.select("signal", "customers", "churned", _rate("churned", "customers").alias("churn_pct"))


def usage_before_churn(usage_events: DataFrame, customers: DataFrame, subscriptions: DataFrame,
                       as_of=DEFAULT_AS_OF, weeks: int = 16) -> DataFrame:
    """Mean weekly logins and users of churned customers by whole weeks before churn."""
    churned = customer_status_as_of(customers, subscriptions, as_of).where(
        F.col("status") == "churned").select("customer_id", "churn_date")
    usage = usage_events.select("customer_id", "event_date", "login_count", "active_users_count")
    joined = join_spread(usage, churned, "customer_id", ["event_date", "login_count", "active_users_count"]).where(
        (F.col("event_date") <= F.col("churn_date"))
        & (F.col("event_date") > F.date_sub(F.col("churn_date"), 7 * weeks)))
    weeks_before = F.floor(F.datediff(F.col("churn_date"), F.col("event_date")) / 7).cast("int")
    agg = joined.groupBy(weeks_before.alias("weeks_before")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("events"),
        F.sum("login_count").alias("_ls"), F.count("login_count").alias("_ln"),
        F.sum("active_users_count").alias("_us"), F.count("active_users_count").alias("_un"),
    )
    return agg.select(
        "weeks_before", "customers", "events",
        mean_half_up(F.col("_ls"), F.col("_ln"), 2).alias("avg_logins"),
        mean_half_up(F.col("_us"), F.col("_un"), 2).alias("avg_active_users"),
    )


def label_pre_cancellation(usage_events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Days and weeks to cancellation for every usage row of a cancelling customer."""
    cancel = (
        subscriptions.where((F.col("status") == "Cancelled") & F.col("end_date").isNotNull()
                            & F.col("customer_id").isNotNull())
        .groupBy("customer_id").agg(F.max("end_date").alias("_cancel"))
    )
    usage = usage_events.select("event_id", "customer_id", "event_date")
    joined = join_spread(usage, cancel, "customer_id", ["event_id", "event_date"])
    days = F.datediff(F.col("_cancel"), F.col("event_date"))
    weeks = F.floor(days / 7).cast("int")
    return joined.select(
        "event_id", "customer_id", "event_date",
        days.cast("int").alias("days_to_cancel"),
        weeks.alias("weeks_to_cancel"),
        days.between(0, 60).alias("within_60_days"),
        weeks.between(0, 8).alias("within_8_weeks"),
    )


def subscription_tenure(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Tenure in days (to end or ``as_of``), and months and weeks of at least 1."""
    days = F.datediff(F.coalesce(F.col("end_date"), as_date(as_of)), F.col("start_date"))
    return subscriptions.select(
        "subscription_id", "customer_id",
        days.cast("int").alias("tenure_days"),
        F.greatest(F.lit(1), F.floor(days / 30)).cast("int").alias("tenure_months"),
        F.greatest(F.lit(1), F.floor(days / 7)).cast("int").alias("tenure_weeks"),
    )


def latest_subscription(subscriptions: DataFrame) -> DataFrame:
    """Each customer's most recently started row, ties by largest subscription id."""
    return latest_per_key(subscriptions, "customer_id", "start_date", "subscription_id")


def discount_leakage_by_channel(customers: DataFrame, subscriptions: DataFrame,
                                plan_prices: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """List price given away as discount per acquisition channel, over periods in force."""
    live = effective_periods(subscriptions).where(in_force(as_date(as_of)))
    priced = live.join(plan_prices.select("plan_tier", "list_price"), "plan_tier")
    channels = first_in_input_order(customers).select("customer_id", "acquisition_channel")
    joined = priced.join(channels, "customer_id")
    agg = joined.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.sum("list_price").alias("_list"), F.sum("mrr_amount").alias("_actual"))
    disc = F.col("_list") - F.col("_actual")
    return agg.select(
        "acquisition_channel", "subscriptions",
        money(F.col("_list")).alias("list_mrr"), money(F.col("_actual")).alias("actual_mrr"),
        money(disc).alias("discount_mrr"), ratio_half_up(disc, F.col("_list")).alias("discount_pct"),
    )


def churn_propensity_rule(customers: DataFrame, subscriptions: DataFrame,
                          plan_prices: DataFrame) -> DataFrame:
    """Rule-based churn score of each customer's first plan.

    Base 0.32, 0.20 or 0.14 for Starter, Growth or Enterprise; times 0.6 with
    a success manager; times 0.75 for ``Outbound Sales`` customers whose
    first-plan discount is at least 20%.
    """
    plans = _first_plan_priced(subscriptions, plan_prices)
    attrs = first_in_input_order(customers).select("customer_id", "assigned_csm", "acquisition_channel")
    joined = plans.join(attrs, "customer_id")
    mrr, price = F.col("mrr_amount"), F.col("list_price")
    discount = F.when(price.isNotNull(), F.greatest(
        F.lit(0.0), (price - mrr).cast("double") * 100.0 / price.cast("double")))
    base = (F.when(F.col("plan_tier") == "Starter", 0.32)
            .when(F.col("plan_tier") == "Growth", 0.20)
            .when(F.col("plan_tier") == "Enterprise", 0.14))
    score = (base
             * F.when(F.col("assigned_csm").isNotNull(), 0.6).otherwise(1.0)
             * F.when((F.col("acquisition_channel") == "Outbound Sales")
                      & price.isNotNull() & ((price - mrr) * 5 >= price), 0.75).otherwise(1.0))
    return joined.select("customer_id", "subscription_id", "plan_tier",
                         discount.alias("discount_pct"), score.alias("churn_score"))


def customer_health_profile(customers: DataFrame, subscriptions: DataFrame, usage_events: DataFrame,
                            support_tickets: DataFrame, invoices: DataFrame,
                            as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per customer with standing, tenure, usage, support and payment signals."""
    from recurra.plans.risk import failed_payment_customers, recent_usage, ticket_signals, usage_trend

    status = customer_status_as_of(customers, subscriptions, as_of)
    attrs = first_in_input_order(customers).select(
        "customer_id", "company_size_band", "acquisition_channel", "assigned_csm")
    failed = failed_payment_customers(invoices, subscriptions, as_of).withColumn("_failed", F.lit(True))
    joined = (
        status.join(attrs, "customer_id", "left")
        .join(usage_trend(recent_usage(usage_events, as_of), as_of), "customer_id", "left")
        .join(ticket_signals(support_tickets, as_of), "customer_id", "left")
        .join(failed, "customer_id", "left")
    )
    return joined.select(
        "customer_id", "company_size_band", "acquisition_channel", "assigned_csm",
        "status", "current_mrr", "churn_date",
        F.datediff(as_date(as_of), F.col("first_start")).cast("int").alias("tenure_days"),
        "recent_avg_logins", "prior_avg_logins",
        F.coalesce(F.col("tickets_last_60d"), F.lit(0)).cast("long").alias("tickets_last_60d"),
        F.coalesce(F.col("high_priority_tickets"), F.lit(0)).cast("long").alias("high_priority_tickets"),
        "avg_csat_last_60d",
        F.col("_failed").isNotNull().alias("failed_payment_90d"),
    )


def customer_status_as_of_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_status_as_of(t.raw("customers"), t.raw("subscriptions"), as_of)


def churn_by_industry_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return churn_by_industry(t.ordered("customers"), t.raw("subscriptions"), as_of)


def csm_impact_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return csm_impact(t.ordered("customers"), t.raw("subscriptions"), as_of)


def discount_retention_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return discount_retention(t.ordered("customers"), t.raw("subscriptions"), t.raw("plan_prices"), as_of)


def segment_cube_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return segment_cube(t.ordered("customers"), t.raw("subscriptions"), as_of)


def support_signal_churn_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return support_signal_churn(t.raw("support_tickets"), t.raw("customers"), t.raw("subscriptions"), as_of)


def usage_before_churn_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                           weeks: int = 16) -> DataFrame:
    t = Tables(spark, base_dir)
    return usage_before_churn(t.raw("usage_events"), t.raw("customers"), t.raw("subscriptions"),
                              as_of, weeks)


def label_pre_cancellation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return label_pre_cancellation(t.raw("usage_events"), t.raw("subscriptions"))


def subscription_tenure_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return subscription_tenure(Tables(spark, base_dir).raw("subscriptions"), as_of)


def latest_subscription_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_subscription(Tables(spark, base_dir).raw("subscriptions"))


def discount_leakage_by_channel_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return discount_leakage_by_channel(t.ordered("customers"), t.raw("subscriptions"),
                                       t.raw("plan_prices"), as_of)


def churn_propensity_rule_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return churn_propensity_rule(t.ordered("customers"), t.raw("subscriptions"), t.raw("plan_prices"))


def customer_health_profile_job(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = Tables(spark, base_dir)
    return customer_health_profile(t.ordered("customers"), t.raw("subscriptions"), t.raw("usage_events"),
                                   t.raw("support_tickets"), t.raw("invoices"), as_of)
