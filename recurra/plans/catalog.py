"""Every report the library computes from the raw tables, by name.

Each value takes ``(spark, base_dir)`` and returns a lazy DataFrame; the
marts refresh job writes them all, and tests iterate over them.
"""

from __future__ import annotations

from recurra.plans import (
    backtest,
    billing,
    churn,
    drivers,
    engagement,
    faults,
    kpis,
    lifetimes,
    model,
    quality,
    recurring,
    retention,
    revenue,
    risk,
    segments,
)
from recurra.streaming import feature_reach, ingest, weekly_usage

REPORTS = {
    "mrr_by_start_month": revenue.mrr_by_start_month_job,
    "arr_snapshot": revenue.arr_snapshot_job,
    "mrr_by_tier": revenue.mrr_by_tier_job,
    "mrr_movement": revenue.mrr_movement_job,
    "net_new_mrr": revenue.net_new_mrr_job,
    "mrr_by_change_type": revenue.mrr_by_change_type_job,
    "reconcile_totals": billing.reconcile_totals_job,
    "monthly_revenue_gap": billing.monthly_revenue_gap_job,
    "collection_rate_trend": billing.collection_rate_trend_job,
    "payment_leakage": billing.payment_leakage_job,
    "revenue_lost_by_tier": billing.revenue_lost_by_tier_job,
    "dunning_recovery": billing.dunning_recovery_job,
    "payment_reconciliation": billing.payment_reconciliation_job,
    "days_sales_outstanding": billing.days_sales_outstanding_job,
    "customer_survival": lifetimes.customer_survival_job,
    "recurring_revenue_forecast": lifetimes.recurring_revenue_forecast_job,
    "customer_lifetime_value": lifetimes.customer_lifetime_value_job,
    "retention_decline_drivers": drivers.retention_decline_drivers_job,
    "riskiest_segments": segments.riskiest_segments_job,
    "csm_assignment_plan": segments.csm_assignment_plan_job,
    "churn_warning_backtest": backtest.churn_warning_backtest_job,
    "billing_schedule": billing.billing_schedule_job,
    "missing_invoices": billing.missing_invoices_job,
    "implied_discount": billing.implied_discount_job,
    "payment_failure_before_churn": billing.payment_failure_before_churn_job,
    "executive_kpis": kpis.executive_kpis_job,
    "logo_churn_by_tier": churn.logo_churn_by_tier_job,
    "revenue_churn_by_tier": churn.revenue_churn_by_tier_job,
    "churn_by_channel": churn.churn_by_channel_job,
    "support_vs_churn": churn.support_vs_churn_job,
    "effective_periods": recurring.effective_periods_job,
    "plan_change_matrix": recurring.plan_change_matrix_job,
    "revenue_concentration": recurring.revenue_concentration_job,
    "customer_month_mrr": recurring.customer_month_mrr_job,
    "mrr_trend": recurring.mrr_trend_job,
    "mrr_trend_overlap": recurring.mrr_trend_overlap_job,
    "mrr_bridge": recurring.mrr_bridge_job,
    "net_revenue_retention": recurring.net_revenue_retention_job,
    "gross_revenue_retention": recurring.gross_revenue_retention_job,
    "cohort_retention": recurring.cohort_retention_job,
    "current_arr_effective": recurring.current_arr_effective_job,
    "customer_status_as_of": retention.customer_status_as_of_job,
    "churn_by_industry": retention.churn_by_industry_job,
    "csm_impact": retention.csm_impact_job,
    "discount_retention": retention.discount_retention_job,
    "segment_cube": retention.segment_cube_job,
    "support_signal_churn": retention.support_signal_churn_job,
    "usage_before_churn": retention.usage_before_churn_job,
    "label_pre_cancellation": retention.label_pre_cancellation_job,
    "subscription_tenure": retention.subscription_tenure_job,
    "latest_subscription": retention.latest_subscription_job,
    "discount_leakage_by_channel": retention.discount_leakage_by_channel_job,
    "churn_propensity_rule": retention.churn_propensity_rule_job,
    "customer_health_profile": retention.customer_health_profile_job,
    "churn_prediction_model": model.churn_prediction_model_job,
    "usage_trend": risk.usage_trend_job,
    "ticket_signals": risk.ticket_signals_job,
    "failed_payment_customers": risk.failed_payment_customers_job,
    "at_risk_accounts": risk.at_risk_accounts_job,
    "weekly_action_list": risk.weekly_action_list_job,
    "csm_book_of_business": risk.csm_book_of_business_job,
    "ticket_priority_distribution": engagement.ticket_priority_distribution_job,
    "csat_trend_by_category": engagement.csat_trend_by_category_job,
    "feature_adoption": engagement.feature_adoption_job,
    "feature_adoption_approx": engagement.feature_adoption_approx_job,
    "resolution_hours_percentiles_approx": engagement.resolution_hours_percentiles_approx_job,
    "weekly_usage_spine": engagement.weekly_usage_spine_job,
    "weekly_usage_rollup": engagement.weekly_usage_rollup_job,
    "usage_arrival_lateness": engagement.usage_arrival_lateness_job,
    "clean_customers": quality.clean_customers_job,
    "clean_subscriptions": quality.clean_subscriptions_job,
    "clean_invoices": quality.clean_invoices_job,
    "clean_usage_events": quality.clean_usage_events_job,
    "clean_support_tickets": quality.clean_support_tickets_job,
    "quality_summary": quality.quality_summary_job,
    "table_row_counts": quality.table_row_counts_job,
    "sample_customers": faults.sample_customers_job,
}

# Jobs that stream the usage table and return their final tables.
STREAMS = {
    "streaming_weekly_usage": weekly_usage.streaming_weekly_usage_job,
    "incremental_usage_ingest": ingest.incremental_usage_ingest_job,
    "feature_reach_trailing_year": feature_reach.feature_reach_trailing_year_job,
}
