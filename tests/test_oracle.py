"""Every report and audit on the sf0.01 tables against a DuckDB statement of its result."""

import importlib

import pytest

from subscriber_analytics.sources.tables import Tables
from tests.helpers import canonical, rows_of

CASES = [
    ("billing", "revenue_by_city"),
    ("billing", "monthly_revenue_by_plan"),
    ("billing", "monthly_billed_vs_collected"),
    ("billing", "outstanding_balance_per_bill"),
    ("billing", "overdue_bills"),
    ("billing", "overpaid_bills"),
    ("billing", "payment_status_by_month"),
    ("billing", "bill_payment_status_conflicts"),
    ("billing", "days_to_pay"),
    ("billing", "top_plans_by_revenue"),
    ("billing", "latest_bills"),
    ("billing", "above_average_customers"),
    ("billing", "customer_billing_summary"),
    ("ledger", "transactions_by_type"),
    ("ledger", "monthly_transaction_volume"),
    ("ledger", "top_customers_by_transactions"),
    ("ledger", "failed_transactions_with_support"),
    ("ledger", "customer_ledger"),
    ("support", "avg_resolution_hours"),
    ("support", "resolution_hours_by_priority"),
    ("support", "ticket_backlog_by_priority"),
    ("support", "monthly_ticket_volume"),
    ("customers", "customers_by_city"),
    ("customers", "inactive_customers_active_subscriptions"),
    ("customers", "subscription_churn_by_month"),
    ("customers", "customer_activity_summary"),
    ("promotions", "promotion_uptake_by_month"),
    ("promotions", "promotion_plan_mismatch"),
    ("usage", "active_plan_usage"),
    ("usage", "top_customers_by_usage"),
    ("usage", "plan_usage_totals"),
    ("usage", "usage_by_part_of_day"),
    ("usage", "usage_by_weekday"),
    ("usage", "daily_usage_by_type"),
    ("usage", "plan_allowance_utilization"),
    ("usage", "network_element_load"),
    ("usage", "top_network_elements"),
    ("usage", "hourly_element_load"),
    ("usage", "subscriptions_without_usage"),
    ("usage", "usage_outside_subscription_dates"),
    ("usage", "usage_sessions"),
    ("billing", "customer_account_statement"),
    ("settlement", "payment_allocation"),
    ("network", "element_load_anomalies"),
    ("promotions", "promotion_uplift"),
    ("customers", "customer_history"),
    ("network", "home_to_element_traffic"),
    ("usage", "unbilled_usage"),
    ("usage", "usage_retention_by_cohort"),
    ("integrity", "audit_primary_keys"),
    ("integrity", "audit_unique"),
    ("integrity", "audit_required"),
    ("integrity", "audit_domains"),
    ("integrity", "audit_amounts"),
    ("integrity", "audit_date_order"),
    ("integrity", "audit_emails"),
    ("integrity", "audit_types"),
    ("integrity", "audit_foreign_keys"),
    ("integrity", "audit_staff_and_network"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_sql(spark, sf_dir, duck, module, name):
    mod = importlib.import_module(f"subscriber_analytics.plans.{module}")
    got = rows_of(getattr(mod, name)(Tables(spark, sf_dir)))
    expected = duck.sql(getattr(mod, f"{name.upper()}_SQL")).fetchall()
    assert got, "the report should return rows on the sample tables"
    assert canonical(got) == canonical(expected)


ORDERED = [
    ("billing", "top_plans_by_revenue", ["total_revenue"]),
    ("ledger", "transactions_by_type", ["total_amount"]),
    ("ledger", "monthly_transaction_volume", ["month"]),
    ("customers", "customers_by_city", ["num_customers"]),
    ("usage", "active_plan_usage", ["total_data_gb"]),
    ("billing", "customer_billing_summary", ["billing_period_start"]),
]


@pytest.mark.parametrize("module,name,keys", ORDERED, ids=[n for _, n, _ in ORDERED])
def test_descending_order(spark, sf_dir, module, name, keys):
    mod = importlib.import_module(f"subscriber_analytics.plans.{module}")
    rows = getattr(mod, name)(Tables(spark, sf_dir)).collect()
    values = [tuple(r[k] for k in keys) for r in rows]
    assert values == sorted(values, reverse=True)
