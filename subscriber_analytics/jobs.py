"""Entry points: every job as a function of (spark, folder).

``folder`` holds the delivered tables (``<folder>/<table>.parquet``). Parameters take
their documented defaults; call the functions in ``plans`` directly to choose others.
Jobs that write put their output in a new folder under the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from .functions.columns import is_value
from .plans import (
    billing,
    billing_run,
    churn,
    customers,
    integrity,
    ledger,
    load,
    network,
    privacy,
    promotions,
    referential,
    settlement,
    support,
    usage,
)
from .session import new_run_folder
from .sources.tables import Tables

AS_OF = "2025-06-15 12:00:00"
CUSTOMER = 100000001
BILL_MONTH = date(2025, 6, 1)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# Billing and payments


def payment_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return settlement.payment_allocation(_t(spark, folder))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.promotion_uplift(_t(spark, folder))


def element_load_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return network.element_load_anomalies(_t(spark, folder))


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return billing.revenue_by_city(_t(spark, folder))


def monthly_revenue_by_plan(spark: SparkSession, folder: str) -> DataFrame:
    return billing.monthly_revenue_by_plan(_t(spark, folder))


def monthly_billed_vs_collected(spark: SparkSession, folder: str) -> DataFrame:
    return billing.monthly_billed_vs_collected(_t(spark, folder))


def outstanding_balance_per_bill(spark: SparkSession, folder: str) -> DataFrame:
    return billing.outstanding_balance_per_bill(_t(spark, folder))


def customer_account_statement(spark: SparkSession, folder: str) -> DataFrame:
    return billing.customer_account_statement(_t(spark, folder))


def overdue_bills(spark: SparkSession, folder: str) -> DataFrame:
    return billing.overdue_bills(_t(spark, folder), as_of="2025-06-15")


def overpaid_bills(spark: SparkSession, folder: str) -> DataFrame:
    return billing.overpaid_bills(_t(spark, folder))


def payment_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return billing.payment_status_by_month(_t(spark, folder))


def bill_payment_status_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return billing.bill_payment_status_conflicts(_t(spark, folder))


def days_to_pay(spark: SparkSession, folder: str) -> DataFrame:
    return billing.days_to_pay(_t(spark, folder))


def approx_days_to_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return billing.approx_days_to_pay_quantiles(_t(spark, folder))


def top_plans_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return billing.top_plans_by_revenue(_t(spark, folder), n=5)


def latest_bills(spark: SparkSession, folder: str) -> DataFrame:
    return billing.latest_bills(_t(spark, folder))


def above_average_customers(spark: SparkSession, folder: str) -> DataFrame:
    return billing.above_average_customers(_t(spark, folder))


def customer_billing_summary(spark: SparkSession, folder: str) -> DataFrame:
    return billing.customer_billing_summary(_t(spark, folder), customer_id=CUSTOMER)


# Ledger


def transactions_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.transactions_by_type(_t(spark, folder))


def monthly_transaction_volume(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.monthly_transaction_volume(_t(spark, folder), as_of=AS_OF, months=3)


def top_customers_by_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.top_customers_by_transactions(_t(spark, folder), n=5)


def failed_transactions_with_support(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.failed_transactions_with_support(_t(spark, folder))


def customer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.customer_ledger(_t(spark, folder), customer_id=CUSTOMER)


# Support


def avg_resolution_hours(spark: SparkSession, folder: str) -> DataFrame:
    return support.avg_resolution_hours(_t(spark, folder))


def resolution_hours_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return support.resolution_hours_by_priority(_t(spark, folder))


def approx_resolution_hours_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return support.approx_resolution_hours_quantiles(_t(spark, folder))


def ticket_backlog_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    return support.ticket_backlog_by_priority(_t(spark, folder))


def monthly_ticket_volume(spark: SparkSession, folder: str) -> DataFrame:
    return support.monthly_ticket_volume(_t(spark, folder))


def active_elements_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return network.active_elements_by_city(_t(spark, folder))


def customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_upsert(_t(spark, folder))


def tickets_by_employee(spark: SparkSession, folder: str) -> DataFrame:
    return support.tickets_by_employee(_t(spark, folder))


# Customers and subscriptions


def customers_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customers_by_city(_t(spark, folder))


def inactive_customers_active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return customers.inactive_customers_active_subscriptions(_t(spark, folder))


def subscription_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return customers.subscription_churn_by_month(_t(spark, folder))


def customer_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_activity_summary(_t(spark, folder))


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_identity_clusters(_t(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_history(_t(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return churn.churn_risk(_t(spark, folder), as_of="2025-04-01")


# Promotions


def promotion_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.promotion_effectiveness(_t(spark, folder))


def promotion_uptake_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.promotion_uptake_by_month(_t(spark, folder))


def promotion_plan_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return promotions.promotion_plan_mismatch(_t(spark, folder))


# Usage


def active_plan_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.active_plan_usage(_t(spark, folder), *usage.MAY_2025)


def top_customers_by_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_customers_by_usage(_t(spark, folder), *usage.MAY_2025, n=5)


def plan_usage_totals(spark: SparkSession, folder: str) -> DataFrame:
    return usage.plan_usage_totals(_t(spark, folder))


def usage_by_part_of_day(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_by_part_of_day(_t(spark, folder))


def usage_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_by_weekday(_t(spark, folder))


def daily_usage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return usage.daily_usage_by_type(_t(spark, folder))


def plan_allowance_utilization(spark: SparkSession, folder: str) -> DataFrame:
    return usage.plan_allowance_utilization(_t(spark, folder))


def network_element_load(spark: SparkSession, folder: str) -> DataFrame:
    return usage.network_element_load(_t(spark, folder))


def top_network_elements(spark: SparkSession, folder: str) -> DataFrame:
    return usage.top_network_elements(_t(spark, folder), n=20)


def hourly_element_load(spark: SparkSession, folder: str) -> DataFrame:
    return usage.hourly_element_load(_t(spark, folder))


def subscriptions_without_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.subscriptions_without_usage(_t(spark, folder))


def usage_outside_subscription_dates(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_outside_subscription_dates(_t(spark, folder))


def usage_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_sessions(_t(spark, folder), gap_minutes=30)


def approx_daily_active_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return usage.approx_daily_active_subscriptions(_t(spark, folder))


def unbilled_usage(spark: SparkSession, folder: str) -> DataFrame:
    return usage.unbilled_usage(_t(spark, folder))


def usage_retention_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return usage.usage_retention_by_cohort(_t(spark, folder))


def home_to_element_traffic(spark: SparkSession, folder: str) -> DataFrame:
    return network.home_to_element_traffic(_t(spark, folder))


# Integrity


def audit_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_primary_keys(_t(spark, folder))


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_unique(_t(spark, folder))


def audit_required(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_required(_t(spark, folder))


def audit_domains(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_domains(_t(spark, folder))


def audit_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_amounts(_t(spark, folder))


def audit_date_order(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_date_order(_t(spark, folder))


def audit_emails(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_emails(_t(spark, folder))


def audit_types(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_types(_t(spark, folder))


def audit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_foreign_keys(_t(spark, folder))


def audit_staff_and_network(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.audit_staff_and_network(_t(spark, folder))


def integrity_report_all(spark: SparkSession, folder: str) -> DataFrame:
    return integrity.integrity_report_all(_t(spark, folder), new_run_folder(spark, "integrity_findings"))


# Referential changes


def _inactive_subscriptions(t: Tables) -> DataFrame:
    return t.subscription.filter(is_value("status", "inactive")).select("subscription_id")


def delete_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Which inactive subscriptions a bill or usage record keeps from being deleted."""
    t = _t(spark, folder)
    return referential.delete_blockers(t, "subscription", _inactive_subscriptions(t))


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Retire the inactive subscriptions that nothing restricts, with their promotion links."""
    t = _t(spark, folder)
    blocked = referential.delete_blockers(t, "subscription", _inactive_subscriptions(t)).select("subscription_id")
    request = _inactive_subscriptions(t).join(blocked, "subscription_id", "left_anti")
    return referential.cascade_delete(t, "subscription", request, new_run_folder(spark, "cascade_delete"))


def erase_former_customers(spark: SparkSession, folder: str) -> DataFrame:
    return privacy.erase_former_customers(_t(spark, folder), new_run_folder(spark, "erasure"), AS_OF)


# Loading


def monthly_bill_run(spark: SparkSession, folder: str) -> DataFrame:
    return billing_run.issue_monthly_bills(_t(spark, folder), new_run_folder(spark, "bill_run"), BILL_MONTH)


def derive_final_amount(spark: SparkSession, folder: str) -> DataFrame:
    return load.derive_final_amount(_t(spark, folder).billing)


def build_time_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return load.build_time_dimension(_t(spark, folder).time_dim)


def refresh_tables(spark: SparkSession, folder: str) -> DataFrame:
    return load.refresh_tables(spark, folder, new_run_folder(spark, "tables"))


def append_usage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return load.append_usage_snapshot(_t(spark, folder), new_run_folder(spark, "plan_usage_summary"), AS_OF)


def quarantine_invalid_usage(spark: SparkSession, folder: str) -> DataFrame:
    return load.quarantine_invalid_usage(_t(spark, folder), new_run_folder(spark, "usage_quarantine"))


def dedupe_usage_records(spark: SparkSession, folder: str) -> DataFrame:
    return load.dedupe_usage_records(_t(spark, folder).usage_data, new_run_folder(spark, "usage_clean"))


def full_reload_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    return load.full_reload_with_audit(spark, folder, new_run_folder(spark, "reload"), AS_OF)
