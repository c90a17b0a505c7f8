"""The monthly bill run: one bill for every active subscription that has none for the month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_value, zero
from ..operators.ids import number_in_order
from ..schema import LONG, TABLES, TEXT
from ..sources.runlog import RunLog
from ..sources.tables import Tables

BILLS = TABLES["billing"].struct()
SET_ASIDE = T.StructType().add("subscription_id", LONG).add("reason", TEXT)
DAYS_TO_PAY = 9


def _next_month(month: date) -> date:
    return (month.replace(day=1) + timedelta(days=31)).replace(day=1)


def unbilled_subscriptions(t: Tables, billing: DataFrame, month: date) -> DataFrame:
    """(subscription_id, price, reason) of active subscriptions with no bill for the month.

    A subscription is due if it started by the month's end and no bill's period contains a
    day of the month. ``reason`` says why it can't be billed, or is NULL. A subscription that
    is delivered more than once is due once, on the plan with the smallest id.
    """
    first, last = F.lit(month.replace(day=1)), F.lit(_next_month(month) - timedelta(days=1))
    # A period that ends before it starts contains no day at all.
    start, end = F.col("billing_period_start"), F.col("billing_period_end")
    billed = billing.filter((start <= end) & (start <= last) & (end >= first)).select("subscription_id")
    due = (
        t.subscription.filter(is_value("status", "active") & (F.col("start_date") <= last) & F.col("subscription_id").isNotNull())
        .groupBy("subscription_id")
        .agg(F.min("plan_id").alias("plan_id"))
        .join(billed, "subscription_id", "left_anti")
    )
    plans = t.service_plan.groupBy("plan_id").agg(F.max("price").alias("price"), F.lit(True).alias("known"))
    return due.join(plans, "plan_id", "left").select("subscription_id", "price", _reason().alias("reason"))


def _reason() -> Column:
    return (
        F.when(F.col("known").isNull(), "unknown plan")
        .when(F.col("price").isNull(), "plan without a price")
        .when(F.col("price") <= 0, "price not above zero")
    )


def current_bills(stored: DataFrame, target: str) -> DataFrame:
    """The billing table as the latest committed run left it, or ``stored`` before any run."""
    run_id = RunLog(stored.sparkSession, target).latest_run()
    if run_id is None:
        return stored
    return stored.sparkSession.read.schema(BILLS).parquet(f"{target.rstrip('/')}/billing/run_id={run_id}")


def issue_monthly_bills(t: Tables, target: str, month: date) -> DataFrame:
    """Issue the bills of ``month`` and return those that this run issued.

    The run writes three tables to ``target`` and commits them together: ``issued``;
    ``set_aside``, the subscriptions that can't be billed, each with its reason; and
    ``billing``, every earlier bill unchanged plus the new ones. ``current_bills`` reads the
    latest committed table, from which the next run starts. A stopped run is therefore never
    seen and can be repeated, and a second run for the month issues nothing.
    """
    log = RunLog(t.spark, target)
    billing = current_bills(t.billing, target)
    due = unbilled_subscriptions(t, billing, month)
    highest = billing.agg(F.max("billing_id").alias("id")).first()["id"] or 0
    following = _next_month(month)
    bills = number_in_order(due.filter("reason IS NULL"), "subscription_id", "billing_id", start=highest).select(
        "billing_id",
        F.lit(month.replace(day=1)).alias("billing_period_start"),
        F.lit(following - timedelta(days=1)).alias("billing_period_end"),
        F.lit(following).alias("issue_date"),
        F.lit(following + timedelta(days=DAYS_TO_PAY)).alias("due_date"),
        zero().alias("discount_amount"),
        F.col("price").alias("total_amount"),
        F.lit("unpaid").alias("status"),
        "subscription_id",
    )
    run_id = log.write(
        f"{month:%Y-%m}",
        {
            "issued": bills,
            "set_aside": due.filter("reason IS NOT NULL").select("subscription_id", "reason"),
            "billing": billing.select(*BILLS.fieldNames()).unionByName(bills),
        },
    )
    return t.spark.read.schema(BILLS).parquet(f"{log.path}/issued/run_id={run_id}")


def subscriptions_set_aside(t: Tables, target: str, month: date) -> DataFrame:
    """(subscription_id, reason) of the subscriptions that the month's latest run couldn't bill."""
    return RunLog(t.spark, target).rows("set_aside", SET_ASIDE, f"{month:%Y-%m}")


JUNE_BILL_RUN_SQL = """
SELECT (SELECT max(billing_id) FROM billing) + row_number() OVER (ORDER BY s.subscription_id) AS billing_id,
       DATE '2025-06-01' AS billing_period_start, DATE '2025-06-30' AS billing_period_end,
       DATE '2025-07-01' AS issue_date, DATE '2025-07-10' AS due_date,
       0 AS discount_amount, p.price AS total_amount, 'unpaid' AS status, s.subscription_id
FROM subscription s JOIN service_plan p ON p.plan_id = s.plan_id
WHERE lower(trim(s.status)) = 'active' AND s.start_date <= DATE '2025-06-30' AND p.price > 0
  AND NOT EXISTS (
    SELECT 1 FROM billing b, generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY) d(day)
    WHERE b.subscription_id = s.subscription_id AND d.day BETWEEN b.billing_period_start AND b.billing_period_end)
"""
