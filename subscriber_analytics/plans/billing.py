"""Billing and payment reports.

Bills are aggregated by subscription before they meet the subscription, customer or
plan tables, so a subscription with many bills is collapsed map-side and the joins carry
one row per subscription rather than one per bill. Plan names are folded on the plan
table (see ``operators.names``), never on the bills.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_total, final_amount, is_value, month_of
from ..operators.names import customer_ids, customer_names, fold_names
from ..operators.running import running_total, stretch_of
from ..sources.tables import Tables
from .common import bills_with_final, completed_payments

# Reconciliation notes of the billing summary.
NOTE_FULLY_PAID = "✓ Fully Paid"
NOTE_PENDING = "⧗ Pending Payment"
NOTE_CHECK = "⚠ Check Status"


def _paid_per_bill(t: Tables) -> DataFrame:
    """Sum of amount_paid over each bill's distinct completed payment rows."""
    return (
        completed_payments(t.payment, "billing_id", "amount_paid")
        .groupBy("billing_id")
        .agg(as_total(F.sum("amount_paid")).alias("paid"))
    )


def revenue_by_city(t: Tables) -> DataFrame:
    """Bill count and summed final amount per customer city (case/accent-folded)."""
    per_sub = t.billing.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("bills"), F.sum(final_amount()).alias("revenue")
    )
    per_customer = (
        per_sub.join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
        .groupBy("customer_id")
        .agg(F.sum("bills").alias("bills"), F.sum("revenue").alias("revenue"))
    )
    cities = fold_names(t.geo_location, "location_id", "city")
    customer_cities = (
        t.customer_profile.select("customer_id", "location_id")
        .join(cities, "location_id")
        .select("customer_id", "name_group", "display_name")
        .distinct()
    )
    return (
        per_customer.join(customer_cities, "customer_id")
        .groupBy("name_group")
        .agg(
            F.min("display_name").alias("city"),
            F.sum("bills").cast("bigint").alias("bills"),
            as_total(F.sum("revenue")).alias("revenue"),
        )
        .drop("name_group")
    )


REVENUE_BY_CITY_SQL = """
WITH loc AS (
  SELECT location_id, lower(strip_accents(city)) AS k, city FROM geo_location
), grp AS (
  SELECT k, min(city) AS city FROM loc GROUP BY k
), cust_city AS (
  SELECT DISTINCT c.customer_id, l.k
  FROM customer_profile c JOIN loc l ON c.location_id = l.location_id
), b AS (
  SELECT b.billing_id, coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) AS fa, s.customer_id
  FROM billing b JOIN subscription s ON b.subscription_id = s.subscription_id
)
SELECT g.city, count(DISTINCT b.billing_id) AS bills, sum(b.fa) AS revenue
FROM b JOIN cust_city cc ON b.customer_id = cc.customer_id
JOIN grp g ON g.k IS NOT DISTINCT FROM cc.k
GROUP BY cc.k, g.city
"""


def monthly_revenue_by_plan(t: Tables) -> DataFrame:
    """Bill count and summed final amount per plan_id and month of billing_period_start."""
    per_sub = t.billing.groupBy("subscription_id", month_of("billing_period_start").alias("month")).agg(
        F.count(F.lit(1)).alias("bills"), F.sum(final_amount()).alias("revenue")
    )
    plans = t.subscription.select("subscription_id", "plan_id").join(
        t.service_plan.select("plan_id"), "plan_id", "left_semi"
    )
    return (
        per_sub.join(plans, "subscription_id")
        .groupBy("plan_id", "month")
        .agg(F.sum("bills").cast("bigint").alias("bills"), as_total(F.sum("revenue")).alias("revenue"))
    )


MONTHLY_REVENUE_BY_PLAN_SQL = """
SELECT s.plan_id, strftime(b.billing_period_start, '%Y-%m') AS month, count(*) AS bills,
       sum(coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0)) AS revenue
FROM billing b JOIN subscription s ON b.subscription_id = s.subscription_id
JOIN service_plan p ON p.plan_id = s.plan_id
GROUP BY 1, 2
"""


def monthly_billed_vs_collected(t: Tables) -> DataFrame:
    """Per month: final amounts billed by issue date against completed payments collected."""
    billed = t.billing.groupBy(month_of("issue_date").alias("month")).agg(F.sum(final_amount()).alias("billed"))
    collected = (
        completed_payments(t.payment, "billing_id", "payment_date", "amount_paid")
        .filter(F.col("payment_date").isNotNull())
        .join(t.billing.select("billing_id"), "billing_id", "left_semi")
        .groupBy(month_of("payment_date").alias("month"))
        .agg(F.sum("amount_paid").alias("collected"))
    )
    zero = F.lit(0)
    return billed.join(collected, "month", "full").select(
        "month",
        as_total(F.coalesce("billed", zero)).alias("billed"),
        as_total(F.coalesce("collected", zero)).alias("collected"),
    )


MONTHLY_BILLED_VS_COLLECTED_SQL = """
WITH billed AS (
  SELECT strftime(issue_date, '%Y-%m') AS month,
         sum(coalesce(total_amount, 0) - coalesce(discount_amount, 0)) AS billed
  FROM billing GROUP BY 1
), pay AS (
  SELECT DISTINCT * FROM payment
  WHERE lower(trim(payment_status)) = 'completed' AND payment_date IS NOT NULL
    AND billing_id IN (SELECT billing_id FROM billing)
), collected AS (
  SELECT strftime(payment_date, '%Y-%m') AS month, sum(amount_paid) AS collected FROM pay GROUP BY 1
)
SELECT coalesce(b.month, c.month) AS month, coalesce(b.billed, 0) AS billed, coalesce(c.collected, 0) AS collected
FROM billed b FULL OUTER JOIN collected c ON b.month = c.month
"""


def outstanding_balance_per_bill(t: Tables) -> DataFrame:
    """Each bill's final amount, the amount paid by completed payments, and the balance."""
    bills = bills_with_final(t.billing, "billing_id")
    return (
        bills.join(_paid_per_bill(t), "billing_id", "left")
        .withColumn("paid", F.coalesce("paid", F.lit(0).cast("decimal(20,2)")))
        .select(
            "billing_id",
            "final_amount",
            "paid",
            (F.col("final_amount") - F.col("paid")).cast("decimal(21,2)").alias("balance"),
        )
    )


OUTSTANDING_BALANCE_PER_BILL_SQL = """
WITH paid AS (
  SELECT billing_id, sum(amount_paid) AS paid
  FROM (SELECT DISTINCT * FROM payment WHERE lower(trim(payment_status)) = 'completed')
  GROUP BY billing_id
)
SELECT b.billing_id, coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) AS final_amount,
       coalesce(p.paid, 0) AS paid,
       coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) - coalesce(p.paid, 0) AS balance
FROM billing b LEFT JOIN paid p ON b.billing_id = p.billing_id
"""


def overdue_bills(t: Tables, as_of: date | str = "2025-06-15") -> DataFrame:
    """Unpaid bills due before ``as_of``, with their customer and days overdue."""
    day = F.to_date(F.lit(str(as_of)))
    bills = t.billing.filter(is_value("status", "unpaid") & (F.col("due_date") < day))
    return bills.join(t.subscription.select("subscription_id", "customer_id"), "subscription_id").select(
        "billing_id",
        "subscription_id",
        "customer_id",
        "due_date",
        F.datediff(day, F.col("due_date")).alias("days_overdue"),
        final_amount().alias("final_amount"),
    )


OVERDUE_BILLS_SQL = """
SELECT b.billing_id, b.subscription_id, s.customer_id, b.due_date,
       CAST(DATE '2025-06-15' - b.due_date AS INTEGER) AS days_overdue,
       coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) AS final_amount
FROM billing b JOIN subscription s ON b.subscription_id = s.subscription_id
WHERE lower(trim(b.status)) = 'unpaid' AND b.due_date < DATE '2025-06-15'
"""


def overpaid_bills(t: Tables) -> DataFrame:
    """Bills whose distinct completed payments add up to more than the final amount."""
    return (
        bills_with_final(t.billing, "billing_id")
        .join(_paid_per_bill(t), "billing_id")
        .filter(F.col("paid") > F.col("final_amount"))
        .select(
            "billing_id",
            "final_amount",
            "paid",
            (F.col("paid") - F.col("final_amount")).cast("decimal(21,2)").alias("excess"),
        )
    )


OVERPAID_BILLS_SQL = """
WITH paid AS (
  SELECT billing_id, sum(amount_paid) AS paid
  FROM (SELECT DISTINCT * FROM payment WHERE lower(trim(payment_status)) = 'completed')
  GROUP BY billing_id
), b AS (
  SELECT billing_id, coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS final_amount FROM billing
)
SELECT b.billing_id, b.final_amount, p.paid, p.paid - b.final_amount AS excess
FROM b JOIN paid p ON b.billing_id = p.billing_id
WHERE p.paid > b.final_amount
"""


def payment_status_by_month(t: Tables) -> DataFrame:
    """Payment count and amount per month of payment_date and normalised status."""
    return (
        t.payment.distinct()
        .groupBy(
            month_of("payment_date").alias("month"),
            F.lower(F.trim("payment_status")).alias("payment_status"),
        )
        .agg(F.count(F.lit(1)).alias("payments"), as_total(F.sum("amount_paid")).alias("amount"))
    )


PAYMENT_STATUS_BY_MONTH_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS month, lower(trim(payment_status)) AS payment_status,
       count(*) AS payments, sum(amount_paid) AS amount
FROM (SELECT DISTINCT * FROM payment)
GROUP BY 1, 2
"""


def bill_payment_status_conflicts(t: Tables) -> DataFrame:
    """Bills marked paid without a completed payment, or unpaid despite one."""
    completed = t.payment.filter(is_value("payment_status", "completed")).select("billing_id").distinct()
    flagged = t.billing.select("billing_id", "status").join(
        completed.withColumn("has_completed", F.lit(True)), "billing_id", "left"
    )
    has = F.coalesce(F.col("has_completed"), F.lit(False))
    rule = (
        F.when(is_value("status", "paid") & ~has, "paid_without_completed")
        .when(is_value("status", "unpaid") & has, "unpaid_with_completed")
    )
    return flagged.select("billing_id", rule.alias("rule")).filter(F.col("rule").isNotNull())


BILL_PAYMENT_STATUS_CONFLICTS_SQL = """
WITH c AS (
  SELECT DISTINCT billing_id FROM payment WHERE lower(trim(payment_status)) = 'completed'
)
SELECT b.billing_id,
       CASE WHEN lower(trim(b.status)) = 'paid' THEN 'paid_without_completed' ELSE 'unpaid_with_completed' END AS rule
FROM billing b LEFT JOIN c ON b.billing_id = c.billing_id
WHERE (lower(trim(b.status)) = 'paid' AND c.billing_id IS NULL)
   OR (lower(trim(b.status)) = 'unpaid' AND c.billing_id IS NOT NULL)
"""


def days_to_pay(t: Tables) -> DataFrame:
    """Calendar days from a bill's issue date to each of its completed payments."""
    return (
        completed_payments(t.payment, "billing_id", "payment_date")
        .join(t.billing.select("billing_id", "issue_date"), "billing_id")
        .select(
            "payment_id",
            "billing_id",
            F.datediff(F.to_date("payment_date"), F.col("issue_date")).alias("days_to_pay"),
        )
    )


DAYS_TO_PAY_SQL = """
SELECT p.payment_id, p.billing_id,
       CAST(CAST(p.payment_date AS DATE) - b.issue_date AS INTEGER) AS days_to_pay
FROM (SELECT DISTINCT * FROM payment WHERE lower(trim(payment_status)) = 'completed') p
JOIN billing b ON b.billing_id = p.billing_id
"""


def approx_days_to_pay_quantiles(
    t: Tables, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of days_to_pay (rank error about 1/accuracy)."""
    days = days_to_pay(t).filter(F.col("days_to_pay").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = days.agg(F.percentile_approx("days_to_pay", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "days")).select(
        F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("days").cast("int").alias("days")
    )


def top_plans_by_revenue(t: Tables, n: int = 5) -> DataFrame:
    """The n plan names (case/accent-folded) with the largest summed final amounts."""
    per_sub = t.billing.groupBy("subscription_id").agg(F.sum(final_amount()).alias("revenue"))
    per_plan = (
        per_sub.join(t.subscription.select("subscription_id", "plan_id"), "subscription_id")
        .groupBy("plan_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    names = fold_names(t.service_plan, "plan_id", "plan_name")
    return (
        per_plan.join(names, "plan_id")
        .groupBy("name_group")
        .agg(F.min("display_name").alias("plan_name"), as_total(F.sum("revenue")).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc(), F.col("plan_name").asc())
        .limit(n)
        .drop("name_group")
    )


TOP_PLANS_BY_REVENUE_SQL = """
WITH p AS (
  SELECT plan_id, lower(strip_accents(plan_name)) AS k, plan_name FROM service_plan
), g AS (SELECT k, min(plan_name) AS plan_name FROM p GROUP BY k)
SELECT g.plan_name, sum(coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0)) AS total_revenue
FROM billing b JOIN subscription s ON b.subscription_id = s.subscription_id
JOIN p ON p.plan_id = s.plan_id JOIN g ON g.k = p.k
GROUP BY g.k, g.plan_name
ORDER BY total_revenue DESC, g.plan_name ASC
LIMIT 5
"""


def latest_bills(t: Tables) -> DataFrame:
    """Per subscription, its bills with the latest billing_period_end, with the customer."""
    bills = bills_with_final(t.billing, "billing_id", "subscription_id", "billing_period_end")
    newest_first = Window.partitionBy("subscription_id").orderBy(F.col("billing_period_end").desc())
    return (
        bills.filter(F.col("billing_period_end").isNotNull())
        .withColumn("place", F.rank().over(newest_first))
        .filter("place = 1")
        .join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
        .join(customer_names(t.customer_profile), "customer_id")
        .select("customer_id", "full_name", "billing_id", "billing_period_end", "final_amount")
    )


LATEST_BILLS_SQL = """
WITH b AS (
  SELECT billing_id, subscription_id, billing_period_end,
         coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS final_amount,
         max(billing_period_end) OVER (PARTITION BY subscription_id) AS last_end
  FROM billing
), c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id)
SELECT c.customer_id, c.full_name, b.billing_id, b.billing_period_end, b.final_amount
FROM b JOIN subscription s ON s.subscription_id = b.subscription_id
JOIN c ON c.customer_id = s.customer_id
WHERE b.billing_period_end = b.last_end
"""


def above_average_customers(t: Tables) -> DataFrame:
    """Customers whose mean bill final amount is strictly above the mean over all bills.

    The comparison is exact: sum_c * n_all > sum_all * n_c, in decimals.
    """
    wide = "decimal(38,2)"
    overall = t.billing.agg(
        F.sum(final_amount()).cast(wide).alias("sum_all"), F.count(F.lit(1)).alias("n_all")
    )
    per_sub = t.billing.groupBy("subscription_id").agg(
        F.sum(final_amount()).alias("s"), F.count(F.lit(1)).alias("n")
    )
    per_customer = (
        per_sub.join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
        .groupBy("customer_id")
        .agg(F.sum("s").cast(wide).alias("s"), F.sum("n").alias("n"))
        .join(customer_ids(t.customer_profile), "customer_id", "left_semi")
    )
    # ``overall`` is a single row, so the cross join only attaches two constants.
    above = per_customer.crossJoin(overall).filter(
        F.col("s") * F.col("n_all") > F.col("sum_all") * F.col("n")
    )
    return (
        above.join(customer_names(t.customer_profile), "customer_id")
        .select("customer_id", "full_name", (F.col("s") / F.col("n")).cast("double").alias("avg_bill"))
        .orderBy(F.col("avg_bill").desc())
    )


ABOVE_AVERAGE_CUSTOMERS_SQL = """
WITH b AS (
  SELECT subscription_id, coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS fa FROM billing
), o AS (SELECT sum(fa) AS s_all, count(*) AS n_all FROM b),
c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id),
pc AS (
  SELECT s.customer_id, sum(b.fa) AS s, count(*) AS n
  FROM b JOIN subscription s ON s.subscription_id = b.subscription_id
  GROUP BY s.customer_id
)
SELECT pc.customer_id, c.full_name, CAST(pc.s AS DOUBLE) / pc.n AS avg_bill
FROM pc JOIN c ON c.customer_id = pc.customer_id, o
WHERE CAST(pc.s * 100 AS HUGEINT) * o.n_all > CAST(o.s_all * 100 AS HUGEINT) * pc.n
ORDER BY avg_bill DESC
"""


def customer_billing_summary(t: Tables, customer_id: int = 100000001) -> DataFrame:
    """Every bill of one customer's subscriptions with each payment and a reconciliation note."""
    subs = t.subscription.filter(F.col("customer_id") == F.lit(customer_id)).select("subscription_id", "customer_id")
    who = customer_names(t.customer_profile.filter(F.col("customer_id") == F.lit(customer_id)))
    bills = t.billing.join(subs, "subscription_id").join(who, "customer_id")
    payments = (
        t.payment.join(bills.select("billing_id"), "billing_id", "left_semi")
        .distinct()
        .select("billing_id", "payment_id", "payment_status", "payment_date", "amount_paid")
    )
    note = (
        F.when(is_value("status", "paid") & is_value("payment_status", "completed"), NOTE_FULLY_PAID)
        .when(is_value("status", "pending") & is_value("payment_status", "pending"), NOTE_PENDING)
        .otherwise(NOTE_CHECK)
    )
    return (
        bills.join(payments, "billing_id", "left")
        .select(
            "full_name",
            "subscription_id",
            "billing_id",
            "billing_period_start",
            "billing_period_end",
            "total_amount",
            "discount_amount",
            final_amount().alias("final_amount"),
            F.col("status").alias("billing_status"),
            "payment_id",
            "payment_status",
            "payment_date",
            "amount_paid",
            note.alias("billing_note"),
        )
        .orderBy(F.col("billing_period_start").desc())
    )


CUSTOMER_BILLING_SUMMARY_SQL = """
WITH c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile
           WHERE customer_id = 100000001 GROUP BY customer_id)
SELECT c.full_name, s.subscription_id, b.billing_id, b.billing_period_start, b.billing_period_end,
       b.total_amount, b.discount_amount,
       coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) AS final_amount,
       b.status AS billing_status, p.payment_id, p.payment_status, p.payment_date, p.amount_paid,
       CASE WHEN lower(trim(b.status)) = 'paid' AND lower(trim(p.payment_status)) = 'completed' THEN '✓ Fully Paid'
            WHEN lower(trim(b.status)) = 'pending' AND lower(trim(p.payment_status)) = 'pending' THEN '⧗ Pending Payment'
            ELSE '⚠ Check Status' END AS billing_note
FROM c JOIN subscription s ON s.customer_id = c.customer_id
JOIN billing b ON b.subscription_id = s.subscription_id
LEFT JOIN (SELECT DISTINCT * FROM payment) p ON p.billing_id = b.billing_id
ORDER BY b.billing_period_start DESC
"""


def customer_account_statement(t: Tables) -> DataFrame:
    """Every customer's bills and completed payments by date, with the balance owed after each.

    Entries without a date come last. On one date bills come before payments.
    """
    bills = t.billing.select(
        "billing_id", "subscription_id", "issue_date", final_amount().alias("amount")
    ).join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
    payments = completed_payments(t.payment, "payment_date", "amount_paid", "billing_id").join(
        bills.select("billing_id", "customer_id"), "billing_id"
    )
    entries = bills.select(
        "customer_id",
        F.lit("bill").alias("entry_type"),
        F.col("billing_id").alias("entry_id"),
        F.col("issue_date").alias("entry_date"),
        "amount",
    ).unionByName(
        payments.select(
            "customer_id",
            F.lit("payment").alias("entry_type"),
            F.col("payment_id").alias("entry_id"),
            F.to_date("payment_date").alias("entry_date"),
            (-F.col("amount_paid")).cast("decimal(11,2)").alias("amount"),
        )
    )
    # Ids only follow the dates, so entries of one date form one stretch.
    order = [F.col("entry_date").asc_nulls_last(), "entry_type", "entry_id"]
    balanced = running_total(entries, "customer_id", stretch_of(F.col("entry_date"), F.lit(0)), order, "amount", "balance")
    return balanced.select(*entries.columns, F.col("balance").cast("decimal(21,2)").alias("balance"))


CUSTOMER_ACCOUNT_STATEMENT_SQL = """
WITH b AS (
  SELECT s.customer_id, b.billing_id, b.issue_date, coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0) AS amount
  FROM billing b JOIN subscription s ON s.subscription_id = b.subscription_id
), e AS (
  SELECT customer_id, 'bill' AS entry_type, billing_id AS entry_id, issue_date AS entry_date, amount FROM b
  UNION ALL
  SELECT b.customer_id, 'payment', p.payment_id, CAST(p.payment_date AS DATE), -p.amount_paid
  FROM (SELECT DISTINCT * FROM payment) p JOIN b ON b.billing_id = p.billing_id
  WHERE lower(trim(p.payment_status)) = 'completed'
)
SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_date NULLS LAST, entry_type, entry_id
                            ROWS UNBOUNDED PRECEDING) AS balance
FROM e
"""
