"""Customer and subscription reports, and the customer identity graph.

The customer profile may hold several rows per customer (restated records), so every
report counts distinct customer ids and attaches one name per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_total, final_amount, is_value, month_of, norm
from ..operators.graph import connected_components
from ..operators.names import customer_ids, fold_names
from ..sources.tables import Tables
from .common import completed_payments


def customers_by_city(t: Tables) -> DataFrame:
    """Distinct customers of any status per city (case/accent-folded), largest first."""
    cities = fold_names(t.geo_location, "location_id", "city")
    return (
        t.customer_profile.select("customer_id", "location_id")
        .join(cities, "location_id")
        .groupBy("name_group")
        .agg(F.min("display_name").alias("city"), F.count_distinct("customer_id").alias("num_customers"))
        .select("city", "num_customers")
        .orderBy(F.col("num_customers").desc())
    )


CUSTOMERS_BY_CITY_SQL = """
WITH loc AS (SELECT location_id, lower(strip_accents(city)) AS k, city FROM geo_location),
g AS (SELECT k, min(city) AS city FROM loc GROUP BY k)
SELECT g.city, count(DISTINCT c.customer_id) AS num_customers
FROM customer_profile c JOIN loc ON loc.location_id = c.location_id
JOIN g ON g.k IS NOT DISTINCT FROM loc.k
GROUP BY loc.k, g.city
ORDER BY num_customers DESC
"""


def inactive_customers_active_subscriptions(t: Tables) -> DataFrame:
    """Active subscriptions of customers whose rows say inactive and never active."""
    status = norm("status")
    inactive = (
        t.customer_profile.groupBy("customer_id")
        .agg(
            F.max((status == "inactive").cast("int")).alias("any_inactive"),
            F.max((status == "active").cast("int")).alias("any_active"),
        )
        .filter((F.col("any_inactive") == 1) & (F.coalesce(F.col("any_active"), F.lit(0)) == 0))
        .select("customer_id")
    )
    return (
        t.subscription.filter(is_value("status", "active"))
        .join(inactive, "customer_id", "left_semi")
        .select("subscription_id", "customer_id", "plan_id", "start_date", "end_date")
    )


INACTIVE_CUSTOMERS_ACTIVE_SUBSCRIPTIONS_SQL = """
WITH c AS (
  SELECT customer_id FROM customer_profile GROUP BY customer_id
  HAVING bool_or(lower(trim(status)) = 'inactive') AND NOT coalesce(bool_or(lower(trim(status)) = 'active'), false)
)
SELECT s.subscription_id, s.customer_id, s.plan_id, s.start_date, s.end_date
FROM subscription s JOIN c ON c.customer_id = s.customer_id
WHERE lower(trim(s.status)) = 'active'
"""


def subscription_churn_by_month(t: Tables) -> DataFrame:
    """Subscriptions starting and ending per month and plan, and the net change."""
    s = t.subscription
    events = s.select("plan_id", month_of("start_date").alias("month"), F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        s.select("plan_id", month_of("end_date").alias("month"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    )
    return (
        events.groupBy("plan_id", "month")
        .agg(F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends"))
        .withColumn("net", F.col("starts") - F.col("ends"))
    )


SUBSCRIPTION_CHURN_BY_MONTH_SQL = """
WITH e AS (
  SELECT plan_id, strftime(start_date, '%Y-%m') AS month, 1 AS s, 0 AS e FROM subscription
  UNION ALL
  SELECT plan_id, strftime(end_date, '%Y-%m') AS month, 0 AS s, 1 AS e FROM subscription
)
SELECT plan_id, month, sum(s) AS starts, sum(e) AS ends, sum(s) - sum(e) AS net FROM e GROUP BY 1, 2
"""


def customer_activity_summary(t: Tables) -> DataFrame:
    """One overview row per customer: subscriptions, bills, payments, ledger and tickets.

    Subscription, bill and ticket ids are unique in their tables, so rows are counted.
    """
    paid_per_bill = completed_payments(t.payment, "billing_id", "amount_paid").groupBy("billing_id").agg(
        F.sum("amount_paid").alias("paid")
    )
    per_sub_bills = (
        t.billing.select("billing_id", "subscription_id", final_amount().alias("fa"))
        .join(paid_per_bill, "billing_id", "left")
        .groupBy("subscription_id")
        .agg(
            F.count("billing_id").alias("bills"),
            F.sum("fa").alias("billed"),
            F.sum("paid").alias("paid"),
        )
    )
    per_customer_subs = (
        t.subscription.select("subscription_id", "customer_id", "status")
        .join(per_sub_bills, "subscription_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count("subscription_id").alias("subscriptions"),
            F.count_if(is_value("status", "active")).alias("active_subscriptions"),
            F.sum("bills").alias("bills"),
            F.sum("billed").alias("billed"),
            F.sum("paid").alias("paid"),
        )
    )
    ledger = t.ledger.groupBy("customer_id").agg(F.count(F.lit(1)).alias("transactions"))
    tickets = t.customer_support.groupBy("customer_id").agg(
        F.count("support_id").alias("tickets"),
        F.count_if(norm("status").isin("open", "in_progress")).alias("open_tickets"),
    )
    zero = F.lit(0)
    return (
        customer_ids(t.customer_profile)
        .join(per_customer_subs, "customer_id", "left")
        .join(ledger, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("subscriptions", zero).cast("bigint").alias("subscriptions"),
            F.coalesce("active_subscriptions", zero).cast("bigint").alias("active_subscriptions"),
            F.coalesce("bills", zero).cast("bigint").alias("bills"),
            as_total(F.coalesce("billed", zero)).alias("billed"),
            as_total(F.coalesce("paid", zero)).alias("paid"),
            F.coalesce("transactions", zero).cast("bigint").alias("transactions"),
            F.coalesce("tickets", zero).cast("bigint").alias("tickets"),
            F.coalesce("open_tickets", zero).cast("bigint").alias("open_tickets"),
        )
    )


CUSTOMER_ACTIVITY_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT customer_id FROM customer_profile),
paid AS (SELECT billing_id, sum(amount_paid) AS paid
         FROM (SELECT DISTINCT * FROM payment WHERE lower(trim(payment_status)) = 'completed') GROUP BY 1),
sb AS (SELECT b.subscription_id, count(DISTINCT b.billing_id) AS bills,
              sum(coalesce(b.total_amount, 0) - coalesce(b.discount_amount, 0)) AS billed, sum(p.paid) AS paid
       FROM billing b LEFT JOIN paid p ON p.billing_id = b.billing_id GROUP BY 1),
cs AS (SELECT s.customer_id, count(DISTINCT s.subscription_id) AS subscriptions,
              count(DISTINCT CASE WHEN lower(trim(s.status)) = 'active' THEN s.subscription_id END) AS active_subscriptions,
              sum(sb.bills) AS bills, sum(sb.billed) AS billed, sum(sb.paid) AS paid
       FROM subscription s LEFT JOIN sb ON sb.subscription_id = s.subscription_id GROUP BY 1),
l AS (SELECT customer_id, count(*) AS transactions FROM ledger GROUP BY 1),
tk AS (SELECT customer_id, count(DISTINCT support_id) AS tickets,
              count(DISTINCT CASE WHEN lower(trim(status)) IN ('open', 'in_progress') THEN support_id END) AS open_tickets
       FROM customer_support GROUP BY 1)
SELECT c.customer_id, coalesce(cs.subscriptions, 0) AS subscriptions,
       coalesce(cs.active_subscriptions, 0) AS active_subscriptions, coalesce(cs.bills, 0) AS bills,
       coalesce(cs.billed, 0) AS billed, coalesce(cs.paid, 0) AS paid,
       coalesce(l.transactions, 0) AS transactions, coalesce(tk.tickets, 0) AS tickets,
       coalesce(tk.open_tickets, 0) AS open_tickets
FROM c LEFT JOIN cs ON cs.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id LEFT JOIN tk ON tk.customer_id = c.customer_id
"""


def customer_identity_clusters(t: Tables) -> DataFrame:
    """Customer ids linked, directly or through others, by a shared phone or email.

    Each shared value links its customers to the smallest of them (a star, never all
    pairs), and the connected components of those links are the clusters. Customers
    without links are absent; cluster_id is the smallest customer_id of the cluster.
    """
    cp = t.customer_profile
    values = cp.select("customer_id", F.concat(F.lit("p:"), norm("phone")).alias("v")).unionByName(
        cp.select("customer_id", F.concat(F.lit("e:"), norm("email")).alias("v"))
    ).filter(F.col("v").isNotNull()).distinct()
    centre = values.groupBy("v").agg(F.min("customer_id").alias("centre"))
    edges = values.join(centre, "v").filter(F.col("customer_id") != F.col("centre"))
    return connected_components(edges, "customer_id", "centre").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id")
    )


def upsert_latest(stored: DataFrame, batch: DataFrame, key: str, order: tuple[str, ...]) -> DataFrame:
    """Merge restated records into ``stored`` so that each key keeps one current row.

    A key's current row is its record in ``batch`` with the greatest values of ``order``.
    Keys absent from the batch keep their stored row. Rows that tie in ``order`` are told
    apart by their values, so the result doesn't depend on how the input is laid out.
    """
    cols = stored.columns
    newest = F.max_by(F.struct(*cols), F.struct(*order, *cols))
    current = batch.groupBy(key).agg(newest.alias("_row")).select("_row.*")
    kept = stored.join(current.select(key), key, "left_anti").groupBy(key).agg(F.max(F.struct(*cols)).alias("_row")).select("_row.*")
    return current.unionByName(kept)


def customer_upsert(t: Tables) -> DataFrame:
    """The customer profile after merging the feed of restated records.

    A record counts from ``changed_at`` on; of records of one instant the last to arrive
    holds. Records that arrive late don't replace newer ones.
    """
    return upsert_latest(t.customer_profile, t.customer_change, "customer_id", ("changed_at", "change_seq"))


VERSION_COLUMNS = ("full_name", "phone", "email", "location_id", "registration_date", "status")


def customer_history(t: Tables) -> DataFrame:
    """Every version of every customer's record with the period in which it held.

    Records take their place by ``changed_at``, however late they arrive; of records of one
    time the last to arrive counts. Records that change nothing extend the version before.
    ``valid_to`` is NULL for the version that still holds.
    """
    in_time = Window.partitionBy("customer_id").orderBy("changed_at", "change_seq")
    record = F.struct(*VERSION_COLUMNS)
    return (
        t.customer_change.withColumn("next_at", F.lead("changed_at").over(in_time))
        .filter(~F.col("next_at").eqNullSafe(F.col("changed_at")))
        .withColumn("before", F.lag(record).over(in_time))
        .filter(~F.col("before").eqNullSafe(record))
        .select(
            "customer_id",
            F.col("changed_at").alias("valid_from"),
            F.lead("changed_at").over(in_time).alias("valid_to"),
            *VERSION_COLUMNS,
        )
    )


CUSTOMER_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM customer_change
  QUALIFY change_seq = max(change_seq) OVER (PARTITION BY customer_id, changed_at)
), v AS (
  SELECT *, row(full_name, phone, email, location_id, registration_date, status) AS now,
         lag(row(full_name, phone, email, location_id, registration_date, status))
           OVER (PARTITION BY customer_id ORDER BY changed_at) AS before
  FROM r
)
SELECT customer_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at) AS valid_to,
       full_name, phone, email, location_id, registration_date, status
FROM v WHERE before IS NULL OR now IS DISTINCT FROM before
"""
