"""Reports on the account ledger (movements unrelated to bills).

Per-customer work aggregates the ledger by customer_id first, so the fleet account
that holds a large share of movements is reduced map-side before any join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_total, is_value, month_of
from ..operators.names import customer_ids, customer_names
from ..sources.tables import Tables


def transactions_by_type(t: Tables) -> DataFrame:
    """Sum and count of transactions per normalised type, largest sum first."""
    return (
        t.ledger.groupBy(F.lower(F.trim("transaction_type")).alias("transaction_type"))
        .agg(as_total(F.sum("amount")).alias("total_amount"), F.count(F.lit(1)).alias("num_transactions"))
        .orderBy(F.col("total_amount").desc())
    )


TRANSACTIONS_BY_TYPE_SQL = """
SELECT lower(trim(transaction_type)) AS transaction_type, sum(amount) AS total_amount, count(*) AS num_transactions
FROM ledger GROUP BY 1 ORDER BY total_amount DESC
"""


def monthly_transaction_volume(
    t: Tables, as_of: datetime | str = "2025-06-15 12:00:00", months: int = 3
) -> DataFrame:
    """Count and amount per month from midnight ``months`` calendar months before as_of on.

    There is no upper bound, so rows dated after as_of count too.
    """
    cutoff = F.add_months(F.to_date(F.lit(str(as_of))), -months).cast("timestamp_ntz")
    return (
        t.ledger.filter(F.col("transaction_date") >= cutoff)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), as_total(F.sum("amount")).alias("total_amount"))
        .orderBy(F.col("month").desc())
    )


MONTHLY_TRANSACTION_VOLUME_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS total_transactions, sum(amount) AS total_amount
FROM ledger
WHERE transaction_date >= CAST(DATE '2025-06-15' - INTERVAL 3 MONTH AS TIMESTAMP)
GROUP BY 1 ORDER BY month DESC
"""


def top_customers_by_transactions(t: Tables, n: int = 5) -> DataFrame:
    """The n known customers with the largest summed ledger amount; ties to smaller id."""
    per_customer = (
        t.ledger.groupBy("customer_id")
        .agg(as_total(F.sum("amount")).alias("total_spent"), F.count(F.lit(1)).alias("txn_count"))
        .join(customer_ids(t.customer_profile), "customer_id", "left_semi")
    )
    top = per_customer.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(n)
    return (
        top.join(customer_names(t.customer_profile), "customer_id")
        .select("customer_id", "full_name", "total_spent", "txn_count")
        .orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    )


TOP_CUSTOMERS_BY_TRANSACTIONS_SQL = """
WITH c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id)
SELECT c.customer_id, c.full_name, sum(l.amount) AS total_spent, count(*) AS txn_count
FROM ledger l JOIN c ON c.customer_id = l.customer_id
GROUP BY c.customer_id, c.full_name
ORDER BY total_spent DESC, c.customer_id ASC
LIMIT 5
"""


def failed_transactions_with_support(t: Tables) -> DataFrame:
    """Known customers with a failed transaction and a ticket, with each count."""
    failed = (
        t.ledger.filter(is_value("status", "failed"))
        .groupBy("customer_id")
        .agg(F.count_distinct("transaction_id").alias("failed_txns"))
    )
    tickets = t.customer_support.groupBy("customer_id").agg(F.count_distinct("support_id").alias("support_tickets"))
    return (
        failed.join(tickets, "customer_id")
        .join(customer_names(t.customer_profile), "customer_id")
        .select("customer_id", "full_name", "failed_txns", "support_tickets")
        .orderBy(F.col("failed_txns").desc())
    )


FAILED_TRANSACTIONS_WITH_SUPPORT_SQL = """
WITH c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id),
f AS (SELECT customer_id, count(DISTINCT transaction_id) AS failed_txns FROM ledger
      WHERE lower(trim(status)) = 'failed' GROUP BY customer_id),
s AS (SELECT customer_id, count(DISTINCT support_id) AS support_tickets FROM customer_support GROUP BY customer_id)
SELECT c.customer_id, c.full_name, f.failed_txns, s.support_tickets
FROM c JOIN f ON f.customer_id = c.customer_id JOIN s ON s.customer_id = c.customer_id
ORDER BY failed_txns DESC
"""


def customer_ledger(t: Tables, customer_id: int = 100000001) -> DataFrame:
    """One customer's ledger rows as stored, newest first."""
    return t.ledger.filter(F.col("customer_id") == F.lit(customer_id)).orderBy(F.col("transaction_date").desc())


CUSTOMER_LEDGER_SQL = """
SELECT * FROM ledger WHERE customer_id = 100000001 ORDER BY transaction_date DESC
"""
