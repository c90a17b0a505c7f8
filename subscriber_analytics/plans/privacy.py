"""Erasing the personal data of former customers from every table that holds it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_value
from ..schema import TABLES
from ..sources.runlog import RunLog
from ..sources.tables import Tables

ERASED = "erased"
# The columns that name or describe a person, and what stands there afterwards.
PERSONAL = {
    "customer_profile": {"full_name": ERASED, "phone": None, "email": None},
    "customer_change": {"full_name": ERASED, "phone": None, "email": None},
    "customer_support": {"description": ERASED},
    "ledger": {"description": ERASED},
}


def former_customers(t: Tables) -> DataFrame:
    """The customer_ids that are inactive in every row and hold no active subscription.

    A NULL status isn't inactive. Rows without a customer_id name nobody.
    """
    inactive = F.coalesce(is_value("status", "inactive"), F.lit(False))
    return (
        t.customer_profile.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.bool_and(inactive).alias("gone"))
        .filter("gone")
        .join(t.subscription.filter(is_value("status", "active")), "customer_id", "left_anti")
        .select("customer_id")
    )


def erased(table: str, rows: DataFrame, former: DataFrame) -> DataFrame:
    """``rows`` of ``table`` with the personal columns of ``former`` customers erased."""
    marked = rows.join(former.withColumn("_former", F.lit(True)), "customer_id", "left")

    def value(column: str) -> Column:
        if column not in PERSONAL[table]:
            return F.col(column)
        return F.when(F.col("_former"), F.lit(PERSONAL[table][column])).otherwise(F.col(column)).alias(column)

    return marked.select(*[value(c) for c in TABLES[table].column_names])


def erase_former_customers(t: Tables, target: str, request: str) -> DataFrame:
    """Write every table with personal data anew to ``target``, without that of former customers.

    Ids, dates, amounts and all rows of other customers stay, so references still hold. Profile
    rows that become equal appear once. The tables are committed together under ``request``:
    readers of ``erased_table`` never see a part of them, a stopped run can be repeated, and a
    committed request isn't carried out again. The tables that were read still hold the data
    until their owner removes them. Returns the customer profiles.
    """
    log = RunLog(t.spark, target)
    if log.committed_run(request) is None:
        # Who is former is decided once for all tables.
        former = former_customers(t).checkpoint()
        tables = {name: erased(name, t[name], former) for name in PERSONAL}
        log.write(request, tables | {"customer_profile": tables["customer_profile"].distinct()})
    return erased_table(t, target, "customer_profile", request)


def erased_table(t: Tables, target: str, table: str, request: str) -> DataFrame:
    """One table as the erasure under ``request`` left it."""
    return RunLog(t.spark, target).rows(table, TABLES[table].struct(), request)


ERASE_FORMER_CUSTOMERS_SQL = """
WITH former AS (
  SELECT customer_id FROM customer_profile
  GROUP BY customer_id
  HAVING count(*) = count(*) FILTER (WHERE lower(trim(status)) = 'inactive')
     AND customer_id NOT IN (SELECT customer_id FROM subscription WHERE lower(trim(status)) = 'active' AND customer_id IS NOT NULL)
)
SELECT DISTINCT c.customer_id,
       CASE WHEN f.customer_id IS NULL THEN full_name ELSE 'erased' END AS full_name,
       CASE WHEN f.customer_id IS NULL THEN phone END AS phone,
       CASE WHEN f.customer_id IS NULL THEN email END AS email,
       location_id, registration_date, status
FROM customer_profile c LEFT JOIN former f ON f.customer_id = c.customer_id
"""
