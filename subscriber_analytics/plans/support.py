"""Support ticket reports: resolution times, backlog and workload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_value, month_of, norm, whole_hours
from ..sources.tables import Tables


def _resolved(t: Tables) -> DataFrame:
    """Closed tickets with a closing time, each with its whole hours to resolution."""
    return t.customer_support.filter(is_value("status", "closed") & F.col("closed_at").isNotNull()).withColumn(
        "hours", whole_hours("created_at", "closed_at")
    )


def avg_resolution_hours(t: Tables) -> DataFrame:
    """Mean whole hours from creation to closing; always one row, NULL when none qualify."""
    return _resolved(t).agg(F.avg("hours").cast("double").alias("avg_resolution_hours"))


AVG_RESOLUTION_HOURS_SQL = """
SELECT avg(date_sub('hour', created_at, closed_at))::DOUBLE AS avg_resolution_hours
FROM customer_support
WHERE lower(trim(status)) = 'closed' AND closed_at IS NOT NULL
"""


def resolution_hours_by_priority(t: Tables) -> DataFrame:
    """Per normalised priority: resolved tickets, mean and largest whole-hour resolution."""
    return (
        _resolved(t)
        .groupBy(norm("priority").alias("priority"))
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.avg("hours").cast("double").alias("avg_resolution_hours"),
            F.max("hours").cast("bigint").alias("max_resolution_hours"),
        )
    )


RESOLUTION_HOURS_BY_PRIORITY_SQL = """
SELECT lower(trim(priority)) AS priority, count(*) AS tickets,
       avg(date_sub('hour', created_at, closed_at))::DOUBLE AS avg_resolution_hours,
       max(date_sub('hour', created_at, closed_at)) AS max_resolution_hours
FROM customer_support
WHERE lower(trim(status)) = 'closed' AND closed_at IS NOT NULL
GROUP BY 1
"""


def approx_resolution_hours_quantiles(
    t: Tables, quantiles: tuple[float, ...] = (0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of whole-hour resolution time per normalised priority."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = (
        _resolved(t)
        .groupBy(norm("priority").alias("priority"))
        .agg(F.percentile_approx("hours", qs, accuracy).alias("v"))
    )
    return est.select("priority", F.posexplode("v").alias("i", "hours")).select(
        "priority", F.element_at(qs, F.col("i") + 1).alias("quantile"), F.col("hours").cast("bigint").alias("hours")
    )


def ticket_backlog_by_priority(t: Tables) -> DataFrame:
    """Open and in-progress tickets per priority and type, with the oldest creation time."""
    backlog = t.customer_support.filter(norm("status").isin("open", "in_progress"))
    return backlog.groupBy(norm("priority").alias("priority"), norm("support_type").alias("support_type")).agg(
        F.count(F.lit(1)).alias("tickets"), F.min("created_at").alias("oldest_created_at")
    )


TICKET_BACKLOG_BY_PRIORITY_SQL = """
SELECT lower(trim(priority)) AS priority, lower(trim(support_type)) AS support_type,
       count(*) AS tickets, min(created_at) AS oldest_created_at
FROM customer_support WHERE lower(trim(status)) IN ('open', 'in_progress')
GROUP BY 1, 2
"""


def monthly_ticket_volume(t: Tables) -> DataFrame:
    """Tickets created per month and type, how many are closed, and mean resolution hours."""
    closed = is_value("status", "closed")
    hours = F.when(closed & F.col("closed_at").isNotNull(), whole_hours("created_at", "closed_at"))
    return t.customer_support.groupBy(
        month_of("created_at").alias("month"), norm("support_type").alias("support_type")
    ).agg(
        F.count(F.lit(1)).alias("created"),
        F.count(F.when(closed, F.lit(1))).alias("closed"),
        F.avg(hours).cast("double").alias("avg_resolution_hours"),
    )


MONTHLY_TICKET_VOLUME_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, lower(trim(support_type)) AS support_type,
       count(*) AS created,
       count(*) FILTER (WHERE lower(trim(status)) = 'closed') AS closed,
       avg(CASE WHEN lower(trim(status)) = 'closed' AND closed_at IS NOT NULL
                THEN date_sub('hour', created_at, closed_at) END)::DOUBLE AS avg_resolution_hours
FROM customer_support GROUP BY 1, 2
"""


def tickets_by_employee(t: Tables) -> DataFrame:
    """Tickets per employee name, role and ticket status, ordered by name, status and role.

    Employees whose names are equal but for case merge if they share a role. Tickets of
    unknown employees are left out. Statuses sort in their declared order: open, closed,
    in_progress.
    """
    tickets = t.customer_support.groupBy("employee_id", norm("status").alias("status")).agg(
        F.count(F.lit(1)).alias("ticket_count")
    )
    staff = t.employee.select("employee_id", "full_name", F.lower("full_name").alias("name_key"), norm("role").alias("role"))
    order = F.array_position(F.array(F.lit("open"), F.lit("closed"), F.lit("in_progress")), F.col("status"))
    return (
        tickets.join(staff, "employee_id")
        .groupBy("name_key", "role", "status")
        .agg(F.min("full_name").alias("employee_name"), F.sum("ticket_count").cast("bigint").alias("ticket_count"))
        .orderBy("name_key", order, "status", "role")
        .select("employee_name", "role", "status", "ticket_count")
    )
