"""Usage reports: volumes per customer, plan, time of day, network element and session.

Usage is the largest table and both of its natural join keys are skewed: one pooled
fleet subscription carries a large share of the records, and some instants and network
elements are far busier than others. Every report therefore

1. removes replays with a shuffle on ``usage_id`` (uniformly spread), then
2. attaches the instant where the report needs it (``time_id`` is spread evenly),
3. aggregates to the grain it needs (per subscription, day or element), so a hot key
   collapses to one row per task map-side, and
4. only then joins the dimensions, whose join inputs are now small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import as_total, hour_of, hundredths, is_value, mb_to_gb, month_of, norm, part_of_day, typed_amount
from ..operators.names import customer_names, fold_names
from ..operators.sessions import sessionize
from ..sources.tables import Tables
from .common import distinct_usage, resum, usage_sums

SUMS = ("call", "data", "sms")
MAY_2025 = ("2025-05-01 00:00:00", "2025-06-01 00:00:00")


def _window_usage(t: Tables, start: datetime | str, end: datetime | str) -> DataFrame:
    """Distinct usage rows whose instant lies in [start, end)."""
    times = t.time_dim.filter(
        (F.col("full_timestamp") >= F.lit(str(start)).cast("timestamp_ntz"))
        & (F.col("full_timestamp") < F.lit(str(end)).cast("timestamp_ntz"))
    ).select("time_id")
    in_window = t.usage_data.join(times, "time_id", "left_semi")
    return distinct_usage(in_window, "usage_type", "amount", "subscription_id")


def _per_subscription(usage: DataFrame) -> DataFrame:
    return usage.groupBy("subscription_id").agg(*usage_sums())


def active_plan_usage(t: Tables, start: datetime | str = MAY_2025[0], end: datetime | str = MAY_2025[1]) -> DataFrame:
    """Usage in [start, end) on active subscriptions, per customer and plan name."""
    per_sub = _per_subscription(_window_usage(t, start, end))
    subs = t.subscription.filter(is_value("status", "active")).select("subscription_id", "customer_id", "plan_id")
    plans = fold_names(t.service_plan, "plan_id", "plan_name", fold=F.lower)
    per_customer_plan = (
        per_sub.join(subs, "subscription_id")
        .join(plans, "plan_id")
        .groupBy("customer_id", "name_group")
        .agg(F.min("display_name").alias("plan_name"), *resum(*SUMS))
    )
    return (
        per_customer_plan.join(customer_names(t.customer_profile), "customer_id")
        .select(
            "customer_id",
            "full_name",
            "plan_name",
            as_total("call").alias("total_call_minutes"),
            mb_to_gb("data").alias("total_data_gb"),
            as_total("sms").alias("total_sms_sent"),
        )
        .orderBy(F.col("total_data_gb").desc())
    )


ACTIVE_PLAN_USAGE_SQL = """
WITH u AS (
  SELECT DISTINCT ud.* FROM usage_data ud JOIN time_dim t ON t.time_id = ud.time_id
  WHERE t.full_timestamp >= TIMESTAMP '2025-05-01 00:00:00' AND t.full_timestamp < TIMESTAMP '2025-06-01 00:00:00'
), p AS (SELECT plan_id, lower(plan_name) AS k, plan_name FROM service_plan),
g AS (SELECT k, min(plan_name) AS plan_name FROM p GROUP BY k),
c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id)
SELECT c.customer_id, c.full_name, g.plan_name,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
       round(sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) * 0.0009765625, 2) AS total_data_gb,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END) AS total_sms_sent
FROM u JOIN subscription s ON s.subscription_id = u.subscription_id
JOIN p ON p.plan_id = s.plan_id JOIN g ON g.k = p.k
JOIN c ON c.customer_id = s.customer_id
WHERE lower(trim(s.status)) = 'active'
GROUP BY c.customer_id, c.full_name, g.k, g.plan_name
ORDER BY total_data_gb DESC
"""


def top_customers_by_usage(
    t: Tables, start: datetime | str = MAY_2025[0], end: datetime | str = MAY_2025[1], n: int = 5
) -> DataFrame:
    """The n customers with the highest minutes + SMS + rounded GB in [start, end)."""
    per_customer = (
        _per_subscription(_window_usage(t, start, end))
        .join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
        .groupBy("customer_id")
        .agg(*resum(*SUMS))
        .select(
            "customer_id",
            as_total("call").alias("total_call_minutes"),
            mb_to_gb("data").alias("total_data_gb"),
            as_total("sms").alias("total_sms"),
        )
        .withColumn(
            "usage_score",
            (F.col("total_call_minutes") + F.col("total_sms") + F.col("total_data_gb")).cast("decimal(22,2)"),
        )
    )
    names = customer_names(t.customer_profile)
    top = (
        per_customer.join(names.select("customer_id"), "customer_id", "left_semi")
        .orderBy(F.col("usage_score").desc_nulls_last(), F.col("customer_id").asc())
        .limit(n)
    )
    return (
        top.join(names, "customer_id")
        .select("customer_id", "full_name", "total_call_minutes", "total_data_gb", "total_sms", "usage_score")
        .orderBy(F.col("usage_score").desc_nulls_last(), F.col("customer_id").asc())
    )


TOP_CUSTOMERS_BY_USAGE_SQL = """
WITH u AS (
  SELECT DISTINCT ud.* FROM usage_data ud JOIN time_dim t ON t.time_id = ud.time_id
  WHERE t.full_timestamp >= TIMESTAMP '2025-05-01 00:00:00' AND t.full_timestamp < TIMESTAMP '2025-06-01 00:00:00'
), c AS (SELECT customer_id, min(full_name) AS full_name FROM customer_profile GROUP BY customer_id),
a AS (
  SELECT s.customer_id,
         sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
         round(sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) * 0.0009765625, 2) AS total_data_gb,
         sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END) AS total_sms
  FROM u JOIN subscription s ON s.subscription_id = u.subscription_id
  GROUP BY s.customer_id
)
SELECT c.customer_id, c.full_name, a.total_call_minutes, a.total_data_gb, a.total_sms,
       a.total_call_minutes + a.total_sms + a.total_data_gb AS usage_score
FROM a JOIN c ON c.customer_id = a.customer_id
ORDER BY usage_score DESC NULLS LAST, c.customer_id ASC
LIMIT 5
"""


def plan_usage_totals(t: Tables) -> DataFrame:
    """All-time call minutes, data MB and SMS count per plan_id, any subscription status."""
    per_sub = _per_subscription(distinct_usage(t.usage_data, "usage_type", "amount", "subscription_id"))
    plans = t.subscription.select("subscription_id", "plan_id").join(
        t.service_plan.select("plan_id"), "plan_id", "left_semi"
    )
    return (
        per_sub.join(plans, "subscription_id")
        .groupBy("plan_id")
        .agg(*resum(*SUMS))
        .select(
            "plan_id",
            as_total("call").alias("total_call_minutes"),
            as_total("data").alias("total_data_mb"),
            as_total("sms").alias("total_sms_count"),
        )
    )


PLAN_USAGE_TOTALS_SQL = """
SELECT sp.plan_id,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) AS total_data_mb,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END) AS total_sms_count
FROM service_plan sp JOIN subscription s ON s.plan_id = sp.plan_id
JOIN (SELECT DISTINCT * FROM usage_data) u ON u.subscription_id = s.subscription_id
GROUP BY sp.plan_id
"""


def _per_instant(t: Tables) -> DataFrame:
    """Distinct usage reduced to time_id with record counts and per-type sums, joined to its
    instant (rows with unknown instants drop out)."""
    usage = distinct_usage(t.usage_data, "usage_type", "amount", "time_id")
    grouped = usage.groupBy("time_id").agg(F.count(F.lit(1)).alias("records"), *usage_sums())
    return grouped.join(t.time_dim.select("time_id", "full_timestamp"), "time_id")


def _timed_usage(t: Tables, *cols: str) -> DataFrame:
    """Distinct usage rows with their instant (rows with unknown instants drop out)."""
    usage = distinct_usage(t.usage_data, "time_id", *cols)
    return usage.join(t.time_dim.select("time_id", "full_timestamp"), "time_id")


def _usage_profile(per_instant: DataFrame, label: str) -> DataFrame:
    return per_instant.groupBy(label).agg(
        F.sum("records").cast("bigint").alias("records"),
        as_total(F.sum("call")).alias("total_call_minutes"),
        as_total(F.sum("data")).alias("total_data_mb"),
        as_total(F.sum("sms")).alias("total_sms"),
    )


def usage_by_part_of_day(t: Tables) -> DataFrame:
    """Usage records and per-type totals per part of day of the usage instant."""
    return _usage_profile(_per_instant(t).withColumn("part_of_day", part_of_day("full_timestamp")), "part_of_day")


USAGE_BY_PART_OF_DAY_SQL = """
SELECT CASE WHEN hour(t.full_timestamp) < 6 OR hour(t.full_timestamp) >= 21 THEN 'night'
            WHEN hour(t.full_timestamp) < 12 THEN 'morning'
            WHEN hour(t.full_timestamp) < 18 THEN 'afternoon' ELSE 'evening' END AS part_of_day,
       count(*) AS records,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) AS total_data_mb,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END) AS total_sms
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
GROUP BY 1
"""


def usage_by_weekday(t: Tables) -> DataFrame:
    """Usage records and per-type totals per weekday (lower-case English name)."""
    per = _per_instant(t).withColumn("day_of_week", F.lower(F.date_format("full_timestamp", "EEEE")))
    return _usage_profile(per, "day_of_week")


USAGE_BY_WEEKDAY_SQL = """
SELECT lower(dayname(t.full_timestamp)) AS day_of_week, count(*) AS records,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) AS total_data_mb,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END) AS total_sms
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
GROUP BY 1
"""


def daily_usage_by_type(t: Tables) -> DataFrame:
    """Daily usage records and summed amount per normalised usage type."""
    usage = _timed_usage(t, "usage_type", "amount")
    return usage.groupBy(F.to_date("full_timestamp").alias("usage_date"), norm("usage_type").alias("usage_type")).agg(
        F.count(F.lit(1)).alias("records"), as_total(F.sum("amount")).alias("amount")
    )


DAILY_USAGE_BY_TYPE_SQL = """
SELECT CAST(t.full_timestamp AS DATE) AS usage_date, lower(trim(u.usage_type)) AS usage_type,
       count(*) AS records, sum(u.amount) AS amount
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
GROUP BY 1, 2
"""


def plan_allowance_utilization(t: Tables) -> DataFrame:
    """Per subscription and month: call, SMS and data used against the plan's allowances."""
    usage = _timed_usage(t, "subscription_id", "usage_type", "amount")
    monthly = usage.groupBy("subscription_id", month_of("full_timestamp").alias("month")).agg(*usage_sums())
    plans = t.subscription.select("subscription_id", "plan_id").join(
        t.service_plan.select(
            "plan_id",
            F.col("call_minutes").alias("calls_allowed"),
            F.col("sms_count").alias("sms_allowed"),
            F.col("data_limit_gb").alias("data_gb_allowed"),
        ),
        "plan_id",
    )
    zero = F.lit(0)
    used = monthly.join(plans, "subscription_id").select(
        "subscription_id",
        "month",
        "plan_id",
        as_total(F.coalesce("call", zero)).alias("calls_used"),
        "calls_allowed",
        as_total(F.coalesce("sms", zero)).alias("sms_used"),
        "sms_allowed",
        as_total(F.coalesce("data", zero)).alias("data_mb_used"),
        "data_gb_allowed",
    )
    over = (
        (F.col("calls_used") > F.col("calls_allowed"))
        | (F.col("sms_used") > F.col("sms_allowed"))
        | (F.col("data_mb_used") > F.col("data_gb_allowed") * F.lit(1024))
    )
    return used.withColumn("over_limit", F.coalesce(over, F.lit(False)))


PLAN_ALLOWANCE_UTILIZATION_SQL = """
WITH m AS (
  SELECT u.subscription_id, strftime(t.full_timestamp, '%Y-%m') AS month,
         coalesce(sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END), 0) AS calls_used,
         coalesce(sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END), 0) AS sms_used,
         coalesce(sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END), 0) AS data_mb_used
  FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
  GROUP BY 1, 2
)
SELECT m.subscription_id, m.month, s.plan_id, m.calls_used, p.call_minutes AS calls_allowed,
       m.sms_used, p.sms_count AS sms_allowed, m.data_mb_used, p.data_limit_gb AS data_gb_allowed,
       coalesce(m.calls_used > p.call_minutes OR m.sms_used > p.sms_count
                OR m.data_mb_used > p.data_limit_gb * 1024, false) AS over_limit
FROM m JOIN subscription s ON s.subscription_id = m.subscription_id
JOIN service_plan p ON p.plan_id = s.plan_id
"""


def network_element_load(t: Tables) -> DataFrame:
    """Per network element: records, distinct subscriptions and per-type totals."""
    usage = distinct_usage(t.usage_data, "usage_type", "amount", "subscription_id", "network_element_id")
    # Counting subscriptions takes a row for each of an element's, with all sums so far: whole numbers keep it small.
    totals = [
        as_total(F.sum(hundredths(typed_amount(kind))).cast("decimal(20,0)") / 100).alias(name)
        for kind, name in (("call", "total_call_minutes"), ("data", "total_data_mb"), ("sms", "total_sms"))
    ]
    return usage.groupBy("network_element_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("subscription_id").alias("subscriptions"), *totals
    )


NETWORK_ELEMENT_LOAD_SQL = """
SELECT network_element_id, count(*) AS records, count(DISTINCT subscription_id) AS subscriptions,
       sum(CASE WHEN lower(trim(usage_type)) = 'call' THEN amount ELSE 0 END) AS total_call_minutes,
       sum(CASE WHEN lower(trim(usage_type)) = 'data' THEN amount ELSE 0 END) AS total_data_mb,
       sum(CASE WHEN lower(trim(usage_type)) = 'sms' THEN amount ELSE 0 END) AS total_sms
FROM (SELECT DISTINCT * FROM usage_data) GROUP BY 1
"""


def top_network_elements(t: Tables, n: int = 20) -> DataFrame:
    """The n network elements that carried the most data MB; ties to the smaller id."""
    usage = distinct_usage(t.usage_data, "usage_type", "amount", "network_element_id")
    data = F.when(is_value("usage_type", "data"), F.col("amount"))
    return (
        usage.groupBy("network_element_id")
        .agg(as_total(F.coalesce(F.sum(data), F.lit(0))).alias("data_mb"))
        .orderBy(F.col("data_mb").desc(), F.col("network_element_id").asc())
        .limit(n)
    )


TOP_NETWORK_ELEMENTS_SQL = """
SELECT network_element_id,
       coalesce(sum(CASE WHEN lower(trim(usage_type)) = 'data' THEN amount END), 0) AS data_mb
FROM (SELECT DISTINCT * FROM usage_data) GROUP BY 1
ORDER BY data_mb DESC, network_element_id ASC LIMIT 20
"""


def hourly_element_load(t: Tables) -> DataFrame:
    """Usage records and data MB per network element and clock hour."""
    usage = _timed_usage(t, "network_element_id", "usage_type", "amount")
    return usage.groupBy("network_element_id", hour_of("full_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        as_total(F.coalesce(F.sum(typed_amount("data")), F.lit(0))).alias("data_mb"),
    )


HOURLY_ELEMENT_LOAD_SQL = """
SELECT u.network_element_id, date_trunc('hour', t.full_timestamp) AS hour_start, count(*) AS records,
       coalesce(sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount END), 0) AS data_mb
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
GROUP BY 1, 2
"""


def subscriptions_without_usage(t: Tables) -> DataFrame:
    """Active subscriptions that no usage row names."""
    used = t.usage_data.select("subscription_id").distinct()
    return (
        t.subscription.filter(is_value("status", "active"))
        .join(used, "subscription_id", "left_anti")
        .select("subscription_id", "customer_id", "plan_id")
    )


SUBSCRIPTIONS_WITHOUT_USAGE_SQL = """
SELECT subscription_id, customer_id, plan_id FROM subscription s
WHERE lower(trim(status)) = 'active'
  AND NOT EXISTS (SELECT 1 FROM usage_data u WHERE u.subscription_id = s.subscription_id)
"""


def usage_outside_subscription_dates(t: Tables) -> DataFrame:
    """Usage whose instant's date is before the subscription's start or after its end."""
    usage = distinct_usage(t.usage_data, "subscription_id", "time_id")
    day = F.to_date("full_timestamp")
    side = F.when(day < F.col("start_date"), "before").when(day > F.col("end_date"), "after")
    return (
        usage.join(t.time_dim.select("time_id", "full_timestamp"), "time_id")
        .join(t.subscription.select("subscription_id", "start_date", "end_date"), "subscription_id")
        .select(
            "usage_id",
            "subscription_id",
            F.col("full_timestamp").alias("usage_at"),
            "start_date",
            "end_date",
            side.alias("side"),
        )
        .filter(F.col("side").isNotNull())
    )


USAGE_OUTSIDE_SUBSCRIPTION_DATES_SQL = """
SELECT u.usage_id, u.subscription_id, t.full_timestamp AS usage_at, s.start_date, s.end_date,
       CASE WHEN CAST(t.full_timestamp AS DATE) < s.start_date THEN 'before' ELSE 'after' END AS side
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
JOIN subscription s ON s.subscription_id = u.subscription_id
WHERE CAST(t.full_timestamp AS DATE) < s.start_date OR CAST(t.full_timestamp AS DATE) > s.end_date
"""


def usage_sessions(t: Tables, gap_minutes: int = 30) -> DataFrame:
    """Each subscription's usage split into sessions at gaps of more than gap_minutes."""
    usage = distinct_usage(t.usage_data, "subscription_id", "time_id")
    events = usage.join(t.time_dim.select("time_id", F.col("full_timestamp").alias("ts")), "time_id")
    return sessionize(events, "subscription_id", "ts", gap_minutes=gap_minutes)


USAGE_SESSIONS_SQL = """
WITH e AS (
  SELECT u.subscription_id, t.full_timestamp AS ts
  FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
), f AS (
  SELECT subscription_id, ts,
         CASE WHEN lag(ts) OVER w IS NULL OR ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM e WINDOW w AS (PARTITION BY subscription_id ORDER BY ts)
), n AS (
  SELECT subscription_id, ts, sum(s) OVER (PARTITION BY subscription_id ORDER BY ts
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM f
)
SELECT subscription_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records
FROM n GROUP BY subscription_id, k
"""


def approx_daily_active_subscriptions(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscriptions with usage per date (HyperLogLog++, ~rsd error)."""
    usage = t.usage_data.select("subscription_id", "time_id")
    return (
        usage.join(t.time_dim.select("time_id", F.to_date("full_timestamp").alias("usage_date")), "time_id")
        .groupBy("usage_date")
        .agg(F.approx_count_distinct("subscription_id", rsd).cast("double").alias("active_subscriptions"))
    )


def unbilled_usage(t: Tables) -> DataFrame:
    """Usage on days that no bill of its subscription covers, per subscription and month.

    Usage is reduced to one row per subscription and day before bills are looked up, so a
    pooled subscription brings a few hundred rows to the comparison with its periods.
    """
    daily = (
        _timed_usage(t, "subscription_id", "usage_type", "amount")
        .groupBy("subscription_id", F.to_date("full_timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"), *usage_sums())
    )
    periods = t.billing.select(
        F.col("subscription_id").alias("billed_id"), "billing_period_start", "billing_period_end"
    ).distinct()
    covers = (F.col("subscription_id") == F.col("billed_id")) & F.col("day").between(
        F.col("billing_period_start"), F.col("billing_period_end")
    )
    zero = F.lit(0)
    return (
        daily.join(periods, covers, "left_anti")
        .groupBy("subscription_id", month_of("day").alias("month"))
        .agg(
            F.sum("records").cast("bigint").alias("records"),
            as_total(F.coalesce(F.sum("call"), zero)).alias("call_minutes"),
            as_total(F.coalesce(F.sum("data"), zero)).alias("data_mb"),
            as_total(F.coalesce(F.sum("sms"), zero)).alias("sms_count"),
        )
    )


UNBILLED_USAGE_SQL = """
SELECT u.subscription_id, strftime(t.full_timestamp, '%Y-%m') AS month, count(*) AS records,
       coalesce(sum(u.amount) FILTER (lower(trim(u.usage_type)) = 'call'), 0) AS call_minutes,
       coalesce(sum(u.amount) FILTER (lower(trim(u.usage_type)) = 'data'), 0) AS data_mb,
       coalesce(sum(u.amount) FILTER (lower(trim(u.usage_type)) = 'sms'), 0) AS sms_count
FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
WHERE NOT EXISTS (
  SELECT 1 FROM billing b WHERE b.subscription_id = u.subscription_id
    AND CAST(t.full_timestamp AS DATE) BETWEEN b.billing_period_start AND b.billing_period_end)
GROUP BY 1, 2
"""


def usage_retention_by_cohort(t: Tables) -> DataFrame:
    """Of the subscriptions started in a month, how many are in use so many months later."""
    used = (
        t.usage_data.select("subscription_id", "time_id")
        .join(t.time_dim.select("time_id", F.trunc("full_timestamp", "month").alias("used_month")), "time_id")
        .select("subscription_id", "used_month")
        .distinct()
    )
    started = t.subscription.select("subscription_id", F.trunc("start_date", "month").alias("start_month")).distinct()
    sizes = started.groupBy("start_month").agg(F.count("subscription_id").alias("subscriptions"))
    active = (
        used.join(started, "subscription_id")
        .filter(F.col("used_month") >= F.col("start_month"))
        .groupBy("start_month", F.months_between("used_month", "start_month").cast("int").alias("months_since_start"))
        .agg(F.count("subscription_id").alias("active_subscriptions"))
    )
    return active.join(sizes, "start_month").select(
        month_of("start_month").alias("cohort_month"),
        "months_since_start",
        "subscriptions",
        "active_subscriptions",
        (F.col("active_subscriptions") / F.col("subscriptions")).alias("retention"),
    )


USAGE_RETENTION_BY_COHORT_SQL = """
WITH c AS (
  SELECT strftime(start_date, '%Y-%m') AS cohort_month, count(DISTINCT subscription_id) AS subscriptions
  FROM subscription GROUP BY 1
), a AS (
  SELECT strftime(s.start_date, '%Y-%m') AS cohort_month,
         datediff('month', s.start_date, CAST(t.full_timestamp AS DATE)) AS months_since_start,
         count(DISTINCT s.subscription_id) AS active_subscriptions
  FROM usage_data u JOIN time_dim t ON t.time_id = u.time_id
  JOIN subscription s ON s.subscription_id = u.subscription_id
  GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_start, c.subscriptions, a.active_subscriptions,
       a.active_subscriptions / c.subscriptions AS retention
FROM a JOIN c ON c.cohort_month = a.cohort_month WHERE a.months_since_start >= 0
"""
