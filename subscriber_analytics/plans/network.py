"""Network element reports that need the element inventory (type, status, location)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import as_total, is_value, norm, typed_amount
from ..operators.asof import with_valid_record
from ..operators.names import fold_names
from ..sources.tables import Tables
from .common import distinct_usage


def active_elements_by_city(t: Tables) -> DataFrame:
    """Active network elements per city (case/accent-folded) and element type, by city.

    Elements at an unknown location are left out.
    """
    cities = fold_names(t.geo_location, "location_id", "city")
    active = t.network_element.filter(is_value("status", "active")).select(
        "network_element_id", norm("element_type").alias("element_type"), "location_id"
    )
    return (
        active.join(cities, "location_id")
        .groupBy("name_group", "element_type")
        .agg(F.min("display_name").alias("city"), F.count("network_element_id").alias("active_elements"))
        .select("city", "element_type", "active_elements")
        .orderBy("city", "element_type")
    )


def home_to_element_traffic(t: Tables) -> DataFrame:
    """Traffic between where customers live and where the elements that serve them stand.

    A customer's home is that of the record valid at the instant of use, so a move changes
    nothing for usage before it. Homes unknown at the time are NULL.
    """
    usage = distinct_usage(t.usage_data, "usage_type", "amount", "subscription_id", "network_element_id", "time_id")
    served = (
        usage.join(t.time_dim.select("time_id", "full_timestamp"), "time_id")
        .join(t.subscription.select("subscription_id", "customer_id"), "subscription_id")
        .join(t.network_element.select("network_element_id", F.col("location_id").alias("element_location_id")), "network_element_id")
        .select("subscription_id", "customer_id", "full_timestamp", "element_location_id", typed_amount("data").alias("mb"))
    )
    placed = with_valid_record(
        served, t.customer_change, "customer_id", "full_timestamp", "changed_at", "change_seq", ["location_id"]
    )
    return placed.groupBy(F.col("location_id").alias("home_location_id"), "element_location_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        as_total(F.coalesce(F.sum("mb"), F.lit(0))).alias("data_mb"),
    )


HOME_TO_ELEMENT_TRAFFIC_SQL = """
WITH c AS (
  SELECT DISTINCT customer_id, changed_at, location_id FROM customer_change
  QUALIFY change_seq = max(change_seq) OVER (PARTITION BY customer_id, changed_at)
), u AS (
  SELECT u.*, t.full_timestamp, s.customer_id, n.location_id AS element_location_id
  FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
  JOIN subscription s ON s.subscription_id = u.subscription_id
  JOIN network_element n ON n.network_element_id = u.network_element_id
)
SELECT c.location_id AS home_location_id, u.element_location_id, count(*) AS records,
       count(DISTINCT u.subscription_id) AS subscriptions,
       coalesce(sum(u.amount) FILTER (lower(trim(u.usage_type)) = 'data'), 0) AS data_mb
FROM u ASOF LEFT JOIN c ON c.customer_id = u.customer_id AND u.full_timestamp >= c.changed_at
GROUP BY 1, 2
"""


def element_load_anomalies(t: Tables, days: int = 28, tolerance: int = 5) -> DataFrame:
    """Days on which an element's number of usage records was far from its usual one.

    Usual is the median of the ``days`` days before. A day stands out if it differs from it by
    more than ``tolerance`` times the median distance of those days, or of 1 if that is less. Days
    without records count as 0. The first ``days`` days are not judged.
    """
    loads = (
        distinct_usage(t.usage_data, "network_element_id", "time_id")
        .join(t.time_dim.select("time_id", F.to_date("full_timestamp").alias("day")).filter("day IS NOT NULL"), "time_id")
        .groupBy("network_element_id", "day")
        .agg(F.count(F.lit(1)).alias("load"))
    )
    span = loads.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"), "first")
    # One row per element and day: an element's history is as long as the calendar, however busy it is.
    every = loads.select("network_element_id").distinct().join(F.broadcast(calendar))
    before = Window.partitionBy("network_element_id").orderBy("day").rowsBetween(-days, -1)

    def median(values: Column) -> Column:
        ordered = F.sort_array(values)
        return (F.try_element_at(ordered, F.lit((days + 1) // 2)) + F.try_element_at(ordered, F.lit(days // 2 + 1))) / 2

    # The median is handed on as an argument, so that it isn't worked out again for every day.
    usual = F.transform(
        F.array(median(F.col("earlier"))),
        lambda middle: F.struct(middle.alias("load"), median(F.transform("earlier", lambda load: F.abs(load - middle))).alias("spread")),
    )
    judged = (
        every.join(loads, ["network_element_id", "day"], "left")
        .withColumn("load", F.coalesce("load", F.lit(0)))
        .withColumn("earlier", F.collect_list("load").over(before))
        .filter(F.col("day") >= F.date_add("first", days))
        # Loads that are all this small can't differ by enough, whatever their median.
        .filter(F.greatest("load", F.array_max("earlier")) > tolerance)
        .withColumn("usual", usual[0])
    )
    far = F.abs(F.col("load") - F.col("usual.load")) > tolerance * F.greatest("usual.spread", F.lit(1.0))
    return judged.filter(far).select("network_element_id", "day", "load", F.col("usual.load").alias("usual_load"))


ELEMENT_LOAD_ANOMALIES_SQL = """
WITH l AS (
  SELECT u.network_element_id, CAST(t.full_timestamp AS DATE) AS day, count(*) AS load
  FROM (SELECT DISTINCT * FROM usage_data) u JOIN time_dim t ON t.time_id = u.time_id
  WHERE t.full_timestamp IS NOT NULL GROUP BY 1, 2
), d AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM l
), g AS (
  SELECT e.network_element_id, d.day, coalesce(l.load, 0) AS load
  FROM (SELECT DISTINCT network_element_id FROM l) e CROSS JOIN d
  LEFT JOIN l ON l.network_element_id = e.network_element_id AND l.day = d.day
), w AS (
  SELECT *, list(load) OVER (PARTITION BY network_element_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS earlier FROM g
), m AS (SELECT *, list_median(earlier) AS usual_load FROM w WHERE day >= (SELECT min(day) + 28 FROM d))
SELECT network_element_id, day, load, usual_load FROM m
WHERE abs(load - usual_load) > 5 * greatest(1, list_median(list_transform(earlier, lambda x: abs(x - usual_load))))
"""
