"""The risk that a subscription falls silent, learned from how earlier ones behaved."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables
from .common import configured_partitions, distinct_usage

HORIZON_DAYS = 90
RECENT_DAYS = (7, 30, 60, 90)
FEATURES = ["silent_days", "active_days", "days_since_start", "days_to_end"] + [f"records_{n}" for n in RECENT_DAYS]


def _behaviour(daily: DataFrame, subscriptions: DataFrame, moments: list[date]) -> DataFrame:
    """What was known at each moment of the subscriptions with usage in the 90 days before,
    and whether they were silent in the 90 days from then on.
    """
    age = F.date_diff("moment", "day")
    measured = (
        daily.repartition(configured_partitions(daily), "subscription_id")
        .withColumn("moment", F.explode(F.array(*[F.lit(m) for m in moments])))
        .filter((age > -HORIZON_DAYS) & (age <= HORIZON_DAYS))
        .groupBy("subscription_id", "moment")
        .agg(
            F.min(F.when(age > 0, age)).alias("silent_days"),
            F.count(F.when(age > 0, 1)).alias("active_days"),
            (F.min(age) > 0).cast("double").alias("silent"),
            *[F.sum(F.when((age > 0) & (age <= n), F.col("records")).otherwise(0)).alias(f"records_{n}") for n in RECENT_DAYS],
        )
        .filter("active_days > 0")
    )
    return measured.join(subscriptions, "subscription_id").select(
        "subscription_id",
        "moment",
        "silent",
        "silent_days",
        "active_days",
        F.coalesce(F.date_diff("moment", "start_date"), F.lit(0)).alias("days_since_start"),
        F.coalesce(F.date_diff("end_date", "moment"), F.lit(0)).alias("days_to_end"),
        *[f"records_{n}" for n in RECENT_DAYS],
    )


def churn_risk(t: Tables, as_of: str = "2025-04-01", lessons: int = 4) -> DataFrame:
    """Per subscription in use, the probability of no usage in the 90 days from ``as_of`` on.

    ``as_of`` is a date; its midnight counts. Boosted trees learn from ``lessons`` earlier
    dates, 30 days apart, whose 90 days of outcome all lie before ``as_of``. Later usage is
    never read. If all lessons ended alike, every subscription gets their common outcome,
    and without any lesson 0.5.
    """
    now = datetime.fromisoformat(as_of)
    before = t.time_dim.filter(F.col("full_timestamp") < F.lit(str(now)).cast("timestamp_ntz"))
    daily = (
        distinct_usage(t.usage_data, "subscription_id", "time_id", together="time_id")
        .join(before.select("time_id", F.to_date("full_timestamp").alias("day")), "time_id")
        .groupBy("subscription_id", "day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    subscriptions = t.subscription.groupBy("subscription_id").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")
    )

    today = now.date()
    past = [today - timedelta(days=HORIZON_DAYS + 30 * i) for i in range(lessons)]
    known = _behaviour(daily, subscriptions, [today, *past]).checkpoint()
    learned, scored = known.filter(F.col("moment") < today), known.filter(F.col("moment") == today).drop("silent")
    outcomes = [r.silent for r in learned.select("silent").distinct().collect()]
    if len(outcomes) < 2:
        return scored.select("subscription_id", F.lit(outcomes[0] if outcomes else 0.5).alias("churn_probability"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="silent", maxIter=30, maxDepth=4, stepSize=0.2, seed=7)
    # Training goes over the rows many times, so small tasks would cost more than their work.
    few = learned.coalesce(3 * t.spark.sparkContext.defaultParallelism)
    model = trees.fit(vectors.transform(few))
    return model.transform(vectors.transform(scored)).select(
        "subscription_id", vector_to_array("probability")[1].alias("churn_probability")
    )
