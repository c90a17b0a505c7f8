"""Building blocks shared by the reports: deduplicated facts and per-type usage sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import final_amount, is_value, typed_amount

USAGE_SUMS = (("call", "call"), ("data", "data"), ("sms", "sms"))


def configured_partitions(df: DataFrame) -> int:
    """The session's number of shuffle partitions.

    Adaptive execution merges partitions into a few large ones, but not where a number is given.
    Shuffles whose tasks hold all their rows in memory are given this one.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def distinct_usage(usage: DataFrame, *cols: str, together: str | None = None) -> DataFrame:
    """Usage rows with replays removed, keeping ``usage_id`` and the given columns.

    Replays are exact copies that share a usage_id, so the shuffle is keyed on a
    uniformly spread id and never concentrates a hot subscription or instant. Where a join
    on one of the columns follows, ``together`` names it, and one shuffle serves both.
    """
    keep = ["usage_id"] + [c for c in cols if c != "usage_id"]
    return usage.select(*keep).repartition(configured_partitions(usage), *([together] if together else keep)).distinct()


def usage_sums(prefix: str = "") -> list[Column]:
    """Aggregates of call minutes, data MB and SMS count over raw usage rows."""
    return [F.sum(typed_amount(t)).alias(f"{prefix}{name}") for t, name in USAGE_SUMS]


def resum(*names: str) -> list[Column]:
    """Re-aggregate partial sums; NULL stays NULL only when every partial is NULL."""
    return [F.sum(n).alias(n) for n in names]


def bills_with_final(billing: DataFrame, *cols: str) -> DataFrame:
    """Bills with their final amount as ``final_amount``."""
    return billing.select(*cols, final_amount().alias("final_amount"))


def completed_payments(payment: DataFrame, *cols: str) -> DataFrame:
    """Distinct payment rows whose status is completed (trimmed, case ignored)."""
    keep = ["payment_id"] + [c for c in cols if c != "payment_id"]
    return (
        payment.filter(is_value("payment_status", "completed"))
        .select(*keep)
        .distinct()
    )


def distinct_pairs(subscription_promotion: DataFrame) -> DataFrame:
    """One row per (subscription, promotion) with its earliest applied_date."""
    return subscription_promotion.groupBy("subscription_id", "promotion_id").agg(
        F.min("applied_date").alias("applied_date")
    )
