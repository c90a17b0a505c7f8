"""Attaching to each event the record of its key that was valid at the time.

Joining on the key alone compares every event with every record of the key, and ordering a
key's events in one window puts a busy key into one task. Here both sides are split by key
and day. A day's events only need that day's records and the value the day opened with,
which a window over one row per key and day carries forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_valid_record(
    events: DataFrame, records: DataFrame, key: str, event_at: str, record_at: str, sequence: str, columns: list[str]
) -> DataFrame:
    """``events`` with ``columns`` of the latest record of the same key not after the event.

    Among records of one time that with the greatest ``sequence`` counts. Events before the
    first record of their key, or without a key or time, get NULL. ``events`` are checkpointed,
    as both the days and the events themselves are read.
    """
    names = events.columns
    happened = events.select(
        F.struct(*names).alias("_event"), F.col(key).alias("_key"), F.col(event_at).alias("_at")
    ).withColumn("_day", F.to_date("_at")).checkpoint()
    known = records.dropna(subset=[key, record_at]).select(
        F.col(key).alias("_key"),
        F.col(record_at).alias("_at"),
        F.to_date(record_at).alias("_day"),
        F.col(sequence).alias("_sequence"),
        F.struct(*columns).alias("_record"),
    )
    closing = known.groupBy("_key", "_day").agg(F.max_by("_record", F.struct("_at", "_sequence")).alias("_closing"))
    days = happened.select("_key", "_day").distinct().join(closing, ["_key", "_day"], "full")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select(
        "_key", "_day", F.last("_closing", ignorenulls=True).over(earlier).alias("_record")
    ).filter("_record IS NOT NULL")

    # Within a day: the opening value (no time), then records before events of the same time.
    so_far = (
        Window.partitionBy("_key", "_day")
        .orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull(), "_sequence")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        happened.unionByName(known, allowMissingColumns=True)
        .unionByName(opening, allowMissingColumns=True)
        .withColumn("_valid", F.last("_record", ignorenulls=True).over(so_far))
        .filter("_event IS NOT NULL")
        .select("_event.*", *[F.col(f"_valid.{c}").alias(c) for c in columns])
    )
