"""Gap-based sessions per key, safe when one key carries a large share of the rows.

A window over ``partitionBy(key).orderBy(ts)`` sorts all of a key's rows in one task.
Here rows are first reduced to distinct instants (with their row counts), then split
into time buckets per key: the sort happens per (key, bucket), and only a small
per-bucket summary (first and last instant, number of session starts) is ordered per
key to stitch buckets together and to number sessions across them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(
    events: DataFrame,
    key: str,
    ts: str,
    gap_minutes: int = 30,
    weight: str | None = None,
    bucket: str = "hour",
) -> DataFrame:
    """Sessions of ``events`` per ``key``: (key, session_start, session_end, records).

    A session starts at a key's first instant and whenever an instant is more than
    ``gap_minutes`` after the previous one; a gap of exactly ``gap_minutes`` continues
    the session and equal instants share one. ``records`` counts rows (or sums
    ``weight`` when given). ``bucket`` is the date_trunc unit that bounds each sort.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    w_in = Window.partitionBy(key, "_b").orderBy(ts)
    counted = F.sum(weight) if weight else F.count(F.lit(1))
    instants = (
        events.groupBy(key, ts)
        .agg(counted.cast("bigint").alias("_n"))
        .withColumn("_b", F.date_trunc(bucket, ts))
        .withColumn("_prev", F.lag(ts).over(w_in))
        .withColumn("_inner", (F.col("_prev").isNotNull() & (F.col(ts) > F.col("_prev") + gap)).cast("int"))
        .withColumn("_inner_run", F.sum("_inner").over(w_in.rowsBetween(Window.unboundedPreceding, 0)))
    )
    w_key = Window.partitionBy(key).orderBy("_b")
    summary = (
        instants.groupBy(key, "_b")
        .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.sum("_inner").alias("_inner_starts"))
        .withColumn("_prev_last", F.lag("_last").over(w_key))
        .withColumn(
            "_first_start",
            (F.col("_prev_last").isNull() | (F.col("_first") > F.col("_prev_last") + gap)).cast("int"),
        )
        .withColumn("_k", F.col("_first_start") + F.col("_inner_starts"))
        .withColumn(
            "_offset",
            F.coalesce(F.sum("_k").over(w_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
        .select(key, "_b", "_first_start", "_offset")
    )
    numbered = instants.join(summary, [key, "_b"]).withColumn(
        "_session", F.col("_offset") + F.col("_first_start") + F.col("_inner_run")
    )
    return numbered.groupBy(key, "_session").agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.sum("_n").cast("bigint").alias("records"),
    ).drop("_session")
