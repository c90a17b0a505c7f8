"""Consecutive numbering of rows in the order of a unique key, without one task.

A global ``row_number()`` moves every row to a single partition. Here the rows are
range-partitioned on the order key into buckets of similar size, each bucket numbers its
own rows as they lie sorted, and a bucket's offset is the number of rows in the buckets before it. Only the
per-bucket counts (one row per bucket) are combined globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(
    df: DataFrame,
    order_col: str,
    out_col: str,
    start: int | Column = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out_col`` = start + the row's 1-based position in ascending ``order_col``.

    ``order_col`` must be unique and non-NULL (the caller validates this); ``start`` may
    be a literal or a column holding a value that is the same on every row.
    The bucketed rows are checkpointed to the cluster's checkpoint folder, so bucket
    membership cannot change if tasks are recomputed after an executor is lost.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucketed = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_bucket", F.spark_partition_id())
        # The lower 33 bits count the rows of a partition from 0.
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1)
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: bounded by n, so it is broadcast to every task.
    offsets = (
        bucketed.groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (start_col + F.col("_before") + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos", "_before")
    )
