"""Structured Streaming jobs over folders of incoming usage and ledger files.

Each job reads Parquet files as they arrive (oldest first), keeps its progress and
state in a checkpoint folder, and survives restarts: a restarted query resumes from the
last committed offsets. A micro-batch that is executed again after a failure writes its
rows again under the same key of a ``RunLog``, where the later attempt replaces the
earlier. A target belongs to one checkpoint: a stream with another one is refused.

* ``plan_usage_totals_stream`` and ``ledger_monthly_volume_stream`` keep small
  aggregates (one row per plan or month) in complete mode; every batch commits the full
  current result and readers take the latest committed batch.
* ``hourly_usage_by_type_stream`` groups by event-time hour with a watermark that
  allows the declared lateness; it runs in update mode and readers take, per window
  and type, the row of the latest batch that changed it.
* ``failure_then_ticket_stream`` joins two streams, each of which may arrive first.
* ``allowance_alerts_stream`` keeps monthly totals and writes a row once, when it passes its limit.
* ``usage_dedup_stream`` appends each usage_id once to a Parquet table through the
  file sink, whose own log makes the output exactly-once.

Replays are recognised by usage_id across micro-batches and restarts. Where the event
instant is available the dedup state is bounded by the watermark; the plan totals and
the dedup table key on usage_id alone and keep every seen id in the state store
(RocksDB, partitioned across tasks).
"""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import as_total, hour_of, is_value, month_of, norm
from ..plans.common import usage_sums
from ..schema import TABLES
from ..sources.runlog import RunLog

# State lives in RocksDB. A batch uploads what it changed, not the whole state, and the two
# sides of a join share one store per task instead of four.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _source(spark: SparkSession, source_dir: str, table: str, max_files: int) -> DataFrame:
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    return (
        spark.readStream.schema(TABLES[table].struct())
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def _as_utc_instant(wall_clock: str):
    """A wall-clock timestamp_ntz as the instant it names in UTC, whatever the session zone.

    Event-time watermarks need an instant; timestamps here carry no zone.
    """
    c = F.col(wall_clock)
    seconds = F.date_format(c, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), seconds, F.lit("UTC"))


class TargetInUse(Exception):
    """The target holds the results of a stream with another checkpoint."""


class _Sink:
    """Writes every executed batch through a run log, keyed by stream and batch.

    The batch always runs, also when an earlier attempt committed it: only then does the
    stream's own state advance with it. With ``once_per``, rows whose key an earlier batch
    wrote are left out.
    """

    def __init__(self, target: str, once_per: list[str] | None = None):
        self.target = target
        self.once_per = once_per
        self.stream_id: str | None = None
        self.decided = Event()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.decided.wait()
        if self.stream_id is None:
            raise TargetInUse(self.target)
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        log = RunLog(batch.sparkSession, self.target)
        if self.once_per:
            earlier = log.rows("rows", rows.schema).filter(F.col("batch_id") < batch_id)
            rows = rows.join(earlier.select(*self.once_per), self.once_per, "left_anti")
        log.write(f"{self.stream_id}/{batch_id:020d}", {"rows": rows})


def _start(df: DataFrame, mode: str, target: str, checkpoint: str, available_now: bool, once_per: list[str] | None = None) -> StreamingQuery:
    earlier = RunLog(df.sparkSession, target).runs().select("run_key").limit(1).collect()
    sink = _Sink(target, once_per)
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    try:
        # A stream keeps its id for as long as its checkpoint lasts.
        if earlier and earlier[0]["run_key"].split("/")[0] != query.id:
            raise TargetInUse(
                f"{target} was written by a stream with another checkpoint; its batches can't be told from new ones. "
                "Resume from that checkpoint or name a new target."
            )
        sink.stream_id = query.id
    finally:
        sink.decided.set()
    return query


def _with_batch_id(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def _latest_batch(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows of the latest committed batch (for complete-mode sinks)."""
    rows = RunLog(spark, target).rows("rows", _with_batch_id(schema))
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id", "left_semi").drop("batch_id")


def _latest_per_key(spark: SparkSession, target: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest committed batch that changed it (update mode)."""
    rows = RunLog(spark, target).rows("rows", _with_batch_id(schema))
    values = [c for c in schema.fieldNames() if c not in keys and c != "batch_id"]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


SUBSCRIPTION_PARTS = 8

PLAN_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("total_call_minutes", T.DecimalType(20, 2)),
        T.StructField("total_data_mb", T.DecimalType(20, 2)),
        T.StructField("total_sms_count", T.DecimalType(20, 2)),
    ]
)


def plan_usage_totals_stream(
    spark: SparkSession,
    source_dir: str,
    subscription: DataFrame,
    service_plan: DataFrame,
    target: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-plan all-time usage totals current as usage files arrive."""
    usage = _source(spark, source_dir, "usage_data", max_files).dropDuplicates(["usage_id"])
    plans = subscription.select("subscription_id", "plan_id").join(service_plan.select("plan_id"), "plan_id", "left_semi")
    # A pooled subscription can hold a tenth of all records, and joins of a stream aren't
    # split at run time, so each subscription's records are dealt out over several keys.
    plans = plans.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SUBSCRIPTION_PARTS - 1))))
    totals = (
        usage.withColumn("part", F.pmod("usage_id", F.lit(SUBSCRIPTION_PARTS)).cast("int"))
        .join(plans, ["subscription_id", "part"])
        .groupBy("plan_id")
        .agg(*usage_sums())
        .select(
            "plan_id",
            as_total("call").alias("total_call_minutes"),
            as_total("data").alias("total_data_mb"),
            as_total("sms").alias("total_sms_count"),
        )
    )
    return _start(totals, "complete", target, checkpoint, available_now)


def plan_usage_totals_table(spark: SparkSession, target: str) -> DataFrame:
    """The current per-plan totals written by ``plan_usage_totals_stream``."""
    return _latest_batch(spark, target, PLAN_TOTALS_SCHEMA)


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("usage_type", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("amount", T.DecimalType(20, 2)),
    ]
)


def hourly_usage_by_type_stream(
    spark: SparkSession,
    source_dir: str,
    time_dim: DataFrame,
    target: str,
    checkpoint: str,
    lateness: str = "11 days",
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Hourly usage records and amounts per type by event time, late records included.

    Windows stay open for ``lateness`` behind the latest event seen; replays (same
    usage_id) count once and records with unknown instants are dropped.
    """
    events = (
        _source(spark, source_dir, "usage_data", max_files)
        .join(time_dim.select("time_id", F.col("full_timestamp").alias("event_at")), "time_id")
        .withColumn("event_ts", _as_utc_instant("event_at"))
        .withWatermark("event_ts", lateness)
        .dropDuplicates(["usage_id", "event_ts"])
    )
    # Hour windows are aligned on epoch time, so with the wall-clock read as UTC the
    # window holding an event starts at the event's wall-clock hour.
    hourly = (
        events.groupBy(
            F.window("event_ts", "1 hour").alias("w"),
            hour_of("event_at").alias("window_start"),
            norm("usage_type").alias("usage_type"),
        )
        .agg(F.count(F.lit(1)).alias("records"), as_total(F.sum("amount")).alias("amount"))
        .select("window_start", "usage_type", "records", "amount")
    )
    return _start(hourly, "update", target, checkpoint, available_now)


def hourly_usage_by_type_table(spark: SparkSession, target: str) -> DataFrame:
    return _latest_per_key(spark, target, HOURLY_SCHEMA, ["window_start", "usage_type"])


LEDGER_MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("total_transactions", T.LongType()),
        T.StructField("total_amount", T.DecimalType(20, 2)),
    ]
)


def ledger_monthly_volume_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Monthly ledger transaction count and amount, maintained as ledger files arrive."""
    monthly = (
        _source(spark, source_dir, "ledger", max_files)
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("total_transactions"), as_total(F.sum("amount")).alias("total_amount"))
    )
    return _start(monthly, "complete", target, checkpoint, available_now)


def ledger_monthly_volume_table(spark: SparkSession, target: str) -> DataFrame:
    return _latest_batch(spark, target, LEDGER_MONTHLY_SCHEMA)


def usage_dedup_stream(
    spark: SparkSession,
    source_dir: str,
    target: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each usage record once (first copy by usage_id) to the clean usage table."""
    clean = _source(spark, source_dir, "usage_data", max_files).dropDuplicates(["usage_id"])
    writer = clean.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def usage_dedup_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TABLES["usage_data"].struct()).parquet(target)



FOLLOWED_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("support_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)
FOLLOW_UP_DAYS = 30


def failure_then_ticket_stream(
    spark: SparkSession,
    ledger_dir: str,
    support_dir: str,
    target: str,
    checkpoint: str,
    lateness: str | None = None,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Failed account movements and the support tickets that follow within 30 days.

    A movement is written once when it arrives, and once more with each ticket that follows.
    Whichever of the two arrives first waits in the state store. By default it waits for good,
    so nothing is ever too late. If rows never arrive more than ``lateness`` behind the latest
    of their stream, name it: then whoever can't meet a partner any more leaves the store.
    """

    def moments(table: str, folder: str, at: str) -> DataFrame:
        rows = _source(spark, folder, table, max_files).withColumn(f"{at}_utc", _as_utc_instant(at))
        return rows.withWatermark(f"{at}_utc", lateness) if lateness else rows

    failed = moments("ledger", ledger_dir, "transaction_date").filter(is_value("status", "failed"))
    # Joins of streams aren't split at run time, so a busy customer is spread over periods as
    # long as a follow-up may take: a ticket follows movements of its own period or the last.
    period = F.floor(F.unix_seconds("transaction_date_utc") / (FOLLOW_UP_DAYS * 86400))
    ticket_period = F.floor(F.unix_seconds("created_at_utc") / (FOLLOW_UP_DAYS * 86400))
    tickets = moments("customer_support", support_dir, "created_at").select(
        F.col("customer_id").alias("ticket_customer"), "support_id", "created_at", "created_at_utc",
        F.explode(F.array(ticket_period, ticket_period - 1)).alias("ticket_period"),
    )
    follows = (
        (F.col("customer_id") == F.col("ticket_customer"))
        & (F.col("period") == F.col("ticket_period"))
        & (F.col("created_at_utc") >= F.col("transaction_date_utc"))
        & (F.col("created_at_utc") <= F.col("transaction_date_utc") + F.expr(f"INTERVAL {FOLLOW_UP_DAYS * 24} HOURS"))
    )
    columns = FOLLOWED_SCHEMA.fieldNames()
    followed = failed.withColumn("period", period).join(tickets, follows).select(*columns)
    alone = failed.select(*columns[:3], F.lit(None).cast("bigint").alias("support_id"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return _start(alone.unionByName(followed), "append", target, checkpoint, available_now)


def failure_then_ticket_table(spark: SparkSession, target: str) -> DataFrame:
    """Every failed movement with each ticket that followed; ticket columns are NULL if none did."""
    rows = RunLog(spark, target).rows("rows", _with_batch_id(FOLLOWED_SCHEMA)).drop("batch_id")
    followed = rows.filter("support_id IS NOT NULL")
    alone = rows.filter("support_id IS NULL").join(followed.select("transaction_id"), "transaction_id", "left_anti")
    return followed.unionByName(alone)


ALERT_KEYS = ["subscription_id", "month", "usage_type"]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("usage_type", T.StringType()),
        T.StructField("allowance", T.DecimalType(20, 2)),
    ]
)


def plan_allowances(subscription: DataFrame, service_plan: DataFrame) -> DataFrame:
    """(subscription_id, usage_type, allowance) in the unit of the usage: minutes, messages, MB."""
    allowances = F.map_from_arrays(
        F.array(F.lit("call"), F.lit("sms"), F.lit("data")),
        F.array(as_total("call_minutes"), as_total("sms_count"), as_total(F.col("data_limit_gb") * 1024)),
    )
    plans = service_plan.select("plan_id", F.explode(allowances).alias("usage_type", "allowance"))
    return subscription.select("subscription_id", "plan_id").join(plans, "plan_id").drop("plan_id")


def allowance_alerts_stream(
    spark: SparkSession,
    source_dir: str,
    time_dim: DataFrame,
    subscription: DataFrame,
    service_plan: DataFrame,
    target: str,
    checkpoint: str,
    max_files: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """One alert when a subscription's usage of a month and type passes its plan's allowance.

    Amounts below 0 don't count, so a total never falls back below the allowance. The alert
    goes out with the batch that holds the passing record. Totals are kept for good, as
    records may arrive at any time.
    """
    usage = _source(spark, source_dir, "usage_data", max_files).dropDuplicates(["usage_id"])
    totals = (
        usage.filter("amount >= 0")
        .join(time_dim.select("time_id", month_of("full_timestamp").alias("month")), "time_id")
        .groupBy("subscription_id", "month", norm("usage_type").alias("usage_type"))
        .agg(as_total(F.sum("amount")).alias("used"))
    )
    # Allowances meet the totals, not the records, so that a busy subscription is one row.
    passed = (
        totals.join(plan_allowances(subscription, service_plan), ["subscription_id", "usage_type"])
        .filter("used > allowance")
        .select(*ALERT_SCHEMA.fieldNames())
    )
    return _start(passed, "update", target, checkpoint, available_now, once_per=ALERT_KEYS)


def allowance_alerts_table(spark: SparkSession, target: str) -> DataFrame:
    """Every alert sent."""
    return RunLog(spark, target).rows("rows", _with_batch_id(ALERT_SCHEMA)).drop("batch_id")
