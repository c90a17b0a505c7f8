"""Load jobs: typing incoming data, deriving stored columns, posting ledger batches,
keeping usage snapshots and publishing clean tables.

Writes never replace a table that is being read: jobs write to a new folder, or append
through a ``RunLog`` so that a stopped run leaves nothing visible and a rerun neither
doubles nor loses rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import final_amount, norm, part_of_day, weekday_name
from ..operators.ids import number_in_order
from ..schema import BASE_TABLES, CHECKS, DATE_ORDER, LOAD_TIME, LONG, NULL, SNAPSHOT_TABLE, TABLES
from ..sources.runlog import RunLog
from ..sources.tables import Tables, read_table, table_path
from . import integrity
from .ledger import customer_ledger
from .usage import plan_usage_totals


class BatchRejected(Exception):
    """A batch failed validation as a whole; nothing was written."""


def _stamp(value: datetime | str) -> Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def conform_table(df: DataFrame, table: str, present_only: bool = False, fold: bool = True) -> DataFrame:
    """Match incoming columns by name (case ignored) and coerce them to the declared types.

    Values that do not parse become NULL; enumeration columns are trimmed and
    lower-cased unless ``fold`` is off; declared columns missing from the input are NULL,
    or left out with ``present_only``.
    """
    by_name = {c.lower(): c for c in df.columns}
    cols = []
    for c in TABLES[table].columns:
        src = by_name.get(c.name.lower())
        if src is None and present_only:
            continue
        v = F.col(f"`{src}`").try_cast(c.dtype) if src is not None else F.lit(None).cast(c.dtype)
        if c.domain and fold:
            v = norm(v)
        cols.append(v.alias(c.name))
    return df.select(*cols)


def apply_defaults(df: DataFrame, table: str, as_of: datetime | str) -> DataFrame:
    """Fill declared columns that the input omits with their defaults (load time or NULL).

    A column that is present is never filled, so its explicit NULLs stay NULL. The
    result has the table's declared columns in declared order.
    """
    present = set(df.columns)
    cols = []
    for c in TABLES[table].columns:
        if c.name in present:
            cols.append(F.col(c.name))
        elif c.default == LOAD_TIME:
            cols.append(_stamp(as_of).cast(c.dtype).alias(c.name))
        elif c.default == NULL or not c.required:
            cols.append(F.lit(None).cast(c.dtype).alias(c.name))
        else:
            raise ValueError(f"{table}.{c.name} is required and has no default")
    return df.select(*cols)


def derive_final_amount(billing: DataFrame) -> DataFrame:
    """Bills with their stored final amount: total minus discount, NULL read as 0."""
    return billing.withColumn("final_amount", final_amount())


def build_time_dimension(time_dim: DataFrame) -> DataFrame:
    """Each recorded instant with its weekday name and part of day."""
    return time_dim.select(
        "time_id",
        "full_timestamp",
        weekday_name("full_timestamp").alias("day_of_week"),
        part_of_day("full_timestamp").alias("part_of_day"),
    )


def _validate_batch(batch: DataFrame, order_col: str) -> None:
    bad = batch.groupBy(order_col).count().filter(F.col(order_col).isNull() | (F.col("count") > 1))
    if not bad.isEmpty():
        raise BatchRejected(f"{order_col} must be unique and non-NULL across the batch")


def assign_ledger_ids(stored: DataFrame, batch: DataFrame, order_col: str = "batch_seq") -> DataFrame:
    """Number batch rows M+1, M+2, ... in ``order_col`` order, M the largest stored id.

    An empty store gives M = 0. The order column must be unique and non-NULL.
    """
    _validate_batch(batch, order_col)
    top = stored.agg(F.max("transaction_id").alias("m")).first()["m"] or 0
    cols = [c for c in batch.columns if c != "transaction_id"]
    return number_in_order(batch.select(*cols), order_col, "transaction_id", start=int(top)).select(
        "transaction_id", *cols
    )


def _default_reject() -> Column:
    return F.coalesce(F.col("amount") < 0, F.lit(False))


LEDGER_COLUMNS = TABLES["ledger"].column_names


def post_ledger_batch(
    stored: DataFrame,
    batch: DataFrame,
    log_path: str,
    batch_key: str,
    as_of: datetime | str | None = None,
    reject: Column | None = None,
    order_col: str = "batch_seq",
    confirm_customer: int | None = None,
) -> DataFrame:
    """Post a batch of account movements as one all-or-nothing append.

    Ids are assigned first (M + position in ``order_col`` order), then rows matching
    ``reject`` (default: amount < 0; NULL amounts and failed statuses are kept) are set
    aside, so rejects leave gaps. Accepted and rejected rows are written together and
    committed under ``batch_key``; a rerun of a committed key posts nothing again, and a
    stopped run is invisible and simply redone. Returns the posted ledger: stored rows
    plus every committed batch.

    With ``confirm_customer``, that customer's ledger is read back after the posting and kept
    as its confirmation; see ``posting_confirmation``.
    """
    log = RunLog(stored.sparkSession, log_path)
    if log.committed_run(batch_key) is None:
        if as_of is not None:
            batch = _with_defaults(batch, as_of)
        numbered = assign_ledger_ids(posted_ledger(stored, log_path), batch, order_col)
        rejected = reject if reject is not None else _default_reject()
        numbered = numbered.withColumn("_rejected", rejected)
        log.write(
            batch_key,
            {
                "accepted": numbered.filter(~F.col("_rejected")).select(*LEDGER_COLUMNS),
                "rejected": numbered.filter(F.col("_rejected")).select(*LEDGER_COLUMNS, order_col),
            },
        )
    if confirm_customer is not None and log.committed_run(_confirmation_key(batch_key)) is None:
        log.write(_confirmation_key(batch_key), {"confirmation": posted_customer_ledger(stored, log_path, confirm_customer)})
    return posted_ledger(stored, log_path)


def _confirmation_key(batch_key: str) -> str:
    return f"{batch_key}/confirmation"


def posting_confirmation(spark: SparkSession, log_path: str, batch_key: str) -> DataFrame:
    """The ledger of the confirmed customer as it stood after the posting, newest first."""
    rows = RunLog(spark, log_path).rows("confirmation", TABLES["ledger"].struct(), _confirmation_key(batch_key))
    return rows.orderBy(F.col("transaction_date").desc_nulls_last())


def _with_defaults(batch: DataFrame, as_of: datetime | str) -> DataFrame:
    """Fill an omitted transaction_date with the load time, keeping the order column."""
    if "transaction_date" in batch.columns:
        return batch
    return batch.withColumn("transaction_date", _stamp(as_of))


def posted_ledger(stored: DataFrame, log_path: str) -> DataFrame:
    """The stored ledger plus every committed batch posting."""
    log = RunLog(stored.sparkSession, log_path)
    schema = TABLES["ledger"].struct()
    return stored.select(*LEDGER_COLUMNS).unionByName(log.rows("accepted", schema))


def posted_customer_ledger(stored: DataFrame, log_path: str, customer_id: int) -> DataFrame:
    """One customer's movements after the postings, newest first."""
    posted = Tables(stored.sparkSession, None, ledger=posted_ledger(stored, log_path))
    return customer_ledger(posted, customer_id)


def rejected_ledger_rows(spark: SparkSession, log_path: str, order_col: str = "batch_seq") -> DataFrame:
    """Rows set aside by committed postings, with the ids they were assigned."""
    schema = TABLES["ledger"].struct().add(order_col, LONG)
    return RunLog(spark, log_path).rows("rejected", schema)


SNAPSHOT_SCHEMA = TABLES[SNAPSHOT_TABLE].struct()


def usage_snapshot_rows(t: Tables, as_of: datetime | str) -> DataFrame:
    """Per-plan all-time usage totals stamped with ``as_of`` (SMS total as an integer)."""
    return plan_usage_totals(t).select(
        "plan_id",
        "total_call_minutes",
        "total_data_mb",
        F.round("total_sms_count", 0).cast("bigint").alias("total_sms_count"),
        _stamp(as_of).alias("report_generated_at"),
    )


def append_usage_snapshot(t: Tables, log_path: str, as_of: datetime | str) -> DataFrame:
    """Append per-plan totals stamped ``as_of`` to the snapshot history; returns them.

    Refused as a whole when the history already holds any (plan_id, as_of) pair of the
    run. Appends go through a run log, so a stopped run leaves no partial rows and a
    rerun with the same as_of writes the rows exactly once.
    """
    log = RunLog(t.spark, log_path)
    # One row per plan, checked and written without totalling all usage twice.
    rows = usage_snapshot_rows(t, as_of).checkpoint()
    stamp = _stamp(as_of)
    stored = log.rows("rows", SNAPSHOT_SCHEMA).filter(F.col("report_generated_at") == stamp)
    if not stored.join(rows, ["plan_id", "report_generated_at"], "left_semi").isEmpty():
        raise BatchRejected(f"the snapshot history already holds rows stamped {as_of}")
    key = str(as_of)
    log.write(key, {"rows": rows})
    return log.rows("rows", SNAPSHOT_SCHEMA, run_key=key)


def plan_usage_history(spark: SparkSession, log_path: str) -> DataFrame:
    """Every stored plan usage snapshot, newest first."""
    return RunLog(spark, log_path).rows("rows", SNAPSHOT_SCHEMA).orderBy(F.col("report_generated_at").desc())


def snapshot_rows_at(spark: SparkSession, log_path: str, as_of: datetime | str) -> DataFrame:
    """The committed snapshot rows of one run time."""
    return RunLog(spark, log_path).rows("rows", SNAPSHOT_SCHEMA).filter(
        F.col("report_generated_at") == _stamp(as_of)
    )


def refresh_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the twelve base tables published under ``target`` from ``source`` and list
    the row counts read.

    Each refresh writes a complete set of tables, unchanged and with their declared
    schemas, to a new folder ``target/base/<run_id>`` and then commits it in
    ``target/_refresh``. ``current_tables_folder`` names the latest committed set, so the
    replacement takes effect at once, a stopped refresh is never seen, and nothing is
    deleted. The snapshot history elsewhere under ``target`` is not touched. Safe to
    repeat: every run publishes the same tables.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("refresh_tables must publish to a folder other than the one it reads")
    log = RunLog(spark, f"{target.rstrip('/')}/_refresh")
    run_id = log.new_run_id()
    folder = f"{target.rstrip('/')}/base/{run_id}"
    counts = []
    for name in BASE_TABLES:
        read_table(spark, source, name).write.mode("errorifexists").parquet(table_path(folder, name))
        counts.append((name, read_table(spark, folder, name).count()))
    log.commit(run_id, "refresh")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def current_tables_folder(spark: SparkSession, target: str) -> str | None:
    """The folder holding the latest committed refresh of the base tables under ``target``."""
    run_id = RunLog(spark, f"{target.rstrip('/')}/_refresh").latest_run()
    return f"{target.rstrip('/')}/base/{run_id}" if run_id else None


def quarantine_invalid_usage(t: Tables, target: str) -> DataFrame:
    """Split distinct usage rows into loadable rows and quarantined rows.

    Rules in order: 'required' (amount NULL), 'domain' (type not call/sms/data after
    trimming and lower-casing), 'subscription' (unknown subscription), 'time' (unknown
    instant). Writes the rows once to ``target``, partitioned by ``outcome``: 'clean' (type
    normalised) or the first rule a row breaks. Returns (usage_id, outcome).
    """
    usage = t.usage_data.distinct()
    known_sub = t.subscription.select("subscription_id").distinct().withColumn("_sub", F.lit(True))
    known_time = t.time_dim.select("time_id").distinct().withColumn("_time", F.lit(True))
    outcome = (
        F.when(F.col("amount").isNull(), "required")
        .when(~norm("usage_type").isin("call", "sms", "data") | F.col("usage_type").isNull(), "domain")
        .when(F.col("_sub").isNull(), "subscription")
        .when(F.col("_time").isNull(), "time")
        .otherwise("clean")
    )
    judged = (
        usage.join(known_sub, "subscription_id", "left")
        .join(known_time, "time_id", "left")
        .withColumn("outcome", outcome)
    )
    loaded_type = F.when(F.col("outcome") == "clean", norm("usage_type")).otherwise(F.col("usage_type"))
    judged.withColumn("usage_type", loaded_type).select(*TABLES["usage_data"].column_names, "outcome").write.partitionBy(
        "outcome"
    ).mode("errorifexists").parquet(target)
    written = t.spark.read.parquet(target)
    return written.select("usage_id", "outcome")


def dedupe_usage_records(usage: DataFrame, target: str) -> DataFrame:
    """Write the distinct usage rows to ``target`` and return the written table."""
    usage.distinct().write.mode("errorifexists").parquet(target)
    return usage.sparkSession.read.parquet(target)


def usage_upsert_by_id(stored: DataFrame, batch: DataFrame, target: str) -> DataFrame:
    """Merge a batch into the stored usage by usage_id and write the merged table.

    A batch row replaces the stored row of its usage_id or is inserted; stored rows
    without a batch row stay. Merging the same batch again changes nothing. A batch with
    two different rows for one usage_id is refused.
    """
    incoming = batch.distinct()
    if not incoming.groupBy("usage_id").count().filter("count > 1").isEmpty():
        raise BatchRejected("the batch corrects a usage_id in two different ways")
    merged = stored.distinct().join(incoming.select("usage_id"), "usage_id", "left_anti").unionByName(
        incoming, allowMissingColumns=False
    )
    merged.select(*TABLES["usage_data"].column_names).write.mode("errorifexists").parquet(target)
    return stored.sparkSession.read.parquet(target)


def _broken_rule(table: str) -> Column:
    """The first declared rule on single rows that a row breaks, or NULL."""
    rules = [("required", c.name, F.col(c.name).isNull()) for c in TABLES[table].columns if c.required]
    rules += [("domain", c.name, ~norm(c.name).isin(*c.domain)) for c in TABLES[table].columns if c.domain]
    rules += [("check", c.column, ~F.expr(c.predicate)) for c in CHECKS if c.table == table]
    rules += [("date_order", start, F.col(start) >= F.col(end)) for name, start, end in DATE_ORDER if name == table]
    return F.coalesce(*[F.when(broken, f"{rule}: {column}") for rule, column, broken in rules])


def full_reload_with_audit(spark: SparkSession, source: str, target: str, as_of: datetime | str) -> DataFrame:
    """The nightly load: read raw tables, conform types, apply defaults, audit every rule,
    and publish clean tables with final amounts and time labels.

    The audit sees values as delivered, so an enumeration in the wrong case is reported
    before it is put right. Exact replays are dropped, and rows that break a rule on their
    own values are set aside under ``rejected`` with the rule as their ``reason``. Everything
    becomes visible at once when the run is committed; ``current_tables_folder`` then names
    the published tables. A stopped run leaves the earlier ones in place and can be repeated.
    Returns (table_name, row_count, rejected, findings): rows published, rows set aside and
    findings of the audit per table.
    """
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError("the reload must not overwrite the folder it reads")
    log = RunLog(spark, f"{target.rstrip('/')}/_refresh")
    run_id = log.new_run_id()
    folder = f"{target.rstrip('/')}/base/{run_id}"
    derive = {"billing": derive_final_amount, "time_dim": build_time_dimension}
    staged, counts = {}, []
    for name in BASE_TABLES:
        raw = spark.read.parquet(table_path(source, name))
        typed = apply_defaults(conform_table(raw, name, present_only=True, fold=False), name, as_of)
        typed.write.parquet(table_path(f"{folder}/staged", name))
        staged[name] = read_table(spark, f"{folder}/staged", name)
    summary = integrity.integrity_report_all(Tables(spark, None, **staged), f"{folder}/findings")
    for name, rows in staged.items():
        judged = rows.distinct().withColumn("reason", _broken_rule(name))
        clean = conform_table(judged.filter("reason IS NULL").drop("reason"), name)
        derive.get(name, lambda df: df)(clean).write.parquet(table_path(folder, name))
        judged.filter("reason IS NOT NULL").write.parquet(table_path(f"{folder}/rejected", name))
        published, rejected = (spark.read.parquet(table_path(f, name)).count() for f in (folder, f"{folder}/rejected"))
        counts.append((name, published, rejected))
    log.commit(run_id, f"reload {run_id}")
    rows = spark.createDataFrame(counts, "table_name string, row_count bigint, rejected bigint")
    per_table = summary.groupBy("table_name").agg(F.sum("findings").cast("bigint").alias("findings"))
    return rows.join(per_table, "table_name", "left").select(
        "table_name", "row_count", "rejected", F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings")
    )


DERIVE_FINAL_AMOUNT_SQL = """
SELECT *, coalesce(total_amount, 0) - coalesce(discount_amount, 0) AS final_amount FROM billing
"""

BUILD_TIME_DIMENSION_SQL = """
SELECT time_id, full_timestamp, dayname(full_timestamp) AS day_of_week,
       CASE WHEN full_timestamp IS NULL THEN NULL
            WHEN hour(full_timestamp) < 6 OR hour(full_timestamp) >= 21 THEN 'night'
            WHEN hour(full_timestamp) < 12 THEN 'morning'
            WHEN hour(full_timestamp) < 18 THEN 'afternoon' ELSE 'evening' END AS part_of_day
FROM time_dim
"""

REFRESH_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in BASE_TABLES
)

APPEND_USAGE_SNAPSHOT_SQL = """
SELECT sp.plan_id,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'call' THEN u.amount ELSE 0 END) AS total_call_minutes,
       sum(CASE WHEN lower(trim(u.usage_type)) = 'data' THEN u.amount ELSE 0 END) AS total_data_mb,
       CAST(round(sum(CASE WHEN lower(trim(u.usage_type)) = 'sms' THEN u.amount ELSE 0 END), 0) AS BIGINT) AS total_sms_count,
       TIMESTAMP '2025-06-15 12:00:00' AS report_generated_at
FROM service_plan sp JOIN subscription s ON s.plan_id = sp.plan_id
JOIN (SELECT DISTINCT * FROM usage_data) u ON u.subscription_id = s.subscription_id
GROUP BY sp.plan_id
"""

QUARANTINE_INVALID_USAGE_SQL = """
SELECT u.usage_id,
       CASE WHEN u.amount IS NULL THEN 'required'
            WHEN u.usage_type IS NULL OR lower(trim(u.usage_type)) NOT IN ('call', 'sms', 'data') THEN 'domain'
            WHEN NOT EXISTS (SELECT 1 FROM subscription s WHERE s.subscription_id = u.subscription_id) THEN 'subscription'
            WHEN NOT EXISTS (SELECT 1 FROM time_dim t WHERE t.time_id = u.time_id) THEN 'time'
            ELSE 'clean' END AS outcome
FROM (SELECT DISTINCT * FROM usage_data) u
"""

DEDUPE_USAGE_RECORDS_SQL = """
SELECT DISTINCT * FROM usage_data
"""
