"""Reports that follow customers and subscriptions through time."""

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from subscriber_analytics.operators.asof import with_valid_record
from subscriber_analytics.plans import billing, churn, customers, load
from subscriber_analytics.sources.tables import Tables

START = datetime(2025, 1, 1)


def test_valid_record_matches_brute_force(spark):
    """Made-up events and records: one busy key, equal times, a NULL key, events before any record."""
    events = [(i, i % 3 if i % 3 else 1, START + timedelta(hours=7 * i)) for i in range(60)]
    events += [(100, None, START), (101, 1, None), (102, 9, START), (103, 2, START - timedelta(days=3))]
    records = [(n, 1 + n % 2, START + timedelta(hours=14 * (n // 2)), None if n == 8 else f"v{n}") for n in range(40)]
    records += [(40, 1, START + timedelta(hours=14), "later of one time"), (41, None, START, "no key")]

    def valid(key, at):
        if key is None or at is None:
            return None
        earlier = [(r[2], r[0], r[3]) for r in records if r[1] == key and r[2] <= at]
        return max(earlier, key=lambda r: r[:2])[2] if earlier else None

    got = with_valid_record(
        spark.createDataFrame(events, "id int, key int, at timestamp_ntz"),
        spark.createDataFrame(records, "n int, key int, since timestamp_ntz, value string"),
        "key", "at", "since", "n", ["value"],
    ).collect()
    assert {r.id: r.value for r in got} == {i: valid(key, at) for i, key, at in events}
    assert len(got) == len(events)


def test_last_version_is_the_current_customer(spark, sf_dir):
    t = Tables(spark, sf_dir)
    known = t.customer_change.select("customer_id").distinct()
    last = customers.customer_history(t).filter("valid_to IS NULL").select("customer_id", *customers.VERSION_COLUMNS)
    current = customers.customer_upsert(t).join(known, "customer_id", "left_semi").select(last.columns)
    assert last.count() == known.count()
    assert last.exceptAll(current).isEmpty()


def test_last_balance_is_what_the_bills_leave_open(spark, sf_dir):
    t = Tables(spark, sf_dir)
    order = F.struct(F.col("entry_date").isNull(), "entry_date", "entry_type", "entry_id")
    last = billing.customer_account_statement(t).groupBy("customer_id").agg(F.max_by("balance", order).alias("balance"))
    owed = (
        billing.outstanding_balance_per_bill(t)
        .join(t.billing.select("billing_id", "subscription_id"), "billing_id")
        .join(t.subscription, "subscription_id")
        .groupBy("customer_id")
        .agg(F.sum("balance").alias("owed"))
    )
    assert last.join(owed, "customer_id", "full").filter(~F.col("balance").eqNullSafe(F.col("owed"))).isEmpty()


def test_churn_risk_ranks_silent_subscriptions_first(spark, sf_dir):
    t = Tables(spark, sf_dir)
    later = t.time_dim.filter("full_timestamp >= '2025-04-01' AND full_timestamp < '2025-06-30'").select("time_id")
    seen = t.usage_data.join(later, "time_id", "left_semi").select("subscription_id").distinct()
    rows = (
        churn.churn_risk(t)
        .join(seen.withColumn("seen", F.lit(True)), "subscription_id", "left")
        .select("churn_probability", F.col("seen").isNull().alias("silent"))
        .collect()
    )
    silent = [r.churn_probability for r in rows if r.silent]
    active = [r.churn_probability for r in rows if not r.silent]
    ahead = sum((s > a) + 0.5 * (s == a) for s in silent for a in active)
    assert ahead / (len(silent) * len(active)) >= 0.88
    assert sum((r.churn_probability - r.silent) ** 2 for r in rows) / len(rows) <= 0.09


def test_churn_risk_without_earlier_behaviour(spark, make):
    times = [(1, datetime(2025, 3, 20)), (2, datetime(2025, 4, 2)), (3, datetime(2024, 12, 20))]
    usage = [(1, "call", Decimal(1), 10, 1, 1), (2, "call", Decimal(1), 11, 1, 2), (3, "call", Decimal(1), 99, 1, 1)]
    subscriptions = [(n, date(2024, 1, 1), date(2025, 12, 31), "active", 1, 1) for n in (10, 11, 12)]

    def risk(usage_rows):
        t = Tables(spark, None, time_dim=make("time_dim", times), usage_data=make("usage_data", usage_rows),
                   subscription=make("subscription", subscriptions))
        return [tuple(r) for r in churn.churn_risk(t).collect()]

    assert risk(usage) == [(10, 0.5)]
    # The only earlier lesson, on 1 January, ended with usage in March.
    assert risk(usage + [(4, "call", Decimal(1), 10, 1, 3)]) == [(10, 0.0)]
    assert risk([]) == []


def test_posted_ledger_of_one_customer_is_newest_first(spark, make, scratch):
    def movement(i, amount, day, customer_id=1):
        return (i, "deposit", Decimal(amount), datetime(2025, 1, day), "success", "made-up movement", customer_id)

    stored = make("ledger", [movement(1, 5, 1), movement(2, 5, 3, customer_id=2)])
    batch = make("ledger", [movement(1, 7, 9), movement(2, -1, 8), movement(3, 6, 4)]).withColumnRenamed("transaction_id", "batch_seq")
    load.post_ledger_batch(stored, batch, scratch, "january")
    got = load.posted_customer_ledger(stored, scratch, 1).collect()
    assert [(r.transaction_id, r.amount) for r in got] == [(3, Decimal(7)), (5, Decimal(6)), (1, Decimal(5))]


def test_behaviour_at_several_moments_comes_from_one_pass(spark):
    days = [(10, date(2025, 1, 1), 2), (10, date(2025, 3, 2), 1), (11, date(2025, 1, 31), 4), (12, date(2025, 3, 5), 1)]
    daily = spark.createDataFrame(days, "subscription_id bigint, day date, records bigint")
    subscriptions = spark.createDataFrame([(n, date(2025, 1, 1), date(2025, 12, 31)) for n in (10, 11, 12)], "subscription_id bigint, start_date date, end_date date")
    known = churn._behaviour(daily, subscriptions, [date(2025, 2, 1), date(2025, 3, 3)])
    rows = known.select("subscription_id", "moment", "silent", "silent_days", "active_days", "records_7", "records_90").collect()
    assert sorted(tuple(r) for r in rows) == [
        (10, date(2025, 2, 1), 0.0, 31, 1, 0, 2),
        (10, date(2025, 3, 3), 1.0, 1, 2, 1, 3),
        (11, date(2025, 2, 1), 1.0, 1, 1, 4, 4),
        (11, date(2025, 3, 3), 1.0, 31, 1, 0, 4),
    ]
