"""Streams that stop between their sink's commit and their own, and targets that change hands."""

import os
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from subscriber_analytics.streaming import jobs as streams
from tests.test_cases import use


def _local(path):
    return path.removeprefix("file://").removeprefix("file:")


def _deliver(make, folder, name, ids):
    make("usage_data", [use(i, "call", "1.00", 10, 1) for i in ids]).write.parquet(f"{folder}/{name}")


@pytest.fixture
def totals(spark, make, scratch):
    subscription = make("subscription", [(10, None, None, "active", 1, 1)])
    plans = make("service_plan", [(1, "Basic", None, None, None, None, None, "active")])

    def run(checkpoint, target=f"{scratch}/totals"):
        streams.plan_usage_totals_stream(spark, f"{scratch}/in/*", subscription, plans, target, checkpoint, 10).awaitTermination()
        return [int(r.total_call_minutes) for r in streams.plan_usage_totals_table(spark, target).collect()]

    return run


def test_stream_resumes_when_its_own_commit_is_missing(make, scratch, totals):
    _deliver(make, f"{scratch}/in", "a", [1, 2])
    assert totals(f"{scratch}/checkpoint") == [2]
    # A copy of the checkpoint as it is if the job stops after the sink's commit.
    copy = f"{scratch}/copy"
    shutil.copytree(_local(f"{scratch}/checkpoint"), _local(copy))
    os.remove(f"{_local(copy)}/commits/0")
    if os.path.exists(f"{_local(copy)}/commits/.0.crc"):
        os.remove(f"{_local(copy)}/commits/.0.crc")
    _deliver(make, f"{scratch}/in", "b", [2, 3, 4])
    assert totals(copy) == [4]


def test_stream_refuses_the_target_of_another_checkpoint(make, scratch, totals):
    _deliver(make, f"{scratch}/in", "a", [1, 2])
    assert totals(f"{scratch}/one") == [2]
    with pytest.raises((streams.TargetInUse, StreamingQueryException)):
        totals(f"{scratch}/two")
    assert totals(f"{scratch}/two", f"{scratch}/elsewhere") == [2]


@pytest.mark.parametrize("lateness", [None, "60 days"])
def test_tickets_follow_failures_whichever_arrives_first(spark, make, scratch, lateness):
    def day(n, second=0):
        return datetime(2025, 1, 1) + timedelta(n, second)

    def moved(i, customer, at, status=" Failed"):
        return (i, "deposit", None, at, status, None, customer)

    def ticket(i, customer, at):
        return (i, "billing", "made up for the test", "open", at, None, None, customer, 1)

    ledger = [
        [moved(1, 7, day(0)), moved(2, 7, day(5), "success"), moved(3, 8, day(2)), moved(4, None, day(2))],
        [moved(5, 7, day(20)), moved(6, 9, day(3)), moved(7, 7, day(33))],
    ]
    support = [[ticket(1, 7, day(30)), ticket(2, 9, day(3)), ticket(3, 8, day(32, 1))], [ticket(4, 7, day(30, 1)), ticket(5, 7, day(0, -1)), ticket(6, 8, day(1))]]
    for moves, tickets, name in zip(ledger, support, "ab"):
        make("ledger", moves).write.parquet(f"{scratch}/ledger/{name}")
        make("customer_support", tickets).write.parquet(f"{scratch}/support/{name}")
        streams.failure_then_ticket_stream(
            spark, f"{scratch}/ledger/*", f"{scratch}/support/*", f"{scratch}/out", f"{scratch}/checkpoint", lateness
        ).awaitTermination()
    got = streams.failure_then_ticket_table(spark, f"{scratch}/out").select("transaction_id", "support_id").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1), (3, None), (4, None), (5, 1), (5, 4), (6, 2), (7, None)]


def test_an_allowance_alert_goes_out_once_with_the_passing_record(spark, make, scratch):
    times = make("time_dim", [(1, datetime(2025, 1, 31)), (2, datetime(2025, 2, 1))])
    subscription = make("subscription", [(10, None, None, "active", 1, 1), (11, None, None, "active", 1, 9)])
    plans = make("service_plan", [(1, "Basic", None, Decimal(1), 5, 0, None, "active")])
    arriving = [
        ([use(1, "call", "3.00", 10, 1), use(2, "call", "2.00", 10, 1), use(2, "call", "2.00", 10, 1), use(3, "sms", None, 10, 1)], []),
        ([use(2, "call", "2.00", 10, 1), use(4, "call", "-3.00", 10, 1), use(5, "call", "4.00", 10, 2), use(6, "call", "9.00", 11, 1)], []),
        ([use(7, " Call", "0.01", 10, 1), use(8, "data", "1024.00", 10, 1), use(9, "sms", "1.00", 10, 1)], [("2025-01", "call"), ("2025-01", "sms")]),
        ([use(10, "call", "8.00", 10, 1), use(11, "call", "1.01", 10, 2), use(12, "call", "5.00", 10, 3)], [("2025-02", "call")]),
    ]
    sent = []
    for i, (usage, alerts) in enumerate(arriving):
        make("usage_data", usage).write.parquet(f"{scratch}/in/{i}")
        streams.allowance_alerts_stream(
            spark, f"{scratch}/in/*", times, subscription, plans, f"{scratch}/out", f"{scratch}/checkpoint", 10
        ).awaitTermination()
        sent += alerts
        got = streams.allowance_alerts_table(spark, f"{scratch}/out").collect()
        assert sorted((r.month, r.usage_type) for r in got) == sorted(sent)
