"""The monthly bill run: who is billed, who is set aside, and runs that are stopped or repeated."""

from datetime import date
from decimal import Decimal

import pytest

from subscriber_analytics.plans import billing_run
from subscriber_analytics.sources.runlog import RunLog
from subscriber_analytics.sources.tables import Tables
from tests.helpers import canonical, rows_of

JUNE = date(2025, 6, 1)


def bill(billing_id, start, end, subscription_id):
    return (billing_id, start, end, end, end, None, Decimal(5), "paid", subscription_id)


@pytest.fixture
def tables(spark, make):
    def subscription(subscription_id, plan_id=1, status="active", start=date(2025, 1, 1)):
        return (subscription_id, start, date(2025, 2, 1), status, 1, plan_id)

    plans = [(i, "plan", price, Decimal(1), 1, 1, 30, "inactive") for i, price in [(1, Decimal("9.50")), (2, None), (3, Decimal(0))]]
    return Tables(
        spark,
        None,
        service_plan=make("service_plan", plans),
        subscription=make(
            "subscription",
            [
                subscription(1),
                subscription(1),
                subscription(2, status=" Active "),
                subscription(3, status="inactive"),
                subscription(4, start=date(2025, 6, 30)),
                subscription(5, start=date(2025, 7, 1)),
                subscription(6, plan_id=2),
                subscription(7, plan_id=3),
                subscription(8, plan_id=99),
                subscription(9),
                subscription(10),
                subscription(11),
                subscription(12),
            ],
        ),
        billing=make(
            "billing",
            [
                bill(70, date(2025, 5, 2), date(2025, 6, 1), 9),
                bill(71, date(2025, 6, 30), date(2025, 7, 30), 10),
                bill(72, date(2025, 5, 1), date(2025, 5, 31), 11),
                # This period ends before it starts and so holds no day of June.
                bill(90, date(2025, 6, 20), date(2025, 6, 10), 12),
            ],
        ),
    )


def test_who_is_billed(tables, scratch):
    issued = billing_run.issue_monthly_bills(tables, scratch, JUNE).collect()
    assert {r["subscription_id"] for r in issued} == {1, 2, 4, 11, 12}
    assert len(issued) == 5
    assert sorted(r["billing_id"] for r in issued) == [91, 92, 93, 94, 95]
    assert {tuple(r)[1:8] for r in issued} == {
        (JUNE, date(2025, 6, 30), date(2025, 7, 1), date(2025, 7, 10), Decimal(0), Decimal("9.50"), "unpaid")
    }
    aside = billing_run.subscriptions_set_aside(tables, scratch, JUNE)
    assert sorted(map(tuple, aside.collect())) == [(6, "plan without a price"), (7, "price not above zero"), (8, "unknown plan")]
    stored = billing_run.current_bills(tables.billing, scratch)
    assert canonical(rows_of(stored)) == canonical(rows_of(tables.billing) + [tuple(r) for r in issued])


def test_second_run_issues_nothing_and_next_month_goes_on(tables, scratch):
    billing_run.issue_monthly_bills(tables, scratch, JUNE)
    before = canonical(rows_of(billing_run.current_bills(tables.billing, scratch)))
    assert billing_run.issue_monthly_bills(tables, scratch, JUNE).count() == 0
    assert canonical(rows_of(billing_run.current_bills(tables.billing, scratch))) == before
    july = billing_run.issue_monthly_bills(tables, scratch, date(2025, 7, 15)).collect()
    assert {r["subscription_id"] for r in july} == {1, 2, 4, 5, 9, 11, 12}
    assert min(r["billing_id"] for r in july) == 96


def test_stopped_run_bills_nobody_twice(tables, scratch, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(RunLog, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            billing_run.issue_monthly_bills(tables, scratch, JUNE)
    assert rows_of(billing_run.current_bills(tables.billing, scratch)) == rows_of(tables.billing)
    assert billing_run.issue_monthly_bills(tables, scratch, JUNE).count() == 5
    assert billing_run.current_bills(tables.billing, scratch).groupBy("billing_id").count().filter("count > 1").isEmpty()


def test_matches_sql(spark, sf_dir, duck, scratch):
    got = rows_of(billing_run.issue_monthly_bills(Tables(spark, sf_dir), scratch, JUNE))
    assert got
    assert canonical(got) == canonical(duck.sql(billing_run.JUNE_BILL_RUN_SQL).fetchall())
