"""Erasure of former customers' personal data. All names and contact data are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from subscriber_analytics.plans import privacy
from subscriber_analytics.sources.runlog import RunLog
from subscriber_analytics.sources.tables import Tables
from tests.helpers import canonical, rows_of

DAY, NOON = date(2024, 1, 1), datetime(2024, 1, 1, 12)


@pytest.fixture
def tables(spark, make):
    def profile(customer_id, status, email="a@example.org"):
        return (customer_id, "Ada Example", "555-0100", email, 1, DAY, status)

    def subscription(customer_id, status):
        return (customer_id, DAY, DAY, status, customer_id, 1)

    people = [
        profile(1, " Inactive"), profile(1, "inactive", "b@example.org"),
        profile(2, "inactive"), profile(2, "active"),
        profile(3, "inactive"), profile(3, None),
        profile(4, "inactive"),
        profile(5, "inactive"),
        profile(None, "inactive"),
    ]
    return Tables(
        spark,
        None,
        customer_profile=make("customer_profile", people),
        subscription=make("subscription", [subscription(4, "ACTIVE "), subscription(5, "inactive"), subscription(None, "active")]),
        customer_change=make("customer_change", [(i, NOON, *profile(i, "active")) for i in (1, 2, 1)]),
        customer_support=make("customer_support", [(i, "billing", "please call", "open", NOON, None, None, i, 1) for i in (1, 2)]),
        ledger=make("ledger", [(i, "deposit", Decimal(i), NOON, "success", text, i) for i, text in [(2, "gift"), (5, None)]]),
    )


def test_only_former_customers_are_erased(tables, scratch):
    profiles = rows_of(privacy.erase_former_customers(tables, scratch, "june"))
    gone = [r for r in profiles if r[1] == "erased"]
    assert sorted(gone) == [(1, "erased", None, None, 1, DAY, " Inactive"), (1, "erased", None, None, 1, DAY, "inactive"), (5, "erased", None, None, 1, DAY, "inactive")]
    assert canonical(set(profiles) - set(gone)) == canonical({r for r in rows_of(tables.customer_profile) if r[0] not in (1, 5)})

    def column(table, *names):
        return sorted(map(tuple, privacy.erased_table(tables, scratch, table, "june").select(*names).collect()))

    changes = privacy.erased_table(tables, scratch, "customer_change", "june").filter("customer_id = 1")
    assert set(changes.select("full_name", "phone", "email").collect()) == {("erased", None, None)} and changes.count() == 2
    assert column("customer_support", "customer_id", "description") == [(1, "erased"), (2, "please call")]
    assert column("ledger", "customer_id", "amount", "description") == [(2, 2, "gift"), (5, 5, "erased")]


def test_erasing_again_changes_nothing(tables, scratch):
    once = rows_of(privacy.erase_former_customers(tables, scratch, "june"))
    after = {name: privacy.erased_table(tables, scratch, name, "june") for name in privacy.PERSONAL}
    again = privacy.erase_former_customers(tables.with_tables(**after), scratch, "july")
    assert canonical(rows_of(again)) == canonical(once)
    for name, rows in after.items():
        assert canonical(rows_of(privacy.erased_table(tables, scratch, name, "july"))) == canonical(rows_of(rows))


def test_stopped_erasure_is_not_seen_and_can_be_repeated(tables, scratch, monkeypatch):
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(RunLog, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            privacy.erase_former_customers(tables, scratch, "june")
    assert privacy.erased_table(tables, scratch, "ledger", "june").isEmpty()
    privacy.erase_former_customers(tables, scratch, "june")
    assert privacy.erased_table(tables, scratch, "ledger", "june").count() == 2


def test_matches_sql(spark, sf_dir, duck, scratch):
    got = rows_of(privacy.erase_former_customers(Tables(spark, sf_dir), scratch, "june"))
    assert any(r[1] == "erased" for r in got)
    assert canonical(got) == canonical(duck.sql(privacy.ERASE_FORMER_CUSTOMERS_SQL).fetchall())
