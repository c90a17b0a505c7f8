"""Edge cases on small tables built here, including odd rows the sample data may lack."""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from subscriber_analytics.plans import billing, customers, ledger, load, network, referential, support, usage
from subscriber_analytics.plans.common import distinct_usage
from subscriber_analytics.schema import BASE_TABLES
from subscriber_analytics.sources.tables import Tables


def ts(s):
    return datetime.fromisoformat(s)


def ticket(i, status, created, closed, priority="high", customer=1, employee=9001):
    return (i, "technical", "made-up ticket text", status, ts(created), ts(closed) if closed else None, priority, customer, employee)


def test_resolution_hours_truncate_toward_zero(spark, make):
    rows = [
        ticket(1, "closed", "2025-01-01 10:50:00", "2025-01-01 12:10:00"),  # 1 h 20 min -> 1
        ticket(2, " Closed", "2025-01-01 12:00:00", "2025-01-01 10:30:00"),  # -1 h 30 min -> -1
        ticket(3, "closed", "2025-01-01 10:00:00", None),  # no closing time: ignored
        ticket(4, "in_progress", "2025-01-01 10:00:00", "2025-01-09 10:00:00"),  # not closed: ignored
    ]
    t = Tables(spark, None, customer_support=make("customer_support", rows))
    assert support.avg_resolution_hours(t).collect()[0][0] == 0.0
    by_priority = support.resolution_hours_by_priority(t).collect()
    assert [(r.priority, r.tickets, r.max_resolution_hours) for r in by_priority] == [("high", 2, 1)]


def test_resolution_hours_null_when_none_qualify(spark, make):
    t = Tables(spark, None, customer_support=make("customer_support", [ticket(1, "open", "2025-01-01 10:00:00", None)]))
    rows = support.avg_resolution_hours(t).collect()
    assert len(rows) == 1 and rows[0][0] is None


def plan(i, name, price=D("10.00")):
    return (i, name, price, D("5.00"), 100, 50, 30, "active")


def sub(i, customer, plan_id, status="active", start=date(2024, 1, 1), end=date(2025, 12, 31)):
    return (i, start, end, status, customer, plan_id)


def bill(i, sub_id, total, discount=D("0.00"), status="paid", start=date(2025, 4, 1), end=date(2025, 4, 30)):
    return (i, start, end, date(2025, 5, 1), date(2025, 5, 15), discount, total, status, sub_id)


def customer(i, name, location=1, phone=None, email=None, status="active"):
    return (i, name, phone, email, location, date(2024, 1, 1), status)


def test_top_plans_fold_names_and_break_ties(spark, make):
    plans = [plan(1, "Basic"), plan(2, "basic"), plan(3, "Zeta"), plan(4, "Alpha")]
    subs = [sub(10, 1, 1), sub(11, 1, 2), sub(12, 1, 3), sub(13, 1, 4), sub(14, 1, 99)]
    bills = [
        bill(1, 10, D("5.00")), bill(2, 11, D("5.00")),  # Basic + basic = 10
        bill(3, 12, D("10.00")), bill(4, 13, D("10.00")),  # a tie between Alpha and Zeta
        bill(5, 14, D("99.00")),  # unknown plan: dropped
        bill(6, 12, None, D("1.00")),  # NULL total counts as 0: -1
    ]
    t = Tables(spark, None, service_plan=make("service_plan", plans), subscription=make("subscription", subs), billing=make("billing", bills))
    top = billing.top_plans_by_revenue(t, n=2).collect()
    assert [(r.plan_name, r.total_revenue) for r in top] == [("Alpha", D("10.00")), ("Basic", D("10.00"))]


def test_above_average_excludes_equal_mean(spark, make):
    subs = [sub(10, 1, 1), sub(11, 2, 1), sub(12, 3, 1)]
    bills = [bill(1, 10, D("10.00")), bill(2, 11, D("20.00")), bill(3, 11, D("40.00")), bill(4, 12, D("20.00"))]
    # Mean over bills is 22.50; customer means are 10, 30 and 20.
    t = Tables(
        spark, None,
        subscription=make("subscription", subs), billing=make("billing", bills),
        customer_profile=make("customer_profile", [customer(1, "A"), customer(2, "B"), customer(2, "B"), customer(3, "C")]),
    )
    rows = billing.above_average_customers(t).collect()
    assert [(r.customer_id, r.avg_bill) for r in rows] == [(2, 30.0)]


def test_latest_bills_keep_ties_per_subscription(spark, make):
    subs = [sub(10, 1, 1), sub(11, 1, 1)]
    bills = [
        bill(1, 10, D("1.00"), end=date(2025, 4, 30)),
        bill(2, 10, D("2.00"), end=date(2025, 4, 30)),
        bill(3, 10, D("3.00"), end=date(2025, 3, 31)),
        bill(4, 11, D("4.00"), discount=D("5.00"), end=date(2025, 1, 31)),
    ]
    t = Tables(spark, None, subscription=make("subscription", subs), billing=make("billing", bills),
               customer_profile=make("customer_profile", [customer(1, "A")]))
    got = sorted((r.billing_id, r.final_amount) for r in billing.latest_bills(t).collect())
    assert got == [(1, D("1.00")), (2, D("2.00")), (4, D("-1.00"))]


def payment(i, bill_id, status, amount=D("10.00"), when="2025-05-10 10:00:00"):
    return (i, ts(when) if when else None, amount, status, bill_id)


def test_billing_summary_notes(spark, make):
    subs = [sub(10, 5, 1)]
    bills = [bill(1, 10, D("10.00"), status="paid"), bill(2, 10, D("10.00"), status="pending", start=date(2025, 5, 1)),
             bill(3, 10, D("10.00"), status="unpaid", start=date(2025, 6, 1))]
    pays = [payment(1, 1, "completed"), payment(1, 1, "completed"), payment(2, 2, " Pending")]
    t = Tables(spark, None, subscription=make("subscription", subs), billing=make("billing", bills),
               payment=make("payment", pays), customer_profile=make("customer_profile", [customer(5, "E"), customer(5, "E")]))
    rows = billing.customer_billing_summary(t, customer_id=5).collect()
    assert [(r.billing_id, r.billing_note) for r in rows] == [
        (3, billing.NOTE_CHECK), (2, billing.NOTE_PENDING), (1, billing.NOTE_FULLY_PAID)
    ]
    assert billing.customer_billing_summary(t, customer_id=6).count() == 0


def ledger_row(i, amount, when, status="success", kind="deposit", customer_id=1):
    return (i, kind, D(amount), ts(when), status, "made-up movement", customer_id)


def test_monthly_volume_clamps_month_end_and_has_no_upper_bound(spark, make):
    rows = [
        ledger_row(1, "1.00", "2025-02-27 23:59:59"),
        ledger_row(2, "2.00", "2025-02-28 00:00:00"),
        ledger_row(3, "4.00", "2026-01-01 00:00:00"),
    ]
    t = Tables(spark, None, ledger=make("ledger", rows))
    got = [(r.month, r.total_transactions, r.total_amount) for r in ledger.monthly_transaction_volume(t, as_of="2025-05-31 09:00:00").collect()]
    assert got == [("2026-01", 1, D("4.00")), ("2025-02", 1, D("2.00"))]


def test_failed_transactions_count_each_side(spark, make):
    rows = [ledger_row(1, "1", "2025-01-01 00:00:00", "failed"), ledger_row(2, "1", "2025-01-02 00:00:00", "FAILED ")]
    tickets = [ticket(i, "open", "2025-01-01 10:00:00", None) for i in (1, 2, 3)]
    t = Tables(spark, None, ledger=make("ledger", rows), customer_support=make("customer_support", tickets),
               customer_profile=make("customer_profile", [customer(1, "A")]))
    got = ledger.failed_transactions_with_support(t).collect()
    assert [(r.failed_txns, r.support_tickets) for r in got] == [(2, 3)]


def use(i, kind, amount, sub_id, time_id, element=300001):
    return (i, kind, D(amount) if amount is not None else None, sub_id, element, time_id)


def test_usage_window_and_rounding(spark, make):
    times = [(1, ts("2025-05-01 00:00:00")), (2, ts("2025-05-31 23:59:59.500000")), (3, ts("2025-06-01 00:00:00"))]
    rows = [
        use(1, "data", "5.12", 10, 1), use(1, "data", "5.12", 10, 1),  # a replay counts once
        use(2, " Call", "3.00", 10, 2),
        use(3, "sms", "7.00", 10, 3),  # at the end: outside
        use(4, "mms", "1.00", 10, 1),
    ]
    t = Tables(spark, None, usage_data=make("usage_data", rows), time_dim=make("time_dim", times),
               subscription=make("subscription", [sub(10, 1, 1)]), service_plan=make("service_plan", [plan(1, "Basic")]),
               customer_profile=make("customer_profile", [customer(1, "A")]))
    got = usage.active_plan_usage(t).collect()
    assert [(r.total_call_minutes, r.total_data_gb, r.total_sms_sent) for r in got] == [(D("3.00"), D("0.01"), D("0.00"))]


def test_all_null_usage_total_is_null(spark, make):
    rows = [use(1, "data", None, 10, 1)]
    t = Tables(spark, None, usage_data=make("usage_data", rows), subscription=make("subscription", [sub(10, 1, 1)]),
               service_plan=make("service_plan", [plan(1, "Basic")]))
    got = usage.plan_usage_totals(t).collect()
    assert [(r.total_call_minutes, r.total_data_mb) for r in got] == [(D("0.00"), None)]


def test_customers_by_city_groups(spark, make):
    geo = [(1, "Oslo", "A"), (2, "oslo", "B"), (3, None, "C"), (4, None, "D"), (5, "Empty", "E")]
    cps = [customer(1, "a", 1), customer(2, "b", 2), customer(2, "b", 2), customer(3, "c", 3), customer(4, "d", 4), customer(5, "e", 77)]
    t = Tables(spark, None, geo_location=make("geo_location", geo), customer_profile=make("customer_profile", cps))
    got = sorted(((r.city or ""), r.num_customers) for r in customers.customers_by_city(t).collect())
    assert got == [("", 2), ("Oslo", 2)]


def test_cascade_delete_refuses_blocked_and_removes_links(spark, make, scratch):
    subs = [sub(1, 1, 1), sub(2, 1, 1)]
    pairs = [(2, 7, date(2025, 1, 1)), (1, 7, date(2025, 1, 1))]
    t = Tables(spark, None, subscription=make("subscription", subs), subscription_promotion=make("subscription_promotion", pairs),
               billing=make("billing", [bill(1, 1, D("1.00"))]), usage_data=make("usage_data", []))
    with pytest.raises(referential.RequestRefused):
        referential.cascade_delete(t, "subscription", spark.createDataFrame([(1,)], "subscription_id bigint"), f"{scratch}/a")
    out = referential.cascade_delete(t, "subscription", spark.createDataFrame([(2,)], "subscription_id bigint"), f"{scratch}/b")
    assert sorted(tuple(r) for r in out.collect()) == [("subscription", 1), ("subscription_promotion", 1)]
    left = spark.read.parquet(f"{scratch}/b/subscription_promotion.parquet").collect()
    assert [r.subscription_id for r in left] == [1]


def test_rekey_refuses_collision(spark, make, scratch):
    cps = [customer(1, "a"), customer(2, "b")]
    t = Tables(spark, None, customer_profile=make("customer_profile", cps), subscription=make("subscription", [sub(1, 1, 1)]),
               ledger=make("ledger", []), customer_support=make("customer_support", []))
    with pytest.raises(referential.RequestRefused):
        referential.cascade_rekey(t, "customer_profile", spark.createDataFrame([(1, 2)], "old_key bigint, new_key bigint"), f"{scratch}/x")
    out = referential.cascade_rekey(t, "customer_profile", spark.createDataFrame([(1, 5)], "old_key bigint, new_key bigint"), f"{scratch}/y")
    assert dict((r.table_name, r.rows_changed) for r in out.collect())["subscription"] == 1


def test_snapshot_rounds_and_refuses_same_time(spark, make, scratch):
    rows = [use(1, "sms", "1.25", 10, 1), use(2, "sms", "1.25", 10, 1)]
    t = Tables(spark, None, usage_data=make("usage_data", rows), subscription=make("subscription", [sub(10, 1, 1)]),
               service_plan=make("service_plan", [plan(1, "Basic")]))
    first = load.append_usage_snapshot(t, scratch, "2025-06-15 12:00:00").collect()
    assert [r.total_sms_count for r in first] == [3]
    with pytest.raises(load.BatchRejected):
        load.append_usage_snapshot(t, scratch, "2025-06-15 12:00:00")
    assert load.plan_usage_history(spark, scratch).count() == 1


def test_final_amount_not_floored(spark, make):
    out = load.derive_final_amount(make("billing", [bill(1, 1, D("5.00"), D("7.50")), bill(2, 1, None, None)])).collect()
    assert sorted(r.final_amount for r in out) == [D("-2.50"), D("0.00")]


def test_ledger_posting_leaves_gaps_and_is_idempotent(spark, make, scratch):
    stored = make("ledger", [ledger_row(5, "1.00", "2025-05-01 00:00:00")])
    batch = spark.createDataFrame(
        [(30, "deposit", D("100.00"), "success", "made-up", 1), (31, "withdraw", D("-50.00"), "failed", "made-up", 1),
         (32, "withdraw", D("30.00"), "success", "made-up", 1)],
        "batch_seq bigint, transaction_type string, amount decimal(10,2), status string, description string, customer_id bigint",
    )
    posted = load.post_ledger_batch(stored, batch, scratch, "b1", as_of="2025-06-15 12:00:00", confirm_customer=1)
    again = load.post_ledger_batch(stored, batch, scratch, "b1", as_of="2025-06-15 12:00:00", confirm_customer=1)
    confirmed = [(r.transaction_id, r.transaction_date) for r in load.posting_confirmation(spark, scratch, "b1").collect()]
    assert sorted(i for i, _ in confirmed) == sorted(r.transaction_id for r in posted.collect() if r.customer_id == 1)
    assert len(confirmed) > 1 and [at for _, at in confirmed] == sorted((at for _, at in confirmed), reverse=True)
    assert sorted(r.transaction_id for r in posted.collect()) == [5, 6, 8]
    assert again.count() == 3
    assert [r.transaction_id for r in load.rejected_ledger_rows(spark, scratch).collect()] == [7]


def test_conform_keeps_unknown_enumerations(spark):
    raw = spark.createDataFrame([("7", " MMS ", "1.5", "2", "3", "x")], "USAGE_ID string, usage_type string, Amount string, SUBSCRIPTION_ID string, network_element_id string, TIME_ID string")
    row = load.conform_table(raw, "usage_data").collect()[0]
    assert tuple(row) == (7, "mms", D("1.50"), 2, 3, None)


def test_apply_defaults_only_fills_omitted(spark, make):
    rows = make("payment", [payment(1, 1, "completed", when=None)])
    kept = load.apply_defaults(rows, "payment", "2025-06-15 12:00:00").collect()[0]
    assert kept.payment_date is None
    filled = load.apply_defaults(rows.drop("payment_date"), "payment", "2025-06-15 12:00:00").collect()[0]
    assert filled.payment_date == ts("2025-06-15 12:00:00")


def test_time_dimension_labels(spark, make):
    times = [(1, ts("2025-05-05 05:59:59")), (2, ts("2025-05-05 06:00:00")), (3, ts("2025-05-05 12:00:00")),
             (4, ts("2025-05-05 18:00:00")), (5, ts("2025-05-05 21:00:00")), (6, None)]
    got = [(r.day_of_week, r.part_of_day) for r in load.build_time_dimension(make("time_dim", times)).orderBy("time_id").collect()]
    assert got == [("Monday", "night"), ("Monday", "morning"), ("Monday", "afternoon"), ("Monday", "evening"),
                   ("Monday", "night"), (None, None)]


def test_active_elements_by_city(spark, make):
    from subscriber_analytics.plans import network

    geo = [(1, "Oslo", "A"), (2, "OSLO", "B"), (3, "Bergen", "C")]
    elements = spark.createDataFrame(
        [(1, "tower", "active", 1), (2, "Tower", "active", 2), (3, "router", "inactive", 3), (4, "switch", "active", 3)],
        "network_element_id bigint, element_type string, status string, location_id bigint",
    )
    t = Tables(spark, None, geo_location=make("geo_location", geo), network_element=elements)
    got = [tuple(r) for r in network.active_elements_by_city(t).collect()]
    assert got == [("Bergen", "switch", 1), ("OSLO", "tower", 2)]


def test_refresh_tables_publishes_a_new_committed_set(spark, sf_dir, scratch):
    first = dict(tuple(r) for r in load.refresh_tables(spark, sf_dir, scratch).collect())
    folder_one = load.current_tables_folder(spark, scratch)
    second = dict(tuple(r) for r in load.refresh_tables(spark, sf_dir, scratch).collect())
    folder_two = load.current_tables_folder(spark, scratch)
    assert first == second and folder_one != folder_two
    assert Tables(spark, folder_two).usage_data.count() == second["usage_data"]
    assert Tables(spark, folder_one).usage_data.count() == first["usage_data"]


def test_full_reload_publishes_clean_rows_and_reports_the_rest(spark, sf_dir, scratch):
    raw = Tables(spark, sf_dir)
    out = {r.table_name: r for r in load.full_reload_with_audit(spark, sf_dir, scratch, "2025-06-15 12:00:00").collect()}
    assert {name: r.row_count + r.rejected for name, r in out.items()} == {name: raw[name].distinct().count() for name in out}
    folder = load.current_tables_folder(spark, scratch)
    usage = spark.read.parquet(f"{folder}/usage_data.parquet")
    assert usage.filter("usage_type NOT IN ('call', 'sms', 'data')").count() == 0
    assert "final_amount" in spark.read.parquet(f"{folder}/billing.parquet").columns
    assert "part_of_day" in spark.read.parquet(f"{folder}/time_dim.parquet").columns


def _small_delivery(make, folder, payments):
    rows = {"usage_data": [use(1, " CALL", "1.00", 10, 1), use(1, " CALL", "1.00", 10, 1), use(2, "mms", "1.00", 10, 1)]}
    for name in BASE_TABLES:
        df = payments if name == "payment" else make(name, rows.get(name, []))
        df.write.parquet(f"{folder}/{name}.parquet")


def test_full_reload_fills_stamps_drops_replays_and_names_broken_rules(spark, make, scratch):
    payments = make("payment", [(1, None, D("5.00"), "completed", 1)]).drop("payment_date")
    _small_delivery(make, f"{scratch}/in", payments)
    out = {r.table_name: r for r in load.full_reload_with_audit(spark, f"{scratch}/in", f"{scratch}/out", "2025-06-15 12:00:00").collect()}
    folder = load.current_tables_folder(spark, f"{scratch}/out")
    assert str(spark.read.parquet(f"{folder}/payment.parquet").first().payment_date) == "2025-06-15 12:00:00"
    assert [tuple(r)[:2] for r in spark.read.parquet(f"{folder}/usage_data.parquet").collect()] == [(1, "call")]
    assert [r.reason for r in spark.read.parquet(f"{folder}/rejected/usage_data.parquet").collect()] == ["domain: usage_type"]
    assert (out["usage_data"].row_count, out["usage_data"].rejected) == (1, 1)


def test_full_reload_shows_nothing_before_its_commit(spark, make, scratch, monkeypatch):
    _small_delivery(make, f"{scratch}/in", make("payment", []))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(load.RunLog, "commit", stop)
    with pytest.raises(KeyboardInterrupt):
        load.full_reload_with_audit(spark, f"{scratch}/in", f"{scratch}/out", "2025-06-15 12:00:00")
    assert load.current_tables_folder(spark, f"{scratch}/out") is None


def test_rekey_refuses_one_key_that_becomes_two(spark, make, scratch):
    t = Tables(spark, None, customer_profile=make("customer_profile", [customer(1, "a")]))
    mapping = spark.createDataFrame([(1, 5), (1, 6)], "old_key bigint, new_key bigint")
    with pytest.raises(referential.RequestRefused):
        referential.cascade_rekey(t, "customer_profile", mapping, f"{scratch}/x")


def test_usage_upsert_refuses_two_corrections_and_repeats_safely(spark, make, scratch):
    stored = make("usage_data", [use(1, "call", "1.00", 10, 1), use(2, "sms", "1.00", 10, 1)])
    two = make("usage_data", [use(1, "call", "2.00", 10, 1), use(1, "call", "3.00", 10, 1)])
    with pytest.raises(load.BatchRejected):
        load.usage_upsert_by_id(stored, two, f"{scratch}/x")
    once = load.usage_upsert_by_id(stored, two.limit(1), f"{scratch}/a")
    again = load.usage_upsert_by_id(once, two.limit(1), f"{scratch}/b")
    assert sorted(once.collect()) == sorted(again.collect()) and once.count() == 2


def test_hours_ignore_the_session_time_zone(spark):
    from subscriber_analytics.functions.columns import hour_of

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # Clocks in Berlin went from 02:00 to 03:00 that night.
        times = spark.sql("SELECT explode(array(timestamp_ntz'2025-03-30 02:30:00', timestamp_ntz'2025-03-30 03:30:00')) AS t")
        assert [str(r.h) for r in times.select(hour_of("t").alias("h")).collect()] == ["2025-03-30 02:00:00", "2025-03-30 03:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_customer_upsert_keeps_the_record_that_holds_latest(spark, make):
    def change(seq, changed, name):
        return (seq, datetime(2025, 1, changed), 1, name, None, None, 1, date(2024, 1, 1), "active")

    # The third record arrives last but held earlier; the second ties with the first and came later.
    feed = [change(1, 5, "first"), change(2, 5, "second"), change(3, 2, "late arrival")]
    for rows in (feed, feed[::-1]):
        t = Tables(
            spark, None, customer_profile=make("customer_profile", [customer(1, "stored"), customer(2, "unchanged")]),
            customer_change=make("customer_change", rows).repartition(3),
        )
        assert {r.customer_id: r.full_name for r in customers.customer_upsert(t).collect()} == {1: "second", 2: "unchanged"}


def test_tickets_by_employee_merges_names_and_orders_statuses(spark, make):
    at = datetime(2025, 1, 1)

    def ticket(i, status, employee):
        return (i, "billing", "made up", status, at, None, None, 1, employee)

    staff = [(1, "Ana Low", None, at, "support", "active"), (2, "ANA LOW", None, at, "support", "active"), (3, "Ben", None, at, "support", "active"),
             (4, "Ana Low", None, at, "network_admin", "active")]
    tickets = [ticket(1, "closed", 1), ticket(2, "closed", 2), ticket(3, " Open", 2), ticket(4, "in_progress", 3), ticket(5, "open", 9),
               ticket(6, "open", 4), ticket(7, "closed", 4)]
    t = Tables(spark, None, employee=make("employee", staff), customer_support=make("customer_support", tickets))
    got = [(r.employee_name.lower(), r.status, r.role, r.ticket_count) for r in support.tickets_by_employee(t).collect()]
    assert got == [
        ("ana low", "open", "network_admin", 1), ("ana low", "open", "support", 1),
        ("ana low", "closed", "network_admin", 1), ("ana low", "closed", "support", 2), ("ben", "in_progress", "support", 1),
    ]


def test_active_elements_by_city_skips_inactive_ones(spark, make):
    elements = [(1, "a", "tower", "active", 1, 1), (2, "b", "tower", "ACTIVE ", 1, 1), (3, "c", "tower", "inactive", 1, 1), (4, None, "router", "active", 9, 1)]
    t = Tables(spark, None, network_element=make("network_element", elements), geo_location=make("geo_location", [(1, "Lund", "Sweden")]))
    assert [tuple(r) for r in network.active_elements_by_city(t).collect()] == [("Lund", "tower", 2)]


def test_load_anomalies_find_a_burst_and_an_outage(spark, make):
    days = [datetime(2025, 1, 1, 12) + timedelta(n) for n in range(60)]
    usual = [30 + n % 3 for n in range(60)]
    loads = {7: [*usual[:40], 90, *usual[41:50], 0, *usual[51:]], 8: usual}
    usage = [use(i * 100_000 + n * 1000 + k, "call", "1.00", 10, n, i) for i, own in loads.items() for n, load in enumerate(own) for k in range(load)]
    t = Tables(spark, None, usage_data=make("usage_data", usage + usage[:500]), time_dim=make("time_dim", list(enumerate(days))))
    got = sorted(tuple(r) for r in network.element_load_anomalies(t).collect())
    assert got == [(7, date(2025, 2, 10), 90, 31.0), (7, date(2025, 2, 20), 0, 31.0)]


def test_replays_are_removed_in_as_many_tasks_as_configured(spark, make):
    usage = make("usage_data", [use(i % 90, "data", "1.00", i % 90, 1) for i in range(180)])
    kept = distinct_usage(usage, "subscription_id")
    assert kept.count() == 90
    assert kept.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1


def test_child_rows_are_counted_before_they_meet_the_request(spark, make):
    t = Tables(spark, None, billing=make("billing", [bill(1, 1, D("1.00"))]), usage_data=make("usage_data", [use(i, "data", "1.00", 1, 1) for i in range(50)]))
    found = referential.delete_blockers(t, "subscription", spark.createDataFrame([(1,), (1,), (2,)], "subscription_id bigint"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "billing", 1), (1, "usage_data", 50)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [i for i, line in enumerate(plan.splitlines()) if "Join" in line]
    counts = [i for i, line in enumerate(plan.splitlines()) if "count(" in line]
    assert len(joins) == len(counts) == 2 and all(j < c for j, c in zip(joins, counts))


def test_child_rows_meet_the_request_without_being_sorted(spark, make):
    t = Tables(spark, None, billing=make("billing", [bill(1, 1, D("1.00")), bill(2, 3, D("1.00"))]), usage_data=make("usage_data", [use(i, "data", "1.00", i % 3, 1) for i in range(9)]))
    found = referential.delete_blockers(t, "subscription", spark.createDataFrame([(1,), (1,), (2,), (None,)], "subscription_id bigint"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "billing", 1), (1, "usage_data", 3), (2, "usage_data", 3)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("ShuffledHashJoin") == 2 and "Sort" not in plan
