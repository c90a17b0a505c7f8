"""Distributed operators against brute-force versions on small random inputs."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from subscriber_analytics.operators.graph import connected_components
from subscriber_analytics.operators.ids import number_in_order
from subscriber_analytics.operators.sessions import sessionize
from subscriber_analytics.plans import billing, support
from subscriber_analytics.sources.runlog import RunLog
from subscriber_analytics.sources.tables import Tables


def test_number_in_order_matches_sorted_positions(spark):
    rng = random.Random(7)
    keys = rng.sample(range(10**9), 3000)
    df = spark.createDataFrame([(k, k % 13) for k in keys], "seq bigint, v int")
    got = {r.seq: r.n for r in number_in_order(df, "seq", "n", start=100, buckets=7).collect()}
    assert got == {k: 100 + i for i, k in enumerate(sorted(keys), start=1)}


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_random_and_chain(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(300)]
    edges += [(1000 + i, 1001 + i) for i in range(40)]  # a long chain
    edges += [(2000, 2000)]  # a self-loop alone forms nothing
    df = spark.createDataFrame(edges, "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == _components_brute(edges)


def _sessions_brute(events, gap):
    out = []
    by_key = {}
    for k, t in events:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out)


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(11)
    base = datetime(2025, 5, 1)
    events = []
    for k in range(5):
        t = base
        for _ in range(200):
            t += timedelta(minutes=rng.choice([0, 1, 29, 30, 31, 59, 61, 180]), microseconds=rng.choice([0, 0, 1]))
            events.append((k, t))
    df = spark.createDataFrame(events, "k bigint, ts timestamp_ntz")
    got = sorted(tuple(r) for r in sessionize(df, "k", "ts", gap_minutes=30).collect())
    assert got == _sessions_brute(events, timedelta(minutes=30))


def test_run_log_ignores_uncommitted_attempts(spark, scratch):
    log = RunLog(spark, scratch)
    rows = spark.createDataFrame([(1,), (2,)], "x bigint")
    rows.write.parquet(f"{scratch}/out/run_id=rpartial")
    assert log.rows("out", rows.schema).count() == 0
    log.write("k1", {"out": rows})
    assert log.rows("out", rows.schema).count() == 2
    assert log.committed_run("k1") is not None and log.committed_run("k2") is None


def _check_quantile(values, q, v, tol=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return v in values and below <= q + tol and at_or_below >= q - tol


def test_approx_days_to_pay_quantiles_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    values = [r.days_to_pay for r in billing.days_to_pay(t).collect() if r.days_to_pay is not None]
    for r in billing.approx_days_to_pay_quantiles(t).collect():
        assert _check_quantile(values, r.quantile, r.days)


def test_approx_resolution_quantiles_rank_error(spark, sf_dir):
    t = Tables(spark, sf_dir)
    resolved = support._resolved(t).select(F.lower(F.trim("priority")).alias("p"), "hours").collect()
    for r in support.approx_resolution_hours_quantiles(t).collect():
        values = [x.hours for x in resolved if x.p == r.priority]
        assert _check_quantile(values, r.quantile, r.hours)


def test_approx_daily_active_within_five_percent(spark, sf_dir, duck):
    from subscriber_analytics.plans import usage

    exact = dict(
        duck.sql(
            "SELECT CAST(t.full_timestamp AS DATE), count(DISTINCT u.subscription_id) "
            "FROM usage_data u JOIN time_dim t ON t.time_id = u.time_id GROUP BY 1"
        ).fetchall()
    )
    got = {r.usage_date: r.active_subscriptions for r in usage.approx_daily_active_subscriptions(Tables(spark, sf_dir)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_identity_clusters_against_brute_force(spark, sf_dir):
    from subscriber_analytics.plans import customers

    t = Tables(spark, sf_dir)
    rows = t.customer_profile.select("customer_id", "phone", "email").collect()
    by_value = {}
    for r in rows:
        for kind, v in (("p", r.phone), ("e", r.email)):
            if v is not None:
                by_value.setdefault((kind, v.strip().lower()), set()).add(r.customer_id)
    edges = [(min(ids), i) for ids in by_value.values() for i in ids if i != min(ids)]
    expected = _components_brute(edges)
    got = {r.customer_id: r.cluster_id for r in customers.customer_identity_clusters(t).collect()}
    assert got == expected and got
