"""Traffic reports against plain Python over the matched requests (the prefix join is
checked against a brute force in test_lookup)."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from georoute.operators import traffic
from georoute.plans import inputs, routing


@pytest.fixture(scope="module")
def matched(spark, sf_mid, odd_dir):
    out = {}
    for d in (sf_mid, odd_dir):
        out[d] = routing.matched_requests(spark, d).select(
            "request_id", "ts", "src", "path", "family", "bits", "network", "backend"
        ).collect()
    return out


def subnet(family: int, bits: str) -> str:
    if family == 4:
        return f"{ipaddress.IPv4Address(int(bits[:24] + '0' * 8, 2))}/24"
    return f"{ipaddress.IPv6Address(int(bits[:48] + '0' * 80, 2))}/48"


def test_hourly_backend_traffic(spark, matched):
    for d, rows in matched.items():
        reqs, clients = Counter(), defaultdict(set)
        for r in rows:
            k = (r.ts.replace(minute=0, second=0, microsecond=0) if r.ts else None, r.backend)
            reqs[k] += 1
            if r.family is not None:
                clients[k].add((r.family, r.bits))
        got = {(r.hour, r.backend): (r.requests, r.clients) for r in routing.hourly_backend_traffic(spark, d).collect()}
        assert got == {k: (n, len(clients[k])) for k, n in reqs.items()}


def test_unrouted_clients(spark, matched):
    for d, rows in matched.items():
        reqs, clients = Counter(), defaultdict(set)
        for r in rows:
            if r.family is not None and r.network is None:
                k = (r.family, subnet(r.family, r.bits))
                reqs[k] += 1
                clients[k].add(r.bits)
        got = {(r.family, r.subnet): (r.requests, r.clients) for r in routing.unrouted_clients(spark, d).collect()}
        assert got == {k: (n, len(clients[k])) for k, n in reqs.items()}


def test_hot_clients(spark, matched):
    for d, rows in matched.items():
        n_all = len(rows)
        per = defaultdict(list)
        for r in rows:
            if r.family is not None:
                per[(r.family, r.bits)].append(r)
        ranked = sorted(
            ((len(v), min(x.src for x in v), v[0].backend) for v in per.values()),
            key=lambda t: (-t[0], t[1]),
        )[: routing.HOT_CLIENTS]
        got = [(r.rank, r.client, r.requests, r.backend) for r in routing.hot_clients(spark, d).orderBy("rank").collect()]
        assert got == [(i + 1, c, n, b) for i, (n, c, b) in enumerate(ranked)]
        for r in routing.hot_clients(spark, d).collect():
            assert abs(r.share - r.requests / n_all) < 1e-12


def test_top_client_networks(spark, matched):
    for d, rows in matched.items():
        per = defaultdict(Counter)
        for r in rows:
            if r.network is not None:
                per[r.backend][r.network] += 1
        want = set()
        for b, nets in per.items():
            top = sorted(nets.items(), key=lambda t: (-t[1], t[0]))[: routing.TOP_NETWORKS]
            want |= {(b, i + 1, n, c) for i, (n, c) in enumerate(top)}
        got = {tuple(r) for r in routing.top_client_networks(spark, d).select("backend", "rank", "network", "requests").collect()}
        assert got == want


def test_requests_by_country(spark, matched):
    for d, rows in matched.items():
        countries = defaultdict(set)
        for r in inputs.networks(spark, d).select("network", "iso3").collect():
            if r.iso3 is not None:
                countries[r.network].add(r.iso3)
        want = Counter((min(countries[r.network]) if r.network in countries else None, r.backend) for r in rows)
        got = routing.requests_by_country(spark, d).collect()
        assert {(r.iso3, r.backend): r.requests for r in got} == dict(want)
        for r in got:
            assert abs(r.share - r.requests / len(rows)) < 1e-12


def test_approx_distinct_clients(spark, matched):
    for d, rows in matched.items():
        reqs, clients = Counter(), defaultdict(set)
        for r in rows:
            if r.family is not None:
                k = (r.ts.date() if r.ts else None, r.backend)
                reqs[k] += 1
                clients[k].add((r.family, r.bits))
        got = {(r.day, r.backend): (r.clients, r.requests) for r in routing.approx_distinct_clients(spark, d).collect()}
        assert got.keys() == reqs.keys()
        for k, (est, n) in got.items():
            exact = len(clients[k])
            assert n == reqs[k]
            assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_approx_top_paths(spark, matched):
    for d, rows in matched.items():
        n = len(rows)
        true = Counter(r.path.split("?", 1)[0] for r in rows if r.path is not None)
        got = {r.file: r.requests for r in routing.approx_top_paths(spark, d).collect()}
        assert {f for f, c in true.items() if c >= 0.01 * n} <= got.keys()
        for f, c in got.items():
            assert true[f] >= 0.009 * n
            assert abs(c - true[f]) <= 0.001 * n


def test_split_reads_requests_once(spark):
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(pool):
        reads.add(1)
        return pool

    members = spark.createDataFrame([("A", "a", 3), ("A", "b", 1), ("B", "c", 1)], "pool STRING, server STRING, weight INT")
    assigned = spark.createDataFrame([("A", "a")] * 4 + [("A", "b")] * 4, "pool STRING, server STRING").withColumn("pool", seen("pool"))
    got = {(r.server, r.weight_share, r.requests, r.request_share) for r in traffic.member_traffic_split(assigned, members).collect()}
    assert got == {("a", 0.75, 4, 0.5), ("b", 0.25, 4, 0.5)} and reads.value == 8


def test_countries_are_counted_in_one_pass_over_the_requests(spark):
    matched = spark.createDataFrame([("n1", "a"), ("n1", "a"), ("n2", "b"), (None, None)], "network string, backend string")
    networks = spark.createDataFrame([("n1", "DEU"), ("n1", "AUT"), ("n2", "FRA")], "network string, iso3 string")
    out = traffic.requests_by_country(matched, networks)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert sum("Scan ExistingRDD" in line and "backend" in line for line in plan.splitlines()) == 1
    assert {tuple(r) for r in out.collect()} == {("AUT", "a", 2, 0.5), ("FRA", "b", 1, 0.25), (None, None, 1, 0.25)}
