"""Bandwidth, outages, cached readings, new sites and request outcomes against plain replays of
the same rows."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict

import pytest

from georoute.config import DEFAULT_SITES
from georoute.operators import assignment as asg
from georoute.operators import health as hl
from georoute.operators.traffic import backend_capacity_share, outage_impact
from georoute.plans import discovery, health, inputs, routing
from georoute.sources import tables
from georoute.streaming.common import file_stream
from georoute.streaming.outcomes import match_responses, request_outcomes


def by_id(rows, key):
    return {r[key]: r for r in rows}


def epoch_hour(ts):
    return int(ts.timestamp() // 3600)


@pytest.fixture(scope="module")
def routed(spark, odd_dir):
    return routing.route_request_log(spark, odd_dir).cache()


def test_bandwidth_replay(spark, odd_dir, routed):
    servers = {r.request_id: r.server for r in routed.collect()}
    responses = by_id(tables.read_table(spark, odd_dir, "http_responses").collect(), "request_id")
    want = defaultdict(lambda: [0, 0, 0])
    for i, r in responses.items():
        if i in servers:
            total = want[servers[i], epoch_hour(r.ended_at)]
            total[0] += 1
            total[1] += r.status >= 500
            total[2] += r.bytes_sent or 0
    got = routing.mirror_bandwidth(spark, odd_dir).collect()
    assert {(r.server, epoch_hour(r.hour)): [r.responses, r.failed, r.bytes] for r in got} == want
    assert all(r.mean_bps == r.bytes * 8 / 3600 for r in got)


def test_outage_replay(spark, odd_dir, routed):
    outages = health.mirror_outage_intervals(spark, odd_dir).select("server", "down_at", "up_at")
    # Made up for the test: an outage without end, one at a request's very second, one without requests.
    first = routed.orderBy("ts", "request_id").first()
    second = int(first.ts.timestamp())
    outages = outages.union(spark.createDataFrame(
        [(first.server, second - 10, second), (first.server, second, second + 1), (first.server, second + 90_000, None),
         ("nobody", 5, 6), ("nobody", 2**33, None)], outages.schema))
    got = outage_impact(routed, outages).collect()
    requests = defaultdict(list)
    for r in routed.collect():
        requests[r.server].append((r.ts.timestamp(), r.client))

    def parsed(text):
        try:
            address = ipaddress.ip_address(text)
        except ValueError:
            return None
        return getattr(address, "ipv4_mapped", None) or address

    assert len(got) == outages.count()
    for o in got:
        hits = [c for t, c in requests[o.server] if o.down_at <= t and (o.up_at is None or t < o.up_at)]
        assert (o.requests, o.clients) == (len(hits), len({parsed(c) for c in hits} - {None})), o
    assert sum(o.requests for o in got) > 0


@pytest.mark.parametrize("ranges", [None, 6])
def test_stale_serving_replay(spark, sf_small, odd_dir, ranges):
    for d in (sf_small, odd_dir):
        probes = inputs.distinct_probes(spark, d).cache()
        series = defaultdict(list)
        for p in probes.where("server <> 'global'").collect():
            series[p.server].append(p)
        want = {}
        for server, checks in series.items():
            checks.sort(key=lambda p: (p.checked_at, p.probe_id))
            cached, stale, read = 0, 0, None
            for p, after in zip(checks, [*checks[1:], None]):
                if p.ret == 0:
                    read = p
                    continue
                same_second = [q for q in checks if q.ret == 0 and q.checked_at == p.checked_at]
                held = max(same_second, key=lambda q: q.probe_id) if same_second else read
                if held is None or p.checked_at - held.checked_at >= 60:
                    continue
                time = min([held.checked_at + 60] + ([after.checked_at] if after else [])) - p.checked_at
                body = (held.body or "").strip()
                cached += time
                stale += time if body.isascii() and body.isdigit() and int(body) < p.checked_at - 86_400 else 0
            want[server] = (cached, stale)
        assert {r.server: (r.cached_s, r.stale_s) for r in hl.stale_serving_time(probes, ranges=ranges).collect()} == want


def test_new_sites_match_separate_assignments(spark, odd_dir):
    countries, distances = tables.scan_country_codes(spark, odd_dir), tables.scan_country_distances(spark, odd_dir)
    raw = inputs.countries_raw(spark, odd_dir)
    base = asg.assign_countries(countries, raw, distances, DEFAULT_SITES, {})
    km = {(r.iso_o, r.iso_d): r.dist for r in distances.collect()}
    demand = [(r.iso3, km.get((r.iso3, r.backend_iso3)), i + 1) for i, r in enumerate(base.orderBy("iso3", "backend").collect())]
    got = by_id(asg.site_gains(
        spark.createDataFrame(demand, "origin string, km double, requests bigint"), countries, distances, DEFAULT_SITES).collect(), "iso3")
    sites = {r.iso3 for r in asg.site_countries(countries, DEFAULT_SITES).collect()}
    assert got.keys() == {r.iso3 for r in countries.collect() if r.iso2 and r.iso3} - sites
    busiest = sorted(got, key=lambda c: -got[c].requests)
    for new in [busiest[0], busiest[len(busiest) // 2], busiest[-1]]:
        iso2 = min(r.iso2 for r in countries.collect() if r.iso3 == new and r.iso2)
        moved = {r.iso3 for r in asg.assign_countries(countries, raw, distances, [*DEFAULT_SITES, iso2], {}).collect()
                 if r.backend_iso3 == new}
        taken = [(k, n, km[o, new]) for o, k, n in demand if o in moved and k is not None]
        assert got[new].requests == sum(n for _, n, _ in taken)
        assert got[new].saved_km == pytest.approx(sum(n * (k - d) for k, n, d in taken if d is not None))
    assert got[busiest[0]].requests > 0


def test_capacity_shares(spark, odd_dir, routed):
    got = by_id(backend_capacity_share(routed, discovery.members(spark, odd_dir)).collect(), "backend")
    counts = Counter(r.pool for r in routed.collect())
    weights = Counter()
    for m in discovery.members(spark, odd_dir).collect():
        weights[m.pool] += m.weight
    assert got.keys() == weights.keys()
    for pool, r in got.items():
        shares = counts[pool] / counts.total(), weights[pool] / weights.total()
        assert (r.requests, r.weight, r.request_share, r.weight_share) == (counts[pool], weights[pool], *map(pytest.approx, shares))
        assert r.load_ratio == pytest.approx(shares[0] / shares[1])
    nothing = backend_capacity_share(routed.limit(0), discovery.members(spark, odd_dir)).first()
    assert (nothing.requests, nothing.request_share, nothing.load_ratio) == (0, None, None)


def test_outcomes_do_not_depend_on_files_or_restarts(spark, sf_small, tmp_path):
    requests = tables.read_table(spark, sf_small, "http_requests")
    responses = tables.read_table(spark, sf_small, "http_responses")
    log, answers = str(tmp_path / "requests"), str(tmp_path / "responses")

    def run():
        match_responses(file_stream(spark, log, tables.REQUESTS_SCHEMA, 2), file_stream(spark, answers, tables.RESPONSES_SCHEMA, 1),
                        str(tmp_path / "states"), str(tmp_path / "checkpoint"))
        return {tuple(r) for r in request_outcomes(spark, str(tmp_path / "states")).collect()}

    # Answers before their requests, requests before their answers, and copies of both later on.
    requests.where("request_id % 3 = 0").repartition(3).write.mode("append").parquet(log)
    responses.where("request_id % 2 = 0").repartition(2).write.mode("append").parquet(answers)
    assert len(run()) == requests.where("request_id % 3 = 0").select("request_id").distinct().count()
    requests.where("request_id % 3 <> 0 or request_id % 5 = 0").repartition(2).write.mode("append").parquet(log)
    responses.where("request_id % 2 <> 0 or request_id % 7 = 0").repartition(2).write.mode("append").parquet(answers)
    answered = by_id(responses.collect(), "request_id")
    missing = dict.fromkeys(["status", "ended_at", "bytes_sent"])
    want = {(r.request_id, r.ts, *(answered[r.request_id][c] if r.request_id in answered else None for c in missing))
            for r in requests.collect()}
    assert run() == want
