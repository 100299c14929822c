"""Download counts, missing files, health accuracy, connections, speeds and partial mirrors
against plain replays of the same rows."""

from __future__ import annotations

import ipaddress
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from georoute.operators import deliveries as dl
from georoute.plans import health, inputs, routing

HOUR = 3600 * 10**6


def micros(ts):
    return (ts.replace(tzinfo=timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


class Log:
    """The routed requests and the responses of one folder, as tables and as rows by id."""

    def __init__(self, spark, data_dir):
        self.served = routing.served_requests(spark, data_dir).cache()
        self.responses = inputs.distinct_responses(spark, data_dir).cache()
        self.requests = {r.request_id: r for r in self.served.collect()}
        self.ended = {r.request_id: r for r in self.responses.collect()}
        self.both = [(r, self.ended[i]) for i, r in self.requests.items() if i in self.ended]


@pytest.fixture(scope="module", params=["odd", "small"])
def log(request, spark, odd_dir, sf_small):
    data_dir = odd_dir if request.param == "odd" else sf_small
    found = Log(spark, data_dir)
    found.folder = data_dir
    return found


def parsed(text):
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    return getattr(address, "ipv4_mapped", None) or address


@pytest.mark.parametrize("gap_s", [3600, 40_000])
def test_downloads(log, gap_s):
    series = defaultdict(list)
    for r, a in log.both:
        if r.method == "GET" and a.status in (200, 206) and parsed(r.src):
            series[parsed(r.src), r.user_agent, r.path.split("?")[0]].append((micros(r.ts), a.bytes_sent or 0))
    want = defaultdict(lambda: [0, 0, 0])
    for (_, _, file), got in series.items():
        before = None
        for at, size in sorted(got):
            if before is None or at - before > gap_s * 10**6:
                total = want[at // (24 * HOUR), file]
                total[0] += 1
            before = at
            total[1] += 1
            total[2] += size
    found = dl.count_downloads(log.served, log.responses, gap_s).collect()
    assert {((r.day - datetime(1970, 1, 1).date()).days, r.file): [r.downloads, r.requests, r.bytes] for r in found} == want


def test_missing_files(log):
    answers = defaultdict(list)
    for r, a in log.both:
        if a.status in (200, 206, 304, 404):
            answers[r.server, r.path.split("?")[0]].append((a.ended_at, a.request_id, a.status != 404))
    last = {k: max(v)[2] for k, v in answers.items()}
    delivering = Counter(file for (_, file), delivers in last.items() if delivers)
    want = set()
    for (server, file), rows in answers.items():
        if not last[server, file] and delivering[file]:
            delivered = max((x for x in rows if x[2]), default=None)
            missed = sorted(x for x in rows if not x[2] and (delivered is None or x > delivered))
            want.add((server, file, missed[0][0], delivered and delivered[0], len(missed)))
    got = dl.missing_files(log.served, log.responses).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_health_accuracy(spark, log):
    states = defaultdict(list)
    for t in health.mirror_health_timeline(spark, log.folder).collect():
        states[t.server].append((t.checked_at, t.probe_id, t.up))
    want = defaultdict(Counter)
    for i, r in log.requests.items():
        if r.server in states:
            past = [s for s in states[r.server] if s[0] * 10**6 <= micros(r.ts)]
            failed = i not in log.ended or log.ended[i].status >= 500
            want[r.server, micros(r.ts) // HOUR][not past or max(past)[2], failed] += 1
    got = routing.health_check_accuracy(spark, log.folder).collect()
    assert {(r.server, micros(r.hour) // HOUR): (r.up_ok, r.up_failed, r.down_ok, r.down_failed) for r in got} == {
        k: (c[True, False], c[True, True], c[False, False], c[False, True]) for k, c in want.items()}


def replayed_peaks(spans):
    """``spans`` are server, start and end; every instant of change is tried in turn."""
    want = {}
    for server in {s for s, _, _ in spans}:
        own = [(a, b) for s, a, b in spans if s == server]
        for hour in {a // HOUR for a, _ in own}:
            near = [(a, b) for a, b in own if a < (hour + 1) * HOUR and b > hour * HOUR]
            instants = sorted({max(a, hour * HOUR) for a, _ in near})
            counts = [sum(a <= t < b for a, b in near) for t in instants]
            want[server, hour] = (sum(a // HOUR == hour for a, _ in own), max(counts), instants[counts.index(max(counts))])
    return want


def peaks(served, responses):
    return {(r.server, micros(r.hour) // HOUR): (r.opened, r.peak, micros(r.peak_at))
            for r in dl.peak_connections(served, responses).collect()}


def test_connections(log):
    spans = [(r.server, micros(r.ts), micros(a.ended_at)) for r, a in log.both if a.ended_at > r.ts]
    assert peaks(log.served, log.responses) == replayed_peaks(spans)


def test_connections_over_hours(spark):
    # Made up for the test: spans that start or end with an hour or another span, and long ones.
    quarter = HOUR // 4
    spans = [("a", s * quarter, e * quarter) for s, e in
             [(0, 4), (1, 9), (4, 5), (4, 8), (5, 6), (8, 9), (9, 10), (2, 30), (13, 14), (16, 17), (17, 18), (3, 3)]]
    spans += [("b", 5, 6), ("b", 6, 7), ("b", HOUR - 1, HOUR + 1), ("b", HOUR + 1, HOUR + 2)]
    rows = spark.createDataFrame([(i, *s) for i, s in enumerate(spans)], "request_id bigint, server string, a bigint, b bigint")
    got = peaks(rows.selectExpr("request_id", "server", "timestamp_micros(a) ts"), rows.selectExpr("request_id", "timestamp_micros(b) ended_at"))
    assert got == replayed_peaks([s for s in spans if s[1] < s[2]])


def test_speeds(spark, log):
    countries = defaultdict(set)
    for n in inputs.networks(spark, log.folder).collect():
        countries[n.network].add(n.iso3)
    speeds = defaultdict(list)
    for r, a in log.both:
        if a.status in (200, 206) and (a.bytes_sent or 0) > 0 and a.ended_at > r.ts:
            speeds[min(countries[r.network] - {None}, default=None), r.server].append((a.bytes_sent, micros(a.ended_at) - micros(r.ts)))
    got = dl.delivery_speed(log.served, log.responses, inputs.networks(spark, log.folder)).collect()
    assert {(r.iso3, r.server): r.downloads for r in got} == {k: len(v) for k, v in speeds.items()}
    for r in got:
        own = speeds[r.iso3, r.server]
        assert r.mean_bps == pytest.approx(8e6 * sum(b for b, _ in own) / sum(t for _, t in own))
        ordered = sorted(8e6 * b / t for b, t in own)
        for q, value in ((0.1, r.p10_bps), (0.5, r.p50_bps)):
            low, high = (min(max(int(q * len(own) + s * (0.01 * len(own) + 1)) + (s > 0), 1), len(own)) for s in (-1, 1))
            assert ordered[low - 1] * (1 - 1e-12) <= value <= ordered[high - 1] * (1 + 1e-12)


@pytest.mark.parametrize("ranges", [None, 7])
def test_partial_mirrors(log, ranges):
    sizes, largest = defaultdict(Counter), {}
    for r, a in log.both:
        if a.status in (200, 206):
            file = r.path.split("?")[0]
            sizes[r.pool][file] += a.bytes_sent or 0
            if a.status == 200 and a.bytes_sent is not None:
                largest[file] = max(largest.get(file, 0), a.bytes_sent)
    want = {}
    for pool in sizes.keys() - {"default"}:
        total, before = sum(sizes[pool].values()), 0
        for rank, (file, n) in enumerate(sorted(sizes[pool].items(), key=lambda x: (-x[1], x[0].encode())), 1):
            if Fraction(before, total or 1) >= Fraction(9, 10) or not total:
                break
            before += n
            want[pool, rank] = (file, n, pytest.approx(before / total), largest.get(file))
    got = dl.busiest_files(log.served, log.responses, ["default"], ranges=ranges).collect()
    assert {(r.pool, r["rank"]): (r.file, r.bytes, r.covered, r.size_bytes) for r in got} == want and len(got) == len(want)
