"""Steps of the map, routing and health jobs against plain Python over the same rows, most of them
odd: nulls, repeats and malformed text."""

from __future__ import annotations

import hashlib
import ipaddress
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from georoute.config import DEFAULT_SITES
from georoute.plans import discovery, health, inputs, mapping, routing


def rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def found(df, *columns):
    return Counter(tuple(r[c] for c in columns or df.columns) for r in df.collect())


def address(text):
    """(family, number) of address text, or None. Quads may have leading zeros."""
    if re.fullmatch(r"\d{1,3}(\.\d{1,3}){3}", text or "", re.ASCII):
        parts = [int(p) for p in text.split(".")]
        return (4, int.from_bytes(bytes(parts))) if max(parts) < 256 else None
    try:
        return None if "%" in (text or "%") else (6, int(ipaddress.IPv6Address(text)))
    except ValueError:
        return None


def network(text):
    """(family, prefix, length, has host bits) of CIDR text, or None."""
    start, slash, length = (text or "").partition("/")
    at = address(start)
    if not (slash and at and re.fullmatch(r"\d{1,3}", length, re.ASCII)):
        return None
    width, plen = (32 if at[0] == 4 else 128), int(length)
    if plen > width:
        return None
    return at[0], at[1] >> (width - plen), plen, at[1] & ((1 << (width - plen)) - 1) > 0


def test_blocks_that_would_mislead_the_map(spark, odd_dir):
    known = {r["geoname_id"] for r in rows(odd_dir, "geo_locations")}
    want = set()
    for source in ("ipv4_blocks", "ipv6_blocks"):
        counts = Counter((r["network"], r["geoname_id"]) for r in rows(odd_dir, source))
        places = defaultdict(set)
        for text, place in counts:
            if network(text):
                places[network(text)[:3]].add(place)
        for (text, place), n in counts.items():
            net = network(text)
            problems = {
                "malformed": not net, "host_bits": net and net[3], "no_location_id": place is None,
                "unknown_location": place is not None and place not in known, "repeated": net and n > 1,
                "conflict": net and len(places[net[:3]] - {None}) > 1}
            want |= {(source, text, place, p, n) for p, applies in problems.items() if applies}
    assert found(mapping.validate_network_blocks(spark, odd_dir)) == Counter(want)


def test_address_space_and_distribution(spark, odd_dir):
    built = [(r.network, r.backend) for r in inputs.prefix_map(spark, odd_dir).collect()]
    holders, edges = {}, defaultdict(set)
    for text, backend in built:
        if net := network(text):
            family, prefix, plen, _ = net
            width = 32 if family == 4 else 128
            low, high = prefix << (width - plen), (prefix + 1) << (width - plen)
            holders[family, low, high] = min(backend, holders.get((family, low, high), backend))
            edges[family] |= {low, high}
    want = Counter()
    for family, points in edges.items():
        points = sorted(points)
        for low, high in zip(points, points[1:]):
            around = [(b - a, backend) for (f, a, b), backend in holders.items() if f == family and a <= low < b]
            if around:
                want[family, min(around)[1]] += high - low
    got = {(r.family, r.backend): r.addresses for r in mapping.backend_address_space(spark, odd_dir).collect()}
    assert got == {k: pytest.approx(n) for k, n in want.items()}
    per_backend = Counter((6 if ":" in text else 4, backend) for text, backend in built)
    assert found(mapping.backend_distribution(spark, odd_dir)) == Counter((*k, n) for k, n in per_backend.items())


def test_coverage_gaps(spark, odd_dir):
    places = {r["geoname_id"]: r["country_iso_code"] for r in rows(odd_dir, "geo_locations")}
    codes = defaultdict(set)
    for r in rows(odd_dir, "country_codes"):
        if r["iso2"] is not None and r["iso3"] is not None:
            codes[r["iso2"]].add(r["iso3"])
    assigned = mapping.country_assignment(spark, odd_dir).collect()
    served, want = {r.iso3 for r in assigned}, set()
    for b in rows(odd_dir, "ipv4_blocks") + rows(odd_dir, "ipv6_blocks"):
        if b["geoname_id"] not in places or b["geoname_id"] is None:
            want.add(("no_location", b["network"]))
        elif not codes.get(places[b["geoname_id"]]):
            want.add(("no_country", b["network"]))
        elif codes[places[b["geoname_id"]]] - served:
            want.add(("no_assignment", b["network"]))
    sites = set().union(*(codes[s.upper()] for s in DEFAULT_SITES if s.upper() in codes))
    pairs = {(r["iso_o"], r["iso_d"]) for r in rows(odd_dir, "country_distances") if r["iso_o"]}
    reached = {o for o, d in pairs if d in sites and (o == d or o not in sites)}
    want |= {("no_candidate", o) for o, _ in pairs if o not in reached}
    pools = {r.code.upper() for r in discovery.scan_endpoints(spark, odd_dir).collect() if r.code is not None}
    want |= {("no_pool", r.backend) for r in assigned if r.backend not in pools}
    assert found(mapping.coverage_gaps(spark, odd_dir)) == Counter(want)


def test_members_and_redirects(spark, odd_dir):
    pools = defaultdict(list)
    for m in discovery.build_pool_members(spark, odd_dir).collect():
        pools[m.pool].append(m)
    for pool in pools.values():
        pool.sort(key=lambda m: m.server.encode())
    assert [(m.server, m.address, m.redirect_prefix, m.weight, m.checked) for m in pools["letsencrypt-backend"]] == [
        ("letsencrypt", "127.0.0.1", None, 1, False)]
    assert [m.server for m in pools["default"]] == ["download"]
    assert all({"download", "download6"} <= {m.server for m in ms} for p, ms in pools.items() if p.isupper())
    requests, want_server, want_location = {r["request_id"]: r for r in rows(odd_dir, "http_requests")}, Counter(), Counter()
    for r in routing.route_requests(spark, odd_dir).collect():
        members = pools[r.pool]
        slot = int(hashlib.md5((r.backend or r.pool).encode()).hexdigest()[:8], 16) % sum(m.weight for m in members)
        chosen = next(m for i, m in enumerate(members) if slot < sum(x.weight for x in members[:i + 1]))
        want_server[r.request_id, r.pool, chosen.server] += 1
        request = requests[r.request_id]
        redirected = request["method"] in ("GET", "HEAD") and chosen.redirect_prefix and request["path"] is not None
        want_location[r.request_id, chosen.server, chosen.redirect_prefix + request["path"] if redirected else None] += 1
    assert found(routing.weighted_assignment(spark, odd_dir)) == want_server
    assert found(routing.redirect_targets(spark, odd_dir)) == want_location


def test_request_log_problems(spark, odd_dir):
    clients = defaultdict(list)
    for r in rows(odd_dir, "http_requests"):
        clients[r["request_id"]].append(r["src"])
    want = Counter()
    for i, texts in clients.items():
        if len(texts) > 1:
            want[i, "copy", len(texts) - 1] += 1
        if not (texts[0] or "").strip():
            want[i, "no_client", len(texts)] += 1
        elif not address(texts[0]):
            want[i, "bad_client", len(texts)] += 1
    assert found(routing.validate_request_log(spark, odd_dir)) == want


def test_lag_behind_the_origin(spark, odd_dir):
    probes = {r["probe_id"]: r for r in rows(odd_dir, "timestamp_probes")}.values()

    def stamp(p):
        digits = re.fullmatch(r"\s*([0-9]{1,18})\s*", p["body"] or "", re.ASCII)
        return int(digits[1]) if digits and p["ret"] == 0 else None

    origin = sorted((p["checked_at"], p["probe_id"], stamp(p)) for p in probes if p["server"] == "global" and stamp(p) is not None)
    want = Counter()
    for p in probes:
        if p["server"] != "global":
            held = [s for at, _, s in origin if at <= p["checked_at"] < at + 216_000][-1:] or [None]
            lag = None if held[0] is None or stamp(p) is None else held[0] - stamp(p)
            sync = "unknown" if lag is None else "behind" if lag > 0 else "ahead" if lag < 0 else "equal"
            want[p["probe_id"], p["server"], p["checked_at"], stamp(p), held[0], lag, sync] += 1
    assert found(health.origin_lag(spark, odd_dir)) == want


def test_fetch_log(spark, odd_dir):
    def parts(command):
        tokens = command.split(" ")
        after = dict(zip(tokens, tokens[1:]))
        server = after.get("-o", "").partition("timestamp-")[2]
        host = after.get("-H", "").strip("'\"").partition("host:")[2]
        family = 4 if "-4" in tokens else 6 if "-6" in tokens else None
        url = next((t for t in tokens if t.startswith("http://")), None)
        return (server, family, host, url) if server and family and host and url else None

    finished, started = [], Counter()
    for line in (r["line"] or "" for r in rows(odd_dir, "fetch_log")):
        if (m := re.fullmatch(r"([0-9]+): ran cmd (.*) with ret ([0-9]+)", line)) and parts(m[2]):
            finished.append((int(m[1]), m[2], int(m[3])))
        elif (m := re.fullmatch(r"([0-9]+): running cmd (.*)", line)) and parts(m[2]):
            started[int(m[1]), m[2]] += 1
    assert found(health.parse_fetch_log(spark, odd_dir)) == Counter((at, *parts(c), ret) for at, c, ret in finished)
    done = {(at, c) for at, c, _ in finished}
    assert found(health.unfinished_fetches(spark, odd_dir)) == Counter(
        (at, c, parts(c)[0], n) for (at, c), n in started.items() if (at, c) not in done)


def test_distance_of_requests(spark, odd_dir):
    assigned, countries, km = defaultdict(set), defaultdict(set), {}
    for r in mapping.country_assignment(spark, odd_dir).collect():
        assigned[r.iso3].add(r.backend_iso3)
    for r in mapping.network_countries(spark, odd_dir).collect():
        if r.iso3 in assigned:
            countries[r.network].add(r.iso3)
    for r in rows(odd_dir, "country_distances"):
        if r["dist"] is not None:
            km[r["iso_o"], r["iso_d"]] = r["dist"]
    per_backend = defaultdict(list)
    for r in routing.longest_prefix_join(spark, odd_dir).where("network is not null").collect():
        origin = min(countries[r.network])
        per_backend[r.backend].append(km.get((origin, min(assigned[origin]))))
    got = {r.backend: (r.requests, r.measured, r.mean_km) for r in routing.traffic_weighted_distance(spark, odd_dir).collect()}
    assert got.keys() == per_backend.keys()
    for backend, each in per_backend.items():
        measured = [x for x in each if x is not None]
        assert got[backend] == (len(each), len(measured), pytest.approx(sum(measured) / len(measured)) if measured else None)
