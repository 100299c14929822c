"""Discovery and pool jobs against plain Python over the same small tables."""

from __future__ import annotations

import ipaddress
import re

import pyarrow.parquet as pq

from georoute.plans import discovery

QUAD = re.compile(r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$")


def rows(d: str, table: str) -> list[dict]:
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


def valid4(t) -> bool:
    return t is not None and bool(QUAD.match(t)) and all(int(p) <= 255 for p in t.split("."))


def valid6(t) -> bool:
    if t is None or "%" in t or not re.match(r"^[0-9A-Fa-f:.]+$", t):
        return False
    try:
        ipaddress.IPv6Address(t)
        return True
    except ValueError:
        return False


def hosts(d: str) -> list[str]:
    out = []
    for r in rows(d, "mirror_list"):
        if r["line"] is not None:
            out += [p for p in re.split(r"[ \t\n\r\f\v]+", r["line"].split(":", 1)[0]) if p]
    return out


def codes(d: str) -> dict[str, str]:
    out = {}
    for h in hosts(d):
        code = h.split(".", 1)[0]
        if code != "download":
            out[h] = "us" if code == "us-east" else code
    return out


def norm(name):
    return None if name is None else re.sub(r"\.$", "", name.lower())


def last_answers(d: str) -> dict[str, tuple]:
    best: dict[str, dict] = {}
    for r in rows(d, "dns_records"):
        if r["qtype"] not in ("A", "AAAA") or r["name"] is None:
            continue
        entry = best.setdefault(norm(r["name"]), {})
        ok = valid4(r["answer"]) if r["qtype"] == "A" else valid6(r["answer"])
        if ok and r["seq"] is not None:
            cur = entry.get(r["qtype"])
            if cur is None or r["seq"] > cur[0]:
                entry[r["qtype"]] = (r["seq"], r["answer"])
    return {n: (e.get("A", (0, None))[1], e.get("AAAA", (0, None))[1]) for n, e in best.items()}


def test_hosts_and_codes(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        assert sorted(r.host for r in discovery.scan_mirror_hosts(spark, d).collect()) == sorted(hosts(d))
        got = {r.host: r.code for r in discovery.mirror_codes(spark, d).collect()}
        assert got == codes(d)


def test_last_dns_answer(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        got = {r.name: (r.ipv4, r.ipv6) for r in discovery.last_dns_answer(spark, d).collect()}
        assert got == last_answers(d)


def test_discovered_endpoints(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        answers = last_answers(d)
        want = {(c, *answers.get(norm(h), (None, None))) for h, c in codes(d).items()}
        got = [tuple(r) for r in discovery.discover_mirror_endpoints(spark, d).select("code", "ipv4", "ipv6").collect()]
        assert len(got) == len(set(got))
        assert set(got) == want


def test_cname_chains(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        alias: dict[str, tuple] = {}
        for r in rows(d, "dns_records"):
            if r["qtype"] == "CNAME" and r["name"] is not None and r["seq"] is not None:
                n = norm(r["name"])
                if n not in alias or r["seq"] > alias[n][0]:
                    alias[n] = (r["seq"], norm(r["answer"]))
        want = set()
        for start in alias:
            seen, cur = {start}, start
            for depth in range(1, 17):
                cur = alias[cur][1]
                cycle = cur in seen
                want.add((start, cur, depth, cycle))
                if cycle or cur not in alias:
                    break
                seen.add(cur)
        got = {tuple(r) for r in discovery.cname_chains(spark, d).select("name", "target", "depth", "is_cycle").collect()}
        assert got == want


def test_alias_endpoints(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        answers: dict[tuple, list] = {}
        for r in rows(d, "dns_records"):
            if r["qtype"] in ("A", "AAAA") and r["name"] is not None and r["seq"] is not None and r["answer"] is not None:
                answers.setdefault((norm(r["name"]), r["qtype"]), []).append((-r["seq"], r["answer"]))

        def resolve(name, qtype, visited):
            for _, answer in sorted(answers.get((name, qtype), [])):
                if (valid4 if qtype == "A" else valid6)(answer):
                    return answer
                target = norm(answer)
                found = None if target in visited else resolve(target, qtype, visited | {target})
                if found:
                    return found
            return None

        want = {(c, *(resolve(norm(h), q, {norm(h)}) for q in ("A", "AAAA"))) for h, c in codes(d).items()}
        assert {tuple(r) for r in discovery.resolve_alias_endpoints(spark, d).select("code", "ipv4", "ipv6").collect()} == want


def test_weight_ranges_tile(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        by_pool: dict[str, list] = {}
        for r in discovery.weight_ranges(spark, d).collect():
            by_pool.setdefault(r.pool, []).append(r)
        assert by_pool
        for members in by_pool.values():
            members.sort(key=lambda r: r.server.encode())
            assert members[0].lo == 0 and members[-1].hi == members[0].total
            for a, b in zip(members, members[1:]):
                assert a.hi == b.lo
            assert abs(sum(m.share for m in members) - 1) < 1e-9


def test_pool_weights(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        servers = discovery.dual_stack_servers(spark, d).collect()
        pools = {r.code.upper() for r in discovery.scan_endpoints(spark, d).collect() if r.code is not None}
        got = discovery.pool_weights(spark, d).collect()
        assert len(got) == len(pools) * len(servers)
        for r in got:
            home = r.code.upper() == r.pool
            assert (r.weight, r.interval_s, r.checked) == ((256, 10, True) if home else (2, 120, True))
