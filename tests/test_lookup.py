"""The longest-prefix join against a brute-force scan of every map network, on both
the broadcast and the shuffled strategy, and address parsing against Python's
``ipaddress``."""

from __future__ import annotations

import ipaddress
import re

import pytest
from pyspark.sql import functions as F

from georoute.functions.addresses import with_address_key
from georoute.operators import lookup
from georoute.plans import inputs, routing


def _bits(addr: ipaddress._BaseAddress) -> tuple[int, str]:
    if isinstance(addr, ipaddress.IPv6Address) and addr.ipv4_mapped is not None:
        addr = addr.ipv4_mapped
    width = 32 if addr.version == 4 else 128
    return addr.version, format(int(addr), f"0{width}b")


def brute_force(keys, addresses):
    """addr -> (network, backend) by checking every key of the family."""
    out = {}
    for a in addresses:
        if a.family is None:
            out[a.addr] = (None, None)
            continue
        cands = [k for k in keys if k.family == a.family and a.bits.startswith(k.prefix)]
        if not cands:
            out[a.addr] = (None, None)
            continue
        top = max(k.plen for k in cands)
        best = min((k.backend, k.network) for k in cands if k.plen == top)
        out[a.addr] = (best[1], best[0])
    return out


@pytest.mark.parametrize("budget", [lookup.BROADCAST_BYTES, 0])
def test_matches_brute_force(spark, sf_mid, odd_dir, budget):
    for d in (sf_mid, odd_dir):
        rows = inputs.prefix_map(spark, d)
        index = lookup.map_index(rows, broadcast_bytes=budget)
        assert index.broadcast == (budget > 0)
        keyed = lookup.map_keys(rows).collect()
        reqs = inputs.distinct_requests(spark, d)
        addrs = with_address_key(reqs.select(F.col("src").alias("addr")).distinct(), "addr").collect()
        want = brute_force(keyed, addrs)
        got = lookup.longest_prefix_join(reqs, "src", index).select("request_id", "src", "network", "backend").collect()
        assert len(got) == reqs.count()
        for r in got:
            assert (r.network, r.backend) == want.get(r.src, (None, None)), r


@pytest.mark.parametrize("budget", [lookup.MATCH_BYTES, 0])
def test_rows_are_never_sorted_by_address(spark, budget):
    """Made-up requests, most of them from one address."""
    reqs = spark.createDataFrame([(i, "10.0.0.1" if i % 10 else "11.0.0.1") for i in range(500)] + [(500, None), (501, "x")], "id int, src string")
    networks = spark.createDataFrame([("10.0.0.0/8", "a"), ("10.0.0.0/24", "b")], "network string, backend string")
    out = lookup.longest_prefix_join(reqs, "src", networks, broadcast_bytes=budget)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and ("BroadcastHashJoin" if budget else "ShuffledHashJoin") in plan
    assert sorted((r.id, r.backend) for r in out.collect()) == [(i, "b" if i < 500 and i % 10 else None) for i in range(502)]


def test_job_keeps_every_request(spark, sf_mid):
    out = routing.longest_prefix_join(spark, sf_mid)
    assert out.count() == inputs.distinct_requests(spark, sf_mid).count()
    assert out.select("request_id").distinct().count() == out.count()


def test_parse_agrees_with_ipaddress(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        reqs = inputs.distinct_requests(spark, d)
        texts = reqs.select(F.col("src").alias("addr")).distinct()
        for r in with_address_key(texts, "addr").collect():
            if r.addr is None or "%" in r.addr:
                continue
            try:
                parsed = ipaddress.ip_address(r.addr)
            except ValueError:
                continue
            if r.family is not None:
                assert (r.family, r.bits) == _bits(parsed), r.addr


def test_parse_spellings(spark):
    texts = [
        "192.0.2.1", "::ffff:192.0.2.1", "2001:DB8::1", "2001:db8:0:0:0:0:0:1",
        "2001:db8::1.2.3.4", "256.1.1.1", "1.2.3", "2001:db8::1::2", "", "gg::1", " 1.2.3.4",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "addr string")
    got = {r.addr: (r.family, r.bits) for r in with_address_key(df, "addr").collect()}
    assert got["192.0.2.1"] == got["::ffff:192.0.2.1"] == _bits(ipaddress.ip_address("192.0.2.1"))
    assert got["2001:DB8::1"] == got["2001:db8:0:0:0:0:0:1"] == _bits(ipaddress.ip_address("2001:db8::1"))
    assert got["2001:db8::1.2.3.4"] == _bits(ipaddress.ip_address("2001:db8::102:304"))
    for bad in ("256.1.1.1", "1.2.3", "2001:db8::1::2", "", "gg::1", " 1.2.3.4"):
        assert got[bad] == (None, None), bad


def test_acceptance_agrees_with_ipaddress(spark):
    parts = ["", ":", "::", ":::", "1", "ab", "0", "12345", "1.2.3.4"]
    texts = {a + b + c + d for a in parts for b in parts for c in parts for d in (":1:::2", "", ":5:6:7:8", "::")} | {"1:::2", "2400:1b:::"}
    texts = {t for t in texts if not re.search(r"(^|[:.])0[0-9]+[.]", t)}  # numbers may have leading zeros here
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "addr string")
    for r in with_address_key(df, "addr").collect():
        try:
            want = _bits(ipaddress.ip_address(r.addr))
        except ValueError:
            want = (None, None)
        assert (r.family, r.bits) == want, r.addr
