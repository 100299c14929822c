"""Address ranges, compact maps and block releases against counts address by address."""

from __future__ import annotations

import datetime
import ipaddress
import random
from collections import Counter

import pytest

from georoute.operators.ranges import country_changes, uniform_networks
from georoute.operators.stability import route_stability
from georoute.plans import inputs, mapping
from georoute.sources import tables

SPACES = {4: ipaddress.ip_network("0.0.0.0/0"), 6: ipaddress.ip_network("::/0")}


def random_networks(rng, n, wide=True):
    """Networks within a few hundred addresses at both ends of each address space and around a
    border; some with host bits or capitals, some invalid."""
    out = []
    for _ in range(n):
        family = rng.choice([4, 6])
        width = 32 if family == 4 else 128
        at = rng.choice([0, 2**(width - 1) - 32, 2**width - 64]) + rng.randrange(64)
        plen = width - rng.randrange(7)
        text = f"{(ipaddress.IPv4Address if family == 4 else ipaddress.IPv6Address)(at)}/{plen}"
        out.append(text.upper())
    return out + (["0.0.0.0/1", "8000::/2", "junk", "300.0.0.0/8"] if wide else [])


def holder(address, networks):
    """The value of the longest network around an address; ``networks`` maps networks to values."""
    around = [n for n in networks if n.version == address.version and address in n]
    return networks[max(around, key=lambda n: n.prefixlen)] if around else None


def parsed(rows):
    """Valid networks with their smallest value."""
    out = {}
    for text, value in rows:
        try:
            network = ipaddress.ip_network(text, strict=False)
        except ValueError:
            continue
        out[network] = min((v for v in (out.get(network), value) if v is not None), default=None)
    return out


def sample_addresses():
    for cls, width in ((ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)):
        for at in (0, 2**(width - 1) - 80, 2**width - 160):
            yield from (cls(at + i) for i in range(160))


@pytest.mark.parametrize("ranges", [None, 5])
def test_compact_map_keeps_every_address(spark, ranges):
    rng = random.Random(ranges)
    rows = [(n, rng.choice("ABA")) for n in random_networks(rng, 120)]
    found = uniform_networks(spark.createDataFrame(rows, "network string, backend string"), ranges).collect()
    compact = {ipaddress.ip_network(r.network): r.backend for r in found}
    assert len(compact) == len(found) and {str(n) for n in compact} == {r.network for r in found}
    want = parsed(rows)
    for address in sample_addresses():
        assert holder(address, compact) == holder(address, want), address
    for n, backend in compact.items():
        assert not any(n != o and n.version == o.version and n.overlaps(o) for o in compact)
        if n.prefixlen:
            half = next(h for h in n.supernet().subnets() if h != n)
            assert compact.get(half) != backend


def test_whole_space_is_one_network(spark):
    rows = [("0.0.0.0/1", "A"), ("128.0.0.0/1", "A"), ("10.0.0.0/8", "A"), ("::/0", "B")]
    found = uniform_networks(spark.createDataFrame(rows, "network string, backend string")).collect()
    assert {tuple(r) for r in found} == {("0.0.0.0/0", "A"), ("::/0", "B")}


@pytest.mark.parametrize("ranges", [None, 7])
def test_release_changes_match_a_count_of_addresses(spark, ranges):
    rng = random.Random(3)
    codes = {1: "DE", 2: "NA", 3: None}
    releases = [[(n, rng.choice([1, 2, 3, 9, None])) for n in random_networks(rng, 40, wide=False)] for _ in range(3)]
    releases.append([(n, g) for n, g in releases[-1] if ":" not in n])
    rows = [(i, *r) for i, rel in enumerate(releases) for r in rel * 2]
    got = country_changes(spark.createDataFrame(rows, "release int, network string, geoname_id bigint"),
                          spark.createDataFrame(list(codes.items()), "geoname_id bigint, iso2 string"), ranges).collect()
    maps = [parsed((n, codes.get(g)) for n, g in rel) for rel in releases]
    want = Counter()
    for address in sample_addresses():
        held = [holder(address, m) for m in maps]
        want.update((i, address.version, a, b) for i, (a, b) in enumerate(zip(held, held[1:])) if a != b)
    assert {tuple(r[:4]): r[4] for r in got} == want


def test_one_lookup_serves_all_builds(spark):
    rng = random.Random(8)
    builds = [[(n, rng.choice("ABC")) for n in random_networks(rng, 40, wide=False)] for _ in range(4)]
    rows = [(i, *r) for i, b in enumerate(builds) for r in b]
    clients = [str(a) for a in sample_addresses() if not (a.version == 6 and a.ipv4_mapped)]
    table = spark.createDataFrame([(c,) for c in [*clients, *clients[:50], "unknown", None, "::FFFF:0.0.0.1"]], "src string")
    got = route_stability(table, spark.createDataFrame(rows, "build int, network string, backend string"), 4).collect()
    maps, want = [parsed(b) for b in builds], {}
    for c in clients:
        address = ipaddress.ip_address(c)
        held = [holder(address, m) for m in maps]
        subnet = str(ipaddress.ip_network(f"{c}/{24 if address.version == 4 else 48}", strict=False))
        n, most = want.get((address.version, subnet), (0, 0))
        want[address.version, subnet] = n + 1, max(most, sum(a != b for a, b in zip(held, held[1:])))
    assert {(r.family, r.subnet): (r.clients, r.changes) for r in got} == want


def test_jobs_over_the_tables(spark, sf_small, odd_dir):
    for d in (sf_small, odd_dir):
        blocks, dates = inputs.numbered_releases(spark, d)
        maps = [{tuple(r) for r in inputs.map_of(spark, d, blocks.where(f"release = {i}")).collect()} for i in range(len(dates) + 1)]
        changes = {tuple(r) for r in mapping.prefix_map_changes(spark, d).collect()}
        assert changes == {(*r, "added") for r in maps[-1] - maps[-2]} | {(*r, "removed") for r in maps[-2] - maps[-1]}
        compact = mapping.compact_prefix_map(spark, d)
        assert 0 < compact.count() <= len(maps[-1])
        since = {r.since for r in mapping.block_release_changes(spark, d).collect()}
        assert since == set(dates) and all(isinstance(x, datetime.date) for x in since)
        assert mapping.route_stability(spark, d).where("changes > 3").count() == 0


def test_csv_files_read_by_header(spark, tmp_path):
    (tmp_path / "blocks.csv").write_text(
        'more,geoname_id,network\n"a, ""b""\nc",7, 1.0.0.0/24 \n,,""\nx,8,\n"",9,"2.0.0.0/8\n"\n', newline="")
    got = tables.read_csv(spark, str(tmp_path / "blocks.csv"), "network STRING, geoname_id BIGINT, more STRING").collect()
    assert [tuple(r) for r in got] == [
        (" 1.0.0.0/24 ", 7, 'a, "b"\nc'), ("", None, None), (None, 8, "x"), ("2.0.0.0/8\n", 9, "")]


def test_map_from_csv_files_in_another_column_order(spark, odd_dir, tmp_path):
    paths = []
    for name in ("ipv4_blocks", "ipv6_blocks", "geo_locations"):
        table = tables.read_table(spark, odd_dir, name)
        moved = table.selectExpr("'x' as extra", *reversed(table.columns))
        paths.append(str(tmp_path / name))
        moved.write.csv(paths[-1], header=True, escape='"', emptyValue='""',
                        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = mapping.build_map_from_csv(spark, odd_dir, paths[:2], paths[2])
    want = mapping.build_prefix_map(spark, odd_dir)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
