"""Failover routing against a per-request replay of member health."""

from __future__ import annotations

import bisect
import hashlib
from collections import defaultdict

from georoute.plans import discovery, health, inputs, routing


def pick(members, key):
    """The member whose cumulative weight range holds md5(key) mod total."""
    members = sorted(members, key=lambda m: m.server.encode())
    total = sum(m.weight for m in members)
    if not total:
        return None
    slot = int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % total
    hi = 0
    for m in members:
        hi += m.weight
        if slot < hi:
            return m.server
    return None


def test_failover_matches_replay(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        by_pool = defaultdict(list)
        for m in discovery.members(spark, d).collect():
            by_pool[m.pool].append(m)
        series = defaultdict(list)
        for r in health.mirror_health_timeline(spark, d).collect():
            series[r.server].append((r.checked_at, r.probe_id, r.up))
        for rows in series.values():
            rows.sort()
        times = {s: [r[0] for r in rows] for s, rows in series.items()}

        def down_at(server, t):
            rows = series.get(server)
            if not rows:
                return False
            i = bisect.bisect_right(times[server], t) - 1
            return i >= 0 and not rows[i][2]

        ts = {r.request_id: r.ts for r in inputs.distinct_requests(spark, d).select("request_id", "ts").collect()}
        want = {}
        for r in routing.route_requests(spark, d).collect():
            t = ts[r.request_id]
            if t is None:
                continue
            epoch = t.timestamp()
            live = [m for m in by_pool.get(r.pool, []) if not (m.checked and down_at(m.server, epoch))]
            want[r.request_id] = (r.pool, pick(live, r.backend if r.backend is not None else r.pool))
        got = {r.request_id: (r.pool, r.server) for r in routing.failover_route_requests(spark, d).collect()}
        assert len(got) == inputs.distinct_requests(spark, d).count()
        assert {k: v for k, v in got.items() if k in want} == want
