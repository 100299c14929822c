"""Health jobs: verdicts against SQL, and the debounced state, outages and availability
against a plain replay of each server's checks."""

from __future__ import annotations

from collections import defaultdict
from importlib import resources

import pytest

from georoute.operators import health as hl
from georoute.plans import health
from tests.conftest import assert_same_rows


def sql(name: str) -> str:
    return resources.files("georoute.plans.sql").joinpath(f"{name}.sql").read_text()


@pytest.mark.parametrize("name", ["probe_freshness_verdicts", "daily_verdict_counts", "probe_gaps"])
def test_against_sql(spark, sf_mid, odd_dir, name):
    for d in (sf_mid, odd_dir):
        assert_same_rows(getattr(health, name)(spark, d), d, sql(name))


def replay(verdicts, fall=3, rise=2):
    """probe_id -> up after the row, by stepping each server's ordered checks."""
    series = defaultdict(list)
    for v in verdicts:
        series[v.server].append(v)
    out = {}
    for rows in series.values():
        rows.sort(key=lambda r: (r.checked_at, r.probe_id))
        up, run = True, 0
        for r in rows:
            if up:
                run = 0 if r.healthy else run + 1
                if run >= fall:
                    up, run = False, 0
            else:
                run = run + 1 if r.healthy else 0
                if run >= rise:
                    up, run = True, 0
            out[r.probe_id] = up
    return out, series


@pytest.mark.parametrize("bucket_s", [86_400, 1, 250])
def test_debounce_example(spark, bucket_s):
    # Made-up checks of one server, in the documented example order.
    pattern = [False, False, True, False, False, False, True, True]
    df = spark.createDataFrame(
        [(i, "m1", 100 * i, h) for i, h in enumerate(pattern)],
        "probe_id long, server string, checked_at long, healthy boolean",
    )
    got = [r.up for r in hl.health_timeline(df, bucket_s=bucket_s).orderBy("checked_at").collect()]
    assert got == [True, True, True, True, True, False, False, True]


@pytest.mark.parametrize("bucket_s", [3_600, 60])
def test_small_buckets_agree(spark, sf_mid, odd_dir, bucket_s):
    """Splitting each series into many small buckets (forced by a zero row bound)
    changes nothing."""
    for d in (sf_mid, odd_dir):
        verdicts = health.probe_freshness_verdicts(spark, d)
        want, _ = replay(verdicts.collect())
        timeline = hl.health_timeline(verdicts, bucket_s=bucket_s)
        assert {r.probe_id: r.up for r in timeline.collect()} == want
        whole = hl.health_timeline(verdicts)
        for op in (hl.outage_intervals, hl.availability):
            assert sorted(map(tuple, op(timeline, bucket_s=bucket_s).collect()), key=str) == sorted(
                map(tuple, op(whole).collect()), key=str
            )


def test_timeline_replay(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        verdicts = health.probe_freshness_verdicts(spark, d).collect()
        want, series = replay(verdicts)
        got = {r.probe_id: r.up for r in health.mirror_health_timeline(spark, d).collect()}
        assert got == want

        latest = {r.server: (r.checked_at, r.up) for r in health.latest_mirror_health(spark, d).collect()}
        assert latest == {s: (rows[-1].checked_at, want[rows[-1].probe_id]) for s, rows in series.items()}


def test_outages_and_availability(spark, sf_mid, odd_dir):
    for d in (sf_mid, odd_dir):
        want, series = replay(health.probe_freshness_verdicts(spark, d).collect())
        outages, avail = set(), {}
        for server, rows in series.items():
            states = [want[r.probe_id] for r in rows]
            up_s = sum(b.checked_at - a.checked_at for a, b, s in zip(rows, rows[1:], states) if s)
            down_s = sum(b.checked_at - a.checked_at for a, b, s in zip(rows, rows[1:], states) if not s)
            total = up_s + down_s
            avail[server] = (len(rows), up_s, down_s, up_s / total if total else None)
            i = 0
            while i < len(rows):
                if not states[i] and (i == 0 or states[i - 1]):
                    j = next((k for k in range(i + 1, len(rows)) if states[k]), None)
                    end = rows[j].checked_at if j is not None else None
                    n = (j if j is not None else len(rows)) - i
                    outages.add((server, rows[i].checked_at, end, None if end is None else end - rows[i].checked_at, n))
                i += 1
        got = {tuple(r) for r in health.mirror_outage_intervals(spark, d).select(
            "server", "down_at", "up_at", "duration_s", "checks").collect()}
        assert got == outages
        got_avail = {r.server: (r.checks, r.up_s, r.down_s, r.availability) for r in
                     health.server_availability(spark, d).collect()}
        assert got_avail.keys() == avail.keys()
        for s, (n, u, dn, a) in avail.items():
            g = got_avail[s]
            assert g[:3] == (n, u, dn)
            assert (g[3] is None and a is None) or abs(g[3] - a) < 1e-9


@pytest.mark.parametrize("bucket_s", [3_600, 600])
def test_gaps_split_series(spark, sf_mid, odd_dir, bucket_s):
    """Forcing the bucketed plan for check gaps gives the same rows as SQL."""
    from georoute.plans import inputs

    for d in (sf_mid, odd_dir):
        gaps = hl.probe_gaps(inputs.distinct_probes(spark, d), 1_800, bucket_s=bucket_s)
        assert_same_rows(gaps, d, sql("probe_gaps"))
