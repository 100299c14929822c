"""Probe streams over files that arrive one by one equal the batch jobs over all of them."""

from __future__ import annotations

import random

import pytest

from georoute.operators import health as hl
from georoute.streaming import probes as pr
from georoute.streaming.common import file_stream, read_batches
from georoute.sources import tables

STREAMS = {
    "health": (pr.mirror_health_stream, pr.TIMELINE_SCHEMA, lambda p: hl.health_timeline(hl.freshness_verdicts(p))),
    "readings": (pr.latest_reading_stream, pr.READING_SCHEMA, hl.reading_as_of),
}


@pytest.mark.parametrize("name", STREAMS)
def test_files_in_any_split_and_a_restart(spark, tmp_path, name):
    """Made-up checks of three servers, one of them rare, with copies and swapped neighbours."""
    start, schema, batch = STREAMS[name]
    rng = random.Random(5)
    rows = []
    for i in range(600):
        at = 1_000_000 + i * 25 + rng.randrange(-90, 90)
        ret = rng.choice([0, 0, 7]) if i // 20 % 2 else rng.choice([0, 7, 7, 7])
        body = rng.choice([str(at - 100), str(at - 90_000), "abc"]) if ret == 0 else None
        rows.append((i * 7 % 600, "rare" if i % 150 == 0 else rng.choice(["de", "de", "de6", "global"]), at, ret, body))
    want = batch(spark.createDataFrame(rows, tables.PROBES_SCHEMA))
    files, cuts = str(tmp_path / "probes"), [0, 1, 80, 400, 600]

    def run():
        start(file_stream(spark, files, tables.PROBES_SCHEMA, 1), str(tmp_path / "out"), str(tmp_path / "checkpoint"), allowance_s=200)
        return read_batches(spark, str(tmp_path / "out"), schema)

    for n, (a, b) in enumerate(zip(cuts, cuts[1:])):
        part = [*rows[a:b], *rows[max(0, a - 3):a]]
        spark.createDataFrame(part, tables.PROBES_SCHEMA).coalesce(1).write.mode("append").parquet(files)
        if n != 1:
            assert run().count() <= b
    end = (-1, "end", 2_000_000, 7, None)
    spark.createDataFrame([end], tables.PROBES_SCHEMA).coalesce(1).write.mode("append").parquet(files)
    got = run().select(want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
