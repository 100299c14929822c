"""Streaming jobs against the batch jobs over the same tables, and request ingestion with
copies, late rows and a restart."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from georoute.plans import health, routing, streams
from georoute.sources.tables import REQUESTS_SCHEMA
from georoute.streaming import requests as rq
from georoute.streaming.common import file_stream


def rows(df, columns=None):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_ingestion_with_copies_and_a_restart(spark, tmp_path):
    # Requests made up for this test; 3 and 9 have no usable client address.
    day = dt.datetime(2024, 5, 1, 23, 59)
    clients = ["192.0.2.1", "2001:db8::1", None, "192.0.2.1", "::1", "10.0.0.1", "192.0.2.7", "192.0.2.8", "unknown"]
    made = [(i + 1, day + dt.timedelta(minutes=i % 3), c, None, "GET", f"/f{i}", "h", "ua") for i, c in enumerate(clients)]
    log, out = f"{tmp_path}/log", {name: f"{tmp_path}/{name}" for name in ("table", "quarantine", "checkpoint")}
    for part in (made[:5], made[3:7] + made[:1], made[2:3] + made[7:]):
        spark.createDataFrame(part, REQUESTS_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        rq.ingest(file_stream(spark, log, REQUESTS_SCHEMA, 1), *out.values())
    table, names = spark.read.parquet(out["table"]), [f.split()[0] for f in REQUESTS_SCHEMA.split(", ")]
    assert rows(table, names) == Counter(made)
    assert table.where(F.col("date").cast("string") != F.date_format("ts", "yyyy-MM-dd")).count() == 0
    assert rows(spark.read.parquet(out["quarantine"]), names) == Counter(made[i] for i in (2, 8))


def test_small_files_share_a_batch(spark, tmp_path):
    # Requests made up for this test, in five files.
    made = [(i, dt.datetime(2024, 5, 1), "192.0.2.1", None, "GET", f"/f{i}", "h", "ua") for i in range(20)]
    spark.createDataFrame(made, REQUESTS_SCHEMA).repartition(5).write.parquet(f"{tmp_path}/http_requests.parquet")
    rq.ingest(streams.request_stream(spark, str(tmp_path)), *(f"{tmp_path}/{name}" for name in ("table", "quarantine", "checkpoint")))
    table = spark.read.parquet(f"{tmp_path}/table")
    assert table.count() == 20 and table.select("batch_id").distinct().count() == 1


@pytest.mark.parametrize("run", [rq.route_stream, rq.traffic_stats_stream])
def test_arriving_requests_are_read_once(spark, tmp_path, run):
    # Requests made up for this test.
    made = [(i, dt.datetime(2024, 5, 1), "192.0.2.1", None, "GET", f"/f{i}", "h", "ua") for i in range(20)]
    spark.createDataFrame(made, REQUESTS_SCHEMA).write.parquet(f"{tmp_path}/log")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(path):
        reads.add(1)
        return path

    def route(batch):
        assert batch.distinct().count() == 20
        return batch.select("request_id", "ts", F.col("src").alias("pool"), F.col("path").alias("server"))

    stream = file_stream(spark, f"{tmp_path}/log", REQUESTS_SCHEMA).withColumn("path", seen("path"))
    run(stream, route, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert spark.read.parquet(f"{tmp_path}/out").count() == 20 and reads.value == 20


def test_routed_requests_and_their_counts(spark, odd_dir):
    routed = routing.routed_log(spark, odd_dir).checkpoint()
    assert rows(streams.stream_route_requests(spark, odd_dir)) == rows(routed)
    want = Counter((r.ts.replace(minute=0, second=0, microsecond=0), r.pool, r.server) for r in routed.collect())
    got = streams.stream_traffic_stats(spark, odd_dir).collect()
    assert {(r.window_start, r.pool, r.server): r.requests for r in got} == want
    assert all(r.window_end - r.window_start == dt.timedelta(hours=1) for r in got)


@pytest.mark.parametrize("stream, batch", [
    (streams.stream_freshness_verdicts, health.probe_freshness_verdicts),
    (streams.stream_parse_fetch_log, health.parse_fetch_log),
])
def test_row_by_row_streams_equal_batch_jobs(spark, sf_small, odd_dir, stream, batch):
    for folder in (sf_small, odd_dir):
        want = batch(spark, folder)
        assert rows(stream(spark, folder), want.columns) == rows(want)


def test_health_table(spark, odd_dir):
    verdicts = health.probe_freshness_verdicts(spark, odd_dir).collect()
    last = {v.server: v.reason for v in sorted(verdicts, key=lambda v: (v.checked_at, v.probe_id))}
    want = Counter((r.server, r.checked_at, r.up, last[r.server]) for r in health.latest_mirror_health(spark, odd_dir).collect())
    assert rows(streams.upsert_server_health(spark, odd_dir)) == want
