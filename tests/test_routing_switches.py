"""Forwarded addresses, white space, members by weight, copies, and days and hours in any session
time zone."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from georoute.operators.routing import client_address, weighted_assignment
from georoute.plans import health, inputs, routing
from georoute.sources import tables
from georoute.sources.files import parse_endpoint_lines


def test_forwarded_address_decides_the_route(spark, sf_small):
    by_socket = routing.route_request_log(spark, sf_small)
    forwarded = routing.route_forwarded_requests(spark, sf_small)
    assert by_socket.count() == forwarded.count()
    assert forwarded.where("client is null and backend is not null").count() == 0
    pools = by_socket.select("request_id", F.col("pool").alias("own")).join(forwarded, "request_id")
    assert pools.where("own <> pool").count() > 0


def test_all_white_space_is_trimmed(spark):
    rows = spark.createDataFrame([("a, \t1.2.3.4\r\n", "x"), (None, "x")], "xff string, src string")
    assert [r["client"] for r in client_address(rows, True).collect()] == ["1.2.3.4", None]
    assert parse_endpoint_lines(spark.createDataFrame([("\t\r",), ("A=1",)], "line string")).count() == 1


def test_days_are_utc_in_any_session(spark, sf_small):
    want = sorted(map(str, health.daily_verdict_counts(spark, sf_small).collect()))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert sorted(map(str, health.daily_verdict_counts(spark, sf_small).collect())) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_members_by_weight(spark):
    # Weights of every kind: none, few slots and more slots than a pool has parts.
    weights = {"A": {"a": 0, "b": 1, "c": 2}, "B": {"d": 100_000, "e": 1, "f": 0, "g": 70_000}, "C": {"h": 1}}
    members = spark.createDataFrame(
        [(pool, server, weight, None) for pool, some in weights.items() for server, weight in some.items()],
        "pool STRING, server STRING, weight INT, redirect_prefix STRING")
    keys = spark.createDataFrame([(pool, str(i)) for pool in [*weights, "none"] for i in range(300)], "pool STRING, key STRING")

    def chosen(pool, key):
        slot = int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % max(sum(weights.get(pool, {}).values()), 1)
        for server, weight in weights.get(pool, {}).items():
            if slot < weight:
                return server
            slot -= weight

    got = weighted_assignment(keys, members, F.col("key")).collect()
    assert len(got) == 1200 and all(r.server == chosen(r.pool, r.key) for r in got)


def test_copies_are_looked_for_after_rows_are_dealt(spark, tmp_path):
    # Requests made up for this test, one of them twice.
    made = [(i % 3, dt.datetime(2024, 5, 1), "192.0.2.1", None, "GET", f"/f{i % 3}", "h", "ua") for i in range(4)]
    spark.createDataFrame(made, tables.REQUESTS_SCHEMA).write.parquet(f"{tmp_path}/http_requests.parquet")
    rows = inputs.distinct_requests(spark, str(tmp_path))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "Sort" in plan and "Sort" not in plan[plan.index("Exchange"):]
    assert sorted(r.request_id for r in rows.collect()) == [0, 1, 2]
