"""Streaming jobs over the request log, probe log and check log.

Each job reads its table as a file stream with the declared schema, processes what is
available, stops, and returns the table it maintains. Checkpoints and outputs live
under the session's shared folder; rerunning a job's stream with the same
checkpoint continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.plans import discovery, inputs
from georoute.plans.routing import pool_names, route
from georoute.operators.lookup import longest_prefix_join, map_index
from georoute.operators.routing import client_address
from georoute.session import fresh_dir
from georoute.sources import tables
from georoute.streaming import fetch_log as fl
from georoute.streaming import outcomes as oc
from georoute.streaming import probes as pr
from georoute.streaming import requests as rq
from georoute.streaming.common import file_stream, read_batches

ROUTED_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP, client STRING, backend STRING, pool STRING, server STRING, location STRING"
)
COUNTER_SCHEMA = (
    "window_start TIMESTAMP, pool STRING, server STRING, requests BIGINT, window_end TIMESTAMP"
)


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, tables.table_path(data_dir, "http_requests"), tables.REQUESTS_SCHEMA)


def routable_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log as a stream, with the columns that routing reads."""
    return request_stream(spark, data_dir).select("request_id", "ts", "src", "xff", "method", "path")


def probe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_stream(spark, tables.table_path(data_dir, "timestamp_probes"), tables.PROBES_SCHEMA)


def stream_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its response, matched as both logs arrive."""
    base = fresh_dir(spark, "request-outcomes")
    responses = file_stream(spark, tables.table_path(data_dir, "http_responses"), tables.RESPONSES_SCHEMA)
    oc.match_responses(request_stream(spark, data_dir), responses, f"{base}/states", f"{base}/checkpoint")
    return oc.request_outcomes(spark, f"{base}/states")


def ingest_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the request log into a clean request table (and a quarantine table)."""
    base = fresh_dir(spark, "request-ingest")
    rq.ingest(request_stream(spark, data_dir), f"{base}/requests", f"{base}/quarantine", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/requests").drop("date", "batch_id")


def stream_router(spark: SparkSession, data_dir: str, use_forwarded: bool = False):
    """The routing plan of one micro-batch, against a map and member table built once. With
    ``use_forwarded`` the forwarded address decides, as behind a load balancer."""
    base = fresh_dir(spark, "routing-tables")
    inputs.prefix_map(spark, data_dir).write.parquet(f"{base}/map")
    discovery.members(spark, data_dir).write.parquet(f"{base}/members")
    pool_names(spark, data_dir).write.parquet(f"{base}/pools")
    index = map_index(spark.read.parquet(f"{base}/map"))
    members = spark.read.parquet(f"{base}/members")
    pools = spark.read.parquet(f"{base}/pools")

    def route_batch(batch: DataFrame) -> DataFrame:
        matched = longest_prefix_join(client_address(batch, use_forwarded), "client", index)
        return route(matched, members, pools).select(
            "request_id", "ts", "client", "backend", "pool", "server", "location"
        )

    return route_batch


def stream_route_requests(spark: SparkSession, data_dir: str, use_forwarded: bool = False) -> DataFrame:
    """Route requests as they arrive, appending routed rows to an output table."""
    base = fresh_dir(spark, "stream-routing")
    rq.route_stream(
        routable_stream(spark, data_dir), stream_router(spark, data_dir, use_forwarded), f"{base}/routed", f"{base}/checkpoint"
    )
    return read_batches(spark, f"{base}/routed", ROUTED_SCHEMA)


def stream_traffic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests per pool member, counted as requests arrive."""
    base = fresh_dir(spark, "stream-traffic")
    rq.traffic_stats_stream(
        routable_stream(spark, data_dir), stream_router(spark, data_dir), f"{base}/counters", f"{base}/checkpoint"
    )
    return rq.sum_counters(read_batches(spark, f"{base}/counters", COUNTER_SCHEMA)).select(
        "window_start", "window_end", "pool", "server", "requests"
    )


def stream_freshness_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream-verdicts")
    pr.verdict_stream(probe_stream(spark, data_dir), f"{base}/verdicts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/verdicts")


def upsert_server_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the probe log into a server health table, one row per server."""
    base = fresh_dir(spark, "server-health")
    pr.upsert_health(spark, probe_stream(spark, data_dir), f"{base}/health", f"{base}/history", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/health").select(
        F.col("server").cast("string"), "checked_at", "up", "reason"
    )


def stream_parse_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "stream-fetch-log")
    lines = file_stream(spark, tables.table_path(data_dir, "fetch_log"), tables.LINES_SCHEMA)
    fl.fetch_log_stream(lines, f"{base}/fetches", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/fetches")
