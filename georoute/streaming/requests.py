"""Request log streams: ingestion into a clean request table, routing as requests
arrive, and hourly member counters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.functions.addresses import parse_address
from georoute.functions.time import utc_day, utc_hour
from georoute.streaming.common import idempotent_batches, run_available


def dedupe_requests(stream: DataFrame) -> DataFrame:
    """Drop delivery copies: the first row of each request_id is kept however late a copy
    arrives. The state holds one key per request id."""
    return stream.dropDuplicates(["request_id"])


def ingest(stream: DataFrame, table: str, quarantine: str, checkpoint: str) -> None:
    """Append distinct requests to a table partitioned by UTC date of ts, and requests
    with a null, blank or unparseable client address also to a quarantine table.

    Both tables are also partitioned by ``batch_id``, and a batch that is replayed after a
    failure replaces its own partitions, so no row is lost or repeated across restarts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Both tables come from one pass over the batch and its state of seen ids.
        rows = batch.withColumns({"date": utc_day("ts"), "batch_id": F.lit(batch_id)}).persist()
        try:
            for kept, path, parts in (
                (rows, table, ["date", "batch_id"]),
                (rows.where(parse_address("src").family.isNull()).drop("date"), quarantine, ["batch_id"]),
            ):
                (kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(*parts).parquet(path))
        finally:
            rows.unpersist()

    run_available(dedupe_requests(stream).writeStream.foreachBatch(write), checkpoint)


def route_stream(
    stream: DataFrame,
    route_batch: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
) -> None:
    """Route arriving requests with the batch routing plan against fixed map and member
    tables; each micro-batch is one idempotent output folder."""
    run_available(
        dedupe_requests(stream).writeStream.foreachBatch(idempotent_batches(output, route_batch, keep=True)),
        checkpoint,
    )


def hourly_counts(routed: DataFrame) -> DataFrame:
    """Requests per UTC hour window, pool and member of one micro-batch."""
    start = utc_hour("ts")
    return routed.groupBy(start.alias("window_start"), "pool", "server").agg(
        F.count(F.lit(1)).alias("requests")
    ).withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def traffic_stats_stream(
    stream: DataFrame,
    route_batch: Callable[[DataFrame], DataFrame],
    output: str,
    checkpoint: str,
) -> None:
    """Per-batch hourly counters of routed requests. Late rows simply add to their hour,
    so no window state is kept; :func:`sum_counters` gives the totals."""
    run_available(
        dedupe_requests(stream).writeStream.foreachBatch(
            idempotent_batches(output, lambda b: hourly_counts(route_batch(b)), keep=True)
        ),
        checkpoint,
    )


def sum_counters(counters: DataFrame) -> DataFrame:
    return counters.groupBy("window_start", "window_end", "pool", "server").agg(
        F.sum("requests").cast("bigint").alias("requests")
    )
