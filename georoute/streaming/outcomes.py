"""Requests matched with their responses while both logs grow.

Both streams feed one running aggregate per request id, which is kept however long the other
side takes, so nothing is ever late. Every batch writes the requests that changed in it; the
newest state of each request is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.streaming.common import idempotent_batches, read_batches, run_available

_RESPONSE = ["status", "ended_at", "bytes_sent"]
OUTCOME_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP, response STRUCT<status: INT, ended_at: TIMESTAMP, bytes_sent: BIGINT>, batch_id INT"
)


def match_responses(requests: DataFrame, responses: DataFrame, output: str, checkpoint: str) -> None:
    """Process what has arrived in both streams. Copies of a row change nothing. The state holds
    one row per request id."""
    arrived = requests.select("request_id", "ts").unionByName(
        responses.select("request_id", F.struct(*_RESPONSE).alias("response")), allowMissingColumns=True)
    current = arrived.groupBy("request_id").agg(F.min("ts").alias("ts"), F.min("response").alias("response"))
    run_available(
        current.writeStream.outputMode("update").foreachBatch(idempotent_batches(output, lambda batch: batch)), checkpoint)


def request_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """``request_id, ts, status, ended_at, bytes_sent`` of every request so far, with nulls where
    no response came. Responses that have no request yet are left out."""
    states = read_batches(spark, output, OUTCOME_SCHEMA, numbered=True)
    newest = states.groupBy("request_id").agg(F.max_by(F.struct("ts", "response"), "batch_id").alias("now"))
    return newest.where("now.ts is not null").select(
        "request_id", "now.ts", *(F.col(f"now.response.{c}").alias(c) for c in _RESPONSE))
