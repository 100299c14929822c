"""The check tool's debug log as a stream of finished-fetch rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from georoute.operators.health import parse_fetch_log
from georoute.streaming.common import run_available


def fetch_log_stream(lines: DataFrame, output: str, checkpoint: str) -> None:
    """Parse arriving log lines into finished-fetch rows; the file sink keeps lines from
    being lost or repeated across restarts."""
    run_available(
        parse_fetch_log(lines).writeStream.format("parquet").option("path", output).outputMode("append"),
        checkpoint,
    )
