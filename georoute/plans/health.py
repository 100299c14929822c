"""Jobs on mirror health: verdicts, debounced state, outages, cached readings, origin
lag, check gaps and the check tool's debug log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from georoute.config import HealthConfig
from georoute.operators import health as hl
from georoute.plans import inputs
from georoute.sources import tables

CFG = HealthConfig()


def probe_freshness_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.freshness_verdicts(inputs.distinct_probes(spark, data_dir), CFG)


def mirror_health_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.health_timeline(probe_freshness_verdicts(spark, data_dir), fall=CFG.fall, rise=CFG.rise)


def latest_mirror_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.latest_health(mirror_health_timeline(spark, data_dir))


def cached_reading_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.reading_as_of(inputs.distinct_probes(spark, data_dir), CFG)


def stale_serving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each server's failed checks were answered from the cache."""
    return hl.stale_serving_time(inputs.distinct_probes(spark, data_dir), CFG)


def origin_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    probes = inputs.distinct_probes(spark, data_dir)
    return hl.origin_lag(hl.freshness_verdicts(probes, CFG), probes, CFG)


def parse_fetch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.parse_fetch_log(tables.scan_lines(spark, data_dir, "fetch_log"))


def unfinished_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.unfinished_fetches(tables.scan_lines(spark, data_dir, "fetch_log"))


def mirror_outage_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.outage_intervals(mirror_health_timeline(spark, data_dir))


def server_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.availability(mirror_health_timeline(spark, data_dir))


def daily_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.daily_verdict_counts(probe_freshness_verdicts(spark, data_dir))


def probe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.probe_gaps(inputs.distinct_probes(spark, data_dir), CFG.gap_s)


def mirror_sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hl.sync_lag_quantiles(probe_freshness_verdicts(spark, data_dir))
