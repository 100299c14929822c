"""Shared building blocks of the jobs: the inputs each job derives from the tables of a
data folder. Each function returns a lazy DataFrame; nothing is collected."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.config import DEFAULT_ALIASES, DEFAULT_SITES
from georoute.operators import assignment as asg
from georoute.operators import blocks as blk
from georoute.sources import tables


def countries_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code pairs as stored: empty text stays empty, so it only matches itself."""
    return tables.read_table(spark, data_dir, "country_codes").select("iso2", "iso3")


def assignment(
    spark: SparkSession,
    data_dir: str,
    sites: Iterable[str] = DEFAULT_SITES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    return asg.assign_countries(
        tables.scan_country_codes(spark, data_dir),
        countries_raw(spark, data_dir),
        tables.scan_country_distances(spark, data_dir),
        sites,
        aliases,
    )


def raw_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations as the map job joins them: country code exactly as stored."""
    return tables.read_table(spark, data_dir, "geo_locations").select(
        "geoname_id", "continent_code", F.col("country_iso_code").alias("iso2")
    )


def located(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.locate_blocks(tables.scan_blocks(spark, data_dir), raw_locations(spark, data_dir))


def networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.network_countries(located(spark, data_dir), countries_raw(spark, data_dir))


def prefix_map(
    spark: SparkSession,
    data_dir: str,
    sites: Iterable[str] = DEFAULT_SITES,
    aliases: Mapping[str, str] = DEFAULT_ALIASES,
) -> DataFrame:
    """The (network, backend) map of the block tables under the given sites."""
    return blk.prefix_map(networks(spark, data_dir), assignment(spark, data_dir, sites, aliases))


def map_of(spark: SparkSession, data_dir: str, blocks: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """The (network, backend) map of the given blocks, for instance those of another release."""
    places = raw_locations(spark, data_dir) if locations is None else locations
    countries = blk.network_countries(blk.locate_blocks(blocks, places), countries_raw(spark, data_dir))
    return blk.prefix_map(countries, assignment(spark, data_dir))


def numbered_releases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """The blocks of all releases, oldest first, with ``release`` 0, 1, ...; and the dates of
    the past ones. The block tables are the newest release."""
    past = tables.read_table(spark, data_dir, "past_blocks")
    dates = [r[0] for r in past.select("released_on").distinct().orderBy("released_on").collect()]
    number = F.array_position(F.array(*(F.lit(d) for d in dates)), F.col("released_on")) - 1 if dates else F.lit(0)
    newest = tables.scan_blocks(spark, data_dir).select(F.lit(len(dates)).alias("release"), "network", "geoname_id")
    return past.select(number.cast("int").alias("release"), "network", "geoname_id").unionByName(newest), dates


def _first_of_each(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``key``. Rows are dealt by key before they are sorted for it: few are copies,
    so looking for them in each file first would sort whole files and drop next to nothing."""
    return rows.repartition(key).dropDuplicates([key])


def distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with delivery copies removed (copies share request_id)."""
    return _first_of_each(tables.scan_requests(spark, data_dir), "request_id")


def distinct_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The response log with repeated rows removed (copies share request_id)."""
    return _first_of_each(tables.read_table(spark, data_dir, "http_responses"), "request_id")


def distinct_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probe log with delivery copies removed (copies share probe_id)."""
    return _first_of_each(tables.scan_probes(spark, data_dir), "probe_id")
