"""Readers of the input tables, each with a declared schema and columns selected by name.

Inputs are Parquet tables named after the data they hold (``<dir>/<name>.parquet``).
Declaring the schema keeps the scan from inferring types and lets Spark prune
columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCKS_SCHEMA = (
    "network STRING, geoname_id BIGINT, registered_country_geoname_id BIGINT, "
    "represented_country_geoname_id BIGINT, is_anonymous_proxy INT, is_satellite_provider INT"
)
LOCATIONS_SCHEMA = (
    "geoname_id BIGINT, locale_code STRING, continent_code STRING, continent_name STRING, "
    "country_iso_code STRING, country_name STRING, is_in_european_union INT"
)
COUNTRY_CODES_SCHEMA = (
    "iso2 STRING, iso3 STRING, cnum INT, country STRING, continent STRING, city_en STRING, "
    "lat DOUBLE, lon DOUBLE, area BIGINT, maincity INT"
)
DISTANCES_SCHEMA = (
    "iso_o STRING, iso_d STRING, contig INT, comlang_off INT, dist DOUBLE, distw DOUBLE"
)
LINES_SCHEMA = "line STRING"
DNS_SCHEMA = "name STRING, qtype STRING, seq INT, answer STRING, ttl INT"
REQUESTS_SCHEMA = (
    "request_id BIGINT, ts TIMESTAMP, src STRING, xff STRING, method STRING, path STRING, "
    "host STRING, user_agent STRING"
)
RESPONSES_SCHEMA = "request_id BIGINT, status INT, ended_at TIMESTAMP, bytes_sent BIGINT"
PAST_BLOCKS_SCHEMA = "released_on DATE, network STRING, geoname_id BIGINT"
PROBES_SCHEMA = "probe_id BIGINT, server STRING, checked_at BIGINT, ret INT, body STRING"

SCHEMAS = {
    "ipv4_blocks": BLOCKS_SCHEMA,
    "ipv6_blocks": BLOCKS_SCHEMA,
    "past_blocks": PAST_BLOCKS_SCHEMA,
    "geo_locations": LOCATIONS_SCHEMA,
    "country_codes": COUNTRY_CODES_SCHEMA,
    "country_distances": DISTANCES_SCHEMA,
    "mirror_list": LINES_SCHEMA,
    "dns_records": DNS_SCHEMA,
    "endpoint_lines": LINES_SCHEMA,
    "http_requests": REQUESTS_SCHEMA,
    "http_responses": RESPONSES_SCHEMA,
    "timestamp_probes": PROBES_SCHEMA,
    "fetch_log": LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(c, F.lit(""))


def scan_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both block tables as one: network, geoname_id and the family of the source table."""
    v4 = read_table(spark, data_dir, "ipv4_blocks").select(
        "network", "geoname_id", F.lit(4).alias("family")
    )
    v6 = read_table(spark, data_dir, "ipv6_blocks").select(
        "network", "geoname_id", F.lit(6).alias("family")
    )
    return v4.unionByName(v6)


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with their continent and country code; 'NA' stays a code, empty text is null."""
    return read_table(spark, data_dir, "geo_locations").select(
        "geoname_id",
        empty_to_null("continent_code").alias("continent_code"),
        empty_to_null("country_iso_code").alias("iso2"),
    )


def scan_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country code pairs of the distance data set, empty text as null, repeats kept."""
    return read_table(spark, data_dir, "country_codes").select(
        empty_to_null("iso2").alias("iso2"), empty_to_null("iso3").alias("iso3")
    )


def scan_country_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin, destination and distance of every country pair, empty codes as null."""
    return read_table(spark, data_dir, "country_distances").select(
        empty_to_null("iso_o").alias("iso_o"), empty_to_null("iso_d").alias("iso_d"), "dist"
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a published CSV file with a header line.

    Columns are found by name, in any order, among others. Text is taken as it stands, with its
    spaces and quoted line breaks; an empty field is null and a quoted empty one is empty text.
    Because a quoted field may hold line breaks, one task reads each file. Files under one path
    have to share their header.
    """
    # No field of text holds this character, so no value but a missing one reads as null.
    found = spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue="\0", emptyValue="", inferSchema=False)
    names = [field.strip().rsplit(" ", 1) for field in schema.split(",")]
    return found.select(*(F.col(f"`{name}`").cast(kind).alias(name) for name, kind in names))


def scan_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests")


def scan_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "timestamp_probes")


def scan_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw text lines (mirror list, endpoint records, check log)."""
    return read_table(spark, data_dir, name).select("line")
