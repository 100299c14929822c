"""Jobs of the prefix map: which mirror serves each network, and the reports on it.

Each job takes a SparkSession and the folder holding the input tables and returns
its result as a DataFrame. Jobs that write files put them in a fresh folder under
the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.config import DEFAULT_CONTINENT_BACKENDS, DEFAULT_SITES
from georoute.operators import assignment as asg
from georoute.operators import blocks as blk
from georoute.operators import stability
from georoute.operators.ranges import country_changes, uniform_networks
from georoute.plans import inputs
from georoute.session import fresh_dir
from georoute.sources import files, tables


def build_prefix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map of every located block to its nearest mirror's backend label and
    write the proxy's map file; the returned rows are read back from that file."""
    out = fresh_dir(spark, "prefix-map")
    files.write_prefix_map(inputs.prefix_map(spark, data_dir), f"{out}/map")
    return files.read_prefix_map(spark, f"{out}/map")


def country_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every origin country with its nearest mirror country and backend label."""
    return inputs.assignment(spark, data_dir)


def assignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country report, written as text in print order; rows carry their position."""
    report = asg.assignment_report(inputs.assignment(spark, data_dir))
    out = fresh_dir(spark, "assignment-report")
    (
        report.orderBy("position")
        .select(F.concat_ws(" ", "position", "backend", "iso3", "backend_iso3").alias("line"))
        .coalesce(1)
        .write.text(f"{out}/report")
    )
    return report.select("iso3", "backend_iso3", "backend", "group_first", "position")


def site_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.site_countries(tables.scan_country_codes(spark, data_dir), DEFAULT_SITES)


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    sites = asg.site_countries(tables.scan_country_codes(spark, data_dir), DEFAULT_SITES)
    return asg.candidate_pairs(tables.scan_country_distances(spark, data_dir), sites)


def nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.nearest_site(candidate_pairs(spark, data_dir))


def distinct_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return asg.distinct_origins(tables.scan_country_distances(spark, data_dir))


def alias_backends(spark: SparkSession, data_dir: str) -> DataFrame:
    from georoute.config import DEFAULT_ALIASES

    return asg.alias_backends(inputs.countries_raw(spark, data_dir), DEFAULT_ALIASES)


def locate_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.located(spark, data_dir)


def network_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.networks(spark, data_dir)


def scan_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_blocks(spark, data_dir)


def scan_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_locations(spark, data_dir)


def scan_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_country_codes(spark, data_dir)


def scan_country_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.scan_country_distances(spark, data_dir)


def prefix_map_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map as text lines, written as a text file without header."""
    lines = files.prefix_map_lines(inputs.prefix_map(spark, data_dir))
    out = fresh_dir(spark, "prefix-map-lines")
    files.write_lines(lines, f"{out}/map")
    return spark.read.text(f"{out}/map").withColumnRenamed("value", "line")


def reload_prefix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map file to a fresh folder and read it back for lookups."""
    return build_prefix_map(spark, data_dir)


def continent_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map plus continent-level rows for blocks located only to a continent."""
    return blk.continent_fallback(
        tables.scan_blocks(spark, data_dir),
        inputs.raw_locations(spark, data_dir),
        inputs.prefix_map(spark, data_dir),
        DEFAULT_CONTINENT_BACKENDS,
        spark,
    )


def normalize_network_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.normalize_network_blocks(tables.scan_blocks(spark, data_dir))


def _sourced_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    v4 = tables.read_table(spark, data_dir, "ipv4_blocks").select(
        F.lit("ipv4_blocks").alias("source"), "network", "geoname_id"
    )
    v6 = tables.read_table(spark, data_dir, "ipv6_blocks").select(
        F.lit("ipv6_blocks").alias("source"), "network", "geoname_id"
    )
    return v4.unionByName(v6)


def validate_network_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows of the block tables; writes the clean blocks and the quarantine
    rows as tables and returns the quarantine rows."""
    blocks = _sourced_blocks(spark, data_dir)
    quarantine = blk.validate_network_blocks(blocks, inputs.raw_locations(spark, data_dir))
    out = fresh_dir(spark, "validated-blocks")
    quarantine.write.parquet(f"{out}/quarantine")
    flagged = quarantine.select("source", "network", "geoname_id").distinct()
    clean = blocks.join(
        flagged,
        (blocks.source == flagged.source)
        & (blocks.network == flagged.network)
        & blocks.geoname_id.eqNullSafe(flagged.geoname_id),
        "left_anti",
    )
    clean.write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def nested_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.nested_networks(tables.scan_blocks(spark, data_dir))


def backend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.backend_distribution(inputs.prefix_map(spark, data_dir))


def backend_address_space(spark: SparkSession, data_dir: str) -> DataFrame:
    return blk.backend_address_space(inputs.prefix_map(spark, data_dir))


WHAT_IF_SITES = DEFAULT_SITES + ("ca", "in")


def assignment_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins that would change backend with mirrors added in Canada and India, and how
    many map networks move with them."""
    base = inputs.assignment(spark, data_dir)
    alternative = inputs.assignment(spark, data_dir, sites=WHAT_IF_SITES)
    return asg.assignment_changes(base, alternative, inputs.networks(spark, data_dir))


def prefix_map_changes(spark: SparkSession, data_dir: str, serving_path: str | None = None) -> DataFrame:
    """Compare a newly built map with the map file in service before deploying it.

    ``serving_path`` names the file in service. Without it, the map of the previous block
    release is built and written in its file form first.
    """
    if serving_path is None:
        serving_path = f"{fresh_dir(spark, 'serving-map')}/map"
        past = tables.read_table(spark, data_dir, "past_blocks")
        previous = past.join(F.broadcast(past.agg(F.max("released_on").alias("released_on"))), "released_on")
        files.write_prefix_map(inputs.map_of(spark, data_dir, previous), serving_path)
    serving = files.read_prefix_map(spark, serving_path)
    return blk.map_changes(inputs.prefix_map(spark, data_dir), serving)


def build_map_from_csv(spark: SparkSession, data_dir: str, block_files: list[str], location_file: str) -> DataFrame:
    """Build the map from published CSV files of blocks and locations, and write the proxy's
    map file. Country and distance tables come from ``data_dir``."""
    blocks = [tables.read_csv(spark, path, "network STRING, geoname_id BIGINT") for path in block_files]
    locations = tables.read_csv(
        spark, location_file, "geoname_id BIGINT, continent_code STRING, country_iso_code STRING",
    ).withColumnRenamed("country_iso_code", "iso2")
    out = fresh_dir(spark, "prefix-map")
    files.write_prefix_map(inputs.map_of(spark, data_dir, reduce(DataFrame.unionByName, blocks), locations), f"{out}/map")
    return files.read_prefix_map(spark, f"{out}/map")


def compact_prefix_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map as the fewest networks without overlap, written as a map file."""
    out = fresh_dir(spark, "compact-map")
    files.write_prefix_map(uniform_networks(inputs.prefix_map(spark, data_dir)), f"{out}/map")
    return files.read_prefix_map(spark, f"{out}/map")


def block_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses that changed country from each block release to the next."""
    blocks, dates = inputs.numbered_releases(spark, data_dir)
    found = country_changes(blocks, inputs.raw_locations(spark, data_dir).select("geoname_id", "iso2"))
    since = F.get(F.array(*(F.lit(d) for d in dates)).cast("array<date>"), F.col("release"))
    return found.select(since.alias("since"), "family", "old_country", "new_country", "addresses")


def route_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of backend per client network over the maps of all block releases."""
    blocks, dates = inputs.numbered_releases(spark, data_dir)
    maps = blk.release_maps(
        blocks.withColumnRenamed("release", "build"), inputs.raw_locations(spark, data_dir),
        inputs.countries_raw(spark, data_dir), inputs.assignment(spark, data_dir))
    return stability.route_stability(tables.scan_requests(spark, data_dir), maps, len(dates) + 1)


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each inner join of the map job loses, and labels with no pool."""
    from georoute.plans import discovery

    pools = discovery.scan_endpoints(spark, data_dir).select(F.upper("code").alias("pool")).distinct()
    return asg.coverage_gaps(
        tables.scan_blocks(spark, data_dir),
        inputs.raw_locations(spark, data_dir),
        inputs.countries_raw(spark, data_dir),
        tables.scan_country_distances(spark, data_dir),
        candidate_pairs(spark, data_dir),
        inputs.assignment(spark, data_dir),
        pools,
    )
