"""Network blocks: locating them, keying them by address bits, checking them, and the
prefix map built from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.functions.addresses import with_network_key
from georoute.session import ensure_checkpoint_dir


def locate_blocks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Blocks with a known location, with its continent and country code (null on
    continent-only locations). Repeated blocks stay repeated."""
    return blocks.join(locations, "geoname_id").select(
        "network", "geoname_id", "continent_code", "iso2"
    )


def network_countries(located: DataFrame, countries_raw: DataFrame) -> DataFrame:
    """Each located block with every three-letter code of its country, repeats removed."""
    pairs = countries_raw.where(F.col("iso2").isNotNull() & F.col("iso3").isNotNull()).select(
        "iso2", "iso3"
    ).distinct()
    return (
        located.where(F.col("iso2").isNotNull())
        .join(pairs, "iso2")
        .select("network", "geoname_id", "iso2", "iso3")
        .distinct()
    )


def prefix_map(networks: DataFrame, assignment: DataFrame) -> DataFrame:
    """(network, backend) rows: every network reaching an assigned country, with that
    country's labels. A network reached through two countries keeps both labels."""
    labels = assignment.select("iso3", "backend").distinct()
    return networks.select("network", "iso3").join(labels, "iso3").select("network", "backend").distinct()


def release_maps(blocks: DataFrame, locations: DataFrame, countries_raw: DataFrame, assignment: DataFrame) -> DataFrame:
    """The prefix maps of several block releases at once: ``build, network, backend`` for
    ``blocks`` with their ``build``."""
    pairs = countries_raw.dropna().distinct()
    labels = assignment.select("iso3", "backend")
    places = locations.select("geoname_id", "iso2").join(pairs, "iso2").join(labels, "iso3").select("geoname_id", "backend").distinct()
    return blocks.join(places, "geoname_id").select("build", "network", "backend").distinct()


def continent_fallback(
    blocks: DataFrame,
    locations: DataFrame,
    country_map: DataFrame,
    continent_backends: Mapping[str, str],
    spark: SparkSession,
) -> DataFrame:
    """The prefix map plus continent-level rows for blocks located only to a continent.

    Runs after the country join, so continent codes never stand in for country codes.
    """
    table = spark.createDataFrame(
        sorted(continent_backends.items()), "continent_code STRING, backend STRING"
    )
    continent_rows = (
        locate_blocks(blocks, locations)
        .where(F.col("iso2").isNull())
        .join(F.broadcast(table), "continent_code")
        .select("network", "backend", F.lit("continent").alias("level"))
        .distinct()
    )
    return country_map.select("network", "backend", F.lit("country").alias("level")).unionByName(
        continent_rows
    )


def normalize_network_blocks(blocks: DataFrame) -> DataFrame:
    """Every block row with its address key: family, prefix bits and length (null when invalid)."""
    keyed = with_network_key(blocks.select("network"), "network")
    return keyed.select("network", "family", F.col("prefix").alias("bits"), "plen")


def validate_network_blocks(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Quarantine rows of block tables that would mislead the map.

    ``blocks`` holds ``source`` (table name), ``network`` and ``geoname_id``. Problems:
    malformed text, host bits set, missing or unknown location, a valid (network,
    location) repeated in its table, and one normalized network with two locations.
    """
    known = locations.select("geoname_id", F.lit(True).alias("known")).distinct()
    per_row = with_network_key(blocks.select("source", "network", "geoname_id"), "network")
    keyed = per_row.select(
        "source", "network", "geoname_id",
        F.struct("family", "plen", "prefix", "host_bits").alias("key"),
    ).join(known, "geoname_id", "left")
    per_text = keyed.groupBy("source", "network", "geoname_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("key").alias("key"),
        F.first("known").alias("known"),
    )
    valid = F.col("key.family").isNotNull()
    problems = F.array_compact(
        F.array(
            F.when(~valid, F.lit("malformed")),
            F.when(valid & F.col("key.host_bits"), F.lit("host_bits")),
            F.when(F.col("geoname_id").isNull(), F.lit("no_location_id")),
            F.when(F.col("geoname_id").isNotNull() & F.col("known").isNull(), F.lit("unknown_location")),
            F.when(valid & (F.col("n") > 1), F.lit("repeated")),
        )
    )
    simple = per_text.select(
        "source", "network", "geoname_id", "n", F.explode(problems).alias("problem")
    )
    normalized = per_text.where(valid).select(
        "source", "network", "geoname_id", "n",
        F.col("key.family").alias("family"), F.col("key.plen").alias("plen"),
        F.col("key.prefix").alias("prefix"),
    )
    conflicted = (
        normalized.groupBy("source", "family", "plen", "prefix")
        .agg(F.count_distinct("geoname_id").alias("ids"))
        .where(F.col("ids") > 1)
    )
    conflicts = normalized.join(conflicted, ["source", "family", "plen", "prefix"], "left_semi").select(
        "source", "network", "geoname_id", "n", F.lit("conflict").alias("problem")
    )
    return simple.unionByName(conflicts).select(
        "source", "network", "geoname_id", "problem", F.col("n").cast("bigint").alias("n")
    )


def keyed_networks(networks: DataFrame) -> DataFrame:
    """Valid networks with family, plen and prefix columns added."""
    return with_network_key(networks, "network").where(F.col("family").isNotNull()).drop("host_bits")


def ancestor_probes(keyed: DataFrame, lengths: DataFrame, strict: bool) -> DataFrame:
    """Each keyed row paired with every shorter (or equal) prefix length present in
    ``lengths`` of its family, and its prefix cut to that length.

    ``lengths`` holds distinct (family, plen), at most 33 + 129 rows, so it is
    broadcast by construction.
    """
    lens = F.broadcast(lengths.select("family", F.col("plen").alias("probe_plen")))
    cond = (F.col("probe_plen") < F.col("plen")) if strict else (F.col("probe_plen") <= F.col("plen"))
    return keyed.join(lens, "family").where(cond).withColumn(
        "probe_prefix", F.substring("prefix", 1, F.col("probe_plen"))
    )


def nested_networks(blocks: DataFrame) -> DataFrame:
    """Pairs of valid network texts where the outer strictly contains the inner."""
    keyed = keyed_networks(blocks.select("network")).select("network", "family", "plen", "prefix").distinct()
    lengths = keyed.select("family", "plen").distinct()
    probes = ancestor_probes(keyed, lengths, strict=True)
    outer = keyed.select(
        F.col("network").alias("outer"), "family",
        F.col("plen").alias("outer_plen"), F.col("prefix").alias("outer_prefix"),
    )
    return (
        probes.join(
            outer,
            (probes.family == outer.family)
            & (probes.probe_plen == outer.outer_plen)
            & (probes.probe_prefix == outer.outer_prefix),
        )
        .select("outer", F.col("network").alias("inner"), "outer_plen", F.col("plen").alias("inner_plen"))
        .distinct()
    )


def backend_distribution(prefix_rows: DataFrame) -> DataFrame:
    """Map rows per backend, IPv6 when the network text has a ':'."""
    family = F.when(F.col("network").contains(":"), 6).otherwise(4).cast("int")
    return prefix_rows.groupBy(family.alias("family"), "backend").agg(
        F.count(F.lit(1)).alias("n")
    )


def backend_address_space(prefix_rows: DataFrame) -> DataFrame:
    """Addresses each backend owns under longest-prefix matching of the map.

    A map network owns its whole range minus the ranges of the map networks directly
    nested in it. Each network finds its nearest enclosing network by the same
    length-probe equi-join the request lookup uses.
    """
    keyed = keyed_networks(prefix_rows)
    ensure_checkpoint_dir(prefix_rows.sparkSession)
    owners = keyed.groupBy("family", "plen", "prefix").agg(F.min("backend").alias("backend")).checkpoint()
    lengths = owners.select("family", "plen").distinct()
    probes = ancestor_probes(owners, lengths, strict=True)
    parents = owners.select(
        "family", F.col("plen").alias("parent_plen"), F.col("prefix").alias("parent_prefix")
    )
    nearest_parent = (
        probes.join(
            parents,
            (probes.family == parents.family)
            & (probes.probe_plen == parents.parent_plen)
            & (probes.probe_prefix == parents.parent_prefix),
        )
        .groupBy(probes.family, probes.plen, probes.prefix)
        .agg(F.max_by(F.col("probe_prefix"), F.col("probe_plen")).alias("parent_prefix"),
             F.max(F.col("probe_plen")).alias("parent_plen"))
    )
    width = F.when(F.col("family") == 4, 32).otherwise(128)
    size = F.pow(F.lit(2.0), width - F.col("plen"))
    nested_size = nearest_parent.select(
        "family",
        F.col("parent_plen").alias("plen"),
        F.col("parent_prefix").alias("prefix"),
        F.pow(F.lit(2.0), F.when(F.col("family") == 4, 32).otherwise(128) - F.col("plen")).alias("inner"),
    ).groupBy("family", "plen", "prefix").agg(F.sum("inner").alias("inner"))
    owned = owners.join(nested_size, ["family", "plen", "prefix"], "left").select(
        "family", "backend", (size - F.coalesce(F.col("inner"), F.lit(0.0))).alias("owned")
    )
    return (
        owned.groupBy("family", "backend")
        .agg(F.sum("owned").alias("addresses"))
        .where(F.col("addresses") > 0)
        .select(F.col("family").cast("int"), "backend", "addresses")
    )


def map_changes(new_map: DataFrame, serving_map: DataFrame) -> DataFrame:
    """(network, backend, change): rows only in the new map are 'added', rows only in the
    serving map 'removed'."""
    new = new_map.select("network", "backend").distinct()
    old = serving_map.select("network", "backend").distinct()
    added = new.join(old, ["network", "backend"], "left_anti").withColumn("change", F.lit("added"))
    removed = old.join(new, ["network", "backend"], "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed)
