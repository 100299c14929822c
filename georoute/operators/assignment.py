"""Nearest-mirror assignment of countries.

Every origin country of the distance table is assigned the closest country that
hosts a mirror (a *site*), and that site's backend label. The work is one
aggregate per origin over its candidate pairs, never a per-origin scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def site_codes(spark: SparkSession, sites: Iterable[str]) -> DataFrame:
    """The configured site codes, upper-cased, as a one-column table."""
    codes = sorted({s.upper() for s in sites})
    return spark.createDataFrame([(c,) for c in codes], "iso2 STRING")


def site_countries(countries: DataFrame, sites: Iterable[str]) -> DataFrame:
    """(iso2, iso3) pairs of the country rows whose iso2 is a configured site."""
    codes = sorted({s.upper() for s in sites})
    return countries.where(F.col("iso2").isin(codes)).select("iso2", "iso3").distinct()


def distinct_origins(distances: DataFrame) -> DataFrame:
    """The countries to assign: distinct non-null origins of the distance table."""
    return distances.where(F.col("iso_o").isNotNull()).select(F.col("iso_o").alias("iso3")).distinct()


def candidate_pairs(distances: DataFrame, sites: DataFrame) -> DataFrame:
    """Distance pairs that can decide an origin's mirror.

    A pair counts when it ends at a site. An origin that is itself a site keeps only
    its self pair, even when another site is nearer.
    """
    site_iso3 = F.broadcast(sites.select(F.col("iso3").alias("site_iso3")).distinct())
    to_site = distances.where(F.col("iso_o").isNotNull() & F.col("iso_d").isNotNull()).join(
        site_iso3, F.col("iso_d") == F.col("site_iso3"), "left_semi"
    )
    origin_is_site = to_site.join(
        site_iso3, F.col("iso_o") == F.col("site_iso3"), "left"
    )
    return origin_is_site.where(
        F.col("site_iso3").isNull() | (F.col("iso_o") == F.col("iso_d"))
    ).select("iso_o", "iso_d", "dist")


def nearest_site(candidates: DataFrame) -> DataFrame:
    """Arg-min of distance per origin; a missing distance ranks last, ties go to the smallest
    destination code."""
    best = F.min_by(
        F.struct("iso_d", "dist"),
        F.struct(F.col("dist").isNull(), F.col("dist"), F.col("iso_d")),
    )
    return (
        candidates.groupBy("iso_o")
        .agg(best.alias("best"))
        .select(
            F.col("iso_o").alias("iso3"),
            F.col("best.iso_d").alias("backend_iso3"),
            F.col("best.dist").alias("dist"),
        )
    )


def apply_aliases(label, aliases: Mapping[str, str]):
    """Replace whole label values by their alias."""
    out = label
    for old, new in sorted(aliases.items()):
        out = F.when(label == F.lit(old), F.lit(new)).otherwise(out)
    return out


def alias_backends(country_codes_raw: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Backend label of every country code pair: its iso2 after whole-value aliases."""
    return (
        country_codes_raw.where(F.col("iso2").isNotNull() & F.col("iso3").isNotNull())
        .select(
            F.col("iso3").alias("backend_iso3"),
            apply_aliases(F.col("iso2"), aliases).alias("backend"),
        )
        .distinct()
    )


def country_assignment(nearest: DataFrame, labels: DataFrame) -> DataFrame:
    """Origin country, its nearest site and that site's backend labels."""
    return (
        nearest.select("iso3", "backend_iso3")
        .join(labels, "backend_iso3")
        .select("iso3", "backend_iso3", "backend")
        .distinct()
    )


def assign_countries(
    countries: DataFrame,
    countries_raw: DataFrame,
    distances: DataFrame,
    sites: Iterable[str],
    aliases: Mapping[str, str],
) -> DataFrame:
    """The whole assignment: sites, candidates, nearest site, labels."""
    site_pairs = site_countries(countries, sites)
    nearest = nearest_site(candidate_pairs(distances, site_pairs))
    return country_assignment(nearest, alias_backends(countries_raw, aliases))


def assignment_report(assignment: DataFrame) -> DataFrame:
    """The country report: groups by backend ordered by their first country, countries
    ascending within a group, with the 1-based print position."""
    by_backend = Window.partitionBy("backend")
    with_first = assignment.withColumn("group_first", F.min("iso3").over(by_backend))
    # The report has one row per origin country (a few hundred), so one ordered
    # window over all of it is the printed order, not a scaling concern.
    order = Window.orderBy("group_first", "iso3", "backend")
    return with_first.withColumn("position", F.row_number().over(order).cast("int"))


def assignment_changes(base: DataFrame, alternative: DataFrame, networks: DataFrame) -> DataFrame:
    """Origins whose set of backends differs between two assignments (or that only one
    has), with the smallest backend of each and the number of distinct map networks that
    reach the origin under the base assignment."""

    def sets(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("iso3").agg(
            F.array_sort(F.collect_set("backend")).alias(prefix + "set"),
            F.min("backend").alias(prefix + "backend"),
        )

    old, new = sets(base, "old_"), sets(alternative, "new_")
    both = old.join(new, "iso3", "full_outer").where(
        ~F.coalesce(F.col("old_set") == F.col("new_set"), F.lit(False))
    )
    counts = (
        networks.join(base.select("iso3").distinct(), "iso3", "left_semi")
        .groupBy("iso3")
        .agg(F.count_distinct("network").alias("networks"))
    )
    return both.join(counts, "iso3", "left").select(
        "iso3", "old_backend", "new_backend",
        F.coalesce(F.col("networks"), F.lit(0)).cast("bigint").alias("networks"),
    )


def site_gains(demand: DataFrame, countries: DataFrame, distances: DataFrame, sites: Iterable[str]) -> DataFrame:
    """``iso3, requests, saved_km`` for each country without a mirror: the requests that a new
    mirror there would take over, and the distance it would save them.

    ``demand`` has each ``origin`` country's ``requests`` and their present ``km``. A new site
    takes a country when it ranks before that country's nearest site, so one comparison per
    pair of countries answers for all candidates at once. The new site's own country moves
    even if that is farther; countries with a mirror of their own stay.
    """
    present = site_countries(countries, sites)
    nearest = nearest_site(candidate_pairs(distances, present)).select(
        F.col("iso3").alias("iso_o"), "backend_iso3", F.col("dist").alias("nearest"))
    candidates = countries.where("iso2 is not null and iso3 is not null").select("iso3").distinct().join(
        present.select("iso3"), "iso3", "left_anti")

    def rank(dist: str, site: str):
        return F.struct(F.col(dist).isNull().alias("unknown"), F.col(dist).alias("km"), F.col(site).alias("site"))

    home = F.col("iso_o") == F.col("iso_d")
    nearer = (F.col("backend_iso3") != F.col("iso_o")) & (rank("dist", "iso_d") < rank("nearest", "backend_iso3"))
    pairs = distances.groupBy("iso_o", "iso_d").agg(F.min("dist").alias("dist"))
    moves = pairs.join(candidates, F.col("iso_d") == F.col("iso3")).join(nearest, "iso_o").where(home | nearer)
    measured = demand.where("km is not null").select(F.col("origin").alias("iso_o"), "km", "requests")
    gains = moves.join(measured, "iso_o").groupBy("iso3").agg(
        F.sum("requests").alias("requests"),
        F.sum((F.col("km") - F.col("dist")) * F.col("requests")).alias("saved_km"))
    return candidates.join(gains, "iso3", "left").fillna({"requests": 0, "saved_km": 0.0})


def coverage_gaps(
    blocks: DataFrame,
    locations_raw: DataFrame,
    countries_raw: DataFrame,
    distances: DataFrame,
    candidates: DataFrame,
    assignment: DataFrame,
    pool_names: DataFrame,
) -> DataFrame:
    """(stage, item) for what each inner join of the map job loses: blocks without a known
    location, located blocks without a country row, origins without a candidate pair,
    blocks with a country but no assignment, and backends without a pool."""
    loc_ids = locations_raw.select("geoname_id").distinct()
    no_location = blocks.join(loc_ids, "geoname_id", "left_anti").select(
        F.lit("no_location").alias("stage"), F.col("network").alias("item")
    )
    located = blocks.join(locations_raw.select("geoname_id", "iso2"), "geoname_id")
    pairs = countries_raw.where(F.col("iso2").isNotNull() & F.col("iso3").isNotNull()).select("iso2", "iso3").distinct()
    no_country = located.join(pairs, "iso2", "left_anti").select(
        F.lit("no_country").alias("stage"), F.col("network").alias("item")
    )
    origins = distances.where(F.col("iso_o").isNotNull()).select("iso_o").distinct()
    no_candidate = origins.join(candidates.select("iso_o").distinct(), "iso_o", "left_anti").select(
        F.lit("no_candidate").alias("stage"), F.col("iso_o").alias("item")
    )
    with_iso3 = located.join(pairs, "iso2")
    no_assignment = with_iso3.join(assignment.select("iso3").distinct(), "iso3", "left_anti").select(
        F.lit("no_assignment").alias("stage"), F.col("network").alias("item")
    )
    no_pool = assignment.select("backend").distinct().join(
        pool_names.select(F.col("pool").alias("backend")), "backend", "left_anti"
    ).select(F.lit("no_pool").alias("stage"), F.col("backend").alias("item"))
    return (
        no_location.unionByName(no_country)
        .unionByName(no_candidate)
        .unionByName(no_assignment)
        .unionByName(no_pool)
        .distinct()
    )
