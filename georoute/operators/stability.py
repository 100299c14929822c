"""How often clients change backend from one map build to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georoute.functions.addresses import subnet_text, with_address_key
from georoute.operators.blocks import keyed_networks


def build_labels(maps: DataFrame) -> DataFrame:
    """``family, plen, prefix, labels``: each network of any build once, with its backend by
    ``build``. ``maps`` holds ``build, network, backend``."""
    per_build = keyed_networks(maps).groupBy("family", "plen", "prefix", "build").agg(F.min("backend").alias("backend"))
    return per_build.groupBy("family", "plen", "prefix").agg(
        F.map_from_entries(F.collect_list(F.struct("build", "backend"))).alias("labels"))


def route_stability(clients: DataFrame, maps: DataFrame, builds: int) -> DataFrame:
    """``family, subnet, clients, changes``: per client network (/24 or /48) its distinct valid
    addresses and the most changes of backend among them over builds 0 to ``builds - 1``.

    Each address is looked up once for all builds: it meets the networks that contain it in any
    build, and in each build the longest one known there decides. Having none is a backend of
    its own. ``clients`` holds address texts in ``src``."""
    labels = build_labels(maps)
    lengths = F.broadcast(labels.select("family", "plen").distinct())
    addresses = with_address_key(clients.select("src").distinct(), "src").where("family is not null").select(
        "family", "bits").distinct()
    probes = addresses.join(lengths, "family").withColumn("prefix", F.substring("bits", 1, F.col("plen")))
    longest = [F.max_by(F.col("labels")[b], F.when(F.col("labels")[b].isNotNull(), F.col("plen"))) for b in range(builds)]
    routes = probes.join(labels, ["family", "plen", "prefix"]).groupBy("family", "bits").agg(F.array(*longest).alias("route"))
    changes = F.size(F.filter(
        F.sequence(F.lit(1), F.lit(builds - 1)), lambda i: ~F.get("route", i).eqNullSafe(F.get("route", i - 1))
    )) if builds > 1 else F.lit(0)
    return addresses.join(routes, ["family", "bits"], "left").groupBy("family", subnet_text("family", "bits").alias("subnet")).agg(
        F.count(F.lit(1)).alias("clients"),
        F.max(F.when(F.col("route").isNull(), 0).otherwise(changes)).alias("changes"))
