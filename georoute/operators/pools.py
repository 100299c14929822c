"""Backend pools: every mirror server in every mirror's pool, weighted towards home,
plus the origin, default and challenge pools; weight ranges for hashing requests to
members; the freshness-check targets; and failover on health."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georoute.config import (
    CHALLENGE_POOL,
    CHALLENGE_SERVER,
    DEFAULT_POOL,
    ORIGIN_SERVER,
    PoolConfig,
)


def dual_stack_servers(endpoints: DataFrame) -> DataFrame:
    """Each mirror as an IPv4 server ``code`` and an IPv6 server ``code6``; missing
    addresses give no server."""
    stacked = endpoints.select(
        "code",
        F.explode(
            F.array(
                F.struct(F.col("code").alias("server"), F.lit(4).alias("family"), F.col("ipv4").alias("address")),
                F.struct(
                    F.concat(F.col("code"), F.lit("6")).alias("server"),
                    F.lit(6).alias("family"),
                    F.col("ipv6").alias("address"),
                ),
            )
        ).alias("s"),
    )
    return stacked.where(F.col("s.address").isNotNull()).select(
        "code", F.col("s.server").alias("server"), F.col("s.family").alias("family"),
        F.col("s.address").alias("address"),
    )


def pool_weights(endpoints: DataFrame, cfg: PoolConfig = PoolConfig()) -> DataFrame:
    """Every mirror server in every mirror's pool: heavy weight and frequent checks at
    home, light weight elsewhere. Pools are the upper-cased mirror codes.

    The pool list is one aggregated row (one name per mirror), so attaching it to each
    server adds a column rather than pairing two large tables.
    """
    pool_list = endpoints.agg(F.array_sort(F.collect_set(F.upper("code"))).alias("pools"))
    servers = dual_stack_servers(endpoints)
    paired = servers.crossJoin(F.broadcast(pool_list)).select(
        F.explode("pools").alias("pool"), "server", "code", "family", "address"
    )
    home = F.upper(F.col("code")) == F.col("pool")
    return paired.select(
        "pool", "server", "code", F.col("family").cast("int").alias("family"), "address",
        F.when(home, cfg.home_weight).otherwise(cfg.away_weight).cast("int").alias("weight"),
        F.when(home, cfg.home_interval_s).otherwise(cfg.away_interval_s).cast("int").alias("interval_s"),
        F.lit(True).alias("checked"),
    )


def pool_members(endpoints: DataFrame, cfg: PoolConfig = PoolConfig()) -> DataFrame:
    """All pools and their members: mirror members with their redirect prefix, the
    origin's two unchecked members in every mirror pool, the ``default`` pool with the
    origin, and the challenge pool."""
    spark = endpoints.sparkSession
    mirrors = pool_weights(endpoints, cfg).withColumn(
        "redirect_prefix", F.concat(F.lit("http://"), F.col("code"), F.lit(f".{cfg.domain}"))
    )
    origin_prefix = f"http://{cfg.origin_host}"
    extra_schema = (
        "server STRING, family INT, address STRING, redirect_prefix STRING, weight INT"
    )
    origin = spark.createDataFrame(
        [
            (ORIGIN_SERVER, 4, cfg.origin_ipv4, origin_prefix, cfg.origin_weight),
            (ORIGIN_SERVER + "6", 6, cfg.origin_ipv6, origin_prefix, cfg.origin_weight),
        ],
        extra_schema,
    )
    pool_list = mirrors.select("pool").distinct()
    origin_in_pools = pool_list.crossJoin(F.broadcast(origin))
    fixed = spark.createDataFrame(
        [
            (DEFAULT_POOL, ORIGIN_SERVER, 4, cfg.origin_ipv4, origin_prefix, cfg.origin_weight),
            (CHALLENGE_POOL, CHALLENGE_SERVER, 4, cfg.challenge_address, None, cfg.origin_weight),
        ],
        "pool STRING, " + extra_schema,
    )
    unchecked = origin_in_pools.unionByName(fixed).select(
        "pool", "server", F.lit(None).cast("string").alias("code"), "family", "address",
        "redirect_prefix", "weight", F.lit(False).alias("checked"),
        F.lit(None).cast("int").alias("interval_s"),
    )
    return mirrors.select(
        "pool", "server", "code", "family", "address", "redirect_prefix", "weight", "checked",
        "interval_s",
    ).unionByName(unchecked)


def weight_ranges(members: DataFrame) -> DataFrame:
    """Half-open hash ranges [lo, hi) per pool, members in server byte order, tiling
    [0, total)."""
    ordered = Window.partitionBy("pool").orderBy("server").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("pool")
    w = F.col("weight").cast("bigint")
    return members.select(
        "pool", "server", "weight",
        (F.sum(w).over(ordered) - w).alias("lo"),
        F.sum(w).over(ordered).alias("hi"),
        F.sum(w).over(whole).alias("total"),
    ).withColumn("share", F.col("weight") / F.col("total"))


def probe_targets(members: DataFrame, cfg: PoolConfig = PoolConfig()) -> DataFrame:
    """One freshness-check target per checked server: family, Host header and URL."""
    host = F.concat(F.col("code"), F.lit(f".{cfg.domain}"))
    addr = F.when(F.col("family") == 6, F.concat(F.lit("["), F.col("address"), F.lit("]"))).otherwise(
        F.col("address")
    )
    url = F.concat(F.lit("http://"), addr, F.lit(f":{cfg.port}/timestamp"))
    return (
        members.where(F.col("checked"))
        .select("server", "family", host.alias("host"), url.alias("url"))
        .distinct()
    )


def live_members(members: DataFrame, health: DataFrame) -> DataFrame:
    """Members minus checked members whose server's latest state is down. Unchecked
    (origin) members and servers never probed always stay."""
    down = health.where(~F.col("up")).select("server").distinct()
    checked_down = members.where(F.col("checked")).join(down, "server", "left_semi")
    return members.join(checked_down.select("pool", "server"), ["pool", "server"], "left_anti")
