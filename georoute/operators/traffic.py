"""Traffic and coverage reports over routed requests and the prefix map."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from georoute.functions.addresses import subnet_text, with_address_key
from georoute.functions.time import utc_day, utc_hour
from georoute.session import ensure_checkpoint_dir


def traffic_stats(routed: DataFrame, health: DataFrame) -> DataFrame:
    """Requests per pool member with pool subtotals and a grand total (one rollup),
    beside each member's latest health state."""
    rolled = routed.rollup("pool", "server").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "member").when(F.col("_g") == 1, "pool").otherwise("total")
    states = F.broadcast(health.select(F.col("server").alias("_server"), "up"))
    joined = rolled.join(states, (F.col("_g") == 0) & (F.col("server") == F.col("_server")), "left")
    return joined.select(level.alias("level"), "pool", "server", "requests", "up")


def hourly_backend_traffic(matched: DataFrame) -> DataFrame:
    """Requests and distinct client addresses per UTC hour and backend label."""
    key = F.when(F.col("family").isNotNull(), F.concat(F.col("family").cast("string"), F.lit("/"), F.col("bits")))
    return matched.groupBy(utc_hour("ts").alias("hour"), "backend").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(key).alias("clients")
    )


def unrouted_clients(matched: DataFrame) -> DataFrame:
    """Client subnets (/24, /48) of valid addresses no map network covers."""
    keyed = matched.where(F.col("network").isNull() & F.col("family").isNotNull()).select("family", "bits")
    return keyed.groupBy("family", subnet_text("family", "bits").alias("subnet")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("bits").alias("clients")
    )


def member_traffic_split(assigned: DataFrame, members: DataFrame) -> DataFrame:
    """Configured weight share against received request share per member, for pools that
    got requests. The counts, one row per member, are stored: they are read twice."""
    ensure_checkpoint_dir(assigned.sparkSession)
    counts = assigned.groupBy("pool", "server").agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    pools = counts.groupBy("pool").agg(F.sum("requests").alias("pool_requests"))
    pool_w = Window.partitionBy("pool")
    shares = members.select(
        "pool", "server", (F.col("weight") / F.sum("weight").over(pool_w)).alias("weight_share")
    )
    return (
        shares.join(pools, "pool")
        .join(counts, ["pool", "server"], "left")
        .select(
            "pool", "server", "weight_share",
            F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
            (F.coalesce(F.col("requests"), F.lit(0)) / F.col("pool_requests")).alias("request_share"),
        )
    )


def _per_network(matched: DataFrame) -> DataFrame:
    """Requests per matched network and backend, so that countries are joined to few rows."""
    return matched.groupBy("network", "backend").agg(F.count(F.lit(1)).alias("requests"))


def requests_by_country(matched: DataFrame, networks: DataFrame) -> DataFrame:
    """Requests per client country (smallest iso3 of the matched network) and backend."""
    countries = networks.groupBy("network").agg(F.min("iso3").alias("iso3"))
    counts = _per_network(matched).join(countries, "network", "left").groupBy("iso3", "backend").agg(
        F.sum("requests").alias("requests"))
    # One row per country and backend, so a window over all of them is small. A total apart from
    # the counts would match every request again.
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select("iso3", "backend", "requests", (F.col("requests") / total).alias("share"))


def hot_clients(matched: DataFrame, k: int) -> DataFrame:
    """The k client addresses with most requests, spellings of one address merged. Requests are
    counted per spelling first, so that texts are compared once per spelling."""
    ensure_checkpoint_dir(matched.sparkSession)
    spellings = matched.groupBy("src", "backend", "family", "bits").agg(F.count(F.lit(1)).alias("requests")).checkpoint()
    total = spellings.agg(F.sum("requests").alias("total"))
    per_client = spellings.where(F.col("family").isNotNull()).groupBy("family", "bits").agg(
        F.sum("requests").alias("requests"),
        F.min("src").alias("client"),
        F.min_by("backend", "src").alias("backend"),
    )
    top = per_client.orderBy(F.col("requests").desc(), F.col("client")).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("client"))).cast("int")
    )
    return ranked.crossJoin(F.broadcast(total)).select(
        "rank", "client", "requests", (F.col("requests") / F.col("total")).alias("share"), "backend"
    )


def top_client_networks(matched: DataFrame, k: int) -> DataFrame:
    """Per backend, the k map networks matched by most requests. The rank filter lets
    Spark cut each backend to k rows before the shuffle."""
    counts = matched.where(F.col("network").isNotNull()).groupBy("backend", "network").agg(
        F.count(F.lit(1)).alias("requests")
    )
    w = Window.partitionBy("backend").orderBy(F.col("requests").desc(), F.col("network"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "backend", "rank", "network", "requests"
    )


def approx_distinct_clients(matched: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct client addresses per UTC day and backend, estimated with mergeable HLL
    sketches (exact for small counts, about 1% error at lg_k 14); exact request counts."""
    key = F.concat(F.col("family").cast("string"), F.lit("/"), F.col("bits"))
    valid = matched.where(F.col("family").isNotNull()).withColumn("_client", key)
    return valid.groupBy(utc_day("ts").alias("day"), "backend").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_client", lg_k)).alias("clients"),
        F.count(F.lit(1)).alias("requests"),
    )


def approx_top_paths(requests: DataFrame, min_share: float = 0.01, tracked: int = 20_000) -> DataFrame:
    """Files (path before '?') taking at least ``min_share`` of requests, from a mergeable
    frequent-items sketch. With ``tracked`` items a count is off by at most about
    3.5 / tracked of all requests, well inside a tenth of the threshold."""
    files = requests.select(F.substring_index("path", "?", 1).alias("file"))
    limit = int(2 / min_share)
    sketch = files.agg(
        F.expr(f"approx_top_k(file, {limit}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    items = sketch.select(F.explode("top").alias("i"), "n").select(
        F.col("i.item").alias("file"), F.col("i.count").alias("requests"), "n"
    )
    cut = min_share * 0.95
    return items.where(F.col("requests") >= F.col("n") * cut).select(
        "file", F.col("requests").cast("bigint"), (F.col("requests") / F.col("n")).alias("share")
    )


def country_demand(matched: DataFrame, networks: DataFrame, assignment: DataFrame, distances: DataFrame) -> DataFrame:
    """``backend, origin, km, requests``: matched requests per backend and client country, with
    the distance to the serving mirror's country, null where none is known."""
    origin = (
        networks.select("network", "iso3")
        .join(assignment.select("iso3", "backend_iso3"), "iso3")
        .groupBy("network")
        .agg(F.min_by("backend_iso3", "iso3").alias("backend_iso3"), F.min("iso3").alias("origin"))
    )
    dist = distances.where(F.col("dist").isNotNull()).groupBy("iso_o", "iso_d").agg(F.min("dist").alias("km"))
    per_country = _per_network(matched.where(F.col("network").isNotNull())).join(origin, "network", "left").groupBy(
        "backend", "origin", "backend_iso3").agg(F.sum("requests").alias("requests"))
    return per_country.join(
        dist, (F.col("origin") == F.col("iso_o")) & (F.col("backend_iso3") == F.col("iso_d")), "left"
    ).select("backend", "origin", "km", "requests")


def traffic_weighted_distance(demand: DataFrame) -> DataFrame:
    """Mean distance from the client's country to the serving mirror's country per backend."""
    measured = F.coalesce(F.sum(F.when(F.col("km").isNotNull(), F.col("requests"))), F.lit(0))
    return demand.groupBy("backend").agg(
        F.sum("requests").alias("requests"),
        measured.alias("measured"),
        F.when(measured > 0, F.sum(F.col("km") * F.col("requests")) / measured).alias("mean_km"),
    )


def mirror_bandwidth(served: DataFrame, responses: DataFrame) -> DataFrame:
    """``server, hour, responses, failed, bytes, mean_bps``: what each server sent in the UTC
    hour in which its responses ended. ``served`` has each request's server, ``responses`` one
    row per request; responses without a request are left out."""
    return served.select("request_id", "server").join(responses, "request_id").groupBy(
        "server", utc_hour("ended_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(F.col("status") >= 500).alias("failed"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes"),
    ).withColumn("mean_bps", F.col("bytes") * 8 / 3600)


def outage_impact(served: DataFrame, outages: DataFrame) -> DataFrame:
    """``server, down_at, up_at, requests, clients``: requests sent to each server during each of
    its outages, and their distinct valid client addresses. An outage without end lasts on.

    Outages begin and end at whole seconds. They are matched with the seconds in which a server
    got requests, of which an hour has no more than 3600, and the requests then join by second."""
    last = served.agg(F.max(F.unix_seconds("ts")).alias("last"))
    end = F.coalesce("up_at", F.greatest("last", "down_at"))
    hours = F.sequence(F.floor(F.col("down_at") / 3600), F.floor(end / 3600))
    spans = outages.crossJoin(F.broadcast(last)).select("server", "down_at", "up_at", F.explode(hours).alias("hour"))
    sent = served.select("server", "client", F.unix_seconds("ts").alias("second"))
    struck = sent.select("server", "second").distinct().withColumn("hour", F.floor(F.col("second") / 3600)).join(
        spans, ["server", "hour"]).where("second >= down_at and (up_at is null or second < up_at)").select("server", "second", "down_at")
    hits = with_address_key(sent.join(struck, ["server", "second"]).select("server", "down_at", "client"), "client")
    counts = hits.groupBy("server", "down_at").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("family", "bits").alias("clients"))
    return outages.join(counts, ["server", "down_at"], "left").select(
        "server", "down_at", "up_at", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("requests", "clients")))


def backend_capacity_share(routed: DataFrame, members: DataFrame) -> DataFrame:
    """``backend, requests, request_share, weight, weight_share, load_ratio`` per pool: its part
    of all requests against its part of all member weight. Above 1, a pool gets more requests
    than its weight suggests."""
    counts = routed.groupBy("pool").agg(F.count(F.lit(1)).alias("requests"))
    pools = members.groupBy("pool").agg(F.sum("weight").alias("weight")).join(counts, "pool", "left").fillna(0, ["requests"])
    # One row per pool, so a window over all of them is small.
    everything = Window.partitionBy()
    all_requests = F.sum("requests").over(everything)
    return pools.select(
        F.col("pool").alias("backend"), "requests",
        F.when(all_requests > 0, F.col("requests") / all_requests).alias("request_share"),
        "weight", (F.col("weight") / F.sum("weight").over(everything)).alias("weight_share"),
    ).withColumn("load_ratio", F.col("request_share") / F.col("weight_share"))
