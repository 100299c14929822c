"""Jobs over the request log: routing every request through the prefix map to a pool,
member and redirect, failover, and the traffic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.config import CHALLENGE_POOL, DEFAULT_POOL, DEFAULT_SITES
from georoute.functions.addresses import parse_address
from georoute.functions.time import utc_day
from georoute.operators import deliveries as dl
from georoute.operators import health as hl
from georoute.operators import routing as rt
from georoute.operators import traffic as tr
from georoute.operators.assignment import site_gains
from georoute.operators.lookup import longest_prefix_join as lpm
from georoute.plans import discovery, inputs
from georoute.session import ensure_checkpoint_dir, fresh_dir
from georoute.sources import tables

HOT_CLIENTS = 20
TOP_NETWORKS = 10


def matched_requests(
    spark: SparkSession, data_dir: str, prefix_rows: DataFrame | None = None, use_forwarded: bool = False
) -> DataFrame:
    """Distinct requests with their ``client`` (the socket address, or with ``use_forwarded``
    the forwarded one) and the longest map network containing it."""
    rows = prefix_rows if prefix_rows is not None else inputs.prefix_map(spark, data_dir)
    # Copies have no addresses of their own, so addresses are read before copies are looked for.
    addresses = rt.client_address(tables.scan_requests(spark, data_dir), use_forwarded).select(F.col("client").alias("addr"))
    return lpm(rt.client_address(inputs.distinct_requests(spark, data_dir), use_forwarded), "client", rows, addresses)


def route(requests_matched: DataFrame, members: DataFrame, pool_names: DataFrame) -> DataFrame:
    """Pool, member (keyed by backend, or the pool name without one) and redirect location."""
    routed = rt.route_pools(requests_matched, pool_names)
    assigned = rt.weighted_assignment(routed, members, F.coalesce(F.col("backend"), F.col("pool")))
    return rt.redirect_location(assigned)


def pool_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.scan_endpoints(spark, data_dir).select(F.upper("code").alias("pool")).distinct()


def routed_log(spark: SparkSession, data_dir: str, use_forwarded: bool = False) -> DataFrame:
    members = discovery.members(spark, data_dir)
    out = route(matched_requests(spark, data_dir, use_forwarded=use_forwarded), members, pool_names(spark, data_dir))
    return out.select(
        "request_id", "ts", "client", "backend", "pool", "server", "location"
    )


def route_forwarded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole routing job behind a load balancer, by forwarded client address."""
    return route_request_log(spark, data_dir, use_forwarded=True)


def route_request_log(spark: SparkSession, data_dir: str, use_forwarded: bool = False) -> DataFrame:
    """Whole routing job: every distinct request routed and written as a table partitioned
    by UTC date. Spark deals the rows by date and splits dates that are too large for one task."""
    out = fresh_dir(spark, "routed-requests")
    dated = routed_log(spark, data_dir, use_forwarded).withColumn("date", utc_day("ts"))
    dated.hint("rebalance", "date").write.partitionBy("date").parquet(out)
    return spark.read.parquet(out).drop("date")


def client_address(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = inputs.distinct_requests(spark, data_dir)
    return rt.client_address(reqs, use_forwarded=True).select("request_id", "client")


def normalize_client_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.normalize_clients(inputs.distinct_requests(spark, data_dir)).select(
        "request_id", "src", "family", "bits"
    )


def longest_prefix_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_requests(spark, data_dir).select("request_id", "src", "network", "backend")


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = rt.route_pools(matched_requests(spark, data_dir), pool_names(spark, data_dir))
    return routed.select("request_id", "backend", "pool")


def weighted_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_log(spark, data_dir).select("request_id", "pool", "server")


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed_log(spark, data_dir).select("request_id", "server", "location")


def validate_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine delivery copies and requests without a usable client address; writes the
    clean requests (one per id, with a usable address) and the quarantine rows as tables."""
    raw = tables.scan_requests(spark, data_dir)
    problems = rt.request_problems(raw)
    out = fresh_dir(spark, "validated-requests")
    problems.write.parquet(f"{out}/quarantine")
    usable = parse_address("src").family.isNotNull()
    inputs.distinct_requests(spark, data_dir).where(usable).write.parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/quarantine")


def _latest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    from georoute.plans.health import latest_mirror_health

    return latest_mirror_health(spark, data_dir)


def live_pool_members(spark: SparkSession, data_dir: str) -> DataFrame:
    from georoute.operators.pools import live_members

    live = live_members(discovery.members(spark, data_dir), _latest_health(spark, data_dir))
    return live.select("pool", "server", "weight", "checked")


def traffic_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_stats(routed_log(spark, data_dir), _latest_health(spark, data_dir))


def hourly_backend_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.hourly_backend_traffic(matched_requests(spark, data_dir))


def unrouted_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.unrouted_clients(matched_requests(spark, data_dir))


def failover_route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request assigned among the members of its pool that were up at its time."""
    from georoute.plans.health import mirror_health_timeline

    members = discovery.members(spark, data_dir)
    routed = rt.route_pools(matched_requests(spark, data_dir), pool_names(spark, data_dir))
    outages = hl.outage_intervals(mirror_health_timeline(spark, data_dir))
    key = F.coalesce(F.col("backend"), F.col("pool"))
    ensure_checkpoint_dir(spark)
    # Read three times: for the hours it spans, its latest time and the placement.
    stored = routed.select("request_id", "pool", "ts", "backend").checkpoint()
    picked = rt.failover_assignment(stored, members, outages, key)
    return picked.select("request_id", "pool", "server")


def member_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    members = discovery.members(spark, data_dir)
    routed = rt.route_pools(matched_requests(spark, data_dir), pool_names(spark, data_dir))
    assigned = rt.weighted_assignment(routed, members, F.col("request_id").cast("string"))
    return tr.member_traffic_split(assigned, members)


def requests_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.requests_by_country(matched_requests(spark, data_dir), inputs.networks(spark, data_dir))


def hot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.hot_clients(matched_requests(spark, data_dir), HOT_CLIENTS)


def top_client_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.top_client_networks(matched_requests(spark, data_dir), TOP_NETWORKS)


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.approx_distinct_clients(matched_requests(spark, data_dir))


def approx_top_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.approx_top_paths(inputs.distinct_requests(spark, data_dir))


def _country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.country_demand(
        matched_requests(spark, data_dir),
        inputs.networks(spark, data_dir),
        inputs.assignment(spark, data_dir),
        tables.scan_country_distances(spark, data_dir),
    )


def traffic_weighted_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.traffic_weighted_distance(_country_demand(spark, data_dir))


def next_mirror_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mirror in each further country would take over and save."""
    return site_gains(
        _country_demand(spark, data_dir), tables.scan_country_codes(spark, data_dir),
        tables.scan_country_distances(spark, data_dir), DEFAULT_SITES)


def mirror_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and failures per mirror server and hour."""
    return tr.mirror_bandwidth(routed_log(spark, data_dir), inputs.distinct_responses(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and clients sent to each server while it was down."""
    from georoute.plans.health import mirror_outage_intervals

    return tr.outage_impact(
        route_request_log(spark, data_dir), mirror_outage_intervals(spark, data_dir).select("server", "down_at", "up_at"))


def backend_capacity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.backend_capacity_share(route_requests(spark, data_dir), discovery.members(spark, data_dir))


def served_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request with its network, pool and server."""
    return route(matched_requests(spark, data_dir), discovery.members(spark, data_dir), pool_names(spark, data_dir))


def count_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads per file and day, with retries and partial requests taken together."""
    return dl.count_downloads(inputs.distinct_requests(spark, data_dir), inputs.distinct_responses(spark, data_dir))


def mirror_file_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that one mirror server lacks and another delivers."""
    return dl.missing_files(served_requests(spark, data_dir), inputs.distinct_responses(spark, data_dir))


def health_check_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health states against how requests ended, per server and hour."""
    from georoute.plans.health import mirror_health_timeline

    ensure_checkpoint_dir(spark)
    timeline = mirror_health_timeline(spark, data_dir).checkpoint()
    return dl.health_accuracy(
        served_requests(spark, data_dir), inputs.distinct_responses(spark, data_dir), timeline, hl.outage_intervals(timeline))


def peak_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most downloads each server had open at once in each hour."""
    return dl.peak_connections(served_requests(spark, data_dir), inputs.distinct_responses(spark, data_dir))


def delivery_speed_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each country's clients download from the servers they are sent to."""
    return dl.delivery_speed(
        served_requests(spark, data_dir), inputs.distinct_responses(spark, data_dir), inputs.networks(spark, data_dir))


def partial_mirror_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files that a partial mirror of each pool needs to serve 90% of its bytes."""
    routed = rt.route_pools(matched_requests(spark, data_dir), pool_names(spark, data_dir))
    return dl.busiest_files(routed, inputs.distinct_responses(spark, data_dir), [DEFAULT_POOL, CHALLENGE_POOL])
