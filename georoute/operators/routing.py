"""Request routing: client address, pool choice, weighted member choice, redirect
location, failover on member health, and request log checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georoute.config import CHALLENGE_POOL, CHALLENGE_PREFIX, DEFAULT_POOL
from georoute.functions.addresses import let, with_address_key
from georoute.functions.text import hash_slot, strip
from georoute.operators.sizing import measured_broadcast

# Bounds for broadcasting the failover lookup sides: time pieces (hours plus outage
# edges) and member range entries (pieces x pools x members).
MAX_PIECES = 4_000_000
MAX_RANGE_ENTRIES = 8_000_000

RANGE_PARTS = 256


def client_address(requests: DataFrame, use_forwarded: bool) -> DataFrame:
    """``requests`` with ``client``: the last element of the forwarded-for list (trimmed)
    when forwarding is on, with no fallback; the socket address otherwise."""
    if use_forwarded:
        last = strip(F.element_at(F.split("xff", ","), -1))
        return requests.withColumn("client", F.when(F.col("xff").isNotNull(), last))
    return requests.withColumn("client", F.col("src"))


def normalize_clients(requests: DataFrame, address: str = "src") -> DataFrame:
    return with_address_key(requests, address)


def route_pools(matched: DataFrame, pool_names: DataFrame) -> DataFrame:
    """Adds ``pool``: the challenge pool for challenge paths, else the pool whose name equals
    the backend label, else the default pool. ``pool_names`` has one row per pool (a
    number bounded by the mirror list), so it is broadcast."""
    names = F.broadcast(pool_names.select(F.col("pool").alias("_pool")).distinct())
    joined = matched.join(names, matched["backend"] == names["_pool"], "left")
    pool = (
        F.when(F.col("path").startswith(CHALLENGE_PREFIX), F.lit(CHALLENGE_POOL))
        .when(F.col("_pool").isNotNull(), F.col("_pool"))
        .otherwise(F.lit(DEFAULT_POOL))
    )
    return joined.withColumn("pool", pool).drop("_pool")


def _ranges(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group: members in server byte order with cumulative upper bounds and the total
    weight. A pool has a few dozen members at most."""
    collected = members.groupBy(*group_cols).agg(
        F.array_sort(F.collect_list(F.struct("server", "weight", "redirect_prefix"))).alias("m")
    )
    with_hi = F.transform(
        F.col("m"),
        lambda x, i: F.struct(
            x["server"].alias("server"),
            x["redirect_prefix"].alias("redirect_prefix"),
            x["weight"].cast("bigint").alias("width"),
            F.aggregate(F.slice(F.col("m"), 1, i + 1), F.lit(0).cast("bigint"),
                        lambda acc, y: acc + y["weight"].cast("bigint")).alias("hi"),
        ),
    )
    return collected.select(*group_cols, with_hi.alias("ranges")).withColumn(
        "total", F.element_at(F.col("ranges"), -1)["hi"]
    )


def _pick(key: Column) -> Column:
    """The member whose range holds the key's slot. The slot is bound first: inside the filter
    it would be hashed again for every member."""
    slot = F.pmod(hash_slot(key), F.col("total"))
    return let(slot, lambda s: F.get(F.filter(F.col("ranges"), lambda r: s < r["hi"]), 0))


def weighted_assignment(routed: DataFrame, members: DataFrame, key: Column) -> DataFrame:
    """Adds ``server`` and ``redirect_prefix``: the pool member whose half-open weight range
    holds md5(key) mod total weight. Every request with one key in one pool gets the same
    member; a request id as key splits traffic by weight. The table of ranges is bounded by the
    mirror list and broadcast. Ranges of a pool never overlap, so a request meets one of them at
    most. Each is listed under the parts of its pool that it touches, of ``RANGE_PARTS`` equal
    ones, so that a request is compared with the few members in its part, not with all."""
    def part(slot: Column) -> Column:
        return F.floor(slot * RANGE_PARTS / F.col("_total"))

    pools = _ranges(members, ["pool"]).withColumnsRenamed({"pool": "_pool", "total": "_total"}).where("_total > 0")
    end = F.col("_m.hi")
    start = end - F.col("_m.width")
    ranges = pools.select("_pool", "_total", F.explode("ranges").alias("_m")).where("_m.width > 0").select(
        F.col("_pool").alias("_in"), "_m", F.explode(F.sequence(part(start), part(end - 1))).alias("_range_part"))
    slotted = routed.withColumn("_hash", hash_slot(key)).join(
        F.broadcast(pools.select("_pool", "_total")), F.col("pool") == F.col("_pool"), "left").withColumn(
        "_slot", F.pmod("_hash", "_total")).withColumn("_part", part(F.col("_slot")))
    holds = (F.col("pool") == F.col("_in")) & (F.col("_part") == F.col("_range_part")) & (
        F.col("_slot") < end) & (F.col("_slot") >= start)
    return slotted.join(F.broadcast(ranges), holds, "left").withColumn("server", F.col("_m.server")).withColumn(
        "redirect_prefix", F.col("_m.redirect_prefix")
    ).drop("_hash", "_pool", "_total", "_slot", "_part", "_in", "_m", "_range_part")


def redirect_location(assigned: DataFrame) -> DataFrame:
    """Adds ``location``: redirect prefix plus path for GET and HEAD (exact case); null for
    proxied requests."""
    location = F.when(
        F.col("method").isin("GET", "HEAD") & F.col("redirect_prefix").isNotNull(),
        F.concat(F.col("redirect_prefix"), F.col("path")),
    )
    return assigned.withColumn("location", location)


def request_problems(requests: DataFrame) -> DataFrame:
    """(request_id, problem, n): 'copy' for rows beyond a request_id's first, 'no_client'
    for a null or blank address, 'bad_client' for an unparseable one.

    Rows are dealt by id first: few are copies, so sorting them before would gain nothing."""
    per_id = with_address_key(
        requests.repartition("request_id").groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"), F.first("src").alias("src")),
        "src",
    )
    blank = F.col("src").isNull() | (strip("src") == "")
    bad = ~blank & F.col("family").isNull()
    problems = F.array_compact(
        F.array(
            F.when(F.col("rows") > 1, F.struct(F.lit("copy").alias("problem"), (F.col("rows") - 1).alias("n"))),
            F.when(blank, F.struct(F.lit("no_client").alias("problem"), F.col("rows").alias("n"))),
            F.when(bad, F.struct(F.lit("bad_client").alias("problem"), F.col("rows").alias("n"))),
        )
    )
    return per_id.select("request_id", F.explode(problems).alias("p")).select(
        "request_id", F.col("p.problem").alias("problem"), F.col("p.n").cast("bigint").alias("n")
    )


def failover_assignment(
    routed: DataFrame, members: DataFrame, outages: DataFrame, key: Column, bucket_s: int = 3600
) -> DataFrame:
    """Weighted assignment among the members that were live at each request's time.

    ``routed`` holds request_id, pool, ts; ``outages`` holds server, down_at, up_at (null
    while open). A checked member is dropped while its server is inside an outage; when
    all mirror members are down only the unchecked origin members remain.

    Time is cut into hourly buckets, further split at every outage edge, so each piece
    has one fixed set of down servers. Requests find their piece by an equi-join on the
    second, and live member ranges are built once per (piece, pool) rather than per request.
    Pieces grow with hours and outages, not with requests, and ranges with pieces, pools
    and members; each is measured and broadcast within its bound, so the requests are
    never shuffled by hour (one task per hour would not survive a busy log). Beyond a
    bound the join shuffles and adaptive execution splits hot hours.
    """
    reqs = routed.withColumn("_t", F.unix_seconds("ts")).withColumn("_key", key).withColumn(
        "_hour", F.floor(F.col("_t") / bucket_s)
    )
    hours = reqs.select("_hour").distinct()
    edges = outages.select(F.col("down_at").alias("edge")).unionByName(
        outages.where(F.col("up_at").isNotNull()).select(F.col("up_at").alias("edge"))
    ).select(F.floor(F.col("edge") / bucket_s).alias("_hour"), F.col("edge").cast("double"))
    points = hours.select("_hour", (F.col("_hour") * bucket_s).cast("double").alias("edge")).unionByName(
        edges.join(hours, "_hour", "left_semi")
    ).distinct()
    w = Window.partitionBy("_hour").orderBy("edge")
    pieces = measured_broadcast(points.select(
        "_hour",
        F.col("edge").alias("p_start"),
        F.coalesce(F.lead("edge").over(w), ((F.col("_hour") + 1) * bucket_s).cast("double")).alias("p_end"),
    ), F.lit(1), MAX_PIECES)
    max_t = reqs.agg(F.max("_t").alias("m"))
    span_end = F.coalesce(F.col("up_at").cast("double"), F.col("m") + 1)
    outage_hours = outages.crossJoin(F.broadcast(max_t)).select(
        "server", F.col("down_at").cast("double").alias("down_at"), span_end.alias("up_at"),
        F.explode(F.sequence(F.floor(F.col("down_at") / bucket_s), F.floor(span_end / bucket_s))).alias("_hour"),
    )
    down = pieces.join(outage_hours, "_hour").where(
        (F.col("down_at") <= F.col("p_start")) & (F.col("p_start") < F.col("up_at"))
    ).select("_hour", "p_start", "server").distinct()
    # Pieces begin at whole seconds, so each second is placed once, however many requests it has.
    seconds = measured_broadcast(reqs.select("_hour", "_t").distinct().join(pieces, "_hour").where(
        (F.col("p_start") <= F.col("_t")) & (F.col("_t") < F.col("p_end"))
    ).select("_t", "p_start"), F.lit(1), MAX_PIECES)
    placed = reqs.join(seconds, "_t")
    used = placed.select("_hour", "p_start", "pool").distinct()
    candidates = used.join(members, "pool")
    dropped = candidates.where(F.col("checked")).join(down, ["_hour", "p_start", "server"], "left_semi")
    live = candidates.join(dropped.select("_hour", "p_start", "pool", "server"),
                           ["_hour", "p_start", "pool", "server"], "left_anti")
    ranges = measured_broadcast(_ranges(live, ["_hour", "p_start", "pool"]), F.size("ranges"), MAX_RANGE_ENTRIES)
    chosen = placed.join(ranges, ["_hour", "p_start", "pool"], "left").withColumn("_m", _pick(F.col("_key")))
    return chosen.select(*routed.columns, F.col("_m.server").alias("server"))
