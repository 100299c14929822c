"""Reports on how requests ended: downloads, missing files, open connections and speed.

``responses`` has one row per request: ``request_id, status, ended_at, bytes_sent``. Requests
without a response, and responses without a request, are left out unless said otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georoute.functions.addresses import with_address_key
from georoute.functions.time import utc_day
from georoute.operators import ordered
from georoute.session import ensure_checkpoint_dir

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 3600 * SECOND


def file_of(path: str) -> Column:
    """The requested file: the path without its query."""
    return F.substring_index(path, "?", 1)


def _sent() -> Column:
    return F.coalesce("bytes_sent", F.lit(0))


def count_downloads(requests: DataFrame, responses: DataFrame, gap_s: int = 3600) -> DataFrame:
    """``day, file, downloads, requests, bytes``: downloads per file and UTC day.

    GET requests of one client (address and user agent) for one file belong to one download
    while each comes at most ``gap_s`` seconds after the one before; it counts on the day it
    began. All requests within one stretch of ``gap_s`` seconds belong together, so they are
    summed first, and only these sums are put in order, however busy a client is.
    """
    got = with_address_key(requests.where("method = 'GET'"), "src").where("family is not null").join(
        responses.where("status in (200, 206)"), "request_id")
    client = ["family", "bits", "user_agent", "file"]
    stretches = got.withColumns({"file": file_of("path"), "at": F.unix_micros("ts")}).groupBy(
        *client, F.floor(F.col("at") / (gap_s * SECOND)).alias("stretch")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("requests"), F.sum(_sent()).alias("bytes"))
    series = Window.partitionBy(*client).orderBy("stretch")
    since = F.col("first") - F.lag("last").over(series)
    started = stretches.withColumn("begins", since.isNull() | (since > gap_s * SECOND)).withColumn(
        "start", F.timestamp_micros(F.last(F.when(F.col("begins"), F.col("first")), ignorenulls=True).over(series)))
    return started.groupBy(utc_day("start").alias("day"), "file").agg(
        F.count_if("begins").alias("downloads"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def missing_files(served: DataFrame, responses: DataFrame) -> DataFrame:
    """``server, file, missing_since, last_delivered_at, misses``: files whose last answer from
    a server was "not found", while another server's last answer delivers them. ``served`` has
    the ``server`` and ``path`` of each request. Answers are read twice, so they are stored."""
    ensure_checkpoint_dir(served.sparkSession)
    answers = served.where("server is not null").select("request_id", "server", file_of("path").alias("file")).join(
        responses.where("status in (200, 206, 304, 404)"), "request_id").select(
        "server", "file", (F.col("status") == 404).alias("missed"), F.struct("ended_at", "request_id").alias("at")).checkpoint()
    last = answers.groupBy("server", "file").agg(
        F.max_by("missed", "at").alias("missing"), F.max(F.when(~F.col("missed"), F.col("at"))).alias("delivered"))
    # A file has at most one row per server here.
    elsewhere = F.bool_or(~F.col("missing")).over(Window.partitionBy("file"))
    gaps = last.withColumn("elsewhere", elsewhere).where("missing and elsewhere").select("server", "file", "delivered")
    return answers.where("missed").join(gaps, ["server", "file"]).where("delivered is null or at > delivered").groupBy(
        "server", "file").agg(
        F.min("at.ended_at").alias("missing_since"), F.max("delivered.ended_at").alias("last_delivered_at"),
        F.count("*").alias("misses"))


def health_accuracy(served: DataFrame, responses: DataFrame, timeline: DataFrame, outages: DataFrame) -> DataFrame:
    """``server, hour, up_ok, up_failed, down_ok, down_failed``: requests by the health state of
    their server when they came and by how they ended. No response, or a status of 500 or more,
    is a failure. Only servers in ``timeline`` count; ``outages`` are the times they were down.

    Outages begin and end at whole seconds, so the requests of a server are summed per second
    first, and only these sums meet the outages, however busy the server is."""
    checked = F.broadcast(timeline.select("server").distinct())
    sent = served.select("request_id", "server", F.unix_seconds("ts").alias("second")).join(checked, "server")
    failed = F.coalesce(F.col("status") >= 500, F.lit(True))
    ensure_checkpoint_dir(served.sparkSession)
    seconds = sent.join(responses.select("request_id", "status"), "request_id", "left").groupBy("server", "second").agg(
        F.count_if(~failed).alias("ok"), F.count_if(failed).alias("failed")).withColumn(
        "_hour", F.floor(F.col("second") / 3600)).checkpoint()
    last = seconds.agg(F.max("second").alias("last"))
    end = F.coalesce("up_at", F.greatest("last", "down_at"))
    hours = F.sequence(F.floor(F.col("down_at") / 3600), F.floor(end / 3600))
    down = outages.crossJoin(F.broadcast(last)).where("last is not null").select(
        "server", F.explode(hours).alias("_hour"), "down_at", "up_at")
    # A server may go down and up more than once in an hour: its spans are kept in one list.
    spans = down.groupBy("server", "_hour").agg(F.collect_list(F.struct("down_at", "up_at")).alias("spans"))
    second = F.col("second")
    is_down = F.exists("spans", lambda s: (second >= s["down_at"]) & (s["up_at"].isNull() | (second < s["up_at"])))
    judged = seconds.join(spans, ["server", "_hour"], "left").withColumn("down", F.coalesce(is_down, F.lit(False)))
    return judged.groupBy("server", F.timestamp_seconds(F.col("_hour") * 3600).alias("hour")).agg(
        F.sum(F.expr("if(down, 0, ok)")).alias("up_ok"), F.sum(F.expr("if(down, 0, failed)")).alias("up_failed"),
        F.sum(F.expr("if(down, ok, 0)")).alias("down_ok"), F.sum(F.expr("if(down, failed, 0)")).alias("down_failed"))


def peak_connections(served: DataFrame, responses: DataFrame) -> DataFrame:
    """``server, hour, opened, peak, peak_at``: the most responses that each server had under way
    at one instant of each UTC hour in which some began, and the first such instant.

    Changes are summed per minute; the sums give how many are open when a minute begins, and
    the instants inside each minute are ordered apart from all others."""
    spans = served.where("server is not null").select("request_id", "server", "ts").join(responses, "request_id").where("ended_at > ts")
    change = F.explode(F.array(
        F.struct(F.unix_micros("ts").alias("at"), F.lit(1).alias("change")),
        F.struct(F.unix_micros("ended_at").alias("at"), F.lit(-1).alias("change"))))
    instants = spans.select("server", change.alias("c")).groupBy("server", F.col("c.at").alias("at")).agg(
        F.sum("c.change").alias("change"), F.count_if(F.col("c.change") > 0).alias("opened"))
    minute = Window.partitionBy("server", "minute")
    inside = instants.withColumn("minute", F.floor(F.col("at") / MINUTE)).withColumn(
        "open", F.sum("change").over(minute.orderBy("at")))
    minutes = inside.groupBy("server", "minute").agg(
        F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.min("at").alias("first"),
        F.min(F.struct((-F.col("open")).alias("open"), "at")).alias("most"))
    before = Window.partitionBy("server").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    based = minutes.withColumn("base", F.coalesce(F.sum("change").over(before), F.lit(0))).withColumn(
        "hour", F.floor(F.col("first") / HOUR) * HOUR)
    # What is open when the hour begins, unless that changes at this very instant.
    carried = F.min_by(F.when(F.col("first") > F.col("hour"), F.struct((-F.col("base")).alias("open"), F.col("hour").alias("at"))), "minute")
    most = F.min(F.struct((F.col("most.open") - F.col("base")).alias("open"), F.col("most.at").alias("at")))
    hours = based.groupBy("server", "hour").agg(F.sum("opened").alias("opened"), F.least(most, carried).alias("peak"))
    return hours.where("opened > 0").select(
        "server", F.timestamp_micros("hour").alias("hour"), "opened", (-F.col("peak.open")).alias("peak"),
        F.timestamp_micros("peak.at").alias("peak_at"))


def delivery_speed(served: DataFrame, responses: DataFrame, networks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """``iso3, server, downloads, mean_bps, p10_bps, p50_bps``: bits a second that clients of each
    country get from each server. ``served`` has the map ``network`` and ``server`` of each
    request. The mean is exact; the quantiles' ranks are off by at most 1/``accuracy`` of all."""
    countries = networks.groupBy("network").agg(F.min("iso3").alias("iso3"))
    took = F.unix_micros("ended_at") - F.unix_micros("ts")
    timed = served.select("request_id", "server", "ts", "network").join(
        responses.where("status in (200, 206) and bytes_sent > 0"), "request_id").where("ended_at > ts").join(
        countries, "network", "left").select("iso3", "server", "bytes_sent", took.alias("took"))
    speed = F.col("bytes_sent") * 8.0 * SECOND / F.col("took")
    return timed.groupBy("iso3", "server").agg(
        F.count("*").alias("downloads"), (F.sum("bytes_sent") * 8.0 * SECOND / F.sum("took")).alias("mean_bps"),
        F.percentile_approx(speed, [0.1, 0.5], accuracy).alias("q")).select(
        "iso3", "server", "downloads", "mean_bps", F.col("q")[0].alias("p10_bps"), F.col("q")[1].alias("p50_bps"))


def busiest_files(routed: DataFrame, responses: DataFrame, left_out: list[str], percent: int = 90, ranges: int | None = None) -> DataFrame:
    """``pool, rank, file, bytes, covered, size_bytes``: the fewest files that make up ``percent``
    of the bytes each pool delivers. ``routed`` has the ``pool`` and ``path`` of each request;
    pools in ``left_out`` are not reported. ``size_bytes`` is the largest whole delivery of the
    file from any pool. The files of a large pool are ranked in ranges, by many tasks."""
    got = routed.select("request_id", "pool", file_of("path").alias("file")).join(responses.where("status in (200, 206)"), "request_id")
    per_pool = got.groupBy("pool", "file").agg(
        F.sum(_sent()).alias("bytes"), F.max(F.when(F.col("status") == 200, F.col("bytes_sent"))).alias("size"))
    files = per_pool.withColumn("size_bytes", F.max("size").over(Window.partitionBy("file"))).where(
        ~F.col("pool").isin(left_out)).select("pool", (-F.col("bytes")).alias("least"), "file", "bytes", "size_bytes")
    order = ["pool", "least", "file"]
    ranked = ordered.running(ordered.in_ranges(files, order, ranges), "pool", order[1:], {"rank": F.lit(1), "until": F.col("bytes")})
    totals = ranked.groupBy("pool").agg(F.max("until").alias("total"))
    before, total = (F.col("until") - F.col("bytes")).cast("decimal(20,0)"), F.col("total").cast("decimal(20,0)")
    return ranked.join(F.broadcast(totals), "pool").where(before * 100 < total * percent).select(
        "pool", "rank", "file", "bytes", (F.col("until") / F.col("total")).alias("covered"), "size_bytes")
