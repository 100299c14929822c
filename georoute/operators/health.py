"""Mirror health from probe logs: freshness verdicts, debounced up/down state, outages,
cached readings, origin lag, and the check tool's debug log.

Probe series are ordered per server by (checked_at, probe_id). Time-bounded lookups
(cached readings live for a TTL) partition by server and TTL-sized time bucket, so no
task ever holds more than two TTLs of one server's probes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georoute.config import HealthConfig
from georoute.functions.text import stamp_value
from georoute.functions.time import day_of_epoch
from georoute.operators.ordered import beside, in_ranges
from georoute.session import ensure_checkpoint_dir


def freshness_verdicts(probes: DataFrame, cfg: HealthConfig = HealthConfig()) -> DataFrame:
    """Each mirror probe judged: 'unreachable' (fetch failed), 'invalid' (no whole-number
    stamp), 'fresh' (stamp at most max_age_s older than the check, future stamps
    included) or 'stale'. ``probes`` must hold one row per probe_id."""
    stamp = stamp_value("body")
    reason = (
        F.when(F.col("ret") != 0, "unreachable")
        .when(stamp.isNull(), "invalid")
        .when(stamp >= F.col("checked_at") - cfg.max_age_s, "fresh")
        .otherwise("stale")
    )
    return probes.where(F.col("server") != cfg.origin_server).select(
        "probe_id", "server", "checked_at",
        F.when(F.col("ret") == 0, stamp).alias("mirror_ts"),
        (reason == "fresh").alias("healthy"),
        reason.alias("reason"),
    )


# A server's series is scanned in buckets of this many seconds, with state carried from one
# to the next, so that no server, however often checked, fills one task.
SERIES_BUCKET_S = 86_400

_ORDER = ("checked_at", "probe_id")


def _bucketed(rows: DataFrame, bucket_s: int) -> DataFrame:
    """``rows`` with their time bucket ``_b``, stored once: the series operators read
    their input several times (rows, bucket tails, bucket table), and reading stored
    rows keeps each read from recomputing the verdicts and their dedupe shuffle."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.withColumn("_b", F.floor(F.col("checked_at") / bucket_s)).checkpoint(eager=True)


def _in_bucket() -> Window:
    return Window.partitionBy("server", "_b").orderBy(*_ORDER)


def _buckets() -> Window:
    return Window.partitionBy("server").orderBy("_b")


def _with_context(rows: DataFrame, k: int) -> DataFrame:
    """Bucketed rows plus, in each bucket, copies of the server's ``k`` rows before it
    (flagged ``_ctx``), taken from the last ``k`` rows of the previous ``k`` non-empty
    buckets. A window that looks back at most ``k`` rows then sees what it would see
    over the whole series. The bucket table has one row per server and bucket."""
    tails = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("server", "_b").orderBy(*[F.col(c).desc() for c in _ORDER]))
    ).where(F.col("_rn") <= k).drop("_rn")
    nexts = rows.select("server", "_b").distinct().withColumn(
        "_to", F.array(*[F.lead("_b", i).over(_buckets()) for i in range(1, k + 1)])
    ).select("server", "_b", F.explode(F.array_compact("_to")).alias("_to"))
    copies = tails.join(nexts, ["server", "_b"]).withColumn("_b", F.col("_to")).drop("_to")
    return rows.withColumn("_ctx", F.lit(False)).unionByName(copies.withColumn("_ctx", F.lit(True)))


def _carried(rows: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` (bucketed, one row each) with ``out``: the last non-null ``value`` in
    series order up to and including the row, over the whole server series."""
    last_by = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*_ORDER)))
    per_bucket = rows.groupBy("server", "_b").agg(last_by.alias("_last"))
    carry = per_bucket.withColumn(
        "_carry", F.last("_last", ignorenulls=True).over(_buckets().rowsBetween(Window.unboundedPreceding, -1))
    ).select("server", "_b", "_carry")
    running = F.last(value, ignorenulls=True).over(_in_bucket().rowsBetween(Window.unboundedPreceding, 0))
    joined = rows.withColumn("_run", running).join(carry, ["server", "_b"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_run"), F.col("_carry"))).drop("_run", "_carry")


def health_timeline(
    verdicts: DataFrame,
    healthy: Column | str = "healthy",
    fall: int = 3,
    rise: int = 2,
    bucket_s: int = SERIES_BUCKET_S,
) -> DataFrame:
    """Debounced state after each verdict: down once ``fall`` failures come in a row,
    up again once ``rise`` passes come in a row; every server starts up.

    The state after a row is set by the latest row ending such a run, so it is the last
    non-null event over the ordered series. Events need only the previous
    ``max(fall, rise) - 1`` rows, copied into each bucket; the last event is carried
    across buckets through the per-bucket table. ``healthy`` may be any boolean column.
    """
    ok = F.col(healthy) if isinstance(healthy, str) else healthy
    plain = verdicts.select("probe_id", "server", "checked_at", ok.alias("healthy"))
    base = _bucketed(plain, bucket_s)
    with_ctx = _with_context(base, max(fall, rise) - 1)
    series = _in_bucket()
    fails = F.count_if(~F.col("healthy")).over(series.rowsBetween(-(fall - 1), 0))
    passes = F.count_if(F.col("healthy")).over(series.rowsBetween(-(rise - 1), 0))
    events = with_ctx.withColumn(
        "event", F.when(fails >= fall, F.lit(False)).when(passes >= rise, F.lit(True))
    ).where(~F.col("_ctx")).drop("_ctx").checkpoint(eager=True)
    states = _carried(events, "event", "_state")
    return states.select("probe_id", "server", "checked_at", "healthy", F.coalesce("_state", F.lit(True)).alias("up"))


def latest_health(timeline: DataFrame) -> DataFrame:
    """Each server's state after its latest check (largest checked_at, then probe_id)."""
    last = F.max_by(F.struct("checked_at", "up"), F.struct("checked_at", "probe_id"))
    return timeline.groupBy("server").agg(last.alias("s")).select(
        "server", F.col("s.checked_at").alias("checked_at"), F.col("s.up").alias("up")
    )


def _ttl(cfg: HealthConfig) -> Column:
    return F.when(F.col("server") == cfg.origin_server, F.lit(cfg.origin_ttl_s)).otherwise(
        F.lit(cfg.mirror_ttl_s)
    ).cast("bigint")


def _as_of(lookups: DataFrame, readings: DataFrame, value_cols: list[str]) -> DataFrame:
    """Backward as-of join within a lifetime.

    ``lookups``: key, t, ttl and the struct ``row``. ``readings``: key, reading_id, t, ttl and
    the value columns. The fields of each ``row`` come back with ``reading``, the latest reading
    (largest t, then reading_id) with t_reading <= t and t - t_reading < ttl, or null. Rows are
    bucketed by floor(t / ttl) and each reading is copied to its own and the next bucket, so
    every lookup finds all readings young enough in its own (key, bucket) partition.
    """
    bucket = F.floor(F.col("t") / F.col("ttl"))
    reads = readings.select(
        "key", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), "t", "ttl", "reading_id",
        F.lit(0).alias("kind"), F.struct(F.col("t").alias("read_at"), *value_cols).alias("reading"),
    )
    looks = lookups.select("key", bucket.alias("bucket"), "t", "ttl", F.lit(1).alias("kind"), "row")
    w = (
        Window.partitionBy("key", "bucket")
        .orderBy("t", "kind", "reading_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = reads.unionByName(looks, allowMissingColumns=True).withColumn(
        "latest", F.last("reading", ignorenulls=True).over(w)
    )
    fresh = F.col("latest.read_at") > F.col("t") - F.col("ttl")
    return merged.where(F.col("kind") == 1).select("row.*", F.when(fresh, F.col("latest")).alias("reading"))


def reading_as_of(probes: DataFrame, cfg: HealthConfig = HealthConfig(), keep: tuple[str, ...] = ()) -> DataFrame:
    """For each failed fetch, the reading a cache would still serve: the server's latest
    successful fetch younger than its lifetime (60 s for mirrors, 60 h for the origin).
    ``probes`` must hold one row per probe_id; its columns ``keep`` come along."""
    own = ["probe_id", "server", "checked_at", *keep]
    timed = probes.withColumns({"key": F.col("server"), "t": F.col("checked_at"), "ttl": _ttl(cfg)})
    checks = timed.where(F.col("ret") != 0).select("key", "t", "ttl", F.struct(*own).alias("row"))
    readings = timed.where(F.col("ret") == 0).select("key", F.col("probe_id").alias("reading_id"), "t", "ttl", "body")
    return _as_of(checks, readings, ["body"]).select(*own, "reading.read_at", "reading.body")


def stale_serving_time(probes: DataFrame, cfg: HealthConfig = HealthConfig(), ranges: int | None = None) -> DataFrame:
    """``server, cached_s, stale_s`` per mirror server: how long failed checks were answered from
    the cache, and how long with a reading already older than ``max_age_s``.

    A check is answered from the cache until the reading expires or the server's next check,
    failed or not. ``probes`` must hold one row per probe_id."""
    order = ["server", *_ORDER]
    mirrors = in_ranges(probes.where(F.col("server") != cfg.origin_server), order, ranges)
    following = beside(mirrors, order, F.struct("server", "checked_at"), "next", 1)
    until = F.when(F.col("next.server") == F.col("server"), F.col("next.checked_at"))
    read = reading_as_of(following.withColumn("until", until), cfg, keep=("until",)).where("read_at is not null")
    served = F.least(F.col("read_at") + cfg.mirror_ttl_s, "until") - F.col("checked_at")
    stale = stamp_value("body") < F.col("checked_at") - cfg.max_age_s
    totals = read.groupBy("server").agg(F.sum(served).alias("cached_s"), F.sum(F.when(stale, served)).alias("stale_s"))
    return mirrors.select("server").distinct().join(totals, "server", "left").select(
        "server", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("cached_s", "stale_s")))


def origin_lag(verdicts: DataFrame, probes: DataFrame, cfg: HealthConfig = HealthConfig()) -> DataFrame:
    """Each verdict with the origin's stamp cached at its check and the mirror's lag.

    Origin readings are copied to every mirror server (one copy per server, a number
    bounded by the mirror list) so the as-of join partitions by server and time bucket.
    """
    ttl = F.lit(cfg.origin_ttl_s).cast("bigint")
    stamp = stamp_value("body")
    origin = probes.where(
        (F.col("server") == cfg.origin_server) & (F.col("ret") == 0) & stamp.isNotNull()
    ).select(F.col("probe_id").alias("reading_id"), F.col("checked_at").alias("t"), stamp.alias("origin_ts"))
    servers = verdicts.select(F.col("server").alias("key")).distinct()
    readings = origin.crossJoin(F.broadcast(servers)).withColumn("ttl", ttl)
    lookups = verdicts.select(
        F.col("server").alias("key"), F.col("checked_at").alias("t"), ttl.alias("ttl"),
        F.struct("probe_id", "server", "checked_at", "mirror_ts").alias("row"),
    )
    lag = F.col("origin_ts") - F.col("mirror_ts")
    matched = _as_of(lookups, readings, ["origin_ts"]).withColumn("origin_ts", F.col("reading.origin_ts"))
    return matched.select(
        "probe_id", "server", "checked_at", "mirror_ts", "origin_ts",
        lag.alias("lag_s"),
        F.when(lag.isNull(), "unknown").when(lag > 0, "behind").when(lag == 0, "equal").otherwise("ahead").alias("sync"),
    )


def outage_intervals(timeline: DataFrame, bucket_s: int = SERIES_BUCKET_S) -> DataFrame:
    """Outages per server: from the check that turned it down to the next check that
    found it up; open outages have null end and duration.

    A start is a down row after an up row (or first); every row is tagged with the
    latest start at or before it, carried across time buckets, and grouped by it."""
    plain = timeline.select("probe_id", "server", "checked_at", "up")
    rows = _bucketed(plain, bucket_s)
    prev_up = F.lag("up").over(_in_bucket())
    flagged = _with_context(rows, 1).withColumn(
        "_start", (~F.col("up")) & F.coalesce(prev_up, F.lit(True))
    ).where(~F.col("_ctx")).drop("_ctx").checkpoint(eager=True)
    tagged = _carried(
        flagged.withColumn("_start_at", F.when(F.col("_start"), F.struct(*_ORDER))), "_start_at", "_outage"
    )
    return _outage_rows(tagged)


def _outage_rows(tagged: DataFrame) -> DataFrame:
    grouped = tagged.where(F.col("_outage").isNotNull()).groupBy("server", "_outage").agg(
        F.min(F.when(F.col("up"), F.col("checked_at"))).alias("up_at"),
        F.count_if(~F.col("up")).alias("checks"),
    )
    return grouped.select(
        "server", F.col("_outage.checked_at").alias("down_at"), "up_at",
        (F.col("up_at") - F.col("_outage.checked_at")).alias("duration_s"), "checks",
    )


def availability(timeline: DataFrame, bucket_s: int = SERIES_BUCKET_S) -> DataFrame:
    """Each server's share of time up between its first and last check; a state holds
    until the next check; the last check of a time bucket holds until the first check of the server's next non-empty bucket."""
    plain = timeline.select("probe_id", "server", "checked_at", "up")
    rows = _bucketed(plain, bucket_s)
    firsts = rows.groupBy("server", "_b").agg(F.min("checked_at").alias("_first")).withColumn(
        "_next_first", F.lead("_first").over(_buckets())
    ).select("server", "_b", "_next_first")
    nxt = F.coalesce(F.lead("checked_at").over(_in_bucket()), F.col("_next_first"))
    spans = rows.join(firsts, ["server", "_b"], "left").withColumn("_span", nxt - F.col("checked_at"))
    return _availability_rows(spans)


def _availability_rows(spans: DataFrame) -> DataFrame:
    agg = spans.groupBy("server").agg(
        F.count(F.lit(1)).alias("checks"),
        F.coalesce(F.sum(F.when(F.col("up"), F.col("_span"))), F.lit(0)).cast("bigint").alias("up_s"),
        F.coalesce(F.sum(F.when(~F.col("up"), F.col("_span"))), F.lit(0)).cast("bigint").alias("down_s"),
    )
    total = F.col("up_s") + F.col("down_s")
    return agg.withColumn("availability", F.when(total > 0, F.col("up_s") / total))


def daily_verdict_counts(verdicts: DataFrame) -> DataFrame:
    day = day_of_epoch("checked_at")
    return verdicts.groupBy(day.alias("day"), "server", "reason").agg(F.count(F.lit(1)).alias("n"))


def probe_gaps(probes: DataFrame, gap_s: int, bucket_s: int = SERIES_BUCKET_S) -> DataFrame:
    """Stretches longer than ``gap_s`` between consecutive distinct check times of a server.

    The next time of a bucket's last check is the first check of the server's next non-empty
    bucket."""
    times = probes.select("server", "checked_at").distinct()
    rows = _bucketed(times, bucket_s)
    firsts = rows.groupBy("server", "_b").agg(F.min("checked_at").alias("_first")).withColumn(
        "_next_first", F.lead("_first").over(_buckets())
    ).select("server", "_b", "_next_first")
    in_bucket = F.lead("checked_at").over(Window.partitionBy("server", "_b").orderBy("checked_at"))
    nxt = rows.join(firsts, ["server", "_b"], "left").withColumn(
        "gap_end", F.coalesce(in_bucket, F.col("_next_first"))
    )
    return nxt.where(F.col("gap_end") - F.col("checked_at") > gap_s).select(
        "server", F.col("checked_at").alias("gap_start"), "gap_end",
        (F.col("gap_end") - F.col("checked_at")).alias("seconds"),
    )


def sync_lag_quantiles(verdicts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stamp age per server (rank error at
    most n / accuracy), exact count and maximum."""
    age = (F.col("checked_at") - F.col("mirror_ts")).alias("age_s")
    q = F.percentile_approx(age, [0.5, 0.9, 0.99], accuracy)
    return (
        verdicts.where(F.col("mirror_ts").isNotNull())
        .groupBy("server")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(age).alias("max_age_s"))
        .select(
            "server", "n",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
            "max_age_s",
        )
    )


_FINISH = r"^([0-9]+): ran cmd (.*) with ret ([0-9]+)\z"
_START = r"^([0-9]+): running cmd (.*)\z"


def _command_parts(command: Column) -> dict[str, Column]:
    tokens = F.split(command, " ")

    def after(flag: str) -> Column:
        pos = F.array_position(tokens, flag)
        return F.when(pos > 0, F.get(tokens, pos.cast("int")))

    out_file = after("-o")
    header = after("-H")
    server = F.when(out_file.contains("timestamp-"), F.substring_index(out_file, "timestamp-", -1))
    host = F.when(header.startswith("host:"), F.regexp_replace(header, "^host:", ""))
    family = F.when(F.array_contains(tokens, "-4"), 4).when(F.array_contains(tokens, "-6"), 6)
    url = F.get(F.filter(tokens, lambda t: t.startswith("http://")), 0)
    return {"server": server, "family": family, "host": host, "url": url}


def parse_fetch_log(lines: DataFrame) -> DataFrame:
    """One row per finished fetch line: epoch, server, family, Host header, URL, exit status.
    Start lines, blank lines, cut lines and lines missing a part are skipped."""
    finished = lines.where(F.col("line").rlike(_FINISH)).select(
        F.regexp_extract("line", _FINISH, 1).alias("epoch"),
        F.regexp_extract("line", _FINISH, 2).alias("command"),
        F.regexp_extract("line", _FINISH, 3).alias("status"),
    )
    parts = _command_parts(F.col("command"))
    rows = finished.select(
        F.col("epoch").try_cast("bigint").alias("checked_at"),
        parts["server"].alias("server"),
        parts["family"].cast("int").alias("family"),
        parts["host"].alias("host"),
        parts["url"].alias("url"),
        F.col("status").try_cast("int").alias("ret"),
    )
    return rows.dropna(subset=["checked_at", "server", "family", "host", "url", "ret"])


def unfinished_fetches(lines: DataFrame) -> DataFrame:
    """Fetches logged as started but never finished: no finish line with the same epoch
    and command text."""
    parts = _command_parts(F.col("command"))
    complete = (
        parts["server"].isNotNull() & parts["family"].isNotNull()
        & parts["host"].isNotNull() & parts["url"].isNotNull()
    )
    starts = lines.where(F.col("line").rlike(_START)).select(
        F.regexp_extract("line", _START, 1).try_cast("bigint").alias("checked_at"),
        F.regexp_extract("line", _START, 2).alias("command"),
    ).where(complete & F.col("checked_at").isNotNull())
    finishes = lines.where(F.col("line").rlike(_FINISH)).select(
        F.regexp_extract("line", _FINISH, 1).try_cast("bigint").alias("checked_at"),
        F.regexp_extract("line", _FINISH, 2).alias("command"),
    ).where(complete).distinct()
    open_starts = starts.join(finishes, ["checked_at", "command"], "left_anti")
    return open_starts.groupBy("checked_at", "command").agg(F.count(F.lit(1)).alias("n")).select(
        "checked_at", "command", _command_parts(F.col("command"))["server"].alias("server"), "n"
    )
