"""Probe streams: verdicts as probes arrive, debounced health per server, the cached
reading each failed fetch would be served, and a server health table merged in place.

Health and cached readings depend on the order of the checks, but rows arrive out of order.
Each batch therefore holds back the rows that others may still precede, in a table, and applies
the batch operators to those that are due. Between batches only a few rows per server are
carried over. Neither waiting nor due rows of a server have to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from georoute.config import HealthConfig
from georoute.operators import health as hl
from georoute.session import ensure_checkpoint_dir
from georoute.streaming.common import batch_folder, run_available

TIMELINE_SCHEMA = "probe_id BIGINT, server STRING, checked_at BIGINT, healthy BOOLEAN, up BOOLEAN"
READING_SCHEMA = "probe_id BIGINT, server STRING, checked_at BIGINT, read_at BIGINT, body STRING"


def apply_in_order(
    checks: DataFrame,
    output: str,
    checkpoint: str,
    allowance_s: int,
    settle: Callable[[DataFrame], DataFrame],
    carry: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Append the results of ``settle`` to ``output``, one folder per batch, for each check once
    no earlier one can arrive: when a check ``allowance_s`` later has been seen. Rows that trail
    by more are dropped, and so are copies.

    ``settle`` gets due checks after the carried ones and returns a row for some of them;
    ``carry`` gets the same checks and those rows, and returns the checks that later ones depend
    on. Waiting and carried checks lie in two folders that take turns, so a batch that is
    replayed after a failure finds what it read the first time.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        before, after = (f"{checkpoint}/held/{(batch_id + i) % 2}" for i in (1, 0))
        rows, done = batch, None
        if batch_id:
            done = spark.read.parquet(f"{before}/done").first()[0]
            new = batch if done is None else batch.where(F.col("checked_at") >= done)
            rows = spark.read.parquet(f"{before}/checks").unionByName(new)
        own = ["server", "probe_id", "checked_at"]
        # Dealt first: few rows are copies, so looking for them in each file first would gain nothing.
        rows = rows.repartition(*own).dropDuplicates(own).checkpoint()
        latest = rows.agg(F.max("checked_at")).first()[0]
        due_before = done if latest is None else max(latest - allowance_s, latest - allowance_s if done is None else done)
        due = rows.where(F.lit(False) if due_before is None else F.col("checked_at") < due_before)
        settled = settle(due).checkpoint()
        fresh = settled if done is None else settled.where(F.col("checked_at") >= done)
        fresh.write.mode("overwrite").parquet(batch_folder(output, batch_id))
        waiting = rows.where(F.lit(True) if due_before is None else F.col("checked_at") >= due_before)
        waiting.unionByName(carry(due, settled)).write.mode("overwrite").parquet(f"{after}/checks")
        spark.createDataFrame([(due_before,)], "done BIGINT").write.mode("overwrite").parquet(f"{after}/done")

    run_available(checks.writeStream.foreachBatch(handle), f"{checkpoint}/stream")


def carried_health(timeline: DataFrame, run: int) -> DataFrame:
    """The checks from which a server's state goes on: its last ones, as far as a run of ``run``
    equal verdicts reaches back, after a made-up run that puts it into the state it had."""
    newest = Window.partitionBy("server").orderBy(F.desc("checked_at"), F.desc("probe_id"))
    last = timeline.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= max(run - 1, 1))
    start = last.groupBy("server").agg(F.min("checked_at").alias("first"), F.max_by("up", -F.col("_n")).alias("up"))
    state = start.select(
        F.explode(F.sequence(F.lit(-run).cast("bigint"), F.lit(-1).cast("bigint"))).alias("probe_id"), "server",
        (F.col("first") - 1).alias("checked_at"), F.col("up").alias("healthy"))
    return state.unionByName(last.select(state.columns))


def mirror_health_stream(
    probes: DataFrame, output: str, checkpoint: str, cfg: HealthConfig = HealthConfig(), allowance_s: int = 10_800
) -> None:
    """Keep each server's debounced state as probes arrive and append the state after
    every check to ``output``."""
    verdicts = hl.freshness_verdicts(probes, cfg).select("probe_id", "server", "checked_at", "healthy")
    apply_in_order(
        verdicts, output, checkpoint, allowance_s,
        lambda due: hl.health_timeline(due, fall=cfg.fall, rise=cfg.rise),
        lambda due, timeline: carried_health(timeline, max(cfg.fall, cfg.rise)),
    )


def latest_reading_stream(
    probes: DataFrame, output: str, checkpoint: str, cfg: HealthConfig = HealthConfig(), allowance_s: int = 10_800
) -> None:
    """Track each server's last good reading as probes arrive and append, for each failed
    fetch, the reading still served (nulls when expired)."""
    checks = probes.select("probe_id", "server", "checked_at", "ret", "body")

    def last_readings(due: DataFrame, served: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*checks.columns), F.struct("checked_at", "probe_id"))
        return due.where("ret = 0").groupBy("server").agg(newest.alias("last")).select("last.*")

    apply_in_order(checks, output, checkpoint, allowance_s, lambda due: hl.reading_as_of(due, cfg), last_readings)


def verdict_stream(probes: DataFrame, output: str, checkpoint: str, cfg: HealthConfig = HealthConfig()) -> None:
    """Judge each arriving probe; copies of a probe_id are dropped."""
    verdicts = hl.freshness_verdicts(probes.dropDuplicates(["probe_id"]), cfg)
    run_available(verdicts.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)


def upsert_health(
    spark: SparkSession, probes: DataFrame, table: str, history: str, checkpoint: str, cfg: HealthConfig = HealthConfig()
) -> None:
    """Merge each batch of probes into a health table keyed by server.

    Each batch's verdicts are appended to a verdict history (one folder per batch,
    replaced on replay). The servers the batch touches are then recomputed from their
    history, so late rows and any batch split give the same state, and only those
    servers' partitions of the table are rewritten.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(spark)
        # Copies are dropped once, from the history: some may lie in earlier batches.
        hl.freshness_verdicts(batch, cfg).write.mode("overwrite").parquet(f"{history}/batch_id={batch_id}")
        known = spark.read.parquet(history)
        touched = F.broadcast(known.where(F.col("batch_id") == batch_id).select("server").distinct())
        past = known.select("probe_id", "server", "checked_at", "healthy", "reason").join(touched, "server", "left_semi")
        past = past.repartition("probe_id").dropDuplicates(["probe_id"]).checkpoint()
        timeline = hl.health_timeline(past, fall=cfg.fall, rise=cfg.rise)
        latest = hl.latest_health(timeline)
        reason = past.groupBy("server").agg(
            F.max_by("reason", F.struct("checked_at", "probe_id")).alias("reason")
        )
        rows = latest.join(reason, "server")
        (
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("server").parquet(table)
        )

    run_available(probes.writeStream.foreachBatch(merge), checkpoint)
