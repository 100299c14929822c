"""Stream plumbing shared by the streaming jobs: sources with declared schemas, runs
that process what is available and stop, and idempotent per-batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

# Files of this size in all go into one micro-batch. A batch costs seconds before its first row
# is read, so the number of batches follows the bytes that arrived, not the number of files.
BATCH_BYTES = 1 << 30

# State has a row per id ever seen, so it is kept on disk. It is not counted: that takes another
# look into the store for every new row.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_stream(spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema (never inferred), in micro-batches of
    ``files_per_trigger`` files or else of about ``BATCH_BYTES``.

    ``path`` is a table folder that receives new files, or a single Parquet file, which is
    streamed from its folder through a file-name filter.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in one or more micro-batches, then stop. A rerun
    with the same checkpoint continues where the last one stopped. Settings of the state store
    that the session has are kept."""
    conf = SparkSession.active().conf
    unset = [name for name in _STATE_STORE if conf.get(name, None) is None]
    for name in unset:
        conf.set(name, _STATE_STORE[name])
    try:
        # A query keeps the settings that it was started with.
        query: StreamingQuery = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name in unset:
            conf.unset(name)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_folder(output: str, batch_id: int) -> str:
    return f"{output}/batch_id={batch_id}"


def idempotent_batches(
    output: str, build: Callable[[DataFrame], DataFrame], keep: bool = False
) -> Callable[[DataFrame, int], None]:
    """A foreachBatch handler writing each micro-batch's result to its own folder,
    replacing it when a batch is replayed after a failure, so no row is lost or
    repeated across restarts. Each read of a batch runs the stream's plan again, with its
    state; with ``keep`` the rows are kept for a ``build`` that reads them more than once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist() if keep else batch
        try:
            build(rows).write.mode("overwrite").parquet(batch_folder(output, batch_id))
        finally:
            if keep:
                rows.unpersist()

    return handle


def read_batches(spark: SparkSession, output: str, schema: str, numbered: bool = False) -> DataFrame:
    """All rows written by :func:`idempotent_batches`, with their ``batch_id`` if ``numbered``."""
    try:
        rows = spark.read.parquet(output)
        return rows if numbered else rows.drop("batch_id")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no batch has produced output yet
            raise
        return spark.createDataFrame([], schema)
