"""Sharding along a Hilbert curve, so that files can be skipped by any of several columns.

Each column is cut into levels that hold about equally many rows. The levels are the
coordinates of a cell in a grid, whose cells a Hilbert curve visits so that neighbours on
the curve are neighbours in the grid. Rows are sorted by their place on the curve and cut
into shards of equal row counts; each shard then spans a small range of every column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from georoute.session import ensure_checkpoint_dir

#: Levels per column, as a power of two.
BITS = 5
SHARDS = 16


def _turn(x: int, by: int, n: int) -> int:
    """Rotate the lowest n bits of x to the left."""
    by %= n
    return (x << by | x >> (n - by)) & ((1 << n) - 1)


def curve_steps(n: int) -> tuple[list[int], list[int]]:
    """Tables of an n-dimensional curve: for each state and half of a cell in every dimension,
    the place among the 2^n halves and the state inside it. A state is the corner where the
    curve enters a cell and the dimension along which it leaves."""
    cells, places, states = 1 << n, [], []
    gray = [i ^ i >> 1 for i in range(cells)]
    for state in range(n * cells):
        corner, along = state % cells, state // cells
        for cell in range(cells):
            place = gray.index(_turn(cell ^ corner, n - along - 1, n))
            enter = gray[(place - 1) // 2 * 2] if place else 0
            odd = place if place % 2 else place - 1
            leave = ((odd + 1 & -(odd + 1)).bit_length() - 1) % n if place else 0
            places.append(place)
            states.append((along + leave + 1) % n * cells + (corner ^ _turn(enter, along + 1, n)))
    return places, states


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """The place on the curve of a cell with the given levels, each below 2^bits."""
    n = len(levels)
    places, states = (F.array(*map(F.lit, t)) for t in curve_steps(n))
    grid = F.array(*(x.cast("bigint") for x in levels))

    def descend(at: Column, bit: Column) -> Column:
        half = sum((F.call_function("shiftright", grid[i], bit) % 2 * (1 << i) for i in range(n)), F.lit(0))
        step = (at["state"] * (1 << n) + half).cast("int")
        return F.struct(states[step].cast("bigint").alias("state"), (at["index"] * (1 << n) + places[step]).alias("index"))

    start = F.struct(F.lit(0).cast("bigint").alias("state"), F.lit(0).cast("bigint").alias("index"))
    return F.aggregate(F.array(*map(F.lit, reversed(range(bits)))), start, descend, lambda at: at["index"])


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order; a text by its first six bytes."""
    if isinstance(df.schema[name].dataType, (T.StringType, T.BinaryType)):
        prefix = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
        return F.conv(prefix, 16, 10).cast("double")
    return F.col(name).cast("double")


def curve_order(df: DataFrame, columns: list[str], bits: int = BITS) -> Column:
    """The curve place of each row by the given columns. Level bounds are quantiles over all
    rows; nulls are in the lowest level."""
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = df.select(*(_number(df, c).alias(f"c{i}") for i, c in enumerate(columns))).agg(
        *(F.percentile_approx(f"c{i}", cuts, 10_000) for i in range(len(columns)))).first()
    levels = []
    for name, found in zip(columns, bounds):
        value = _number(df, name)
        levels.append(sum((F.when(value > b, 1).otherwise(0) for b in sorted(set(found or []))), F.lit(0)))
    return hilbert_index(levels, bits)


def assign_shards(docs: DataFrame, columns: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard, curve`` of every document.

    Row counts of shards differ by at most one, which is the law ``rows``; ``slot`` counts from
    0 in each shard. ``size`` is the text's UTF-8 bytes plus 1, and a null text has none.
    Equal texts at one place of the curve lie next to each other. Shards of fewer documents
    than shards may be empty. ``grown_shard`` is null, as one more shard moves all cuts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    ordered = (docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
                           curve_order(docs, columns, bits).alias("curve"))
               .orderBy("curve", "text_crc32", "doc_id")
               .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    # The id holds the sorted partition in its upper bits and the row's place in it below.
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    before, total = [], 0
    for number, count in sizes:
        before.append((number, total))
        total += count
    before = F.broadcast(docs.sparkSession.createDataFrame(before, "part bigint, before bigint"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (ordered.withColumn("part", part).join(before, "part").withColumn("rank", rank)
            .withColumn("shard", shard).withColumn("slot", F.col("rank") - start)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"), "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "curve"))


def write_shards(df: DataFrame, columns: list[str], path: str, shards: int = SHARDS, bits: int = BITS) -> None:
    """Write a table as about ``shards`` files that each hold one run of the curve, so that the
    value ranges in their footers exclude most files for a filter on any of the columns."""
    (df.withColumn("_curve", curve_order(df, columns, bits)).repartitionByRange(shards, "_curve", *columns)
     .sortWithinPartitions("_curve").drop("_curve").write.parquet(path))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shards of all ``documents`` by language, source and length."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), ["lang", "source", "n_chars"])
