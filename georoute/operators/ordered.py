"""Windows over one long order, without putting it into one task.

The rows are dealt into ranges of the order, and each range is scanned by a task of its own.
What a row needs from other ranges comes through a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from georoute.session import ensure_checkpoint_dir


def in_ranges(rows: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``rows`` stored with ``_range``, the number of their range. Rows that are equal in
    ``order`` share a range. Without ``ranges`` Spark picks their number by size."""
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*([ranges] if ranges else []), *order)
    return dealt.withColumn("_range", F.spark_partition_id()).checkpoint()


def _with_edges(rows: DataFrame, edges: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(edges), "_range", "left")


def beside(ranged: DataFrame, order: Sequence[str], value: Column, out: str, step: int) -> DataFrame:
    """Adds ``out``: ``value`` of the next row (``step`` 1) or the previous one (-1) in the
    whole order. ``value`` is never null itself, for instance a struct; ``out`` is null at the
    end of the order."""
    look, edge = (F.lead, F.min_by) if step > 0 else (F.lag, F.max_by)
    valued = ranged.withColumn("_value", value)
    edges = valued.groupBy("_range").agg(edge("_value", F.struct(*order)).alias("_edge")).select(
        "_range", look("_edge").over(Window.orderBy("_range")).alias("_edge"))
    near = look("_value").over(Window.partitionBy("_range").orderBy(*order))
    return _with_edges(valued.withColumn("_near", near), edges).withColumn(
        out, F.coalesce("_near", "_edge")).drop("_value", "_near", "_edge")


def filled(ranged: DataFrame, order: Sequence[str], column: str) -> DataFrame:
    """``column`` with each null replaced by the last value before it in the whole order."""
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))
    edges = ranged.groupBy("_range").agg(last.alias("_last")).select(
        "_range", F.last("_last", ignorenulls=True).over(before).alias("_edge"))
    running = F.last(column, ignorenulls=True).over(
        Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return _with_edges(ranged.withColumn(column, running), edges).withColumn(
        column, F.coalesce(column, "_edge")).drop("_edge")


def running(ranged: DataFrame, group: str, order: Sequence[str], values: Mapping[str, Column]) -> DataFrame:
    """Adds the running total of each of ``values`` within ``group``, which comes first in the
    whole order, by ``order``. Null groups are left out."""
    valued = ranged.withColumns({f"_{name}": value.cast("bigint") for name, value in values.items()})
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    edges = valued.groupBy("_range", group).agg(*(F.sum(f"_{name}").alias(name) for name in values)).select(
        "_range", group, *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"_{name}_before") for name in values))
    near = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = valued.withColumns({name: F.sum(f"_{name}").over(near) for name in values})
    return summed.join(F.broadcast(edges), ["_range", group]).select(
        *(c for c in ranged.columns if c != "_range"), *((F.col(name) + F.col(f"_{name}_before")).alias(name) for name in values))
