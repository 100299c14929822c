"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from georoute.session import ensure_checkpoint_dir

#: Rows of a link table that fill one partition.
PARTITION_ROWS = 250_000


def packed(rows: DataFrame) -> DataFrame:
    """Narrow rows, written to the checkpoint folder and read in as few partitions as they
    fill, so that the shuffles after them make few small files."""
    stored = rows.checkpoint()
    return stored.coalesce(1 + stored.count() // PARTITION_ROWS)


def _contract(edges: DataFrame, large: bool, parts: int) -> DataFrame:
    """Link every node's neighbours to its smallest neighbour (or itself): only the larger
    neighbours in a large star, only the smaller ones and the node in a small star."""
    if large:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        joined = both.join(least, "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        joined = edges.join(least, "a").filter("b > m").select(
            F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return joined.filter("a > b").coalesce(parts)


def _round(edges: DataFrame) -> DataFrame:
    """One large and one small star; there are never more edges after it than before."""
    parts = edges.rdd.getNumPartitions()
    return _contract(_contract(edges, True, parts), False, parts).distinct().coalesce(parts).checkpoint()


def shorten(edges: DataFrame, times: int) -> DataFrame:
    """Edges ``a > b`` that join the same nodes by shorter paths."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = packed(edges)
    for _ in range(times):
        edges = _round(edges)
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; the component is its
    smallest node. Nulls and self-links are ignored. The number of rounds grows with the
    logarithm of the longest path; each is written to the checkpoint folder."""
    edges, state = shorten(edges, 1), None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != state:
        edges, state = _round(edges), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
