"""Longest-prefix join: match addresses to the most specific containing map network.

Containment is rewritten as an equi-join. Each distinct address is paired with the
prefix lengths present in the map (at most 33 for IPv4 and 129 for IPv6, usually a
few dozen), masked to each length, and joined on family, length and prefix, the latter
as two integers; the longest hit wins. Resolving distinct addresses first keeps a hot address (a NAT gateway
sending a large share of requests) from multiplying the probe rows, and map-side
partial aggregation collapses it before the shuffle.

The map keys are materialized once (a reliable checkpoint under the session's shared
folder) and their exact payload bytes measured. When the measured size fits
``broadcast_bytes``, the keys are broadcast: the probe rows are generated and matched
inside the tasks that hold the distinct addresses, and since those are already
hash-partitioned by address, picking the longest hit needs no further shuffle. A
larger map takes the shuffled path, where probes and keys meet by the same columns.
Either way the result joins back to the rows by address text, from a hash table of the
matches, so the rows themselves are never sorted by address.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georoute.functions.addresses import with_address_key
from georoute.operators.blocks import keyed_networks
from georoute.operators.sizing import measured_broadcast
from georoute.session import ensure_checkpoint_dir

# Largest measured key payload (numbers, network and backend text) that is broadcast.
# A hashed relation costs a few times its payload, so this keeps it well inside an
# executor; a map of two million networks is about this size.
BROADCAST_BYTES = 96 * 1024 * 1024
# The same for the matches of distinct addresses: about 200,000 of them.
MATCH_BYTES = 32 * 1024 * 1024


@dataclass(frozen=True)
class MapIndex:
    """Normalized map keys, materialized, with the strategy their size allows. ``keys`` has
    ``family, plen, high, low, network, backend``; see :func:`halves`."""

    keys: DataFrame
    rows: int
    payload_bytes: int
    broadcast: bool


def map_keys(prefix_rows: DataFrame) -> DataFrame:
    """One row per normalized map network (family, plen, prefix): the smallest backend,
    then the smallest network text among the rows of that network."""
    keyed = keyed_networks(prefix_rows)
    best = F.min_by(F.struct("network", "backend"), F.struct("backend", "network"))
    return keyed.groupBy("family", "plen", "prefix").agg(best.alias("m")).select(
        "family", "plen", "prefix", F.col("m.network").alias("network"), F.col("m.backend").alias("backend")
    )


def halves(bits: Column | str) -> dict[str, Column]:
    """``high, low``: address bits, or the first of them, as the two halves of a 128-bit number
    that begins with them. An IPv4 address is in ``high`` alone."""
    padded = F.rpad(bits, 128, "0")
    # A negative base gives the signed number with the same 64 bits.
    return {name: F.conv(F.substring(padded, start, 64), 2, -10).cast("bigint") for name, start in (("high", 1), ("low", 65))}


def map_index(prefix_rows: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> MapIndex:
    """Materialize the map keys once and decide from their measured size whether they
    are broadcast."""
    spark = prefix_rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = map_keys(prefix_rows).withColumns(halves("prefix")).select(
        "family", "plen", "high", "low", "network", "backend").checkpoint(eager=True)
    # Two 4-byte and two 8-byte numbers, and the texts.
    size = F.lit(24) + F.coalesce(F.length("network"), F.lit(0)) + F.coalesce(F.length("backend"), F.lit(0))
    stats = keys.agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    rows, payload = int(stats["n"]), int(stats["b"] or 0)
    return MapIndex(keys, rows, payload, payload <= broadcast_bytes)


def _probes(parsed: DataFrame, keys: DataFrame, on: Sequence[str] = ("family",), how: str = "inner") -> DataFrame:
    """Each address, given by its halves ``whole``, once per prefix length of its family in the
    map, masked to that length; or only to its own ``plen``, when that is in ``on``."""
    ones = halves(F.repeat(F.lit("1"), F.col("plen")))
    lengths = keys.select("family", "plen").distinct().select(
        "family", "plen", F.struct(*[half.alias(name) for name, half in ones.items()]).alias("mask"))
    return parsed.join(F.broadcast(lengths), list(on), how).withColumns(
        {half: F.col(f"whole.{half}").bitwiseAND(F.col(f"mask.{half}")) for half in ("high", "low")}).drop("mask")


def address_matches(addresses: DataFrame, prefix_rows: DataFrame | MapIndex) -> DataFrame:
    """(addr, family, bits, network, backend) for each distinct valid address text in
    ``addresses.addr``; network and backend are null when no map network contains it."""
    index = prefix_rows if isinstance(prefix_rows, MapIndex) else map_index(prefix_rows)
    ensure_checkpoint_dir(addresses.sparkSession)
    distinct = addresses.select("addr").where(F.col("addr").isNotNull()).distinct()
    # Stored, or addresses would be parsed before repeats go, and again for every prefix length.
    whole = F.struct(*[half.alias(name) for name, half in halves("bits").items()])
    parsed = with_address_key(distinct, "addr").withColumn("whole", whole).checkpoint().where(F.col("family").isNotNull())
    probes = _probes(parsed, index.keys)
    on = ["family", "plen", "high", "low"]
    if index.broadcast:
        # Only the length of the longest hit is aggregated: numbers need no sort, texts would.
        hits = probes.join(F.broadcast(index.keys), on, "left")
        length = F.max(F.when(F.col("network").isNotNull(), F.col("plen")))
        best = hits.groupBy("addr", "family", "bits", "whole").agg(length.alias("plen"))
        return _probes(best, index.keys, ["family", "plen"], "left").join(F.broadcast(index.keys), on, "left").select(
            "addr", "family", "bits", "network", "backend")
    longest = F.max_by(F.struct("network", "backend"), "plen")
    best = probes.select("addr", *on).join(index.keys, on).groupBy("addr").agg(longest.alias("m"))
    return parsed.drop("whole").join(best.select("addr", "m.network", "m.backend"), "addr", "left")


def longest_prefix_join(
    df: DataFrame, address: Column | str, prefix_rows: DataFrame | MapIndex, addresses: DataFrame | None = None,
    broadcast_bytes: int = MATCH_BYTES,
) -> DataFrame:
    """``df`` with ``network`` and ``backend`` of the longest map network containing the
    address, and the address key ``family`` and ``bits``; nulls on a miss or an invalid
    address. The row count is kept. ``prefix_rows`` is a (network, backend) table or a
    :class:`MapIndex` built from one, to reuse across calls. ``addresses`` may name a cheaper
    source of ``addr`` than ``df`` itself; it has to hold all addresses of ``df``.

    The matches, one row per distinct address, are stored first and looked up in a hash table:
    in each task up to a payload of ``broadcast_bytes``, by address beyond. The rows of ``df`` pass
    by unsorted, so those of a hot address need no memory."""
    ensure_checkpoint_dir(df.sparkSession)
    addr = F.col(address) if isinstance(address, str) else address
    with_addr = df.withColumn("_addr", addr)
    source = with_addr.select(F.col("_addr").alias("addr")) if addresses is None else addresses
    size = F.lit(32) + sum(F.coalesce(F.octet_length(c), F.lit(0)) for c in ("addr", "bits", "network", "backend"))
    matches = measured_broadcast(address_matches(source, prefix_rows), size, broadcast_bytes, "shuffle_hash")
    return with_addr.join(matches, with_addr["_addr"] == matches["addr"], "left").drop("_addr", "addr")
