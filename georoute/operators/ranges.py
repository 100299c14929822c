"""Address space as a row of ranges: who holds each address under longest-prefix matching, the
fewest networks that say the same, and how much changes hands between block releases.

Networks never overlap partly, so the holder of an address changes only where a network starts
or ends. Those *steps* describe the whole address space, however large the networks are.
Addresses are texts of 32 or 128 bits, which compare like numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georoute.functions.addresses import ipv4_text, ipv6_text, let
from georoute.operators.blocks import keyed_networks
from georoute.operators.ordered import beside, filled, in_ranges
from georoute.session import ensure_checkpoint_dir

#: Range ends are written with two more bits in front, so that the end of the address space
#: and the address before the first one have a form too.
_INSIDE = "01"


def _width() -> Column:
    return F.when(F.col("family") == 4, 32).otherwise(128)


def _parents(networks: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Each network that lies in a larger one, with the ``parent`` value of the smallest such."""
    key = [*by, "family"]
    lengths = F.broadcast(networks.select(*key, F.col("plen").alias("outer")).distinct())
    inner = networks.select(*key, "plen", "prefix").join(lengths, key).where("outer < plen").withColumn(
        "outer_prefix", F.substring("prefix", 1, F.col("outer")))
    outer = networks.select(*key, F.col("plen").alias("outer"), F.col("prefix").alias("outer_prefix"),
                            F.struct(value).alias("held"))
    return inner.join(outer, [*key, "outer", "outer_prefix"]).groupBy(*key, "plen", "prefix").agg(
        F.max_by("held", "outer").alias("parent"))


def address_steps(networks: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``by, family, at, value``: from address ``at`` up to the next step, ``value`` is that of
    the longest network containing the addresses, or null where none does. ``networks`` has one
    row per ``by, family, plen, prefix``. Every family of a group has a step at its first
    address."""
    key = [*by, "family"]
    ensure_checkpoint_dir(networks.sparkSession)
    stored = networks.select(*key, "plen", "prefix", value).checkpoint()
    nothing = F.struct(F.lit(None).cast(stored.schema[value].dataType).alias(value))
    starts = stored.select(*key, F.rpad("prefix", _width(), "0").alias("at"),
                           F.struct(F.lit(2).alias("kind"), "plen").alias("rank"), F.struct(value).alias("held"))
    # A network ends where the next one of its length begins; one of only ones ends with the space.
    after = F.concat(F.regexp_extract("prefix", "^(.*)01*$", 1), F.lit("1"))
    ends = (stored.where(F.col("prefix").contains("0"))
            .join(_parents(stored, value, by), [*key, "plen", "prefix"], "left")
            .select(*key, F.rpad(after, _width(), "0").alias("at"),
                    F.struct(F.lit(1).alias("kind"), (-F.col("plen")).alias("plen")).alias("rank"),
                    F.coalesce("parent", nothing).alias("held")))
    first = stored.select(*key).distinct().select(
        *key, F.rpad(F.lit("0"), _width(), "0").alias("at"),
        F.struct(F.lit(0).alias("kind"), F.lit(0).alias("plen")).alias("rank"), nothing.alias("held"))
    return starts.unionByName(ends).unionByName(first).groupBy(*key, "at").agg(
        F.max_by("held", "rank").alias("held")).select(*key, "at", f"held.{value}")


def _range_end(after: str, same: Column) -> Column:
    """The end of a range with its leading bits: the next step ``after`` when it is in the
    ``same`` space, else the end of the space."""
    return F.when(same, F.concat(F.lit(_INSIDE), F.col(f"{after}.at"))).otherwise(F.rpad(F.lit("10"), _width() + 2, "0"))


def range_networks(start: Column, end: Column) -> Column:
    """The fewest prefixes that cover the addresses from ``start`` up to before ``end``, both
    with their leading bits.

    Seen as a tree of bits, they hang to the right of the path to the address before the range
    and to the left of the path to its end, below the place where the two paths part.
    """
    before = F.rpad(F.concat(F.regexp_extract(start, "^(.*)10*$", 1), F.lit("0")), F.length(start), "1")

    def parts(p: Column) -> Column:
        def bit(path: Column, i: Column) -> Column:
            return F.substr(path, i, F.lit(1))

        def hanging(path: Column, fork: Column, passed: str, taken: str) -> Column:
            places = F.filter(F.sequence(F.lit(1), F.length(path)), lambda i: (i > fork) & (bit(path, i) == passed))
            return F.transform(places, lambda i: F.concat(F.substr(path, F.lit(1), i - 1), F.lit(taken)))

        fork = F.get(F.filter(F.sequence(F.lit(1), F.length(p["end"])), lambda i: bit(p["before"], i) != bit(p["end"], i)), 0)
        return let(fork, lambda f: F.concat(hanging(p["before"], f, "0", "1"), hanging(p["end"], f, "1", "0")))

    return let(F.struct(before.alias("before"), end.alias("end")), parts)


def addresses_between(start: Column, end: Column) -> Column:
    """The number of addresses in a range, as a double. The difference is taken 32 bits at a
    time, so that small ranges far up stay exact."""
    low, high = F.lpad(start, 160, "0"), F.lpad(end, 160, "0")
    total = F.lit(0.0)
    for i in range(1, 160, 32):
        digit = F.conv(F.substring(high, i, 32), 2, 10).cast("double") - F.conv(F.substring(low, i, 32), 2, 10).cast("double")
        total = total * 2.0**32 + digit
    return total


def uniform_networks(prefix_rows: DataFrame, ranges: int | None = None) -> DataFrame:
    """The map as the fewest networks that do not overlap and give each address the same
    backend: ``network, backend`` with canonical network text. Invalid networks are left out."""
    owners = keyed_networks(prefix_rows).groupBy("family", "plen", "prefix").agg(F.min("backend").alias("backend"))
    order = ["family", "at"]
    steps = in_ranges(address_steps(owners, "backend"), order, ranges)
    held = F.struct("family", "backend")
    changes = beside(steps, order, held, "before", -1).where(~F.col("before").eqNullSafe(held))
    spans = beside(changes, order, F.struct(*order), "after", 1).where("backend is not null")
    same = F.coalesce(F.col("after.family") == F.col("family"), F.lit(False))
    prefixes = spans.select("family", "backend", F.explode(
        range_networks(F.concat(F.lit(_INSIDE), F.col("at")), _range_end("after", same))).alias("path"))
    return prefixes.select(
        "family", "backend", F.rpad(F.substring("path", 3, 128), _width(), "0").alias("bits"),
        (F.length("path") - 2).cast("string").alias("plen"),
    ).select(
        F.concat(F.when(F.col("family") == 4, ipv4_text("bits")).otherwise(ipv6_text("bits")), F.lit("/"), "plen").alias("network"),
        "backend")


def country_changes(blocks: DataFrame, locations: DataFrame, ranges: int | None = None) -> DataFrame:
    """``release, family, old_country, new_country, addresses``: how many addresses have another
    country in a release than in the one before it, numbered ``release``.

    ``blocks`` holds ``release`` (0, 1, ...), ``network`` and ``geoname_id``; ``locations`` a
    location's ``geoname_id`` and ``iso2``. Uncovered addresses and networks without a country
    have null, which is a value like any other here."""
    last = F.max("release").alias("last")
    located = blocks.join(locations, "geoname_id", "left").select("release", "network", "iso2")
    networks = keyed_networks(located).groupBy("release", "family", "plen", "prefix").agg(F.min("iso2").alias("iso2"))
    country = F.struct("iso2")
    none = F.lit(None).cast("struct<iso2:string>")
    sides = F.explode(F.array(F.struct(F.col("release").alias("pair"), country.alias("old"), none.alias("new")),
                              F.struct((F.col("release") - 1).alias("pair"), none.alias("old"), country.alias("new"))))
    order = ["pair", "family", "at"]
    steps = (address_steps(networks, "iso2", ["release"]).select("family", "at", sides.alias("side"))
             .select("side.pair", "family", "at", "side.old", "side.new")
             .join(F.broadcast(blocks.agg(last))).where("pair >= 0 and pair < last")
             .groupBy(*order).agg(F.max("old").alias("old"), F.max("new").alias("new")))
    # A family that one of the two releases lacks is uncovered there from its first address.
    uncovered = F.when(~F.col("at").contains("1"), F.struct(F.lit(None).cast("string").alias("iso2")))
    ranged = in_ranges(steps.withColumns({c: F.coalesce(c, uncovered) for c in ("old", "new")}), order, ranges)
    both = filled(filled(ranged, order, "old"), order, "new")
    spans = beside(both, order, F.struct(*order), "after", 1).where(~F.col("old.iso2").eqNullSafe(F.col("new.iso2")))
    same = F.coalesce((F.col("after.family") == F.col("family")) & (F.col("after.pair") == F.col("pair")), F.lit(False))
    size = addresses_between(F.concat(F.lit(_INSIDE), F.col("at")), _range_end("after", same))
    return spans.groupBy(
        F.col("pair").alias("release"), "family", F.col("old.iso2").alias("old_country"), F.col("new.iso2").alias("new_country"),
    ).agg(F.sum(size).alias("addresses"))
