"""IP address and network text as comparable keys, in built-in Spark expressions.

An address becomes its family (4 or 6) and its bits as '0'/'1' text (32 or 128
characters); a network adds its prefix length, and its key is the first ``plen``
bits. Keys of one family compare by plain string operations, so a prefix test is
a ``substr`` and containment becomes an equi-join. Invalid text yields nulls,
never an error. No Python runs per row.

Each parsing step is bound once with :func:`let`, so the expression grows linearly
with the steps. (Column-by-column staging would not survive the optimizer: pushing a
filter on the result through the projections inlines every stage at each use.)

Building one of these expressions takes thousands of calls into the JVM, about a
second of driver time, so the public builders keep what they built for the same
column names while the SparkContext lives; a Column is immutable and may appear in any
number of plans.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUAD = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_TAIL = rf"^(.*:)({_QUAD})\z"
_GROUP = "[0-9a-fA-F]{1,4}"
_FULL = rf"^{_GROUP}(:{_GROUP}){{7}}\z"
_SHORTENED = rf"^({_GROUP}(:{_GROUP})*)?::({_GROUP}(:{_GROUP})*)?\z"
_MAPPED_PREFIX = "0" * 80 + "1" * 16


def _reused(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Reuse ``builder``'s Column for the same column-name arguments within one
    SparkContext; Column arguments always build afresh."""
    built: dict[tuple, tuple[object, Column]] = {}

    @functools.wraps(builder)
    def wrapper(*args):
        if not all(isinstance(a, (str, int)) for a in args):
            return builder(*args)
        context = SparkContext._active_spark_context
        hit = built.get(args)
        if hit is not None and hit[0] is context:
            return hit[1]
        col = builder(*args)
        built[args] = (context, col)
        return col

    return wrapper


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body`` as often as needed."""
    return F.get(F.transform(F.array(value), body), 0)


@_reused
def ipv4_bits(text: Column | str) -> Column:
    """32 bits of a dotted quad (four decimal parts 0-255, one to three digits), else null."""

    def number(parts: Column) -> Column:
        value = sum((parts[i] * (1 << 8 * (3 - i)) for i in range(1, 4)), parts[0] * (1 << 24))
        return F.when(F.array_max(parts) <= 255, F.lpad(F.bin(value), 32, "0"))

    return let(_col(text), lambda t: F.when(
        t.rlike(rf"^{_QUAD}\z"), let(F.split(t, r"\.").try_cast("array<bigint>"), number)))


def _groups_to_bits(groups: Column) -> Column:
    digits = F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), "")
    return let(digits, lambda d: F.concat(*[F.lpad(F.conv(F.substring(d, i, 16), 16, 2), 64, "0") for i in (1, 17)]))


def _expand(h: Column) -> Column:
    """Eight hex groups of colon text with at most one '::', or null when malformed."""
    def side(text: Column, which: int) -> Column:
        part = F.substring_index(text, "::", which)
        return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":"))

    def fill(sides: Column) -> Column:
        missing = 8 - F.size(sides["left"]) - F.size(sides["right"])
        return F.when(missing >= 1, F.concat(sides["left"], F.array_repeat(F.lit("0"), missing), sides["right"]))

    return let(h, lambda t: F.when(t.rlike(_FULL), F.split(t, ":")).when(
        t.rlike(_SHORTENED), let(F.struct(side(t, 1).alias("left"), side(t, -1).alias("right")), fill)))


@_reused
def ipv6_bits(text: Column | str) -> Column:
    """128 bits of RFC 4291 IPv6 text (any case, one '::' at most, optional dotted-quad
    tail), else null."""

    def without_tail(t: Column) -> Column:
        """The text with a dotted-quad tail written as two groups."""
        return F.when(~t.contains("."), t).otherwise(let(ipv4_bits(F.regexp_extract(t, _TAIL, 2)), lambda tail: F.concat(
            F.regexp_extract(t, _TAIL, 1),
            F.lower(F.conv(F.substring(tail, 1, 16), 2, 16)),
            F.lit(":"),
            F.lower(F.conv(F.substring(tail, 17, 16), 2, 16)),
        )))

    return let(_col(text), lambda t: F.when(
        t.contains(":"), let(_expand(without_tail(t)), _groups_to_bits)))


@_reused
def parse_address(text: Column | str) -> Column:
    """struct(family, bits) of client address text; '::ffff:a.b.c.d' is the IPv4 a.b.c.d.
    Spellings of one address (case, zero compression, mapped form) give equal keys."""

    def body(both: Column) -> Column:
        b4, b6 = both["b4"], both["b6"]
        mapped = b6.isNotNull() & (F.substring(b6, 1, 96) == F.lit(_MAPPED_PREFIX))
        family = F.when(b4.isNotNull(), F.lit(4)).when(mapped, F.lit(4)).when(b6.isNotNull(), F.lit(6))
        bits = F.when(b4.isNotNull(), b4).when(mapped, F.substring(b6, 97, 32)).otherwise(b6)
        return F.struct(family.cast("int").alias("family"), bits.alias("bits"))

    return let(_col(text), lambda t: let(
        F.struct(ipv4_bits(t).alias("b4"), ipv6_bits(t).alias("b6")), body
    ))


@_reused
def parse_network(text: Column | str) -> Column:
    """struct(family, plen, prefix, host_bits) of CIDR text, all null when invalid. The
    family follows the text (an IPv4-mapped tail is IPv6); ``prefix`` is the first
    ``plen`` bits and ``host_bits`` says whether a later bit is set."""

    def body(p: Column) -> Column:
        ok, plen, b4, b6 = p["ok"], p["plen"], p["b4"], p["b6"]
        family = F.when(ok & b4.isNotNull() & (plen <= 32), F.lit(4)).when(
            ok & b4.isNull() & b6.isNotNull() & (plen <= 128), F.lit(6)
        )
        bits = F.when(family == 4, b4).when(family == 6, b6)
        good = F.when(family.isNotNull(), plen)
        return F.struct(
            family.cast("int").alias("family"),
            good.alias("plen"),
            F.substring(bits, 1, good).alias("prefix"),
            F.substring(bits, good + 1, 128).contains("1").alias("host_bits"),
        )

    def split(t: Column) -> Column:
        addr = F.substring_index(t, "/", 1)
        length = F.substring_index(t, "/", -1)
        return let(addr, lambda a: F.struct(
            (F.size(F.split(t, "/")) == 2).alias("ok"),
            F.when(length.rlike(r"^[0-9]{1,3}\z"), length.try_cast("int")).alias("plen"),
            ipv4_bits(a).alias("b4"),
            ipv6_bits(a).alias("b6"),
        ))

    return let(let(_col(text), split), body)


def with_address_key(df: DataFrame, text: Column | str, family: str = "family", bits: str = "bits") -> DataFrame:
    """Add ``family`` and ``bits`` of client address text (see :func:`parse_address`)."""
    keyed = df.withColumn("_addr_key", parse_address(text))
    return keyed.withColumns(
        {family: F.col("_addr_key.family"), bits: F.col("_addr_key.bits")}
    ).drop("_addr_key")


def with_network_key(df: DataFrame, text: Column | str, prefix: str = "") -> DataFrame:
    """Add ``family``, ``plen``, ``prefix`` and ``host_bits`` of CIDR text (see
    :func:`parse_network`)."""
    keyed = df.withColumn("_net_key", parse_network(text))
    fields = ("family", "plen", "prefix", "host_bits")
    return keyed.withColumns({prefix + f: F.col(f"_net_key.{f}") for f in fields}).drop("_net_key")


@_reused
def ipv4_text(bits: Column | str) -> Column:
    """Dotted-quad text of 32 address bits."""
    b = _col(bits)
    return F.concat_ws(".", *[F.conv(F.substring(b, 8 * i + 1, 8), 2, 10) for i in range(4)])


@_reused
def ipv6_text(bits: Column | str) -> Column:
    """RFC 5952 text of 128 address bits: lower case, no leading zeros, the first longest
    run of two or more zero groups as '::'."""

    def body(groups: Column) -> Column:
        flags = F.array_join(F.transform(groups, lambda g: F.when(g == "0", "1").otherwise("0")), "")
        runs = F.regexp_extract_all(flags, F.lit("(1+)"), 1)
        longest = F.coalesce(F.array_max(F.transform(runs, lambda r: F.length(r))), F.lit(0))
        start = F.instr(flags, F.repeat(F.lit("1"), longest))
        compressed = F.concat(
            F.array_join(F.slice(groups, 1, F.greatest(start - 1, F.lit(0))), ":"),
            F.lit("::"),
            F.array_join(F.slice(groups, start + longest, F.greatest(9 - start - longest, F.lit(0))), ":"),
        )
        return F.when(longest >= 2, compressed).otherwise(F.array_join(groups, ":"))

    b = _col(bits)
    return let(F.array(*[F.lower(F.conv(F.substring(b, 16 * i + 1, 16), 2, 16)) for i in range(8)]), body)


@_reused
def subnet_text(family: Column | str, bits: Column | str, v4_len: int = 24, v6_len: int = 48) -> Column:
    """Canonical text of the subnet holding an address: its /24 (IPv4) or /48 (IPv6)."""
    fam, b = _col(family), _col(bits)
    v4 = F.concat(ipv4_text(F.rpad(F.substring(b, 1, v4_len), 32, "0")), F.lit(f"/{v4_len}"))
    v6 = F.concat(ipv6_text(F.rpad(F.substring(b, 1, v6_len), 128, "0")), F.lit(f"/{v6_len}"))
    return F.when(fam == 4, v4).when(fam == 6, v6)


@_reused
def valid_ipv4(text: Column | str) -> Column:
    return ipv4_bits(text).isNotNull()


@_reused
def valid_ipv6(text: Column | str) -> Column:
    return ipv6_bits(text).isNotNull()
