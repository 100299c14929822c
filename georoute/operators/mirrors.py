"""Mirror discovery: host names from the published mirror list, routing codes, and the
addresses DNS gave for them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georoute.functions.addresses import valid_ipv4, valid_ipv6
from georoute.functions.text import dns_name
from georoute.session import ensure_checkpoint_dir

MAX_ALIAS_DEPTH = 16


def mirror_hosts(lines: DataFrame) -> DataFrame:
    """Host names: the text before each line's first ':' split on white space; every
    non-empty piece is a host. Case is kept, repeats stay."""
    pieces = F.split(F.substring_index(F.col("line"), ":", 1), r"\s+")
    return lines.select(F.explode(pieces).alias("host")).where(F.col("host") != "")


def mirror_codes(hosts: DataFrame, skip: Iterable[str], renames: Mapping[str, str]) -> DataFrame:
    """(host, code): code is the host's first DNS label, skipped codes dropped, renames
    applied; compared exactly."""
    label = F.substring_index(F.col("host"), ".", 1)
    code = label
    for old, new in sorted(renames.items()):
        code = F.when(label == F.lit(old), F.lit(new)).otherwise(code)
    return (
        hosts.select("host", label.alias("label"), code.alias("code"))
        .where(~F.col("label").isin(list(skip)))
        .select("host", "code")
        .distinct()
    )


def last_dns_answer(dns: DataFrame) -> DataFrame:
    """(name, ipv4, ipv6): the answer with the largest seq among a name's A rows that hold a
    valid IPv4 address, and likewise for AAAA; host-name answers never count."""
    named = dns.select(
        dns_name("name").alias("name"), "qtype", "seq", "answer"
    ).where(F.col("qtype").isin("A", "AAAA"))
    is_v4 = (F.col("qtype") == "A") & valid_ipv4("answer")
    is_v6 = (F.col("qtype") == "AAAA") & valid_ipv6("answer")
    return named.groupBy("name").agg(
        F.max_by(F.when(is_v4, F.col("answer")), F.when(is_v4, F.col("seq"))).alias("ipv4"),
        F.max_by(F.when(is_v6, F.col("answer")), F.when(is_v6, F.col("seq"))).alias("ipv6"),
    )


def mirror_endpoints(codes: DataFrame, answers: DataFrame) -> DataFrame:
    """(code, ipv4, ipv6) of every mirror; a mirror without answers keeps null addresses."""
    keyed = codes.withColumn("name", dns_name("host"))
    return keyed.join(answers, "name", "left").select("code", "ipv4", "ipv6").distinct()


def aliases(dns: DataFrame) -> DataFrame:
    """(name, target): each name's CNAME answer with the largest seq, names normalized."""
    return (
        dns.where(F.col("qtype") == "CNAME")
        .groupBy(dns_name("name").alias("name"))
        .agg(F.max_by(dns_name("answer"), F.col("seq")).alias("target"))
    )


def cname_chains(dns: DataFrame, max_depth: int = MAX_ALIAS_DEPTH) -> DataFrame:
    """``name, target, depth, is_cycle``: every alias chain followed step by step. A chain
    stops after a name without alias, at the first repeated name (``is_cycle``), or at
    ``max_depth``.

    Every name keeps one row with the path so far; each step joins the alias of its end."""
    ensure_checkpoint_dir(dns.sparkSession)
    alias = aliases(dns).checkpoint()
    following = alias.select(F.col("name").alias("_end"), F.col("target").alias("_next"))
    closed = F.size(F.array_distinct("path")) < F.size("path")
    chains = alias.select("name", F.array("name", "target").alias("path"))
    for _ in range(max_depth - 1):
        end = F.when(~closed, F.element_at("path", -1))
        chains = chains.join(following, end == F.col("_end"), "left").select(
            "name", F.when(F.col("_next").isNull(), F.col("path")).otherwise(F.array_append("path", F.col("_next"))).alias("path"))
    return chains.select("name", "path", F.posexplode("path").alias("depth", "target")).where("depth > 0").select(
        "name", "target", "depth", (F.array_position("path", F.col("target")) <= F.col("depth")).alias("is_cycle"))


def resolved_addresses(dns: DataFrame, names: DataFrame, max_depth: int = MAX_ALIAS_DEPTH) -> DataFrame:
    """(name, ipv4, ipv6) of the given ``names``, with host-name answers resolved through the
    named host's own answers: candidates by descending seq, the first that yields an address
    wins; at most ``max_depth`` steps and never around a loop."""
    ensure_checkpoint_dir(dns.sparkSession)
    is_address = F.when(F.col("qtype") == "A", valid_ipv4("answer")).otherwise(valid_ipv6("answer"))
    answers = dns.where(F.col("qtype").isin("A", "AAAA")).select(
        dns_name("name").alias("_name"), F.when(F.col("qtype") == "A", 4).otherwise(6).alias("_family"), (-F.col("seq")).alias("_rank"),
        F.when(is_address, F.col("answer")).alias("_address"), F.when(~is_address, dns_name("answer")).alias("_hop"),
    ).checkpoint()
    walks = names.select("name").distinct().join(answers, F.col("name") == F.col("_name")).select(
        "name", F.col("_family").alias("family"), F.array("_rank").alias("ranks"), F.array("name").alias("visited"),
        F.col("_address").alias("address"), F.col("_hop").alias("hop"))
    for _ in range(max_depth):
        # A walk that has its address has no next host and passes through unchanged.
        onward = walks.join(answers, (F.col("hop") == F.col("_name")) & (F.col("family") == F.col("_family")), "left").where(
            F.col("address").isNotNull() | (F.col("_name").isNotNull() & ~F.array_contains("visited", F.col("_name"))))
        arrived = F.col("address").isNotNull()
        walks = onward.select(
            "name", "family",
            F.when(arrived, F.col("ranks")).otherwise(F.array_append("ranks", F.col("_rank"))).alias("ranks"),
            F.when(arrived, F.col("visited")).otherwise(F.array_append("visited", F.col("_name"))).alias("visited"),
            F.coalesce("address", "_address").alias("address"), F.col("_hop").alias("hop"))

    def first(family: int) -> Column:
        found = (F.col("family") == family) & F.col("address").isNotNull()
        return F.min_by(F.when(found, F.col("address")), F.when(found, F.col("ranks")))

    return walks.groupBy("name").agg(first(4).alias("ipv4"), first(6).alias("ipv6"))
