"""URL filtering by host and path rules, carried along redirects and canonical links.

A page that no rule names takes the decision of the URLs it is equivalent to. Pages that
redirect to each other or name the same canonical URL form a connected component; one
explicitly allowed URL allows its unnamed members, otherwise one blocked URL blocks them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Decides URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host_of(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), upper, upper.lower())


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def first_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of its text and
    verdict; null if none does. Of rules with equal text the first one counts."""
    found = [F.when((F.concat(F.lit("."), "host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def page_links(pages: DataFrame) -> DataFrame:
    """``url, target``: the canonical link and the redirect that a page's HTML declares, with
    relative targets made absolute and ``&amp;`` read as ``&``."""
    tags = F.regexp_extract_all("html", F.lit(r"(?i)<(?:link|meta)\b[^>]*>"), 0)
    tag = F.col("tag")
    canonical = F.regexp_extract(tag, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    redirect = F.regexp_extract(tag, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    href = F.when(tag.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), canonical).when(
        tag.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), redirect)
    site = F.concat(F.lit("http://"), host_of(F.col("url")))
    target = (F.when(F.col("href").contains("://"), F.col("href"))
              .when(F.col("href").startswith("//"), F.concat(F.lit("http:"), "href"))
              .when(F.col("href").startswith("/"), F.concat(site, "href"))
              .otherwise(F.concat(site, F.regexp_replace(path_of(F.col("url")), "[^/]*$", ""), "href")))
    return (pages.filter(F.col("html").rlike("(?i)canonical|refresh") & F.col("url").contains("://"))
            .select("url", F.explode(tags).alias("tag")).select("url", F.regexp_replace(href, "(?i)&amp;", "&").alias("href"))
            .filter("href <> ''").select("url", target.alias("target")))


def _node(url: Column) -> Column:
    """A URL's place in the link graph: its host and what follows, without scheme and fragment,
    as a 64-bit hash."""
    return F.xxhash64(host_of(url), F.regexp_extract(_after_scheme(url), "^[^/?#]*([^#]*)", 1))


def judge_urls(pages: DataFrame, rules: list[Rule], links: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page.

    The longest fitting rule decides. Without one, the page's component decides, as above, and
    a page without equivalents is allowed. ``links`` (``url, target``) adds redirects known
    from elsewhere. A URL that is null or has no ``://`` has an empty host and path and no
    equivalents. Repeated pages are judged each; other columns are ignored.
    """
    edges = page_links(pages)
    edges = edges if links is None else edges.union(links.select("url", "target").filter("url like '%://%' and target like '%://%'"))
    edges = edges.select("url", "target").distinct()
    parts = connected_components(edges.select(_node(F.col("url")).alias("a"), _node(F.col("target")).alias("b")))
    ruled = (edges.select(F.explode(F.array("url", "target")).alias("url")).distinct()
             .select(_node(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
             .select("node", first_rule(rules)["verdict"].alias("verdict")).filter("verdict is not null"))
    # "allow" sorts before "block", so the smallest verdict of a component is the one that holds.
    decided = parts.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("inherited"))
    inherited = parts.join(decided, "component").select("node", "inherited")
    judged = (pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           F.when(F.col("url").contains("://"), _node(F.col("url"))).alias("node"))
              .withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
              .withColumn("found", first_rule(rules)))
    return judged.join(inherited, "node", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit(ALLOW)).alias("verdict"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for all ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)
