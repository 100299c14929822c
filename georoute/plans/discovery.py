"""Jobs of mirror discovery and pool building: from the mirror list and DNS answers to
endpoint records, and from endpoint records to weighted pool members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.config import DEFAULT_CODE_RENAMES, DEFAULT_SKIP_CODES, PoolConfig
from georoute.functions.text import dns_name
from georoute.operators import mirrors, pools
from georoute.session import fresh_dir
from georoute.sources import files, tables


def _hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrors.mirror_hosts(tables.scan_lines(spark, data_dir, "mirror_list"))


def _codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrors.mirror_codes(_hosts(spark, data_dir), DEFAULT_SKIP_CODES, DEFAULT_CODE_RENAMES)


def _dns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "dns_records")


def endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints of the mirrors: code with its last IPv4 and IPv6 answers."""
    return mirrors.mirror_endpoints(_codes(spark, data_dir), mirrors.last_dns_answer(_dns(spark, data_dir)))


def discover_mirror_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole discovery: mirror list to code=ipv4=ipv6 records, written as a text file."""
    found = endpoints(spark, data_dir)
    out = fresh_dir(spark, "endpoints")
    files.write_lines(files.endpoint_lines(found), f"{out}/endpoints", single_file=True)
    return found


def scan_mirror_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _hosts(spark, data_dir)


def mirror_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _codes(spark, data_dir)


def last_dns_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrors.last_dns_answer(_dns(spark, data_dir))


def cname_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return mirrors.cname_chains(_dns(spark, data_dir))


def resolve_alias_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoints whose host-name answers are resolved through the named hosts."""
    codes = _codes(spark, data_dir)
    hosts = codes.select(dns_name("host").alias("name"))
    return mirrors.mirror_endpoints(codes, mirrors.resolved_addresses(_dns(spark, data_dir), hosts))


def write_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The discovered endpoints as code=ipv4=ipv6 lines, written as a text file."""
    lines = files.endpoint_lines(endpoints(spark, data_dir))
    out = fresh_dir(spark, "endpoint-lines")
    files.write_lines(lines, f"{out}/endpoints", single_file=True)
    return spark.read.text(f"{out}/endpoints").withColumnRenamed("value", "line")


def scan_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.parse_endpoint_lines(tables.scan_lines(spark, data_dir, "endpoint_lines"))


def dual_stack_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pools.dual_stack_servers(scan_endpoints(spark, data_dir))


def pool_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return pools.pool_weights(scan_endpoints(spark, data_dir))


def members(spark: SparkSession, data_dir: str, cfg: PoolConfig = PoolConfig()) -> DataFrame:
    return pools.pool_members(scan_endpoints(spark, data_dir), cfg)


def build_pool_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole pool job: endpoint records to every pool's members, written as a table."""
    out = fresh_dir(spark, "pool-members")
    members(spark, data_dir).write.parquet(f"{out}/members")
    return spark.read.parquet(f"{out}/members")


def weight_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return pools.weight_ranges(members(spark, data_dir))


def probe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return pools.probe_targets(members(spark, data_dir))
