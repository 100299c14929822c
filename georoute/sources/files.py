"""Text file forms the proxy and discovery tools exchange: the prefix map file
(``network backend`` lines) and endpoint records (``code=ipv4=ipv6`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georoute.functions.text import strip


def prefix_map_lines(prefix_rows: DataFrame) -> DataFrame:
    """The map as the proxy reads it: network, one space, backend."""
    return prefix_rows.select(F.concat(F.col("network"), F.lit(" "), F.col("backend")).alias("line"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column text table, no header, no quoting. ``single_file`` asks for one
    output file, which funnels the write through one task; leave it off for big tables."""
    out = lines.coalesce(1) if single_file else lines
    out.write.mode("errorifexists").text(path)


def write_prefix_map(prefix_rows: DataFrame, path: str, single_file: bool = False) -> None:
    write_lines(prefix_map_lines(prefix_rows), path, single_file)


def read_prefix_map(spark: SparkSession, path: str) -> DataFrame:
    """Read a map file: backend after the line's last space, network before it; blank lines
    are skipped. Networks with odd spacing read back unchanged."""
    lines = spark.read.text(path).where(F.trim(F.col("value")) != "")
    network = F.regexp_extract("value", r"^(.*) ([^ ]*)\z", 1)
    backend = F.regexp_extract("value", r"^(.*) ([^ ]*)\z", 2)
    return lines.where(F.col("value").contains(" ")).select(
        network.alias("network"), backend.alias("backend")
    )


def endpoint_lines(endpoints: DataFrame) -> DataFrame:
    """code=ipv4=ipv6 records; a missing address is an empty field."""
    return endpoints.select(
        F.concat_ws(
            "=",
            F.coalesce(F.col("code"), F.lit("")),
            F.coalesce(F.col("ipv4"), F.lit("")),
            F.coalesce(F.col("ipv6"), F.lit("")),
        ).alias("line")
    )


def parse_endpoint_lines(lines: DataFrame) -> DataFrame:
    """Endpoint records as rows: code folded to lower case, empty fields null, extra fields
    ignored, blank lines skipped, repeats removed."""
    fields = F.split(F.col("line"), "=")

    def field(i: int):
        return F.nullif(F.get(fields, i), F.lit(""))

    return (
        lines.where(strip("line") != "")
        .select(
            F.lower(field(0)).alias("code"),
            field(1).alias("ipv4"),
            field(2).alias("ipv6"),
        )
        .distinct()
    )


def read_endpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read an endpoint record file written by :func:`endpoint_lines`."""
    return parse_endpoint_lines(spark.read.text(path).withColumnRenamed("value", "line"))
