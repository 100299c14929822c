"""The prefix map job and its steps, against SQL statements of their results."""

from __future__ import annotations

from importlib import resources

import pytest
from pyspark.sql import functions as F

from georoute.plans import mapping


def sql(name: str) -> str:
    return resources.files("georoute.plans.sql").joinpath(f"{name}.sql").read_text()


def test_sites_serve_themselves(spark, sf_mid):
    rows = mapping.country_assignment(spark, sf_mid).where("iso3 = backend_iso3").collect()
    assert {r.backend for r in rows} >= {"DE", "SE", "CZ", "AU", "HK", "FR", "US", "UK", "EU"}


def test_report_order(spark, sf_mid):
    rows = mapping.assignment_report(spark, sf_mid).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.group_first, r.iso3, r.backend) for r in rows]
    assert keys == sorted(keys)


def test_map_file_round_trip(spark, sf_mid):
    built = mapping.build_prefix_map(spark, sf_mid)
    lines = mapping.prefix_map_lines(spark, sf_mid)
    assert built.count() == lines.count()
    back = lines.select(F.regexp_extract("line", r"^(.*) ([^ ]*)$", 1).alias("network"))
    assert back.exceptAll(built.select("network")).count() == 0
