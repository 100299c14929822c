"""Small text and hashing expressions shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def dns_name(c: Column | str) -> Column:
    """A DNS name as compared: lower case, trailing dot removed."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"\.\z", ""))


def stamp_value(body: Column | str) -> Column:
    """The whole number in a fetched stamp, surrounding white space removed; null when not
    1 to 18 ASCII digits (empty text, HTML, negative numbers, decimals)."""
    b = F.col(body) if isinstance(body, str) else body
    digits = F.regexp_extract(b, r"^\s*([0-9]{1,18})\s*\z", 1)
    return F.when(digits != "", digits.cast("bigint"))


def hash_slot(key: Column | str) -> Column:
    """Unsigned integer of the first 8 hex digits of the MD5 digest of the key's UTF-8 text."""
    k = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(k.cast("string")), 1, 8), 16, 10).cast("bigint")
