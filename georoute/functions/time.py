"""UTC days and hours of instants, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_epoch(seconds: Column | str) -> Column:
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(s / 86_400).cast("int"))


def utc_day(ts: str) -> Column:
    return day_of_epoch(F.unix_seconds(ts))


def utc_hour(ts: str) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
