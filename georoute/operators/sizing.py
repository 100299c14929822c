"""Broadcast a join side only when its measured size is within a bound.

The side is materialized once as a reliable checkpoint under the session's shared
folder, so measuring it costs one pass and the join then reads the stored rows
instead of recomputing them. Beyond the bound the checkpointed side is returned as
is, and the planner shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from georoute.session import ensure_checkpoint_dir


def measured_broadcast(df: DataFrame, weight: Column, limit: int, beyond: str | None = None) -> DataFrame:
    """``df`` materialized, marked for broadcast when the sum of ``weight`` over its rows
    (rows, bytes or array entries, as the caller counts them) is at most ``limit``. A larger
    one gets the join hint ``beyond``, if given."""
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    total = stored.agg(F.sum(weight).alias("w")).first()["w"] or 0
    if total <= limit:
        return F.broadcast(stored)
    return stored.hint(beyond) if beyond else stored
