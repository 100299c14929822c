"""Rows named by id and text, so that dropping one never takes another with the same id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def named(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` where ``doc_id`` is a struct of the id and a ``digest`` of the text."""
    return docs.select(F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("doc_id"), "text")


def without(docs: DataFrame, lost: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``lost`` names by ``doc_id`` and ``digest``. Rows without
    an id stay."""
    gone = lost.select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    return docs.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_digest")), "left_anti")
