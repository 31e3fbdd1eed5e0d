"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, where it survives lost
    executors; Spark removes it with the session's other checkpoints."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(kept: DataFrame, size: int = 32 << 20, rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table for broadcast if it has at most so many ``rows`` and its values take at most
    ``size`` bytes as text; beyond that Spark joins it by key."""
    count, taken = kept.limit(rows + 1).agg(F.count(F.lit(1)), F.sum(F.octet_length(F.struct("*").cast("string")))).first()
    return F.broadcast(kept) if count <= rows and (taken or 0) <= size else kept
