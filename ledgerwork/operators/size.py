"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on the size of a side that may be broadcast to every task.
# Dimension tables below it (rate calendars, the ledger directory, a list of
# report periods) are shipped whole; above it the join shuffles both sides.
MAX_BROADCAST_BYTES = 64 << 20


def small_enough(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when df's rows take at most max_bytes: 8 for each column and row, and the bytes of texts."""
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    row = sum(texts, F.lit(8 * (len(df.columns) + 1)))
    return (df.agg(F.sum(row.cast("bigint"))).first()[0] or 0) <= max_bytes


def checked_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """df marked for broadcast if its size is checked to be within bounds.

    Otherwise df is returned as it is and the join falls back to a shuffle
    (sort-merge) join, which scales with the data.
    """
    return F.broadcast(df) if small_enough(df, max_bytes) else df
