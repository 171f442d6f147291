"""Small-side joins with a size check made before the plan runs.

Adaptive execution can turn a join into a broadcast only after both sides
have been shuffled, so a large side pays its shuffle anyway.  Dimension-like
inputs here (catalog ids, titles, recommendable items) are measured first and
shipped whole to every task only up to a bound in bytes; above it the join
stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 100 << 20
# What a row with a few numbers takes in a broadcast hash table.
ROW_BYTES = 80


def broadcast_bytes(df: DataFrame) -> int:
    """About how large ``df`` is as a broadcast: its rows, plus the bytes of its strings."""
    size = F.lit(ROW_BYTES)
    for name, kind in df.dtypes:
        if kind == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return df.agg(F.sum(size.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast when it takes at most ``max_bytes``."""
    return F.broadcast(df) if broadcast_bytes(df) <= max_bytes else df
