"""Join helpers: broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a dimension may have to be broadcast explicitly.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check runs a bounded count (``limit(max_rows + 1)``), so it reads at most
    that many rows.  A larger side is returned unmarked and joins by shuffle;
    adaptive execution may still broadcast it if its shuffled size is small.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
