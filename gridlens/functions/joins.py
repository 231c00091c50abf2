"""Join helpers: broadcast a side only when its size is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count the driver ships to every executor for a join.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, n_rows: int | None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when ``n_rows`` (counted by the caller) is within ``limit``.

    Otherwise ``df`` is returned as it is: the join shuffles both sides, and
    adaptive execution may still broadcast it once its real size is known.
    """
    return F.broadcast(df) if n_rows is not None and n_rows <= limit else df
