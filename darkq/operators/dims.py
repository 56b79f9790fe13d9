"""Joining small dimension tables with a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  Beyond it
# the join falls back to a shuffle join planned by Spark.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast only if it has at most ``max_rows`` rows.

    The count is one cheap action on a dimension table (fixed reference
    data such as sensors, resolver or popularity lists, location ranges).
    """
    rows = dim.count()
    return F.broadcast(dim) if rows <= max_rows else dim
