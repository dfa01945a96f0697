"""Size-checked broadcast joins.

A side is broadcast only after a cheap bounded count proves it small; a
larger side is joined with the planner's shuffle join instead, so a table
that turns out to grow never lands whole in every executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows we are willing to ship to every executor for a dimension-sized side.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the side is unexpectedly large; in that case the frame is returned
    unhinted and Spark chooses a shuffle join (and adaptive execution may
    still convert it at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate, which by construction has exactly one row."""
    return F.broadcast(df)
