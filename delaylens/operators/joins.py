"""Lookup joins against small tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def checked_broadcast(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    Larger tables are returned unmarked and joined by shuffle (or broadcast later by adaptive
    execution if their runtime size turns out small).  The count is one cheap action on a
    lookup table, never on the large side.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    return big.join(checked_broadcast(small, max_rows), on, how)
