"""Broadcasting a join side only when its size is checked.

Label dimensions (for example the region names) are tiny in practice, but they are
derived from tables that grow, so their size is measured before they are broadcast.
Beyond the bound the join is left to the planner, which shuffles both sides or, with
adaptive execution, switches to a broadcast once the real size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast without asking the planner.
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df``.

    The check runs one small job that stops counting past the bound.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
