"""Join helpers.

A broadcast join ships the small side to every task; that is only safe
when the small side has a known bound. :func:`broadcast_if_small` measures
it first and falls back to the planner's own choice (a shuffled join,
which AQE may still turn into a broadcast at run time) above the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when
    the table is large.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
