"""Size-checked broadcasting.

A broadcast side is copied to every executor, so it is only safe when its
size is known. :func:`broadcast_if_small` counts the side first and hints a
broadcast only under a row bound; above it the join stays a shuffle join,
which AQE may still turn into a broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may have. Listings, metadata and per-key summaries
# stay far below this; at a few hundred bytes a row it is well under 1 GiB.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
