"""Join helpers that keep broadcasts behind a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables in this domain hold one row per zone or per hour of a study
# period; anything past this many rows is joined with a shuffle instead.
DIMENSION_ROW_LIMIT = 100_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DIMENSION_ROW_LIMIT, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, unless the caller already
    counted ``df`` and passes that count as ``rows``.  A larger input is
    returned unmarked, so the join falls back to a shuffle join that Spark
    (and AQE) size at run time.
    """
    n = df.limit(max_rows + 1).count() if rows is None else rows
    return F.broadcast(df) if n <= max_rows else df
