"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A broadcast hint for a side whose row count is checked to be under ``max_rows``.

    Meant for tables that grow with releases or model versions, not with traffic (for
    example deployment intervals or scaler arrays). Beyond the limit no hint is given,
    and the join stays a shuffle join, which adaptive execution can still split when a
    key is skewed.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
