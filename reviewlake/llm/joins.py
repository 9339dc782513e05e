"""Joining large tables with what may be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.session import reliable_checkpoint

#: Rows of a few short columns that are sent to every task, at most.
BROADCAST_ROWS = 300_000


def sized(rows: DataFrame) -> DataFrame:
    """``rows``, computed once and marked for a broadcast if they are few.
    Otherwise Spark joins them by a shuffle."""
    rows = reliable_checkpoint(rows)
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
