"""Joins that pick their method from the measured size of one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key side of up to so many rows (two longs each, about 32 MB) is sent to every executor.
BROADCAST_ROWS = 1_000_000


def sized(side: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A join side of short rows, marked for broadcast if a count shows that it is small enough."""
    return F.broadcast(side) if side.count() <= broadcast_rows else side


def keep_matching(rows: DataFrame, keys: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``column`` is among ``keys`` (null matches null), or with ``left_anti`` the others.

    A small ``keys`` is broadcast, so that ``rows`` need no shuffle; a larger one
    is joined by a shuffle, with the same result.
    """
    side = sized(keys.select(F.col(column).alias("_key")))
    return rows.join(side, rows[column].eqNullSafe(side["_key"]), how)
