"""What held at a moment: as-of values and periods along each key's timeline.

A busy key, such as a robot visitor, may hold a large share of all rows.  Its
timeline is therefore cut into slices that different tasks work on.  Each slice
is summed up in one row, and only these rows, whose number depends on the time
that passed, meet in one task per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = dt.timedelta(hours=1)


def _slice_of(at: str, width: dt.timedelta) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(int(width.total_seconds() * 1_000_000))).cast("long")


def greatest_so_far(rows: DataFrame, key: str, at: str, value: Column, name: str, width: dt.timedelta = HOUR) -> DataFrame:
    """Add ``name``: the greatest ``value`` among the key's rows up to each row's time, equal times included.

    Null values don't count.  With a value that starts with a time, this is the
    latest row of a kind as of each row.  Rows need a time; a null key is a key of
    its own."""
    cut = rows.withColumn("_value", value).withColumn("_slice", _slice_of(at, width))
    own = Window.partitionBy(key, "_slice").orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    slices = cut.groupBy(F.col(key).alias("_key"), F.col("_slice").alias("_from")).agg(F.max("_value").alias("_most"))
    slices = slices.select("_key", "_from", F.max("_most").over(earlier).alias("_before"))
    seen = cut.withColumn("_within", F.max("_value").over(own))
    joined = seen.join(slices, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_slice") == F.col("_from")))
    return joined.select(*rows.columns, F.greatest("_within", "_before").alias(name))


def periods(moments: DataFrame, key: str, at: str, state: str, width: dt.timedelta = 24 * HOUR) -> DataFrame:
    """``(key, state, valid_from, valid_to)``: unbroken periods of one state.

    ``moments`` has one row per key and moment with the state from then on.
    Neighbouring moments of equal state are one period; the last one is open."""

    def starts(rows: DataFrame, *within: str) -> DataFrame:
        """Rows whose state differs from the one before."""
        order = Window.partitionBy(key, *within).orderBy(at)
        before = F.lag(F.struct(state)).over(order)
        return rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(state))).drop("_before")

    # first within each slice, so that little is left of a busy key for the second step
    begun = starts(starts(moments.select(key, at, state).withColumn("_slice", _slice_of(at, width)), "_slice"))
    end = F.lead(at).over(Window.partitionBy(key).orderBy(at))
    return begun.select(key, state, F.col(at).alias("valid_from"), end.alias("valid_to"))
