"""Approximate aggregates for dashboards.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a sketch
  holds its items exactly while they are few, so small groups come out
  exact, and large groups stay within about 1% (lgK = 14).  Sketches combine
  map-side, so a huge group never needs its values in one place.
* Quantiles use ``percentile_approx`` with a high accuracy: rank error is
  below ``n / accuracy`` and small groups (n below the accuracy) are exact.
* Top-k per group counts exactly, then keeps the k best per group with a
  ``row_number`` filter, which Spark evaluates as a partial per-partition
  limit before the shuffle (``WindowGroupLimit``), so only k rows per map
  partition and group are moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SKETCH_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(column: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct count (double) of a column, through an HLL sketch."""
    c = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def distinct_sketch(column: str | Column, lg_k: int = SKETCH_LG_K) -> Column:
    """A mergeable HLL sketch of a column (for storing daily partials)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_agg(c, lg_k)


def merged_estimate(sketch_column: str) -> Column:
    """Estimate over several stored sketches (e.g. a month of daily sketches)."""
    return F.hll_sketch_estimate(F.hll_union_agg(F.col(sketch_column), True)).cast("double")


def quantiles(column: str, probs: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Approximate quantiles as an array, one per probability."""
    return F.percentile_approx(F.col(column), list(probs), accuracy)


def top_k_per_group(
    counts: DataFrame,
    group: str,
    item: str,
    score: str,
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the ``k`` highest ``score`` rows per ``group`` (ties by ``item``)."""
    w = Window.partitionBy(group).orderBy(F.col(score).desc(), F.col(item).asc())
    return counts.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
