"""Bounded, balanced training samples, chosen by hash."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, per_label: int, columns: list[str]) -> pd.DataFrame:
    """About ``per_label`` rows of each label value, without repeated texts, on the driver.

    Rows are taken by a hash of their text, so a rerun takes the same ones and
    copies of one text are taken or left together.  The labels are counted
    first; a label with fewer rows gives all it has.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return pd.DataFrame(columns=columns)
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, F.lit(per_label / count)).otherwise(share)
    place = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 20)) / F.lit(1 << 20)
    taken = rows.where(place < share).groupBy("text").agg(*[F.min(c).alias(c) for c in columns if c != "text"])
    return taken.toPandas()[columns].sort_values("text", ignore_index=True)


def sampled_ids(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """``(doc_id, label)``: one document for about ``per_label`` different texts of each label value.

    ``rows`` holds doc_id, the hash of the text and the label; no text is read."""
    texts = rows.groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.min(label).alias(label))
    counts = {r[label]: r["count"] for r in texts.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, count in counts.items():
        share = F.when(F.col(label) == value, F.lit(per_label / count)).otherwise(share)
    return texts.where(F.pmod(F.xxhash64("hash", F.lit(7)), F.lit(1 << 20)) / F.lit(1 << 20) < share).select("doc_id", label)
