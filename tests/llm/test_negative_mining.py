"""Hard negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm.negative_mining import mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, anchor string"


def _rows() -> list[tuple]:
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + r.normal(size=12) * 0.8).round(1).tolist(), int(r.integers(0, 4))) for i in range(500)]
    rows += [(i + 600, rows[i][1], rows[i + 1][2]) for i in range(60)]  # equal vectors, so equal scores
    rows += [(700, None, 1), (701, [0.0] * 12, 1), (702, [None] + [1.0] * 11, 1), (703, [math.nan] * 12, 1), (704, [math.inf] + [1.0] * 11, 2)]
    rows += [(705, rows[5][1], None), (706, [3.0, -2.0], 1), (None, rows[1][1], 2), (707, [], 3), (710, [-v for v in rows[0][1]], 9)]
    return rows


def _brute(rows: list[tuple], every: int, positives: int, negatives: int) -> list[tuple]:
    used = []
    for vec_id, vector, label in rows:
        if vec_id is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used.append((vec_id, [math.floor(256 * float(np.float32(x))) for x in vector] + [0] * (12 - len(vector)), label))
    out = []
    for vec_id, vector, label in (row for row in used if row[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(vector, other, strict=True)), other_id, kind) for other_id, other, kind in used if other_id != vec_id)
        for score, positive, _ in [row for row in scored if row[2] == label][:positives]:
            fits = [(other, -s) for s, other, kind in scored if kind != label and 50 * -score <= 100 * -s <= 95 * -score]
            out += [(vec_id, positive, rank, other, -score, s) for rank, (other, s) in enumerate(fits[:negatives], 1)]
    return out


@pytest.mark.parametrize(("at_once", "step"), [(10_000, 8), (7, 1)])
def test_negatives_match_all_pairs(spark, at_once, step):
    rows = _rows()
    vectors = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        found = mine_negatives(vectors, F.col("vec_id") % 10 == 0, anchors_at_once=at_once, step=step).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == sorted(_brute(rows, 10, 5, 3))


def test_no_rows_and_no_anchors(spark):
    for rows in ([], [(1, [1.0], 2, "", "")]):
        assert mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
