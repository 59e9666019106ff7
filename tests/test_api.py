"""The paged analytics source over a folder of invented pages."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from lakemart.sources import analytics_api as src
from lakemart.state.switched import StateTable


def _pages(root, site, day, records):
    folder = os.path.join(root, "visits", f"site={site}", f"day={day}")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        for r in records:
            fh.write(json.dumps(r) + "\n")
    return folder


def test_pages_until_short_page_and_errors(spark, tmp_root):
    # site 1 day 1: 4 records, the third of another site; page size 2 -> pages of 2, 2, 0
    _pages(tmp_root, 1, "2025-01-01", [{"idSite": 1, "idVisit": i} for i in (1, 2)] + [{"idSite": 9, "idVisit": 3}, {"idSite": 1, "idVisit": 4}])
    # site 1 day 2: 3 records -> pages of 2 and 1 (short)
    _pages(tmp_root, 1, "2025-01-02", [{"idSite": 1, "idVisit": i} for i in (5, 6, 7)])
    # site 2 day 1: an error reply
    folder = _pages(tmp_root, 2, "2025-01-01", [])
    with open(os.path.join(folder, "error.json"), "w", encoding="utf-8") as fh:
        json.dump({"result": "error", "message": "token expired"}, fh)
    tasks = [(1, "2025-01-01", 0), (1, "2025-01-02", 1), (2, "2025-01-01", 0)]
    rows = src.read_visits(spark, src.FolderFetcher(tmp_root), tasks, page_size=2, partitions=2).collect()
    visits = sorted((r["idSite"], r["day"].isoformat(), r["position"], json.loads(r["visit"])["idVisit"]) for r in rows if r["visit"])
    assert visits == [
        (1, "2025-01-01", 0, 1),
        (1, "2025-01-01", 1, 2),
        (1, "2025-01-01", 3, 4),
        (1, "2025-01-02", 1, 6),
        (1, "2025-01-02", 2, 7),
    ]
    errors = [(r["idSite"], r["error"]) for r in rows if r["error"]]
    assert errors == [(2, "token expired")]
