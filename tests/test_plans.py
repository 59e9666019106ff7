"""Physical-plan checks: no cartesian products or nested-loop joins, no
Python evaluation in the marts, pruned scans and pushed-down filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from lakemart.operators import campaigns, entities, star, web
from lakemart.plans import ingest
from lakemart.plans import web as web_jobs
from lakemart.session import read_input


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _marts(spark, d):
    def t(name):
        return read_input(spark, d, name)

    return {
        "visit_summary": web.visit_summary(web_jobs.clean_actions(spark, d, web.SUMMARY_COLUMNS)),
        "visit_kpis": web.visit_kpis(web_jobs.clean_actions(spark, d, web.KPI_COLUMNS)),
        "page_mart": web.page_mart(web_jobs.clean_actions(spark, d, web.PAGE_COLUMNS)),
        "campaign_mart": campaigns.campaign_kpis(
            campaigns.campaign_rows(
                t("mail_operations"), t("mail_deliveries"), t("mail_sends"), t("mail_statuses"), t("mail_recipients")
            )
        ),
        "entity_mart": entities.resolve_entities(t("establishments"), t("accounts"), t("postal_addresses"), t("departments")),
        "star_mart": star.star_mart(
            star.fact_table(t("establishments"), t("accounts"), star.period_of("20250531")),
            star.entity_dimension(t("establishments"), t("accounts"), star.period_of("20250531")),
            star.location_dimension(
                star.entity_dimension(t("establishments"), t("accounts"), star.period_of("20250531")),
                t("postal_addresses"),
                t("departments"),
                star.period_of("20250531"),
            ),
        ),
    }


@pytest.mark.parametrize(
    "name", ["visit_summary", "visit_kpis", "page_mart", "campaign_mart", "entity_mart", "star_mart"]
)
def test_mart_plans_have_no_products_and_no_python(spark, small_dir, name):
    text = plan_text(_marts(spark, small_dir)[name])
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plan contains {bad}"


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(web.visit_summary(web_jobs.clean_actions(spark, small_dir, web.SUMMARY_COLUMNS)))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert "page_title" not in cols and "content_tag" not in cols and "campaign_name" not in cols


def test_delta_filter_reaches_the_scan(spark, small_dir):
    entry = ingest.ManifestEntry(
        "d", source_table="accounts", ingest_type="delta", reference_column="updated_at", target_table="a"
    )
    df = ingest.read_batch(spark, ingest.catalog_source(spark, small_dir, ["accounts"]), entry, ingest.DELTA_MARK)
    text = plan_text(df)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(updated_at", text)
