"""Clickstream operators on small invented rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import types as T

from lakemart.operators import web

COLS = [
    ("action_id", T.LongType()),
    ("site_id", T.IntegerType()),
    ("visitor_id", T.StringType()),
    ("visit_id", T.StringType()),
    ("visit_day", T.DateType()),
    ("visitor_type", T.StringType()),
    ("visit_actions", T.IntegerType()),
    ("visit_conversions", T.IntegerType()),
    ("visit_seconds", T.DoubleType()),
    ("referrer_type", T.StringType()),
    ("referrer_name", T.StringType()),
    ("campaign_id", T.StringType()),
    ("campaign_name", T.StringType()),
    ("event_kind", T.StringType()),
    ("goal_name", T.StringType()),
    ("url", T.StringType()),
    ("page_title", T.StringType()),
    ("page_position", T.IntegerType()),
    ("seconds_spent", T.IntegerType()),
    ("seconds_label", T.StringType()),
    ("content_type", T.StringType()),
    ("content_category", T.StringType()),
    ("content_tag", T.StringType()),
    ("programme", T.StringType()),
    ("action_ts", T.TimestampType()),
    ("load_ts", T.TimestampType()),
]
SCHEMA = T.StructType([T.StructField(n, t) for n, t in COLS])
PUB = "https://www.civic-lender.example/"
DAY = dt.date(2025, 3, 4)
TS = dt.datetime(2025, 3, 4, 10, 0, 0)


def row(i, **kw):
    base = dict(
        action_id=i,
        site_id=1,
        visitor_id="v1",
        visit_id="1",
        visit_day=DAY,
        visitor_type="new",
        visit_actions=2,
        visit_conversions=0,
        visit_seconds=30.0,
        referrer_type="direct",
        referrer_name="Direct Entry",
        campaign_id=None,
        campaign_name=None,
        event_kind="action",
        goal_name=None,
        url=PUB + "news/x-1",
        page_title="T",
        page_position=1,
        seconds_spent=10,
        seconds_label="0 min 10s",
        content_type=None,
        content_category=None,
        content_tag=None,
        programme=None,
        action_ts=TS,
        load_ts=TS,
    )
    base.update(kw)
    return tuple(base[n] for n, _ in COLS)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_visitor_totals_span_all_visits(spark):
    rows = [
        row(1, visit_id="1", seconds_spent=42),
        row(2, visit_id="2", seconds_spent=10),
        row(3, visit_id="3", seconds_spent=100),
    ]
    out = {r["visit_id"]: r for r in web.visit_summary(frame(spark, rows)).collect()}
    assert {r["visitor_rows"] for r in out.values()} == {3}
    assert {r["visitor_seconds"] for r in out.values()} == {152}
    assert all(r["qualified"] == 1 for r in out.values())


def test_visits_of_one_visitor_are_joined_in_several_parts(spark):
    rows = [row(i, visitor_id="robot", visit_id=str(i), seconds_spent=1) for i in range(500)]
    rows += [row(900, visitor_id="b", visit_id=None), row(901, visitor_id=None, visit_id="x")]
    summary = web.visit_summary(frame(spark, rows))
    assert Counter((r["visitor_id"], r["visitor_rows"]) for r in summary.collect()) == {("robot", 500): 500, ("b", 1): 1}
    for mart in (summary, web.visit_kpis(frame(spark, rows))):
        join = next(line for line in mart._jdf.queryExecution().toString().splitlines() if "Join " in line and "_part" in line)
        assert "visitor_id" in join


def test_page_visits_and_visitors_are_counted_apart(spark):
    page = {"url": web.DEFAULT_SITE.public_prefix + "a", "seconds_spent": 3}
    pairs = [("v1", "a"), ("v1", "b"), ("v2", "a"), ("v2", "a"), (None, "a"), ("v3", None)]
    rows = [row(i, visit_id=visit, visitor_id=visitor, **page) for i, (visit, visitor) in enumerate(pairs)]
    (found,) = web.page_mart(frame(spark, rows)).collect()
    assert (found["views"], found["visits"], found["visitors"], found["avg_seconds"]) == (6, 4, 3, 3.0)


def test_null_label_counts_zero_seconds(spark):
    out = web.visit_summary(frame(spark, [row(1, seconds_spent=10, seconds_label=None)])).collect()[0]
    assert out["visitor_seconds"] == 0
    assert out["seconds_spent"] == 10
    assert out["qualified"] == 0


@pytest.mark.parametrize("total,qualified", [(60, 0), (61, 1)])
def test_qualified_threshold_is_strict(spark, total, qualified):
    out = web.visit_summary(frame(spark, [row(1, seconds_spent=total)])).collect()[0]
    assert out["qualified"] == qualified


def test_allocated_duration_divides_by_visitor_rows(spark):
    rows = [row(i, visit_id=str(i), visit_seconds=63.0, seconds_spent=30) for i in range(1, 4)]
    out = web.visit_summary(frame(spark, rows)).collect()
    assert {r["allocated_duration"] for r in out} == {21.0}
    assert {r["qualified"] for r in out} == {1}


def test_goals_split_into_leads_and_other(spark):
    rows = [
        row(1, event_kind="goal", goal_name="contact_request"),
        row(2, event_kind="goal", goal_name="Contact_Request"),
        row(3, event_kind="goal", goal_name=None),
        row(4, event_kind="Action"),
    ]
    out = web.visit_summary(frame(spark, rows)).collect()[0]
    assert (out["leads"], out["other_goals"], out["views"]) == (1, 1, 0)


def test_goal_on_client_url_is_other_area(spark):
    rows = [row(1, event_kind="goal", url="https://my.civic-lender.example/x"), row(2, url="https://my.civic-lender.example/y")]
    out = frame(spark, rows).select("action_id", web.view_site_area().alias("a")).collect()
    assert {r["action_id"]: r["a"] for r in out} == {1: "other", 2: "client"}


def test_page_kpis_distinct_counts(spark):
    rows = [
        row(1, visit_id="1", visit_actions=1, seconds_spent=30, page_position=1),
        row(2, visit_id="2", visit_actions=1, seconds_spent=45, page_position=3),
    ]
    out = web.page_mart(frame(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["bounced_visits"], r["visits"], r["visitors"], r["avg_seconds"], r["entry_visits"]) == (2, 2, 1, 37.5, 1)


@pytest.mark.parametrize(
    "name,campaign,expected",
    [
        ("Campaigns", "ACS_1", "email campaign"),
        ("Campaigns", "newsletter_5", "other"),
        ("Campaigns", None, "other"),
        ("Campaigns", "spring", "other campaign"),
        ("Search Engines", None, "organic search"),
        (None, None, "other"),
    ],
)
def test_channel(spark, name, campaign, expected):
    out = frame(spark, [row(1, referrer_name=name, campaign_name=campaign)]).select(web.traffic_channel().alias("c"))
    assert out.collect()[0]["c"] == expected


def test_service_usage_keeps_both_branches_and_repeats(spark):
    rows = [
        row(1, url=PUB + "services/water-001", content_type="offer", page_title="  Water  "),
        row(1, url=PUB + "services/water-001", content_type="offer", page_title="  Water  "),
    ]
    out = web.service_usage(frame(spark, rows)).collect()
    assert sorted((r["service_category"], r["service_name"]) for r in out) == [
        ("digital service", "water"),
        ("digital service", "water"),
        ("offer", "Water"),
        ("offer", "Water"),
    ]


def test_dedupe_keeps_earliest_load(spark):
    late = TS + dt.timedelta(days=2)
    rows = [row(1, load_ts=late, page_title="b"), row(1, load_ts=TS, page_title="a"), row(2)]
    out = {r["action_id"]: r for r in web.dedupe_actions(frame(spark, rows)).collect()}
    assert len(out) == 2 and out[1]["page_title"] == "a"


@pytest.mark.parametrize("copy_day", [DAY, DAY + dt.timedelta(days=1), None])
def test_dedupe_by_day_gives_the_rows_of_the_general_rule(spark, copy_day):
    late = TS + dt.timedelta(days=2)
    rows = [row(i, visit_day=DAY + dt.timedelta(days=i % 3)) for i in range(2, 40)]
    rows += [row(1, load_ts=late, page_title="b", visit_day=copy_day), row(1, load_ts=TS, page_title="a")]
    found = web.dedupe_days(frame(spark, rows), rows_per_part=5)
    assert found.columns == [name for name, _ in COLS]
    assert sorted(found.collect()) == sorted(web.dedupe_actions(frame(spark, rows)).collect())


def test_marts_count_repeated_deliveries_once_and_keep_rows_in_place(spark):
    rows = [row(i, visit_id=str(i % 4), url=PUB + "a", seconds_spent=7) for i in range(12)]
    for mart, keys in ((web.visit_kpis, {"visitor_id, _part", "visitor_id"}), (web.page_mart, {"visit_day, url"})):
        once, twice = (mart(frame(spark, r)) for r in (rows, rows + rows))
        assert sorted(twice.collect()) == sorted(once.collect())
        plan = re.sub(r"#\d+", "", twice._jdf.queryExecution().executedPlan().toString())
        assert set(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)) == keys


def test_quality_report_counts(spark):
    late = TS + dt.timedelta(hours=25)
    rows = [row(1), row(1), row(2, load_ts=late), row(3, event_kind=None), row(4, event_kind="Action"), row(5, url=None)]
    r = web.quality_report(frame(spark, rows)).collect()[0]
    assert (r["rows"], r["repeated"], r["late"], r["null_kind"], r["unknown_kind"], r["null_url_views"]) == (6, 1, 1, 1, 1, 1)


def test_visit_kpis_take_caller_rules(spark):
    from lakemart.functions.rules import Test, rule

    rows = [
        row(1, url=PUB + "regions/energy-002/", content_tag="green_growth"),
        row(2, url=PUB + "offers/x-1", content_type="offer"),
        row(3, event_kind="goal", goal_name="contact_request"),
    ]
    default = {r["region"] for r in web.visit_kpis(frame(spark, rows)).collect()}
    assert default == {"energy", "national"}
    rules = web.VisitRules(
        region=(rule(Test("url", prefix=PUB + "regions/"), label="regional office"),),
        region_default="head office",
        offer=(rule(Test("content_type", equals="offer")),),
        exposure=(rule(Test("content_tag", equals="green_growth")),),
    )
    out = web.visit_kpis(frame(spark, rows), rules=rules).collect()
    assert {r["region"] for r in out} == {"regional office", "head office"}
    assert sum(r["offer_views"] for r in out) == 1
    assert sum(r["exposed_visits"] for r in out) == 1
    assert sum(r["leads"] for r in out) == 1 and sum(r["goal_contact_request"] for r in out) == 1
