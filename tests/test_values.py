"""Values of jobs that no reference SQL states: feeds against a plain replay, estimates against exact counts."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from lakemart.operators import star
from lakemart.plans import campaigns, daily, files, marts, topics, users, web
from lakemart.sources.files import holds_line_breaks, load_strings
from tests.helpers import bag, duck

ACTIONS = "(SELECT DISTINCT * EXCLUDE (load_ts) FROM site_actions)"
AREA = """CASE WHEN url LIKE 'https://www.civic-lender.example/%' THEN 'public'
  WHEN url LIKE 'https://my.civic-lender.example/%' OR url LIKE 'https://pro.civic-lender.example/%' THEN 'client' ELSE 'other' END"""


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    """Decoded feed messages as (topic, order, record), oldest first."""
    raw, _ = topics.raw_feeds(spark, small_dir)
    rows = raw.where("status = 'ok'").select("topic", "timestamp", "partition", "offset", "value_json").collect()
    return sorted(((r["topic"], (r["timestamp"], r["partition"], r["offset"]), json.loads(r["value_json"])) for r in rows), key=lambda m: m[:2])


def _newest(messages, topic, key, before=dt.datetime.max):
    newest = {}
    for name, order, record in messages:
        if name == topic and order[0] < before:
            old = newest.get(record[key])
            if old is None or (record["version"], order) > (old[1]["version"], old[0]):
                newest[record[key]] = (order, record)
    return {key: record for key, (_, record) in newest.items()}


def test_current_state_and_changes(spark, small_dir, messages):
    now = _newest(messages, "user-feed", "userId")
    state = {r["userId"]: r for r in topics.user_current_state(spark, small_dir).collect()}
    assert {k: (r["version"], r["status"], r["locale"], r["email"], r["n_affiliations"]) for k, r in state.items()} == {
        k: (u["version"], u["status"], u.get("locale"), (u["email"] or {}).get("address"), len(u["affiliations"])) for k, u in now.items()
    }
    old = _newest(messages, "user-feed", "userId", dt.datetime(2025, 4, 1))
    plain = lambda user: {"locale": None, **user}  # the older schema has no locale
    want = {(k, "changed" if k in old else "new", old[k]["version"] if k in old else None, u["version"]) for k, u in now.items() if k not in old or plain(old[k]) != plain(u)}
    assert {tuple(r) for r in topics.detect_changes(spark, small_dir).collect()} == want


def test_organisations_and_their_access_register(spark, small_dir, messages):
    last = {(m["orgId"], m["version"]): m for topic, _, m in messages if topic == "org-feed"}
    found = {(r["orgId"], r["version"]): (r["name"], r["createdOn"]) for r in topics.org_feed_to_curated(spark, small_dir).collect()}
    assert found == {k: (m["name"], dt.date(1970, 1, 1) + dt.timedelta(m["createdOn"])) for k, m in last.items()}

    names = {k: m["name"] for k, m in _newest(messages, "org-feed", "orgId").items()}
    held = {}
    for user_id, user in _newest(messages, "user-feed", "userId").items():
        for a in user["affiliations"] if user["status"] == "ACTIVE" else ():
            roles, scopes = held.setdefault((a["orgId"], user_id), (set(), set()))
            roles |= {a["role"]["label"]} if a["role"] else set()
            scopes |= {p["scope"] for p in a["permissions"]}
    want = {(org, user, names.get(org), ",".join(sorted(r)), ",".join(sorted(s)), "sign" in s) for (org, user), (r, s) in held.items()}
    assert {tuple(r) for r in users.organisation_access_register(spark, small_dir).collect()} == want


def test_every_clean_action_is_published_whole(spark, small_dir):
    sent = [json.loads(r["value"]) for r in files.topic_publish(spark, small_dir).collect()]
    clean = {r["action_id"]: r.asDict() for r in web.clickstream_dedupe(spark, small_dir).collect()}
    assert sorted(m["action_id"] for m in sent) == sorted(clean)
    for message in sent[:200]:
        row = clean[message["action_id"]]
        assert list(message) == list(row)
        assert all((message[c] is None) == (v is None) and (isinstance(v, dt.date) or message[c] == v) for c, v in row.items())


def test_reach_is_exact_for_small_counts_and_close_for_others(spark, small_dir):
    sql = """SELECT operation_id, count(DISTINCT recipient_id), count(DISTINCT message_id) FROM mail_operations
      JOIN (SELECT DISTINCT campaign_id, delivery_id FROM mail_deliveries) ON campaign_id = operation_id JOIN mail_sends USING (delivery_id) GROUP BY 1"""
    exact = {r[0]: r[1:] for r in duck(small_dir, sql)[1]}
    found = {r["operation_id"]: (r["reach"], r["messages"]) for r in campaigns.approx_campaign_reach(spark, small_dir).collect()}
    assert set(found) == set(exact)
    for key, (reach, sent) in exact.items():
        assert found[key][1] == sent and abs(found[key][0] - reach) <= (0.1 * reach if reach >= 100 else 0)


def test_page_times_and_frequent_urls(spark, small_dir):
    views = duck(small_dir, f"SELECT url, seconds_spent, {AREA} FROM {ACTIONS} WHERE event_kind = 'action' AND url IS NOT NULL")[1]
    times, counts = {}, {}
    for url, seconds, area in views:
        counts[area, url] = counts.get((area, url), 0) + 1
        if seconds is not None:
            times.setdefault(url, []).append(seconds)
    rows = web.approx_page_time_quantiles(spark, small_dir).collect()
    assert {r["url"]: r["n"] for r in rows} == {url: len(v) for url, v in times.items()}
    for r in rows:
        own = sorted(times[r["url"]])
        for q, found in ((0.5, r["p50"]), (0.9, r["p90"])):
            rank, slack = math.ceil(q * len(own)), 0 if len(own) <= 100 else max(1, math.floor(0.01 * len(own)))
            assert own[max(rank - slack, 1) - 1] <= found <= own[min(rank + slack, len(own)) - 1]
    top = web.frequent_urls_topk(spark, small_dir).collect()
    for area in {a for a, _ in counts}:
        own = sorted(((-n, url) for (a, url), n in counts.items() if a == area))
        total = -sum(n for n, _ in own)
        listed = [(r["rank"], r["url"], r["views"]) for r in sorted(top, key=lambda r: r["rank"]) if r["site_area"] == area]
        assert [rank for rank, *_ in listed] == list(range(1, min(50, len(own)) + 1))
        last = -own[len(listed) - 1][0]
        assert all(abs(n - counts[area, url]) <= 0.01 * total and counts[area, url] >= last - 0.02 * total for _, url, n in listed)


def test_monthly_visitors_count_each_visitor_once(spark, small_dir):
    sql = f"SELECT strftime(visit_day, '%Y-%m'), {AREA}, count(DISTINCT visitor_id), count(DISTINCT visit_id) FROM site_actions GROUP BY 1, 2"
    exact = {r[:2]: r[2:] for r in duck(small_dir, sql)[1]}
    found = {(r["month"], r["site_area"]): (r["visitors"], r["visits"]) for r in web.approx_monthly_unique_visitors(spark, small_dir).collect()}
    assert set(found) == set(exact)
    assert all(abs(a - b) <= max(1, 0.05 * b) for key in exact for a, b in zip(found[key], exact[key], strict=True))


def test_daily_run_counts_what_it_stored(spark, small_dir):
    audit = daily.lake_daily_run(spark, small_dir).collect()
    stored = {name: spark.table(table.replace(".", "_")).count() for name, table, _ in daily.DAILY_JOBS}
    assert {r["job_name"]: (r["status"], r["row_count"]) for r in audit} == {name: ("ok", n) for name, n in stored.items()}
    assert all(spark.catalog.tableExists(name) for _, name, _ in marts.MARTS[1:6])


def test_time_dimension_and_portfolio(spark):
    period = star.period_of("20250531")
    assert [tuple(r) for r in star.time_dimension(spark, period).collect()] == [("2025_05", period.year, period.month)]
    # made-up companies: one in two regions, one nowhere, one without figures
    fact = spark.createDataFrame([("k1", "1", 10.5, None), ("k2", "2", 4.25, -1.0), ("k3", "3", None, None)], "fact_key string, siren string, avg_revenue double, signed_amount double")
    entity = spark.createDataFrame([("k1", "b", "x"), ("k1", "a", "y"), ("k2", "c", "y"), ("k3", "d", None)], "entity_key string, siret string, sub_category string")
    place = spark.createDataFrame([("k1", "N"), ("k1", "S"), ("k1", "S"), ("k2", None), ("k3", "S")], "entity_key string, region_name string")
    accounts = spark.createDataFrame([("1", "A"), ("1", "A"), ("3", "C")], "siren string, account_state string")
    found = bag(map(tuple, star.portfolio(fact, entity, place, accounts).collect()))
    assert found == bag([
        ("cell", "N", "y", 1, 1, 10.5, 1, None), ("cell", "S", "y", 1, 1, 10.5, 1, None), ("cell", None, "y", 1, 0, 4.25, 1, -1.0), ("cell", "S", None, 1, 0, None, 0, None),
        ("region", "N", None, 1, 1, 10.5, 1, None), ("region", "S", None, 2, 1, 10.5, 1, None), ("region", None, None, 1, 0, 4.25, 1, -1.0),
        ("total", None, None, 3, 1, 14.75, 2, -1.0),
    ])


def test_csv_is_split_unless_a_field_holds_a_line_break(spark, tmp_root):
    for name, value in (("plain", 'say ""hi"", then'), ("broken", "two\nlines")):
        path = f"{tmp_root}/{name}.csv"
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(f'a,b\n1,"{value}"\n2,x\n')
        assert holds_line_breaks(spark, path) == (name == "broken")
        assert {r["b"] for r in load_strings(spark, path).collect()} == {value.replace('""', '"'), "x"}
