"""Campaign weights and tiered entity matching on small invented rows, and
the tiered matcher against a brute-force model on the data set."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakemart.operators import campaigns, entities
from lakemart.session import read_input

TS = dt.datetime(2025, 2, 1)


def _campaign_frames(spark, labels, reasons, clicks):
    ops = spark.createDataFrame(
        [("O1", "ACS_X", "l", "t", TS, 1)],
        "operation_id string, operation_name string, operation_label string, operation_type string, created_at timestamp, highlight int",
    )
    dels = spark.createDataFrame(
        [("O1", 10, i, labels[i], clicks[i], "d") for i in range(len(labels))],
        "campaign_id string, delivery_id bigint, tracking_url_id bigint, link_label string, click_type int, delivery_name string",
    )
    sends = spark.createDataFrame(
        [(10, "R1", 100 + i, i) for i in range(len(labels))],
        "delivery_id bigint, recipient_id string, message_id bigint, url_id bigint",
    )
    st = spark.createDataFrame([(100 + i, reasons[i]) for i in range(len(labels))], "message_id bigint, failure_reason int")
    rec = spark.createDataFrame(
        # invented recipient address for the test
        [("R1", "someone@example.org", "j", "s", "sl", "r")],
        "recipient_id string, email string, job_title string, segment_code string, segment_label string, region_name string",
    )
    return ops, dels, sends, st, rec


def test_weights_with_three_labels(spark):
    f = _campaign_frames(spark, ["a", "b", "c"], [0, 1, 0], [1, 1, 2])
    rows = campaigns.campaign_kpis(campaigns.campaign_rows(*f)).collect()
    assert len(rows) == 3
    assert all(abs(r["targeted"] - 1 / 3) < 1e-12 for r in rows)
    by_label = {r["link_label"]: r for r in rows}
    assert by_label["a"]["delivered"] == pytest.approx(1 / 3) and by_label["b"]["delivered"] == 0.0
    assert sum(r["opened"] for r in rows) == pytest.approx(2 / 3)


def test_zero_labels_give_null_weights(spark):
    f = _campaign_frames(spark, [None], [0], [1])
    r = campaigns.campaign_kpis(campaigns.campaign_rows(*f)).collect()[0]
    assert r["targeted"] is None and r["delivered"] is None and r["opened"] is None and r["clicked"] == 0.0


def test_staff_and_other_operations_are_dropped(spark):
    ops, dels, sends, st, rec = _campaign_frames(spark, ["a"], [0], [1])
    # invented staff address for the test
    staff = spark.createDataFrame([("R1", "x@staff.civic-lender.example", "j", "s", "sl", "r")], rec.schema)
    assert campaigns.campaign_rows(ops, dels, sends, st, staff).count() == 0
    for name, kept in (("ACS", 0), ("NEWS_1", 0), ("acs_1", 0), ("ACSX", 1), ("CMP_9", 1)):
        other = spark.createDataFrame([("O1", name, "l", "t", TS, 1)], ops.schema)
        assert campaigns.campaign_rows(other, dels, sends, st, rec).count() == kept, name


EST = "siret string, siren string, legal_name string, sub_category string, admin_state string, is_group_head boolean, in_scope string, is_head_office boolean"
ACC = "account_code string, siren string, siret string, account_state string, updated_at timestamp"


def test_every_tier_is_found(spark):
    est = spark.createDataFrame(
        [
            ("S0", "C0", "n", "s", "A", True, "1", True),
            ("S1", "C1", "n", "s", "A", None, "1", True),
            ("S3", "C3", "n", "s", "A", False, "1", True),
            ("S3b", "C3", "n", "s", "A", False, "0", False),
            ("S4", "C4", "n", "s", "A", False, "1", True),
            ("S9", "C9", "n", "s", "A", False, "1", True),
        ],
        EST,
    )
    acc = spark.createDataFrame(
        [
            ("T0", "C0", "S0", "A", TS),
            ("T0x", "C0", None, "A", TS),
            ("T1", "C1", "S1", "C", TS),
            ("T2", "C3", "S3b", "A", TS),
            ("T3", "C3", None, "A", TS),
            ("T4", "C4", "S4", None, TS),
        ],
        ACC,
    )
    got = {(r["siret"], r["account_code"], r["tier"]) for r in entities.match_candidates(est, acc).collect()}
    assert got == {("S0", "T0", 0), ("S1", "T1", 1), ("S3", "T2", 2), ("S3", "T3", 3), ("S4", "T4", 4)}


def test_latest_address_ties_are_deterministic(spark):
    addr = spark.createDataFrame(
        [("T", "75001", "B", TS), ("T", "69001", "A", TS), ("T", "13001", "C", None)],
        "account_code string, postal_code string, city string, recorded_at timestamp",
    )
    r = entities.latest_address(addr).collect()[0]
    assert (r["postal_code"], r["city"]) == ("69001", "A")


def _brute_force(est_rows, acc_rows):
    """The literal definition: per in-scope establishment, the accounts of the
    first non-empty tier among 0, 1, 3, 4."""
    by_siren = defaultdict(list)
    for a in acc_rows:
        by_siren[a["siren"]].append(a)
    out = set()
    for e in est_rows:
        if e["in_scope"] != "1" or e["siren"] is None:
            continue
        accs = by_siren.get(e["siren"], [])
        tiers = [
            [a for a in accs if a["siret"] == e["siret"] and a["account_state"] == "A"],
            [a for a in accs if a["siret"] == e["siret"] and a["account_state"] not in (None, "A")],
            [a for a in accs if a["account_state"] == "A"],
            accs,
        ]
        for t in tiers:
            if t:
                out |= {(e["siret"], a["account_code"]) for a in t}
                break
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_candidates_match_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no such data set")
    est, acc = read_input(spark, path, "establishments"), read_input(spark, path, "accounts")
    got = {(r["siret"], r["account_code"]) for r in entities.match_candidates(est, acc).collect()}
    assert got == _brute_force(est.collect(), acc.collect())


def test_weights_equal_the_literal_sum_of_inverse_counts(spark, small_dir):
    """The mart's matching / n equals the sum over rows of 1/n (within rounding)."""
    from lakemart.plans import campaigns as jobs
    from tests.helpers import duck

    literal = """
    WITH ops AS (SELECT * FROM mail_operations WHERE operation_name LIKE 'ACS_%' OR operation_name LIKE 'CMP_%'),
    dels AS (SELECT DISTINCT * FROM mail_deliveries), snd AS (SELECT DISTINCT * FROM mail_sends),
    rec AS (SELECT DISTINCT * FROM mail_recipients WHERE email IS NOT NULL AND email NOT LIKE '%@staff.civic-lender.example'),
    j AS (SELECT o.operation_id, d.delivery_id, s.recipient_id, d.link_label, d.click_type, st.failure_reason
          FROM ops o JOIN dels d ON o.operation_id = d.campaign_id
          JOIN snd s ON d.delivery_id = s.delivery_id AND d.tracking_url_id = s.url_id
          LEFT JOIN mail_statuses st ON st.message_id = s.message_id
          JOIN rec r ON r.recipient_id = s.recipient_id),
    w AS (SELECT *, CASE WHEN count(link_label) OVER (PARTITION BY delivery_id, recipient_id) > 0
                    THEN 1.0 / count(link_label) OVER (PARTITION BY delivery_id, recipient_id) END AS w FROM j)
    SELECT delivery_id, recipient_id, sum(CASE WHEN failure_reason = 0 THEN w ELSE 0 END) AS delivered,
           sum(CASE WHEN click_type = 1 THEN w ELSE 0 END) AS opened
    FROM w GROUP BY delivery_id, recipient_id
    """
    _, rows = duck(small_dir, literal)
    expected = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    mart = jobs.campaign_mart(spark, small_dir)
    got = mart.groupBy("delivery_id", "recipient_id").agg(
        F.sum("delivered").alias("d"), F.sum("opened").alias("o")
    ).collect()
    assert len(got) == len(expected)
    for r in got:
        d, o = expected[(r["delivery_id"], r["recipient_id"])]
        for a, b in ((r["d"], d), (r["o"], o)):
            assert (a is None and b is None) or abs(a - b) < 1e-9
