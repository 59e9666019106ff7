"""Which visit brought a lead: last-touch attribution over the clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.operators.timeline import greatest_so_far
from lakemart.operators.web import DEFAULT_SITE, SiteConfig, is_lead

DIRECT = "direct"


def attribute_leads(actions: DataFrame, days: int = 30, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Each lead with the visitor's latest referred visit that began within ``days`` before it.

    A visit is referred if its first action came from anywhere but a direct entry.
    Rows that share an action id count once.  Of visits that began at the same
    moment, the larger id counts.  A lead without such a visit has nulls."""
    leads = actions.where(is_lead(cfg)).select("action_id", "visitor_id", "goal_name", F.col("action_ts").alias("at")).distinct()
    first = F.min(F.struct("action_ts", "action_id", "referrer_type", "campaign_name")).alias("first")
    visits = actions.groupBy("visitor_id", "visit_id").agg(first).where(F.col("first.referrer_type") != DIRECT)
    visits = visits.select(
        "visitor_id",
        F.col("first.action_ts").alias("at"),
        F.struct("first.action_ts", "visit_id", "first.referrer_type", "first.campaign_name").alias("visit"),
    )
    timeline = leads.unionByName(visits, allowMissingColumns=True)
    latest = greatest_so_far(timeline, "visitor_id", "at", F.col("visit"), "latest").where(F.col("action_id").isNotNull())
    credited = F.when(F.unix_micros("at") - F.unix_micros("latest.action_ts") <= days * 86_400_000_000, F.col("latest"))
    return latest.withColumn("credited", credited).select(
        "action_id",
        "visitor_id",
        "goal_name",
        F.col("at").alias("action_ts"),
        F.col("credited.visit_id").alias("credited_visit_id"),
        "credited.referrer_type",
        "credited.campaign_name",
    )
