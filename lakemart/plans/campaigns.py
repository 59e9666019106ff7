"""E-mail campaign jobs over the five campaign tables of the raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import approx, campaigns
from lakemart.plans.common import run_table_job
from lakemart.session import read_input


def _inputs(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    names = ("mail_operations", "mail_deliveries", "mail_sends", "mail_statuses", "mail_recipients")
    return {n: read_input(spark, source_dir, n) for n in names}


def campaign_mart(
    spark: SparkSession, source_dir: str, cfg: campaigns.CampaignConfig = campaigns.DEFAULT_CAMPAIGNS
) -> DataFrame:
    """Weighted e-mail KPIs per operation, delivery, recipient and link."""

    def build() -> DataFrame:
        t = _inputs(spark, source_dir)
        rows = campaigns.campaign_rows(
            t["mail_operations"], t["mail_deliveries"], t["mail_sends"], t["mail_statuses"], t["mail_recipients"], cfg
        )
        return campaigns.campaign_kpis(rows, cfg)

    return run_table_job(spark, "campaign_mart", "campaign_mart", build)


def campaign_delivery_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery: messages, delivered messages, openers, clickers, unsubscribers."""
    t = _inputs(spark, source_dir)
    return campaigns.delivery_summary(t["mail_deliveries"], t["mail_sends"], t["mail_statuses"])


def mailing_suppression_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mail addresses the next campaign must leave out; replaces the suppression table."""

    def build() -> DataFrame:
        t = _inputs(spark, source_dir)
        return campaigns.suppressed_addresses(t["mail_recipients"], t["mail_deliveries"], t["mail_sends"], t["mail_statuses"])

    return run_table_job(spark, "mailing_suppression_list", "mailing_suppression", build)


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct recipients and exact distinct messages per operation.

    Exact distinct messages are staged: distinct (operation, message) pairs
    are counted per operation, while the reach comes from HLL sketches.
    """
    t = _inputs(spark, source_dir)
    pairs = campaigns.operation_recipients(t["mail_operations"], t["mail_deliveries"], t["mail_sends"])
    reach = pairs.groupBy("operation_id").agg(approx.approx_distinct("recipient_id").alias("reach"))
    messages = (
        pairs.select("operation_id", "message_id")
        .distinct()
        .groupBy("operation_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("messages"))
    )
    return reach.join(messages, "operation_id").select("operation_id", "reach", "messages")


def anonymize_columns(spark: SparkSession, source_dir: str, salt: str = "lake-salt-01") -> DataFrame:
    """Recipients with e-mail addresses replaced by a salted SHA-256 digest."""
    rec = read_input(spark, source_dir, "mail_recipients")
    return campaigns.anonymize(rec, ["email"], salt)
