"""E-mail campaign operators.

The campaign graph: operation -> delivery x tracked link -> send log (one
row per tracked link hit of a message) -> message status, and recipients.

Weights.  Each row of the mart carries the weight ``w = 1/n`` where ``n`` is
the number of non-null link labels of the same (delivery, recipient).  The
group keys contain delivery and recipient, so ``w`` is constant in a group
and a "sum of w over matching rows" equals ``matching / n``; it is computed
that way, which is exact and independent of summation order.  With ``n = 0``
the weight is NULL, so a measure is NULL when every row of the group matches
and 0 otherwise.  ``n`` comes from a window over the *aggregated* rows
(bounded by the delivery's link count), never over raw send rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CampaignConfig:
    # Address pattern of staff mailboxes, dropped from the mart.
    staff_pattern: str = "%@staff.civic-lender.example"
    # Operation-name patterns kept in the mart ('_' is any one character).
    operation_patterns: tuple[str, ...] = ("ACS_%", "CMP_%")
    # Click types of opens, clicks and unsubscriptions.
    open_type: int = 1
    click_type: int = 2
    unsubscribe_type: int = 3


DEFAULT_CAMPAIGNS = CampaignConfig()

OPERATION_COLUMNS = ("operation_id", "operation_name", "operation_label", "operation_type", "created_at", "highlight")
DELIVERY_COLUMNS = ("campaign_id", "delivery_id", "tracking_url_id", "link_label", "click_type", "delivery_name")
SEND_COLUMNS = ("delivery_id", "recipient_id", "message_id", "url_id")
RECIPIENT_COLUMNS = ("recipient_id", "email", "job_title", "segment_code", "segment_label", "region_name")

MART_KEYS = (
    "operation_id",
    "operation_name",
    "operation_label",
    "operation_type",
    "created_at",
    "highlight_label",
    "delivery_id",
    "delivery_name",
    "recipient_id",
    "job_title",
    "segment_code",
    "segment_label",
    "region_name",
    "link_label",
    "click_type",
)


def tristate_label(column: str, yes: str = "yes", no: str = "no") -> Column:
    """1 -> yes, 0 -> no, anything else -> NULL."""
    c = F.col(column)
    return F.when(c == 1, F.lit(yes)).when(c == 0, F.lit(no))


def campaign_rows(
    operations: DataFrame,
    deliveries: DataFrame,
    sends: DataFrame,
    statuses: DataFrame,
    recipients: DataFrame,
    cfg: CampaignConfig = DEFAULT_CAMPAIGNS,
) -> DataFrame:
    """Joined and filtered campaign rows (one per send x status row)."""
    ops = operations.select(*OPERATION_COLUMNS)
    # exact repeated rows count once: duplicates are removed over all of a
    # table's columns, before projecting (two hits of one link at different
    # times are two rows)
    dels = deliveries.distinct().select(*DELIVERY_COLUMNS)
    rec = recipients.distinct().select(*RECIPIENT_COLUMNS)
    st = statuses.select("message_id", "failure_reason")
    op_cond = F.col("operation_name").like(cfg.operation_patterns[0])
    for p in cfg.operation_patterns[1:]:
        op_cond = op_cond | F.col("operation_name").like(p)
    ops = ops.where(F.coalesce(op_cond, F.lit(False)))
    # the send log is by far the largest table: other campaigns' sends go before its shuffle
    wanted = dels.join(ops, dels.campaign_id == ops.operation_id, "left_semi").select("delivery_id").distinct()
    snd = sends.join(wanted, "delivery_id", "left_semi").distinct().select(*SEND_COLUMNS)
    rec = rec.where(F.col("email").isNotNull() & ~F.coalesce(F.col("email").like(cfg.staff_pattern), F.lit(False)))
    joined = (
        ops.join(dels, ops.operation_id == dels.campaign_id)
        .join(
            snd,
            (dels.delivery_id == snd.delivery_id) & (dels.tracking_url_id == snd.url_id),
        )
        .drop(snd.delivery_id)
        .join(st, "message_id", "left")
        .join(rec, "recipient_id")
    )
    return joined.select(
        "operation_id",
        "operation_name",
        "operation_label",
        "operation_type",
        "created_at",
        tristate_label("highlight").alias("highlight_label"),
        dels.delivery_id.alias("delivery_id"),
        "delivery_name",
        "recipient_id",
        "job_title",
        "segment_code",
        "segment_label",
        "region_name",
        "link_label",
        "click_type",
        "failure_reason",
    )


def _weighted(count_col: str, rows_col: str = "_rows") -> Column:
    """matching / n, with the NULL rules of a sum of NULL weights when n = 0."""
    n = F.col("_n")
    k = F.col(count_col)
    return (
        F.when(n > 0, k.cast("double") / n.cast("double"))
        .when(k == F.col(rows_col), F.lit(None).cast("double"))
        .otherwise(F.lit(0.0))
    )


def campaign_kpis(rows: DataFrame, cfg: CampaignConfig = DEFAULT_CAMPAIGNS) -> DataFrame:
    """Weighted targeted, delivered, opened, clicked and unsubscribed volumes."""
    keys = list(MART_KEYS)
    grouped = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("link_label").alias("_labels"),
        F.count(F.when(F.col("failure_reason") == 0, 1)).alias("_delivered"),
        F.count(F.when(F.col("click_type") == cfg.open_type, 1)).alias("_opened"),
        F.count(F.when(F.col("click_type") == cfg.click_type, 1)).alias("_clicked"),
        F.count(F.when(F.col("click_type") == cfg.unsubscribe_type, 1)).alias("_unsub"),
    )
    w = Window.partitionBy("delivery_id", "recipient_id")
    with_n = grouped.withColumn("_n", F.sum("_labels").over(w))
    return with_n.select(
        *keys,
        F.try_divide(F.lit(1.0), F.col("_n").cast("double")).alias("targeted"),
        _weighted("_delivered").alias("delivered"),
        _weighted("_opened").alias("opened"),
        _weighted("_clicked").alias("clicked"),
        _weighted("_unsub").alias("unsubscribed"),
    )


def delivery_summary(
    deliveries: DataFrame,
    sends: DataFrame,
    statuses: DataFrame,
    cfg: CampaignConfig = DEFAULT_CAMPAIGNS,
) -> DataFrame:
    """Per delivery: distinct messages, delivered messages and distinct
    recipients who opened, clicked or unsubscribed (staged exact counts)."""
    dels = deliveries.select("delivery_id", "tracking_url_id", "click_type").distinct()
    snd = sends.select(*SEND_COLUMNS).distinct()
    ok = statuses.where(F.col("failure_reason") == 0).select("message_id").distinct().withColumn("_ok", F.lit(1))
    hits = snd.join(
        dels,
        (snd.delivery_id == dels.delivery_id) & (snd.url_id == dels.tracking_url_id),
        "left",
    ).select(snd.delivery_id, "message_id", "recipient_id", "click_type")
    per_message = (
        hits.select("delivery_id", "message_id")
        .distinct()
        .join(ok, "message_id", "left")
        .groupBy("delivery_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("messages"),
            F.count("_ok").cast("bigint").alias("delivered"),
        )
    )
    per_recipient = (
        hits.groupBy("delivery_id", "recipient_id")
        .agg(
            F.max(F.coalesce(F.col("click_type") == cfg.open_type, F.lit(False)).cast("int")).alias("o"),
            F.max(F.coalesce(F.col("click_type") == cfg.click_type, F.lit(False)).cast("int")).alias("c"),
            F.max(F.coalesce(F.col("click_type") == cfg.unsubscribe_type, F.lit(False)).cast("int")).alias("u"),
        )
        .groupBy("delivery_id")
        .agg(
            F.sum("o").cast("bigint").alias("opened"),
            F.sum("c").cast("bigint").alias("clicked"),
            F.sum("u").cast("bigint").alias("unsubscribed"),
        )
    )
    return per_message.join(per_recipient, "delivery_id").select(
        "delivery_id", "messages", "delivered", "opened", "clicked", "unsubscribed"
    )


def operation_recipients(operations: DataFrame, deliveries: DataFrame, sends: DataFrame) -> DataFrame:
    """(operation_id, recipient_id, message_id) of every send, through the
    delivery's operation.  Deliveries are reduced to (delivery, operation)
    first, so a delivery's many links do not multiply the sends."""
    dels = deliveries.select("delivery_id", "campaign_id").distinct()
    ops = operations.select("operation_id")
    return (
        sends.select("delivery_id", "recipient_id", "message_id")
        .join(dels, "delivery_id")
        .join(ops, F.col("campaign_id") == F.col("operation_id"))
        .select("operation_id", "recipient_id", "message_id")
    )


def anonymize(df: DataFrame, columns: list[str], salt: str) -> DataFrame:
    """Replace each listed column by the hex SHA-256 of salt || value (UTF-8);
    NULL stays NULL."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.when(F.col(c).isNotNull(), F.sha2(F.concat(F.lit(salt), F.col(c)), 256)))
    return out


def suppressed_addresses(recipients: DataFrame, deliveries: DataFrame, sends: DataFrame, statuses: DataFrame) -> DataFrame:
    """Addresses to leave out of the next campaign: someone unsubscribed, or the latest two messages failed.

    An address covers every recipient that any contact record gives it, whatever its
    case and surrounding spaces.  A message failed if it has an outcome but was never
    delivered; messages without an outcome are ignored."""
    address = F.lower(F.trim("email"))
    contacts = recipients.select(address.alias("address"), "recipient_id").where("address != ''").distinct()
    links = deliveries.where(F.col("click_type") == 3).select("delivery_id", F.col("tracking_url_id").alias("url_id")).distinct()
    hits = sends.join(links.withColumn("_leaves", F.lit(True)), ["delivery_id", "url_id"], "left")
    messages = hits.groupBy("recipient_id", "message_id").agg(
        F.min("logged_at").alias("at"), F.min(F.when(F.col("_leaves"), F.col("logged_at"))).alias("unsubscribed_at")
    )
    messages = messages.join(contacts, "recipient_id").groupBy("address", "message_id").agg(F.min("at").alias("at"), F.min("unsubscribed_at").alias("unsubscribed_at"))
    outcomes = statuses.where(F.col("failure_reason").isNotNull()).groupBy("message_id").agg((F.min(F.abs("failure_reason")) > 0).alias("failed"))
    latest = Window.partitionBy("address").orderBy(F.desc("at"), F.desc("message_id"))
    last_two = messages.join(outcomes, "message_id").withColumn("_place", F.row_number().over(latest)).where(F.col("_place") <= 2)
    failing = last_two.groupBy("address").agg(F.count_if("failed").alias("_failed")).where(F.col("_failed") == 2).select("address", F.lit(True).alias("failing"))
    left = messages.groupBy("address").agg(F.min("unsubscribed_at").alias("unsubscribed_at")).where(F.col("unsubscribed_at").isNotNull())
    covered = contacts.groupBy("address").agg(F.count(F.lit(1)).alias("recipients"))
    found = left.join(failing, "address", "full").join(covered, "address")
    return found.select("address", "unsubscribed_at", F.coalesce("failing", F.lit(False)).alias("failing"), "recipients")
