"""Web-traffic jobs: clickstream table -> marts, each written and audited.

Every job takes ``(spark, source_dir)``: the folder holding the raw
``site_actions`` table.  Mart tables go to the lake's curated zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.operators import approx, web
from lakemart.operators.attribution import attribute_leads
from lakemart.operators.relational import union_aligned
from lakemart.plans.common import run_table_job
from lakemart.session import read_input


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "site_actions")


def clean_actions(
    spark: SparkSession,
    source_dir: str,
    columns: tuple[str, ...] | None = None,
    clean: DataFrame | None = None,
) -> DataFrame:
    """One row per action: with ``columns``, only those (exact repeats
    removed); without, every column under the full tie-break rule.  A
    ``clean`` table already deduplicated (see :func:`clickstream_dedupe`) is
    only projected, so several marts share one deduplication."""
    if clean is not None:
        return clean.select("action_id", *[c for c in (columns or clean.columns) if c != "action_id"])
    if columns is None:
        return web.dedupe_actions(_actions(spark, source_dir))
    return web.distinct_actions(_actions(spark, source_dir), columns)


def clickstream_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean clickstream partitioned by visit_day."""
    return run_table_job(
        spark,
        "clickstream_dedupe",
        "site_actions_clean",
        lambda: web.dedupe_days(_actions(spark, source_dir)),
        zone="work",
        partition_by=["visit_day"],
        rebalance=False,
    ).select(*_actions(spark, source_dir).columns)


def visit_summary(
    spark: SparkSession,
    source_dir: str,
    cfg: web.SiteConfig = web.DEFAULT_SITE,
    clean: DataFrame | None = None,
) -> DataFrame:
    """One row per visit with visitor-wide totals; overwrites the visit summary mart."""
    return run_table_job(
        spark,
        "visit_summary",
        "visit_summary",
        lambda: web.visit_summary(clean_actions(spark, source_dir, web.SUMMARY_COLUMNS, clean), cfg),
    )


def visit_mart(
    spark: SparkSession,
    source_dir: str,
    cfg: web.SiteConfig = web.DEFAULT_SITE,
    rules: web.VisitRules | None = None,
) -> DataFrame:
    """The visit KPI mart: 17 measures over 13 keys, with the caller's rule sets."""
    return run_table_job(
        spark,
        "visit_mart",
        "visit_mart",
        lambda: web.visit_kpis(_actions(spark, source_dir), cfg, rules),
    )


def page_mart(
    spark: SparkSession,
    source_dir: str,
    cfg: web.SiteConfig = web.DEFAULT_SITE,
    clean: DataFrame | None = None,
) -> DataFrame:
    """Daily page KPIs by channel on the public site."""
    return run_table_job(
        spark,
        "page_mart",
        "page_mart",
        lambda: web.page_mart(_actions(spark, source_dir) if clean is None else clean, cfg),
    )


def service_usage_mart(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Labelled service and offer views, every raw row included."""
    return run_table_job(
        spark, "service_usage_mart", "service_usage", lambda: web.service_usage(_actions(spark, source_dir), cfg)
    )


def service_usage_trend_of(history: DataFrame, current: DataFrame) -> DataFrame:
    """Monthly use of each service over a backfilled history and the current mart together.

    The history may have an older layout; a column that doesn't fit the mart's type is an error."""
    return web.usage_trend(union_aligned(current, history))


def visitor_profile(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Per-visitor engagement profile over all history."""
    return web.visitor_profile(clean_actions(spark, source_dir, web.PROFILE_COLUMNS), cfg)


def lead_attribution(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Each lead with the search, website, campaign or social visit that brought it, up to 30 days before."""
    return attribute_leads(_actions(spark, source_dir), cfg=cfg)


def clickstream_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily quality report on the raw clickstream, appended to a quality table."""
    return run_table_job(
        spark,
        "clickstream_quality_report",
        "clickstream_quality",
        lambda: web.quality_report(_actions(spark, source_dir)),
        zone="audit",
        mode="append",
    )


def approx_daily_unique_visitors(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Approximate distinct visitors and visits per day and site area (all raw rows)."""
    rows = _actions(spark, source_dir).select("visit_day", web.site_area(cfg).alias("site_area"), "visitor_id", "visit_id")
    return rows.groupBy("visit_day", "site_area").agg(
        approx.approx_distinct("visitor_id").alias("visitors"),
        approx.approx_distinct("visit_id").alias("visits"),
    )


def approx_page_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of time spent per URL, with exact n."""
    views = clean_actions(spark, source_dir, web.VIEW_COLUMNS).where(
        web.is_view() & F.col("url").isNotNull() & F.col("seconds_spent").isNotNull()
    )
    q = views.groupBy("url").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        approx.quantiles("seconds_spent", [0.5, 0.9]).alias("_q"),
    )
    return q.select("url", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def frequent_urls_topk(spark: SparkSession, source_dir: str, k: int = 50, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """The k most viewed URLs per site area, with their view counts."""
    views = clean_actions(spark, source_dir, web.VIEW_COLUMNS).where(web.is_view() & F.col("url").isNotNull())
    counts = views.groupBy(web.site_area(cfg).alias("site_area"), "url").agg(
        F.count(F.lit(1)).cast("bigint").alias("views")
    )
    top = approx.top_k_per_group(counts, "site_area", "url", "views", k)
    return top.select("site_area", F.col("rank").cast("int").alias("rank"), "url", "views")


def daily_visitor_sketches(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Per day and site area, mergeable sketches of visitors and visits (stored
    once, combined later for any period without rescanning the clickstream)."""
    rows = _actions(spark, source_dir).select("visit_day", web.site_area(cfg).alias("site_area"), "visitor_id", "visit_id")
    return rows.groupBy("visit_day", "site_area").agg(
        approx.distinct_sketch("visitor_id").alias("visitor_sketch"),
        approx.distinct_sketch("visit_id").alias("visit_sketch"),
    )


def approx_monthly_unique_visitors(spark: SparkSession, source_dir: str, cfg: web.SiteConfig = web.DEFAULT_SITE) -> DataFrame:
    """Approximate distinct visitors and visits per month and site area, merged
    from the daily sketches (a visitor seen on several days counts once)."""
    daily = run_table_job(
        spark, "daily_visitor_sketches", "daily_visitor_sketches", lambda: daily_visitor_sketches(spark, source_dir, cfg), zone="work"
    )
    return daily.groupBy(F.date_format("visit_day", "yyyy-MM").alias("month"), "site_area").agg(
        approx.merged_estimate("visitor_sketch").alias("visitors"),
        approx.merged_estimate("visit_sketch").alias("visits"),
    )
