"""Web-traffic operators over a flat clickstream (one row per tracked action).

Input columns follow the lake's clickstream table: ``action_id, site_id,
visitor_id, visit_id, visit_day, visitor_type, visit_actions,
visit_conversions, visit_seconds, referrer_type, referrer_name, campaign_id,
campaign_name, event_kind, goal_name, url, page_title, page_position,
seconds_spent, seconds_label, content_type, content_category, content_tag,
programme, action_ts, load_ts``.

Scale notes.  Visitor-wide totals are *not* computed with a window over raw
rows: one robot visitor can hold a large share of all rows, and a window
partition cannot be split.  Rows are first aggregated per visit (map-side
combine), then per visitor, and the visitor totals are joined back to the
visit rows in parts, so a robot's visits are spread over several tasks
(:func:`with_visitor_totals`).
Exact distinct counts over several columns are computed by staged
aggregation (per visit, per visitor, then per key) instead of ``Expand``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import rules as R
from lakemart.operators.relational import asc, top1_per_key

VIEW = "action"
GOAL = "goal"
KNOWN_EVENT_KINDS = ("action", "goal", "event", "download")


@dataclass(frozen=True)
class SiteConfig:
    """What a site's clickstream means: prefixes, goals and page rules."""

    # URL prefix of the public site, and prefixes of the client areas.
    public_prefix: str = "https://www.civic-lender.example/"
    client_prefixes: tuple[str, ...] = (
        "https://my.civic-lender.example/",
        "https://pro.civic-lender.example/",
    )
    # Exact title of the home page.
    home_title: str = "Home | Civic Lender"
    # Goal names that count as leads; the first is the contact request.
    lead_goals: tuple[str, ...] = (
        "contact_request",
        "account_creation",
        "weekly_news_signup",
        "daily_news_signup",
        "loan_request",
    )
    # Visitor-wide seconds above which a visitor is qualified.
    qualified_seconds: int = 60
    # Content types and tag of editorial (news) pages.
    news_content_types: tuple[str, ...] = ("news", "press_release")
    news_tag: str = "newsletter"
    # Content type of offer pages; a non-null programme also marks an offer.
    offer_content_type: str = "offer"
    # Tags whose pages count a visit as exposed to a campaign theme.
    exposure_tags: tuple[str, ...] = ("green_growth", "smart_city", "social_housing", "territories")
    # Path segments whose first topic word labels the regional office and the segment.
    region_path: str = "regions/"
    segment_path: str = "segments/"
    region_default: str = "national"
    # Service pages: the path marker after which the service's topic word stands.
    service_marker: str = "/services/"
    # Campaign-name prefixes of e-mail campaigns and of newsletters.
    email_campaign_prefixes: tuple[str, ...] = ("ACS", "CMP")
    newsletter_prefix: str = "newsletter"
    # Channel labels by referrer name, in match order.
    channel_labels: tuple[tuple[str, str], ...] = (
        ("Search Engines", "organic search"),
        ("Social Networks", "social"),
        ("Direct Entry", "direct"),
        ("Websites", "referral"),
    )
    extra: dict = field(default_factory=dict)

    @property
    def contact_goal(self) -> str:
        return self.lead_goals[0]


DEFAULT_SITE = SiteConfig()


# ---------------------------------------------------------------- basic columns
def is_view() -> Column:
    return F.coalesce(F.col("event_kind") == F.lit(VIEW), F.lit(False))


def is_goal() -> Column:
    return F.coalesce(F.col("event_kind") == F.lit(GOAL), F.lit(False))


def _b(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _flag(c: Column) -> Column:
    return F.when(_b(c), F.lit(1)).otherwise(F.lit(0))


def is_lead(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    return is_goal() & _b(F.col("goal_name").isin(list(cfg.lead_goals)))


def is_other_goal(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    return is_goal() & F.col("goal_name").isNotNull() & ~_b(F.col("goal_name").isin(list(cfg.lead_goals)))


def is_bounce_row() -> Column:
    return _b((F.col("visit_actions") == 1) & (F.col("visit_conversions") == 0))


def counted_seconds() -> Column:
    """Time spent, counting 0 where the time or its label is NULL."""
    return F.coalesce(F.when(F.col("seconds_label").isNotNull(), F.col("seconds_spent")), F.lit(0)).cast("bigint")


def site_area(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    """'public', 'client' or 'other' by URL prefix (NULL url is 'other')."""
    url = F.col("url")
    client = R._any([url.startswith(p) for p in cfg.client_prefixes])
    return (
        F.when(_b(url.startswith(cfg.public_prefix)), F.lit("public"))
        .when(_b(client), F.lit("client"))
        .otherwise(F.lit("other"))
    )


def view_site_area(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    """Site area of a view; goals and other rows are always 'other'."""
    return F.when(is_view(), site_area(cfg)).otherwise(F.lit("other"))


def news_flag(cfg: SiteConfig = DEFAULT_SITE, public_only: bool = False) -> Column:
    cond = is_view() & (
        _b(F.col("content_type").isin(list(cfg.news_content_types))) | _b(F.col("content_tag") == cfg.news_tag)
    )
    if public_only:
        cond = cond & _b(F.col("url").startswith(cfg.public_prefix))
    return _flag(cond)


def offer_flag(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    cond = is_view() & (_b(F.col("content_type") == cfg.offer_content_type) | F.col("programme").isNotNull())
    return _flag(cond)


def traffic_channel(cfg: SiteConfig = DEFAULT_SITE) -> Column:
    """Channel by referrer name; campaigns split by campaign-name prefix."""
    name = F.col("referrer_name")
    camp = F.col("campaign_name")
    email = R._any([camp.startswith(p) for p in cfg.email_campaign_prefixes])
    not_other = R._any([camp.startswith(p) for p in (*cfg.email_campaign_prefixes, cfg.newsletter_prefix)])
    expr = None
    for ref, lab in cfg.channel_labels:
        cond = _b(name == ref)
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    is_campaign = _b(name == "Campaigns")
    expr = expr.when(is_campaign & _b(email), F.lit("email campaign"))
    expr = expr.when(is_campaign & camp.isNotNull() & ~_b(not_other), F.lit("other campaign"))
    return expr.otherwise(F.lit("other"))


def path_topic(cfg: SiteConfig, path: str) -> Column:
    """Topic word after ``<public prefix><path>``, up to the first '-', '/' or
    '?' (e.g. 'energy' in '.../regions/energy-002/'), else NULL.  Built from
    ``substring_index`` rather than a regular expression, which would be
    evaluated per row."""
    prefix = cfg.public_prefix + path
    rest = F.substr(F.col("url"), F.lit(len(prefix) + 1))
    word = F.substring_index(F.substring_index(F.substring_index(rest, "-", 1), "/", 1), "?", 1)
    return F.when(_b(F.col("url").startswith(prefix)) & (word != ""), word)


# ---------------------------------------------------------------- deduplication
def dedupe_actions(actions: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per ``action_id``: the earliest load, then the smallest other
    columns in column order.  A grouped ``min`` over a struct, so repeated
    deliveries collapse map-side before the shuffle.

    ``columns`` keeps only what a mart needs (plus the id and load time), so
    the scan and the shuffle carry no unused column."""
    if columns is not None:
        keep = ["action_id", "load_ts", *[c for c in columns if c not in ("action_id", "load_ts")]]
        actions = actions.select(*keep)
    return top1_per_key(actions, ["action_id"], [asc("load_ts")])


def dedupe_days(actions: DataFrame, rows_per_part: int = 1_000_000) -> DataFrame:
    """The rows of :func:`dedupe_actions`, each day's together in parts of about ``rows_per_part``.

    The copies of an action normally share its day, so one shuffle by day serves
    both the deduplication and a table partitioned by day.  A first pass over ids
    and days sizes the parts.  If it finds an action on several days, all rows
    are compared by id instead, and then dealt to their days."""
    per_action = actions.groupBy("action_id").agg(
        F.min("visit_day").alias("day"),
        F.max("visit_day").alias("last"),
        F.count("visit_day").alias("dated"),
        F.count(F.lit(1)).alias("n"),
    )
    moved = _b(F.col("day") != F.col("last")) | F.col("dated").between(1, F.col("n") - 1)
    per_day = per_action.groupBy("day").agg(F.sum("n").alias("n"), F.max(moved).alias("moved"))
    largest, any_moved = per_day.agg(F.max("n"), F.max("moved")).first()
    part = F.pmod(F.xxhash64("action_id"), F.lit(-(-(largest or 1) // rows_per_part)))
    if any_moved:
        return dedupe_actions(actions).repartition(F.col("visit_day"), part)
    dealt = actions.withColumn("_part", part).repartition("visit_day", "_part")
    return top1_per_key(dealt, ["visit_day", "_part", "action_id"], [asc("load_ts")]).drop("_part")


def distinct_actions(actions: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per action for the marts: ``action_id`` plus ``columns``, exact
    repeats removed.  Repeated deliveries of an action are exact copies, so a
    ``distinct`` (a hash aggregate that combines map-side) gives one row per
    action; :func:`dedupe_actions` applies the full tie-break rule instead."""
    keep = ["action_id", *[c for c in columns if c != "action_id"]]
    return actions.select(*keep).distinct()


SUMMARY_COLUMNS = (
    "visitor_id", "visit_id", "visit_day", "visitor_type", "visit_actions", "visit_conversions",
    "visit_seconds", "event_kind", "goal_name", "page_position", "seconds_spent", "seconds_label",
)
PROFILE_COLUMNS = ("visitor_id", "visit_id", "visit_day", "visitor_type", "seconds_spent", "seconds_label")
PAGE_COLUMNS = (
    "visitor_id", "visit_id", "visit_day", "visit_actions", "visit_conversions", "referrer_name",
    "campaign_name", "event_kind", "goal_name", "url", "page_position", "seconds_spent",
    "content_type", "content_tag", "programme",
)
KPI_COLUMNS = (
    *SUMMARY_COLUMNS, "campaign_id", "referrer_type", "url", "page_title", "content_type", "content_tag", "programme",
)
VIEW_COLUMNS = ("event_kind", "url", "seconds_spent")


# ---------------------------------------------------------------- visit summary
def visit_rollup(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per (visitor_id, visit_id, visit_day): row count, counted seconds and the
    visit's page measures (partial aggregation, no visitor-wide state)."""
    return actions.groupBy("visitor_id", "visit_id", "visit_day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(counted_seconds()).alias("_secs"),
        F.max(_flag(F.col("visitor_type") == "returning")).alias("known"),
        F.max(_flag(is_bounce_row())).alias("bounce"),
        F.count(F.when(is_view(), 1)).alias("views"),
        F.count(F.when(_b(F.col("page_position") == 1), 1)).alias("entries"),
        F.count(F.when(is_lead(cfg), 1)).alias("leads"),
        F.count(F.when(is_other_goal(cfg), 1)).alias("other_goals"),
        F.sum(F.col("seconds_spent").cast("bigint")).alias("seconds_spent"),
        F.sum(F.col("visit_seconds").cast("double")).alias("_visit_seconds"),
    )


#: Parts that one visitor's visits are dealt into for the join with the visitor's totals; a power of two.
VISIT_PARTS = 64


def visit_part() -> Column:
    """The part that a row's visit belongs to."""
    return F.xxhash64("visit_id").bitwiseAND(F.lit(VISIT_PARTS - 1)).cast("int")


def with_visitor_totals(visits: DataFrame) -> DataFrame:
    """Add ``visitor_rows`` and ``visitor_seconds``, summed over the visitor's ``_rows`` and ``_secs``.

    A visitor's rows are dealt into parts by visit, and the totals are repeated
    for the parts that the visitor has.  The join runs on (visitor, part), so no
    task gets all visits of a robot.  Rows without a visitor are dropped.  Visits
    that already lie together by ``visitor_id`` and ``_part`` stay where they are.
    """
    dealt = visits if "_part" in visits.columns else visits.withColumn("_part", visit_part())
    per_part = dealt.groupBy("visitor_id", "_part").agg(F.sum("_rows").alias("_rows"), F.sum("_secs").alias("_secs"))
    totals = per_part.groupBy("visitor_id").agg(
        F.sum("_rows").cast("bigint").alias("visitor_rows"),
        F.sum("_secs").cast("bigint").alias("visitor_seconds"),
        F.collect_list("_part").alias("_parts"),
    )
    totals = totals.select("visitor_id", "visitor_rows", "visitor_seconds", F.explode("_parts").alias("_part"))
    return dealt.join(totals, ["visitor_id", "_part"]).drop("_part")


def visit_summary(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """One row per visit with visitor-wide totals and markers.

    ``actions`` must already hold one row per action (see :func:`dedupe_actions`).
    ``allocated_duration`` is the visit's summed ``visit_seconds`` divided by
    the visitor's row count (each row carries visit_seconds / visitor_rows).
    """
    return with_visitor_totals(visit_rollup(actions, cfg)).select(
        "visitor_id",
        "visit_id",
        "visit_day",
        "visitor_rows",
        "visitor_seconds",
        _flag(F.col("visitor_seconds") > cfg.qualified_seconds).alias("qualified"),
        F.col("known").cast("int"),
        F.col("bounce").cast("int"),
        F.col("views").cast("bigint"),
        F.col("entries").cast("bigint"),
        F.col("leads").cast("bigint"),
        F.col("other_goals").cast("bigint"),
        F.col("seconds_spent").cast("bigint"),
        F.try_divide(F.col("_visit_seconds"), F.col("visitor_rows").cast("double")).alias("allocated_duration"),
    )


def visitor_profile(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Per visitor over all history: rows, visits, counted seconds, qualified and
    known status, first and last day.  ``n_visits`` is an exact distinct count
    computed in two stages (per visit, then per visitor)."""
    per_visit = actions.groupBy("visitor_id", "visit_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(counted_seconds()).alias("_secs"),
        F.max(_flag(F.col("visitor_type") == "returning")).alias("_known"),
        F.min("visit_day").alias("_first"),
        F.max("visit_day").alias("_last"),
    )
    prof = per_visit.groupBy("visitor_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_visits"),
        F.sum("_secs").cast("bigint").alias("total_seconds"),
        F.max("_known").alias("_known"),
        F.min("_first").alias("first_day"),
        F.max("_last").alias("last_day"),
    )
    return prof.select(
        "visitor_id",
        "n_rows",
        "n_visits",
        "total_seconds",
        (F.col("total_seconds") > cfg.qualified_seconds).alias("qualified"),
        (F.col("_known") == 1).alias("known"),
        "first_day",
        "last_day",
    )


# ---------------------------------------------------------------- page mart
PAGE_KEYS = ("visit_day", "url", "second_page", "content_type", "news", "offer", "channel", "referrer_name")


def page_rows(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Public-site views and goals with the page mart's flags and channel."""
    kept = actions.where(
        _b(F.col("event_kind").isin(VIEW, GOAL)) & _b(F.col("url").startswith(cfg.public_prefix))
    )
    return kept.select(
        "action_id",
        "visit_day",
        "url",
        _flag((F.col("page_position") == 2) & (F.col("url") != cfg.public_prefix)).alias("second_page"),
        "content_type",
        news_flag(cfg).alias("news"),
        offer_flag(cfg).alias("offer"),
        traffic_channel(cfg).alias("channel"),
        "referrer_name",
        "visitor_id",
        "visit_id",
        _flag(is_lead(cfg)).alias("_lead"),
        _flag(is_view()).alias("_view"),
        _flag(is_bounce_row()).alias("_bounce"),
        _flag(F.col("page_position") == 1).alias("_entry"),
        F.col("seconds_spent"),
    )


def page_kpis(rows: DataFrame) -> DataFrame:
    """Daily page KPIs over :data:`PAGE_KEYS`.

    Distinct visit and visitor counts are exact.  Rows are first summed per
    (keys, visit, visitor); each of those sums then counts once towards its visit
    and once towards its visitor, so the input is read once.  All groupings hold
    the day and the page: rows that lie together by these are not moved again.
    """
    keys = list(PAGE_KEYS)
    summed = {"leads": "_lead", "views": "_view", "_sec_sum": "seconds_spent"}
    per_pair = rows.groupBy(*keys, "visit_id", "visitor_id").agg(
        *[F.sum(F.col(c).cast("bigint")).alias(name) for name, c in summed.items()],
        F.count("seconds_spent").alias("_sec_n"),
        F.max("_bounce").cast("bigint").alias("_bounce"),
        F.max("_entry").cast("bigint").alias("_entry"),
    )
    measures = ["leads", "views", "_sec_sum", "_sec_n", "_bounce", "_entry"]
    visit = F.struct(F.lit(True).alias("is_visit"), F.col("visit_id").alias("id"), *measures)
    visitor = F.struct(F.lit(False).alias("is_visit"), F.col("visitor_id").alias("id"), *[F.lit(None).cast("bigint").alias(m) for m in measures])
    per_id = (
        per_pair.select(*keys, F.inline(F.array(visit, visitor)))
        .groupBy(*keys, "is_visit", "id")
        .agg(*[(F.max if m in ("_bounce", "_entry") else F.sum)(m).alias(m) for m in measures])
    )
    agg = per_id.groupBy(*keys).agg(
        F.sum("leads").alias("leads"),
        F.sum("views").alias("views"),
        F.sum("_bounce").alias("bounced_visits"),
        F.count_if("is_visit").alias("visits"),
        F.count_if(~F.col("is_visit")).alias("visitors"),
        F.sum("_sec_sum").alias("_sec_sum"),
        F.sum("_sec_n").alias("_sec_n"),
        F.sum("_entry").alias("entry_visits"),
    )
    return agg.select(
        *keys,
        "leads",
        "views",
        "bounced_visits",
        "visits",
        "visitors",
        F.try_divide(F.col("_sec_sum").cast("double"), F.col("_sec_n").cast("double")).alias("avg_seconds"),
        "entry_visits",
    )


def page_mart(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE) -> DataFrame:
    """Clickstream -> daily page KPIs by traffic channel; repeated deliveries of an action count once.

    One shuffle, by day and page, serves the deduplication and every count."""
    return page_kpis(page_rows(actions, cfg).repartition("visit_day", "url").distinct())


# ---------------------------------------------------------------- service usage
SERVICE_COLUMNS = ("visit_id", "page_title", "seconds_spent", "url", "visit_day", "event_kind")


def service_usage(
    actions: DataFrame,
    cfg: SiteConfig = DEFAULT_SITE,
    service_category: str = "digital service",
    offer_category: str = "offer",
) -> DataFrame:
    """Views of service pages and of offer pages, without deduplication.

    A service view is named by the topic word after the service marker, an offer
    view by its trimmed title.  A view that is both gives two rows; the input is
    read once.
    """
    marker = cfg.service_marker
    rest = F.expr(f"substr(url, instr(url, '{marker}') + {len(marker)})")

    def label(matches: Column, name: Column, category: str) -> Column:
        return F.when(_b(matches), F.struct(name.alias("service_name"), F.lit(category).alias("service_category")))

    labels = F.array(
        label(F.col("url").contains(marker), F.substring_index(rest, "-", 1), service_category),
        label(F.col("content_type") == cfg.offer_content_type, F.trim(F.col("page_title")), offer_category),
    )
    return actions.where(is_view()).select(*SERVICE_COLUMNS, F.inline(F.array_compact(labels)))


# ---------------------------------------------------------------- visit KPI mart
VISIT_MART_KEYS = (
    "visitor_id",
    "visit_id",
    "visit_day",
    "campaign_id",
    "referrer_type",
    "qualified_visitor",
    "known_visitor",
    "engaged_visit",
    "segment",
    "bounce",
    "home_bounce",
    "site_area",
    "region",
)


@dataclass(frozen=True)
class VisitRules:
    """Caller rule sets of the visit KPI mart (see :mod:`lakemart.functions.rules`).

    ``offer``, ``news`` and ``exposure`` are flag rule sets (any rule matches);
    ``region`` and ``segment`` are label rule sets (first match wins), with
    ``region_default`` for rows no region rule matches.  A field left as None
    falls back to the site configuration's built-in rule."""

    offer: tuple[R.Rule, ...] | None = None
    news: tuple[R.Rule, ...] | None = None
    exposure: tuple[R.Rule, ...] | None = None
    region: tuple[R.Rule, ...] | None = None
    region_default: str | None = None
    segment: tuple[R.Rule, ...] | None = None


def visit_kpi_rows(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE, rules: VisitRules | None = None) -> DataFrame:
    """Row-level keys and measures of the visit KPI mart (before visitor totals)."""
    rules = rules or VisitRules()
    home = _b(F.col("page_title") == cfg.home_title)
    entry = _b(F.col("page_position") == 1)
    bounce = is_bounce_row()
    has_visit = F.when(F.col("visit_id").isNotNull(), F.lit(1))
    goal_cols = [
        F.when(is_goal() & _b(F.col("goal_name") == g), has_visit).alias(f"_goal_{i}")
        for i, g in enumerate(cfg.lead_goals)
    ]
    exposed = is_view() & _b(F.col("content_tag").isin(list(cfg.exposure_tags)))
    if rules.exposure is not None:
        exposed = R.any_rule(rules.exposure)
    visit_secs = counted_seconds()
    segment = path_topic(cfg, cfg.segment_path) if rules.segment is None else R.label(rules.segment)
    region_default = rules.region_default if rules.region_default is not None else cfg.region_default
    region = path_topic(cfg, cfg.region_path) if rules.region is None else R.label(rules.region)
    offer = offer_flag(cfg) if rules.offer is None else R.flag(rules.offer)
    news = news_flag(cfg, public_only=True) if rules.news is None else R.flag(rules.news)
    return actions.select(
        "action_id",
        visit_part().alias("_part"),
        "visitor_id",
        "visit_id",
        "visit_day",
        "campaign_id",
        "referrer_type",
        F.when(F.col("visitor_type") == "returning", F.col("visitor_id")).alias("known_visitor"),
        F.when(is_goal() & _b(F.col("goal_name") == cfg.contact_goal), F.col("visit_id")).alias("engaged_visit"),
        segment.alias("segment"),
        _flag(bounce).alias("bounce"),
        _flag(bounce & home & entry).alias("home_bounce"),
        view_site_area(cfg).alias("site_area"),
        F.coalesce(region, F.lit(region_default)).alias("region"),
        _flag(is_lead(cfg)).alias("_lead"),
        _flag(exposed).alias("_exposed"),
        visit_secs.alias("_counted"),
        F.col("seconds_spent").cast("bigint").alias("_secs"),
        *goal_cols,
        F.when(is_other_goal(cfg), has_visit).alias("_goal_other"),
        _flag(is_view()).alias("_view"),
        F.when(home, _flag(is_view())).alias("_home_view"),
        F.when(home, F.col("seconds_spent").cast("bigint")).alias("_home_secs"),
        _flag(entry).alias("_entry"),
        _flag(entry & home).alias("_home_entry"),
        F.col("visit_seconds").cast("double").alias("_visit_seconds"),
        offer.alias("_offer"),
        news.alias("_news"),
    )


def visit_kpis(actions: DataFrame, cfg: SiteConfig = DEFAULT_SITE, rules: VisitRules | None = None) -> DataFrame:
    """17 measures over 13 keys, with visitor-wide qualification and the visit
    duration allocated over the visitor's rows.

    Rows are aggregated on the 12 row-level keys first; the visitor totals are
    summed from that aggregate and joined back to it, which adds the
    visitor-level key ``qualified_visitor`` without splitting any group and
    reads the input once.  Repeated deliveries of an action count once.  One
    shuffle, by visitor and part of their visits, serves the deduplication, the
    aggregate and the join.
    """
    rows = visit_kpi_rows(actions, cfg, rules).repartition("visitor_id", "_part").distinct()
    row_keys = ["_part", *[k for k in VISIT_MART_KEYS if k != "qualified_visitor"]]
    n_goals = len(cfg.lead_goals)
    # visit_id is a key, so the distinct count of exposed visits is 0 or 1
    grouped = rows.groupBy(*row_keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("_counted").alias("_secs"),
        F.sum("_lead").cast("bigint").alias("leads"),
        F.max("_exposed").cast("bigint").alias("exposed_visits"),
        F.sum("_secs").cast("bigint").alias("seconds_spent"),
        *[F.count(f"_goal_{i}").cast("bigint").alias(f"goal_{cfg.lead_goals[i]}") for i in range(n_goals)],
        F.count("_goal_other").cast("bigint").alias("goal_other"),
        F.sum("_view").cast("bigint").alias("views"),
        F.sum("_home_view").cast("bigint").alias("home_views"),
        F.sum("_home_secs").cast("bigint").alias("home_seconds"),
        F.sum("_entry").cast("bigint").alias("entries"),
        F.sum("_home_entry").cast("bigint").alias("home_entries"),
        F.sum("_visit_seconds").alias("_visit_seconds"),
        F.sum("_offer").cast("bigint").alias("offer_views"),
        F.sum("_news").cast("bigint").alias("news_views"),
    )
    out = with_visitor_totals(grouped)
    measures = [
        "leads",
        "exposed_visits",
        "seconds_spent",
        *[f"goal_{g}" for g in cfg.lead_goals],
        "goal_other",
        "views",
        "home_views",
        "home_seconds",
        "entries",
        "home_entries",
    ]
    return out.select(
        *[
            F.when(F.col("visitor_seconds") > cfg.qualified_seconds, F.col("visitor_id")).alias(k)
            if k == "qualified_visitor"
            else F.col(k)
            for k in VISIT_MART_KEYS
        ],
        *measures,
        F.try_divide(F.col("_visit_seconds"), F.col("visitor_rows").cast("double")).alias("allocated_duration"),
        "offer_views",
        "news_views",
    )


# ---------------------------------------------------------------- quality report
def quality_report(actions: DataFrame, known_kinds: tuple[str, ...] = KNOWN_EVENT_KINDS, late_hours: int = 24) -> DataFrame:
    """Per visit_day on the raw clickstream: rows, repeated rows, late rows,
    NULL and unknown event kinds and views without URL.  Repeated rows are
    counted as rows minus distinct action_id, staged per (day, action)."""
    late = (F.unix_micros("load_ts") - F.unix_micros("action_ts")) > late_hours * 3600 * 1_000_000
    kind = F.col("event_kind")
    per_action = actions.groupBy("visit_day", "action_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(_b(late), 1)).alias("late"),
        F.count(F.when(kind.isNull(), 1)).alias("null_kind"),
        F.count(F.when(kind.isNotNull() & ~_b(kind.isin(list(known_kinds))), 1)).alias("unknown_kind"),
        F.count(F.when(is_view() & F.col("url").isNull(), 1)).alias("null_url_views"),
    )
    agg = per_action.groupBy("visit_day").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.sum("late").cast("bigint").alias("late"),
        F.sum("null_kind").cast("bigint").alias("null_kind"),
        F.sum("unknown_kind").cast("bigint").alias("unknown_kind"),
        F.sum("null_url_views").cast("bigint").alias("null_url_views"),
    )
    return agg


# ---------------------------------------------------------------- service usage over time
def usage_trend(usage: DataFrame) -> DataFrame:
    """Per month and service: views, visits, seconds, and the change in views since the calendar month before.

    A month without views counts as 0 for the next one.  The distinct visits are
    counted in two stages, so no row is expanded."""
    service = ["service_category", "service_name"]
    per_visit = usage.groupBy(F.trunc("visit_day", "month").alias("month"), *service, "visit_id").agg(
        F.count(F.lit(1)).alias("views"), F.sum(F.col("seconds_spent").cast("bigint")).alias("seconds_spent")
    )
    monthly = per_visit.groupBy("month", *service).agg(
        F.sum("views").alias("views"), F.count("visit_id").alias("visits"), F.sum("seconds_spent").alias("seconds_spent")
    )
    order = Window.partitionBy(*service).orderBy("month")
    adjoining = F.lag("month").over(order) == F.add_months("month", -1)
    before = F.when(adjoining, F.lag("views").over(order)).otherwise(F.lit(0))
    return monthly.withColumn("views_change", F.col("views") - before)
