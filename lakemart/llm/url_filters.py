"""Allow and block rules for page addresses, carried over to redirects and canonical links.

A rule decides the addresses that it fits.  Pages that no rule fits follow
their aliases: pages joined by redirect or canonical links are one component,
which is blocked if a rule blocks any of its addresses and none is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.components import connected_components
from lakemart.session import cut_lineage, read_input

ALLOW, BLOCK = "allow", "block"
#: (verdict, host, path prefix)
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host after the first ``://`` in lower case; empty if there is none."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """(rule text, verdict) of the longest rule that fits; null if none does.

    A rule fits its host and all subdomains, for paths that start with its own.
    Of rules with one text, an allowing one wins.  The rules are part of the
    plan, so this suits lists of up to some hundreds.
    """
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, rule_host, prefix in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == ALLOW)):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        text = F.when(fits, F.lit(rule_host + prefix)).otherwise(text)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return text, verdict


def address(url: Column) -> Column:
    """One name for all spellings of an address: without scheme and fragment, host in lower case."""
    rest = F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), F.when(rest == "", "/").otherwise(rest)))


def absolute(target: Column, url: Column) -> Column:
    """A link's target as a whole address, resolved against the page's own; null for other schemes such as mailto."""
    target = F.regexp_replace(target, "&(?:amp|#38|#x26);", "&")
    home = F.concat(F.lit("http://"), url_host(url))
    own = url_path(url)
    folder = F.regexp_replace(own, "[^/]*$", "")
    path = F.concat(F.when(folder == "", "/").otherwise(folder), F.regexp_extract(target, r"^([^?#]*)", 1))
    # "." and ".." steps of a relative path
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(home, target))
        .when(target.startswith("?"), F.concat(home, own, target))
        .when(target.startswith("#") | target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .otherwise(F.concat(home, F.array_join(steps, "/"), F.regexp_extract(target, r"^[^?#]*(.*)", 1)))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(a, b)`` addresses joined by a page's canonical link or by its redirect (meta refresh).

    Relative targets are resolved against the page's address.
    """
    tags = {
        "canonical": r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)",
        "refresh": r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>;]+)",
    }
    targets = F.array(*[F.when(F.col("html").rlike(f"(?i){word}"), F.regexp_extract("html", tag, 1)) for word, tag in tags.items()])
    found = pages.select("url", F.explode(targets).alias("target")).where("target != ''")
    return found.select(address(F.col("url")).alias("a"), address(absolute(F.col("target"), F.col("url"))).alias("b")).where("a != b")


def judged_pages(pages: DataFrame, links: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` per row of ``pages`` (page_id, url).

    ``links`` holds pairs (a, b) of ``address`` names.  Where no rule fits, the
    verdict is that of the page's component: allowed if a rule allows any of its
    addresses, else blocked if a rule blocks one, else allowed.

    An address that is null or has no ``://`` has an empty host and path, fits
    no rule, has no aliases and is allowed.  Repeated pages each keep their row.
    """
    placed = cut_lineage(connected_components(links))
    url = F.concat(F.lit("http://"), F.col("node"))
    known = placed.withColumn("verdict", matching_rule(url_host(url), url_path(url), rules)[1])
    by_component = known.groupBy("component").agg(
        F.max(F.col("verdict") == ALLOW).alias("allowed"), F.max(F.col("verdict") == BLOCK).alias("blocked")
    )
    blocked = by_component.where("blocked and not coalesce(allowed, false)").join(placed, "component").select("node", F.lit(BLOCK).alias("alias_verdict"))

    host, path = url_host(F.col("url")), url_path(F.col("url"))
    own = pages.select("page_id", host.alias("host"), path.alias("path"), address(F.col("url")).alias("node"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    own = own.withColumns({"rule": rule, "verdict": verdict})
    return own.join(blocked, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for all pages, with the links that the pages themselves declare."""
    pages = read_input(spark, source_dir, "pages")
    return judged_pages(pages, page_links(pages))
