"""Allow or block web pages by URL rules, and block the aliases of blocked pages too."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.llm.components import connected_components
from orgledger.llm.scratch import Scratch


class UrlRule(NamedTuple):
    """A rule for a host with its subdomains, and for the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


#: What a browser never shows or runs as markup; a link in there is not a link.
HIDDEN_MARKUP = r"(?is)<!--.*?-->|<(script|style|template)\b.*?</\1\s*>"
QUOTED = r"""\s*=\s*["']?\s*"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    return F.coalesce(_ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _page_key(url: Column) -> Column:
    """Host, path and query: URLs that differ only in scheme or fragment are one page."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(url_host(url), url_path(url), query))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, an allowing one before a blocking one of its length."""
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow", r))
    if not ranked:
        return F.lit(None).cast("struct<verdict:string,host:string,path:string>")
    known = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in r._asdict().items()]) for r in ranked])
    fits = F.filter(known, lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"]))
    return F.get(fits, F.lit(0))


def _absolute(target: Column, base: Column) -> Column:
    """``target`` as seen from the page ``base``; dot segments stay as they are."""
    site = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*(?:[^?#]*/)?", 0)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, url_path(base), target))
        .otherwise(F.concat(F.when(folder.endswith("/") & (folder != F.regexp_extract(base, r"(?s)^.*?://", 0)), folder).otherwise(F.concat(site, F.lit("/"))), target))
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pairs of URLs that a page declares to be one: ``url``, ``same_as``.

    Read from ``<link rel=canonical>`` and from refreshing ``<meta>`` tags, as a crawler
    that does not keep redirect headers sees them.
    """
    body = F.regexp_replace(F.col(html), HIDDEN_MARKUP, "")
    tag = F.explode(F.regexp_extract_all(body, F.lit(r"(?is)<(?:link|meta)\b[^>]*>"), F.lit(0))).alias("tag")
    tags = pages.where(F.col(html).rlike(r"(?i)canonical|refresh")).select(F.col(url).alias("url"), tag)
    canonical = F.when(
        F.col("tag").rlike(r"(?is)^<link.*\brel" + QUOTED + r"""[^"'>]*\bcanonical\b"""),
        F.regexp_extract("tag", r"(?is)\bhref" + QUOTED + r"""([^"'\s>]+)""", 1),
    )
    refresh = F.when(
        F.col("tag").rlike(r"(?is)^<meta.*\bhttp-equiv" + QUOTED + r"refresh\b"),
        F.regexp_extract("tag", r"""(?is)\burl\s*=\s*["']?\s*([^"'\s>]+)""", 1),
    )
    target = F.replace(F.coalesce(canonical, refresh), F.lit("&amp;"), F.lit("&"))
    return tags.select("url", target.alias("target")).where(F.col("target") != "").select("url", _absolute(F.col("target"), F.col("url")).alias("same_as"))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule], scratch: Scratch, url: str = "url") -> DataFrame:
    """Every page with ``host``, ``path``, the ``rule`` that fits its URL, and a ``verdict``.

    ``links`` holds pairs of URLs that redirect to each other or share a canonical page.
    Where a rule fits, its verdict holds: an explicit allow is never overruled.  Any other
    page is blocked if a URL that is linked to it, over any number of links, is blocked by a
    rule; the rest is allowed.  Null URLs and URLs without ``://`` have an empty host and
    path, fit no rule and are linked to nothing.  Repeated rows are judged one by one.
    Columns of ``pages`` with the names of the new ones are replaced.

    The rules are part of the plan: meant for a policy of up to some thousand entries.
    """
    start, end = links.columns
    groups = connected_components(links.select(_page_key(F.col(start)).alias("a"), _page_key(F.col(end)).alias("b")), scratch)
    groups = scratch.keep(groups, "aliases")
    # A key starts with host and path, so a key is judged like the URL it came from.
    as_url = F.concat(F.lit("//://"), F.col("node"))
    blocked = groups.where(matching_rule(url_host(as_url), url_path(as_url), rules)["verdict"] == "block").select("component").distinct()
    aliases = groups.join(blocked, "component", "left_semi").select(F.col("node").alias("_page"), F.lit("block").alias("_passed_on"))

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)), "_page": _page_key(F.col(url))})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "_page", "left")
    return judged.withColumns(
        {
            "rule": F.concat(F.col("_rule.host"), F.col("_rule.path")),
            "verdict": F.coalesce(F.col("_rule.verdict"), F.col("_passed_on"), F.lit("allow")),
        }
    ).drop("_page", "_rule", "_passed_on")
