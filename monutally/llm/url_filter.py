"""Allow or block web pages by rules on their addresses, also under other addresses of the same page.

Redirects and canonical links make addresses equivalent. The connected components of those links carry a decision
from an address that a rule covers to the aliases that none does; an allowed address outweighs blocked ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monutally.operators.components import connected_components
from monutally.session import materialize
from monutally.operators.broadcast import bounded_broadcast

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A decision for a host with its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host(url: Column) -> Column:
    """The part after the first ``://``, up to a slash, question mark or hash, A-Z in lower case; '' without one."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """The same for addresses that differ only in scheme, fragment or a final slash; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), F.regexp_replace(path(url), "/+$", ""), query))


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""

    def step(taken: Column, part: Column) -> Column:
        up = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(part == ".", taken).when(part == "..", up).otherwise(F.concat(taken, F.array(part)))

    return F.array_join(F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), step), "/")


def _target(url: Column, html: Column, pattern: str) -> Column:
    """Where a page's html points; null without a link, and for links within the page or to no web address.

    A target without a host is relative to the page's host, to its folder or, if it is a query alone, to its path.
    """
    link = F.replace(F.regexp_extract(F.coalesce(html, F.lit("")), pattern, 1), F.lit("&amp;"), F.lit("&"))
    scheme = F.regexp_extract(url, r"(?s)^(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host(url))
    folder = F.concat(F.regexp_extract(path(url), "(?s)^(.*)/", 1), F.lit("/"))
    steps, query = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"[?#].*$", 0)
    return (
        F.when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#|$)"), None)
        .when(link.startswith("?"), F.concat(site, path(url), link))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, steps)), query))
    )


def apply_rules(urls: DataFrame, rules: list[Rule] | DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``rule`` (host and path) and ``verdict`` of the longest rule that fits each distinct url; null if none does.

    Rules are found by equality, not by trying each: an address is looked up under every parent domain and every path
    length that rules have. Of two rules alike in text, the allowing one counts.
    """
    spark = urls.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame([(r.verdict, r.host, r.path) for r in rules], "verdict string, host string, path string")
    table = rules.groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    sizes = sorted(row[0] for row in table.select(F.length("path")).distinct().collect())  # at most the longest path
    labels = F.split("_host", r"\.")
    parents = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    distinct = urls.select(F.col(url_col).alias("_url")).distinct()
    keys = (
        distinct.select("_url", host(F.col("_url")).alias("_host"), path(F.col("_url")).alias("_path"))
        .where("_host != ''")
        .select("_url", "_path", F.explode(parents).alias("host"))
        .select("_url", "host", "_path", F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("_size"))
        .where(F.length("_path") >= F.col("_size"))
        .select("_url", "host", F.substring("_path", F.lit(1), F.col("_size")).alias("path"))
    )
    found = keys.join(bounded_broadcast(table), ["host", "path"]).withColumn("rule", F.concat("host", "path"))
    best = found.groupBy("_url").agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), "rule")).alias("best"))
    return best.select(F.col("_url").alias(url_col), "best.rule", "best.verdict")


def filter_pages(
    pages: DataFrame,
    rules: list[Rule] | DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Columns ``id``, ``host``, ``path``, ``rule`` and ``verdict``, one row per page.

    A page under a rule has the rule's verdict. Another one is blocked if an alias of it is blocked and none is allowed.
    All others are allowed, also those without a url. Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    links = materialize(
        rows.select("url", F.explode(F.array(*(_target(F.col("url"), F.col("html"), p) for p in (_CANONICAL, _REDIRECT)))).alias("target"))
        .where("target IS NOT NULL AND url IS NOT NULL")
        .distinct(),
        "page-links",
    )
    addresses = rows.select("url").union(links.select(F.col("target").alias("url"))).where("url IS NOT NULL")
    ruled = materialize(apply_rules(addresses, rules).withColumn("address", _address(F.col("url"))), "ruled-addresses")
    groups = materialize(
        connected_components(links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))), "aliases"
    )
    decided = (
        ruled.join(groups, F.col("address") == F.col("node"), "left")
        .groupBy(F.coalesce("component", "address").alias("group"))
        .agg(F.min("verdict").alias("inherited"))  # 'allow' sorts before 'block'
    )
    judged = (
        rows.select("id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), _address(F.col("url")).alias("own"))
        .join(ruled.select(F.col("url").alias("ruled_url"), "rule", "verdict"), F.col("url") == F.col("ruled_url"), "left")
        .join(groups, F.col("own") == F.col("node"), "left")
        .withColumn("alias", F.coalesce("component", "own"))
        .join(decided, F.col("alias") == F.col("group"), "left")
    )
    return judged.select("id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict"))
