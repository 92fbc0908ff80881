"""URL filtering by host and path rules, with decisions carried across aliases.

A page often has several addresses: a redirect leads to it, it names a
canonical address, or its address is spelled in several ways.  A block rule that
knows one of them should hold for all.  Addresses are nodes, redirects,
canonical links and spellings are edges, and each connected component shares one
decision.  Precedence, strongest first:

1. the rule that fits the page's own address (the longest one wins);
2. an allow rule on any alias;
3. a block rule on any alias;
4. allow.

Everything is DataFrame expressions.  NULL addresses and addresses without
``://`` have an empty host and path, fit no rule and are allowed.  Repeated
rows get a row each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.common import connected_components, table

#: Rules of the production list: host, path, action.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule (``name``, ``action``) that fits, or NULL.

    A rule fits its host and all subdomains when the path starts with the
    rule's.  Rules are literals of the plan, so the list is a reviewed
    configuration of up to some thousands of entries; equal rules with both
    actions allow.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[0] + r[1]), r[2] != "allow"))
    found = F.lit(None).cast("struct<name:string,action:string>")
    for rule_host, rule_path, action in reversed(ordered):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("name"),
                                      F.lit(action).alias("action"))).otherwise(found)
    return found


def _without_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"(?s)#.*$", "")


def _without_entities(text: Column) -> Column:
    """HTML text with ``&amp;`` and numbered ASCII characters as the characters they stand for."""
    def decoded(piece: Column) -> Column:
        code = F.coalesce(F.when(piece.rlike("^&(?:amp|AMP);"), 38),
                          F.regexp_extract(piece, "^&#0*([0-9]{1,3});", 1).try_cast("int"),
                          F.conv(F.regexp_extract(piece, "^&#[xX]0*([0-9a-fA-F]{1,2});", 1), 16, 10).try_cast("int"))
        return F.when(code.between(33, 126), F.concat(F.char(code), F.regexp_replace(piece, "^&[^;]*;", ""))).otherwise(piece)

    return F.array_join(F.transform(F.split(text, "(?=&)"), decoded), "")


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``a, b``: each page's address and the one it names as canonical or refreshes to.

    Relative targets starting with ``/`` are taken from the page's own site;
    other relative targets are resolved against its folder.
    """
    url, html = _without_fragment(F.col(url_col)), F.col(html_col)
    told = pages.where(html.rlike("(?i)canonical|refresh")).select(
        url.alias("a"), F.explode(F.array(F.regexp_extract(html, _CANONICAL, 1),
                                          F.regexp_extract(html, _REFRESH, 1))).alias("to"))
    told = told.withColumn("to", _without_entities(F.col("to")))
    site = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract("a", r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1)
    target = (F.when(F.col("to").rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), F.col("to"))
              .when(F.col("to").startswith("//"), F.concat(F.regexp_extract("a", "^([^:/]*:)", 1), "to"))
              .when(F.col("to").startswith("/"), F.concat(site, "to"))
              .otherwise(F.concat(folder, "to")))
    return told.where("to <> '' AND a IS NOT NULL").select("a", _without_fragment(target).alias("b"))


def spelling_links(addresses: DataFrame) -> DataFrame:
    """``a, b``: each address of a column ``a`` and the smallest one that leads to the same page.

    Sites redirect between http and https and to or from a closing slash; the
    case of the host, its standard port and ``utm_`` parameters change nothing.
    """
    a = F.col("a")
    query = F.regexp_replace(F.regexp_extract(a, r"(?s)^[^?]*(\?.*)$", 1), r"(?<=[?&])utm_[^&]*(?:&|$)", "")
    page = F.struct(F.regexp_replace(host_of(a), ":(?:80|443)?$", "").alias("host"),
                    F.regexp_replace(path_of(a), "/$", "").alias("path"), F.regexp_replace(query, "[?&]$", "").alias("query"))
    known = addresses.where(a.rlike("(?i)^https?://[^/?#]")).distinct().withColumn("page", page)
    least = known.groupBy("page").agg(F.min("a").alias("b"))
    return known.join(least, "page").where("a <> b").select("a", "b")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], redirects: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict, component`` for every page.

    ``redirects`` may add logged redirects as ``from_url, to_url``.
    ``component`` is the smallest address of the page's aliases, NULL for a
    page that has none.
    """
    links = page_links(pages, url_col, html_col)
    if redirects is not None:
        links = links.unionByName(redirects.select(_without_fragment(F.col("from_url")).alias("a"),
                                                   _without_fragment(F.col("to_url")).alias("b")))
    addresses = pages.select(_without_fragment(F.col(url_col)).alias("a")).unionByName(
        links.select(F.explode(F.array("a", "b")).alias("a")))
    aliases = connected_components(links.unionByName(spelling_links(addresses)))
    by_rule = matching_rule(host_of(F.col("node")), path_of(F.col("node")), rules)["action"]
    shared = (aliases.withColumn("action", by_rule).groupBy("component")
              .agg(F.min("action").alias("shared")))  # 'allow' sorts before 'block'
    decided = aliases.join(shared, "component").select("node", "component", "shared")

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    own = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    judged = own.select("page_id", _without_fragment(F.col("url")).alias("node"), host.alias("host"),
                        path.alias("path"), matching_rule(host, path, rules).alias("rule"))
    return judged.join(decided, "node", "left").select(
        "page_id", "host", "path", F.col("rule.name").alias("rule"),
        F.coalesce("rule.action", "shared", F.lit("allow")).alias("verdict"), "component")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production rules applied to all crawled pages."""
    return judge_pages(table(spark, tables_dir, "pages"), RULES)
