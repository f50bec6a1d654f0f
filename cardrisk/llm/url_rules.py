"""Allow and block decisions for web pages, shared between addresses of the same page.

A rule names a host and the beginning of a path; it covers the host's subdomains, and the longest
fitting rule decides. Addresses that redirect to each other or name each other as canonical are one
page, so a block that fits one of them also holds for those without a rule of their own, unless an
explicit allow fits one of them. The groups are connected components of the link table.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import connected_components
from cardrisk.llm.storage import read_table, stored


class UrlRule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("www.example.com", "/en/", "allow"),
         UrlRule("net", "/es/", "block"), UrlRule("net", "/fr/", "block"))

ASCII_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """From behind the first :// to the next / ? # or the end, in small letters; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), *ASCII_LOWER)


def path(url: Column) -> Column:
    """What stands between the host and the next ? # or the end, with its first slash."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host_: Column, path_: Column, rules=RULES) -> Column:
    """Struct (rule, verdict) of the longest fitting rule; null if none fits."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.verdict == "allow")):
        fits = ((host_ == rule.host) | host_.endswith(f".{rule.host}")) & path_.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _query(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^#]*?(\?[^#]*)", 1)


def address(url: Column) -> Column:
    """What names a page: host, path (/ if it is empty) and query, without scheme and fragment; null without a host."""
    return F.when(host(url) != "", F.concat(host(url), F.when(path(url) == "", "/").otherwise(path(url)), _query(url)))


def without_dots(path_: Column) -> Column:
    """A path in which . and .. segments are carried out."""
    parts = F.split(path_, "/")
    last = F.element_at(parts, -1)
    kept = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: (
        F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(part == ".", done).otherwise(F.concat(done, F.array(part)))))
    return F.when(F.contains(path_, F.lit("/.")), F.concat(F.array_join(kept, "/"), F.when(last.isin(".", ".."), "/").otherwise(""))).otherwise(path_)


def target_address(url: Column, link: Column) -> Column:
    """The address that a link on the page at ``url`` leads to; null for a link to no page, such as mailto:."""
    at, here = host(url), F.when(path(url) == "", "/").otherwise(path(url))
    own_path = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    inside = F.when(own_path == "", here).when(own_path.startswith("/"), own_path).otherwise(F.concat(F.regexp_replace(here, "[^/]*$", ""), own_path))
    query = F.when((own_path == "") & ~link.startswith("?"), _query(url)).otherwise(_query(link))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), address(link))
            .when(link.startswith("//"), address(F.concat(F.lit("http:"), link)))
            .when(~link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") & (at != ""), F.concat(at, without_dots(inside), query)))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (source, target) between addresses: canonical links and redirects in the pages' HTML."""
    found = F.array(*(F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract("html", pattern, 1))
                      for word, pattern in (("canonical", CANONICAL), ("refresh", REFRESH))))
    links = pages.select(F.col("url").cast("string").alias("url"), F.explode(found).alias("target")).where("target != ''")
    link = F.replace(F.col("target"), F.lit("&amp;"), F.lit("&"))
    return links.select(address(F.col("url")).alias("source"), target_address(F.col("url"), link).alias("target"))


def judged(pages: DataFrame, links: DataFrame, rules=RULES, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule (null if none fits) and verdict.

    ``links`` has the columns source and target, as from ``page_links``. A page without a rule of its own takes
    the verdict of its group: allow if a rule allows any of the group's addresses, else block if one blocks any,
    else ``otherwise``. An address without a path is the same page as with the path /. Null urls and those without a
    host belong to no group; repeated rows are judged alike; both tables may be empty.
    """
    links = stored(links.where("source is not null and target is not null and source != target"), "page-links")
    whole = F.concat(F.lit("://"), F.col("node"))
    groups = connected_components(links, "source", "target").withColumn("fits", fitting_rule(host(whole), path(whole), rules)["verdict"])
    verdicts = groups.groupBy("component").agg(F.min("fits").alias("shared")).where("shared is not null")  # allow comes first
    aliases = groups.join(verdicts, "component").select("node", "shared")
    url = F.col("url").cast("string")
    pages = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), address(url).alias("node"))
    pages = pages.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    top = F.when((F.col("path") == "") & (F.col("host") != ""), fitting_rule(F.col("host"), F.lit("/"), rules)["verdict"])
    return pages.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", "shared", top, F.lit(otherwise)).alias("verdict"))


def judged_pages(spark, tables_dir: str) -> DataFrame:
    """Judge the url of every page by the standard rules and the links between pages."""
    pages = read_table(spark, tables_dir, "pages")
    return judged(pages, page_links(pages))
