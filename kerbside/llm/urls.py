"""URL filter that treats redirected and canonical addresses as one page.

Allow and block rules name a host and a path prefix. A page that no rule fits takes the
decision of its aliases: redirects and canonical links join addresses into groups
(connected components), and a block of one address holds for the whole group, unless a
rule explicitly allows one of its addresses.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.components import connected_components


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host of a URL with A-Z lower-cased; empty without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Longest rule for a page, as (length, rule, verdict); NULL if none fits."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(
            F.lit(len(r.host + r.path)).alias("length"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules
    ]
    return F.greatest(*fits, F.lit(None), F.lit(None)) if fits else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def address(url: Column) -> Column:
    """What names a page on the web: host, path and query, whatever the scheme and fragment."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.when(rest == "", F.lit("/")).otherwise(rest)))


def _target(url: Column, link: Column) -> Column:
    """Absolute form of a link found on the page ``url``."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    link = F.replace(F.trim(link), F.lit("&amp;"), F.lit("&"))
    return (
        F.when(link == "", None).when(link.contains("://"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(url, "(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(root, link))
        .otherwise(F.concat(F.when(folder.endswith("/") & (folder != F.regexp_extract(url, "(?s)^(.*?://)", 1)), folder).otherwise(F.concat(root, F.lit("/"))), link))
    )


def declared_aliases(pages: DataFrame) -> DataFrame:
    """(src, dst) URLs: each page with the canonical link or refresh redirect that its HTML declares."""
    tags = {
        r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>": r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)",
        r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>": r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)",
    }
    links = F.array(*(F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1) for tag, value in tags.items()))
    found = pages.where("url is not null and html is not null").select("url", F.explode(links).alias("link")).where("link <> ''")
    return found.select(F.col("url").alias("src"), _target(F.col("url"), F.col("link")).alias("dst"))


def filter_urls(pages: DataFrame, rules: list[Rule], aliases: DataFrame) -> DataFrame:
    """Judge every page.

    ``aliases`` (src, dst) are pairs of URLs known to show the same page. ``rules`` become one
    expression each, so a list may hold some thousands. Returns page_id, host, path, rule
    and verdict, a row for each input row. A page's own rule decides first; without one, an allowed
    alias means allow, else a blocked alias means block, else allow. NULL URLs and those
    without ``://`` have empty parts and no aliases.
    """
    judged = pages.select("page_id", "url").select(
        "page_id", address(F.col("url")).alias("address"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    ).withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))

    ends = aliases.select(address(F.col("src")).alias("src"), address(F.col("dst")).alias("dst"))
    groups = connected_components(ends)
    as_url = F.concat(F.lit("//://"), F.col("node"))
    ruled = groups.withColumn("own", fitting_rule(host_of(as_url), path_of(as_url), rules)["verdict"])
    decided = ruled.groupBy("component").agg(F.min("own").alias("spread"))  # "allow" comes before "block"
    by_alias = groups.join(decided.where("spread is not null"), "component").select(F.col("node").alias("address"), "spread")
    return judged.join(by_alias, "address", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled page, by rule or by its declared aliases."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return filter_urls(pages, RULES, declared_aliases(pages))
