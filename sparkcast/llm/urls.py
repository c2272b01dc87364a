"""Block or allow pages by their address and by what their address redirects to.

Rules name a host and the start of a path. An address that no rule fits takes over the
decision of its aliases, the addresses that redirects and canonical links tie it to.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkcast.llm.components import connected_components
from sparkcast.session import settle

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Lower-case host; empty for null and for what has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty for null and for what has no ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``a, b``: addresses of pages and of the canonical page or refresh target that they name."""
    tag = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
    refresh = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
    targets = F.array(F.regexp_extract("html", tag, 1), F.regexp_extract("html", refresh, 1))
    return (pages.select(F.col("url").alias("a"), F.explode(targets).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").contains("://")))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url, rule, verdict`` of the longest rule that fits each address (one row per address).

    A rule fits its host and all subdomains where the path starts with the rule's path. Rules
    are found by equal hosts, so a list of millions works too. Of equally long ones, allow wins.
    """
    parts = F.split(host_of(F.col("url")), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    u = urls.select("url", path_of(F.col("url")).alias("path"), F.explode(hosts).alias("host"))
    r = rules.select(F.col("host"), F.col("path").alias("start"), "verdict", F.concat("host", "path").alias("rule"))
    fits = u.join(r, "host").where(F.col("path").startswith(F.col("start")))
    best = F.max(F.struct(F.length("rule").alias("n"), (F.col("verdict") == "allow").alias("allow"), "rule", "verdict"))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    ``rules`` has ``host, path, verdict`` ("block" or "allow"); ``links`` has ``a, b``, addresses
    that lead to the same page. An address's own rule decides. Without one it is blocked if an
    alias is blocked and none is explicitly allowed. A null address is allowed.
    """
    aliases = connected_components(links)
    urls = pages.select("url").where(F.col("url").isNotNull()).union(aliases.select("node")).distinct()
    ruled = settle(fitting_rules(urls, rules), "ruled-urls")
    groups = (aliases.join(ruled, F.col("node") == F.col("url")).groupBy("component")
              .agg((F.max((F.col("verdict") == "block").cast("int")) > F.max((F.col("verdict") == "allow").cast("int"))).alias("blocked"))
              .where("blocked"))
    taken_over = aliases.join(groups, "component").select(F.col("node").alias("url"), F.lit("block").alias("alias_verdict"))
    return (pages.select("page_id", "url").join(ruled, "url", "left").join(taken_over, "url", "left")
            .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict")))
