"""Block and allow decisions for page addresses, carried over to their aliases.

A page may be reached under several addresses: a redirect or a canonical link
says so. Those links are edges, connected addresses are aliases, and an
address without a rule of its own is blocked when a rule blocks one of its
aliases. A rule of its own always comes first, so an explicit allow holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.storage import staged
from .components import components


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host, its subdomains and a path."""

    verdict: str
    host: str
    path: str


DEFAULT_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

# Whole tags end at the next angle bracket. The patterns never go back over what
# they have read, so a page takes time in proportion to its length.
LINKING_TAG = r"(?i)<(?:link|meta)\b[^<>]*+>"
CANONICAL = r"(?i)\brel\s*+=\s*+[\"']?canonical\b"
REFRESH = r"(?i)\bhttp-equiv\s*+=\s*+[\"']?refresh\b"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment,
    with A-Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """A url without scheme and fragment, which do not change the page."""
    return F.concat(host_of(url), F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1))


def _best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct, or null. The policy is a short
    list, so it is a literal and needs no join."""
    fields = ("length", "rule", "host", "path", "verdict")
    known = F.array(*[
        F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, (len(r.host + r.path), r.host + r.path, r.host, r.path, r.verdict))])
        for r in rules
    ])
    fits = lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"]))) & path.startswith(r["path"])
    return F.array_max(F.filter(known, fits))


def page_links(pages: DataFrame) -> DataFrame:
    """``address, target``: canonical links and page redirects in the html.
    Relative targets are resolved against the page's own url. Of several tags of
    a kind, the first one counts."""
    tags = pages.select("url", F.regexp_extract_all("html", F.lit(LINKING_TAG), F.lit(0)).alias("tags"))
    value = lambda kind, name: F.regexp_extract(F.get(F.filter("tags", lambda t: t.rlike(kind)), F.lit(0)), name, 1)
    canonical = value(CANONICAL, r"(?i)\bhref\s*+=\s*+[\"']?([^\"'\s>]++)")
    redirect = value(REFRESH, r"(?i)\burl\s*+=\s*+[\"']?([^\"'\s>]++)")
    links = tags.select("url", F.explode(F.array(canonical, redirect)).alias("to")).where(F.length("to") > 0)
    to, host = F.col("to"), host_of(F.col("url"))
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    full = (
        F.when(to.contains("://"), to)
        .when(to.startswith("//"), F.concat(F.lit(":"), to))
        .when(to.startswith("/"), F.concat(F.lit("://"), host, to))
        .otherwise(F.concat(F.lit("://"), host, F.when(folder == "", "/").otherwise(folder), to))
    )
    return links.select(_address(F.col("url")).alias("address"), _address(full).alias("target")).where("address <> target")


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``redirects`` may add edges known from a crawl log, as ``address, target``
    without scheme. An address that neither a rule nor an alias decides is
    allowed. A null url has empty host and path, no rule and no alias. Null
    html has no links. Pages that share a url are each judged alike.
    """
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.unionByName(redirects.select("address", "target"))
    aliases = staged(components(edges, "address", "target"), "page-aliases")

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = (
        pages.select("page_id", host.alias("host"), path.alias("path"), _address(F.col("url")).alias("address"))
        .withColumn("_best", _best_rule(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "address", F.col("_best.rule").alias("rule"), F.col("_best.verdict").alias("own"))
    )
    split = F.regexp_extract("node", r"^([^/?]*)([^?]*)", 1), F.regexp_extract("node", r"^([^/?]*)([^?]*)", 2)
    ruled = aliases.withColumn("_best", _best_rule(*split, rules))
    blocked = ruled.where(F.col("_best.verdict") == "block").select("component").distinct()
    spread = ruled.where("_best IS NULL").join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit("block").alias("spread"))
    return judged.join(spread, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "spread", F.lit("allow")).alias("verdict")
    )
