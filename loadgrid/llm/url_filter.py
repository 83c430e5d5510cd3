"""URL filters that hold for every address of a page.

Rules name hosts and paths. A page may have several addresses: redirects and
canonical links say which. Addresses that such links connect form a group, found as
connected components, and what the rules decide for one of them goes to those that
no rule fits. An allow rule in a group outranks its blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadgrid.llm.common import stored
from loadgrid.llm.components import connected_components

# Query parameters that name a visitor's source, not a page.
TRACKING = "utm_[a-z]+|ref|fbclid|gclid|session_?id"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """A struct of the longest fitting rule's ``text`` and ``allow``; null if none fits."""
    out = F.lit(None).cast("struct<text:string,allow:boolean>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | F.endswith(host, F.lit("." + r.host))) & F.startswith(path, F.lit(r.path))
        out = F.when(fits, F.struct(F.lit(r.text).alias("text"), F.lit(r.allow).alias("allow"))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """An address without what doesn't change the page: scheme, fragment, tracking, last slash."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(f"(?i)^({TRACKING})=")), "&")
    place = F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(url.contains("://"), F.concat(place, F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))).otherwise(url)


def without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` segments carried out."""
    step = lambda done, x: (
        F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.concat(done, F.array(x)))
    )
    # A last segment of dots names a folder, which ends in a slash.
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.when(path.contains("/."), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")).otherwise(path)


def resolved(link: Column, base: Column) -> Column:
    """The url that ``link`` means on the page ``base``; null if it names no host."""
    site = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_replace(path_of(base), "[^/]*$", "")
    whole = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path_of(base), link))
        .when(link.startswith("#"), base)
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )
    start, rest = (lambda u, k=k: F.regexp_extract(u, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)$", k) for k in (1, 2))
    tidy = lambda u: F.when(host_of(u) != "", F.concat(start(u), without_dots(path_of(u)), rest(u)))
    # Within transform() the url is computed once, however often it is used.
    return F.get(F.transform(F.array(whole), tidy), 0)


def page_links(pages: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of urls that redirects and canonical links in ``pages.html`` connect."""
    tag = lambda name, mark: F.regexp_extract("html", rf"(?is)<{name}\b[^>]*{mark}[^>]*>", 0)
    canonical = F.regexp_extract(tag("link", r"\brel\s*=\s*[\"']?canonical\b"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(tag("meta", r"\bhttp-equiv\s*=\s*[\"']?refresh\b"), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    root = F.regexp_extract(tag("base", r"\bhref\b"), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    links = pages.select("url", root.alias("root"), F.explode(F.array(canonical, refresh)).alias("to")).where("to != '' and url is not null")
    # Relative links start from the page's url, or from what its base element names.
    base = F.when(F.col("root") != "", resolved(F.col("root"), F.col("url")))
    links = links.select("url", "to", F.coalesce(base, "url").alias("base"))
    return links.select(F.col("url").alias("a"), resolved(F.col("to"), F.col("base")).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: list[UrlRule], links: DataFrame, default_allow: bool = True) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages``.

    ``links`` has pairs ``(a, b)`` of urls that lead to the same page. The longest
    fitting rule decides. Without one, a page is allowed if its group has an allowed
    url, else blocked if it has a blocked one, else ``default_allow`` holds. Linked
    urls count also where no row of ``pages`` has them; rules are tried on them as
    written, since an :func:`address` lacks the last slash. A null url has no rule
    and no group.
    """
    words = lambda allow: F.when(allow, F.lit("allow")).otherwise(F.lit("block"))
    url = F.col("url")
    out = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("at"))
    out = out.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    links = stored(links.select("a", "b"), "page-links")
    roots = connected_components(links.select(address(F.col("a")), address(F.col("b"))).toDF("a", "b"))
    groups = roots.union(roots.select("root", "root").distinct()).toDF("at", "group")
    linked = links.select(F.explode(F.array("a", "b")).alias("url"))
    own = linked.select(address(url).alias("at"), fitting_rule(host_of(url), path_of(url), rules)["allow"].alias("allow"))
    decided = own.union(out.select("at", "fits.allow")).where("allow is not null").groupBy("at").agg(F.max("allow").alias("allow"))
    by_group = groups.join(decided, "at").groupBy("group").agg(F.max("allow").alias("group_allow"))
    by_address = decided.join(groups, "at", "left_anti").union(groups.join(by_group, "group").select("at", "group_allow"))
    out = out.join(by_address.toDF("at", "group_allow"), "at", "left")
    verdict = words(F.coalesce("fits.allow", "group_allow", F.lit(default_allow)))
    return out.select("page_id", "url", "host", "path", F.col("fits.text").alias("rule"), verdict.alias("verdict"))
