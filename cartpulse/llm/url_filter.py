"""URL filters that aliases can't escape: rules on hosts and paths, carried over redirects and canonical links.

A URL with a rule of its own follows it. The others follow their aliases: URLs that redirects and canonical links
connect, however many steps away, are one group, and a block of one member blocks those without a rule unless
another member is explicitly allowed. Groups are connected components, found on distributed tables of 128-bit URL
digests; pages take part with their URL only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.llm.common import ascii_lower, written
from cartpulse.llm.groups import connected

#: One attribute value in a tag: quoted either way or bare.
_VALUE = r"""\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, with A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_key(url: Column) -> Column:
    """128 bits that stand for host, path and query; null without a host. Scheme and fragment don't tell pages apart."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.unhex(F.md5(F.concat(url_host(url), url_path(url), query).cast("binary"))))


def absolute(link: Column, page: Column) -> Column:
    """``link`` as it reads on ``page``: with a scheme, or starting at the site, its root or the page's folder."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    folder = F.when(folder.endswith("/"), folder).otherwise(F.concat(folder, F.lit("/")))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
             .when(link.startswith("//"), F.concat(F.lit("http:"), link))
             .when(link.startswith("/"), F.concat(site, link))
             .otherwise(F.concat(folder, link)))


def declared_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` for the canonical links and refreshing redirects in the pages' html. Null pages have none."""
    html, url = F.col(html_col), F.col(url_col)
    href, content = (r"(?i)\bhref" + _VALUE), (r"(?i)\bcontent" + _VALUE)

    def value(tag: Column, pattern: str) -> Column:
        return F.concat(*[F.regexp_extract(tag, pattern, i) for i in (1, 2, 3)])

    canonical = F.transform(F.regexp_extract_all(html, F.lit(_CANONICAL), F.lit(0)), lambda tag: value(tag, href))
    refresh = F.transform(F.regexp_extract_all(html, F.lit(_REFRESH), F.lit(0)),
                          lambda tag: F.regexp_extract(value(tag, content), r"(?i)url\s*=\s*['\"]?([^'\"\s]+)", 1))
    link = F.trim(F.replace(F.col("link"), F.lit("&amp;"), F.lit("&")))
    return (pages.select(url.alias("source"), F.explode(F.concat(canonical, refresh)).alias("link"))
                 .filter((link != "") & F.col("source").isNotNull()).select("source", absolute(link, F.col("source")).alias("target")))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``key, rule, action`` for the URLs (``key, host, path``, no key twice) that a rule (``host, path, action``) fits; the longest wins.

    Of equally long rules that with the longer host wins, and of equal ones an allowing one.
    """
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    named = rules.select(ascii_lower(F.col("host")).alias("domain"), F.coalesce("path", F.lit("")).alias("start"), "action")
    fits = (urls.filter("host != ''").select("key", "path", F.explode(domains).alias("domain")).join(named, "domain")
                .filter(F.col("path").startswith(F.col("start"))))
    rule = F.concat("domain", "start")
    best = F.max(F.struct(F.char_length(rule).alias("length"), F.char_length("domain").alias("domain"), (F.col("action") == "allow").alias("allow"),
                          rule.alias("rule"), "action")).alias("best")
    return fits.groupBy("key").agg(best).select("key", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, default: str = "allow", url_col: str = "url",
               html_col: str | None = "html") -> DataFrame:
    """``pages`` with ``host, path, rule, verdict``; columns of these names are replaced.

    ``rules`` has ``host, path, action``: a rule fits its host and all subdomains where the path starts with its own.
    ``redirects`` has ``source, target`` as a crawler logs them; links declared in the html are added unless ``html_col``
    is None. URLs that neither have a rule nor an alias with one get ``default``, as do null URLs and those without ``://``.
    Repeated rows, links and rules change nothing.
    """
    url = F.col(url_col)
    links = [] if redirects is None else [redirects.select("source", "target")]
    if html_col is not None:
        links.append(declared_links(pages, url_col, html_col))
    known = pages.select(url.alias("url"))
    if links:
        joined = links[0] if len(links) == 1 else links[0].unionByName(links[1])
        edges = written(joined.select("source", "target", url_key(F.col("source")).alias("a"), url_key(F.col("target")).alias("b"))
                              .filter("a != b"), "url-links")
        known = known.union(edges.select("source")).union(edges.select("target"))
    urls = (known.select(url_key(F.col("url")).alias("key"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                 .filter("key IS NOT NULL").dropDuplicates(["key"]))
    found = written(matched_rules(urls, rules), "url-rules")
    if links:
        groups = connected(edges.select("a", "b"))
        members = groups.union(groups.select(F.col("root").alias("id"), "root")).distinct()
        decided = (members.join(found, F.col("id") == F.col("key")).groupBy("root")
                          .agg(F.min("action").alias("inherited")))  # "allow" comes before "block"
        inherited = members.join(decided, "root").select(F.col("id").alias("key"), "inherited")
        found = found.join(inherited, "key", "full")
    else:
        found = found.withColumn("inherited", F.lit(None).cast("string"))
    verdicts = found.select(F.col("key").alias("__key"), F.col("rule").alias("__rule"), F.coalesce("action", "inherited").alias("__verdict"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.withColumn("__url", url_key(url)).join(verdicts, F.col("__url") == F.col("__key"), "left")
                 .select(*kept, url_host(url).alias("host"), url_path(url).alias("path"), F.col("__rule").alias("rule"),
                         F.coalesce("__verdict", F.lit(default)).alias("verdict")))
