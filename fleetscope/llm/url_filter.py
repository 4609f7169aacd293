"""Block and allow decisions for URLs, carried over redirects and canonical links.

A decision made by a rule for one address holds for all addresses of the same
page: those joined to it by redirects or canonical links, in any direction and
over any number of steps. An explicit allow anywhere among them wins.
"""

from __future__ import annotations

from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.graph import connected_components


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule such as ``example.net/en/`` fits its host, all its subdomains and
    every path that starts with its path."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def canonical_address(url: Column) -> Column:
    """The address that variants of one page share: no scheme, ``www.`` or ``m.``, query, fragment, ``.html`` or last slash."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(url_host(url) != "", F.concat(host, F.regexp_replace(url_path(url), r"(\.html?|/+)$", "")))


def tag_attribute(tag: Column, name: str) -> Column:
    """The value of an attribute of an HTML tag, quoted or not; else empty."""
    pattern = rf"""(?is)[\s"']{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    return F.trim(F.concat(*(F.regexp_extract(tag, pattern, i) for i in (1, 2, 3))))


def first_tag(html: Column, name: str, attribute: str, word: str) -> Column:
    """The first tag ``name`` of which the attribute holds the word, or null."""
    tags = F.regexp_extract_all(html, F.lit(rf"(?is)<{name}\b[^>]*>"), F.lit(0))
    return F.get(F.filter(tags, lambda t: tag_attribute(t, attribute).rlike(rf"(?i)(^|\s){word}(\s|$)")), F.lit(0))


def absolute(page: str | None, target: str | None) -> str | None:
    """The address that a link on a page leads to; null if there is none or it is malformed."""
    try:
        return urljoin(page, target) if page and target else None
    except ValueError:
        return None


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (a, b) from each page's address to its canonical address, canonical link and refresh target, if any."""
    link = tag_attribute(first_tag(F.col(html), "link", "rel", "canonical"), "href")
    move = F.regexp_extract(tag_attribute(first_tag(F.col(html), "meta", "http-equiv", "refresh"), "content"), r"""(?is)\burl\s*=\s*["']?([^"'\s]+)""", 1)
    ends = F.array(F.struct(canonical_address(F.col(url)).alias("b"), F.lit(None).cast("string").alias("target")),
                   *(F.struct(F.lit(None).cast("string").alias("b"), F.nullif(t, F.lit("")).alias("target")) for t in (link, move)))
    found = pages.select(F.col(url).alias("a"), F.explode(ends).alias("e")).select("a", "e.*").where("a is not null and (b is not null or target is not null)")
    return found.select("a", F.coalesce("b", F.udf(absolute, "string")("a", "target")).alias("b")).where("b is not null")


def judge_urls(pages: DataFrame, rules: dict[str, str], links: DataFrame | None = None, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and via_alias to every row.

    ``rules`` maps a rule to ``allow`` or ``block``; it is a short list kept by hand. ``links`` holds edges (a, b)
    between addresses. Where no rule fits, the verdict is that of the aliases: ``allow`` if a rule allows one of them,
    else ``block`` if a rule blocks one, else ``allow``. ``via_alias`` tells that an alias decided. Null addresses and
    those without ``://`` have an empty host and path and are allowed. Columns of these names are replaced.
    """
    def ruled(df: DataFrame, column: str) -> DataFrame:
        df = df.withColumns({"host": url_host(F.col(column)), "path": url_path(F.col(column))})
        df = df.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        said = F.lit(None).cast("string")
        for rule, verdict in rules.items():
            said = F.when(F.col("rule") == rule, verdict).otherwise(said)
        return df.withColumn("verdict", said)

    judged = ruled(pages, url)
    if links is None:
        return judged.withColumns({"verdict": F.coalesce("verdict", F.lit("allow")), "via_alias": F.lit(False)})
    groups = connected_components(links)
    said = F.max(F.when(F.col("verdict") == "allow", 2).when(F.col("verdict") == "block", 1))
    known = ruled(groups, "node").groupBy("component").agg(said.alias("said")).where("said is not null")
    # One row per address and per component: the joins below add no rows.
    aliases = groups.join(known, "component").select(F.col("node").alias("_alias"), F.when(F.col("said") == 1, "block").otherwise("allow").alias("_said"))
    joined = judged.join(aliases, F.col(url) == F.col("_alias"), "left")
    return joined.withColumns({"via_alias": F.col("verdict").isNull() & F.col("_said").isNotNull(), "verdict": F.coalesce("verdict", "_said", F.lit("allow"))}).drop("_alias", "_said")
