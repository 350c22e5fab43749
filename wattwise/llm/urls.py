"""Judge URLs by host and path rules, and carry the verdict to other addresses of a page."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm.common import stored, table
from wattwise.llm.components import connected_components

#: (host, path, verdict) of the rules that the pages are judged by.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
#: Query parameters that do not change which page is shown.
TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|ref|gclid|fbclid)=[^&#]*&?"


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """The address a site redirects to: https, lower-case host, no fragment, no tracking."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1), TRACKING, "")
    plain = F.concat(F.lit("https://"), url_host(url), F.regexp_replace(url_path(url), "/+$", ""), F.regexp_replace(query, "[?&]$", ""))
    return F.when(F.contains(url, F.lit("://")), plain)


def declared_links(html: Column) -> Column:
    """Addresses that a page names as its canonical or redirect target."""
    links = F.regexp_extract_all(html, F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    named = F.filter(links, lambda tag: tag.rlike(r"(?i)rel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))
    return F.transform(named, lambda tag: F.regexp_extract(tag, r"(?i)(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)([^\"'>\s]+)", 1))


def _without_dots(path: Column) -> Column:
    """A path with its . and .. steps taken."""
    taken = F.aggregate(
        F.split(F.regexp_replace(path, r"(?<=/)[.]{1,2}$", "$0/"), "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))))
    return F.concat(F.lit("/"), F.regexp_replace(F.array_join(taken, "/"), "^/+", ""))


def resolved_link(link: Column, page: Column) -> Column:
    """The full address of a link on a page, which may leave out the scheme, host or folder."""
    root = F.nullif(F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1), F.lit(""))
    path = url_path(page)
    folder = F.concat(root, F.regexp_replace(path, "[^/]*$", ""), F.when(path == "", "/").otherwise(""))
    full = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(root, "(?s)^(.*?:)//", 1), link))
            .when(F.startswith(link, F.lit("/")), F.concat(root, link))
            .when(link.rlike("^[?#]"), F.concat(root, path, link))
            .otherwise(F.concat(folder, link)))
    rest = F.regexp_extract(full, r"(?s)^[^?#]*(.*)$", 1)
    dotted = url_path(full).rlike(r"/[.]{1,2}(?:/|$)")
    return F.when(dotted, F.concat(F.regexp_extract(full, r"(?s)^(.*?://[^/?#]*)", 1), _without_dots(url_path(full)), rest)).otherwise(full)


def match_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each (host, path), as (host, path, rule, ruling).

    A rule fits its host and all subdomains if the path starts with the rule's. Pairs
    without a fitting rule are left out.
    """
    labels = F.split("host", r"\.")
    suffix = F.explode_outer(F.transform(F.sequence(F.lit(1), F.size(labels)),
                                   lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    hosts = pages.select("host", "path").distinct().select("host", "path", suffix.alias("rule_host"))
    rule = F.concat("rule_host", "rule_path")
    return (hosts.join(rules, "rule_host").filter(F.startswith("path", "rule_path"))
            .groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), "ruling")).alias("best"))
            .select("host", "path", "best.rule", "best.ruling"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict for every page, as (id, host, path, rule, verdict, alias_of).

    A page with a fitting rule gets that rule's verdict. Any other page follows its
    aliases: the addresses joined to it by redirects and canonical links, directly or
    through others. If a rule allows one of them, the page is allowed; else, if a rule
    blocks one, it is blocked; else it is allowed. A page without a URL has empty host
    and path and is allowed. `alias_of` names the group of aliases (null if none).
    Every input row gives one row; repeated rows get equal answers.

    Edges run from each address to the canonical form that the site redirects to and to
    the targets declared in its HTML. The rules judge those targets too, whether or not
    they are pages of their own.
    """
    url, home = F.col("url"), F.col("home")
    target = lambda link: F.struct(canonical_url(link).alias("home"), url_host(link).alias("host"), url_path(link).alias("path"))
    links = F.transform(declared_links(F.col(html_col)), lambda link: resolved_link(link, F.col(url_col)))
    known = stored(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), links.alias("targets"))
                   .select("id", "url", url_host(url).alias("host"), url_path(url).alias("path"), canonical_url(url).alias("home"),
                           F.filter(F.transform("targets", target), lambda x: x["home"].isNotNull()).alias("targets")), "pages")
    found = match_rules(known, rules)
    judged = known.join(found, ["host", "path"], "left")
    edges = known.select(url, home).union(known.select("home", F.explode_outer("targets.home")))
    groups = stored(connected_components(edges).withColumnRenamed("component", "alias_of"), "aliases")
    member = judged.join(groups, url == groups["node"], "left").select(
        "id", "host", "path", "rule", "ruling", F.coalesce("alias_of", "home").alias("alias_of"), "targets")
    member = stored(member, "judged")
    # A target is in the same group as the page that names it.
    named = member.filter(F.size("targets") > 0).select("alias_of", F.explode_outer("targets").alias("to")).select("alias_of", "to.host", "to.path").distinct()
    rulings = member.select("alias_of", "ruling").union(named.join(match_rules(named, rules), ["host", "path"]).select("alias_of", "ruling"))
    # "allow" sorts before "block", so the smallest ruling of a group lets an allow win.
    inherited = rulings.filter("ruling IS NOT NULL").groupBy("alias_of").agg(F.min("ruling").alias("inherited"))
    return member.join(inherited, "alias_of", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruling", "inherited", F.lit("allow")).alias("verdict"), "alias_of")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the built-in rules for every page."""
    rules = spark.createDataFrame(list(RULES), "rule_host string, rule_path string, ruling string")
    return judge_urls(table(spark, folder, "pages"), rules)
