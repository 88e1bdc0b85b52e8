"""URL filters: explicit rules first, host reputation for the rest.

Pages with a known outcome teach how often pages of a host are bad. Hosts with few such pages are
shrunk towards their registered domain, domains towards their suffix and suffixes towards the
overall rate, each through a beta-binomial prior whose strength is estimated from the spread of the
groups. A host is blocked when the lower bound of its posterior bad rate is high enough, so little
evidence never blocks. Everything is DataFrame aggregation and joins; counts are summed before any
exchange, so a host or domain with most of the pages costs no more than any other."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Second-level labels under which country-code registries register domains.
REGISTRY_LABELS = ("co", "com", "net", "org", "gov", "edu", "ac", "or", "ne", "go")


class UrlRule(NamedTuple):
    """``prefix`` is a host and the beginning of a path, such as ``example.org/blog/``."""
    verdict: str
    prefix: str


URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of verdict and prefix; null if none does. Of rules
    of one length the first in the table counts."""
    found = [F.when(
        ((host == (name := r.prefix.partition("/")[0])) | host.endswith(f".{name}"))
        & path.startswith(r.prefix[len(name):]),
        F.struct(F.lit(r.verdict).alias("verdict"), F.lit(r.prefix).alias("prefix")))
        for r in sorted(rules, key=lambda r: -len(r.prefix))]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict:string,prefix:string>")


def registered_domain(host: Column) -> Column:
    """The last two labels of a host, or three where the second last is a registry's own label under
    a two-letter country code."""
    registry = rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}"
    found = F.regexp_extract(host, rf"([^.]+\.(?:{registry}|[^.]+))$", 1)
    return F.when(found != "", found).otherwise(host)


def _strength(groups: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """Prior strength, in pages, of the groups' common beta distribution: the moment estimate from
    the spread of their bad rates (columns ``n``, ``bad``) beyond what chance gives."""
    s = groups.where("n > 0").agg(
        F.count("*").alias("g"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("sq"),
        F.sum(F.col("n") * F.col("n")).alias("nn")).first()
    if not s["g"] or s["g"] < 2 or s["bad"] in (0, s["n"]):
        return most
    p, free = s["bad"] / s["n"], s["g"] - 1
    noise = p * (1 - p)
    between = (s["sq"] - s["n"] * p * p - noise * free) / (s["n"] - s["nn"] / s["n"])
    return most if between <= noise / most else min(most, max(least, noise / between - 1))


def host_bad_rates(pages: DataFrame, host_col: str = "host", bad_col: str = "bad",
                   z: float = 1.645) -> DataFrame:
    """One row per host with the posterior mean ``bad_rate`` and its lower bound ``bad_bound``.

    ``bad_col`` holds 1 or 0 where a page's outcome is known, else null. Hosts without any known
    page get the rate of their domain or suffix. ``z`` is the bound's distance in standard
    deviations. An empty table gives no rows."""
    hosts = (pages.select(F.col(host_col).alias("host"), F.col(bad_col).cast("long").alias("bad"))
             .groupBy("host").agg(F.count("bad").alias("n"),
                                  F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")))
    hosts = hosts.withColumn("domain", registered_domain(F.col("host")))
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    domains = domains.withColumn("suffix", F.expr("substring(domain, locate('.', domain) + 1)"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    total = suffixes.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    overall = ((total["bad"] or 0) + 0.5) / ((total["n"] or 0) + 1)

    def shrunk(prior: Column, strength: float) -> Column:
        return (F.col("bad") + strength * prior) / (F.col("n") + strength)

    by_suffix = suffixes.select("suffix", shrunk(F.lit(overall), _strength(suffixes)).alias("up"))
    by_domain = domains.join(by_suffix, "suffix").select(
        "domain", shrunk(F.col("up"), _strength(domains)).alias("up"))
    weight = _strength(hosts)
    rate, size = shrunk(F.col("up"), weight), F.col("n") + weight
    return (hosts.join(by_domain, "domain").select("host", "n", rate.alias("bad_rate"), (
        rate - z * F.sqrt(rate * (1 - rate) / (size + 1))).alias("bad_bound")))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = URL_RULES, id_col: str = "page_id",
               url_col: str = "url", block_above: float = 0.5) -> DataFrame:
    """``allow`` or ``block`` for every page, with the host, the path and the rule that decided.

    Pages that a rule decides are the known outcomes from which host reputation is learned; it
    decides the others: ``block`` where the host's ``bad_bound`` exceeds ``block_above``. A null url
    or one without ``://`` has an empty host and path. Repeated ids and urls are judged row by row."""
    parts = pages.select(id_col, url_host(F.col(url_col)).alias("host"),
                         url_path(F.col(url_col)).alias("path"))
    ruled = parts.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    rates = host_bad_rates(ruled.select("host", (F.col("fit.verdict") == "block").cast("int")
                                        .alias("bad")))
    learned = F.when(F.col("bad_bound") > block_above, "block").otherwise("allow")
    return ruled.join(rates, "host", "left").select(
        id_col, "host", "path", F.col("fit.prefix").alias("rule"),
        F.coalesce("fit.verdict", learned).alias("verdict"), "bad_rate", "bad_bound")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL filters for every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
