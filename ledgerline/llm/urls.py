"""Url filters: fixed rules first, then the reputation of hosts by empirical Bayes.

A host's share of bad pages is uncertain when few of its pages are labelled.
It is therefore shrunk: a beta prior for a host has the mean of its registered
domain, that of a domain the mean of its suffix, and that of a suffix the mean
of all labelled pages. How strongly each level is shrunk is estimated from how
much the groups of that level differ. A host is blocked if the lower bound of
its posterior share of bad pages exceeds a limit, so that a few bad pages
don't condemn a host that is hardly known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What may stand before a country code in a public suffix, as in co.uk.
SECOND_LEVELS = "ac|co|com|edu|gov|net|org"
# Block a host if its share of bad pages exceeds this with a one-sided probability of about 95 %.
BAD_SHARE, BOUND = 0.5, 1.645
# Least and most labelled pages that a prior may weigh as much as.
STRENGTHS = (1.0, 1000.0)


def _after_scheme(url: Column) -> Column:
    found = F.instr(url, "://")
    return F.when(found > 0, F.substring(url, found + 3, F.length(url))).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def suffix_of(host: Column) -> Column:
    """The public suffix of a host: its last label, or two as in co.uk."""
    return F.regexp_extract(host, rf"((?:(?<=\.)(?:{SECOND_LEVELS})\.[a-z]{{2}}|[^.:]*))(?::\d*)?$", 1)


def domain_of(host: Column) -> Column:
    """The registered domain of a host: its suffix and one label more."""
    return F.regexp_extract(
        host, rf"([^.]*\.(?:(?:{SECOND_LEVELS})\.[a-z]{{2}}|[^.:]*)|^[^.:]*)(?::\d*)?$", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, written host and path start, that fits; null if none does.

    A rule fits its host and all subdomains of it.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own, _, start = rule.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _strength(groups: DataFrame) -> float:
    """Labelled pages that the prior of a level weighs as much as, by the method of moments."""
    share = F.col("bad") / F.col("n")
    total = groups.agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).first()
    if not total["n"] or not 0 < total["bad"] < total["n"]:
        return STRENGTHS[1]
    mean = total["bad"] / total["n"]
    r = groups.where("n > 0").agg(F.count("n").alias("groups"), F.sum(F.col("n") ** 2).alias("squares"),
                                  F.sum(F.col("n") * (share - mean) ** 2).alias("spread")).first()
    noise = mean * (1 - mean)
    room = total["n"] - r["squares"] / total["n"]
    between = (r["spread"] - noise * (r["groups"] - 1)) / room if room > 0 else 0.0
    alike = min(max(between / noise, 1e-9), 1.0)
    return min(max((1 - alike) / alike, STRENGTHS[0]), STRENGTHS[1])


def _posterior(groups: DataFrame, prior: Column) -> DataFrame:
    """``groups(bad, n)`` with their posterior share of bad pages and the pages it rests on."""
    weight = _strength(groups)
    size = F.col("n") + weight
    return groups.withColumns({"share": (F.col("bad") + weight * prior) / size, "size": size})


def _with_prior(groups: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """``groups`` with the posterior share of the level above as their prior mean."""
    return groups.join(stored(above.select(key, F.col("share").alias("prior")), f"{key}-shares"), key)


def reputations(pages: DataFrame) -> DataFrame:
    """``(host, labelled, share, bound)`` for every host of ``pages(host, bad)``.

    ``bad`` is 1 or 0, or null where a page has no label. ``labelled`` counts
    pages with one, ``share`` is the posterior mean of bad ones, ``bound`` its
    lower bound. A host without labelled pages has what its domain suggests.
    """
    counts = F.coalesce(F.sum("bad"), F.lit(0)).cast("double").alias("bad"), F.sum("n").alias("n")
    hosts = stored(pages.groupBy("host").agg(F.sum("bad").alias("bad"), F.count("bad").alias("n")).select(
        "host", domain_of(F.col("host")).alias("domain"), suffix_of(F.col("host")).alias("suffix"),
        F.coalesce("bad", F.lit(0)).cast("double").alias("bad"), "n"), "hosts")
    domains = stored(hosts.groupBy("domain", "suffix").agg(*counts), "domains")
    suffixes = stored(domains.groupBy("suffix").agg(*counts), "suffixes")
    total = suffixes.agg(*counts).first()
    suffixes = _posterior(suffixes, F.lit(total["bad"] / total["n"] if total["n"] else 0.0))
    domains = _posterior(_with_prior(domains, suffixes, "suffix"), F.col("prior"))
    hosts = _posterior(_with_prior(hosts, domains, "domain"), F.col("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("size") + 1))
    return hosts.select("host", F.col("n").alias("labelled"), "share",
                        F.greatest(F.col("share") - BOUND * deviation, F.lit(0.0)).alias("bound"))


def judge(pages: DataFrame, rules: dict[str, str], bad_share: float = BAD_SHARE) -> DataFrame:
    """``(page_id, host, path, rule, verdict, share, bound)`` for every row of ``pages(page_id, url, bad)``.

    ``rules`` maps host and path start to ``allow`` or ``block``. Pages that no
    rule fits are judged by their host's reputation. Null urls and urls without
    ``://`` have an empty host, which has a reputation like any other.
    """
    parted = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "bad")
    known = stored(reputations(parted), "reputations")
    chosen = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        chosen = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(chosen)
    return (parted.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .join(known, "host")
            .select("page_id", "host", "path", "rule",
                    F.coalesce(chosen, F.when(F.col("bound") > bad_share, "block").otherwise("allow")).alias("verdict"),
                    "share", "bound"))
