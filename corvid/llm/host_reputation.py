"""URL filter: rules first, then the reputation of a page's host by empirical Bayes.

Pages that a rule allows or blocks are labelled outcomes.  They teach how often each host is
bad, and the estimate is shrunk through beta-binomial priors: a host towards its registered
domain, the domain towards its suffix, the suffix towards all pages.  How strongly a level
shrinks follows from how much its members differ.  A page that no rule fits is blocked when the
lower posterior bound of its host's bad share is above ``max_bad``; hosts without labels inherit
their domain's or suffix's estimate with the prior's wide bound.

A null URL or one without ``://`` has an empty host and path and is judged like any other host.
Repeated rows count as separate pages.  Without labelled pages everything is allowed.  An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corvid.session import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Common public suffixes of two labels.  A full list, such as the Public Suffix List, can be given instead.
SECOND_LEVEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                         "or.jp", "co.kr", "com.br", "com.cn", "com.mx", "com.tr", "co.in", "co.za")


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Struct (size, rule, verdict) of the longest fitting rule, or null."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.struct(
        F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
        for r in rules]
    return F.greatest(*fits, F.lit(None)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def _levels(hosts: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Adds the suffix and the registered domain of every host; an address in digits is its own domain.

    The longest of ``suffixes`` that ends a host is its suffix, else its last label.
    """
    labels = F.split("host", r"\.")
    by_size: dict[int, list[str]] = {}
    for suffix in suffixes:
        by_size.setdefault(suffix.count(".") + 1, []).append(suffix.lower())
    n = F.lit(1)
    for size in sorted(by_size):
        n = F.when(F.substring_index("host", ".", -size).isin(by_size[size]), size).otherwise(n)
    numeric = F.col("host").rlike(r"^[0-9.:]*$|^\[")
    return (hosts.withColumn("suffix", F.when(numeric, "").otherwise(F.array_join(F.slice(labels, -F.least(n, F.size(labels)), n), ".")))
            .withColumn("domain", F.when(numeric, F.col("host")).otherwise(
                F.array_join(F.slice(labels, -F.least(n + 1, F.size(labels)), n + 1), "."))))


def _strength(units: DataFrame) -> float:
    """How many labelled pages a prior is worth, from the spread of (n, bad) around the prior mean ``p``."""
    noise = F.col("p") * (1 - F.col("p"))
    total, spread, pairs = units.agg(F.sum(F.col("n") * noise), F.sum((F.col("bad") - F.col("n") * F.col("p")) ** 2),
                                     F.sum(F.col("n") * (F.col("n") - 1) * noise)).first()
    overlap = (spread - total) / pairs if pairs else 0.5
    return 1 / min(max(overlap, 1e-3), 0.9) - 1


def host_reputation(labelled: DataFrame, hosts: DataFrame, suffixes: Sequence[str] = SECOND_LEVEL_SUFFIXES) -> DataFrame:
    """(host, bad_share, lower_bound source columns a and b) for every distinct host of ``hosts``.

    ``labelled`` has (host, bad): one row per labelled page, ``bad`` 0 or 1.  The posterior of
    a host's bad share is Beta(a, b).
    """
    counts = labelled.groupBy("host").agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
    known = stored(_levels(hosts.select("host").distinct().join(counts, "host", "left").na.fill(0, ["n", "bad"]), suffixes), "hosts")
    n, bad = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0))).first()
    level, overall = known, F.lit((bad + 0.5) / (n + 1))
    suffixes = known.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).withColumn("p", overall)
    domains = known.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    for key, table in (("suffix", suffixes), ("domain", domains), ("host", known)):
        units = table if key == "suffix" else table.join(level, "suffix" if key == "domain" else "domain")
        units = stored(units, f"{key}-outcomes")
        s = _strength(units)
        a, b = F.col("bad") + s * F.col("p"), F.col("n") - F.col("bad") + s * (1 - F.col("p"))
        level = units.select(key, (a / (a + b)).alias("p")) if key != "host" else units.select("host", a.alias("a"), b.alias("b"))
    return level


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url", max_bad: float = 0.5,
               deviations: float = 1.645, suffixes: Sequence[str] = SECOND_LEVEL_SUFFIXES) -> DataFrame:
    """(key, host, path, rule, verdict, bad_share, lower_bound) for every page.

    ``rules`` is a short policy list that becomes part of the expression.  ``lower_bound`` is
    the posterior mean less ``deviations`` standard deviations.  ``suffixes`` are public suffixes of more than
    one label, under which sites register their names.
    """
    judged = stored(pages.select(F.col(key).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
                    .withColumn("fit", matching_rule(rules, F.col("host"), F.col("path")))
                    .select("page", "host", "path", "fit.rule", F.col("fit.verdict").alias("ruled")), "ruled-pages")
    labelled = judged.filter("ruled is not null").select("host", (F.col("ruled") == "block").cast("int").alias("bad"))
    a, b = F.col("a"), F.col("b")
    mean = a / (a + b)
    reputation = stored(host_reputation(labelled, judged, suffixes).select(
        "host", mean.alias("bad_share"), F.greatest(F.lit(0.0), mean - deviations * F.sqrt(mean * (1 - mean) / (a + b + 1))).alias("lower_bound")),
        "host-reputation")
    verdict = F.coalesce("ruled", F.when(F.col("lower_bound") > max_bad, "block").otherwise("allow"))
    return judged.join(reputation, "host").select(
        F.col("page").alias(key), "host", "path", "rule", verdict.alias("verdict"), "bad_share", "lower_bound")
