"""URL filters: fixed rules, and the reputation of hosts learned from labelled pages.

Most hosts have few labelled pages or none, so their own share of bad pages says little. It
is drawn towards that of the registered domain, which is drawn towards that of the suffix,
and that towards the share of all pages. How strongly follows from the data: the more alike
the members of a group are, the more a member without labels of its own is judged by the group.
A host is blocked only if its share of bad pages is high with near certainty.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import gather_small, read_table, staged

#: (host with the start of a path, verdict); a rule also holds for all subdomains.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Names under which anyone can register a domain, besides the last label alone.
SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")
#: Hosting names, each of whose subdomains is a site of its own.
HOSTING = ("example.com", "example.net", "example.org")
#: A host is blocked if more than MAX_BAD of its pages are bad with this certainty.
MAX_BAD, CERTAINTY = 0.3, 0.95
#: Bounds for the weight of a group, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 0.5, 10_000.0
BROADCAST_HOSTS = 1_000_000


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as (rule, verdict), or null. For up to some hundred rules."""
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start if "/" in rule else "")
        out = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def registered_domain(host: Column, suffixes: Sequence[str]) -> tuple[Column, Column]:
    """(registered domain, suffix) of a host; a port or user name doesn't count."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    known = "|".join(s.replace(".", r"\.") for s in sorted(suffixes, key=len, reverse=True))
    suffix = F.regexp_extract(name, rf"(?:^|\.)({known + '|' if known else ''}[^.]*)$", 1)
    domain = F.regexp_extract(name, rf"([^.]+\.(?:{known + '|' if known else ''}[^.]*))$", 1)
    return F.when(domain == "", name).otherwise(domain), suffix


def group_weight(groups: DataFrame) -> float:
    """How many pages the share of the group above is worth, from (n, bad, expected) of its members.

    Members that differ more from what is expected than chance explains make it small.
    """
    spread = F.col("expected") * (1 - F.col("expected"))
    excess, pairs = groups.agg(
        F.sum(F.pow(F.col("bad") - F.col("n") * F.col("expected"), 2) - F.col("n") * spread),
        F.sum(F.col("n") * (F.col("n") - 1.0) * spread)).first()
    if not pairs:
        return LEAST_WEIGHT  # no member has two labelled pages, which would show how alike they are
    return min(max(pairs / excess - 1, LEAST_WEIGHT), MOST_WEIGHT) if excess > 0 else MOST_WEIGHT


def beta_quantile(a: np.ndarray, b: np.ndarray, q: float, steps: int = 4001) -> np.ndarray:
    """The q-quantile of beta distributions, by adding up their density over the log odds."""
    centre, spread = np.log(a / b), np.sqrt(1 / a + 1 / a**2 + 1 / b + 1 / b**2)
    odds = centre[:, None] + spread[:, None] * np.linspace(-12, 12, steps)
    density = -a[:, None] * np.logaddexp(0, -odds) - b[:, None] * np.logaddexp(0, odds)
    mass = np.cumsum(np.exp(density - density.max(axis=1, keepdims=True)), axis=1)
    at = (mass < q * mass[:, -1:]).sum(axis=1)
    return 1 / (1 + np.exp(-odds[np.arange(len(a)), np.minimum(at, steps - 1)]))


def host_reputation(pages: DataFrame, suffixes: Sequence[str] = SUFFIXES + HOSTING, certainty: float = CERTAINTY) -> DataFrame:
    """One row per host of ``pages`` (host, bad): host, n_labelled, n_bad, bad_share, bad_at_least.

    ``bad`` is true, false, or null for a page without a label. ``bad_share`` is the expected
    share of bad pages, ``bad_at_least`` what it exceeds with ``certainty``. An empty table gives no rows.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = staged(pages.groupBy("host").agg(F.count("bad").alias("n"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
                   .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "host-outcomes")
    n, bad = hosts.agg(F.sum("n"), F.sum("bad")).first()
    groups = hosts.select(F.lit("").alias("all")).limit(1).select(
        "all", F.lit(n).alias("n"), F.lit(bad).alias("bad"), F.lit(1.0).alias("a"), F.lit(2.0).alias("weight"))
    hosts = hosts.withColumn("all", F.lit(""))
    for parent, level in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        # What the rest of the group above shows, without the member's own pages.
        members = hosts.groupBy(parent, level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).alias("m")
        of_rest = groups["a"] + groups["bad"] - F.col("m.bad")
        pages_of_rest = groups["weight"] + groups["n"] - F.col("m.n")
        members = staged(members.join(groups, parent).select(
            level, "m.n", "m.bad", (of_rest / pages_of_rest).alias("expected"), pages_of_rest.alias("known")), "group-outcomes")
        # The group counts for less where little is known of it.
        weight = 1 / (1 / F.lit(group_weight(members)) + 1 / F.col("known"))
        groups = members.select(level, "n", "bad", (F.col("expected") * weight).alias("a"), weight.alias("weight"))
    groups = groups.select("host", "n", "bad", (F.col("a") + F.col("bad")).alias("a"),
                           (F.col("weight") - F.col("a") + F.col("n") - F.col("bad")).alias("b"))

    @F.pandas_udf("double")
    def at_least(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([
            beta_quantile(a.to_numpy()[i:i + 500], b.to_numpy()[i:i + 500], 1 - certainty) for i in range(0, len(a), 500)] or [[]]))

    return groups.select("host", F.col("n").alias("n_labelled"), F.col("bad").alias("n_bad"), (F.col("a") / (F.col("a") + F.col("b"))).alias("bad_share"),
                        at_least("a", "b").alias("bad_at_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               suffixes: Sequence[str] = SUFFIXES + HOSTING, max_bad: float = MAX_BAD, certainty: float = CERTAINTY) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, n_labelled, bad_share, bad_at_least.

    ``pages`` has page_id and url, ``outcomes`` url and bad (boolean) of labelled pages, of these or
    other hosts. The longest rule that fits decides; without one, a host is blocked if more than
    ``max_bad`` of its pages are bad with ``certainty``. A null url, or one without ``://``, has an
    empty host, which is judged like any other. Repeated rows and null ids give a row each;
    repeated outcomes count each time, null ones not at all. No pages give no rows.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labelled = outcomes.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("boolean").alias("bad"))
    known = rows.select("host", F.lit(None).cast("boolean").alias("bad")).unionByName(labelled)
    reputation = gather_small(staged(host_reputation(known, suffixes, certainty), "host-reputation"), BROADCAST_HOSTS)
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(reputation, "host").withColumn("fits", rule).select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(F.col("bad_at_least") > max_bad, "block").otherwise("allow")).alias("verdict"),
        "n_labelled", "bad_share", "bad_at_least")


def document_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, bad) of the pages whose document is labelled: bad if it is toxic or of low quality.

    The first number that is a part of the path on its own names the document that was made from the page.
    """
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:[./]|$)", 1)
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    made = pages.select("url", F.when(doc_id != "", doc_id).cast("long").alias("doc_id")).filter("doc_id IS NOT NULL")
    return made.join(labels.select("doc_id", bad.alias("bad")), "doc_id").select("url", "bad")


def run_judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a crawl should keep each page, by rules and by the labelled pages of its host."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, document_outcomes(pages, read_table(spark, folder, "labels")))
