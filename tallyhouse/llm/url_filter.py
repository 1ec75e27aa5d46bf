"""URL filtering by explicit rules, falling back to the empirical-Bayes reputation of the host.

A host's rate of bad pages has a beta prior centred on its registered domain's rate. The domain's prior
is centred on its public suffix's rate, and the suffix's on the whole crawl's. The strength of each prior
is estimated from the variance between siblings in the labelled pages. A host is blocked only if even the
lower bound of its posterior rate is too high, so a few bad pages do not block a host in a reputable
domain, while a new host of a spam domain is blocked before any of its pages is labelled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exists,
    expr,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    translate,
    when,
)

from tallyhouse.folders import ScratchFolder, store
from tallyhouse.functions.quoting import unique_column_name
from tallyhouse.llm.columns import (
    struct_array_literal,
    let,
    find_all_matches,
    or_empty,
    flatten_struct,
    with_struct_fields,
)
from tallyhouse.llm.quality import DEFAULT_RULES, evaluate_quality_rules
from tallyhouse.operators.skew import broadcast_or_salted_join

LEVELS = ("site", "domain", "suffix", "crawl")

# The longest name that DNS allows. It also bounds the row size when host rows are broadcast.
MAX_HOST_LENGTH = 253

# Prior strength as a pseudo-count of pages: its bounds, and the default when no siblings can be compared.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 100.0
DEFAULT_STRENGTH = 10.0

# Common two-label public suffixes, and hosting services whose subdomains belong to their customers.
TWO_LABEL_SUFFIXES = """
    co.uk org.uk ac.uk gov.uk com.au net.au org.au edu.au co.nz co.jp ne.jp or.jp ac.jp co.kr com.cn net.cn
    com.tw com.hk com.sg co.in co.id co.za com.br com.ar com.mx com.tr com.ua
    blogspot.com wordpress.com github.io gitlab.io herokuapp.com netlify.app vercel.app pages.dev
""".split()

SPAM_RULES = tuple(
    rule for rule in DEFAULT_RULES if rule.name in ("symbols", "repeated_lines")
)

# URL keywords that indicate gambling, pornography, drugs or pirated software.
BANNED_WORDS = """
    casino casinos poker roulette jackpot bets betting gambling
    porn porno xxx hentai escorts
    viagra cialis pills
    warez keygen
""".split()


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and a ``verdict``.

    ``is_bad`` is a page's label, or null if it is unlabelled. ``bad_rate`` and ``bad_rate_bound``
    are the posterior mean and lower bound for the host. A URL that is null or lacks ``://`` has an
    empty host and path. A host that is empty or too long for DNS has no reputation, and is blocked unless
    a rule matches. Of two equally long rules, the first takes precedence. Duplicate rows each count as evidence.
    Every URL is checked against every rule, so rules suit hand-written exceptions, not full blocklists.

    Empty input gives empty output. Existing columns with the same names as the added ones are replaced.
    """
    reputation = host_reputation(pages, is_bad, confidence, suffixes)
    join_key = unique_column_name("key", pages)
    struct_col = unique_column_name("record", pages)
    reputation = reputation.select(
        col("site").alias(join_key),
        struct("bad_rate", "bad_rate_bound").alias(struct_col),
    )
    parsed = pages.withColumns({"host": url_host(), "path": url_path()}).withColumn(
        join_key, _normalize_host(col("host"))
    )
    scored = flatten_struct(
        broadcast_or_salted_join(parsed, reputation, join_key, "left").drop(join_key),
        struct_col,
    )
    reputation_verdict = when(col("bad_rate_bound") <= max_bad_rate, "allow").otherwise(
        "block"
    )

    def resolve_verdict(rule: Column) -> Column:
        verdict = coalesce(rule["verdict"], reputation_verdict)
        return struct(
            concat(rule["host"], rule["path"]).alias("rule"), verdict.alias("verdict")
        )

    return with_struct_fields(
        scored, let(_longest_matching_rule(rules), resolve_verdict)
    )


def host_reputation(
    pages: DataFrame,
    is_bad: Column,
    confidence: float = 0.95,
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior rate of bad pages for each ``site``: a host without userinfo, port or trailing dot.

    The lower bound uses a normal approximation, which is accurate when the rate is near 0.5.
    """
    labels = pages.select(
        _normalize_host(url_host()).alias("site"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    n, n_bad = (
        F.sum(when(condition, col("count")).otherwise(0.0))
        for condition in (isnotnull("is_bad"), col("is_bad"))
    )
    sites = (
        labels.filter("site != ''").groupBy("site", "is_bad").count().groupBy("site")
    )
    sites = _with_ancestors(sites.agg(n.alias("n"), n_bad.alias("bad")), suffixes)
    with ScratchFolder(pages.sparkSession) as scratch:
        priors, strength = _with_priors(scratch.store(sites), LEVELS, scratch)
        posterior_strength = strength + col("n")
        rate = (strength * col("prior") + col("bad")) / posterior_strength
        lower_bound = rate - NormalDist().inv_cdf(confidence) * sqrt(
            rate * (1 - rate) / (posterior_strength + 1)
        )
        scored = priors.withColumns(
            {"bad_rate": rate, "bad_rate_bound": greatest(lower_bound, lit(0.0))}
        )
        return store(
            scored.select(
                *LEVELS[:-1], "n", "bad", "prior", "bad_rate", "bad_rate_bound"
            )
        )


def looks_like_spam(html: Column) -> Column:
    """Flag symbol-heavy or repetitive text, as a heuristic for unlabelled pages. Null if there are no visible words."""
    visible_text = regexp_replace(
        html, r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>", "\n"
    )
    quality = evaluate_quality_rules(
        regexp_replace(visible_text, r"&(?!amp;)#?\w+;", " "), SPAM_RULES
    )
    return let(quality, lambda result: when(result["n_words"] > 0, ~result["kept"]))


def has_banned_word(url: Column, words: Sequence[str] = BANNED_WORDS) -> Column:
    """Flag URLs with a whole alphabetic token in ``words``, as a heuristic for unlabelled pages."""
    return exists(
        find_all_matches(lower(or_empty(url)), r"\p{L}+"),
        lambda word: word.isin(*words),
    )


def url_host() -> Column:
    host = regexp_extract(or_empty("url"), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path() -> Column:
    return regexp_extract(or_empty("url"), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    return when(length(site) <= MAX_HOST_LENGTH, site).otherwise("")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def matches_url(rule: Column) -> Column:
        page_host, rule_host = (
            concat(lit("."), host) for host in (col("host"), rule["host"])
        )
        return page_host.endswith(rule_host) & col("path").startswith(rule["path"])

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_array = struct_array_literal(
        map(UrlRule._asdict, longest_first),
        "verdict: string, host: string, path: string",
    )
    return get(F.filter(rule_array, matches_url), 0)


def _with_ancestors(sites: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add the ``domain``, ``suffix`` and ``crawl`` levels. An IP address is its own domain, with an empty suffix."""
    tld, last_two, last_three = (
        substring_index("site", ".", -n_labels) for n_labels in (1, 2, 3)
    )
    is_ip = col("site").rlike(r"^[\d.]+$|^\[")
    return sites.withColumns(
        {
            "domain": when(is_ip, col("site"))
            .when(last_two.isin(*suffixes), last_three)
            .otherwise(last_two),
            "suffix": when(is_ip, "")
            .when(last_two.isin(*suffixes), last_two)
            .otherwise(tld),
            "crawl": lit(""),
        }
    )


def _with_priors(
    nodes: DataFrame, levels: Sequence[str], scratch: ScratchFolder
) -> tuple[DataFrame, float]:
    """Return the nodes of ``levels[0]`` with their ``prior`` mean, and the prior strength for that level.

    A node's contribution to its parent is capped at about the prior strength, however many pages it
    has, and its own evidence is excluded from its prior (leave-one-out).
    """
    if len(levels) == 1:
        return nodes.withColumn("prior", lit(0.5)), MIN_STRENGTH
    parent_col = levels[1]
    strength = _estimate_prior_strength(nodes, parent_col)
    effective_n, effective_bad = (
        col(name) * (strength + 1) / (strength + col("n")) for name in ("n", "bad")
    )
    parents = scratch.store(
        nodes.groupBy(*levels[1:]).agg(
            F.sum(effective_n).alias("n"), F.sum(effective_bad).alias("bad")
        )
    )
    parents, parent_strength = _with_priors(parents, levels[1:], scratch)
    parents = parents.select(
        parent_col,
        (parent_strength + col("n")).alias("family_n"),
        (parent_strength * col("prior") + col("bad")).alias("family_bad"),
    )
    prior = (col("family_bad") - effective_bad) / (col("family_n") - effective_n)
    return (
        broadcast_or_salted_join(nodes, scratch.store(parents), parent_col).select(
            *nodes.columns, prior.alias("prior")
        ),
        strength,
    )


def _estimate_prior_strength(nodes: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial concentration by the method of moments: within-node over between-sibling variance."""
    parent_stats = (
        nodes.filter("n > 0")
        .groupBy(parent_col)
        .agg(
            expr("sum(bad * bad / n) - pow(sum(bad), 2) / sum(n) AS between"),
            expr("count(*) - 1 AS between_degrees"),
            expr("sum(bad - bad * bad / n) AS within"),
            expr("sum(n - 1) AS within_degrees"),
            expr("sum(n) - sum(n * n) / sum(n) AS pages"),
        )
    )
    ss_between, dof_between, ss_within, dof_within, effective_pages = (
        parent_stats.drop(parent_col).groupBy().sum().first()
    )
    if not dof_between or dof_within < 1:
        return DEFAULT_STRENGTH
    var_within = ss_within / dof_within
    var_between = (ss_between - dof_between * var_within) / effective_pages
    return (
        max(MIN_STRENGTH, var_within / var_between)
        if var_between * MAX_STRENGTH > max(var_within, 1e-9)
        else MAX_STRENGTH
    )
