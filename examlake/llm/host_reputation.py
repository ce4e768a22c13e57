"""Classifies URLs by explicit rules, falling back to the reputation of their host.

Few pages per host are labelled, so the observed rate of bad pages is noisy. Each host's true rate
is therefore modelled with a beta prior centred on the rate of its registered domain, the domain's
with one centred on its suffix's, and the suffix's with one centred on the rate of the whole crawl.
The strength of these priors is estimated from the labels themselves (empirical Bayes). A host is
blocked only if the lower bound of its posterior exceeds the threshold, so a single bad page cannot
block a host, while a new host under a low-reputation domain inherits that domain's reputation.
"""

import re
from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    sqrt,
    struct,
    substring_index,
    when,
)

from examlake.llm.expressions import ascii_lower, fingerprint, text_or_empty
from examlake.operators.joins import skew_join
from examlake.sources.scratch import materialize

# Common two-label public suffixes. Pass the whole Public Suffix List for an exact hierarchy.
COMPOUND_SUFFIXES = (
    "ac.jp ac.uk co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn com.mx com.tr "
    "com.tw gov.uk net.au org.au org.uk"
).split()
# Bounds on the prior strength, as a pseudo-count of pages.
MIN_PRIOR_PAGES, MAX_PRIOR_PAGES = 2.0, 200.0
# Prior strength used when no parent has two labelled children to compare.
DEFAULT_PRIOR_PAGES = 10.0

_HIERARCHY_LEVELS = ("crawl", "suffix", "domain", "site")


class UrlRule(NamedTuple):
    """Allows or blocks a host and its subdomains, for paths with a given prefix.

    Attributes:
        verdict: ``allow`` or ``block``.
        target: The host and path prefix, such as ``example.org/private/`` or ``org/``.
    """

    verdict: str
    target: str


def _extract_host(url: Column) -> Column:
    return ascii_lower(regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1))


def _path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def _normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, any of which could be used to evade a block."""
    return regexp_replace(host, r"(?s)^.*@|\.?(?::\d*+)?\z", "")


def _site_ancestors(site: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return a site's ancestors by level. An IP address is its own domain, with an empty suffix."""
    suffix_pattern = "|".join([*map(re.escape, suffixes), r"[^.]*+"])
    is_hostname = ~site.rlike(r"^[\d.]++$|^\[")
    suffix = regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
    domain = regexp_extract(site, rf"(?:^|\.)((?:[^.]++\.)?(?:{suffix_pattern}))\z", 1)
    return {
        "crawl": lit(""),
        "suffix": when(is_hostname, suffix).otherwise(""),
        "domain": when(is_hostname, domain).otherwise(site),
    }


def _with_fallback_keys(site: Column, suffixes: Sequence[str]) -> Column:
    """Return the site followed by the fallback keys for unseen sites in its domain, suffix and crawl.

    For ``www.example.org`` these are ``?.example.org``, ``?.org`` and ``?``. Hosts never contain
    ``?``, so the keys cannot collide with a real site.
    """
    ancestors = _site_ancestors(site, suffixes)
    parents = when(ancestors["suffix"] != "", ancestors["domain"]), ancestors["suffix"]
    fallback_keys = (concat(lit("?."), parent) for parent in parents)
    return array_compact(array(site, *fallback_keys, lit("?")))


def _estimate_prior_strength(
    children_df: DataFrame, parent_keys: Sequence[str]
) -> float:
    """Estimate the strength of the beta prior from the overdispersion among sibling nodes.

    This is Kleinman's (1973) moment estimate of the beta-binomial's correlation, pooled over all
    parents. A child's weight saturates as its page count grows, so no single large host dominates.
    """
    pages = col("pages")
    rate = col("bad") / col("pages")
    weight = pages / (pages + DEFAULT_PRIOR_PAGES)
    mean = F.sum(weight * rate) / F.sum(weight)
    sum_of_squares = F.sum(weight * rate * rate) - F.sum(weight) * mean * mean

    def expected_sum_of_squares(factor: Column) -> Column:
        return (
            mean
            * (1 - mean)
            * (F.sum(weight * factor) - F.sum(weight * weight * factor) / F.sum(weight))
        )

    by_parent = children_df.filter(pages > 0).groupBy(*parent_keys)
    moments_df = by_parent.agg(
        (sum_of_squares - expected_sum_of_squares(1 / pages)).alias("excess"),
        expected_sum_of_squares(1 - 1 / pages).alias("scale"),
    )
    excess, scale = moments_df.agg(F.sum("excess"), F.sum("scale")).first()
    if scale is None or scale < 1e-9:
        return DEFAULT_PRIOR_PAGES
    prior_strength = scale / excess - 1 if excess > 0 else MAX_PRIOR_PAGES
    return min(max(prior_strength, MIN_PRIOR_PAGES), MAX_PRIOR_PAGES)


def _with_posteriors(nodes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the posterior ``alpha`` and ``beta`` to nodes that have ``pages`` and ``bad`` counts."""
    pages, bad = col("pages"), col("bad")
    *parent_keys, _ = keys
    if not parent_keys:
        return nodes_df.withColumns({"alpha": bad + 0.5, "beta": pages - bad + 0.5})
    nodes_df = materialize(nodes_df)
    prior_strength = _estimate_prior_strength(nodes_df, parent_keys)
    # A child's pages are correlated, so its parent counts only their effective sample size.
    discount = (prior_strength + 1) / (prior_strength + pages)
    parent_counts_df = nodes_df.groupBy(*parent_keys).agg(
        F.sum(pages * discount).alias("pages"), F.sum(bad * discount).alias("bad")
    )
    parents_df = _with_posteriors(parent_counts_df, parent_keys).drop("pages", "bad")
    # Exclude a child's own pages from its prior to avoid double counting.
    prior_mean = (col("alpha") - bad * discount) / (
        col("alpha") + col("beta") - pages * discount
    )
    return skew_join(nodes_df, parents_df, parent_keys, "inner").withColumns(
        {
            "alpha": prior_strength * prior_mean + bad,
            "beta": prior_strength * (1 - prior_mean) + pages - bad,
        }
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Approximate the value that a beta variable exceeds with probability ``confidence``.

    Uses Abramowitz and Stegun's formula 26.5.22, which is off by up to 0.02 for the weakest evidence
    and needs parameters of at least 1. Smaller ones are handled conservatively, lowering the bound.
    """
    z = NormalDist().inv_cdf(confidence)
    correction = (z * z - 3) / 6
    beta = greatest(beta, lit(1.0))
    alpha_term = 1 / (2 * alpha - 1)
    beta_term = 1 / (2 * beta - 1)
    h = 2 / (alpha_term + beta_term)
    w = z * sqrt(h + correction) / h - (beta_term - alpha_term) * (
        correction + 5 / 6 - 2 / (3 * h)
    )
    return when(alpha >= 1, alpha / (alpha + beta * exp(2 * w))).otherwise(0.0)


def compute_reputations(
    outcomes_df: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Compute the ``labelled`` page count, posterior ``bad_rate`` and ``bad_rate_low`` per ``site``.

    Pages are pre-aggregated within each task, so even a host with a third of all rows causes no skew.
    Fallback rows, such as ``?.example.org`` and ``?.org``, hold the priors for unseen sites, so
    the table can be stored and applied to later crawls.

    Args:
        outcomes_df: Rows of ``url`` and whether that page is ``bad``. Duplicate rows all count. A
            row with a null outcome adds no evidence, but its site still gets a reputation. URLs
            without a host share the site "".
        confidence: The probability that the true rate is at least ``bad_rate_low``.
        suffixes: The public suffixes that have more than one label.
    """
    host_counts_df = outcomes_df.groupBy(
        _normalize_host(_extract_host(col("url"))).alias("own")
    ).agg(count("bad").alias("pages"), count_if("bad").alias("bad"))
    is_observed_site = (col("site") == col("own")).cast("double")
    sites_df = (
        host_counts_df.withColumn(
            "site", explode(_with_fallback_keys(col("own"), suffixes))
        )
        .groupBy("site")
        .agg(
            *(
                F.sum(is_observed_site * col(name)).alias(name)
                for name in ("pages", "bad")
            )
        )
    )
    alpha, beta = col("alpha"), col("beta")
    return materialize(
        _with_posteriors(
            sites_df.withColumns(_site_ancestors(col("site"), suffixes)),
            _HIERARCHY_LEVELS,
        ).select(
            "site",
            col("pages").cast("long").alias("labelled"),
            (alpha / (alpha + beta)).alias("bad_rate"),
            beta_lower_bound(alpha, beta, confidence).alias("bad_rate_low"),
        )
    )


def _first_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.target), rule.verdict != "block")
    ):
        rule_host, slash, path_prefix = rule.target.partition("/")
        matches = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + path_prefix)
        cases.append(when(matches, lit([rule.target, rule.verdict])))
    return coalesce(*cases, lit(None).cast("array<string>"))


def _lookup_reputations(
    df: DataFrame, reputations_df: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Look up the reputation of each ``site`` in ``df``, or else that of its nearest fallback key."""
    lookup_keys = posexplode(_with_fallback_keys(col("own"), suffixes)).alias(
        "steps", "site"
    )
    candidates_df = (
        df.select(col("site").alias("own")).distinct().select("own", lookup_keys)
    )
    nearest = min_by(struct(*reputations_df.drop("site").columns), "steps").alias(
        "nearest"
    )
    matched_df = (
        skew_join(candidates_df, reputations_df, ["site"], "inner")
        .groupBy("own")
        .agg(nearest)
    )
    return matched_df.select(col("own").alias("site"), "nearest.*")


def classify_urls(
    pages_df: DataFrame,
    reputations_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    suffixes: Sequence[str] = COMPOUND_SUFFIXES,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and site reputation.

    The longest matching rule applies, and ``block`` wins ties. If no rule matches, a page is blocked
    when its site's ``bad_rate_low`` in ``reputations_df`` exceeds ``max_bad_rate``. An unseen site
    gets the reputation it would have had as an unlabelled site, given the same ``suffixes``, and is
    allowed if no reputation is available at all. A URL that is null or has no ``://`` has an empty
    host and path.
    """
    url, host = col("url"), col("host")
    parsed_df = pages_df.select(
        "page_id", _extract_host(url).alias("host"), _path(url).alias("path")
    )
    rule = _first_matching_rule(rules, host, col("path"))
    reputation_verdict = when(col("bad_rate_low") > max_bad_rate, "block").otherwise(
        "allow"
    )
    with_site_df = parsed_df.withColumn("site", _normalize_host(host))
    return skew_join(
        with_site_df,
        _lookup_reputations(with_site_df, reputations_df, suffixes),
        ["site"],
    ).select(
        *parsed_df.columns,
        rule[0].alias("rule"),
        coalesce(rule[1], reputation_verdict).alias("verdict"),
        *reputations_df.drop("site").columns,
    )


def label_pages(
    pages_df: DataFrame, docs_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Return each page's ``url`` and whether the document extracted from it is labelled ``bad``.

    Documents do not record their source page, so the join key is a hash of the letters and digits
    in the page's article below its headline. A text is bad if any of its labels has ``quality`` 0 or
    ``toxic`` 1. The outcome is null for pages without an article or a labelled document.
    """

    def content_hash(text: Column, markup_pattern: str = "") -> Column:
        alphanumeric = regexp_replace(text, rf"{markup_pattern}[^\p{{L}}\p{{N}}]", "")
        return fingerprint(alphanumeric).alias("content")

    is_bad = greatest(col("quality") == 0, col("toxic") == 1)
    doc_labels_df = labels_df.groupBy("doc_id").agg(F.max(is_bad).alias("bad"))
    labelled_docs_df = skew_join(
        docs_df.select("doc_id", content_hash(text_or_empty())),
        doc_labels_df,
        ["doc_id"],
        "inner",
    )
    content_labels_df = labelled_docs_df.groupBy("content").agg(
        F.max("bad").alias("bad")
    )
    article = substring_index(substring_index("html", "</article>", 1), "</h1>", -1)
    page_hashes_df = pages_df.select(
        "url", content_hash(article, r"<[^<>]*+>|&#?\w++;|")
    )
    outcome = when(col("content") != fingerprint(lit("")), col("bad"))
    return skew_join(page_hashes_df, content_labels_df, ["content"]).select(
        "url", outcome.alias("bad")
    )
