"""Tests URL rules against reference SQL, and host reputations on synthetic crawls with known rates."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from examlake.llm import host_reputation, plans
from examlake.llm.host_reputation import (
    UrlRule,
    classify_urls,
    label_pages,
    compute_reputations,
)
from examlake.schema import BIGINT, BOOLEAN, INT, STRING, columns
from tests.llm.corpus import documents, run_sql_definition, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    get_sample_export_path,
)

PAGES_SCHEMA = columns(page_id=BIGINT, url=STRING, html=STRING)
LABELS_SCHEMA = columns(doc_id=BIGINT, quality=INT, toxic=INT)


def create_pages_df(spark, urls):
    return with_conflicting_columns(create_df(spark, PAGES_SCHEMA, enumerate(urls)))


def create_crawl_outcomes(spark, host_counts: dict[str, tuple[int, int]]):
    """Create outcomes from ``(bad, good)`` page counts per host, plus one unlabelled page per host."""
    rows = [
        (f"https://{host}/", outcome)
        for host, (bad_count, good_count) in host_counts.items()
        for outcome in [True] * bad_count + [False] * good_count + [None]
    ]
    return create_df(spark, columns(url=STRING, bad=BOOLEAN), rows)


def test_plan_applies_longest_matching_rule(spark):
    data_dir = get_sample_export_path("sf0.01")
    verdicts = plans.url_verdicts(spark, data_dir)
    rule_verdict = when(col("rule").isNotNull(), col("verdict"))
    expected = run_sql_definition("url_rule_matches", data_dir, "pages")
    assert_same_rows(
        verdicts.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert verdicts.agg(count_if(isnull("verdict")), F.max("labelled") > 0).first() == (
        0,
        True,
    )


def test_classifies_edge_case_urls_without_labels(spark):
    long_host = "a." * 100_000 + "net"
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "HTTP://WWW.Éxample.ORG": ("www.Éxample.org", "", None, "allow"),
        "x://example.org/es/a?u=y://b.com/#c": (
            "example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        "x://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "x://m.example.org/en/19#/": (
            "m.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "x://a.com?/de/": ("a.com", "", None, "allow"),
        "x://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "x://ab.com/fr/": ("ab.com", "/fr/", "ab.com/", "block"),
        f"x://{long_host}/": (long_host, "/", None, "allow"),
    }
    pages = create_pages_df(spark, expected)
    reputations = compute_reputations(
        pages.withColumn("bad", lit(None).cast("boolean"))
    )
    verdicts = classify_urls(
        pages.union(pages), reputations, [*plans.URL_RULES, UrlRule("block", "ab.com/")]
    )
    expected_rows = [(page_id, *row) for page_id, row in enumerate(expected.values())]
    assert_same_rows(verdicts.select(verdicts.columns[:5]), expected_rows * 2)


def test_empty_input_returns_no_verdicts(spark):
    empty_pages = create_pages_df(spark, [])
    reputations = compute_reputations(
        label_pages(
            empty_pages, documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
        )
    )
    assert classify_urls(empty_pages, reputations).collect() == []
    assert (
        classify_urls(create_pages_df(spark, ["x://new.net/"]), reputations)
        .first()
        .verdict
        == "allow"
    )


BASELINE_HOST_COUNTS = {f"h{n}.fine{n % 8}.co.uk": (n % 3, 20) for n in range(40)} | {
    "new.fine0.co.uk": (0, 0)
}


def get_blocked_hosts(spark, host_counts, extra_hosts=(), rules=()) -> set[str]:
    pages = create_pages_df(
        spark, [f"https://{host}/" for host in (*host_counts, *extra_hosts)]
    )
    verdicts = classify_urls(
        pages, compute_reputations(create_crawl_outcomes(spark, host_counts)), rules
    )
    return {
        host
        for (host,) in collect_sorted_rows(
            verdicts.where("verdict = 'block'").select("host")
        )
    }


def test_new_host_inherits_domain_reputation(spark):
    spam_hosts = {f"h{n}.farm.co.uk": (19, 1) for n in range(8)} | {
        "new.farm.co.uk": (0, 0)
    }
    blocked = get_blocked_hosts(
        spark,
        BASELINE_HOST_COUNTS | spam_hosts,
        rules=[UrlRule("allow", "h0.farm.co.uk/")],
    )
    assert blocked == spam_hosts.keys() - {"h0.farm.co.uk"}


def test_unseen_hosts_fall_back_to_domain_suffix_or_global_prior(spark):
    host_counts = BASELINE_HOST_COUNTS | {f"h{n}.farm.co.uk": (19, 1) for n in range(8)}
    host_counts |= {f"www.d{n}.spam": (40, 0) for n in range(40)}
    host_counts |= {
        f"www.d{n}.{suffix}": (1, 40)
        for n in range(40)
        for suffix in ("com", "net", "de")
    }
    unseen_hosts = [
        "new.farm.co.uk",
        "a.b.farm.co.uk",
        "new.spam",
        "new.fine3.co.uk",
        "new.co.uk",
        "a.io",
    ]
    pages = create_pages_df(spark, [f"https://{host}/" for host in unseen_hosts])
    verdicts, expected = (
        classify_urls(
            pages,
            compute_reputations(
                create_crawl_outcomes(spark, host_counts | extra_counts)
            ),
        ).sort("page_id")
        for extra_counts in ({}, dict.fromkeys(unseen_hosts, (0, 0)))
    )
    verdicts = verdicts.toArrow().to_pydict()
    expected = expected.toArrow().to_pydict()
    assert verdicts["verdict"] == ["block"] * 3 + ["allow"] * 3
    for metric in ("labelled", "bad_rate", "bad_rate_low"):
        assert verdicts[metric] == pytest.approx(expected[metric])


def test_blocks_large_bad_host_but_not_siblings_or_low_sample_hosts(spark):
    host_counts = {
        "rogue.fine0.co.uk": (3000, 100),
        "unlucky.fine1.co.uk": (1, 0),
        "10.0.0.1": (1, 0),
    }
    blocked = get_blocked_hosts(
        spark, BASELINE_HOST_COUNTS | host_counts, ["me@Rogue.fine0.co.uk.:8080"]
    )
    assert blocked == {"rogue.fine0.co.uk", "me@rogue.fine0.co.uk.:8080"}


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(0)
    domain_means = np.repeat(rng.beta(3, 7, 60), 10)
    hosts = [f"h{n}.d{n // 10}.com" for n in range(len(domain_means))]
    true_rates = rng.beta(20 * domain_means, 20 * (1 - domain_means))
    bad_counts = rng.binomial(8, true_rates)
    reputations = compute_reputations(
        create_crawl_outcomes(
            spark, {host: (n, 8 - n) for host, n in zip(hosts, bad_counts.tolist())}
        )
    )
    estimates = reputations.toArrow().to_pandas().set_index("site").loc[hosts]
    assert np.mean((estimates.bad_rate - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / 8 - true_rates) ** 2
    )
    assert 0.88 <= np.mean(estimates.bad_rate_low <= true_rates) <= 0.99


def test_beta_lower_bound_approximates_true_quantile(spark):
    shapes = [(1.0, 1.0), (2.0, 30.0), (9.5, 1.5), (300.0, 200.0), (0.2, 8.0)]
    bounds = (host_reputation.beta_lower_bound(lit(a), lit(b), 0.95) for a, b in shapes)
    expected = [
        np.quantile(np.random.default_rng(0).beta(*shape, 200_000), 0.05)
        for shape in shapes
    ]
    actual = list(spark.range(1).select(*bounds).first())
    assert actual == pytest.approx(expected, abs=0.02)
    assert actual[3] == pytest.approx(expected[3], abs=0.001)


def test_pages_inherit_labels_from_matching_documents(spark):
    def make_html(body: str) -> str:
        return f"<nav>Home</nav><article><h1>Title</h1><p>{body}</p></article><footer>x</footer>"

    bodies = ["Fish &amp; <b>chips</b>", "rude", "unlabelled", "unknown", ""]
    pages = [
        (page_id, f"u{page_id}", html)
        for page_id, html in enumerate([*map(make_html, bodies), None])
    ]
    docs = [
        (1, "Fish &\nchips"),
        (2, "rude"),
        (3, "rude"),
        (4, "unlabelled"),
        (5, None),
    ]
    labels = [(1, 1, None), (2, 1, 0), (3, 1, 1), (3, 1, 1), (4, None, None)]
    labels += [(5, 0, 0), (None, 0, 1)]
    outcomes = label_pages(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages)),
        documents(spark, docs),
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert [is_bad for _, is_bad in collect_sorted_rows(outcomes)] == [
        False,
        True,
        None,
        None,
        None,
        None,
    ]
