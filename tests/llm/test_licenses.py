"""Test license mentions against the SQL definition, and fuzzy matching of edited notices."""

import pytest

from examlake.llm import plans
from examlake.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from examlake.llm.licenses import scan_licenses
from tests.llm.corpus import (
    documents,
    generate_text,
    run_sql_definition,
    write_documents,
)
from tests.support import assert_same_rows, collect_records, collect_sorted_rows

LICENSE_MENTION_ROWS = [
    (1, "MIT License"),
    (1, "MIT License"),
    (
        2,
        "mit mit-LICENSE_mit\nlicense license, the Apache/License; General  Public (License)",
    ),
    (
        3,
        "submit license, mit licensed, MİT license, mit\u00a0license, general license, mit",
    ),
    (None, f"{generate_text(1, 9000)} {'apache license ' * 2000}"),
]


def test_license_mentions_match_sql_definition(spark, tmp_path, mixed_rows):
    data_dir = write_documents(tmp_path, [*mixed_rows, *LICENSE_MENTION_ROWS])
    actual = plans.license_mentions(spark, data_dir).toArrow()
    expected = run_sql_definition("license_name_places", data_dir, "documents")
    assert actual.schema.types[:6] == expected.schema.types
    assert_same_rows(actual.select(expected.column_names), expected)
    for base_labels, labels, score in collect_sorted_rows(
        actual.select(["base_labels", "labels", "score"])
    ):
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0


def test_empty_corpus_returns_no_license_mentions(spark, empty_corpus):
    assert plans.license_mentions(spark, empty_corpus).collect() == []


def collect_license_matches(spark, texts, templates, *fields) -> list[list[tuple]]:
    scanned_df = scan_licenses(documents(spark, enumerate(texts)), templates).orderBy(
        "doc_id"
    )
    matches_by_doc = [row["matches"] for row in collect_records(scanned_df)]
    return [
        [tuple(match[name] for name in fields) for match in matches]
        for matches in matches_by_doc
    ]


def test_edited_copies_are_merged_across_diagonals_and_verified(spark):
    words = [f"w{n}" for n in range(20)]
    expected = {
        ("x", *words, "x"): [(1, 21, 1.0)],
        (*words[:5], "x", *words[5:10], "x", *words[10:15], "x", *words[15:]): [
            (0, 23, 0.85)
        ],
        (*words[:8], *words[10:]): [(0, 18, 0.9)],
        (*words[4:],): [(0, 16, 0.8)],
        (*words[5:],): [],
        (*words[:9], "x", *words[10:], *words): [(0, 20, 0.95), (20, 40, 1.0)],
        (*words[:7], *"vwxyz", *words[12:]): [],
        (*words[10:], *words[:10]): [],
    }
    templates = [LicenseTemplate("made-up", " ".join(words))]
    actual = collect_license_matches(
        spark, map(" ".join, expected), templates, "start", "end", "similarity"
    )
    assert actual == list(expected.values())


def test_repeated_template_phrase_does_not_merge_adjacent_matches(spark):
    """Full licenses repeat phrases, causing spurious hits on the diagonals between two copies."""
    words = [
        word for n in range(10) for word in (f"a{n}", f"b{n}", "of", "the", "software")
    ]
    expected = {
        (*words,): [(0, 50, 1.0)],
        (*words, *words, *words): [(0, 50, 1.0), (50, 100, 1.0), (100, 150, 1.0)],
        (*words[:21], "x", *words[21:], *words[:30], *words[32:]): [
            (0, 51, 0.98),
            (51, 99, 0.96),
        ],
        ("of", "the", "software") * 100: [],
    }
    templates = [LicenseTemplate("made-up", " ".join(words))]
    actual = collect_license_matches(
        spark, map(" ".join, expected), templates, "start", "end", "similarity"
    )
    assert actual == list(expected.values())


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{generate_text(n, 30)}\n# {notice.text.upper()}.\n"
        for n, notice in enumerate(NOTICE_TEMPLATES)
    ]
    assert collect_license_matches(spark, texts, NOTICE_TEMPLATES, "label") == [
        [(notice.label,)] for notice in NOTICE_TEMPLATES
    ]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("blank", "--")])
