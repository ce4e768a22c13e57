"""End-to-end pipeline tests on a corpus with injected defects. All PII is synthetic."""

import pytest

import corpus_pipeline
from examlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    token_ids_to_bytes,
    documents,
    generate_text,
    validate_and_group_by_sequence,
    write_documents,
)
from tests.support import collect_records, collect_sorted_rows

CLEAN_DOCS = {n: generate_text(100 + n, 150) for n in range(60)} | {
    60: generate_text(0, 6000),
    None: generate_text(99, 150),
}
PII_TEMPLATE = f"{generate_text(200, 80)} {{}} and {{}} {generate_text(201, 80)}"
DIRTY_DOCS = {
    100: CLEAN_DOCS[1],
    101: CLEAN_DOCS[2] + " extra",
    102: PII_TEMPLATE.format("kim@example.com", "+1 (202) 555-0100"),
    103: generate_text(202, 150).replace(" ", "### "),
    104: "spam and eggs and nothing else all day long\n" * 30,
    **dict(enumerate(EDGE_CASE_TEXTS[:5], start=105)),
}
INPUT_ROWS = [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), (3, CLEAN_DOCS[3])]
EXPECTED_DOCS = CLEAN_DOCS | {102: PII_TEMPLATE.format("[EMAIL]", "[PHONE]")}


def test_stages_clean_documents_and_preserve_schema(spark, tmp_path):
    docs = documents(spark, INPUT_ROWS)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result, collect_sorted_rows(result.select("doc_id"))
    assert ids_by_stage["quality_rules"] == collect_sorted_rows(
        (doc_id,) for doc_id in (*CLEAN_DOCS, 3, 100, 101, 102)
    )
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["pii"]
        == collect_sorted_rows((doc_id,) for doc_id in EXPECTED_DOCS)
    )
    expected = [
        (doc_id, text, len(text), "spans") for doc_id, text in EXPECTED_DOCS.items()
    ]
    assert collect_sorted_rows(
        docs.select("doc_id", "text", "n_chars", "spans")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(("rows", "survivors"), [(INPUT_ROWS, EXPECTED_DOCS), ([], {})])
def test_run_packs_exactly_the_retained_documents(
    spark, tmp_path, word_ids, rows, survivors
):
    packed = corpus_pipeline.run(spark, write_documents(tmp_path, rows))
    pieces = collect_records(packed.orderBy("piece"))
    validate_and_group_by_sequence(pieces, 4096)
    token_bytes_by_doc = {}
    for piece in pieces:
        token_bytes_by_doc[piece["doc_id"]] = (
            token_bytes_by_doc.get(piece["doc_id"], b"") + piece["ids"]
        )
    assert token_bytes_by_doc == {
        doc_id: token_ids_to_bytes([*word_ids(text), 1])
        for doc_id, text in survivors.items()
    }
