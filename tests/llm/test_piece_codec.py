"""Test the single-pass encoder against the sentencepiece library and brute-force segmentation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from examlake.llm import plans
from examlake.llm.batches import lengths_to_offsets
from examlake.llm.piece_codec import (
    PieceAutomaton,
    PieceCodec,
    decode_pieces,
    encode_pieces,
)
from examlake.llm.tokenization import PieceTokenizer, load_tokenizer
from examlake.llm.word_memo import TokenIds
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    split_token_ids_by_text,
    documents,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows

thorough_settings = settings(
    max_examples=200, deadline=None, derandomize=True, database=None
)


def encode_protobuf_field(field_number: int, payload: bytes) -> bytes:
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_small_unigram_model() -> PieceTokenizer:
    """Build a unigram model without byte fallback from hand-encoded sentencepiece protobuf."""
    scores = {
        "\u2581": -3,
        "a": -2,
        "b": -2.5,
        "ab": -4.5,
        "\u2581a": -4,
        "bab": -5,
        "the": -1,
    }
    pieces = [encode_protobuf_field(1, b"<unk>") + b"\x18\x02"]
    pieces += [
        encode_protobuf_field(1, p.encode()) + b"\x15" + np.float32(s).tobytes()
        for p, s in scores.items()
    ]
    return PieceTokenizer(b"".join(encode_protobuf_field(1, piece) for piece in pieces))


@pytest.fixture(scope="module", params=["merging", "unigram"])
def model_and_codec(request):
    is_unigram = request.param == "unigram"
    model = (
        build_small_unigram_model()
        if is_unigram
        else load_tokenizer(plans.PIECE_VOCABULARY)
    )
    return model, PieceCodec(model)


@thorough_settings
@given(texts=st.lists(edge_case_text_strategy | st.text("ab "), min_size=1, max_size=3))
@example(texts=[*EDGE_CASE_TEXTS[1:], *(" " * count + "a" for count in range(40))])
def test_encoding_and_decoding_match_sentencepiece(model_and_codec, texts):
    model, codec = model_and_codec
    tokens = codec.encode(pa.array(texts))
    assert split_token_ids_by_text(tokens) == model.encode(texts)
    assert codec.decode(tokens).to_pylist() == list(
        map(model.library.decode, split_token_ids_by_text(tokens))
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(load_tokenizer(plans.PIECE_VOCABULARY))


@thorough_settings
@given(ids=st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0)))
def test_decoding_arbitrary_ids_matches_sentencepiece(codec, piece_library, ids):
    tokens = TokenIds(np.array([1, *ids, 2]), lengths_to_offsets([len(ids) + 2]))
    assert codec.decode(tokens).to_pylist() == [piece_library.decode([1, *ids, 2])]


def enumerate_segmentations(text: str, scores: dict):
    if not text:
        yield []
    for piece in filter(text.startswith, scores):
        yield from (
            [piece, *rest]
            for rest in enumerate_segmentations(text[len(piece) :], scores)
        )


@thorough_settings
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("ab", max_size=10),
)
def test_segmentation_maximizes_score(extra_scores, text):
    scores = {"a": -5, "b": -5, **extra_scores}
    segmentation = PieceAutomaton(scores, by_merging=False).segment(text)
    assert "".join(segmentation) == text
    best_score = max(
        sum(map(scores.get, candidate))
        for candidate in enumerate_segmentations(text, scores)
    )
    assert sum(map(scores.get, segmentation)) == best_score


def test_plan_encodes_every_row(
    spark, mixed_corpus, mixed_rows, empty_corpus, piece_library
):
    expected = [
        (doc_id, ids, "\u2581" not in (text or ""), len(ids))
        for doc_id, text in mixed_rows
        for ids in [piece_library.encode(text or "")]
    ]
    assert_same_rows(plans.piece_encodings(spark, mixed_corpus), expected)
    assert plans.piece_encodings(spark, empty_corpus).collect() == []


def test_dataframe_encode_decode_round_trip(spark):
    model = load_tokenizer(plans.PIECE_VOCABULARY)
    encoded_df = encode_pieces(documents(spark, EDGE_CASE_ROWS), model).drop("lossless")
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, 32_000, -1])], encoded_df.schema
    )
    expected_texts = [
        (doc_id, (text or "").replace("\u2581", " ")) for doc_id, text in EDGE_CASE_ROWS
    ]
    decoded_df = decode_pieces(encoded_df.union(invalid_df), model)
    assert_same_rows(decoded_df, [*expected_texts, (1, ""), (2, " \u2047 " * 3)])
    assert decode_pieces(invalid_df.limit(0), model).collect() == []
