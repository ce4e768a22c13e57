"""Detects PII spans with a trained model and redacts them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    concat_ws,
    create_map,
    element_at,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from examlake.llm.expressions import bind_once, prefix_scan, text_or_empty
from examlake.llm.pii.candidates import PII_KINDS, features, find_candidates
from examlake.llm.pii.model import SpanModel

# Seeking to a code point takes a linear scan, so texts are first split into blocks of this size.
_BLOCK_CHARS = 512


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each of the sorted ``spans``, then the overall one."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop non-base spans contained in another span, then sort by start and ``PII_KINDS`` order."""

    def with_nesting_sort_key(span: Column) -> Column:
        return struct(
            span.start, -span.end, ~span.base, -span.chance, span.alias("span")
        )

    def drop_nested(sorted_spans: Column) -> Column:
        return bind_once(
            _running_max_end(sorted_spans),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: span.base | (span.end > max_ends[i])
            ),
        )

    def with_output_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(PII_KINDS)), span.kind)
        return struct(
            span.start.alias("start"), kind_rank.alias("kind"), span.alias("span")
        )

    filtered_spans = bind_once(
        sort_array(transform(spans, with_nesting_sort_key))["span"], drop_nested
    )
    return sort_array(transform(filtered_spans, with_output_sort_key))["span"]


def _with_spans(df: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the PII spans detected in the ``text`` column."""
    probs = expr(f"transform(described, row -> {model.probability_sql('row')})")
    thresholds = create_map(
        *(lit(item) for pair in model.thresholds.items() for item in pair)
    )

    def to_scored_span(candidate: Column, prob: Column) -> Column:
        span_fields = (candidate[name].alias(name) for name in ("kind", "start", "end"))
        is_base = candidate.base & candidate.valid
        return struct(*span_fields, is_base.alias("base"), prob.alias("chance"))

    selected_spans = F.filter(
        zip_with("candidates", probs, to_scored_span),
        lambda span: span.base | (span.chance >= thresholds[span.kind]),
    )
    return (
        df.withColumn("candidates", find_candidates(col("text")))
        .withColumn("described", transform("candidates", features))
        .withColumn("spans", _drop_nested_spans(selected_spans))
    )


def _replace(text: Column, spans: Column) -> Column:
    """Replace each group of overlapping ``spans`` with a placeholder for the first span's kind."""

    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block, last_block = (
                (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            joined_blocks = array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return joined_blocks.substr(start % _BLOCK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = lit([f"[{kind.upper()}]" for kind in PII_KINDS])[
                array_position(lit(list(PII_KINDS)), span.kind) - 1
            ]
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        tail = slice_text(element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, build_segment), tail)

    blocks_expr = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    max_ends_expr = _running_max_end(spans)
    redacted = bind_once(
        blocks_expr,
        lambda blocks: bind_once(
            max_ends_expr, lambda ends: build_redacted_text(blocks, ends)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def find_personal_data(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, sorted by start and then by kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and the model's
    probability in ``chance``. It is a ``base`` span if it matched a base pattern and passed
    validation. Base spans are always reported, even when they overlap. Other candidates are
    reported if they meet their kind's threshold and are not contained in another span; of two with
    the same offsets, the more probable is kept. Null or empty text yields no spans.
    """
    input_df = docs_df.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return _with_spans(input_df, model).select("doc_id", "spans")


def redact(docs_df: DataFrame, model: SpanModel) -> DataFrame:
    """Replace the spans found by ``find_personal_data`` with placeholders such as ``[EMAIL]``.

    All rows are returned, and overlapping spans share one placeholder. Texts without spans,
    including nulls, and all other columns are left unchanged.
    """
    input_df = docs_df.select(
        struct("*").alias("row"), make_valid_utf8("text").alias("text")
    )
    redacted_row = col("row").withField("text", _replace(col("text"), col("spans")))
    return (
        _with_spans(input_df, model).select(redacted_row.alias("row")).select("row.*")
    )
