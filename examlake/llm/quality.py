"""Filters out documents whose metrics are outliers for their language and source.

Fixed thresholds suit only one kind of text: words are longer in German than in English, and symbols
are normal in source code. Each signal's quartiles are therefore estimated per language and source,
and a document is rejected if a signal lies far outside them (Tukey's fences). Unlike a percentile
cutoff, this removes nothing from a group that has no outliers.

Quartiles come from logarithmic histograms (Masson, Rim and Lee, "DDSketch", 2019). These merge by
summing counts, so partitions, groups and earlier batches combine to the same result in any order.
Everything here runs in the JVM.
"""

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_arrays,
    max_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from examlake.llm.expressions import bind_once, text_or_empty
from examlake.operators.joins import skew_join
from examlake.sources.scratch import materialize

# Base rules, applied to every language and source.
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Buckets grow by this factor, which bounds a quantile's relative error at 1%.
BUCKET_GROWTH_FACTOR = 1.02
# Smaller values are clamped to the lowest bucket.
_MIN_BUCKET_VALUE = 1e-4


class QualitySignal(NamedTuple):
    """A quality signal defined as the ratio of two count columns.

    Attributes:
        min_spread: Lower bound on the interquartile range. Without it, a group in which most
            texts have no symbols would reject every text that has one.
        two_sided: Whether low values count as outliers in addition to high ones.
    """

    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return the ratio as an expression over the metric columns."""
        return col(self.count) / greatest(col(self.per), lit(1))


SIGNALS = {
    "word_length": QualitySignal("word_chars", "n_words", 0.5, two_sided=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.05),
    "letterless_words": QualitySignal("n_letterless", "n_words", 0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.1),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.15),
}


def _count_repeated_words_exact(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting to make duplicates adjacent."""

    def build_ngram(start: Column) -> Column:
        text = array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return struct(text.alias("text"), start.alias("at"))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.text.isin(
                get(sorted_ngrams, i - 1).text, get(sorted_ngrams, i + 1).text
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).getField("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    ngrams = transform(sequence(lit(1), size(words) - REPEAT_WINDOW + 1), build_ngram)
    return bind_once(
        bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
    )


def _window_hashes(words: Column) -> Column:
    """Hash the n-gram starting at each word, doubling the window size at each step."""

    def double_window(hashes: Column, reach: Column) -> Column:
        shifted = F.slice(hashes, reach + 1, size(hashes))
        return zip_with(hashes, shifted, lambda left, right: xxhash64(left, right))

    window_sizes = lit([2**step for step in range(int(math.log2(REPEAT_WINDOW)))])
    return aggregate(
        window_sizes, transform(words, lambda word: xxhash64(word)), double_window
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in duplicate n-grams. A hash check skips the exact count for most texts."""
    may_repeat = size(array_distinct(_window_hashes(words))) < size(words)
    has_multiple_ngrams = size(words) > REPEAT_WINDOW
    return when(
        has_multiple_ngrams & may_repeat, bind_once(words, _count_repeated_words_exact)
    ).otherwise(0)


def _compute_metrics(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    text_df = docs.select(
        passthrough_col, "lang", "source", text_or_empty().alias("text")
    )
    split_cols = {
        "words": regexp_extract_all(text, lit(r"\S+"), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_letterless": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    metric_cols = {name: count.cast("long") for name, count in counts.items()}
    return (
        text_df.withColumns(split_cols)
        .withColumns(metric_cols)
        .drop("text", *split_cols)
    )


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source`` and the counts used by the quality rules.

    Words are separated by ASCII whitespace and lines by line feeds; blank lines are ignored.
    All counts are 0 for null or empty text.
    """
    return _compute_metrics(docs, col("doc_id"))


def build_sketch(metrics_df: DataFrame) -> DataFrame:
    """Return the document ``count`` per ``lang``, ``source``, ``signal`` and ``bucket``.

    Documents without words have no ratios and are not counted. Counts are partially aggregated
    within each task, so a large source shuffles no more rows than a small one.
    """
    buckets = (
        ceil(
            log(greatest(signal.value(), lit(_MIN_BUCKET_VALUE)))
            / math.log(BUCKET_GROWTH_FACTOR)
        )
        for signal in SIGNALS.values()
    )
    signal_buckets = explode(map_from_arrays(lit(list(SIGNALS)), array(*buckets)))
    # A filter would be pushed down below the metrics projection, splitting every text twice.
    has_words = (col("n_words") > 0).cast("long").alias("count")
    bucketed_df = metrics_df.select(
        "lang", "source", has_words, signal_buckets.alias("signal", "bucket")
    )
    return merge_sketches(bucketed_df)


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge sketches by summing their bucket counts."""
    keys = ["lang", "source", "signal", "bucket"]
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy(keys)
        .agg(F.sum("count").alias("count"))
    )


def _explode_scopes() -> Column:
    """Explode a group into three rollup scopes: corpus, language, and language plus source."""
    lang = col("lang")
    source = col("source")
    wildcard = lit(None)
    scopes = (
        struct(
            lit(depth).alias("depth"),
            scope_lang.alias("lang"),
            scope_source.alias("source"),
        )
        for depth, (scope_lang, scope_source) in enumerate(
            [(wildcard, wildcard), (lang, wildcard), (lang, source)]
        )
    )
    return explode(array(*scopes)).alias("scope")


def _compute_quartiles(sketches: DataFrame) -> DataFrame:
    """Return the ``lower`` and ``upper`` quartiles and ``documents`` count per scope and signal."""
    merged_df = (
        sketches.select(_explode_scopes(), "signal", "bucket", "count")
        .groupBy("scope", "signal", "bucket")
        .agg(F.sum("count").alias("count"))
    )
    # Window partitions stay small: a sketch has under 1,600 buckets regardless of group size.
    window = Window.partitionBy("scope", "signal")
    cumulative_share = try_divide(
        F.sum("count").over(window.orderBy("bucket")), F.sum("count").over(window)
    )
    bucket_value = F.pow(lit(BUCKET_GROWTH_FACTOR), "bucket") * (
        2 / (BUCKET_GROWTH_FACTOR + 1)
    )
    return (
        merged_df.withColumn("share", cumulative_share)
        .groupBy("scope", "signal")
        .agg(
            F.min(when(col("share") >= 0.25, bucket_value)).alias("lower"),
            F.min(when(col("share") >= 0.75, bucket_value)).alias("upper"),
            F.sum("count").alias("documents"),
        )
    )


def thresholds(
    sketches: DataFrame, reach: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute each signal's ``low`` and ``high`` Tukey ``fences`` per ``lang`` and ``source``.

    A null language or source is treated like any other value. The result is materialized so that
    Spark knows its size when deciding whether to broadcast it.

    Args:
        reach: How far a value may lie beyond the quartiles, in interquartile ranges.
        min_documents: Minimum sample size. Smaller groups fall back to their language's
            thresholds, and smaller languages to the corpus-wide thresholds.
    """

    def build_fence(name: str, signal: QualitySignal) -> Column:
        margin = reach * greatest(col("upper") - col("lower"), lit(signal.min_spread))
        low = col("lower") - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (col("upper") + margin).alias("high"))
        return F.max(when(col("signal") == name, bounds)).alias(name)

    sketches = materialize(sketches)
    fences = struct(*(build_fence(name, signal) for name, signal in SIGNALS.items()))
    scope_fences_df = (
        _compute_quartiles(sketches)
        .filter((col("documents") >= min_documents) | (col("scope.depth") == 0))
        .groupBy("scope")
        .agg(fences.alias("fences"))
    )
    groups_df = (
        sketches.select("lang", "source").distinct().select("*", _explode_scopes())
    )
    candidates = skew_join(groups_df, scope_fences_df, ["scope"], "inner").groupBy(
        "lang", "source"
    )
    return materialize(candidates.agg(max_by("fences", "scope.depth").alias("fences")))


def apply_quality_rules(metrics_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and the list of signals that are ``outliers``.

    Fences are inclusive. Groups missing from ``thresholds_df`` are subject to the base rules only.
    """
    join_key = struct("lang", "source").alias("group")
    joined_df = skew_join(
        metrics_df.select("*", join_key),
        thresholds_df.select(join_key, "fences"),
        ["group"],
    )
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )

    def flag_outlier(name: str) -> Column:
        fence = col("fences")[name]
        return when(~SIGNALS[name].value().between(fence.low, fence.high), name)

    outliers = array_compact(array(*map(flag_outlier, SIGNALS)))
    return (
        joined_df.withColumns({"base_failed": base_failed, "outliers": outliers})
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("group", "fences")
    )


def assess_quality(docs: DataFrame) -> DataFrame:
    """Compute metrics and apply the rules with thresholds from ``docs``, scanning the text once."""
    metrics_df = materialize(compute_metrics(docs))
    return apply_quality_rules(metrics_df, thresholds(build_sketch(metrics_df)))


def filter_by_quality(
    docs: DataFrame, thresholds_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged.

    Thresholds are derived from ``docs`` unless ``thresholds_df`` is given. Rows without text fail
    the base rules. Duplicate rows each count toward the thresholds and are not deduplicated.
    Metrics are recomputed, which is cheaper than shuffling the texts to join them with the results.
    """
    thresholds_df = (
        thresholds(build_sketch(compute_metrics(docs)))
        if thresholds_df is None
        else thresholds_df
    )
    flagged_df = apply_quality_rules(
        _compute_metrics(docs, struct("*").alias("row")), thresholds_df
    )
    # A filter would be pushed down below the metrics projection, repeating the word split per use.
    return flagged_df.select(inline(when(col("kept"), array("row"))))
