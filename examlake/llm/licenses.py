"""Detects licence statements with fuzzy matching that tolerates changed, added or missing words.

The word n-grams of each text are hashed and joined to the n-grams of the templates. Each hit votes
for a *diagonal*: its position in the text minus its position in the template. An exact copy puts
all votes on one diagonal, while each insertion or deletion shifts later votes to an adjacent one,
so each peak is merged with nearby diagonals. Spans with enough votes are then verified by
word-level edit distance.

Everything runs in the JVM. Only votes and the few texts that have a candidate span are shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    flatten,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    try_mod,
    unhex,
    xxhash64,
    zip_with,
)

from examlake.llm.expressions import (
    ascii_lower,
    bind_once,
    create_literal_df,
    text_or_empty,
)
from examlake.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from examlake.operators.joins import skew_join, bloom_filter
from examlake.sources.scratch import materialize

# Limit on the total word count of all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 500_000
# Words are compared as code points starting at _FIRST_CODE, which limits the length of a template.
_FIRST_CODE, MAX_TEMPLATE_LENGTH = 0x1000, 50_000

_WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"


def _split_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _with_ngram_hashes(
    df: DataFrame, words: Column | str, sizes: Sequence[int]
) -> DataFrame:
    """Add ``grams``: for each n in ``sizes``, the hash of the n-gram at each position in ``words``.

    Words are hashed once, and the n-gram hashes are built from the (n - 1)-gram hashes. The last
    n - 1 hashes cover incomplete n-grams, so they never match the hash of a complete one.
    """
    df = df.withColumn("grams_1", transform(words, lambda word: xxhash64(word)))
    for size in range(2, max(sizes) + 1):
        last_words = F.slice("grams_1", size, F.size("grams_1"))
        hashes = zip_with(
            f"grams_{size - 1}", last_words, lambda prefix, word: xxhash64(prefix, word)
        )
        df = df.withColumn(f"grams_{size}", hashes)
    return df.withColumn("grams", array(*(f"grams_{size}" for size in sizes)))


def _with_text_key(docs: DataFrame) -> DataFrame:
    """Return each text with a ``key`` that distinguishes different texts sharing a ``doc_id``."""
    key = struct("doc_id", xxhash64(text_or_empty()).alias("content"))
    return docs.select(key.alias("key"), text_or_empty().alias("text"))


class _TemplateCatalog:
    """Broadcast lookup tables for the templates' n-grams, match thresholds and words."""

    def __init__(
        self,
        spark: SparkSession,
        templates: Sequence[LicenseTemplate],
        gram_words: int,
        min_similarity: float,
    ):
        rows = []
        for template_id, template in enumerate(templates):
            words = re.findall(_WORD_PATTERN, template.text.encode().lower().decode())
            if not 0 < len(words) <= MAX_TEMPLATE_LENGTH:
                raise ValueError(f"a template needs 1 to {MAX_TEMPLATE_LENGTH} words")
            size = min(gram_words, len(words))
            max_edits = int((1 - min_similarity) * len(words) + 1e-9)
            # An edit changes at most ``size`` n-grams, so any match gets at least this many votes.
            min_votes = len(words) - size + 1 - size * max_edits
            rows.append(
                (
                    template_id,
                    template.label,
                    words,
                    len(words),
                    size,
                    max_edits,
                    min_votes,
                )
            )
        column_names = (
            "template",
            "label",
            "wording",
            "length",
            "size",
            "max_edits",
            "quorum",
        )
        records = [dict(zip(column_names, row)) for row in rows]
        if not 0 < sum(record["length"] for record in records) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates together need 1 to {MAX_TEMPLATE_WORDS} words"
            )
        schema = (
            "template int, label string, wording array<string>, "
            "length int, size int, max_edits int, quorum int"
        )
        templates_df = create_literal_df(spark, records, schema)
        self.gram_sizes = sorted({record["size"] for record in records})
        hashed = _with_ngram_hashes(templates_df, "wording", range(1, gram_words + 1))
        size = col("size")
        grams = posexplode(F.slice(col("grams")[size - 1], 1, col("length") - size + 1))
        self.grams = broadcast(
            hashed.select("template", grams.alias("template_place", "gram"))
        )
        self.limits = broadcast(
            templates_df.select("template", "length", "max_edits", "quorum")
        )
        self.wordings = broadcast(templates_df.select("template", "label", "wording"))


def _count_diagonal_votes(texts: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Count ``votes`` per text, template and diagonal, with the first and last matching n-gram.

    Each text also gets a sentinel row with a null template, which records its word count and its
    number of occurrences.
    """
    hashed = _with_ngram_hashes(texts, _split_words(col("text")), catalog.gram_sizes)
    grams = array_append(flatten("grams"), lit(None).cast("long"))
    diagonal = try_mod("place", "n_words") - col("template_place")
    return (
        hashed.select("key", F.size("grams_1").alias("n_words"), grams.alias("grams"))
        .select("key", "n_words", posexplode_outer("grams").alias("place", "gram"))
        .join(catalog.grams, "gram", "left")
        .filter(col("template").isNotNull() | col("gram").isNull())
        .groupBy("key", "n_words", "template", diagonal.alias("diagonal"))
        .agg(
            count("*").alias("votes"),
            F.min("template_place").alias("first_gram"),
            F.max("template_place").alias("last_gram"),
        )
    )


def _candidate_spans(votes: DataFrame, catalog: _TemplateCatalog) -> DataFrame:
    """Merge each peak with the diagonals within ``max_edits`` and keep spans with enough votes.

    A peak is the diagonal with the most votes in that band. Merging adjacent diagonals transitively
    instead would combine consecutive copies of any template that repeats a phrase.
    """
    diagonal = col("diagonal")
    max_edits = col("max_edits")
    diagonal_window = Window.partitionBy("key", "template").orderBy("in_reaches")
    band = diagonal_window.rangeBetween(-1, 1)
    peak = max_by(diagonal, struct("votes", -diagonal)).over(band)
    start_diagonal = min_by(
        diagonal, struct("first_gram", -col("votes"), diagonal)
    ).over(band)
    end_diagonal = max_by(diagonal, struct("last_gram", "votes", diagonal)).over(band)
    span_columns = {
        "is_candidate": (diagonal == peak)
        & (F.sum("votes").over(band) >= col("quorum")),
        "start": greatest(start_diagonal, lit(0)),
        "end": least(end_diagonal + col("length"), "n_words"),
    }
    return (
        votes.join(catalog.limits, "template")
        .withColumn("in_reaches", diagonal / (max_edits + 0.5))
        .withColumns(span_columns)
        .filter(col("is_candidate") & (col("start") < col("end")))
        .select("key", "template", "start", "end", "max_edits")
        .distinct()
    )


def _word_edit_distance(span_words: Column, template_words: Column) -> Column:
    """Compute the Levenshtein distance of two word arrays by encoding each word as a character."""

    def to_hex_code(word: Column) -> Column:
        return F.hex(_FIRST_CODE + array_position(template_words, word))

    def encode_words(words: Column) -> Column:
        return decode(unhex(array_join(transform(words, to_hex_code), "")), "UTF-16BE")

    return levenshtein(encode_words(span_words), encode_words(template_words))


def _verify_spans(
    texts: DataFrame, spans: DataFrame, catalog: _TemplateCatalog
) -> DataFrame:
    """Verify spans by edit distance and return the ``matches`` of each text that has any."""
    fields = ("start", "end", "template", "label", "wording", "max_edits")
    spans_by_text = spans.join(catalog.wordings, "template").groupBy("key")
    candidates = spans_by_text.agg(collect_list(struct(*fields)).alias("spans"))

    def with_edits(words: Column) -> Column:
        def count_edits(span: Column) -> Column:
            return _word_edit_distance(
                F.slice(words, span.start + 1, span.end - span.start), span.wording
            )

        return transform(
            "spans", lambda span: span.withField("edits", count_edits(span))
        )

    similarity = col("similarity")
    match = struct("start", "end", "template", "label", similarity)
    return (
        bloom_filter(texts, spans, ["key"])
        .distinct()
        .join(candidates, "key")
        .select("key", inline(bind_once(_split_words(col("text")), with_edits)))
        .filter(col("edits") <= col("max_edits"))
        .withColumn("similarity", 1 - col("edits") / F.size("wording"))
        .withColumn("best", F.max(similarity).over(Window.partitionBy("key", "start")))
        .filter(similarity == col("best"))
        .groupBy("key")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_similarity: float = 0.8,
    gram_words: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted licence ``matches`` for each input row.

    Null or empty texts have no matches. Words are runs of letters, digits and non-ASCII characters,
    with A to Z lowercased. Each match has ``start`` and exclusive ``end`` word offsets, the
    ``template`` index, its ``label``, and the ``similarity``. Among matches with the same start,
    only the best are kept, so a notice is not also reported under similar templates. Ties are all
    kept.

    Args:
        min_similarity: Minimum value of 1 - edits / template word count. With the default,
            templates shorter than five words must match exactly.
        gram_words: The n-gram size, i.e. how many consecutive words must match to cast a vote.
    """
    catalog = _TemplateCatalog(docs.sparkSession, templates, gram_words, min_similarity)
    texts = _with_text_key(docs)
    votes = materialize(_count_diagonal_votes(texts, catalog))
    matches = _verify_spans(
        texts, materialize(_candidate_spans(votes, catalog)), catalog
    )
    result = struct(
        "key.doc_id",
        col("n_words").cast("long").alias("n_words"),
        coalesce("matches", array()).alias("matches"),
    )
    distinct_docs = skew_join(votes.filter(col("template").isNull()), matches, ["key"])
    return distinct_docs.select(inline(array_repeat(result, col("votes").cast("int"))))
