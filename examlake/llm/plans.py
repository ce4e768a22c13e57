"""Runs each operator with its production settings on a directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Vocabularies are
loaded from ``$TOKENIZER_DIR``. Plans that hold token ids as bytes report their CRC-32 checksum
instead. Files are only ever written to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from examlake.llm import host_reputation, near_duplicates, packing, quality
from examlake.llm.host_reputation import UrlRule
from examlake.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES
from examlake.llm.licenses import scan_licenses
from examlake.llm.neighbours import build_index
from examlake.llm.piece_codec import encode_pieces
from examlake.llm.pii.examples import generate_synthetic_examples
from examlake.llm.pii.model import fit_span_model
from examlake.llm.pii.redaction import find_personal_data
from examlake.llm.token_counts import count_tokens
from examlake.llm.token_store import write_token_store
from examlake.llm.tokenization import load_tokenizer
from examlake.sources.files import Folder
from examlake.sources.scratch import new_output_folder

WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 4096
STORE_END_ID = 2
PACKING_END_ID = 1
URL_RULES = (
    UrlRule("allow", "org/"),
    UrlRule("block", "example.org/es/"),
    UrlRule("block", "example.org/en/1"),
    UrlRule("allow", "com/fr/"),
    UrlRule("block", "com/de/"),
)
# A single file up to this size is usually one row group, which only one task can read.
_SMALL_FILE_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it across all cores if it is a single small file."""
    path = Folder(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(path.uri)
    if path.is_file() and path.size() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a random-access token store and read back a summary of each."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(WORD_VOCABULARY)
    store = write_token_store(
        docs_df, new_output_folder(spark), tokenizer, STORE_END_ID
    )
    return store.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, quality filter result and outlier signals."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on URL rules or its host's label-derived reputation."""
    pages_df, docs_df, labels_df = (
        read_table(spark, data_dir, n) for n in ("pages", "documents", "labels")
    )
    reputations = host_reputation.compute_reputations(
        host_reputation.label_pages(pages_df, docs_df, labels_df)
    )
    return host_reputation.classify_urls(pages_df, reputations, URL_RULES)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, flagging those longer than a training sequence."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(PIECE_VOCABULARY)
    return count_tokens(docs_df, tokenizer).withColumn(
        "over_limit", col("n_tokens") > SEQUENCE_TOKENS
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip losslessly."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(PIECE_VOCABULARY)
    return encode_pieces(docs_df, tokenizer).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings_df).search(
        embeddings_df.filter(col("vec_id") % 100 == 0), k=10
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and hash, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("spans", lambda span: span.base)
    model = fit_span_model(generate_synthetic_examples(spark))
    return find_personal_data(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence name positions, detected licences and top similarity score."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "matches", lambda match: match.template < len(NAME_TEMPLATES)
    )
    return scan_licenses(
        read_table(spark, data_dir, "documents"), NAME_TEMPLATES + NOTICE_TEMPLATES
    ).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).cast("long").alias("first_word"),
        array_max(name_matches["start"]).cast("long").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's sequence and offset."""
    docs_df = read_table(spark, data_dir, "documents")
    tokenizer = load_tokenizer(WORD_VOCABULARY)
    pieces_df = packing.split_into_pieces(
        docs_df, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates using five-word shingles and a 0.8 similarity threshold."""
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_classes(docs_df).select("doc_id", "class_id")
