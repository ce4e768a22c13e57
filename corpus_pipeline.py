"""Pipeline from raw documents to packed training data: filter, deduplicate, redact and pack.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``, so losing an executor recomputes at most part of one stage.

    spark-submit corpus_pipeline.py <folder with documents.parquet> <new output folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from examlake.llm import near_duplicates, packing, quality
from examlake.llm.pii.examples import generate_synthetic_examples
from examlake.llm.pii.model import fit_span_model
from examlake.llm.pii.redaction import redact
from examlake.llm.plans import (
    PACKING_END_ID,
    SEQUENCE_TOKENS,
    WORD_VOCABULARY,
    read_table,
)
from examlake.llm.tokenization import load_tokenizer
from examlake.session import build_session
from examlake.sources.scratch import IterationStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return quality.filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and credentials with placeholders and recompute ``n_chars``."""
    redacted_df = redact(docs, fit_span_model(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and offset."""
    tokenizer = load_tokenizer(WORD_VOCABULARY)
    chunks_df = packing.split_into_pieces(
        docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents.parquet`` in ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    stage_store = IterationStore(spark)
    for _, stage in STAGES:
        docs = stage_store.advance(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline in a new Spark session and write the output."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with build_session("corpus-pipeline") as spark:
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
