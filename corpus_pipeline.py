"""Preprocessing pipeline that converts crawled documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is a data directory with the tables
``documents``, ``labels`` and ``benchmark``. Its output is written as Parquet to the shared scratch
space and read back as the next stage's ``docs``. All stages but the last preserve their input
columns, regardless of name. Null and empty texts pass through and produce no tokens, duplicate rows
are deduplicated, and empty input yields empty output. No stage truncates long texts. Thresholds
are inclusive, and the document with the lowest id is kept when texts are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import bpe
from tidebook.llm.boilerplate import strip_boilerplate
from tidebook.llm.decontamination import drop_contaminated
from tidebook.llm.near_duplicates import drop_near_duplicates
from tidebook.llm.pieces import tokenizer_path
from tidebook.llm.queries import WORD_TOKENIZER, read_documents
from tidebook.llm.toxicity import drop_toxic, train_toxicity_model
from tidebook.sources.tables import read_table
from tidebook.workspace import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop toxic documents."""
    labels = read_table(spark, sf_dir, "labels")
    return drop_toxic(docs, train_toxicity_model(read_documents(spark, sf_dir), labels))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by five or more sources, and drop the documents this leaves empty.

    Each such line is kept in the first document that contains it, so one copy of a syndicated
    article reaches the next stage. Edited copies also pass through intact: a document that would
    lose most of its text is left to near-duplicate detection. ``n_chars`` is recomputed if present.
    """
    cleaned_df = strip_boilerplate(docs, keep_first=True, max_loss=0.5)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens``, ``ids`` and the decoded text's SHA-256."""
    encoded_df = bpe.encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER))
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


PIPELINE_STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("minhash_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("bpe_encoding", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
