"""Predefined queries that run the corpus operators over the full tables in a data directory."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.llm import bpe, language_model
from tidebook.llm.alignment import TokenizerPair, link_corpus, link_support
from tidebook.llm.boilerplate import remove_boilerplate
from tidebook.llm.decontamination import find_contamination
from tidebook.llm.embedding_duplicates import embedding_duplicate_groups
from tidebook.llm.lexical_search import search_documents
from tidebook.llm.minhash import MinHash
from tidebook.llm.near_duplicates import near_duplicate_groups
from tidebook.llm.neighbours import search_index, write_index
from tidebook.llm.pieces import ID_TYPE, tokenizer_path
from tidebook.llm.quality import grade_quality, train_quality_model
from tidebook.llm.token_store import read_token_store, write_token_store
from tidebook.llm.toxicity import score_toxicity, train_toxicity_model
from tidebook.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tidebook.sources.tables import read_table
from tidebook.workspace import new_scratch_path, spread

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
DOCUMENT_END_ID = 2
QUERY_ID_STEP = 20

URL_RULES = [
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
]

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, ABUSIVE_PROSE, CIVIL_PROSE = 0, 1, 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is likely to be above ``JUNK``.

    One fifth of the documents are held out from training.
    """
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), ABUSIVE_PROSE)
        .when((F.col("quality") == 1) & (F.col("toxic") == 0), CIVIL_PROSE)
    )
    ratings = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .withColumn("grade", grade)
    )
    graded = grade_quality(
        spread(docs), train_quality_model(docs, ratings), ABUSIVE_PROSE
    )
    return graded.select(
        "doc_id",
        held_out.alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one third from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(spread(docs), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class bigram model, holding out one seventh from training."""
    docs = spread(read_documents(spark, data_dir))
    corpus = language_model.encode_corpus(docs, ~_in_fold(2, 7))
    model = language_model.train_class_model(corpus)
    return language_model.score_corpus(corpus, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each embedding's matches at cosine similarity >= 0.9 and its duplicate group."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    docs = spread(read_documents(spark, data_dir))
    return bpe.round_trip(docs, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages are allowed by default."""
    rules = spark.createDataFrame(pa.Table.from_pylist(URL_RULES))
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their four-word shingles."""
    docs = spread(read_documents(spark, data_dir))
    return near_duplicate_groups(docs, MinHash(shingle_words=4))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read back their offsets and checksums."""
    location = new_scratch_path(spark, "tokens")
    docs = read_documents(spark, data_dir)
    write_token_store(docs, location, tokenizer_path(BYTE_TOKENIZER), DOCUMENT_END_ID)
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return read_token_store(spark, location).mapInArrow(_with_checksums, schema)


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report corpus-wide support."""
    tokenizers = TokenizerPair.from_files(
        *map(tokenizer_path, (BYTE_TOKENIZER, PIECE_TOKENIZER))
    )
    corpus = link_corpus(spread(read_documents(spark, data_dir)), tokenizers)
    size_cols = ("n_a", "n_b", "n_groups", "n_links")
    return link_support(corpus).select(
        "doc_id", *size_cols, "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    items = read_table(spark, data_dir, "benchmark")
    return search_documents(spread(read_documents(spark, data_dir)), items)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 embeddings by inner product for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = write_index(embeddings, new_scratch_path(spark, "index"))
    return search_index(index, embeddings.where(F.col("vec_id") % QUERY_ID_STEP == 0))


ALL_QUERIES = (
    line_dedup,
    benchmark_overlap,
    quality_grades,
    toxicity_scores,
    class_model_scores,
    embedding_dedup,
    bpe_round_trip,
    url_verdicts,
    minhash_dedup,
    token_files,
    token_alignment,
    benchmark_search,
    nearest_neighbours,
)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        checksums = [
            zlib.crc32(ids.values.to_numpy().astype(ID_TYPE)) for ids in batch["ids"]
        ]
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
