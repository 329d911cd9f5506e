"""Test the built-in corpus queries and the pipeline end to end on data folders."""

import hashlib

import duckdb
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import documents, edge_case_documents, random_words, write_tables
from tests.support import assert_same_rows, data_folder, rows_of
from tidebook.llm import queries, queries_sql
from tidebook.llm.__main__ import parse_arguments
from tidebook.llm.pieces import tokenizer_path
from tidebook.workspace import materialize

REFERENCE_SQL = {
    queries.line_dedup: queries_sql.LINE_DEDUP,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
    queries.benchmark_search: queries_sql.BENCHMARK_SEARCH,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_queries_match_reference_sql(spark, query):
    folder = data_folder("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = pa.table(connection.sql(REFERENCE_SQL[query]))
    assert_same_rows(query(spark, folder).toArrow(), expected)


@pytest.mark.parametrize("query", [*queries.ALL_QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_cli_exposes_every_query():
    for query in queries.ALL_QUERIES:
        assert (
            parse_arguments([query.__name__, "--tables=in", "--output=out"]).query
            is query
        )


def test_tokenization_stage_encodes_and_decodes_every_document(spark, tmp_path):
    texts = [
        "Two words",
        "Größe, naïve: 12 €",
        " ".join(random_words(1, 100, 300)),
        "",
        None,
    ]
    encoded_df = corpus_pipeline.as_token_ids(
        spark, documents(spark, enumerate(texts)), str(tmp_path)
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER))
    for text, row in zip(texts, encoded_df.orderBy("doc_id").collect(), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.ids, row.decoded_sha256) == (
            ids,
            hashlib.sha256(decoded.encode()).hexdigest(),
        )


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    # The toxic phrase, cookie notice and benchmark question are synthetic test data.
    def make_text(seed: int, *extra_lines: str) -> str:
        return "\n".join([" ".join(random_words(seed, 100, 300)), *extra_lines])

    notice = "We use cookies"
    question = " ".join(f"q{i}" for i in range(12))
    clean_rows = [
        (doc_id, make_text(doc_id, notice), f"site {doc_id % 7}")
        for doc_id in range(100)
    ]
    toxic_rows = [
        (doc_id, make_text(doc_id, "blockhead blockhead"), "a")
        for doc_id in range(100, 160)
    ]
    injected_rows = [
        (200, notice, "a"),
        (201, make_text(3, "coda"), "a"),
        (202, make_text(202, question), "a"),
    ]
    rows = clean_rows + toxic_rows + injected_rows + edge_case_documents()
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(150)]
    folder = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, question)]
    )

    docs = input_df = documents(spark, rows)
    removed_ids_by_stage = [set(range(100, 160)), {200}, {201}, {202}, set()]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.PIPELINE_STAGES, removed_ids_by_stage, strict=True
    ):
        assert docs.columns == input_df.columns
        rows_before = rows_of(docs, "doc_id", "text", "n_chars")
        docs = materialize(stage(spark, docs, folder), name)
        assert {row[0] for row in rows_before} - {
            row.doc_id for row in docs.collect()
        } == removed_ids

    assert [doc_id for doc_id, text, _ in rows_before if notice in (text or "")] == [0]
    assert all(
        n_chars == (None if text is None else len(text))
        for _, text, n_chars in rows_before
    )
    assert docs.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert docs.count() == len(clean_rows) + len(set(edge_case_documents()))


def test_near_duplicates_across_sources_deduplicate_to_one_intact_document(
    spark, tmp_path
):
    def make_near_duplicate(doc_id: int) -> str:
        words = random_words(1, 600)
        words[doc_id * 60] = "changed"
        return "\n".join(
            " ".join(words[start : start + 20]) for start in range(0, 600, 20)
        )

    docs = documents(
        spark,
        [
            (doc_id, make_near_duplicate(doc_id), f"site {doc_id}")
            for doc_id in range(10)
        ],
    )
    for name, stage in corpus_pipeline.PIPELINE_STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
    assert rows_of(docs, "doc_id", "text") == [(0, make_near_duplicate(0))]
