"""Test winnowing against brute-force window matching. Items and documents are synthetic."""

import hashlib
import itertools
import random

import pytest

from tests.llm.support import (
    with_conflicting_columns,
    documents,
    create_table_df,
    sort_rows,
    edge_case_documents,
    split_alphanumeric,
    random_words,
    sample_table,
)
from tests.support import data_folder, physical_plan, rows_of
from tidebook.llm.decontamination import (
    _benchmark_windows,
    _fingerprints,
    _find_matches,
    _Winnowing,
    drop_contaminated,
    find_contamination,
)
from tidebook.llm.queries import benchmark_overlap
from tidebook.workspace import materialize

RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


def brute_force(docs: list[tuple], items: list[tuple], window_size: int) -> list[tuple]:
    items_by_window: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_alphanumeric(text)
        for start in range(max(len(words) - window_size, 0) + 1 if words else 0):
            items_by_window.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    results = []
    for doc_id, text, *_ in docs:
        words = split_alphanumeric(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, items_by_window)):
            for start in range(len(words) - length + 1):
                if item_ids := items_by_window.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions),
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize(("window", "vocabulary"), [(10, 2), (5, 4)])
def test_finds_all_shared_windows_with_many_duplicate_ngrams(spark, window, vocabulary):
    rng = random.Random(window)
    items = [
        (item_id, " ".join(random_words(item_id, 4 + item_id, vocabulary)))
        for item_id in range(14)
    ]
    docs = [
        (doc_id, " ".join(random_words(-doc_id, rng.randrange(60), vocabulary)))
        for doc_id in range(100, 250)
    ]
    result_df = find_contamination(
        documents(spark, docs), create_table_df(spark, "benchmark", items), window
    )
    expected = brute_force(docs, items, window)
    assert rows_of(result_df, *RESULT_COLUMNS) == expected and {
        row[-1] for row in expected
    } == {True, False}


def test_fingerprints_are_unique_and_cover_every_window_at_one_third_density(spark):
    texts_df = create_table_df(
        spark, "documents", [(1, " ".join(random_words(1, 3_000)))]
    )
    fingerprints_df = _fingerprints(
        texts_df.withColumnRenamed("doc_id", "key"), [_Winnowing(10)]
    )
    positions = [position for (position,) in rows_of(fingerprints_df, "position")]
    gaps = {curr - prev for prev, curr in itertools.pairwise([-1, *positions, 2_995])}
    assert gaps == {1, 2, 3, 4, 5}
    assert len(positions) == pytest.approx(1_000, rel=0.06)


def test_spans_exclude_matches_shorter_than_window(spark):
    item_words = [f"q{number}" for number in range(30)]
    text = " ".join(
        [
            "Intro:",
            *item_words[:12],
            "and",
            *item_words[15:24],
            "then",
            *item_words[20:],
        ]
    ).upper()
    docs = documents(
        spark, [(1, text.replace(" ", ",\n")), (2, " ".join(item_words[3:12]))]
    )
    benchmark = create_table_df(spark, "benchmark", [(7, " ".join(item_words))])
    spans = rows_of(find_contamination(docs, benchmark), "doc_id", "spans")
    assert spans == [(1, [(1, 13), (24, 34)]), (2, [])]
    cleaned_df = drop_contaminated(docs, benchmark)
    assert cleaned_df.columns == docs.columns and rows_of(cleaned_df, "doc_id") == [
        (2,)
    ]


def test_word_splitting_and_case_folding_are_ascii_only(spark):
    items = [(1, "left right"), (2, "leftaright"), (3, "leftäright")]
    docs = [(code, "{0}left{0}right{0}".format(chr(code))) for code in range(256)]
    docs += [(256 + code, f"LEFT{chr(code)}Right") for code in range(256)]
    result_df = find_contamination(
        documents(spark, docs), create_table_df(spark, "benchmark", items)
    )
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(docs, items, 10)


def test_edge_case_documents_and_items_match_brute_force(spark, as_if_large):
    items = [
        (1, " ".join(random_words(905, 60_000)[-11:])),
        (2, "TWICE"),
        (2, "TWICE"),
        (3, "quite another"),
        (4, "ärger"),
        (None, "ΣΑΣ 東京"),
        (5, None),
        (6, "?!"),
    ]
    benchmark = with_conflicting_columns(create_table_df(spark, "benchmark", items))
    result_df = find_contamination(documents(spark, edge_case_documents()), benchmark)
    assert rows_of(result_df, *RESULT_COLUMNS) == brute_force(
        edge_case_documents(), items, 10
    )


def test_prefix_shared_by_all_items_yields_one_row_per_occurrence(spark):
    prefix = " ".join(f"q{number}" for number in range(11))
    docs = documents(spark, [(doc_id, f"d{doc_id} {prefix}") for doc_id in range(200)])
    benchmark = create_table_df(
        spark,
        "benchmark",
        [(item_id, f"{prefix} a{item_id}") for item_id in range(300)],
    )
    assert _find_matches(docs, *_benchmark_windows(benchmark, 10)).count() == 2 * 200
    actual = rows_of(find_contamination(docs, benchmark), "n_hit", "item_ids")
    assert actual == [(11, list(range(300)))] * 200


def test_all_schemes_share_one_scan(spark):
    texts_df = materialize(
        create_table_df(spark, "documents", [(1, " ".join(random_words(1, 50)))]),
        "texts",
    )
    texts_df, schemes = texts_df.withColumnRenamed("doc_id", "key"), [
        *map(_Winnowing, (1, 2, 4, 8, 10))
    ]
    combined_df = _fingerprints(texts_df, schemes)
    assert physical_plan(combined_df).count("FileScan") == 1
    per_scheme_rows = [
        row for scheme in schemes for row in rows_of(_fingerprints(texts_df, [scheme]))
    ]
    assert rows_of(combined_df) == sorted(per_scheme_rows)


def test_sample_documents_match_brute_force(spark):
    def hash_ids(ids: list[int]) -> str:
        return hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest()

    docs = sample_table("documents", "doc_id", "text")
    expected = [
        (*doc_stats, len(ids), hash_ids(ids), is_contaminated)
        for *doc_stats, ids, is_contaminated in brute_force(
            docs, sample_table("benchmark", "item_id", "text"), 10
        )
    ]
    assert rows_of(benchmark_overlap(spark, data_folder("sf0.001"))) == expected
