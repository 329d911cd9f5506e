"""Test MinHash groups and connected components against all-pairs comparison on synthetic texts."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    reference_components,
    documents,
    sort_rows,
    edge_case_documents,
    random_words,
    sample_table,
    split_on_whitespace,
)
from tests.support import create_df_from_columns, data_folder, rows_of
from tidebook.llm import queries
from tidebook.llm.components import connected_components, merge_labels
from tidebook.llm.minhash import MinHash
from tidebook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = split_on_whitespace(text)
        starts = range(max(len(words) - shingle_size, 0) + 1 if words else 0)
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    component_ids = reference_components(
        (left_id, right_id)
        for (left_id, left_shingles), (
            right_id,
            right_shingles,
        ) in itertools.combinations(valid_docs, 2)
        if 180 * len(left_shingles & right_shingles)
        >= 80 * (len(left_shingles) + len(right_shingles))
    )
    return sort_rows(
        (
            doc_id,
            len(shingles),
            component_ids.get(doc_id, doc_id),
            component_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    )


def replace_random_words(
    words: list[str], rng: random.Random, num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"x{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_no_edges_are_lost_when_dense_clusters_and_chains_span_cells(
    spark, as_if_large
):
    rng = random.Random(7)
    original = random_words(0, 150)
    texts = [
        replace_random_words(original, rng, rng.choice([0, 1, 1, 2, 3]))
        for _ in range(120)
    ]
    # Add pairs that share LSH buckets with the dense cluster but match only each other.
    for _ in range(30):
        outlier = replace_random_words(original, rng, 5)
        texts += [outlier, replace_random_words(outlier, rng, 2)]
    chain = itertools.accumulate(
        range(25), lambda prev, _: replace_random_words(prev, rng, 3), initial=original
    )
    texts += list(chain) + [random_words(seed, 150) for seed in range(1, 20)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    groups = near_duplicate_groups(documents(spark, rows), cell_bytes=30_000)
    assert rows_of(groups) == brute_force(rows, 5)


def test_dedup_handles_edge_cases_short_texts_and_threshold_boundary(spark):
    words = [f"t{i}" for i in range(104)]
    other_words = [f"u{i}" for i in range(104)]
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        ["a", "B"],
        ["A\n", "b"],
        ["a", "b", "b"],
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(map(" ".join, texts)),
        (907, ""),
        (None, "a b"),
    ]
    rows += [
        (10, "AND quite another"),
        (908, " ".join(random_words(905, 60_000)[5_000:])),
    ]
    expected = brute_force(rows, 5)
    docs = documents(spark, rows)
    assert [row[2] for row in expected[:7]] == [0, 0, 2, 3, 4, 4, 6]
    assert rows_of(near_duplicate_groups(docs)) == expected

    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = {doc_id for doc_id, *_, is_kept in expected if is_kept}
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == sort_rows(
        {row[:2] for row in rows if row[0] in expected_ids}
    )


def test_minhash_dedup_matches_brute_force_on_sample_data(spark):
    expected = brute_force(sample_table("documents", "doc_id", "text"), 4)
    assert rows_of(queries.minhash_dedup(spark, data_folder("sf0.001"))) == expected
    assert not all(is_kept for *_, is_kept in expected)


def test_signatures_approximate_jaccard_similarity():
    minhash = MinHash(shingle_words=1, bands=200)
    words = [f"t{i}" for i in range(2_000)]
    texts = pa.array([" ".join(words[:1_600]), " ".join(words[400:])])
    left_signature, right_signature = minhash.signatures(
        list(minhash.shingle_sets(texts))
    )
    assert np.mean(left_signature == right_signature) == pytest.approx(0.6, abs=0.06)


def test_connected_components_handles_shuffled_chain_star_and_edge_cases(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((500, leaf) for leaf in range(100, 400)),
        (7, 7),
    ] * 2
    src_ids, dst_ids = zip(*edges, (None, 1), (900, 900))
    expected = sorted(
        pair for pair in reference_components(edges).items() if pair[0] != pair[1]
    )
    assert (
        rows_of(
            connected_components(create_df_from_columns(spark, a=src_ids, b=dst_ids))
        )
        == expected
    )
    labels = merge_labels(np.arange(501), *np.array(edges).T)
    assert [pair for pair in enumerate(labels) if pair[0] != pair[1]] == expected
