"""Test tiled, quantised embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    reference_components,
    create_table_df,
    write_tables,
)
from tests.support import rows_of
from tidebook.llm.embedding_duplicates import embedding_duplicate_groups
from tidebook.llm.quantised import iter_candidate_pairs, quantise
from tidebook.llm.queries import embedding_dedup


def cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def make_clustered_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate vectors whose within-cluster cosine similarities are spread around 0.9."""
    rng = np.random.default_rng(dimensions)
    centroids = rng.normal(size=(12, dimensions))
    vectors = (
        centroids[rng.integers(12, size=count)]
        + rng.normal(size=(count, dimensions)) / 3
    )
    return vectors * rng.lognormal(size=(count, 1))


@pytest.mark.parametrize("dimensions", [3, 64, 1_500])
def test_candidates_include_all_similar_pairs_with_few_false_positives(dimensions):
    vectors = make_clustered_vectors(300, dimensions)
    batches = iter_candidate_pairs(quantise(vectors), len(vectors), 0.9)
    candidates = {pair for batch in batches for pair in zip(*batch)}
    similarities = np.triu(cosine_similarities(vectors), 1)
    assert (
        set(zip(*np.nonzero(similarities >= 0.9)))
        < candidates
        <= set(zip(*np.nonzero(similarities >= 0.86)))
    )


def test_degrees_and_components_match_reference_across_tiles(
    spark, as_if_large, tmp_path
):
    vectors = make_clustered_vectors(400, 16)
    vectors = np.concatenate([vectors, np.tile(vectors[5], (200, 1)), vectors[:30]])
    adjacency = (cosine_similarities(vectors) >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = reference_components(np.argwhere(adjacency).tolist())
    embeddings = create_table_df(spark, "embeddings", enumerate(vectors))
    expected = [
        (
            vec_id,
            degree,
            component_ids.get(vec_id, vec_id),
            component_ids.get(vec_id, vec_id) == vec_id,
        )
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert rows_of(embedding_duplicate_groups(embeddings, tile_rows=64)) == expected
    sf_dir = write_tables(tmp_path, embeddings=enumerate(vectors))
    assert rows_of(embedding_dedup(spark, sf_dir)) == expected


def test_edge_case_vectors_and_inclusive_similarity_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (2, [4.0, 3.0]),
        (2, [4.0, 3.0]),
        (3, [-1e300, -1e300]),
        (4, [-1e-300, -1e-300]),
        (5, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    groups_df = embedding_duplicate_groups(
        with_conflicting_columns(create_table_df(spark, "embeddings", rows)),
        threshold=0.8,
    )
    assert rows_of(groups_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        *((vec_id, 0, vec_id, True) for vec_id in [5, *range(10, 22), None]),
    ]
