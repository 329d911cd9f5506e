"""Test the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    with_conflicting_columns,
    create_table_df,
    sort_rows,
    sample_table,
    write_tables,
)
from tests.support import data_folder, rows_of
from tidebook.guards import InputError
from tidebook.llm import neighbours, queries
from tidebook.llm.neighbours import IndexSettings, read_index, search_index, write_index
from tidebook.llm.permutations import Pivots, Shard
from tidebook.llm.routing import ShardLayout


def brute_force(rows: list[tuple], query_rows: list[tuple], k: int = 20) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        dot_products = (
            (id_, sum(x * y for x, y in zip(vector, query))) for id_, vector in rows
        )
        top_k = sorted((-score, id_) for id_, score in dot_products if id_ != query_id)[
            :k
        ]
        results += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(top_k, 1)
        ]
    return sort_rows(results)


def assert_high_recall(
    actual: list[tuple], rows: list[tuple], query_rows: list[tuple]
) -> None:
    expected = brute_force(rows, query_rows)
    vectors = dict(rows)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    exact_scores = [
        np.dot(vectors[query_id], vectors[id_]) for query_id, _, id_, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(exact_scores, rel=1e-12)
    hits = {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_sample_embeddings_meet_recall_target(spark):
    rows = sample_table("embeddings", "vec_id", "embedding", size="sf0.01")
    actual = rows_of(queries.nearest_neighbours(spark, data_folder("sf0.01")))
    assert_high_recall(actual, rows, [row for row in rows if row[0] % 20 == 0])


def test_recall_holds_for_unsampled_queries_varying_norms_and_dense_cluster(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "SAMPLED_QUERIES", 40)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_400, 16)) * rng.lognormal(0, 0.5, (2_400, 1))
    vectors[::3] = vectors[0] * 3 + rng.normal(0, 1e-3, (800, 16))
    rows = list(enumerate(vectors.tolist()))
    settings = IndexSettings(pivots=128, prefix=16, sample_rows=600, shard_rows=500)
    write_index(create_table_df(spark, "embeddings", rows), str(tmp_path), settings)
    index = read_index(spark, str(tmp_path))
    assert index.shards.count() == index.shard_count == 5
    actual = rows_of(
        search_index(index, create_table_df(spark, "embeddings", rows[::20]))
    )
    assert_high_recall(actual, rows, rows[::20])


def test_clustered_queries_probe_few_shards_and_large_cluster_is_split(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "SAMPLED_QUERIES", 60)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16)).repeat(75, axis=0) + rng.normal(
        0, 0.1, (3_000, 16)
    )
    vectors[1::3] = rng.normal(size=16)
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )
    settings = IndexSettings(pivots=128, prefix=16, sample_rows=800, shard_rows=200)
    index = write_index(
        create_table_df(spark, "embeddings", rows), str(tmp_path), settings
    )

    def get_block_sizes(blocks_df) -> list[int]:
        return [
            len(neighbours._deserialize_arrays(row.content)[0])
            for row in blocks_df.collect()
        ]

    shard_sizes = get_block_sizes(index.shards)
    assert (len(shard_sizes), sum(shard_sizes)) == (15, 3_000) and max(
        shard_sizes
    ) < 260

    original_visits = neighbours._visits
    captured_visits = []

    def spy_visits(*args):
        captured_visits.append(original_visits(*args))
        return captured_visits[-1]

    monkeypatch.setattr(neighbours, "_visits", spy_visits)
    query_rows = rows[::20]
    assert_high_recall(
        rows_of(search_index(index, create_table_df(spark, "embeddings", query_rows))),
        rows,
        query_rows,
    )
    assert (
        sum(get_block_sizes(captured_visits[-1]))
        < 0.4 * len(query_rows) * index.shard_count
    )


@pytest.mark.parametrize(
    ("depth", "least_rows", "depths"),
    [
        (0, 1, {3: 0}),
        (0, 3, {0: 1, 3: 0}),
        (1, 1, {0: 1, 3: 0}),
        (0, 99, {0: 1, 1: 2, 2: 2, 3: 0}),
    ],
)
def test_routing_skips_empty_clusters_and_probes_until_min_rows(
    depth, least_rows, depths
):
    layout = ShardLayout(np.array([10, 0, 28, 2]), shard_rows=10)
    routes = layout.route(np.array([[0.3, 0.0, 0.9, 0.1]]), depth, least_rows)
    assert {shard: shard_depth for shard, _, (shard_depth,) in routes} == depths


def test_returns_all_candidates_when_shards_are_smaller_than_k(spark, tmp_path):
    rows = list(
        enumerate(
            np.random.default_rng(4).integers(1, 9, (9, 3)).astype(float).tolist()
        )
    )
    settings = IndexSettings(pivots=3, shard_rows=1)
    index = write_index(
        create_table_df(spark, "embeddings", rows), str(tmp_path), settings
    )
    result_df = search_index(
        index, create_table_df(spark, "embeddings", rows), recall=0.1
    )
    assert rows_of(result_df) == brute_force(rows, rows)


def test_search_matches_brute_force_on_edge_cases_and_ties(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 0.0]),
        (20, [0.0, -2.0, 1.0]),
        (3, [1e-200]),
        (3, [4.0, 4.0]),
    ]
    valid_rows += [(-20, [1e100]), *((id_, [2.0, 1.0]) for id_ in (9, 7, 8))]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *zip(range(40, 160, 20), invalid_vectors),
        (None, [1.0, 1.0]),
    ]
    result_df = queries.nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=rows)
    )
    assert rows_of(result_df) == brute_force(
        valid_rows, [row for row in valid_rows if row[0] % 20 == 0]
    )


def test_duplicate_vectors_rank_by_id_and_external_query_can_match_same_id(
    spark, tmp_path
):
    rows = [(id_, [0.1, 0.7, 0.3]) for id_ in range(90, 0, -1)]
    embeddings_df = with_conflicting_columns(create_table_df(spark, "embeddings", rows))
    index = write_index(embeddings_df, str(tmp_path), IndexSettings(shard_rows=30))
    query_df = with_conflicting_columns(
        create_table_df(spark, "embeddings", [(2, [1.0, 0.0, 0.0, 5.0])])
    )
    result_df = search_index(index, query_df, k=3, skip_own_id=False)
    assert rows_of(result_df) == [(2, rank, rank, 0.1) for rank in (1, 2, 3)]
    assert rows_of(search_index(index, query_df.limit(0))) == []
    with pytest.raises(InputError, match="recall"):
        search_index(index, query_df, recall=0)


def test_empty_index_returns_no_rows(spark, tmp_path):
    write_index(create_table_df(spark, "embeddings", []), str(tmp_path))
    query_df = create_table_df(spark, "embeddings", [(1, [1.0])])
    assert rows_of(search_index(read_index(spark, str(tmp_path)), query_df)) == []


def test_inverted_index_computes_footrule_distance_and_ranks_neighbours_first():
    vectors = np.random.default_rng(2).normal(size=(1_000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    pivots = Pivots.choose(vectors[:300], 1.0, count=100, prefix=12)
    shard, (query_prefix,) = Shard.of(
        np.arange(1_000), vectors, pivots
    ), pivots.of_queries(vectors[-1:])

    def get_pivot_ranks(prefix: np.ndarray) -> np.ndarray:
        ranks = np.full(100, 12)
        ranks[prefix] = np.arange(12)
        return ranks

    assert list(query_prefix) == list(
        np.argsort(-pivots.points[:, :-1] @ vectors[-1])[:12]
    )
    expected_distances = [
        np.abs(get_pivot_ranks(query_prefix) - get_pivot_ranks(prefix)).sum()
        for prefix in pivots.of_stored(vectors)
    ]
    assert list(shard.footrule(query_prefix)) == expected_distances
    nearest, _, scan_fractions = shard.search(
        999, vectors[-1], query_prefix, 10, share=1.0
    )
    # On average, a random ranking would put half of the shard ahead of a true neighbour.
    assert scan_fractions.mean() < 0.05
    assert list(
        shard.search(999, vectors[-1], query_prefix, 10, scan_fractions.max())[0]
    ) == list(nearest)
