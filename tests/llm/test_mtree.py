import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import mtree, queries
from tests.llm.corpus import embeddings, read_input_rows
from tests.support import assert_same_rows, get_data_dir, collect_rows


def brute_force_knn(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        ]
        scored = sorted(
            (-math.sumprod(query, vectors[vec_id]), vec_id) for vec_id in candidate_ids
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def run_mtree_search(
    points: np.ndarray, query_ids: np.ndarray, k: int, leaf_rows: int
) -> tuple[list[tuple], int]:
    tree = mtree.bulk_load(np.arange(len(points)), points, leaf_rows, fan_out=4)
    ids, scores, num_products = mtree.search(tree, query_ids, points[query_ids], k)
    ranks = range(min(k, len(points) - 1))
    return [
        (q, r + 1, ids[row, r], scores[row, r])
        for row, q in enumerate(query_ids)
        for r in ranks
    ], num_products


def test_top_k_matches_brute_force_on_sample_embeddings(spark):
    input_rows = read_input_rows("sf0.1", "embeddings", "vec_id", "embedding")
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in input_rows
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert_same_rows(
        collect_rows(queries.top_inner_products(spark, get_data_dir("sf0.1"))), expected
    )


def test_handles_edge_case_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(0)
    valid = {
        vec_id: (rng.integers(-3, 4, 3) / 2).tolist() for vec_id in range(-20, 100)
    }
    valid |= dict.fromkeys(range(100, 160), [1.5, 1.5, 1.5])
    valid |= {200: [0.0] * 3, 201: [1e9, -7.0, 0.25], 202: [1e9, 7, 0]}
    valid |= {300: [1.0], 301: [-2.0], 302: [], 303: [], 304: [1.0, 2.0]}
    invalid = [
        (400, None),
        (401, [1, None, 1]),
        (402, [math.nan] * 3),
        (403, [math.inf, 0, 0]),
        (404, [1e300, 0, 0]),
    ]
    df = embeddings(
        spark,
        [*valid.items(), *invalid, (None, [9, 9, 9]), (5, valid[5]), (300, [4.0])],
    )
    vectors_df = mtree.quantize(df, scale=2)
    index = mtree.build_index(vectors_df, shard_rows=50, leaf_rows=4, fan_out=2)
    expected = brute_force_knn(
        {vec_id: [math.floor(2 * x) for x in vec] for vec_id, vec in valid.items()},
        valid,
        5,
    )
    assert index.shards == 4
    assert_same_rows(
        collect_rows(mtree.top_k(index, vectors_df, k=5, block_rows=70)), expected
    )


def test_empty_input_returns_no_rows(spark):
    vectors_df = mtree.quantize(embeddings(spark, []), scale=256)
    assert (
        collect_rows(mtree.top_k(mtree.build_index(vectors_df), vectors_df, k=5)) == []
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-4, 4), min_size=2, max_size=2), min_size=1, max_size=60
    ),
    st.integers(1, 6),
)
def test_pruning_preserves_ties(points, k):
    actual, _ = run_mtree_search(
        np.array(points), np.arange(len(points)), k, leaf_rows=3
    )
    assert actual == brute_force_knn(dict(enumerate(points)), range(len(points)), k)


def test_pruning_skips_most_inner_products_for_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (64, 8)).repeat(64, axis=0) + rng.integers(
        -5, 5, (4096, 8)
    )
    query_ids = np.arange(0, 4096, 100)
    actual, num_products = run_mtree_search(points, query_ids, 5, leaf_rows=16)
    assert actual == brute_force_knn(
        dict(enumerate(points.tolist())), query_ids.tolist(), 5
    )
    assert num_products < 0.25 * len(query_ids) * len(points)
