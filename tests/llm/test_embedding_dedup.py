import math

import numpy as np

from matchmart.llm import queries
from matchmart.llm.embedding_dedup import LshConfig, cluster_embeddings
from tests.llm.corpus import embeddings, read_input_rows, find_connected_components
from tests.support import assert_same_rows, get_data_dir, collect_rows


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows, strict=True))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, int(mask.sum()), components[vec_id])
        for vec_id, mask in zip(ids.tolist(), adjacency, strict=True)
    ]


def test_sample_embedding_clusters_match_brute_force(spark):
    expected = brute_force_dedup(
        read_input_rows("sf0.01", "embeddings", "vec_id", "embedding", "label")
    )
    actual_df = queries.embedding_components(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        collect_rows(actual_df), [(*row, row[0] == row[2]) for row in expected]
    )


def test_neighbour_counts_are_exact_for_clusters_much_larger_than_window(spark):
    rng = np.random.default_rng(0)
    tight_centre, loose_centre, duplicate = rng.normal(size=(3, 16))
    arc = [
        np.r_[math.cos(step / 5), math.sin(step / 5), np.zeros(14)]
        for step in range(20)
    ]
    noise = rng.normal(size=(150, 16)) * np.linspace(0.01, 0.25, 150)[:, None]
    vectors = [
        *(tight_centre + rng.normal(0, 0.02, (200, 16))),
        *(loose_centre + noise),
        *arc,
    ]
    vectors += [loose_centre + noise[-1]] * 3 + [duplicate] * 150
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in zip(ids, vectors, strict=True)
    ]
    rows += [(1000 + i, tight_centre.tolist(), 2) for i in range(2)]
    actual_df = cluster_embeddings(
        embeddings(spark, rows), LshConfig(window=32, block_rows=64)
    )
    assert_same_rows(collect_rows(actual_df), brute_force_dedup(rows))


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng, num_pairs = np.random.default_rng(1), 3000
    bases, orthogonals = np.linalg.qr(rng.normal(size=(num_pairs, 64, 2)))[0].transpose(
        2, 0, 1
    )
    cosines = np.where(np.arange(num_pairs) % 2, 0.9301, 0.9299)[:, None]
    vectors = np.concatenate(
        [bases, 7 * (cosines * bases + np.sqrt(1 - cosines**2) * orthogonals)]
    )
    df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    matched = [
        (vec_id, cluster_id)
        for vec_id, degree, cluster_id in collect_rows(cluster_embeddings(df))
        if degree
    ]
    assert all(
        vec_id % 2 and cluster_id == vec_id % num_pairs
        for vec_id, cluster_id in matched
    )
    assert len(matched) >= 0.99 * num_pairs


def test_finds_near_duplicates_in_cluster_much_larger_than_window(spark):
    # Synthetic cluster with pairwise cosine similarity of about 0.85; 500 members have a near-duplicate at 0.935.
    rng = np.random.default_rng(2)
    noise = rng.normal(size=(4000, 127))
    cluster = np.c_[
        np.full(4000, 0.85**0.5),
        0.15**0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True),
    ]
    residuals = cluster[:500, 1:]
    orthogonals = rng.normal(size=(500, 127))
    orthogonals -= (
        (orthogonals * residuals).sum(axis=1, keepdims=True) / 0.15 * residuals
    )
    orthogonals *= 0.15**0.5 / np.linalg.norm(orthogonals, axis=1, keepdims=True)
    residual_cos = (0.935 - 0.85) / 0.15
    near_duplicates = np.c_[
        cluster[:500, 0],
        residual_cos * residuals + math.sqrt(1 - residual_cos**2) * orthogonals,
    ]
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.r_[cluster, near_duplicates].tolist())
    ]
    actual = collect_rows(
        cluster_embeddings(embeddings(spark, rows), LshConfig(window=8, block_rows=512))
    )
    expected = {row for row in brute_force_dedup(rows) if row[1]}
    matched = {tuple(row) for row in actual if row[1]}
    assert len(expected) == 1000 and matched <= expected
    assert len(matched) >= 0.99 * len(expected)


def test_edge_case_rows_produce_expected_clusters(spark):
    rows = [
        *[(1, [1.0, 0.0], 5)] * 2,
        (2, [1e300, 1e299], 5),
        (3, [1e-300, -0.0], 5),
        (4, [1.0, 0.0], 6),
        (5, [1.0, 0.0, 0.0], 5),
        (None, [1.0, 0.0], 5),
        *((vec_id, [1.0, 0.0], None) for vec_id in (6, 7)),
        *((vec_id, [0.0, 0.0], 5) for vec_id in (8, 9)),
        *(
            (vec_id, vec, 5)
            for vec_id, vec in enumerate(
                [None, [], [1, None], [math.nan, 0], [math.inf, 0]] * 2, 10
            )
        ),
    ]
    expected = [
        (1, 2, 1),
        (2, 2, 1),
        (3, 2, 1),
        *((vec_id, 0, vec_id) for vec_id in range(4, 20)),
    ]
    assert_same_rows(
        collect_rows(cluster_embeddings(embeddings(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(cluster_embeddings(embeddings(spark, []))) == []
