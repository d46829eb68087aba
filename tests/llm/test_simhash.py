import random
import re
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from matchmart.llm import pigeonhole, queries
from matchmart.llm.simhash import drop_near_duplicates, cluster_by_simhash
from tests.llm.corpus import (
    documents,
    read_input_rows,
    find_connected_components,
    generate_random_words,
    text,
)
from tests.support import assert_same_rows, get_data_dir, collect_rows


def compute_reference_fingerprint(content: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


LONG_DOCUMENT_WORDS = generate_random_words("long", 70_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b"),
    (4, "One"),
    (5, "oNE\x0c"),
    (6, "É two three \x1c"),
    (7, "a b c d e"),
    (9, text(LONG_DOCUMENT_WORDS)),
    (8, text(LONG_DOCUMENT_WORDS[:-3], ["changed"])),
    (10, "again and again"),
    (10, "again and again"),
    (None, "again and again"),
]


def test_clusters_match_brute_force_on_sample_corpus(spark):
    fingerprints = {
        doc_id: compute_reference_fingerprint(content)
        for doc_id, content in read_input_rows("sf0.01", "documents", "doc_id", "text")
    }
    component_ids = brute_force_groups(fingerprints, 4)
    assert len(set(component_ids.values())) < len(set(fingerprints.values()))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(
        collect_rows(queries.simhash_components(spark, get_data_dir("sf0.01"))),
        expected,
    )


def test_clusters_null_short_long_and_duplicate_rows(spark):
    component_ids = {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
        8: 8,
        9: 8,
        10: 10,
        None: None,
    }
    expected = [
        (
            doc_id,
            to_signed_int64(compute_reference_fingerprint(content)),
            component_ids[doc_id],
        )
        for doc_id, content in EDGE_CASE_ROWS
    ]
    clustered_df = cluster_by_simhash(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        collect_rows(clustered_df, "doc_id", "fingerprint", "component_id"), expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduped_df, "doc_id", "digest"),
        [(doc_id, "extra") for doc_id in (1, 4, 6, 7, 8, 10, None)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(cluster_by_simhash(documents(spark, []))) == []


@pytest.mark.parametrize(("distance", "parts"), [(4, 5), (4, 3), (3, 2), (6, 7)])
def test_components_match_brute_force_with_skewed_bits_and_hot_buckets(
    spark, monkeypatch, distance, parts
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)
    monkeypatch.setattr(pigeonhole, "PROBE_COST", 1)
    rng = random.Random(distance)
    values = [rng.getrandbits(40) << 24 for _ in range(150)]
    for _ in range(450):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 7)))
        )
    fingerprints = dict(enumerate(set(values)))
    fingerprints_df = spark.createDataFrame(
        [(node, to_signed_int64(fingerprints[node])) for node in fingerprints],
        "node long, fingerprint long",
    )
    edges = collect_rows(
        pigeonhole.find_hamming_edges(fingerprints_df, distance, tile_rows=4)
    )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, distance
    )


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for i, actual in enumerate(map(tuple, thresholds.T)):
        total_costs = {
            allocation: sum(
                costs[part, t, i] for part, t in enumerate(allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert actual == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(2000, 64))
    bits[:, 3::4] = bits[:, [3]]
    groups = pigeonhole.group_correlated_bits(bits.T @ bits / len(bits), parts=4)
    assert sorted(groups[0]) == list(range(3, 64, 4))
    assert sorted(np.concatenate(groups)) == list(range(64))


def test_larger_inputs_get_wider_partitions():
    assert [
        pigeonhole.partition_count(count, 4) for count in (10**5, 10**8, 10**11)
    ] == [5, 3, 2]


def test_duplicate_id_keeps_min_text_among_cluster_representatives(spark):
    unique_rows = [(n, text(generate_random_words(n, 30))) for n in range(10, 200)]
    hot_key_rows = [
        (5, text(generate_random_words(f"hot {n}", 30))) for n in range(100)
    ] * 2
    # The text that sorts first for ID 5 duplicates document 1, so it is not its cluster's representative.
    deduped_df = drop_near_duplicates(
        documents(spark, [(1, "a"), (5, "a"), *hot_key_rows, *unique_rows])
    )
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (1, "a"),
        min(hot_key_rows),
        *unique_rows,
    ]
