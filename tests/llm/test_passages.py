from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.compact_windows import (
    compact_windows,
    covered,
    match_occurrences,
    find_overlapping_sets,
)
from matchmart.llm.passages import (
    PassageDedupConfig,
    _with_partners,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    documents,
    read_input_rows,
    generate_random_words,
    find_shared_ngrams,
    text,
)
from tests.support import get_data_dir, recording_writes, collect_rows

PASSAGE, EDITED, LEAST, SHORT, HOT, LONG = (
    generate_random_words(name, count)
    for name, count in [
        ("passage", 80),
        ("edited", 140),
        ("least", 50),
        ("short", 49),
        ("hot", 60),
        ("long", 400_000),
    ]
)
PHRASES = [generate_random_words(f"phrase {i}", 10) for i in range(6)]
PHRASE_WORDS = [word for phrase in PHRASES for word in phrase]
# The edits are spaced so that no run of 50 words matches the original exactly.
NEAR_COPY = [*EDITED[:45], "one", *EDITED[46:94], "two", *EDITED[95:]]


def make_document_with_passage(
    doc_id: int | None, passage: list[str]
) -> tuple[int | None, str]:
    """Build a document that wraps `passage` in unique words, so a match cannot extend past it by chance."""
    return doc_id, text(
        generate_random_words(f"before {doc_id}", 70),
        [f"<{doc_id}", *passage, f"{doc_id}>"],
        generate_random_words(doc_id, 70),
    )


def make_borderline_duplicate(doc_id: int) -> list[str]:
    """Return a 50-word passage. An even ID and the next ID differ by one middle word, for a similarity of 41 / 51."""
    words = generate_random_words(f"pair {doc_id // 2}", 49)
    return [*words[:20], str(doc_id), *words[20:]]


ROWS = [
    *(make_document_with_passage(doc_id, PASSAGE) for doc_id in (1, 2, 3, 3, None)),
    make_document_with_passage(4, EDITED),
    make_document_with_passage(5, NEAR_COPY),
    *(make_document_with_passage(doc_id, LEAST) for doc_id in (6, 7)),
    *(make_document_with_passage(doc_id, SHORT) for doc_id in (8, 9)),
    *(
        make_document_with_passage(10 + start, PHRASE_WORDS[4 * start : 4 * start + 8])
        for start in range(14)
    ),
    *(make_document_with_passage(doc_id, PHRASE_WORDS) for doc_id in (30, 31)),
    (40, None),
    (41, ""),
    (42, text(generate_random_words("own", 60) * 3)),
    (43, text(LONG)),
    (44, text(["new"], LONG[1000:], ["end"])),
    *((doc_id, "ha " * 5000) for doc_id in (45, 46)),
    (
        47,
        text(PASSAGE, ["between"], generate_random_words("gap", 30), LEAST)
        .replace(" ", "\n ")
        .replace("a", "A"),
    ),
    (48, text(PASSAGE)),
    (48, text(generate_random_words("same id", 90))),
    *(
        (doc_id, f" \t{text(generate_random_words('whole', 50))}\n")
        for doc_id in (50, 51, 51)
    ),
    *(
        (doc_id, f" \t{text(generate_random_words('brief', 49))}\n")
        for doc_id in (52, 53)
    ),
    *(make_document_with_passage(doc_id, HOT) for doc_id in range(100, 400)),
    *(
        make_document_with_passage(doc_id, make_borderline_duplicate(doc_id))
        for doc_id in range(1000, 1600)
    ),
]


@pytest.fixture(scope="module")
def results(spark) -> list[tuple]:
    docs_df = documents(spark, ROWS)
    cleaned_df = remove_repeated_passages(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "removed_spans"]
    return collect_rows(cleaned_df, "doc_id", "text", "removed_spans")


def get_texts(rows: list[tuple], *doc_ids: int | None) -> list[str | None]:
    return [row[1] for doc_id in doc_ids for row in rows if row[0] == doc_id]


def make_texts_without_passage(*doc_ids: int) -> list[str]:
    return [make_document_with_passage(doc_id, [""])[1] for doc_id in doc_ids]


def test_removes_only_the_passage_from_later_documents_and_preserves_duplicate_rows(
    results,
):
    assert len(results) == len(ROWS)
    assert get_texts(results, 2, 3, 7) == make_texts_without_passage(2, 3, 3, 7)


def test_first_occurrences_short_repeats_and_edge_case_rows_are_unchanged(results):
    unchanged_ids = (1, 4, 6, 8, 9, *range(10, 24), 30, 40, 41, 42, 43, 45, 100, None)
    assert get_texts(results, *unchanged_ids) == get_texts(ROWS, *unchanged_ids)
    assert all(spans == [] for doc_id, _, spans in results if doc_id in unchanged_ids)


def test_removes_entire_near_duplicate_passage(results):
    assert get_texts(results, 5) == make_texts_without_passage(5)


def test_recall_at_minimum_length_and_similarity(results):
    deduped_ids = [doc_id for doc_id, _, spans in results if spans and doc_id >= 1000]
    assert all(doc_id % 2 for doc_id in deduped_ids) and get_texts(
        results, *deduped_ids
    ) == make_texts_without_passage(*deduped_ids)
    assert len(deduped_ids) >= 0.95 * 300


def test_detects_duplicate_when_all_shingles_first_occur_in_other_documents(results):
    assert get_texts(results, 31) == make_texts_without_passage(31)


def test_detects_near_duplicate_when_all_shingles_first_occur_in_other_documents(spark):
    shingle_rows = [
        make_document_with_passage(start, EDITED[start : start + 5])
        for start in range(len(EDITED) - 4)
    ]
    reordered = [
        word for start in range(130, -1, -10) for word in EDITED[start : start + 10]
    ]
    unique_rows = [
        *shingle_rows,
        make_document_with_passage(500, EDITED),
        make_document_with_passage(501, reordered),
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, [*unique_rows, make_document_with_passage(502, NEAR_COPY)])
    )
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == dict(
        [*unique_rows, make_document_with_passage(502, [""])]
    )


def changed(words: list[str], positions: list[int], marker: object) -> list[str]:
    return [
        f"{marker}/{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_detects_near_duplicates_despite_many_earlier_dissimilar_variants(spark):
    # Synthetic templates. Every 50-word window of a variant contains all three edits, so it matches no other text.
    rng = np.random.default_rng(0)
    unique_rows = []
    duplicate_rows = []
    for first_id in range(0, 20_000, 1000):
        template = generate_random_words(f"template {first_id}", 60)
        for doc_id in range(first_id, first_id + 100):
            unique_rows.append(
                make_document_with_passage(
                    doc_id,
                    changed(
                        template,
                        (rng.integers(0, 8, 3) + [11, 25, 39]).tolist(),
                        doc_id,
                    ),
                )
            )
        unique_rows.append(make_document_with_passage(first_id + 100, template))
        duplicate_rows.append(
            make_document_with_passage(first_id + 101, changed(template, [22], "copy"))
        )
    cleaned_rows = collect_rows(
        remove_repeated_passages(documents(spark, unique_rows + duplicate_rows)),
        "doc_id",
        "text",
    )
    assert dict(cleaned_rows) == dict(
        [
            *unique_rows,
            *(make_document_with_passage(doc_id, [""]) for doc_id, _ in duplicate_rows),
        ]
    )


def test_detects_near_duplicate_of_removed_passage(spark):
    # Synthetic edit chains: each text differs from its predecessor by one word, and from all earlier ones by more.
    rows = [
        make_document_with_passage(
            10 * chain + step,
            changed(
                generate_random_words(f"chain {chain}", 60), [20, 30, 40][:step], "edit"
            ),
        )
        for chain in range(20)
        for step in range(4)
    ]
    cleaned_rows = collect_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert dict(cleaned_rows) == dict(
        make_document_with_passage(row[0], [""]) if row[0] % 10 else row for row in rows
    )


def test_keeps_only_first_occurrence_of_high_frequency_passage(results):
    assert get_texts(results, *range(101, 400)) == make_texts_without_passage(
        *range(101, 400)
    )


def test_deduplicates_very_long_and_repetitive_texts(results):
    assert get_texts(results, 44, 46) == ["new  end", " "]


def test_removes_all_words_from_exact_duplicates_unless_below_minimum_length(results):
    assert get_texts(results, 51) == [" \t\n"] * 2
    assert get_texts(results, 50, 52, 53) == get_texts(ROWS, 50, 52, 53)


def test_rows_with_same_id_are_deduplicated_independently(results):
    assert sorted(get_texts(results, 48)) == [
        "",
        text(generate_random_words("same id", 90)),
    ]


def test_spans_are_byte_offsets_and_matching_ignores_case_and_whitespace(results):
    (spans,) = (spans for doc_id, _, spans in results if doc_id == 47)
    original = get_texts(ROWS, 47)[0].encode()
    assert [
        original[start:end].decode().lower().split() for start, end, _ in spans
    ] == [PASSAGE, LEAST]
    assert [span.earlier_id for span in spans] == [1, 6]


def test_does_not_broadcast_even_small_tables(spark):
    with recording_writes() as writes:
        cleaned_df = remove_repeated_passages(
            documents(
                spark,
                [
                    make_document_with_passage(1, EDITED),
                    make_document_with_passage(2, NEAR_COPY),
                ],
            )
        )
    assert [columns for plan, columns, _ in writes if "Broadcast" in plan] == []
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == dict(
        [make_document_with_passage(1, EDITED), make_document_with_passage(2, [""])]
    )


def test_avoids_all_pairs_comparison_for_repetitive_texts(spark):
    # Synthetic spam: each text repeats the same word more times than any earlier text.
    rows = [
        make_document_with_passage(doc_id, ["la"] * (60 + doc_id))
        for doc_id in range(100)
    ]
    with recording_writes() as writes:
        cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert sum(
        count for _, columns, count in writes if {"span", "anchor_span"} <= set(columns)
    ) <= len(rows)
    assert get_texts(collect_rows(cleaned_df, "doc_id", "text"), *range(100)) == [
        rows[0][1],
        *make_texts_without_passage(*range(1, 100)),
    ]


def test_adjacent_boilerplate_lines_are_compared_only_with_documents_containing_both(
    spark,
):
    # Synthetic boilerplate: each header/footer pair occurs once, or twice with a different separator word each time.
    def make_line(name: str) -> list[str]:
        return [f"({name}", *generate_random_words(name, 28), f"{name})"]

    headers = [make_line(f"head{i}") for i in range(24)]
    footers = [make_line(f"foot{i}") for i in range(40)]
    unique_passages = [
        [*header, *footer]
        for i, header in enumerate(headers)
        for j, footer in enumerate(footers)
        if i != j
    ]
    originals, near_duplicates = (
        [
            [*header, separator, *footer]
            for header, footer in zip(headers, footers, strict=False)
        ]
        for separator in ("+", "-")
    )
    unique_rows = [
        make_document_with_passage(doc_id, passage)
        for doc_id, passage in enumerate(unique_passages + originals)
    ]
    duplicate_rows = [
        make_document_with_passage(doc_id, passage)
        for doc_id, passage in enumerate(near_duplicates, len(unique_rows))
    ]
    with recording_writes() as writes:
        cleaned_df = remove_repeated_passages(
            documents(spark, unique_rows + duplicate_rows)
        )
    comparison_counts = [
        count for _, columns, count in writes if {"span", "anchor_span"} <= set(columns)
    ]
    assert 0 < comparison_counts[-1] <= 4 * len(duplicate_rows)
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == dict(
        [
            *unique_rows,
            *(make_document_with_passage(doc_id, [""]) for doc_id, _ in duplicate_rows),
        ]
    )


def test_candidates_include_all_probed_shingle_pairs_with_few_false_positives(spark):
    signatures = np.random.default_rng(0).integers(-(2**63), 2**63, 100).tolist()
    shingle_rows = [
        (doc_id, 0, position // 50, signature)
        for doc_id in range(5)
        for position, signature in enumerate(signatures)
    ]
    shingles_df = spark.createDataFrame(
        shingle_rows, "doc_id long, digest int, span long, signature long"
    )
    # The probes pair the first shingle with all others, and the rest with their neighbours.
    pairs = {
        *pairwise(signatures),
        *((signatures[0], partner) for partner in signatures[1:]),
    }
    probes_df = spark.createDataFrame(list(pairs), "signature long, partner long")
    candidates = collect_rows(
        _with_partners(shingles_df, shingles_df, probes_df, PassageDedupConfig()),
        "doc_id",
        "signature",
        "partner",
    )
    expected = {(doc_id, *pair) for doc_id in range(5) for pair in pairs}
    assert expected <= set(candidates)
    assert len(candidates) <= 1.2 * len(expected)


def test_skips_lookup_of_interior_shingles_in_removed_spans(spark):
    rows = [make_document_with_passage(doc_id, LONG[:2000]) for doc_id in (1, 2)]
    with recording_writes() as writes:
        cleaned_df = remove_repeated_passages(documents(spark, rows))
    max_boundary_shingles = 2 * PassageDedupConfig().width
    assert max(
        count for _, columns, count in writes if "first_id" in columns
    ) <= max_boundary_shingles * len(rows)
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == dict(
        [rows[0], make_document_with_passage(2, [""])]
    )


def test_windows_and_shingles_unique_to_one_document_are_not_materialized(spark):
    rows = [
        (1, text(LONG[:20_000], PASSAGE)),
        make_document_with_passage(2, PASSAGE),
        make_document_with_passage(3, LONG[:2000]),
    ]
    with recording_writes() as writes:
        cleaned_df = remove_repeated_passages(documents(spark, rows))
    assert max(count for _, _, count in writes) <= 2000
    assert dict(collect_rows(cleaned_df, "doc_id", "text")) == dict(
        [
            rows[0],
            make_document_with_passage(2, [""]),
            make_document_with_passage(3, [""]),
        ]
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=60)] * 2)
def test_occurrences_of_a_value_are_matched_in_order(left, right):
    positions = {
        value: iter(
            [
                position
                for position, right_value in enumerate(right)
                if right_value == value
            ]
        )
        for value in left
    }
    matched_positions = match_occurrences(
        np.array(left, np.uint64), np.array(right, np.uint64)
    )
    assert matched_positions.tolist() == [next(positions[value], -1) for value in left]


def test_handles_empty_input(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []


def test_removes_all_and_only_repeated_passages_from_sample_corpus(spark):
    originals = dict(read_input_rows("sf0.01", "documents", "doc_id", "text"))
    results = sorted(
        collect_rows(
            queries.passage_dedup(spark, get_data_dir("sf0.01")),
            "doc_id",
            "text",
            "removed_spans",
        )
    )
    assert find_shared_ngrams(originals.values(), 50)
    assert not find_shared_ngrams((cleaned_text for _, cleaned_text, _ in results), 50)

    def extract_shingles(content: bytes) -> list[tuple]:
        words = content.lower().split()
        return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]

    seen_shingles = set()
    for doc_id, _, spans in results:
        for start, end, _ in spans:
            removed_shingles = extract_shingles(originals[doc_id].encode()[start:end])
            assert len(removed_shingles) >= 46
            assert sum(
                shingle in seen_shingles for shingle in removed_shingles
            ) >= 0.8 * len(removed_shingles)
        seen_shingles.update(extract_shingles(originals[doc_id].encode()))


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=40), st.integers(1, 8))
def test_each_subsequence_of_at_least_width_maps_to_one_window_with_its_min_hash(
    values, width
):
    hashes = np.array(values, np.uint64) << 32
    windows = list(
        zip(
            *compact_windows(hashes, np.array([0]), np.array([len(values)]), width),
            strict=True,
        )
    )
    for start in range(len(values)):
        for end in range(start + width, len(values) + 1):
            (centre,) = (
                centre
                for left, centre, right in windows
                if left <= start <= centre < end <= right
            )
            assert values[centre] == min(values[start:end])


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=12),
    st.integers(1, 3),
)
def test_covered_returns_ranges_meeting_minimum_coverage(intervals, min_coverage):
    starts, sizes = np.array(intervals, np.int64).reshape(-1, 2).T
    actual = [
        point
        for bounds in zip(*covered(starts, starts + sizes, min_coverage), strict=True)
        for point in range(*bounds)
    ]
    assert actual == [
        point
        for point in range(40)
        if sum(s <= point < s + n for s, n in intervals) >= min_coverage
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), max_size=12),
    st.integers(1, 4),
)
def test_overlapping_sets_match_brute_force(intervals, size):
    starts, ends = np.array(intervals, np.int64).reshape(-1, 2).cumsum(axis=1).T
    all_sets = map(list, combinations(range(len(intervals)), size))
    expected = [
        members for members in all_sets if starts[members].max() < ends[members].min()
    ]
    assert (
        sorted(map(sorted, find_overlapping_sets(starts, ends, size).tolist()))
        == expected
    )


def test_config_rejects_more_collisions_than_hashes():
    with pytest.raises(ValueError, match="collisions"):
        PassageDedupConfig(hashes=2, collisions=3)
