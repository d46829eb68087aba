import math
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchmart.llm import queries
from matchmart.llm.packing import best_fit, pack_documents, build_packed_sequences
from tests.llm.corpus import documents, read_input_rows, generate_random_words, text
from tests.support import assert_same_rows, get_data_dir, collect_rows

# Each item is (size, source bit, cluster bit).
ITEMS = st.tuples(
    st.integers(0, 10), st.sampled_from([0, 1, 2, 4]), st.sampled_from([0, 0, 1, 2])
)


def validate_bins(chunks: list, capacity: int) -> dict[int, list]:
    bins = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.offset, chunk.n_tokens)):
        assert chunk.n_tokens == len(chunk.text.encode().split())
        assert (
            chunk.offset
            == sum(previous.n_tokens for previous in bins[chunk.bin_id])
            <= capacity - chunk.n_tokens
        )
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                previous[column] for previous in bins[chunk.bin_id]
            ]
        bins[chunk.bin_id].append(chunk)
    return bins


def reassemble_texts(chunks: list) -> dict[int, str]:
    texts = defaultdict(str)
    for chunk in sorted(chunks, key=lambda chunk: chunk.piece):
        texts[chunk.doc_id] += chunk.text
    return texts


@settings(deadline=None)
@given(st.lists(ITEMS, min_size=1))
def test_best_fit_matches_brute_force(items):
    bins: list[list[tuple]] = []
    for (size, source, cluster), placement in zip(
        items, best_fit(*zip(*items, strict=True), 10), strict=True
    ):
        candidates = [
            (-sum(item[0] for item in packed), bin_id)
            for bin_id, packed in enumerate([*bins, []])
            if sum(item[0] for item in packed) + size <= 10
            and not any(s & source or c & cluster for _, s, c in packed)
        ]
        negative_used, bin_id = min(candidates)
        assert placement == (bin_id, -negative_used)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))


def test_packing_sample_documents_is_lossless_and_near_optimal(spark):
    chunks = queries.best_fit_packing(spark, get_data_dir("sf0.01")).collect()
    assert reassemble_texts(chunks) == dict(
        read_input_rows("sf0.01", "documents", "doc_id", "text")
    )
    min_bins = math.ceil(
        sum(chunk.n_tokens for chunk in chunks) / queries.SEQUENCE_TOKENS
    )
    assert len(validate_bins(chunks, queries.SEQUENCE_TOKENS)) <= 1.02 * min_bins


def test_shard_size_is_bounded_with_skewed_source_and_cluster(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            text(generate_random_words(n, rng.randint(1, 70))),
            "hot" if n % 3 == 0 else f"s{n % 17}",
        )
        for n in range(900)
    ]
    rows.append((900, text(generate_random_words("long", 20_000)), "hot"))
    cluster = F.when(F.col("doc_id") % 3 == 1, "copies")
    chunks = pack_documents(
        documents(spark, rows), 50, cluster, shard_pieces=400
    ).collect()
    validate_bins(chunks, 50)
    assert reassemble_texts(chunks) == {doc_id: content for doc_id, content, _ in rows}
    shard_ids = [chunk.bin_id >> 32 for chunk in chunks]
    assert max(map(shard_ids.count, set(shard_ids))) <= 400


def test_shard_size_is_bounded_with_duplicate_rows(spark):
    rows = [(7, "the same row"), (None, "no id")] * 600 + [
        (n, f"row {n}") for n in range(100, 700)
    ]
    chunks = pack_documents(documents(spark, rows), 50, shard_pieces=200).collect()
    validate_bins(chunks, 50)
    assert_same_rows([(chunk.doc_id, chunk.text) for chunk in chunks], rows)
    assert max(Counter(chunk.bin_id >> 32 for chunk in chunks).values()) <= 250


def test_edge_case_rows_produce_expected_sequences(spark):
    rows = [(1, " a b\tc d é\n", "x"), (2, "f g", "x"), (3, "h", "y"), (3, "h", "y")]
    rows += [(None, "i j k"), (4, None), (5, "")]
    sequences_df = build_packed_sequences(
        pack_documents(documents(spark, rows), 4), separator="|"
    )
    expected = [
        (0, [1, 4], 4, " a b\tc d |"),
        (1, [2, 3], 3, "f g|h"),
        (2, [1, None, 5], 4, "é\n|i j k|"),
        (3, [3], 1, "h"),
    ]
    assert_same_rows(collect_rows(sequences_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack_documents(documents(spark, []), 4)) == []


def test_near_duplicates_from_different_sources_never_share_a_sequence(spark, tmp_path):
    words = generate_random_words("original", 200)
    texts = [
        text(words),
        text(words, ["end"]),
        "\n".join(words),
        "\t".join(words),
        text(generate_random_words("other", 20)),
    ]
    rows = list(zip([1, 2, 3, None, None], texts, "abcde", strict=True))
    documents(spark, [*rows, rows[0]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    chunks = queries.best_fit_packing(spark, str(tmp_path)).collect()
    assert sorted(chunk.text for chunk in chunks) == sorted([*texts, texts[0]])
    assert len({chunk.bin_id for chunk in chunks if chunk.source != "e"}) == 5
    assert len(validate_bins(chunks, queries.SEQUENCE_TOKENS)) == 5
