import hashlib
import os
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmart.llm import queries
from matchmart.llm.bpe import decode_documents, encode_documents
from matchmart.llm.bpe_vocabulary import Vocabulary
from tests.llm.corpus import documents, read_input_rows, generate_random_words, text
from tests.support import assert_same_rows, get_data_dir, collect_rows


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE)
    )


@pytest.fixture(scope="module")
def library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "texts",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def unsplit_library(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


def sha256(content: str) -> str:
    return hashlib.sha256(content.encode()).hexdigest()


def test_sample_documents_match_tiktoken_and_round_trip(spark, library):
    expected = [
        (doc_id, len(token_ids), sha256(" ".join(map(str, token_ids))), sha256(content))
        for doc_id, content in read_input_rows("sf0.01", "documents", "doc_id", "text")
        for token_ids in [library.encode_ordinary(content)]
    ]
    assert_same_rows(
        collect_rows(queries.bpe_round_trip(spark, get_data_dir("sf0.01"))), expected
    )


def test_edge_case_rows_round_trip_across_blocks(spark, vocabulary, library):
    texts = [
        None,
        "",
        "It's <|endoftext|>  we'LL \r\n\n\t see \x00\x1c\x85   ",
        "日本語 🙂🙂 é ²½ ١٢٣",
        "a" * 30_001 + " " * 999 + "=" * 777,
        text(generate_random_words("long", 400_000)),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "same id"),
    ]
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), vocabulary, block_bytes=100),
        vocabulary,
    )
    expected = [
        (doc_id, library.encode_ordinary(content or ""), (content or "").encode())
        for doc_id, content in rows
    ]
    assert_same_rows(collect_rows(decoded_df), expected)


@settings(deadline=None)
@given(st.sets(st.text("aehnst é=0", min_size=1, max_size=90) | st.text(min_size=1)))
def test_merges_match_tiktoken_for_short_and_long_words(
    vocabulary, unsplit_library, words
):
    encoded = vocabulary.encode_words(word.encode() for word in words)
    actual = {
        word.decode(): row
        for batch, ids in encoded
        for word, row in zip(batch, ids.tolist(), strict=True)
    }
    assert actual == {word: unsplit_library.encode_ordinary(word) for word in words}


def test_lists_with_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([],), ([64, 65],), ([64, None],), ([-1],), ([10**6],)]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "ids array<int>").coalesce(1), vocabulary
    )
    assert collect_rows(decoded_df, "decoded") == [
        (None,),
        (b"",),
        (b"ab",),
        (None,),
        (None,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_rows(
            decode_documents(
                encode_documents(documents(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_vocabulary_requires_all_byte_tokens():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})
