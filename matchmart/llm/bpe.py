"""Distributed byte-level BPE tokenization that encodes each distinct word once.

1. Split each size-bounded block of texts into words and dictionary-encode it. The block's distinct words are
   hash-partitioned into buckets, and each text position stores only a dictionary index. A frequent word therefore
   enters the shuffle once per block and does not become a hot key.
2. Shuffle the words of all blocks by bucket. Encode each distinct word once and look up its token ids for every
   block that requested it.
3. Shuffle the token ids back to their blocks and reassemble the documents by position.

Words, ids and positions are shuffled as compressed blobs. One row per word would shuffle many times the corpus size.
"""

import io
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchmart.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges
from matchmart.llm.bpe_vocabulary import Vocabulary
from matchmart.llm.tables import sanitize_text
from matchmart.llm.words import hash_values, slice_batches
from matchmart.session import shuffle_partitions
from matchmart.storage.scratch import materialize

BLOCK_BYTES = 32 << 20
# A bucket's cache is cleared when it exceeds this many distinct words, which only costs recomputation. Increase
# spark.sql.shuffle.partitions to get more, smaller buckets.
MAX_CACHED_WORDS = 2_000_000
WORDS_PER_BATCH = 1 << 18

# This byte never occurs in valid UTF-8, so it is a safe delimiter.
_WORD_SEPARATOR = b"\xff"

# Each integer is stored in the narrowest of these dtypes that fits it.
_PACK_DTYPES = [np.dtype(name) for name in ("<u1", "<u2", "<u4")]

_BLOCK_SCHEMA = pa.schema(
    {
        "slices": pa.list_(
            pa.struct(
                {
                    "doc_ids": pa.list_(pa.int64()),
                    "counts": pa.binary(),
                    "words": pa.binary(),
                }
            )
        ),
        "word_buckets": pa.binary(),
        "repeated": pa.int32(),
        "requests": pa.list_(pa.struct({"bucket": pa.int32(), "words": pa.binary()})),
    }
)


def encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize `documents` (doc_id, text), returning each row's `doc_id` and the token `ids` of its full text.

    Special-token strings are encoded as ordinary text. Null and empty texts produce no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Null doc_ids and duplicate rows are preserved. Other columns are ignored.
    """
    pattern = vocabulary.pattern
    num_buckets = shuffle_partitions(documents.sparkSession)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches)
        for first in slices:
            yield _dictionary_encode_block(
                _take_batches(block_bytes, chain([first], slices)), pattern, num_buckets
            )
            pa.default_memory_pool().release_unused()

    def encode_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket_words(batches, vocabulary)

    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    # Materialize so that a block's requests and positions come from the same task attempt, even after executor loss.
    dict_encoded = texts.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))
    blocks = materialize(
        dict_encoded.withColumn("block", F.monotonically_increasing_id())
    )
    requests = blocks.select("block", F.inline("requests"))
    responses = requests.groupBy("bucket").applyInArrow(
        encode_bucket, "block long, bucket int, ids binary"
    )
    by_bucket = F.array_sort(F.collect_list(F.struct("bucket", "ids")))["ids"].alias(
        "answers"
    )
    joined = blocks.drop("requests").join(
        responses.groupBy("block").agg(by_bucket).hint("merge"), "block", "left"
    )
    return joined.mapInArrow(_reassemble_documents, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token `ids` to bytes, adding or replacing the `decoded` column.

    The token lookup table is bounded by the vocabulary size, so it is broadcast to avoid a shuffle. The result is
    null if `ids` is null or contains a null or unknown id.
    """
    broadcast_tokens = encoded.sparkSession.sparkContext.broadcast(
        vocabulary.token_table()
    )

    @F.arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        sizes = id_lists.value_lengths().fill_null(0).to_numpy()
        tokens = broadcast_tokens.value
        decoded = []
        for part in bounded_slices(sizes, WORDS_PER_BATCH):
            ids = id_lists[part].flatten().fill_null(-1).to_numpy()
            token_bytes = tokens.take(
                pa.array(ids, mask=(ids < 0) | (ids >= len(tokens)))
            )
            by_row = pa.ListArray.from_arrays(
                sizes_to_offsets(sizes[part]),
                token_bytes,
                mask=id_lists[part].is_null(),
            )
            decoded.append(pc.binary_join(by_row, b""))
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return encoded.withColumn("decoded", decode_ids("ids"))


def _take_batches(
    target_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches until their combined size reaches `target_bytes`."""
    for batch in batches:
        yield batch
        if (target_bytes := target_bytes - batch.nbytes) <= 0:
            return


def _dictionary_encode_block(
    block: Iterator[pa.RecordBatch], pattern: str, num_buckets: int
) -> pa.RecordBatch:
    """Encode a block as one row holding its distinct words by bucket and the dictionary code at each position.

    Codes start at 1 in descending order of frequency, which keeps most of them small. Singletons (words that occur
    once) come last, in text order, so they can all be stored as 0, meaning "the next singleton".
    """
    split_words, doc_metadata, chunks = regex.compile(pattern).findall, [], []
    for batch in block:
        words = pa.array(
            map(split_words, batch["text"].to_pylist()),
            pa.list_(pa.binary()),
            size=len(batch),
        )
        doc_metadata.append(
            (batch["doc_id"].to_pylist(), _pack_ints(words.value_lengths().to_numpy()))
        )
        chunks.append(words.flatten().dictionary_encode())
    chunks = pa.chunked_array(chunks).unify_dictionaries().chunks
    dictionary = chunks[0].dictionary
    frequencies = sum(
        np.bincount(chunk.indices, minlength=len(dictionary)) for chunk in chunks
    )
    frequency_order = np.argsort(-frequencies, kind="stable")
    codes = (np.argsort(frequency_order) + 1) * (frequencies > 1)
    slices = [
        (*meta, _pack_ints(codes[chunk.indices.to_numpy()]))
        for meta, chunk in zip(doc_metadata, chunks, strict=True)
    ]

    word_buckets = (hash_values(dictionary) % np.uint64(num_buckets)).astype(np.int64)[
        frequency_order
    ]
    bucketed_words = dictionary.take(
        frequency_order[np.argsort(word_buckets, kind="stable")]
    )
    bucket_ids, bucket_sizes = np.unique(word_buckets, return_counts=True)
    requests = [
        (
            bucket,
            zstandard.compress(
                _WORD_SEPARATOR.join(
                    bucketed_words[start:end].to_numpy(zero_copy_only=False)
                )
            ),
        )
        for bucket, (start, end) in zip(
            bucket_ids.tolist(), pairwise(sizes_to_offsets(bucket_sizes)), strict=True
        )
    ]
    return pa.record_batch(
        [[slices], [_pack_ints(word_buckets)], [codes.max(initial=0)], [requests]],
        _BLOCK_SCHEMA,
    )


def _encode_bucket_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode the words of each request in a bucket. Token ids are offset by 1 so that 0 can terminate each word."""
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        for part in bounded_slices(
            pc.binary_length(batch["words"]).to_numpy(), 4 * WORDS_PER_BATCH
        ):
            if len(cache) > MAX_CACHED_WORDS:
                cache.clear()
            requests = [
                zstandard.decompress(blob).split(_WORD_SEPARATOR)
                for blob in batch["words"][part].to_pylist()
            ]
            for words, ids in vocabulary.encode_words(
                set(chain.from_iterable(requests)).difference(cache)
            ):
                padded = np.pad(ids + 1, [(0, 0), (0, 1)]).astype("<i4", order="C")
                cache.update(
                    zip(
                        words,
                        padded.view(f"V{4 * padded.shape[1]}").ravel().tolist(),
                        strict=True,
                    )
                )
            responses = [
                _pack_ints(
                    np.frombuffer(b"".join(map(cache.__getitem__, words)), "<i4")
                )
                for words in requests
            ]
            yield batch[part].select(["block", "bucket"]).append_column(
                "ids", pa.array(responses, pa.binary())
            )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        terminated_ids = np.concatenate(
            [np.empty(0, np.int32), *map(_unpack_ints, block["answers"] or [])]
        )
        word_to_response = np.argsort(
            np.argsort(_unpack_ints(block["word_buckets"]), kind="stable")
        )
        ends = np.flatnonzero(terminated_ids == 0)
        sizes = (np.diff(ends, prepend=-1) - 1)[word_to_response]
        starts = ends[word_to_response] - sizes
        next_singleton = block["repeated"]
        for part in block["slices"]:
            word_idx = _unpack_ints(part["words"]) - 1
            singletons = np.flatnonzero(word_idx < 0)
            word_idx[singletons] = next_singleton + np.arange(len(singletons))
            next_singleton += len(singletons)
            offsets = sizes_to_offsets(sizes[word_idx])[
                sizes_to_offsets(_unpack_ints(part["counts"]))
            ]
            ids = pa.ListArray.from_arrays(
                offsets,
                terminated_ids[concat_ranges(starts[word_idx], sizes[word_idx])] - 1,
            )
            yield pa.record_batch(
                {"doc_id": pa.array(part["doc_ids"], pa.int64()), "ids": ids}
            )


def _pack_ints(values: np.ndarray) -> bytes:
    """Compress 31-bit integers. Each dtype's maximum is a sentinel for a value stored in the next wider dtype."""
    streams = [len(values).to_bytes(4)]
    values = values.astype(np.uint32)
    for dtype in _PACK_DTYPES:
        clipped = np.minimum(values, np.iinfo(dtype).max).astype(dtype)
        streams.append(clipped.view(np.uint8).reshape(-1, dtype.itemsize).T.tobytes())
        values = values[clipped == np.iinfo(dtype).max]
    return zstandard.compress(b"".join(streams), 1)


def _unpack_ints(packed: bytes) -> np.ndarray:
    stream = io.BytesIO(zstandard.decompress(packed))
    indices = np.arange(int.from_bytes(stream.read(4)))
    values = np.empty(len(indices), np.int32)
    for dtype in _PACK_DTYPES:
        byte_planes = np.frombuffer(
            stream.read(len(indices) * dtype.itemsize), np.uint8
        ).reshape(dtype.itemsize, -1)
        values[indices] = clipped = np.frombuffer(byte_planes.T.tobytes(), dtype)
        indices = indices[clipped == np.iinfo(dtype).max]
    return values
