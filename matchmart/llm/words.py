"""Tokenize and hash batches of text without creating a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from matchmart.llm.arrays import bounded_slices, sizes_to_offsets

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Bytes of text processed at a time. The word arrays use about 20 times as much memory.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, with words in their original order. Null texts have no words."""

    # Concatenated UTF-8 bytes of the texts, with ASCII letters lowercased.
    data: np.ndarray
    # Start offset of each text in `data`, followed by the end offset of the last text.
    text_offsets: np.ndarray
    # Mask of the bytes in `data` that belong to a word, and each word's start and end offsets.
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    # Index of each text's first word, followed by the total word count.
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize string or binary `texts` by splitting on the ASCII characters in `separators`."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        joined = b"".join(text + separators[:1] for text in encoded).lower()
        text_offsets = sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        in_word = np.frombuffer(
            joined.translate(bytes(byte not in separators for byte in range(256))), bool
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        data = np.frombuffer(joined, np.uint8)
        return cls(
            data,
            text_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, "right") - 1

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct binary values and each word's index into them."""
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.in_word]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        distinct_words, dictionary_indices = self.dictionary()
        return hash_values(distinct_words)[dictionary_indices]


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each string or binary value."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Hash each shingle of `shingle_size` consecutive words, indexed by the position of its first word."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    shingle_hashes = word_hashes[:num_shingles].copy()
    for offset in range(1, shingle_size):
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes += word_hashes[offset : offset + num_shingles]
    return shingle_hashes


def slice_texts(texts: pa.Array) -> Iterator[slice]:
    """Split `texts` into slices of about `SLICE_BYTES` each. An oversized text gets its own slice."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, SLICE_BYTES
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches so that each holds a bounded amount of text."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in slice_texts(batch[column])
    )
