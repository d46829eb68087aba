"""Byte-level BPE vocabulary and rank-based encoding of individual words."""

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

# Pre-tokenization regex of the byte-level vocabularies in use. Pre-tokens are called words here.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Words up to this many bytes use the vectorized merge, which is quadratic in word length.
SHORT_WORD_BYTES = 48

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks, self.pattern = dict(ranks), pattern
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype="int64")
        self._merged = np.array([*merges.values(), _NO_MERGE])

    @classmethod
    def from_rank_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def token_table(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())

    def encode_words(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Encode non-empty words, yielding batches of (words, ids) with one row of token ids per word.

        A word in the vocabulary maps directly to its token. Otherwise the lowest-ranked adjacent pair is merged,
        leftmost first on ties, until no mergeable pair remains.
        """
        vocab_words = []
        words_by_length = defaultdict(list)
        for word in words:
            if word in self.ranks:
                vocab_words.append(word)
            elif len(word) <= SHORT_WORD_BYTES:
                words_by_length[len(word)].append(word)
            else:
                yield [word], np.array([self._merge_long(word)])
        yield vocab_words, np.array(
            [self.ranks[word] for word in vocab_words], np.int64
        ).reshape(-1, 1)
        yield from self._merge_short(words_by_length)

    def _merge_short(
        self, words_by_length: Mapping[int, list[bytes]]
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        """Apply vectorized merges, longest words first. Each merge moves a word into the next shorter batch."""
        max_length = max(words_by_length, default=1)
        words = np.empty(0, object)
        ids = np.empty((0, max_length), np.int64)
        for length in range(max_length, 1, -1):
            batch = words_by_length.get(length, [])
            words = np.concatenate([words, np.array(batch, object)])
            ids = np.concatenate(
                [
                    ids,
                    self._byte_ids[np.frombuffer(b"".join(batch), np.uint8)].reshape(
                        -1, length
                    ),
                ]
            )
            pairs = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = self._merged[self._pairs.get_indexer(pairs.ravel())].reshape(
                pairs.shape
            )
            min_rank = ranks.min(axis=1)
            merge_idx = ranks.argmin(axis=1)
            can_merge = min_rank != _NO_MERGE
            yield words[~can_merge].tolist(), ids[~can_merge]
            words = words[can_merge]
            ids = ids[can_merge]
            min_rank = min_rank[can_merge]
            merge_idx = merge_idx[can_merge]
            ids = np.where(
                np.arange(length - 1) < merge_idx[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_idx] = min_rank

    def _merge_long(self, word: bytes) -> list[int]:
        """Encode a long word using a min-heap of candidate pairs and a linked list of token start offsets."""
        size, heap = len(word), []
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))

        def push_pair(start: int) -> None:
            if start >= 0 and next_start[start] < size:
                end = next_start[next_start[start]]
                if (rank := self.ranks.get(word[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = next_start[start]
            if start < middle < size and next_start[middle] == end:
                next_start[start], next_start[middle], prev_start[end] = end, -1, start
                push_pair(prev_start[start])
                push_pair(start)
        return [
            self.ranks[word[start:end]]
            for start, end in enumerate(next_start[:size])
            if end > start
        ]
