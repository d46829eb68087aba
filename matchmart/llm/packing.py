"""Best-fit bin packing of documents into training sequences, keeping related documents in separate bins.

Only documents that exceed the sequence length are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are hash-partitioned into shards of bounded size, which spreads a dominant source or a large
duplicate cluster across all shards. Each shard is packed independently, longest piece first. Pieces from its most
frequent source are placed before all others: each needs its own bin anyway, and the rest can then fill those bins.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import segment_ids, concat_ranges
from matchmart.llm.tables import sanitize_text
from matchmart.llm.words import Words, slice_batches
from matchmart.storage.scratch import discard, materialize

SHARD_BYTES = 32 << 20
# Identical rows hash to the same shard. Above this count they are salted to avoid skew.
DUPLICATE_THRESHOLD = 16

_PIECE_SCHEMA = (
    "doc_id long, source string, cluster string, piece int, n_tokens int, text string"
)


def pack_documents(
    documents: DataFrame,
    capacity: int,
    cluster: Column | None = None,
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack `documents` (doc_id, text, source) into bins of `capacity` tokens and return one row per piece.

    Tokens are delimited by ASCII whitespace. No bin contains two pieces from the same source or the same duplicate
    `cluster`, which defaults to a hash of the text. A null source or cluster never conflicts.

    Output columns are `bin_id`, the token `offset` within the bin, `doc_id`, `source`, `cluster`, the 0-based `piece`
    index, `n_tokens` and `text`. Concatenating a document's pieces in order reconstructs its text. Null or empty text
    yields one empty piece. Null ids and duplicate rows are preserved, ties are broken by ascending id, and other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    text = sanitize_text()
    docs_df = documents.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        (F.xxhash64(text) if cluster is None else cluster)
        .cast("string")
        .alias("cluster"),
        text.cast("binary").alias("text"),
    )
    docs_df = docs_df.withColumn("lot", F.xxhash64(*docs_df.columns))
    key_stats_df = materialize(
        docs_df.groupBy("lot").agg(
            F.count("*").alias("repeats"), F.sum(F.length("text")).alias("size")
        )
    )
    num_rows, num_bytes = (
        total or 0
        for total in key_stats_df.agg(F.sum("repeats"), F.sum("size")).first()
    )
    skewed_keys_df = materialize(
        key_stats_df.filter(F.col("repeats") > DUPLICATE_THRESHOLD).select(
            "lot", "repeats"
        )
    )
    discard(key_stats_df)
    # A token and its separator take at least two bytes, which bounds the number of pieces.
    num_shards = math.ceil(
        max(
            (num_rows + num_bytes / (2 * capacity)) / shard_pieces,
            num_bytes / SHARD_BYTES,
            1,
        )
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_into_pieces(batch, capacity)
            for batch in _number_duplicates(slice_batches(batches))
        )

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        return _pack_shard(key[0].as_py(), pieces.drop_columns("shard"), capacity)

    pieces_df = docs_df.mapInArrow(
        split_documents, f"lot long, repeat long, {_PIECE_SCHEMA}"
    ).join(skewed_keys_df, "lot", "left")
    shard_id = F.pmod(
        F.xxhash64(
            "lot", "piece", F.when(F.col("repeats").isNotNull(), F.col("repeat"))
        ),
        F.lit(num_shards),
    )
    sharded_df = pieces_df.withColumn("shard", shard_id).drop(
        "lot", "repeat", "repeats"
    )
    return sharded_df.groupBy("shard").applyInArrow(
        pack_group, f"bin_id long, offset int, {_PIECE_SCHEMA}"
    )


def build_packed_sequences(pieces: DataFrame, separator: str = "\n\n") -> DataFrame:
    """Aggregate `pack_documents` output to one row per bin: `bin_id`, ordered `doc_ids`, `n_tokens`, joined `text`."""
    members = F.array_sort(
        F.collect_list(F.struct("offset", "n_tokens", "doc_id", "text"))
    ).alias("members")
    bins_df = pieces.groupBy("bin_id").agg(members, F.sum("n_tokens").alias("n_tokens"))
    text = F.array_join("members.text", separator).alias("text")
    return bins_df.select(
        "bin_id", F.col("members.doc_id").alias("doc_ids"), "n_tokens", text
    )


def best_fit(
    sizes: Sequence[int],
    source_bits: Sequence[int],
    cluster_bits: Sequence[int],
    capacity: int,
) -> Iterator[tuple[int, int]]:
    """Yield (bin id, offset) for each item, choosing the tightest conflict-free bin or opening a new one.

    `source_bits` and `cluster_bits` hold each item's bit in the two bitmasks that each bin uses to detect conflicts.
    """
    # Each entry is (remaining capacity, bin id, source bitmask, cluster bitmask).
    bins: list[tuple[int, int, int, int]] = []
    num_bins = 0
    for size, source_bit, cluster_bit in zip(
        sizes, source_bits, cluster_bits, strict=True
    ):
        for index in range(bisect_left(bins, (size,)), len(bins)):
            remaining, bin_id, source_mask, cluster_mask = bins[index]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del bins[index]
                break
        else:
            remaining = capacity
            bin_id = num_bins
            source_mask = 0
            cluster_mask = 0
            num_bins += 1
        insort(
            bins,
            (
                remaining - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            ),
        )
        yield bin_id, capacity - remaining


def _number_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a `repeat` column that uniquely numbers the rows sharing a row hash (`lot`).

    These rows are identical, so a retried task produces the same result regardless of input order.
    """
    counts = Counter()
    partition_offset = TaskContext.get().partitionId() << 32
    for batch in batches:
        repeat_ids = []
        for row_hash in batch["lot"].to_pylist():
            repeat_ids.append(partition_offset + counts[row_hash])
            counts[row_hash] += 1
        yield batch.append_column("repeat", pa.array(repeat_ids, pa.int64()))


def _split_into_pieces(batch: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    words = Words.of(batch["text"])
    texts = batch["text"].to_pylist()
    piece_counts = np.maximum(-(-words.counts // capacity), 1)
    rows = segment_ids(piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    first_tokens = words.firsts[rows] + piece_indices * capacity
    token_counts = np.minimum(words.firsts[rows + 1] - first_tokens, capacity)
    offsets = words.text_offsets[rows]
    starts = np.where(
        piece_indices == 0, offsets, np.append(words.starts, 0)[first_tokens]
    )
    ends = np.append(starts[1:], len(words.data))
    piece_texts = [
        texts[row][start:end]
        for row, start, end in zip(rows, starts - offsets, ends - offsets, strict=True)
    ]
    doc_columns = {
        name: batch[name].take(rows)
        for name in ("lot", "repeat", "doc_id", "source", "cluster")
    }
    piece_indices = piece_indices.astype(np.int32)
    token_counts = token_counts.astype(np.int32)
    return pa.record_batch(
        {
            **doc_columns,
            "piece": piece_indices,
            "n_tokens": token_counts,
            "text": pa.array(piece_texts, pa.string()),
        }
    )


def _pack_shard(shard_id: int, pieces: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "piece", "source", "cluster", "text")
    ]
    source_counts = Counter(pieces["source"].drop_null().to_pylist())
    top_source = pa.scalar(
        max(sorted(source_counts), key=source_counts.get, default=None), pa.string()
    )
    flagged = pieces.append_column(
        "leads", pc.equal(pieces["source"], top_source).fill_null(False)
    )
    pieces = flagged.sort_by(
        [("leads", "descending"), ("n_tokens", "descending"), *tiebreakers]
    ).drop_columns("leads")
    assignments = best_fit(
        pieces["n_tokens"].to_pylist(),
        _assign_conflict_bits(pieces["source"]),
        _assign_conflict_bits(pieces["cluster"]),
        capacity,
    )
    bin_ids, offsets = np.array(list(assignments)).T
    return pieces.add_column(0, "bin_id", [(shard_id << 32) + bin_ids]).add_column(
        1, "offset", [offsets.astype(np.int32)]
    )


def _assign_conflict_bits(values: pa.ChunkedArray) -> list[int]:
    """Assign a distinct bit to each duplicated value. Nulls and unique values cannot conflict and map to 0."""
    codes = (
        values.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    duplicate_codes = np.flatnonzero(np.bincount(codes) > 1)
    bit_by_code = {
        code: 1 << index
        for index, code in enumerate(duplicate_codes[duplicate_codes > 0].tolist())
    }
    return [bit_by_code.get(code, 0) for code in codes.tolist()]
