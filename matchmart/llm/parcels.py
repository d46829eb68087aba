"""Group large numbers of narrow rows by `signature` hash or by document.

Shuffling a narrow row costs far more than processing it, so rows with the same destination are serialized into one
binary value, called a parcel. Signatures are partitioned into buckets, each task builds parcels for each bucket, and
Spark groups the parcels by bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.arrays import sizes_to_offsets, rebatch_by_key
from matchmart.llm.tables import DOCUMENT_KEY

PARCEL_SCHEMA = "bucket long, rows binary"

# Number of rows to buffer before partitioning them into parcels.
ROWS_PER_BATCH = 1 << 19
# A signature is frequent (a hot key) if it has more than this many rows in one buffered batch.
FREQUENT_SIGNATURE_THRESHOLD = 64


def pack_rows(
    batches: Iterable[pa.RecordBatch], dtype: np.dtype, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a task's rows into `PARCEL_SCHEMA` batches. `dtype` has one field per column, plus `is_frequent`.

    To avoid skew, rows with a frequent signature are flagged and spread across all buckets, with one kept in the
    signature's original bucket. If none of a signature's rows in that bucket are flagged, the bucket therefore
    contains all of its rows.
    """
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PER_BATCH:
            yield _partition_batch(pa.concat_batches(buffered), dtype, num_buckets)
            buffered, num_rows = [], 0
    if num_rows:
        yield _partition_batch(pa.concat_batches(buffered), dtype, num_buckets)


def _partition_batch(
    batch: pa.RecordBatch, dtype: np.dtype, num_buckets: int
) -> pa.RecordBatch:
    signatures = batch["signature"].to_numpy()
    sorted_keys = np.sort(signatures)
    hot_keys = np.unique(
        sorted_keys[FREQUENT_SIGNATURE_THRESHOLD:][
            sorted_keys[FREQUENT_SIGNATURE_THRESHOLD:]
            == sorted_keys[:-FREQUENT_SIGNATURE_THRESHOLD]
        ]
    )
    is_frequent = pc.is_in(batch["signature"], pa.array(hot_keys)).to_numpy(
        zero_copy_only=False
    )
    hot_indices = np.flatnonzero(is_frequent)
    salted_indices = np.delete(
        hot_indices, np.unique(signatures[hot_indices], return_index=True)[1]
    )
    salted_indices = salted_indices[
        np.argsort(signatures[salted_indices], kind="stable")
    ]
    bucket_ids = signatures % num_buckets
    bucket_ids[salted_indices] = (
        bucket_ids[salted_indices] + np.arange(len(salted_indices)) + 1
    ) % num_buckets

    records = _to_records(
        batch.append_column("is_frequent", pa.array(is_frequent)), dtype
    )
    records = records.take(
        np.argsort(bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable")
    )
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "rows": _serialize_records(records, bucket_sizes[nonempty_buckets]),
        }
    )


def group_duplicate_signatures(
    parcels: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bucket's rows grouped by signature, and the size of each group.

    Signatures that occur only once are dropped unless flagged as frequent.
    """
    records = _deserialize_records(parcels["rows"], dtype)
    signatures = np.ascontiguousarray(records["signature"])
    order = np.argsort(signatures)
    sorted_keys = signatures[order]
    boundaries = np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1], [True]])
    is_duplicate = ~(boundaries[:-1] & boundaries[1:]) | records["is_frequent"][order]
    return records.take(order[is_duplicate]), np.diff(
        np.flatnonzero(np.append(boundaries[:-1][is_duplicate], True))
    )


def pack_by_document(df: DataFrame, dtype: np.dtype, output_col: str) -> DataFrame:
    """Serialize the `dtype` fields of all rows sharing a `DOCUMENT_KEY` into one parcel in `output_col`.

    `df` must already be partitioned by that key.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "_document"):
            keys = np.array([batch[key].to_numpy() for key in DOCUMENT_KEY])
            starts = np.flatnonzero(
                np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
            )
            parcels = _serialize_records(
                _to_records(batch, dtype), np.diff(starts, append=len(batch))
            )
            yield batch.select(DOCUMENT_KEY).take(starts).append_column(
                output_col, parcels
            )

    projected_df = df.select(
        F.xxhash64(*DOCUMENT_KEY).alias("_document"), *DOCUMENT_KEY, *dtype.names
    )
    sorted_df = projected_df.sortWithinPartitions("_document", *DOCUMENT_KEY)
    return sorted_df.mapInArrow(
        pack_partition, f"doc_id long, digest int, {output_col} binary"
    )


def unpack_rows(parcels: pa.Array, dtype: np.dtype) -> pa.ListArray:
    """Deserialize each parcel into a list of structs."""
    records = _deserialize_records(parcels, dtype)
    structs = pa.StructArray.from_arrays(
        [np.ascontiguousarray(records[name]) for name in dtype.names], dtype.names
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(pc.binary_length(parcels).to_numpy() // dtype.itemsize),
        structs,
    )


def _to_records(batch: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    records = np.empty(len(batch), dtype)
    for name in dtype.names:
        records[name] = batch[name].to_numpy(zero_copy_only=False)
    return records


def _serialize_records(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(sizes) * records.itemsize),
        pa.py_buffer(records.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _deserialize_records(
    parcels: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    return np.frombuffer(b"".join(parcels.to_pylist()), dtype)
