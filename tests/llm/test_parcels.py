from collections import defaultdict

import numpy as np
import pyarrow as pa

from matchmart.llm.parcels import pack_rows, unpack_rows
from matchmart.llm.passages import PassageDedupConfig, _find_shared_signatures
from tests.support import collect_rows


def test_frequent_signature_is_distributed_evenly_across_buckets():
    row_dtype = np.dtype([("signature", "<i8"), ("is_frequent", "?")])
    (packed,) = pack_rows(
        [pa.record_batch({"signature": np.full(1000, -7)})], row_dtype, 10
    )
    assert (
        unpack_rows(packed["rows"], row_dtype).to_pylist()
        == [[{"signature": -7, "is_frequent": True}] * 100] * 10
    )


def test_aggregates_are_exact_for_signatures_frequent_in_all_some_or_no_partitions(
    spark,
):
    rng = np.random.default_rng(0)
    partitions = [
        [-1] * 200 + [-2] * 200,
        [-1] * 100 + [-2] * 2 + rng.integers(0, 200, 298).tolist(),
    ]
    rows = [
        (*rng.integers(-3, 3, 3).tolist(), signature, bool(rng.integers(2)))
        for part in partitions
        for signature in part
    ]
    columns = ["doc_id", "digest", "span", "signature", "is_open"]
    schema = "doc_id long, digest int, span long, signature long, is_open boolean, text binary"
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([(*row, b"") for row in rows], len(partitions)),
        schema,
    )

    rows_by_signature = defaultdict(list)
    for row in sorted(rows):
        rows_by_signature[row[3]].append(row)
    expected = [
        (*row, len(group), group[0][0], group[0][:3])
        for group in rows_by_signature.values()
        if any(is_open and doc_id > group[0][0] for doc_id, *_, is_open in group)
        for row in group
    ]
    agg_cols = ["holders", "first_id", "anchor"]
    shared_df = _find_shared_signatures(
        df, lambda batch, _: batch.select(columns), PassageDedupConfig(), 32, *agg_cols
    )
    assert sorted(collect_rows(shared_df, *columns, *agg_cols)) == sorted(expected)
