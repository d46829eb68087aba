"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts have fingerprints close in Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.pigeonhole import find_hamming_edges
from matchmart.llm.tables import DOCUMENT_KEY, nest_documents, select_keyed_texts
from matchmart.operators.components import connected_components
from matchmart.storage.scratch import materialize

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's SimHash as a signed long, setting each bit that is set in over half its XXH64 shingle hashes.

    Text is split on ASCII whitespace, only A-Z is lowercased, and repeated shingles count once per occurrence. Text
    with fewer than `shingle_words` words forms a single shingle. Null text or text with no words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return compute_fingerprints(text)


def cluster_by_simhash(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the `DOCUMENT_KEY`, `fingerprint` and `component_id` for each row of `documents` (doc_id, text).

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, and `component_id` is the
    minimum doc_id in the connected component. Fingerprints are deduplicated first, so exact duplicates add no search
    cost. Texts with no words count as duplicates of each other. Duplicate input rows are preserved. Rows with a null
    id are excluded from clustering and get a null `component_id`. Other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(
        select_keyed_texts(documents).select(*DOCUMENT_KEY, fingerprint)
    )
    with_ids = fingerprinted.filter(F.col("doc_id").isNotNull())
    nodes = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(find_hamming_edges(nodes, max_distance))
    min_doc_id = F.coalesce("component", "node").alias("component_id")
    clusters = materialize(
        nodes.join(components, "node", "left").select("fingerprint", min_doc_id)
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias(
        "component_id"
    )
    return fingerprinted.join(clusters, "fingerprint", "left").select(
        *DOCUMENT_KEY, "fingerprint", component_id
    )


def with_clusters(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add or overwrite a `cluster` column with each document's near-duplicate cluster label.

    The label is the `component_id` from `cluster_by_simhash`. Rows with a null id are assigned by exact fingerprint.
    """
    components = materialize(
        cluster_by_simhash(documents, shingle_words, max_distance).distinct()
    )
    label = F.coalesce(
        F.min("component_id").cast("string"), F.concat(F.lit("#"), F.hex("fingerprint"))
    )
    labels = materialize(components.groupBy("fingerprint").agg(label.alias("cluster")))
    # A struct join key is null-safe, so rows with a null id still match.
    key = F.struct(*DOCUMENT_KEY).alias("key")
    clusters = materialize(
        components.join(labels, "fingerprint")
        .groupBy(key)
        .agg(F.min("cluster").alias("cluster"))
    )
    joined = (
        nest_documents(documents)
        .select(key, "document")
        .join(clusters.hint("shuffle_hash"), "key", "left")
    )
    return joined.select(
        F.inline(F.array(F.col("document").withField("cluster", F.col("cluster"))))
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum id in each `cluster_by_simhash` cluster, preserving all columns.

    If several rows share that id, keep one whose text sorts first. Rows with a null id are always kept.
    """
    clusters = cluster_by_simhash(documents, shingle_words, max_distance)
    canonical = clusters.filter(F.col("doc_id") == F.col("component_id")).select(
        *DOCUMENT_KEY
    )
    id_counts = materialize(
        canonical.groupBy("doc_id").agg(
            F.min("digest").alias("digest"), F.count("*").alias("rows")
        )
    )
    tied_keys = materialize(
        canonical.join(
            id_counts.filter(F.col("rows") > 1), "doc_id", "left_semi"
        ).distinct()
    )
    nested = nest_documents(documents)
    unique_id_rows = nested.join(
        id_counts.filter(F.col("rows") == 1), DOCUMENT_KEY, "left_semi"
    )
    # Only duplicate ids need a tie-break, and partial aggregation shuffles just one row per id from each task.
    min_document = F.min_by("document", F.struct("document.text")).alias("document")
    resolved_ties = (
        nested.join(tied_keys, DOCUMENT_KEY, "left_semi")
        .groupBy("doc_id")
        .agg(min_document)
    )
    deduplicated = unique_id_rows.select("document.*").union(
        resolved_ties.select("document.*")
    )
    return deduplicated.union(documents.filter(F.col("doc_id").isNull()))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )
