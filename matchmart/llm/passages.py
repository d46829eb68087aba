"""Removing passages that an earlier document already holds, word for word or nearly.

A text that an earlier document has as a whole is cut without a search. The others go through five steps.

1. Tokens are word shingles. Under each of several hash functions every text is reduced to its compact windows,
   each of which stands for all passages with one min-hash, its signature.
2. A window whose signature occurs in several documents is joined to its anchor, the first window that has it. A
   passage in a million documents thus makes a million rows, and never all pairs.
3. The intervals that a document shares with one anchor document are intersected across the hash functions. Where
   enough of them collide, the two stretches of text are brought together and their similarity is verified.
4. The uncut passages that share all their signatures are compared exactly with one another, which leaves only the
   first holder of each for the last step.
5. The anchor may be unlike a passage that a later holder does match. So the shingles of all stretches with enough
   shared windows are counted, and a passage that is still uncut meets ever more holders of its rarest shingles, one
   of which any near copy must have, until it is cut or has met them all. If even those are common, it meets only
   the documents that have its common part together with something beside it.

Places in texts travel as a `span`: the offsets of the first byte and of the byte after the last, in one long.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.arrays import (
    bounded_slices,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    splitmix64,
)
from matchmart.llm.compact_windows import (
    compact_windows,
    covered,
    is_contained,
    match_occurrences,
    window_similarities,
)
from matchmart.llm.parcels import (
    PARCEL_SCHEMA,
    pack_rows,
    pack_by_document,
    group_duplicate_signatures,
    unpack_rows,
)
from matchmart.llm.tables import DOCUMENT_KEY, nest_documents, select_keyed_texts
from matchmart.llm.words import SLICE_BYTES, Words, hash_values, hash_shingles
from matchmart.operators.reshape import union_all
from matchmart.session import shuffle_partitions
from matchmart.storage.scratch import discard, materialize, union_materialized

_SPAN_SCHEMA = "doc_id long, digest int, span long"
_SIGNATURE_SCHEMA = f"{_SPAN_SCHEMA}, signature long"
_CUT_SCHEMA = f"{_SPAN_SCHEMA}, earlier_id long"
_ANCHOR_TYPE = "struct<anchor_id: long, anchor_digest: int, anchor_span: long>"
_AGGREGATE_TYPES = {"holders": "long", "first_id": "long", "anchor": _ANCHOR_TYPE}
_FLAG_FIELDS = [("is_open", "?"), ("is_frequent", "?")]
_SIGNATURE_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("span", "<i8"),
        ("doc_id", "<i8"),
        ("digest", "<i4"),
        *_FLAG_FIELDS,
    ]
)
_WINDOW_DTYPE = np.dtype(
    [
        ("span", "<i8"),
        ("anchor_id", "<i8"),
        ("anchor_digest", "<i4"),
        ("anchor_span", "<i8"),
    ]
)
_DOC_FREQUENCY_DTYPE = np.dtype([("signature", "<i8"), ("holders", "<i8")])
_PROBE_SCHEMA = f"{_SIGNATURE_SCHEMA}, holders long, partner long"
_ANCHORED_SPANS_TYPE = (
    "array<struct<span: long, anchor_id: long, anchor_digest: int, anchor_span: long>>"
)
_CANDIDATE_DOC_SCHEMA = f"doc_id long, digest int, text binary, stretches array<long>, crowded array<long>, candidates {_ANCHORED_SPANS_TYPE}"
_SPAN_KEY = [*DOCUMENT_KEY, "span"]
_ANCHOR_KEY = ["anchor_id", "anchor_digest"]

# Growth per sweep in the number of documents that an unresolved passage is compared with.
SWEEP_GROWTH_FACTOR = 16
# Number of passages whose shingles are ranked in one batch.
PASSAGES_PER_BATCH = 4096
# Corpus bytes per signature bucket. A task holds a whole bucket in memory.
BUCKET_BYTES = 4 << 20


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds that define a duplicate passage and control near-duplicate recall.

    With the defaults, a passage at the similarity threshold gets enough collisions 98% of the time, and recall is
    higher for longer or more similar passages. Dissimilar passages with the same signatures do not reduce recall,
    however many come first. Exact duplicates are always found.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    collisions: int = 3

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.min_words
            and 1 <= self.collisions <= self.hashes
        ):
            raise ValueError(
                "a passage must hold a shingle, and collisions must be from 1 to hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def width(self) -> int:
        """Number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def spare(self) -> int:
        """Maximum number of the `width` shingles that a near duplicate may be missing."""
        return max(
            n
            for n in range(self.width)
            if (self.width - n) / (self.width + n) >= self.similarity
        )

    @property
    def reach(self) -> int:
        """Maximum number of words that a passage's match can span."""
        return math.ceil(self.width / self.similarity) + self.shingle_words


_BatchTransform = Callable[[pa.RecordBatch, PassageDedupConfig], pa.RecordBatch]


def remove_repeated_passages(
    documents: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return every row of `documents` (doc_id, text) with the spans from `find_repeated_passages` removed from `text`.

    Adds or replaces the column `removed_spans`, which lists the spans in order with their UTF-8 byte offsets `start`
    and `end` in the original text and their `earlier_id`. Other columns are preserved. Null, empty and short texts and
    rows without an id are unchanged. Texts of any length are searched in full, and duplicate rows get the same result.
    """
    spans = F.array_sort(F.collect_list(F.struct("start", "end", "earlier_id"))).alias(
        "spans"
    )
    cuts = materialize(
        find_repeated_passages(documents, rules).groupBy(*DOCUMENT_KEY).agg(spans)
    )
    joined = nest_documents(documents).join(
        _never_broadcast(cuts), DOCUMENT_KEY, "left"
    )
    joined = joined.withColumn(
        "bytes",
        F.when(F.col("spans").isNotNull(), F.col("document.text").cast("binary")),
    )
    retained_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length("bytes")),
        lambda start, end: F.substring("bytes", start + 1, end - start).cast("string"),
    )
    document = F.col("document").withField(
        "text", F.coalesce(F.array_join(retained_segments, ""), "document.text")
    )
    document = document.withField("removed_spans", F.coalesce("spans", F.array()))
    return joined.select(F.inline(F.array(document)))


def find_repeated_passages(
    documents: DataFrame, rules: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the disjoint passages (`DOCUMENT_KEY`, `start`, `end`) that duplicate text in document `earlier_id`.

    Words are split on ASCII whitespace and compared with A-Z lowercased. The document with the lowest id keeps a
    passage, and duplicates within a document or among rows with the same id are ignored. Overlapping cuts are merged
    and take the lowest `earlier_id`. No sequence of `min_words` words is left intact in two documents.
    """
    texts = (
        select_keyed_texts(documents)
        .filter(F.col("doc_id").isNotNull())
        .withColumn("text", F.col("text").cast("binary"))
    )
    text_hashes = materialize(
        _map_texts(texts, _hash_whole_texts, rules, _SIGNATURE_SCHEMA)
    )
    duplicate_texts = materialize(
        _find_exact_duplicates(text_hashes, "signature", "digest").distinct()
    )
    num_buckets = _choose_bucket_count(text_hashes)
    discard(text_hashes)
    shared_windows = _find_shared_windows(
        texts.join(_never_broadcast(duplicate_texts), DOCUMENT_KEY, "left_anti"),
        rules,
        num_buckets,
    )
    candidate_docs, near_cuts = _compare_with_anchors(
        texts.repartition(*DOCUMENT_KEY).distinct(), shared_windows, rules
    )

    exact_candidates = candidate_docs.select(*DOCUMENT_KEY, "text", "stretches").filter(
        F.size("stretches") > 0
    )
    uncut_passages = _find_shared_signatures(
        _with_cuts(exact_candidates, near_cuts),
        _hash_uncut_passages,
        rules,
        num_buckets,
        "first_id",
    )
    exact_cuts = uncut_passages.filter(F.col("doc_id") > F.col("first_id")).select(
        *_SPAN_KEY, "first_id"
    )
    span = (
        F.shiftleft(F.col("start").cast("long"), 32)
        .bitwiseOR(F.col("end"))
        .alias("span")
    )
    initial_cuts = materialize(
        _merge_spans(near_cuts.union(exact_cuts)).select(
            *DOCUMENT_KEY, span, "earlier_id"
        )
    )
    discard(uncut_passages, near_cuts)

    cuts = _compare_with_earlier_documents(
        candidate_docs, initial_cuts, rules, num_buckets
    )
    return _merge_spans(union_all([duplicate_texts, cuts]))


def _map_texts(
    rows: DataFrame, transform: _BatchTransform, rules: PassageDedupConfig, schema: str
) -> DataFrame:
    return rows.mapInArrow(
        lambda batches: _map_slices(batches, transform, rules), schema
    )


def _map_slices(
    batches: Iterator[pa.RecordBatch],
    transform: _BatchTransform,
    rules: PassageDedupConfig,
) -> Iterator[pa.RecordBatch]:
    """Apply `transform` to slices of each batch, bounded by the total size of their binary columns."""
    for batch in batches:
        binary_columns = [
            column
            for column in batch.columns
            if column.type in (pa.binary(), pa.large_binary())
        ]
        row_sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in binary_columns
        )
        yield from (
            transform(batch[row_slice], rules)
            for row_slice in bounded_slices(row_sizes, SLICE_BYTES)
        )


def _choose_bucket_count(text_hashes: DataFrame) -> int:
    """Scale the bucket count with the corpus to bound bucket size, with several per task to balance the load."""
    start, end = _span_offsets("span")
    total_bytes = text_hashes.agg(F.sum(end - start)).first()[0] or 0
    return max(
        math.ceil(total_bytes / BUCKET_BYTES),
        4 * shuffle_partitions(text_hashes.sparkSession),
    )


def _find_shared_signatures(
    texts: DataFrame,
    hash_batch: _BatchTransform,
    rules: PassageDedupConfig,
    num_buckets: int,
    *agg_names: str,
) -> DataFrame:
    """Apply `hash_batch` to `texts` and keep the rows of each signature that `is_open` in a document after its first.

    Adds the per-signature aggregates in `agg_names`: the document frequency (`holders`), the lowest document id
    (`first_id`) or the first occurrence (`anchor`). Most signatures are aggregated within their bucket. Frequent ones
    are spread across buckets, so they go through partial aggregation and are joined back.
    """
    parcels = texts.mapInArrow(
        lambda batches: pack_rows(
            _map_slices(batches, hash_batch, rules), _SIGNATURE_DTYPE, num_buckets
        ),
        PARCEL_SCHEMA,
    )
    schema = ", ".join(
        [
            _SIGNATURE_SCHEMA,
            "is_open boolean",
            *(f"{name} {_AGGREGATE_TYPES[name]}" for name in agg_names),
        ]
    )
    aggregated = materialize(
        parcels.groupBy("bucket").applyInArrow(
            lambda bucket: _aggregate_bucket(bucket, agg_names), schema
        )
    )

    frequent_rows = aggregated.filter(F.isnull(agg_names[0])).drop(*agg_names)
    anchor = F.struct(
        *[
            F.col(name).alias(f"anchor_{name.removeprefix('doc_')}")
            for name in _SPAN_KEY
        ]
    )
    signature_stats = frequent_rows.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first_id"),
        F.max(F.when(F.col("is_open"), F.col("doc_id"))).alias("last_id"),
        F.min(anchor).alias("anchor"),
    )
    shared_stats = materialize(
        signature_stats.filter(F.col("first_id") < F.col("last_id")).select(
            "signature", *agg_names
        )
    )
    joined = materialize(
        frequent_rows.join(_never_broadcast(shared_stats), "signature")
    )
    discard(shared_stats)
    return union_materialized(aggregated, joined, where=F.isnotnull(agg_names[0]))


def _aggregate_bucket(parcels: pa.Table, agg_names: tuple[str, ...]) -> pa.Table:
    """Aggregate one bucket for `_find_shared_signatures`. Rows of frequent signatures get null aggregates."""
    rows, sizes = group_duplicate_signatures(parcels, _SIGNATURE_DTYPE)
    starts, group_ids = sizes_to_offsets(sizes)[:-1], segment_ids(sizes)
    anchor, is_min = [], np.ones(len(rows), bool)
    for name in _SPAN_KEY if "anchor" in agg_names else _SPAN_KEY[:1]:
        anchor.append(
            np.minimum.reduceat(
                np.where(is_min, rows[name], np.iinfo(_SIGNATURE_DTYPE[name]).max),
                starts,
            )
        )
        is_min &= rows[name] == anchor[-1][group_ids]
    is_frequent = np.logical_or.reduceat(rows["is_frequent"], starts)
    is_shared = np.logical_or.reduceat(
        rows["is_open"] & (rows["doc_id"] > anchor[0][group_ids]), starts
    )
    selected_indices = np.flatnonzero((is_shared | is_frequent)[group_ids])
    # Sort by document so that the stored rows compress well.
    selected_indices = selected_indices[np.argsort(rows["doc_id"][selected_indices])]
    rows, group_ids = rows.take(selected_indices), pa.array(
        group_ids[selected_indices], mask=is_frequent[group_ids[selected_indices]]
    )
    fields = [*_ANCHOR_KEY, "anchor_span"][: len(anchor)]
    signature_stats = pa.table(
        {
            "holders": sizes,
            "first_id": anchor[0],
            "anchor": pa.StructArray.from_arrays(anchor, fields),
        }
    )
    base_columns = {
        name: np.ascontiguousarray(rows[name])
        for name in (*_SPAN_KEY, "signature", "is_open")
    }
    return pa.table(
        base_columns
        | {name: signature_stats[name].take(group_ids) for name in agg_names}
    )


def _find_shared_windows(
    texts: DataFrame, rules: PassageDedupConfig, num_buckets: int
) -> DataFrame:
    """Collect each document's compact `windows` whose signature also occurs in another document, with their anchors."""
    windows = _find_shared_signatures(
        texts, _hash_windows, rules, num_buckets, "anchor"
    )
    # Windows are collected per document, so the list size is bounded by the text length.
    distinct_windows = (
        windows.select(*_SPAN_KEY, "signature", "anchor.*")
        .repartition(*DOCUMENT_KEY)
        .distinct()
    )
    windows_by_doc = pack_by_document(distinct_windows, _WINDOW_DTYPE, "windows")
    shared_windows = materialize(
        windows_by_doc.filter(
            F.length("windows") >= rules.collisions * _WINDOW_DTYPE.itemsize
        )
    )
    discard(windows)
    return shared_windows


def _compare_with_anchors(
    texts: DataFrame, shared_windows: DataFrame, rules: PassageDedupConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the texts with enough overlapping shared windows, and their verified cuts. Discards `shared_windows`."""
    texts_with_windows = texts.join(shared_windows.hint("merge"), DOCUMENT_KEY)
    candidate_docs = materialize(
        _map_texts(texts_with_windows, _intersect_windows, rules, _CANDIDATE_DOC_SCHEMA)
    )
    discard(shared_windows)
    candidates = candidate_docs.select(*DOCUMENT_KEY, "text", F.inline("candidates"))
    return candidate_docs, _verify_candidates(candidates, candidate_docs, rules)


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Look up each candidate's anchor in `texts` and return the parts of the candidate's `span` that duplicate it."""
    anchors = texts.select(*DOCUMENT_KEY, "text").toDF(*_ANCHOR_KEY, "whole")
    pairs = candidates.withColumn("text", _extract_span_text("span")).join(
        anchors.hint("merge"), _ANCHOR_KEY
    )
    anchor_text = _extract_span_text("anchor_span", "whole").alias("anchor_text")
    excerpts = pairs.select(*DOCUMENT_KEY, "span", "text", "anchor_id", anchor_text)
    return materialize(_map_texts(excerpts, _verify_batch, rules, _CUT_SCHEMA))


def _compare_with_earlier_documents(
    candidate_docs: DataFrame,
    cuts: DataFrame,
    rules: PassageDedupConfig,
    num_buckets: int,
) -> DataFrame:
    """Extend `cuts` with matches against any earlier candidate document. Discards `candidate_docs`.

    The first sweep checks the first document containing a shingle, and each later sweep a larger sample of the rest.
    Documents with no unresolved passages are dropped, so a large cluster of near duplicates is resolved long before
    all pairs are compared. Shingles in no unresolved passage are pruned too, as are texts that contain only those.
    """
    shingles = _find_shared_shingles(candidate_docs, cuts, rules, num_buckets)
    texts = candidate_docs
    repeated_shingles = shingles.filter(
        F.col("is_open") & (F.col("doc_id") > F.col("first_id"))
    ).repartition(*DOCUMENT_KEY)
    doc_frequencies = pack_by_document(repeated_shingles, _DOC_FREQUENCY_DTYPE, "held")
    texts_with_frequencies = candidate_docs.select(*DOCUMENT_KEY, "text").join(
        doc_frequencies.hint("merge"), DOCUMENT_KEY
    )
    pending_docs = materialize(_with_cuts(texts_with_frequencies, cuts))
    hash_fraction = F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(1 << 32)) / (1 << 32)
    sample_rank = F.when(F.col("doc_id") == F.col("first_id"), 0).otherwise(
        1 + hash_fraction * (F.col("holders") - 1)
    )
    sample_size = 1
    while not pending_docs.isEmpty():
        required_shingles = materialize(
            _map_texts(
                pending_docs,
                partial(_choose_batch_probes, met=sample_size),
                rules,
                _PROBE_SCHEMA,
            )
        )
        probes = required_shingles.filter(F.isnotnull("partner"))
        remaining_shingles = materialize(
            _semi_join(shingles.drop("is_open"), required_shingles.select("signature"))
        )
        remaining_texts = materialize(
            _semi_join(
                texts.select(*DOCUMENT_KEY, "text"),
                remaining_shingles.select(*DOCUMENT_KEY),
            )
        )
        discard(shingles, texts)
        shingles = remaining_shingles
        texts = remaining_texts

        anchors = shingles.filter(sample_rank < sample_size).select(
            *_SPAN_KEY, "signature", F.col("signature").alias("partner")
        )
        if sample_size > SWEEP_GROWTH_FACTOR:
            anchors = anchors.union(
                _with_partners(anchors.drop("partner"), shingles, probes, rules)
            )
        anchors = anchors.toDF(
            *_ANCHOR_KEY, "anchor_span", "signature", "partner"
        ).hint("merge")
        earlier_matches = probes.join(anchors, ["signature", "partner"]).filter(
            F.col("anchor_id") < F.col("doc_id")
        )
        pairs = materialize(
            earlier_matches.drop("signature", "holders", "partner").distinct()
        )
        cuts = cuts.union(
            _verify_candidates(
                pairs.join(texts.hint("merge"), DOCUMENT_KEY), texts, rules
            )
        )
        pending_keys = probes.filter(F.col("holders") > sample_size).select(
            *DOCUMENT_KEY
        )
        next_pending_docs = materialize(
            _with_cuts(_semi_join(pending_docs.drop("cuts"), pending_keys), cuts)
        )
        discard(pending_docs, required_shingles, pairs)
        pending_docs = next_pending_docs
        sample_size = sample_size * SWEEP_GROWTH_FACTOR
    discard(shingles, texts, pending_docs)
    return cuts


def _find_shared_shingles(
    candidate_docs: DataFrame,
    cuts: DataFrame,
    rules: PassageDedupConfig,
    num_buckets: int,
) -> DataFrame:
    """Return the shingles in the `crowded` spans of multiple documents, with their `holders` count and `first_id`.

    Shingles that lie deep inside `cuts` in every document but the first are never probed, so they are excluded.
    """
    texts = _with_cuts(candidate_docs.select(*DOCUMENT_KEY, "text", "crowded"), cuts)
    return _find_shared_signatures(
        texts, _hash_shingles, rules, num_buckets, "holders", "first_id"
    )


def _with_partners(
    anchors: DataFrame,
    shingles: DataFrame,
    probes: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Return the `anchors` that `probes` look up as part of a shingle pair, with one row per nearby `partner`.

    The more near duplicates a text has, the more of its shingles are probed, but each with only a few partners. So a
    pair is emitted only if each shingle's `mates` bitmask has the other's `_signature_bit`. All probed pairs pass.
    """
    paired_probes = probes.filter(F.col("partner") != F.col("signature"))

    def join_partner_masks(rows: DataFrame, key_col: str, other_col: str) -> DataFrame:
        masks = paired_probes.groupBy(F.col(key_col).alias("signature")).agg(
            F.bit_or(_signature_bit(F.col(other_col))).alias("mates")
        )
        shingle = F.struct("signature", "mates").alias(key_col)
        return rows.join(_never_broadcast(masks), "signature").select(
            *_SPAN_KEY, shingle
        )

    def is_candidate_partner(partner: Column) -> Column:
        lead = F.col("lead")
        forward_match, reverse_match = (
            left.mates.bitwiseAND(_signature_bit(right.signature))
            for left, right in permutations([lead, partner])
        )
        return (
            (forward_match != 0)
            & (reverse_match != 0)
            & (partner.signature != lead.signature)
        )

    leads = join_partner_masks(anchors, "signature", "partner")
    partners = join_partner_masks(shingles, "partner", "signature")
    agg_exprs = F.collect_list("signature").alias("leads"), F.collect_list(
        "partner"
    ).alias("partners")
    blocks = (
        leads.unionByName(partners, allowMissingColumns=True)
        .groupBy(*_SPAN_KEY)
        .agg(*agg_exprs)
    )
    block_radius = math.ceil(rules.reach / rules.min_words)
    window_spec = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("span")
        .rowsBetween(-block_radius, block_radius)
    )
    blocks_with_partners = blocks.withColumn(
        "partners", F.flatten(F.collect_list("partners").over(window_spec))
    )
    partner = F.explode(
        F.array_distinct(F.filter("partners", is_candidate_partner).signature)
    ).alias("partner")
    return blocks_with_partners.withColumn("lead", F.explode("leads")).select(
        *_SPAN_KEY, "lead.signature", partner
    )


def _signature_bit(signature: Column) -> Column:
    """Map a signature to one of 64 bits, so that a single long can summarize any number of signatures as a bitmask."""
    return F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(signature, 58).cast("int"),
    )


def _with_cuts(texts: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts_by_doc = cuts.groupBy(*DOCUMENT_KEY).agg(F.collect_set("span").alias("cuts"))
    return texts.join(_never_broadcast(cuts_by_doc), DOCUMENT_KEY, "left")


def _find_exact_duplicates(passages: DataFrame, *hashes: str) -> DataFrame:
    """Return the passages that match a passage in an earlier document on the `hashes` columns."""
    id_ranges = passages.groupBy(*hashes).agg(
        F.min("doc_id").alias("earlier_id"), F.max("doc_id").alias("last_id")
    )
    shared_hashes = materialize(
        id_ranges.filter(F.col("earlier_id") < F.col("last_id"))
    )
    duplicates = passages.join(_never_broadcast(shared_hashes), list(hashes)).filter(
        F.col("doc_id") > F.col("earlier_id")
    )
    return duplicates.select(*DOCUMENT_KEY, "span", "earlier_id")


def _merge_spans(cuts: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("span")
    start, end = _span_offsets("span")
    prev_max_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_cuts = cuts.withColumn(
        "opens", F.coalesce(start > prev_max_end, F.lit(True))
    )
    numbered_cuts = flagged_cuts.withColumn(
        "passage", F.count_if("opens").over(window_spec)
    )
    agg_exprs = (
        F.min(start).alias("start"),
        F.max(end).alias("end"),
        F.min("earlier_id").alias("earlier_id"),
    )
    return (
        numbered_cuts.groupBy(*DOCUMENT_KEY, "passage").agg(*agg_exprs).drop("passage")
    )


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(_never_broadcast(keys.distinct()), keys.columns, "left_semi")


def _never_broadcast(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to prevent `lookup` from being broadcast.

    Every table here grows with the corpus and can take many times its stored size in memory, so each join specifies
    its strategy: shuffle hash for a `lookup` with one row per key, and sort-merge otherwise.
    """
    return lookup.hint("shuffle_hash")


def _span_offsets(span_col: str) -> tuple[Column, Column]:
    return F.shiftright(span_col, 32).cast("int"), F.col(span_col).bitwiseAND(
        0xFFFFFFFF
    ).cast("int")


def _extract_span_text(span_col: str, text: str = "text") -> Column:
    start, end = _span_offsets(span_col)
    return F.substring(text, start + 1, end - start)


def _hash_whole_texts(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> pa.RecordBatch:
    """Hash each text of at least `min_words` words, returning the hash and the span from its first word to its last."""
    texts = batch["text"].fill_null(b"").to_pylist()
    rows = np.flatnonzero(
        [len(text.split(maxsplit=rules.min_words)) >= rules.min_words for text in texts]
    )
    spans = np.array(
        [
            _pack_pair(len(text) - len(text.lstrip()), len(text.rstrip()))
            for text in texts
        ],
        np.int64,
    )
    signatures = hash_values(batch["text"].take(rows)).view(np.int64)
    return _build_span_batch(batch, rows, spans[rows]).append_column(
        "signature", pa.array(signatures)
    )


def _hash_windows(batch: pa.RecordBatch, rules: PassageDedupConfig) -> pa.RecordBatch:
    """Compute the compact windows of each text. A window's span covers its minimum-length passages.

    A longer passage is a chain of minimum-length ones, so trimming the window's outer parts loses no matches.
    """
    words = Words.of(batch["text"])
    shingles = hash_shingles(words.hashes(), rules.shingle_words)
    text_bounds = words.firsts[:-1], words.firsts[1:] - rules.shingle_words + 1
    signature_batches = []
    for seed in splitmix64(np.arange(1, rules.hashes + 1, dtype=np.uint64)):
        seeded_hashes = splitmix64(shingles ^ seed)
        left, centre, right = compact_windows(seeded_hashes, *text_bounds, rules.width)
        first = np.maximum(left, centre - rules.width + 1)
        last = np.minimum(centre, right - rules.width)
        span_batch = _build_span_batch(
            batch, *_word_ranges_to_spans(words, first, last + rules.min_words)
        )
        signature_batches.append(
            span_batch.append_column(
                "signature", pa.array(seeded_hashes[centre].view(np.int64))
            )
        )
    return _mark_all_open(pa.concat_batches(signature_batches))


def _intersect_windows(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> pa.RecordBatch:
    """Return the documents where enough shared windows overlap, with their `candidates` and fully shared `stretches`.

    The windows of one hash function cover disjoint passage starts, so the number of windows over a start equals the
    number of hash functions that collide there. Passages that reach the collision threshold are listed in `crowded`.
    """
    words = Words.of(batch["text"])
    windows, rows, first, stop = _window_start_ranges(
        words, unpack_rows(batch["windows"], _WINDOW_DTYPE), rules
    )
    collision_ranges = covered(first, stop, rules.collisions)
    collision_rows, collision_spans = _word_ranges_to_spans(
        words, collision_ranges[0], collision_ranges[1] + rules.min_words - 1
    )

    has_earlier_anchor = (
        windows.field("anchor_id").to_numpy() < batch["doc_id"].to_numpy()[rows]
    )
    candidate_rows, candidates = _find_candidates(
        words,
        windows.filter(has_earlier_anchor),
        first[has_earlier_anchor],
        stop[has_earlier_anchor],
        rules,
    )
    starts, stops = covered(first, stop, rules.hashes)
    shared_rows, shared_spans = _word_ranges_to_spans(
        words, starts, stops + rules.min_words - 1
    )
    result = batch.select([*DOCUMENT_KEY, "text"])
    result = result.append_column(
        "stretches", _collect_lists(len(batch), shared_rows, pa.array(shared_spans))
    )
    result = result.append_column(
        "crowded", _collect_lists(len(batch), collision_rows, pa.array(collision_spans))
    )
    result = result.append_column(
        "candidates", _collect_lists(len(batch), candidate_rows, candidates)
    )
    return result.take(np.unique(collision_rows))


def _window_start_ranges(
    words: Words, lists: pa.ListArray, rules: PassageDedupConfig
) -> tuple[pa.StructArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened windows, their row indices, and the half-open word ranges where their passages start."""
    windows = lists.flatten()
    rows = segment_ids(lists.value_lengths().to_numpy())
    first, end = _spans_to_word_ranges(words, rows, windows.field("span").to_numpy())
    return windows, rows, first, end - rules.min_words + 1


def _index_anchor_documents(windows: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one window per anchor document, and the anchor document index of each window.

    The document index gives each anchor its own range on a shared axis, so a single pass handles all of them.
    """
    id_codes = np.unique(windows.field("anchor_id").to_numpy(), return_inverse=True)[1]
    anchor_keys = (id_codes << 32) + windows.field("anchor_digest").to_numpy()
    return np.unique(anchor_keys, return_index=True, return_inverse=True)[1:]


def _find_candidates(
    words: Words,
    windows: pa.StructArray,
    first: np.ndarray,
    stop: np.ndarray,
    rules: PassageDedupConfig,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the row index and candidate struct of each region where enough windows share an anchor document.

    A window's passages start at the word positions in [`first`, `stop`).
    """
    _, anchor_id, anchor_digest, anchor_span = (
        field.to_numpy() for field in windows.flatten()
    )
    representatives, anchor_indices = _index_anchor_documents(windows)
    window_starts = _pack_pair(anchor_indices, first)
    window_stops = _pack_pair(anchor_indices, stop)
    starts, stops = covered(window_starts, window_stops, rules.collisions)
    # Merge start ranges whose passages overlap into one candidate.
    overlap = max(rules.min_words - 2, 0)
    starts, stops = covered(starts, stops + overlap)
    stops = stops - overlap

    # A candidate's anchor span encloses the anchor spans of all windows that overlap the candidate.
    first_candidate = np.searchsorted(stops, window_starts, "right")
    counts = np.searchsorted(starts, window_stops, "left") - first_candidate
    candidate_indices, (anchor_starts, anchor_ends) = concat_ranges(
        first_candidate, counts
    ), _unpack_pair(anchor_span.repeat(counts))
    min_anchor_start = np.full(len(starts), 0xFFFFFFFF)
    max_anchor_end = np.zeros(len(starts), np.int64)
    np.minimum.at(min_anchor_start, candidate_indices, anchor_starts)
    np.maximum.at(max_anchor_end, candidate_indices, anchor_ends)

    (candidate_anchors, starts), (_, stops) = _unpack_pair(starts), _unpack_pair(stops)
    rows, spans = _word_ranges_to_spans(words, starts, stops + rules.min_words - 1)
    fields = [
        spans,
        anchor_id[representatives[candidate_anchors]],
        anchor_digest[representatives[candidate_anchors]],
        _pack_pair(min_anchor_start, max_anchor_end),
    ]
    return rows, pa.StructArray.from_arrays(
        fields, [field.name for field in windows.type]
    )


def _verify_batch(batch: pa.RecordBatch, rules: PassageDedupConfig) -> pa.RecordBatch:
    """Return the spans of each candidate that meet the similarity threshold, trimmed to words shared with the anchor."""
    words = Words.of(batch["text"])
    anchor_matches = match_occurrences(
        _row_salted_shingles(words, rules, 0),
        _row_salted_shingles(Words.of(batch["anchor_text"]), rules, 1),
    )
    similar_starts = np.flatnonzero(
        window_similarities(anchor_matches, rules.width) >= rules.similarity
    )
    rows = words.text_of(similar_starts)
    in_text = similar_starts + rules.min_words <= words.firsts[rows + 1]
    # Offset positions by row index so that passages from adjacent texts are not merged.
    shifted_starts = (similar_starts + rows)[in_text]
    starts, stops = covered(shifted_starts, shifted_starts + rules.width)
    shifts = (
        np.searchsorted(words.firsts + np.arange(len(words.firsts)), starts, "right")
        - 1
    )
    matched_positions = np.flatnonzero(anchor_matches >= 0)
    first = matched_positions[np.searchsorted(matched_positions, starts - shifts)]
    end = (
        matched_positions[np.searchsorted(matched_positions, stops - shifts) - 1]
        + rules.shingle_words
    )
    is_long_enough = end - first >= rules.min_words
    rows, spans = _word_ranges_to_spans(
        words, first[is_long_enough], end[is_long_enough]
    )
    excerpt_start, _ = _unpack_pair(batch["span"].to_numpy()[rows])
    span_batch = _build_span_batch(
        batch, rows, spans + _pack_pair(excerpt_start, excerpt_start)
    )
    return span_batch.append_column("earlier_id", batch["anchor_id"].take(rows))


def _hash_shingles(batch: pa.RecordBatch, rules: PassageDedupConfig) -> pa.RecordBatch:
    """Hash the shingles in the `crowded` spans, deduplicated per context span.

    A shingle `is_open` if it belongs to a passage that is not contained in any cut.
    """
    words = Words.of(batch["text"])
    shingles = hash_shingles(words.hashes(), rules.shingle_words)
    starts, stops = _span_lists_to_shingle_ranges(words, batch["crowded"], rules)
    collision_positions = concat_ranges(starts, stops - starts)
    is_open = ~_is_covered_by_cuts(
        words, _span_lists_to_shingle_ranges(words, batch["cuts"], rules), rules
    )
    positions = _deduplicate_per_block(
        words,
        collision_positions[np.argsort(~is_open[collision_positions], kind="stable")],
        shingles,
        rules,
    )
    return _build_signature_batch(
        batch, words, positions, shingles, rules
    ).append_column("is_open", pa.array(is_open[positions]))


def _choose_batch_probes(
    batch: pa.RecordBatch, rules: PassageDedupConfig, met: int
) -> pa.RecordBatch:
    """Choose probe shingles for each unresolved passage. An earlier document must contain one to produce a new cut.

    That document must also contain the probe's `partner` nearby. While the sample size `met` is small, each probe is
    its own partner. Other shingles around a probed passage get a null partner, since a later sweep may choose them.
    """
    words = Words.of(batch["text"])
    shingles = hash_shingles(words.hashes(), rules.shingle_words)
    doc_frequencies = _shingle_doc_frequencies(
        words, shingles, unpack_rows(batch["held"], _DOC_FREQUENCY_DTYPE)
    )
    cuts = _span_lists_to_shingle_ranges(words, batch["cuts"], rules)
    parts = _Parts.of(doc_frequencies, cuts)
    # Break ties by hash so that overlapping passages choose the same shingles.
    frequency_keys = doc_frequencies << 16 | (shingles >> 48).astype(np.int64)

    def deduplicate_probes(probes: np.ndarray) -> np.ndarray:
        blocks = _block_starts(words, probes[0], rules).astype(np.uint64)
        return probes[
            :,
            np.unique(
                splitmix64(shingles[probes[0]] + blocks) + shingles[probes[1]],
                return_index=True,
            )[1],
        ]

    passage_starts = _find_unresolved_passages(
        words,
        (doc_frequencies > 0)
        | _is_covered_by_cuts(words, cuts, rules)[: len(shingles)],
        cuts,
        rules,
    )
    probe_batches = [np.empty((2, 0), np.int64)]
    is_required = np.zeros(len(shingles), bool)
    for offset in range(0, len(passage_starts), PASSAGES_PER_BATCH):
        probes, context_positions = _choose_passage_probes(
            words,
            passage_starts[offset : offset + PASSAGES_PER_BATCH, None],
            frequency_keys,
            parts,
            rules,
            met,
        )
        probe_batches.append(
            deduplicate_probes(probes[:, doc_frequencies[probes].all(axis=0)])
        )
        is_required[context_positions] = True
    leads, partners = deduplicate_probes(np.hstack(probe_batches))
    is_required[leads] = False
    deferred_positions = _deduplicate_per_block(
        words, np.flatnonzero(is_required & (doc_frequencies > 0)), shingles, rules
    )
    positions = np.append(leads, deferred_positions)
    signature_batch = _build_signature_batch(
        batch, words, positions, shingles, rules
    ).append_column("holders", pa.array(doc_frequencies[positions]))
    partner_hashes = shingles[np.append(partners, deferred_positions)].view(np.int64)
    return signature_batch.append_column(
        "partner",
        pa.array(partner_hashes, mask=np.arange(len(positions)) >= len(leads)),
    )


@dataclass(frozen=True)
class _Parts:
    """A batch's shingles split into segments: the cuts, and runs of similar document frequency between them."""

    # Segment index of each shingle.
    numbers: np.ndarray
    # Start offset of each segment, followed by the end offset of the last one.
    edges: np.ndarray
    # Whether each shingle lies in a cut.
    is_cut: np.ndarray

    @classmethod
    def of(cls, holders: np.ndarray, cuts: tuple[np.ndarray, np.ndarray]) -> "_Parts":
        is_cut = np.zeros(len(holders), bool)
        is_cut[concat_ranges(cuts[0], cuts[1] - cuts[0])] = True
        is_frequency_jump = (holders[1:] > 2 * holders[:-1]) | (
            holders[:-1] > 2 * holders[1:]
        )
        is_boundary = (is_cut[1:] != is_cut[:-1]) | is_frequency_jump & ~is_cut[1:]
        return cls(
            sizes_to_offsets(is_boundary),
            np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(holders)]]),
            is_cut,
        )


def _choose_passage_probes(
    words: Words,
    passage_starts: np.ndarray,
    frequency_keys: np.ndarray,
    parts: _Parts,
    rules: PassageDedupConfig,
    met: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 2 x N array of probe and partner positions, and context positions, for column vector `passage_starts`.

    Any `spare` + 1 shingles are sufficient, so the rarest are used, unless those adjacent to the passage's largest
    segment occur in fewer documents. A document containing only that segment adds nothing if the segment is already
    cut or too short to cut. A common shingle beyond a boundary of rare ones is paired with partners in the segment,
    one of which the document must also contain. This avoids comparing two common lines that are adjacent only here
    against every copy of either line.
    """
    margin = 3 * rules.spare
    positions = passage_starts + np.arange(rules.width)
    context = passage_starts + np.arange(-margin, rules.width + margin)
    rows = words.text_of(passage_starts)
    in_text = (context >= words.firsts[rows]) & (
        context + rules.shingle_words <= words.firsts[rows + 1]
    )
    context = np.where(in_text, context, passage_starts)
    doc_frequencies = (frequency_keys[context] >> 16) * in_text

    starts = parts.edges[parts.numbers[positions]]
    stops = parts.edges[parts.numbers[positions] + 1]
    overlaps = np.minimum(stops, passage_starts + rules.width) - np.maximum(
        starts, passage_starts
    )
    overlaps *= parts.is_cut[positions] | (stops - starts < rules.width)
    largest_segment = parts.numbers[
        passage_starts + overlaps.argmax(axis=1, keepdims=True)
    ]
    segment_start = parts.edges[largest_segment]
    segment_stop = parts.edges[largest_segment + 1]
    distance = np.maximum(segment_start - context, context - segment_stop + 1)
    in_passage = (
        in_text & (context >= passage_starts) & (context < passage_starts + rules.width)
    )
    in_segment = in_passage & (distance <= 0)
    # A segment that is similar enough by itself can be cut via the next passage, which has its own missing shingles.
    can_chain = ~parts.is_cut[segment_start] & (
        overlaps.max(axis=1, keepdims=True) >= rules.width - rules.spare
    )
    is_near = np.where(
        can_chain,
        distance <= 2 * rules.spare + 1,
        in_passage & (distance <= rules.spare + 1),
    )
    is_adjacent = is_near & (distance > 0) & (doc_frequencies > 0)
    boundary_frequency = (
        doc_frequencies * (is_adjacent & (distance < rules.shingle_words))
    ).max(axis=1, keepdims=True)
    # Similar frequencies on both sides usually mean one text with an edit in the middle. Paired probes filter out
    # none of the documents containing that text, so pairing is deferred.
    sorted_frequencies = np.sort(doc_frequencies * in_segment, axis=1)
    median_frequency = np.take_along_axis(
        sorted_frequencies,
        -1 - np.count_nonzero(sorted_frequencies, axis=1, keepdims=True) // 2,
        axis=1,
    )
    can_pair = met > np.where(
        5 * np.abs(doc_frequencies - median_frequency) > median_frequency,
        SWEEP_GROWTH_FACTOR,
        SWEEP_GROWTH_FACTOR**2,
    )
    is_paired = (
        is_adjacent
        & can_pair
        & (doc_frequencies > np.maximum(2 * boundary_frequency, SWEEP_GROWTH_FACTOR))
    )
    is_unpaired = is_adjacent & ~is_paired

    rarest = (
        passage_starts
        + np.argsort(frequency_keys[positions], axis=1, kind="stable")[
            :, : rules.spare + 1
        ]
    )
    rarest_cost = (frequency_keys[rarest] >> 16).sum(axis=1)
    adjacent_cost = (doc_frequencies * is_unpaired + is_paired).sum(axis=1)
    use_rarest = (rarest_cost < adjacent_cost) | (overlaps.max(axis=1) <= rules.spare)
    unpaired_probes = np.append(
        rarest[use_rarest], context[is_unpaired & ~use_rarest[:, None]]
    )

    # A document found only by a pair is missing all unpaired probes, so fewer other shingles may be missing.
    is_missing = in_passage & (is_unpaired | (doc_frequencies == 0))
    sort_keys = np.select(
        [is_missing, in_segment], [-1, -distance], np.iinfo(np.int64).max
    )
    partners = np.argsort(sort_keys, axis=1, kind="stable")[:, : rules.spare + 1]
    is_needed = ~np.take_along_axis(is_missing, partners, axis=1) & ~use_rarest[:, None]
    passages, leads, partner_ranks = np.nonzero(
        is_paired[:, :, None] & is_needed[:, None, :]
    )
    probes = np.append(unpaired_probes, context[passages, leads]), np.append(
        unpaired_probes, context[passages, partners[passages, partner_ranks]]
    )
    return (
        np.array(probes),
        context[np.where(use_rarest, rarest_cost, adjacent_cost) > 0],
    )


def _is_covered_by_cuts(
    words: Words, cuts: tuple[np.ndarray, np.ndarray], rules: PassageDedupConfig
) -> np.ndarray:
    """Return, for the shingle at each word, whether every passage containing it lies within one of the `cuts`."""
    (starts, stops), rows = cuts, words.text_of(cuts[0])
    starts = np.where(starts == words.firsts[rows], starts, starts + rules.width - 1)
    stops = np.where(
        stops + rules.shingle_words > words.firsts[rows + 1],
        stops,
        stops - rules.width + 1,
    )
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[concat_ranges(starts, np.maximum(stops - starts, 0))] = True
    return is_covered


def _shingle_doc_frequencies(
    words: Words, shingles: np.ndarray, frequency_lists: pa.ListArray
) -> np.ndarray:
    """Return the document frequency of the shingle at each word, or 0 if no earlier document contains it."""
    signatures, counts = (
        field.to_numpy() for field in frequency_lists.flatten().flatten()
    )
    lookup_keys = signatures + segment_ids(frequency_lists.value_lengths().to_numpy())
    shingle_keys = shingles.view(np.int64) + segment_ids(words.counts)[: len(shingles)]
    return np.append(counts, 0)[
        pc.index_in(pa.array(shingle_keys), pa.array(lookup_keys))
        .fill_null(-1)
        .to_numpy()
    ]


def _find_unresolved_passages(
    words: Words,
    is_shared: np.ndarray,
    cuts: tuple[np.ndarray, np.ndarray],
    rules: PassageDedupConfig,
) -> np.ndarray:
    """Return the start word indices of uncut passages that would be cut if one document had all their shared shingles."""
    prefix_counts = sizes_to_offsets(is_shared)
    shared_positions = np.flatnonzero(is_shared)
    passage_starts = np.flatnonzero(
        prefix_counts[rules.width :] - prefix_counts[: -rules.width]
        >= rules.width - rules.spare
    )
    passage_starts = passage_starts[
        passage_starts + rules.min_words
        <= words.firsts[words.text_of(passage_starts) + 1]
    ]
    starts, stops = covered(passage_starts, passage_starts + rules.width)
    is_long_enough = (
        shared_positions[prefix_counts[stops] - 1]
        - shared_positions[prefix_counts[starts]]
        + 1
        >= rules.width
    )
    passage_starts = passage_starts[
        is_long_enough[np.searchsorted(starts, passage_starts, "right") - 1]
    ]
    return passage_starts[
        ~is_contained(passage_starts, passage_starts + rules.width, cuts)
    ]


def _block_starts(
    words: Words, positions: np.ndarray, rules: PassageDedupConfig
) -> np.ndarray:
    return (
        positions
        - (positions - words.firsts[words.text_of(positions)]) % rules.min_words
    )


def _deduplicate_per_block(
    words: Words, positions: np.ndarray, shingles: np.ndarray, rules: PassageDedupConfig
) -> np.ndarray:
    """Keep the first listed position per shingle and `_context_spans` span. Repetitive text has many duplicates."""
    keys = shingles[positions] + _block_starts(words, positions, rules).astype(
        np.uint64
    )
    return np.sort(positions[np.unique(keys, return_index=True)[1]])


def _context_spans(
    words: Words, positions: np.ndarray, rules: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's row index and a span that covers every passage match the shingle can be part of.

    Shingles in the same block get the same span, so they result in a single comparison.
    """
    rows = words.text_of(positions)
    margin = rules.reach
    text_start = words.firsts[rows]
    text_end = words.firsts[rows + 1]
    block_start = _block_starts(words, positions, rules)
    return _word_ranges_to_spans(
        words,
        np.maximum(block_start - margin, text_start),
        np.minimum(block_start + rules.min_words + margin, text_end),
    )


def _build_signature_batch(
    batch: pa.RecordBatch,
    words: Words,
    positions: np.ndarray,
    shingles: np.ndarray,
    rules: PassageDedupConfig,
) -> pa.RecordBatch:
    span_batch = _build_span_batch(batch, *_context_spans(words, positions, rules))
    return span_batch.append_column(
        "signature", pa.array(shingles[positions].view(np.int64))
    )


def _hash_uncut_passages(
    batch: pa.RecordBatch, rules: PassageDedupConfig
) -> pa.RecordBatch:
    """Hash each minimum-length passage in the fully shared `stretches` that is not contained in a cut."""
    words = Words.of(batch["text"])
    starts, ends = _span_lists_to_word_ranges(words, batch["stretches"])
    passage_starts = concat_ranges(starts, ends - starts - rules.min_words + 1)
    passage_starts = passage_starts[
        ~is_contained(
            passage_starts,
            passage_starts + rules.min_words,
            covered(*_span_lists_to_word_ranges(words, batch["cuts"])),
        )
    ]
    signatures = hash_shingles(words.hashes(), rules.min_words)[passage_starts].view(
        np.int64
    )
    span_batch = _build_span_batch(
        batch,
        *_word_ranges_to_spans(words, passage_starts, passage_starts + rules.min_words),
    )
    return _mark_all_open(span_batch.append_column("signature", pa.array(signatures)))


def _mark_all_open(signed: pa.RecordBatch) -> pa.RecordBatch:
    return signed.append_column("is_open", pa.repeat(True, len(signed)))


def _row_salted_shingles(
    words: Words, rules: PassageDedupConfig, fill_value: int
) -> np.ndarray:
    """Return the shingle hash at each word, salted with its row index, or `fill_value` where too few words remain."""
    shingles = hash_shingles(words.hashes(), rules.shingle_words)
    rows = segment_ids(words.counts)[: len(shingles)]
    is_complete = (
        np.arange(len(shingles)) + rules.shingle_words <= words.firsts[rows + 1]
    )
    return np.where(
        is_complete, shingles + rows.astype(np.uint64), np.uint64(fill_value)
    )


def _word_ranges_to_spans(
    words: Words, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert word ranges to row indices and byte spans."""
    rows = words.text_of(start)
    offsets = words.text_offsets[rows]
    return rows, _pack_pair(
        words.starts[start] - offsets, words.ends[end - 1] - offsets
    )


def _spans_to_word_ranges(
    words: Words, rows: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.text_offsets[rows]
    return tuple(
        np.searchsorted(words.starts, offsets + byte_offset)
        for byte_offset in _unpack_pair(spans)
    )


def _span_lists_to_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    return _spans_to_word_ranges(
        words,
        segment_ids(spans.value_lengths().fill_null(0).to_numpy()),
        spans.flatten().to_numpy(),
    )


def _span_lists_to_shingle_ranges(
    words: Words, spans: pa.ListArray, rules: PassageDedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, disjoint ranges of the shingles contained in `spans`."""
    starts, ends = _span_lists_to_word_ranges(words, spans)
    return covered(starts, ends - rules.shingle_words + 1)


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << 32 | low


def _unpack_pair(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> 32, pairs & 0xFFFFFFFF


def _build_span_batch(
    batch: pa.RecordBatch, rows: np.ndarray, spans: np.ndarray
) -> pa.RecordBatch:
    return batch.select(DOCUMENT_KEY).take(rows).append_column("span", pa.array(spans))


def _collect_lists(count: int, rows: np.ndarray, values: pa.Array) -> pa.Array:
    """Group `values` by row index into a list array of length `count`."""
    order = np.argsort(rows, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[order], np.arange(count + 1)), values.take(order)
    )
