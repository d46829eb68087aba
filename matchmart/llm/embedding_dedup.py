"""Near-duplicate embedding detection with random-projection LSH (Charikar, "Similarity estimation techniques", 2002).

Each pass hashes a vector to a code made of its sign bits against 63 random hyperplanes. Vectors are sorted by code,
and each is compared with a bounded window of its successors. Verified pairs from all passes are merged into connected
components. In dense regions a code-prefix bucket can exceed the window, so all pairs in that bucket that are not yet
in the same component are compared too. A similar pair is therefore connected whenever it shares a prefix in any
pass, and other vectors cannot lower that probability. Links within each component are then counted exactly.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.llm.expressions import let
from matchmart.llm.vectors import as_matrix, dot, is_finite
from matchmart.operators.components import connected_components, spanning_edges
from matchmart.operators.ordered import with_row_number
from matchmart.operators.reshape import union_all
from matchmart.operators.skew import assign_comparison_tiles
from matchmart.storage.scratch import discard, materialize

CODE_BITS = 63
# Number of passes that share one shuffle of the vectors. This bounds disk usage.
PASSES_PER_BATCH = 12


@dataclass(frozen=True)
class LshConfig:
    """Cosine similarity threshold and LSH search parameters."""

    threshold: float = 0.93
    window: int = 256
    # Probability of finding an isolated pair exactly at the threshold. Recall is higher for more similar pairs.
    recall: float = 0.99
    # Number of vectors compared per task, excluding one window of overlap.
    block_rows: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 1 <= self.window <= self.block_rows
        ):
            raise ValueError(
                "threshold and recall must lie between 0 and 1, and a window must fit a block"
            )

    def prefix_bits(self, num_vectors: int) -> float:
        """Return the shared prefix length that guarantees comparison. Two extra bits let most buckets fit a window."""
        return math.log2(max(num_vectors / self.window, 1)) + 2

    def passes(self, num_vectors: int) -> int:
        """Return the number of passes needed to reach `recall` among `num_vectors` comparable vectors."""
        if num_vectors <= self.window + 1 or self.threshold == 1:
            return 1
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** self.prefix_bits(
            num_vectors
        )
        return math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))


def cluster_embeddings(
    embeddings: DataFrame, config: LshConfig = LshConfig()
) -> DataFrame:
    """Cluster `embeddings` (vec_id, embedding, label), returning `n_links` and `component_id` for each `vec_id`.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity meets the
    threshold. `n_links` counts a vector's direct links, and `component_id` is the minimum vec_id in its connected
    component. Vectors that are null, zero, unlabeled or contain a null or non-finite element have no links. Rows with
    a null id are dropped, duplicate ids keep the maximum (label, embedding), and other columns are ignored.
    """
    max_row = F.max(F.struct("label", "embedding")).alias("own")
    deduped = (
        embeddings.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(max_row)
    )
    vectors = materialize(deduped.select("vec_id", "own.*"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite("embedding")
        & F.exists("embedding", lambda x: x != 0)
    )
    valid_vectors = vectors.filter(is_valid)

    # Collapse exact duplicates into one weighted node so they cannot fill up the comparison windows.
    distinct = valid_vectors.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight")
    )
    nodes = materialize(
        distinct.withColumn("scope", F.xxhash64("label", F.size("embedding")))
    )
    components = _find_components(nodes, config)
    members = materialize(
        nodes.join(components, "node").select(
            "component", "node", "weight", _unit("embedding")
        )
    )
    joined = nodes.join(components, "node", "left").join(
        _count_neighbors(members, config), "node", "left"
    )
    n_links = (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    stats = materialize(
        joined.select(
            "label",
            "embedding",
            n_links,
            F.coalesce("component", "node").alias("least"),
        )
    )

    clustered = valid_vectors.join(stats, ["label", "embedding"]).select(
        "vec_id", "n_links", "least"
    )
    invalid_singletons = vectors.filter(~is_valid).select("vec_id", F.lit(0), "vec_id")
    return clustered.union(invalid_singletons).withColumnRenamed(
        "least", "component_id"
    )


def _find_components(nodes: DataFrame, config: LshConfig) -> DataFrame:
    """Return the connected `component` of each `node` that has a verified link."""
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    passes = range(config.passes(max_scope_size))
    bits = int(config.prefix_bits(max_scope_size))
    code_dfs = [
        _compute_lsh_codes(nodes, passes[i : i + PASSES_PER_BATCH], config)
        for i in passes[::PASSES_PER_BATCH]
    ]
    window_edges = union_all(
        materialize(_find_window_edges(nodes, codes, config)) for codes in code_dfs
    )
    components = materialize(connected_components(window_edges))
    bucket_edges = [
        df
        for codes in code_dfs
        for df in _find_large_bucket_edges(nodes, codes, components, bits, config)
    ]
    discard(*code_dfs)
    if all(df.isEmpty() for df in bucket_edges):
        return components
    component_edges = components.select(
        F.col("node").alias("a"), F.col("component").alias("b")
    )
    return materialize(
        connected_components(union_all([component_edges, *bucket_edges]))
    )


def _compute_lsh_codes(
    nodes: DataFrame, passes: Sequence[int], config: LshConfig
) -> DataFrame:
    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _hash_batch(batch, passes, config.seed)

    vectors = nodes.select("scope", "node", "embedding")
    return materialize(
        vectors.mapInArrow(hash_vectors, "run long, code long, node long")
    )


def _find_window_edges(
    nodes: DataFrame, codes: DataFrame, config: LshConfig
) -> DataFrame:
    """Return spanning edges for the similar pairs found by sliding-window comparison in a batch of passes."""

    def compare_windows(block: pa.Table) -> pa.Table:
        return _compare_windows(block.sort_by("place"), config)

    # Sort only the codes. Splitting on the global row number keeps blocks bounded even when codes are skewed.
    ranked = with_row_number(codes, [], ["run", "code", "node"], "place")
    # Replicate the first vectors of each block into the previous block to complete its windows.
    first, last = (
        F.floor((F.col("place") - offset) / config.block_rows)
        for offset in (config.window, 0)
    )
    joined = ranked.join(nodes.select("node", "embedding"), "node")
    blocks = joined.select(
        F.explode(F.sequence(first, last)).alias("block"),
        "place",
        "run",
        "node",
        "embedding",
    )
    return blocks.groupBy("block").applyInArrow(compare_windows, "a long, b long")


def _find_large_bucket_edges(
    nodes: DataFrame,
    codes: DataFrame,
    components: DataFrame,
    prefix_bits: int,
    config: LshConfig,
) -> Iterator[DataFrame]:
    """Yield edges between `components` within prefix buckets that exceed the window size, if any.

    Pairs within a bucket's largest component are skipped, so a single tight cluster needs no comparisons. The
    remaining vectors are compared with the whole bucket, in tiles.
    """
    keys = ["run", "prefix"]
    bucketed = codes.select(
        "run", F.shiftright("code", CODE_BITS - prefix_bits).alias("prefix"), "node"
    )
    large_buckets = materialize(
        bucketed.groupBy(*keys).count().filter(F.col("count") > config.window + 1)
    )
    if large_buckets.isEmpty():
        discard(large_buckets)
        return
    with_components = bucketed.join(large_buckets, keys, "left_semi").join(
        components, "node", "left"
    )
    members = materialize(
        with_components.withColumn("component", F.coalesce("component", "node"))
    )
    sizes = members.groupBy(*keys, "component").count()
    largest = materialize(
        sizes.groupBy(*keys).agg(
            F.max(F.struct("count", "component"))["component"].alias("leader")
        )
    )
    sides = F.when(F.col("component") == F.col("leader"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    candidates = members.join(largest, keys).select(
        *members.columns, F.explode(sides).alias("asks")
    )
    tiles = assign_comparison_tiles(
        candidates, keys, "asks", "node", config.block_rows
    ).join(nodes.select("node", "embedding"), "node")

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_edges(tile, config.threshold)

    edges = materialize(
        tiles.groupBy(*keys, "tile").applyInArrow(compare_tile, "a long, b long")
    )
    discard(large_buckets, members, largest)
    yield edges


def _hash_batch(
    batch: pa.RecordBatch, passes: Sequence[int], seed: int
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's LSH code for each pass. Vectors that are comparable within a pass share a `run` key."""
    sizes = batch["embedding"].value_lengths().to_numpy()
    for dimensions in np.unique(sizes).tolist():
        rows = batch.filter(sizes == dimensions)
        unit_vecs = _normalize_rows(rows["embedding"])
        for pass_id in passes:
            hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                (dimensions, CODE_BITS)
            )
            codes = (unit_vecs @ hyperplanes > 0) @ (1 << np.arange(CODE_BITS)[::-1])
            yield pa.record_batch(
                {
                    "run": rows["scope"].to_numpy() + pass_id,
                    "code": codes,
                    "node": rows["node"],
                }
            )


def _compare_windows(block: pa.Table, config: LshConfig) -> pa.Table:
    runs = block["run"].to_numpy()
    src_idx = []
    dst_idx = []
    for run_start, run_end in pairwise(
        [0, *np.flatnonzero(runs[1:] != runs[:-1]) + 1, len(block)]
    ):
        unit_vecs = _normalize_rows(block["embedding"][run_start:run_end])
        for start in range(0, len(unit_vecs), config.window):
            similarities = (
                unit_vecs[start : start + config.window]
                @ unit_vecs[start : start + 2 * config.window].T
            )
            a, b = np.nonzero(similarities >= config.threshold)
            in_window = (a < b) & (b - a <= config.window)
            src_idx.append(run_start + start + a[in_window])
            dst_idx.append(run_start + start + b[in_window])
    return pa.table(
        spanning_edges(
            block["node"].to_numpy(), np.concatenate(src_idx), np.concatenate(dst_idx)
        )
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, components, is_query = (
        tile[name].to_numpy() for name in ("node", "component", "asks")
    )
    unit_vecs = _normalize_rows(tile["embedding"])
    left = np.flatnonzero(is_query)
    right = np.flatnonzero(~is_query)
    a, b = np.nonzero(
        (unit_vecs[left] @ unit_vecs[right].T >= threshold)
        & (components[left, None] != components[right])
    )
    return pa.table(spanning_edges(nodes, left[a], right[b]))


def _count_neighbors(members: DataFrame, config: LshConfig) -> DataFrame:
    """Return `links` for each `node`: the total weight of its neighbors within its component.

    Core nodes lie within half the threshold angle of their component's centroid. They are all linked to each other,
    so they are counted without comparisons. Only non-core nodes are compared with the whole component, in tiles.
    """
    dim_sums = (
        members.select("component", F.posexplode("unit"))
        .groupBy("component", "pos")
        .agg(F.sum("col").alias("x"))
    )
    centroid = F.array_sort(F.collect_list(F.struct("pos", "x")))["x"].alias("centre")
    centroids = materialize(dim_sums.groupBy("component").agg(centroid))
    core_threshold = math.cos(math.acos(config.threshold) / 2) + 1e-9
    in_core = dot("unit", "centre") > core_threshold * F.sqrt(dot("centre", "centre"))
    flagged = materialize(
        members.join(centroids, "component").select(
            *members.columns, in_core.alias("in_core")
        )
    )
    core_weight = F.sum(F.when(F.col("in_core"), F.col("weight"))).alias("core_weight")
    core_stats = materialize(
        flagged.groupBy("component").agg(
            core_weight, F.bool_and("in_core").alias("all_core")
        )
    )

    with_stats = flagged.join(core_stats, "component")
    core_counts = with_stats.filter("in_core").select(
        "node", (F.col("core_weight") - F.col("weight")).alias("links")
    )
    sides = F.when(F.col("in_core"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    candidates = with_stats.filter(~F.col("all_core")).select(
        *flagged.columns, F.explode(sides).alias("asks")
    )
    tiles = assign_comparison_tiles(
        candidates, ["component"], "asks", "node", config.block_rows
    ).groupBy("component", "tile")

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_neighbors(tile, config.threshold)

    tile_counts = tiles.applyInArrow(count_tile, "node long, links long")
    return (
        core_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )


def _count_tile_neighbors(tile: pa.Table, threshold: float) -> pa.Table:
    """Count weighted links from query (non-core) nodes to all other nodes, and from core nodes to query nodes."""
    nodes, weights, is_query, in_core = (
        tile[name].to_numpy() for name in ("node", "weight", "asks", "in_core")
    )
    unit_vecs = as_matrix(tile["unit"])
    linked = (unit_vecs[is_query] @ unit_vecs[~is_query].T >= threshold) & (
        nodes[is_query, None] != nodes[~is_query]
    )
    counts = np.zeros(len(tile), np.int64)
    counts[is_query], counts[~is_query] = (
        linked @ weights[~is_query],
        weights[is_query] @ linked * in_core[~is_query],
    )
    return pa.table({"node": nodes[counts > 0], "links": counts[counts > 0]})


def _unit(vector_col: str) -> Column:
    """L2-normalize a non-zero vector. Scale by its maximum absolute value first so squaring cannot overflow."""

    def divide(vector: Column | str, scalar: Column) -> Column:
        return let(
            scalar,
            lambda divisor: F.transform(vector, lambda x: x.cast("double") / divisor),
        )

    scaled = divide(
        vector_col, F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    )
    return let(scaled, lambda vec: divide(vec, F.sqrt(dot(vec, vec)))).alias("unit")


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
