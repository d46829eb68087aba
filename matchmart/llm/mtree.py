"""Exact top-k inner product search using best-first traversal of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so the problem is reduced to nearest-neighbour search. Each vector is augmented with
a component that raises its squared norm to the maximum, L, and each query with 0. The squared Euclidean distance is
then |q|² + L - 2 q·x, so the nearest vectors have the highest inner products (Bachrach et al., 2014).

Vectors are hash-partitioned into shards of bounded size. Each shard is one tree, stored as one row per page. Every
query block is searched against every shard, and the per-shard results are merged.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.llm.vectors import as_matrix, dot, is_finite
from matchmart.storage.scratch import discard, materialize

# Inner products of vectors with a norm below this limit fit in a 64-bit integer.
MAX_LENGTH = 3e9

_NO_SCORE = np.iinfo(np.int64).min + 1
_PAGE_SCHEMA = (
    "dimensions int, shard int, page int, longest double, is_leaf boolean, targets array<long>, points array<long>, "
    "radii array<double>, parent_distances array<double>"
)


@dataclass(frozen=True)
class Page:
    """An M-tree node. Leaf entries are vectors; internal entries are the routing objects of subtrees."""

    is_leaf: bool
    # Per entry: the vector id (leaf) or child page number (internal node), and the vector itself.
    targets: np.ndarray
    points: np.ndarray
    # Per entry: the covering radius of its subtree, and its distance to this page's routing object.
    radii: np.ndarray
    parent_distances: np.ndarray


@dataclass(frozen=True)
class MTree:
    """An in-memory M-tree. Page 0 holds only the root routing object. `longest` is the maximum squared norm."""

    pages: list[Page]
    longest: float


@dataclass(frozen=True)
class MTreeIndex:
    pages: DataFrame
    shards: int


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Quantize `embeddings` (vec_id, embedding) to one integer `vector`, floor(scale * x), per `vec_id`.

    Drops rows with a null id, and vectors that are null, contain a null or non-finite component, or have a norm too
    large for exact 64-bit products. Duplicate ids keep the lexicographically smallest vector. Other columns are
    ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale).alias(
        "scaled"
    )
    scaled_df = embeddings.filter(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), scaled
    )
    valid_df = scaled_df.filter(
        is_finite("scaled") & (dot("scaled", "scaled") < MAX_LENGTH**2)
    )
    return valid_df.groupBy("vec_id").agg(
        F.min(F.transform("scaled", lambda x: F.floor(x))).alias("vector")
    )


def build_index(
    vectors: DataFrame,
    shard_rows: int = 16_384,
    leaf_rows: int = 128,
    fan_out: int = 16,
) -> MTreeIndex:
    """Build an index over `vectors`, as returned by `quantize`, with separate trees for each dimensionality."""
    vectors_df = materialize(vectors.select("vec_id", "vector"))
    num_shards = max(math.ceil(vectors_df.count() / shard_rows), 1)

    def build_shard_tree(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        tree = bulk_load(
            table["vec_id"].to_numpy(), as_matrix(table["vector"]), leaf_rows, fan_out
        )
        return _serialize_tree(*key, tree)

    sharded_df = vectors_df.withColumns(
        {"dimensions": F.size("vector"), "shard": _hash_bucket(num_shards)}
    )
    pages_df = materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            build_shard_tree, _PAGE_SCHEMA
        )
    )
    discard(vectors_df)
    return MTreeIndex(pages_df, num_shards)


def top_k(
    index: MTreeIndex, queries: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Find the `k` vectors with the highest inner product for each of the `queries`, as returned by `quantize`.

    Returns `query_id`, 1-based `rank`, `vec_id` and `score`, with ties broken by ascending vec_id. Candidates are all
    vectors of the same dimensionality, excluding the query's own id. A query with fewer than `k` candidates returns
    fewer rows.
    """
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)

    def search_shard(query_block: pa.Table, pages: pa.Table) -> pa.Table:
        matches = np.empty((3, 0), np.int64)
        if len(query_block) and len(pages):
            query_ids = query_block["vec_id"].to_numpy()
            ids, scores, _ = search(
                _deserialize_tree(pages), query_ids, as_matrix(query_block["vector"]), k
            )
            matches = np.array([query_ids.repeat(k), ids.ravel(), scores.ravel()])[
                :, scores.ravel() != _NO_SCORE
            ]
        return pa.table(list(matches), ["query_id", "vec_id", "score"])

    group_keys = ["dimensions", "shard", "block"]
    query_blocks = queries.select(
        "vec_id",
        "vector",
        F.size("vector").alias("dimensions"),
        _hash_bucket(num_blocks).alias("block"),
    )
    query_blocks = query_blocks.withColumn(
        "shard", _explode_range(index.shards)
    ).groupBy(*group_keys)
    pages = index.pages.withColumn("block", _explode_range(num_blocks)).groupBy(
        *group_keys
    )
    matches = query_blocks.cogroup(pages).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def bulk_load(
    ids: np.ndarray, points: np.ndarray, leaf_rows: int, fan_out: int
) -> MTree:
    """Build a tree top-down. Median splits between two distant pivots keep it balanced even with duplicate vectors."""
    squared_norms = (points * points).sum(axis=1)
    augmented = np.column_stack([points, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[Page | None] = []

    def distances(members: np.ndarray, origin: np.ndarray) -> np.ndarray:
        return np.linalg.norm(augmented[members] - origin, axis=1)

    def split(members: np.ndarray, num_parts: int) -> list[np.ndarray]:
        if num_parts < 2 or len(members) <= leaf_rows:
            return [members]
        pivot_a = augmented[members[distances(members, augmented[members[0]]).argmax()]]
        pivot_b = augmented[members[distances(members, pivot_a).argmax()]]
        halves = np.array_split(
            members[
                np.argsort(augmented[members] @ (pivot_a - pivot_b), kind="stable")
            ],
            2,
        )
        return [group for half in halves for group in split(half, num_parts // 2)]

    def add_page(members: np.ndarray, parent: int | None) -> int:
        page_id = len(pages)
        pages.append(None)
        is_leaf = parent is not None and len(members) <= leaf_rows
        if is_leaf:
            entries = members
            targets = ids[members]
            radii = np.zeros(len(members))
        else:
            groups = split(members, 1 if parent is None else max(fan_out, 2))
            entries = np.array(
                [
                    group[distances(group, augmented[group].mean(axis=0)).argmin()]
                    for group in groups
                ]
            )
            subtrees = list(zip(groups, entries, strict=True))
            radii = np.array(
                [
                    distances(group, augmented[router]).max()
                    for group, router in subtrees
                ]
            )
            targets = np.array([add_page(group, router) for group, router in subtrees])
        parent_distances = (
            np.zeros(1) if parent is None else distances(entries, augmented[parent])
        )
        pages[page_id] = Page(
            is_leaf, targets, points[entries], radii, parent_distances
        )
        return page_id

    add_page(np.arange(len(ids)), None)
    return MTree(pages, float(squared_norms.max()))


def search(
    tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top `k` ids and scores for each query, and the number of inner products computed.

    All queries share one priority queue of pages, ordered by the minimum distance lower bound across queries. A query
    visits a page only if the page could still beat or tie its k-th best score.
    """
    best_ids = np.zeros((len(queries), k), np.int64)
    best_scores = np.full((len(queries), k), _NO_SCORE)
    norm_terms = (queries * queries).sum(axis=1) + tree.longest
    # Widen the bounds to allow for floating-point error in distances. Scores are exact.
    tolerance = 1e-6 * np.sqrt(norm_terms)
    # Matrix multiplication is much faster with doubles, and is exact as long as every sum stays below 2**53.
    query_matrix = queries.astype(float) if norm_terms.max() < 2.0**53 else queries
    zeros = np.zeros(len(queries))
    queue = [(0.0, 0, np.arange(len(queries)), zeros, zeros)]
    num_products = 0
    while queue:
        _, page_id, active, parent_dist, lower_bound = heapq.heappop(queue)
        page = tree.pages[page_id]
        kth_scores = np.where(
            best_scores[active, -1] == _NO_SCORE, -np.inf, best_scores[active, -1]
        )
        search_radii = (
            np.sqrt(np.maximum(norm_terms[active] - 2 * kth_scores, 0))
            + tolerance[active]
        )
        # Prune entries using the stored distances and the triangle inequality before computing any inner products.
        candidate_mask = (
            np.abs(parent_dist[:, None] - page.parent_distances) - page.radii
            <= search_radii[:, None]
        )
        candidate_mask &= (lower_bound <= search_radii)[:, None]
        query_mask = candidate_mask.any(axis=1)
        entry_mask = candidate_mask.any(axis=0)
        active = active[query_mask]
        search_radii = search_radii[query_mask]
        targets = page.targets[entry_mask]
        scores = (
            query_matrix[active] @ page.points[entry_mask].T.astype(query_matrix.dtype)
        ).astype(np.int64)
        num_products += scores.size
        if page.is_leaf:
            scores[query_ids[active, None] == targets] = _NO_SCORE
            _update_top_k(best_ids, best_scores, active, targets, scores)
            continue
        router_dists = np.sqrt(np.maximum(norm_terms[active, None] - 2.0 * scores, 0))
        for child, router_dist, radius in zip(
            targets.tolist(), router_dists.T, page.radii[entry_mask], strict=True
        ):
            lower_bound = router_dist - radius
            if (in_range := lower_bound <= search_radii).any():
                heapq.heappush(
                    queue,
                    (
                        lower_bound[in_range].min(),
                        child,
                        active[in_range],
                        router_dist[in_range],
                        lower_bound[in_range],
                    ),
                )
    return best_ids, best_scores, num_products


def _update_top_k(
    best_ids: np.ndarray,
    best_scores: np.ndarray,
    active: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    needs_update = (scores >= best_scores[active, -1:]).any(axis=1)
    active = active[needs_update]
    scores = scores[needs_update]
    all_ids = np.hstack([best_ids[active], np.broadcast_to(ids, scores.shape)])
    all_scores = np.hstack([best_scores[active], scores])
    order = np.lexsort((all_ids, -all_scores))[:, : best_ids.shape[1]]
    best_ids[active], best_scores[active] = (
        np.take_along_axis(array, order, 1) for array in (all_ids, all_scores)
    )


def _hash_bucket(num_buckets: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets)).cast("int")


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _serialize_tree(dimensions: pa.Scalar, shard: pa.Scalar, tree: MTree) -> pa.Table:
    num_pages = len(tree.pages)
    return pa.table(
        {
            "dimensions": pa.repeat(dimensions, num_pages),
            "shard": pa.repeat(shard, num_pages),
            "page": np.arange(num_pages, dtype=np.int32),
            "longest": np.full(num_pages, tree.longest),
            "is_leaf": [page.is_leaf for page in tree.pages],
            "targets": [page.targets for page in tree.pages],
            "points": [page.points.ravel() for page in tree.pages],
            "radii": [page.radii for page in tree.pages],
            "parent_distances": [page.parent_distances for page in tree.pages],
        }
    )


def _deserialize_tree(table: pa.Table) -> MTree:
    table, pages = table.sort_by("page"), []
    for row, is_leaf in enumerate(table["is_leaf"].to_pylist()):
        targets, points, radii, parent_distances = (
            table[name][row].values.to_numpy()
            for name in ("targets", "points", "radii", "parent_distances")
        )
        points = points.reshape(len(targets), len(points) // len(targets))
        pages.append(Page(is_leaf, targets, points, radii, parent_distances))
    return MTree(pages, table["longest"][0].as_py())
