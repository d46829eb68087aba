"""Connected components for graphs of any size and diameter.

The graph is contracted until no edges remain. Each iteration co-locates edges by node, runs union-find on
bounded batches, and maps each node to the node with the lowest random priority connected to it in any batch.
Random priorities merge a constant fraction of the nodes per iteration, even along long paths
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The mappings are then
composed in reverse order to label the original nodes.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.operators.reshape import explode_alternatives
from matchmart.operators.skew import gather
from matchmart.session import default_setting, max_group_rows, register_module_by_value
from matchmart.storage.scratch import discard, materialize

register_module_by_value(__name__)


def connected_components(
    edges_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Label the connected components of an undirected edge list with integer endpoint columns `a` and `b`.

    Each combination of the non-null `group_cols` is a separate graph. Returns `group_cols`, `node` and
    `component`, the smallest reachable node ID. Self-loops are ignored.
    """
    edges_df = _normalize_edges(edges_df, group_cols)
    mappings: list[DataFrame] = []
    while not mappings or not edges_df.isEmpty():
        mappings.append(_choose_targets(edges_df, group_cols, seed=len(mappings)))
        contracted_df = _normalize_edges(
            _relabel_edges(edges_df, mappings[-1], group_cols), group_cols
        )
        discard(edges_df)
        edges_df = contracted_df
    discard(edges_df)
    labels_df = mappings.pop()
    for mapping_df in reversed(mappings):
        composed_df = _compose_node_mappings(mapping_df, labels_df, group_cols)
        discard(mapping_df, labels_df)
        labels_df = composed_df
    component_ids_df = materialize(
        labels_df.groupBy(*group_cols, "target").agg(F.min("node").alias("component"))
    )
    return labels_df.join(component_ids_df, [*group_cols, "target"]).select(
        *group_cols, "node", "component"
    )


def _normalize_edges(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    non_loop_edges_df = edges_df.where(F.col("a") != F.col("b"))
    sorted_endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return materialize(
        non_loop_edges_df.select(*group_cols, *sorted_endpoints).distinct()
    )


def _choose_targets(
    edges_df: DataFrame, group_cols: Sequence[str], seed: int
) -> DataFrame:
    """Map each node to its `target`: the lowest-priority node connected to it within any batch of edges."""
    max_rows = max_group_rows(edges_df.sparkSession)

    def merge_batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            _merge_batch(batch, list(group_cols))
            for batch in rebatch_frames(frames, max_rows)
        )

    symmetric_df = edges_df.select(
        *group_cols, explode_alternatives({"a": "a", "b": "b"}, {"a": "b", "b": "a"})
    )
    priorities = {
        f"{endpoint}_priority": F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("a", "b")
    }
    schema = edges_df.withColumnsRenamed({"a": "node", "b": "target"}).schema
    candidates_df = (
        gather(symmetric_df, *group_cols, "a")
        .withColumns(priorities)
        .mapInPandas(merge_batches, schema)
    )
    best_target = F.min_by("target", F.xxhash64("target", F.lit(seed)))
    # Edges are small but expensive to process, so AQE may split skewed partitions but should not coalesce any.
    with default_setting(
        edges_df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return materialize(
            candidates_df.groupBy(*group_cols, "node").agg(best_target.alias("target"))
        )


def rebatch_frames(
    frames: Iterator[pd.DataFrame], max_rows: int
) -> Iterator[pd.DataFrame]:
    """Split and combine a task's pandas DataFrames into batches of up to `max_rows` rows."""
    buffer: list[pd.DataFrame] = []
    for frame in frames:
        for start in range(0, len(frame), max_rows):
            chunk = frame.iloc[start : start + max_rows]
            if sum(map(len, buffer)) + len(chunk) > max_rows:
                yield pd.concat(buffer)
                buffer = []
            buffer.append(chunk)
    if buffer:
        yield pd.concat(buffer)


def _merge_batch(batch: pd.DataFrame, group_cols: list[str]) -> pd.DataFrame:
    endpoints = pd.concat(
        batch[group_cols].assign(node=batch[col], priority=batch[f"{col}_priority"])
        for col in ("a", "b")
    )
    # Index the nodes in priority order so that the smallest index in each component is its target.
    node_indices = (
        endpoints.groupby(["priority", "node", *group_cols]).ngroup().to_numpy()
    )
    nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
    roots = _union_find(len(nodes), *node_indices.reshape(2, -1))
    return nodes[[*group_cols, "node"]].assign(target=nodes["node"].to_numpy()[roots])


def _relabel_edges(
    edges_df: DataFrame, mapping_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = edges_df.join(
            mapping_df.withColumnRenamed("node", endpoint), [*group_cols, endpoint]
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("target", endpoint)
    return edges_df


def _compose_node_mappings(
    mapping_df: DataFrame, next_mapping_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compose two node mappings. A target missing from `next_mapping_df` had no edges left and is unchanged."""
    lookup_df = next_mapping_df.select(
        *group_cols, F.col("node").alias("target"), F.col("target").alias("final")
    )
    joined_df = mapping_df.join(lookup_df, [*group_cols, "target"], "left")
    return materialize(
        joined_df.select(
            *group_cols, "node", F.coalesce("final", "target").alias("target")
        )
    )


def spanning_edges(
    node_ids: np.ndarray, a: np.ndarray, b: np.ndarray
) -> dict[str, np.ndarray]:
    """Reduce the edges between node indices `a` and `b` to at most one per node, preserving connectivity.

    A task that finds a dense subgraph can emit these instead of every edge. The returned edges use `node_ids`.
    """
    roots = _union_find(len(node_ids), a, b)
    is_non_root = roots != np.arange(len(node_ids))
    return {"a": node_ids[roots[is_non_root]], "b": node_ids[is_non_root]}


def _union_find(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's component, given the edge endpoint indices `a` and `b`."""
    roots = np.arange(num_nodes)
    while (is_unmerged := a != b).any():
        a, b = a[is_unmerged], b[is_unmerged]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        a, b = roots[a], roots[b]
    return roots
