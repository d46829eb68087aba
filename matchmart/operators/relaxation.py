"""Distributed solver for systems with one equation per node of a graph too large for a single task.

Nodes are partitioned into blocks of bounded size. In each iteration Spark sums the contributions to every node
from other blocks, and each task solves its own block exactly with those sums held fixed (block Jacobi). Most
edges are within a block, and each iteration starts from the best linear combination of recent solutions
(Anderson acceleration; Anderson, "Iterative procedures for nonlinear integral equations", 1965), so the solver
converges in a few dozen iterations where node-by-node updates would take hundreds.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from matchmart.session import register_module_by_value
from matchmart.storage.scratch import discard, materialize

register_module_by_value(__name__)

TOLERANCE = 1e-9
MAX_ITERATIONS = 300
ACCELERATION_HISTORY_SIZE = 12


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit, rather than returning an unconverged result."""


@dataclass(frozen=True)
class BlockLinks:
    """Weighted edges within a block, with endpoints given as row indices of the block's nodes."""

    node: np.ndarray
    other: np.ndarray
    weight: np.ndarray

    def gather(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each node's neighbour values."""
        return np.bincount(self.node, self.weight * values[self.other], len(values))


BlockSolver = Callable[[pd.DataFrame, BlockLinks], np.ndarray]


def solve_in_blocks(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    solve_block: BlockSolver,
    influence: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Return `nodes_df` with the initial `value` replaced by the solution.

    `nodes_df` has a unique `node` and its `block`; `edges_df` has `node`, `other` and `weight`. `solve_block`
    returns the values for one block's rows of `nodes_df`. Those rows have an extra `outside` column with the
    weighted sum of `influence` applied to the values of their neighbours in other blocks.
    """
    indexed_df = materialize(
        nodes_df.withColumn("number", F.monotonically_increasing_id())
    )
    if indexed_df.isEmpty():
        return nodes_df
    endpoints_df = indexed_df.select("node", "number", "block")
    indexed_edges_df = edges_df.join(endpoints_df, "node").join(
        endpoints_df.toDF("other", "other_number", "other_block"), "other"
    )
    indexed_edges_df = materialize(indexed_edges_df.drop("node", "other"))
    state_df, checkpoint_df, gram_matrix = indexed_df, indexed_df, np.empty((0, 0))
    for iteration in range(MAX_ITERATIONS):
        history = range(
            max(0, iteration + 1 - ACCELERATION_HISTORY_SIZE), iteration + 1
        )
        solution_cols, residual_cols = [f"solved_{i}" for i in history], [
            f"step_{i}" for i in history
        ]
        solved_df = _run_block_iteration(
            state_df, indexed_edges_df, solve_block, influence
        )
        solved_df = materialize(
            solved_df.selectExpr(
                "*",
                f"solved AS {solution_cols[-1]}",
                f"solved - value AS {residual_cols[-1]}",
            )
        )
        discard(checkpoint_df)
        # The pairwise dot products of the residuals determine the mixing weights.
        dot_product_exprs = [
            f"sum({name} * {residual_cols[-1]})" for name in residual_cols
        ]
        max_residual, *dot_products = solved_df.selectExpr(
            f"max(abs({residual_cols[-1]}))", *dot_product_exprs
        ).first()
        if max_residual < TOLERANCE:
            discard(indexed_edges_df)
            return solved_df.withColumn("value", F.col("solved")).select(
                *nodes_df.columns
            )
        gram_matrix = np.pad(gram_matrix, (0, 1))[
            -len(residual_cols) :, -len(residual_cols) :
        ]
        gram_matrix[-1] = gram_matrix[:, -1] = dot_products
        mixing_expr = " + ".join(
            f"{weight!r}D * {name}"
            for name, weight in zip(
                solution_cols, _compute_mixing_weights(gram_matrix), strict=True
            )
        )
        state_df = solved_df.withColumn("value", F.expr(mixing_expr)).selectExpr(
            *indexed_df.columns, *solution_cols, *residual_cols
        )
        checkpoint_df = solved_df
    raise ConvergenceError(
        f"values still move by {max_residual:.1e} after {MAX_ITERATIONS} sweeps"
    )


def _run_block_iteration(
    state_df: DataFrame,
    edges_df: DataFrame,
    solve_block: BlockSolver,
    influence: Callable[[str], Column],
) -> DataFrame:
    """Add a `solved` column with each block's solution, holding the values of the other blocks fixed."""

    def solve(block_pdf: pd.DataFrame, edges_pdf: pd.DataFrame) -> pd.DataFrame:
        node_idx, other_idx = map(
            pd.Index(block_pdf["number"]).get_indexer,
            (edges_pdf["number"], edges_pdf["other_number"]),
        )
        weights = edges_pdf["weight"].to_numpy(float)
        is_internal = other_idx >= 0
        external_sums = np.bincount(
            node_idx[~is_internal], weights[~is_internal], len(block_pdf)
        )
        internal_edges = BlockLinks(
            node_idx[is_internal], other_idx[is_internal], weights[is_internal]
        )
        return block_pdf.assign(
            solved=solve_block(block_pdf.assign(outside=external_sums), internal_edges)
        )

    # Pre-aggregate each node's contributions from other blocks into one edge with the sentinel source -1.
    is_internal = F.col("block") == F.col("other_block")
    external_sums_df = (
        edges_df.where(~is_internal)
        .join(
            state_df.select(F.col("number").alias("other_number"), "value"),
            "other_number",
        )
        .groupBy("block", "number", F.lit(-1).alias("nowhere"))
        .agg(F.sum(F.col("weight") * influence("value")))
    )
    # Both cogroup inputs derive from the nodes. Re-alias the columns so that `block` is not ambiguous to Spark.
    edge_cols = ["block", "number", "other_number", "weight"]
    incoming_edges_df = (
        edges_df.where(is_internal)
        .select(*edge_cols)
        .union(external_sums_df)
        .toDF(*edge_cols)
    )
    schema = StructType([*state_df.schema, StructField("solved", DoubleType())])
    return (
        state_df.groupBy("block")
        .cogroup(incoming_edges_df.groupBy("block"))
        .applyInPandas(solve, schema)
    )


def _compute_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the combined residuals."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(cosines, scale)
    return (weights / weights.sum()).tolist()


def conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    rhs: np.ndarray,
    rtol: float,
) -> np.ndarray:
    """Solve `matvec(x) == rhs` within a block, until the residual norm falls to `rtol` times its initial value.

    `matvec` must be symmetric positive definite with the given `diagonal`, which is used as the preconditioner.
    """
    solution, residual = np.zeros(len(rhs)), rhs
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > initial_norm_sq * rtol**2:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
