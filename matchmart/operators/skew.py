"""Hot key detection and skew-aware partitioning."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.session import max_group_rows, shuffle_partitions, task_rows
from matchmart.storage.scratch import is_small, materialize

# Expected sample size for a group at the size limit, enough to estimate its size to within about 3%.
SAMPLED_ROWS_AT_LIMIT = 1000


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether any key exceeds the row limit for a single task.

    Group sizes are estimated from a sample. The answer affects only the execution strategy, not the result.
    """
    return (
        not _estimate_group_sizes(df, keys)
        .filter(F.col("_rows") > max_group_rows(df.sparkSession))
        .isEmpty()
    )


def _estimate_group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    fraction = min(SAMPLED_ROWS_AT_LIMIT / max_group_rows(df.sparkSession), 1.0)
    return (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("_rows"))
    )


def repartition_by_row_count(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` for a memory-intensive step, scaling the partition count with the row count.

    Spark sizes tasks by compressed bytes, a poor estimate for a hash table of narrow rows. Input with a hot key
    is returned unchanged, because adaptive query execution (AQE) can split that key only in a shuffle it plans itself.
    """
    if is_small(df):
        return df
    spark = df.sparkSession
    total_rows, largest_group_rows = (
        _estimate_group_sizes(df, keys).agg(F.sum("_rows"), F.max("_rows")).first()
    )
    if not total_rows or largest_group_rows > max_group_rows(spark):
        return df
    return df.repartition(
        max(math.ceil(total_rows / task_rows(spark)), shuffle_partitions(spark)), *keys
    )


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Colocate rows with equal keys so that partial aggregation can combine them.

    Adaptive query execution splits oversized partitions, but not if a downstream step could rely on the
    partitioning. Rows are therefore rebalanced by a hash of the keys rather than by the keys themselves.
    """
    return (
        df.withColumn("_gathered", F.xxhash64(*keys))
        .hint("rebalance", "_gathered")
        .drop("_gathered")
    )


def on_both_sides(df: DataFrame) -> DataFrame:
    """Duplicate each row with `is_left` set to true and false, for a tiled self-join."""
    return df.withColumn("is_left", F.explode(F.lit([True, False])))


def assign_comparison_tiles(
    df: DataFrame, keys: Sequence[str], is_left_col: str, id_col: str, side_rows: int
) -> DataFrame:
    """Salt each key so that comparisons between its left and right rows are spread across tasks.

    Each side of a key is hashed on `id_col` into buckets of about `side_rows` rows, and each row is replicated
    for every bucket on the other side. Any left and right row with the same key then share exactly one `tile`.
    """
    side_filters = {
        "_left_strips": F.col(is_left_col),
        "_right_strips": ~F.col(is_left_col),
    }
    bucket_counts = [
        F.ceil(F.count_if(condition) / side_rows).alias(name)
        for name, condition in side_filters.items()
    ]
    hot_keys_df = materialize(
        df.groupBy(*keys).agg(*bucket_counts).filter(F.greatest(*side_filters) > 1)
    )
    left_buckets, right_buckets = (F.coalesce(name, F.lit(1)) for name in side_filters)
    left_salt, right_salt = (
        F.pmod(F.xxhash64(id_col), count) for count in (left_buckets, right_buckets)
    )
    tile_ids = F.when(
        F.col(is_left_col),
        F.sequence(left_salt * right_buckets, (left_salt + 1) * right_buckets - 1),
    ).otherwise(F.sequence(right_salt, left_buckets * right_buckets - 1, right_buckets))
    candidates_df = df.join(hot_keys_df, list(keys), "left").filter(
        left_buckets * right_buckets > 0
    )
    return candidates_df.withColumn("tile", F.explode(tile_ids)).drop(*side_filters)
