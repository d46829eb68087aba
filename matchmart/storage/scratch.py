"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from matchmart.session import (
    default_setting,
    is_local,
    configure_session,
    small_input_bytes,
)
from matchmart.storage.files import Folder, OwnFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()
_union_inputs: WeakKeyDictionary[DataFrame, tuple[DataFrame, ...]] = WeakKeyDictionary()
_current_scope: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchmart-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    folder = OwnFolder(Folder(spark, _shared_root(spark)), "matchmart")
    folder.remove_at_exit()
    _current_scope.get([]).append(folder)
    return folder


@dataclass(frozen=True)
class ScratchScope:
    _folders: list[OwnFolder]
    _outer_folders: list[OwnFolder]

    def keep(self, materialized_df: DataFrame) -> DataFrame:
        """Transfer a materialized DataFrame to the enclosing scope so that it outlives this one."""
        self._folders.remove(_materialized_folders[materialized_df])
        self._outer_folders.append(_materialized_folders[materialized_df])
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the scratch directories created inside the block on exit. Intended for long-running applications.

    DataFrames built inside the block must not be used after it exits, unless retained with `ScratchScope.keep`.
    """
    folders: list[OwnFolder] = []
    scope = ScratchScope(folders, _current_scope.get([]))
    token = _current_scope.set(folders)
    try:
        yield scope
    finally:
        _current_scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write `df` to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of `checkpoint()` so that downstream steps get column pruning and accurate
    size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = configure_session(df.sparkSession)
    folder = create_scratch_folder(spark)
    with default_setting(spark, SHUFFLE_CLEANUP_ENABLED, "true"):
        df.write.mode("append").parquet(folder.path)
    materialized_df = spark.read.schema(df.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def union_materialized(*materialized_dfs: DataFrame, where: Column) -> DataFrame:
    """Union materialized DataFrames and filter by `where`. Discarding the result discards all of its inputs."""
    union_df = reduce(lambda acc, df: acc.unionByName(df), materialized_dfs).filter(
        where
    )
    _union_inputs[union_df] = materialized_dfs
    return union_df


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete the files behind materialized DataFrames that will not be read again."""
    for df in materialized_dfs:
        for input_df in _union_inputs.pop(df, (df,)):
            _materialized_folders.pop(input_df).remove()


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is within the small-input limit. An unknown size counts as large."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaf_nodes.apply(index).stats().sizeInBytes()))
        for index in range(leaf_nodes.size())
    )
    return sum(sizes) <= small_input_bytes(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` if its input is large, to prepare it for reuse or for a join with a skewed table.

    This avoids recomputation and lets adaptive query execution split a skewed join key, which it
    cannot do when joining against the output of an aggregation.
    """
    return df if df in _materialized_folders or is_small(df) else materialize(df)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition small input across all cores before expensive per-row work. Large input already has enough splits."""
    if df.isStreaming or not is_small(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
