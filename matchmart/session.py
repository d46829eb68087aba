"""Spark session setup and job configuration."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.matchmart.maxGroupRows"
SMALL_INPUT_BYTES = "spark.matchmart.smallInputBytes"
TASK_ROWS = "spark.matchmart.taskRows"

# The jobs rely on these, so `configure_session` also applies them to externally created sessions.
RUNTIME_SETTINGS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Keep Arrow batches of long strings small relative to Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4MB",
    # Duplicate object keys are valid JSON; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.executorEnv.LC_ALL": "C.UTF-8",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of matches, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session for the jobs. Master and resources come from `settings` or from spark-submit."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("matchmart")
        .config(map=merged_settings)
        .getOrCreate()
    )
    if is_local(spark):
        # Streaming keeps a state store per shuffle partition, and the default of 200 is far too many for one machine.
        _set_conf_defaults(
            spark,
            {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply `RUNTIME_SETTINGS` without overriding values already set on the session."""
    _set_conf_defaults(spark, RUNTIME_SETTINGS)
    return spark


def _set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a setting within the context, unless it is already set."""
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may process. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "1000000"))


def task_rows(spark: SparkSession) -> int:
    """Return the target row count for a task that must hold all its rows in memory."""
    return int(spark.conf.get(TASK_ROWS, "400000"))


def small_input_bytes(spark: SparkSession) -> int:
    """Return the input size up to which recomputing a result is cheaper than materializing or measuring it."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(8 * 1024 * 1024)))


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
