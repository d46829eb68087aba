"""Null-safe semi and anti joins for filtering rows by key."""

from weakref import WeakSet

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.storage.scratch import is_small, materialize

_deduplicated_key_dfs: WeakSet[DataFrame] = WeakSet()


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have a match in `keys_df`, joining on all columns of `keys_df`."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that have no match in `keys_df`, joining on all columns of `keys_df`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def semi_join_on_value(
    df: DataFrame, key_expr: Column, keys_df: DataFrame
) -> DataFrame:
    """Return the rows of `df` where `key_expr` matches a value in the single-column `keys_df`."""
    return semi_join(df.withColumn("_value", key_expr), keys_df.toDF("_value")).drop(
        "_value"
    )


def deduplicate_keys(keys_df: DataFrame) -> DataFrame:
    """Deduplicate and materialize a large key set so that its actual size determines whether it is broadcast."""
    if keys_df in _deduplicated_key_dfs or is_small(keys_df):
        return keys_df
    distinct_df = materialize(keys_df.distinct())
    _deduplicated_key_dfs.add(distinct_df)
    return distinct_df


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, join_type: str) -> DataFrame:
    aliased_keys_df = deduplicate_keys(keys_df).toDF(
        *[f"_wanted_{name}" for name in keys_df.columns]
    )
    return df.join(
        aliased_keys_df,
        [F.equal_null(name, f"_wanted_{name}") for name in keys_df.columns],
        join_type,
    )
