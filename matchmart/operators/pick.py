"""Deduplicate to one row per key by sort order, like SQL's DISTINCT ON.

Rows are selected by aggregation, so each task shuffles only one candidate per key, even for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], nulls_high: bool = False
) -> DataFrame:
    """Return the greatest row per key, ordering by the `by` columns and breaking ties on the remaining columns.

    Nulls in the `by` columns sort lowest, or highest if `nulls_high` is set.
    """
    return _select_extreme_per_key(rows, keys, by, nulls_high, F.max)


def least_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str], nulls_high: bool = False
) -> DataFrame:
    """Return the least row per key, using the same ordering as `greatest_per_key`."""
    return _select_extreme_per_key(rows, keys, by, nulls_high, F.min)


def _select_extreme_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    nulls_high: bool,
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_fields: list[Column | str] = []
    for name in by:
        sort_fields += (
            [F.isnull(name).alias(f"_no_{name}"), name] if nulls_high else [name]
        )
    sort_fields += [name for name in rows.columns if name not in (*keys, *by)]
    selected_df = rows.groupBy(*keys).agg(
        agg_fn(F.struct(*sort_fields)).alias("_picked")
    )
    return selected_df.select(*keys, "_picked.*").select(*rows.columns)
