"""Helpers for unioning DataFrames and exploding one row into several in a single scan."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Fields = Mapping[str, Column | str]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], label_col: str
) -> DataFrame:
    """Apply `union_all`, with each DataFrame's key in a leading column named by `label_col`."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def record(fields: Fields) -> Column:
    """Build a struct from the given fields. String values are treated as column names."""
    columns = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in fields.items()
    }
    return F.struct(*[column.alias(name) for name, column in columns.items()])


def explode_alternatives(*alternatives: Fields) -> Column:
    """Emit one row per alternative, with its fields as columns. For use in `select`."""
    return F.inline(F.array(*map(record, alternatives)))


def explode_sides(get_side_fields: Callable[[str, str], Fields]) -> Column:
    """Emit two rows per match, one from each team's perspective. For use in `select`.

    `get_side_fields(side, opponent)` returns the columns for one side, where `side` and `opponent` are "home"
    and "away" or vice versa. An `is_home` column is added.
    """
    return explode_alternatives(
        {"is_home": F.lit(True), **get_side_fields("home", "away")},
        {"is_home": F.lit(False), **get_side_fields("away", "home")},
    )


def evaluate_once(fields: Fields) -> Column:
    """Project the fields as columns, evaluating each exactly once per row. For use in `select`.

    Predicate pushdown inlines a regular column's expression into every filter on it, which multiplies the cost
    of parsing. The optimizer does not push filters through a generator, so the fields are emitted by one.
    """
    return explode_alternatives(fields)
