"""Skew-resistant window functions over groups of any size.

A standard window sorts each group in one task, which fails when a single league or team holds a large share of
the rows. `OrderedGroups` uses one only after checking the size of the largest group, and with enough partitions
that each task sorts a bounded number of rows. Above the limit it range-partitions the rows into bounded slices,
evaluates the window per slice, and adjusts the result with carry values from neighbouring slices. Both
strategies produce the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from matchmart.operators.skew import has_hot_key, repartition_by_row_count
from matchmart.session import max_group_rows
from matchmart.storage.scratch import is_small, materialize, materialize_if_large

Order = Sequence[Column | str]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into steps that can be evaluated per slice."""

    # Computes the local value within one slice, given the slice's window.
    local: Callable[[WindowSpec], Column]
    # Aggregates a whole slice, given the local value.
    summary: Callable[[Column], Column]
    # Computes the carry from other slices, given the summary and the window over a group's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Computes the final value from the local value and the carry. The carry is null if there is none.
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum `value` up to and including the current row, treating null as 0."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda _: F.sum(value),
        carry=lambda slice_sum, carry_window: F.sum(slice_sum).over(
            _preceding_frame(carry_window)
        ),
        combine=lambda local, carry: F.coalesce(local, F.lit(0))
        + F.coalesce(carry, F.lit(0)),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows that satisfy `condition`, up to and including the current row."""
    return running_sum(condition.cast("int"))


def row_number() -> WindowMeasure:
    """Return the 1-based row number within each group."""
    return replace(
        running_sum(F.lit(1)),
        local=lambda window: F.row_number().over(window).cast("bigint"),
    )


def running_max(value: Column | str) -> WindowMeasure:
    """Return the maximum `value` up to and including the current row."""
    return WindowMeasure(
        local=lambda window: F.max(value).over(_cumulative_frame(window)),
        summary=lambda _: F.max(value),
        carry=lambda slice_max, carry_window: F.max(slice_max).over(
            _preceding_frame(carry_window)
        ),
        combine=F.greatest,
    )


def lag(column: str) -> WindowMeasure:
    """Return the column's value in the previous row, or null for a group's first row."""
    return _offset_measure(column, F.lag, F.max_by)


def lead(column: str) -> WindowMeasure:
    """Return the column's value in the next row, or null for a group's last row."""
    return _offset_measure(column, F.lead, F.min_by)


def _offset_measure(
    column: str, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> WindowMeasure:
    # Wrapping the value in a struct distinguishes a null value from an adjacent row that is in another slice.
    wrapped = F.struct(F.col(column).alias("value"))
    return WindowMeasure(
        local=lambda window: offset_fn(wrapped).over(window),
        summary=lambda _: boundary_fn(wrapped, "_place"),
        carry=lambda boundary_value, carry_window: offset_fn(boundary_value).over(
            carry_window
        ),
        combine=lambda local, carry: F.coalesce(local, carry)["value"],
    )


def collect_preceding(value: Column, count: int) -> WindowMeasure:
    """Collect `value` from up to `count` preceding rows, oldest first. `value` must never be null."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    return WindowMeasure(
        local=lambda window: F.collect_list(value).over(window.rowsBetween(-count, -1)),
        summary=lambda local: F.max_by(F.array_append(local, value), "_place"),
        carry=lambda tail, carry_window: F.flatten(
            F.collect_list(tail).over(carry_window.rowsBetween(-count, -1))
        ),
        combine=lambda local, carry: F.when(carry.isNull(), local).otherwise(
            take_last(F.flatten(F.array(carry, local)))
        ),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, sorted rows. Create with `of`, add measures with `add`, and read the result from `rows`."""

    _frame: DataFrame
    _window: WindowSpec
    _is_sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Order) -> "OrderedGroups":
        """Group by `keys` and sort by `order_by`, which must have no ties. Without keys, all rows form one group."""
        if keys:
            group_window = Window.partitionBy(*keys).orderBy(*order_by)
            if is_small(df):
                return cls(df, group_window, False)
            df = materialize_if_large(df)
            if not has_hot_key(df, keys):
                return cls(repartition_by_row_count(df, *keys), group_window, False)
        return cls(
            _slice(df, keys, order_by),
            Window.partitionBy("_slice").orderBy("_place"),
            True,
        )

    def add(self, **measures: WindowMeasure) -> "OrderedGroups":
        """Add or replace a column for each measure. Measures in later calls can reference these columns."""
        local_cols = {
            _local_column_name(name): measure.local(self._window)
            for name, measure in measures.items()
        }
        df = self._frame.withColumns(local_cols)
        carry_cols = dict.fromkeys(measures, F.lit(None))
        if self._is_sliced:
            df = df.join(_compute_slice_carries(df, measures), "_slice")
            carry_cols = {name: F.col("_carry")[name] for name in measures}
        final_cols = {
            name: measure.combine(F.col(_local_column_name(name)), carry_cols[name])
            for name, measure in measures.items()
        }
        return replace(
            self, _frame=df.withColumns(final_cols).drop("_carry", *local_cols)
        )

    @property
    def rows(self) -> DataFrame:
        return self._frame.drop("_slice", "_place")


def _local_column_name(name: str) -> str:
    return f"_local_{name}"


def _slice(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add a `_place` index that increases in sort order, and split each group into slices of bounded size."""
    # Range boundaries are sampled, so materialize the index before deriving anything from it.
    indexed_df = materialize(
        df.orderBy(*keys, *order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    slice_number = F.expr(f"_place div {max_group_rows(df.sparkSession)}")
    group_key = F.struct(*keys) if keys else F.lit(0)
    return indexed_df.withColumn(
        "_slice", F.struct(group_key.alias("group"), slice_number.alias("number"))
    )


def _compute_slice_carries(
    df: DataFrame, measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Return one row per slice with each measure's carry from the other slices in its group."""
    summaries_df = df.groupBy("_slice").agg(
        *[
            measure.summary(F.col(_local_column_name(name))).alias(name)
            for name, measure in measures.items()
        ]
    )
    carry_window = Window.partitionBy("_slice.group").orderBy("_slice.number")
    carry = F.struct(
        *[
            measure.carry(F.col(name), carry_window).alias(name)
            for name, measure in measures.items()
        ]
    )
    return summaries_df.select("_slice", carry.alias("_carry"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    return OrderedGroups.of(df, keys, order_by).add(**{output_col: row_number()}).rows


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank each group's rows by `score_col` descending; ties share a rank. `id_col` must be unique within a group."""
    is_new_rank = ~F.col(score_col).eqNullSafe(F.col("_score_above"))
    return (
        OrderedGroups.of(df, keys, [F.desc(score_col), id_col])
        .add(_row_no=row_number(), _score_above=lag(score_col))
        .add(**{output_col: running_max(F.when(is_new_rank, F.col("_row_no")))})
        .rows.drop("_row_no", "_score_above")
    )


def with_run_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Number each group's runs of consecutive rows with the same non-null `value_col`, starting at 1.

    On the first row of each run, `changed_from` holds the previous run's value.
    """
    is_run_start = ~F.col(value_col).eqNullSafe(F.col("changed_from"))
    return (
        OrderedGroups.of(df, keys, order_by)
        .add(changed_from=lag(value_col))
        .add(**{output_col: running_count(is_run_start)})
        .rows.withColumn("changed_from", F.when(is_run_start, F.col("changed_from")))
    )
