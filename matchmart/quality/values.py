"""Length and type validation for individual raw values."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT, extract_stoppage_time
from matchmart.operators.reshape import record, union_with_source_label
from matchmart.schemas import GOAL_FIELDS, TEXT_WIDTH
from matchmart.sources.tables import Tables

# Columns that at least one mart parses as 32-bit integers. All other numeric columns allow 64 bits.
INT32_COLUMNS = {
    "country_id",
    "match_hometeam_id",
    "match_awayteam_id",
    "lineup_number",
    "lineup_position",
}


def _is_unparseable(column: str, is_goal: bool) -> Column | None:
    """Return a predicate for whether the marts fail to parse a non-null value, or None for free-text columns."""
    if column == "match_date":
        return LENIENT.date(column).isNull()
    if column == "match_time":
        return LENIENT.time(column).isNull()
    if column in INT32_COLUMNS:
        return LENIENT.integer(column).isNull()
    if column in ("match_round", "player_key") or column.endswith(("_id", "_score")):
        return LENIENT.long(column).isNull()
    if is_goal and column == "time":
        has_invalid_stoppage = (
            extract_stoppage_time(column).isNotNull()
            & LENIENT.stoppage(column).isNull()
        )
        return LENIENT.minute(column).isNull() | has_invalid_stoppage
    return None


@cache
def _build_column_checks(
    column: str, is_goal: bool, width: int
) -> list[tuple[Column, Column]]:
    """Return a (failure condition, violation details) pair for each check that applies to the column."""
    conditions = {"too_long": F.length(column) > width}
    if (is_unparseable := _is_unparseable(column, is_goal)) is not None:
        conditions["unreadable"] = F.isnotnull(column) & is_unparseable
    return [
        (
            condition,
            record(
                {
                    "column_name": F.lit(column),
                    "problem": F.lit(problem),
                    "value": column,
                }
            ),
        )
        for problem, condition in conditions.items()
    ]


def find_invalid_rows(raw: Tables, width: int = TEXT_WIDTH) -> DataFrame:
    """Return the raw rows that would fail a load with column length limits or a strict mart build.

    Each output row has the `table_name`, the full `row` as JSON, and its `problems` by column.
    """

    def validate_table(df: DataFrame) -> DataFrame:
        is_goal = set(GOAL_FIELDS) <= set(df.columns)
        checks = [
            check
            for column in df.columns
            for check in _build_column_checks(column, is_goal, width)
        ]
        problems = F.array_compact(
            F.array(*[F.when(condition, details) for condition, details in checks])
        )
        is_invalid = reduce(or_, [condition for condition, _ in checks])
        return df.filter(is_invalid).select(
            F.to_json(F.struct("*")).alias("row"), problems.alias("problems")
        )

    return union_with_source_label(
        {table: validate_table(df) for table, df in raw.items()}, "table_name"
    )


def count_violations(invalid_rows: DataFrame) -> DataFrame:
    """Count the rows from `find_invalid_rows` by table, column, problem and value."""
    violations = invalid_rows.select("table_name", F.inline("problems"))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))
