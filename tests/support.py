"""Helpers for comparing Spark results with SQL results and hand-written expected rows."""

import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter

from matchmart import plain_sql
from matchmart.storage.files import Folder
from tests.made_up import SCHEMAS


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def execute_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run fully expanded SQL over an input directory in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Return the rows of a query, which may select from the named statements in `plain_sql`."""
    return execute_sql(data_dir, plain_sql.expand_sql(sql))[1]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=0, abs_tol=tolerance)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-12
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by up to `tolerance`."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(left, right, tolerance) for left, right in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named `plain_sql` statement."""
    columns, expected = execute_sql(data_dir, plain_sql.statement(name))
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recording_writes() -> Iterator[list[tuple[str, list[str], int]]]:
    """Record the physical plan, columns and row count of every Parquet write inside the block."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_parquet(writer, path)
        df = writer._df
        row_count = df.sparkSession.read.schema(df.schema).parquet(path).count()
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        writes.append((plan, df.columns, row_count))

    with patch.object(DataFrameWriter, "parquet", write_and_record):
        yield writes


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at(table: str) -> Iterator[None]:
    """Simulate a crash after this table's data files are written but before the new version is committed."""
    original_write_new = Folder.write_new

    def crash_or_write(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}/versions"):
            raise SimulatedCrash(table)
        original_write_new(folder, name, text)

    with patch.object(Folder, "write_new", crash_or_write):
        yield
