"""Warehouse-wide summaries of the SQL catalog and of the storage reclaimed by vacuuming."""

from collections import Counter
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.text import quoted
from matchmart.operators.reshape import union_all
from matchmart.storage.reclaim import find_unused, reclaim
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Warehouse


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Query the current `column_count` and `row_count` of every view in the warehouse's catalog schemas."""
    summary_dfs = []
    for schema_name, views in (
        ("raw", warehouse.raw.views),
        ("analytics", warehouse.marts.views),
    ):
        for name in views.names():
            df = warehouse.spark.sql(
                f"SELECT * FROM {quoted(views.schema)}.{quoted(name)}"
            )
            summary_cols = (
                F.lit(schema_name),
                F.lit(name),
                F.lit(len(df.columns)).cast("bigint"),
                F.count("*"),
            )
            summary_dfs.append(
                df.select(*summary_cols).toDF(
                    "schema_name", "table_name", "column_count", "row_count"
                )
            )
    return materialize(union_all(summary_dfs))


def vacuum_and_describe(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Reclaim unused storage, then return metrics for every raw table and mart, including dropped ones."""
    freed_bytes, unused_bytes = Counter(), Counter()
    for entry in reclaim(warehouse, retention):
        freed_bytes[entry.table_name] += entry.size
    for entry in find_unused(warehouse, timedelta(0)):
        unused_bytes[entry.table_name] += entry.size
    summary_dfs = []
    for schema in (warehouse.raw, warehouse.marts):
        current_tables = schema.read_all()
        for name in {
            name
            for i in range(schema.generation())
            for name in schema.started_tables(i + 1)
        }:
            summary_cols = {
                "table_name": F.lit(name),
                "is_dropped": F.lit(name not in current_tables),
                "row_count": F.when(F.lit(name in current_tables), F.count("*")),
                "unused_bytes": F.lit(unused_bytes[name]).cast("bigint"),
                "bytes_freed": F.lit(freed_bytes[name]).cast("bigint"),
            }
            summary_dfs.append(
                current_tables.get(name, warehouse.spark.range(0))
                .select(*summary_cols.values())
                .toDF(*summary_cols)
            )
    return union_all(summary_dfs)
