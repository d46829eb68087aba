"""Exact column statistics for profiling a job's output tables."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchmart.operators.reshape import union_all

# Metadata key for a column's original name, if it had to be renamed for storage.
TRUE_NAME = "true_name"


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `row_count`, `filled` (non-null count) and `distinct_values` per `table_name` and `column_name`.

    Each table is scanned once, and duplicate values are pre-aggregated before the shuffle.
    """
    columns, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        strings_df = df.to(
            StructType([StructField(name, StringType()) for name in df.columns])
        )
        values_df = strings_df.select(
            F.posexplode(F.array("*")).alias("place", "value")
        )
        unpivoted_dfs.append(
            values_df.select(
                (F.col("place") + len(columns)).alias("column_no"), "value"
            )
        )
        for name in (field.metadata.get(TRUE_NAME, field.name) for field in df.schema):
            columns.append(
                {
                    "column_no": len(columns),
                    "table_name": table_name,
                    "column_name": name,
                }
            )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("rows"))
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(F.isnotnull("value"), F.col("rows"))).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
    )
    columns_df = stats_df.sparkSession.createDataFrame(pa.Table.from_pylist(columns))
    return columns_df.join(stats_df, "column_no", "left").drop("column_no").fillna(0)
