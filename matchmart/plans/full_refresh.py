"""Full refresh pipeline: responses to raw tables, raw tables to marts, marts to CSV reports.

Each step overwrites its previous output, one whole table or file at a time. To recover from an interruption
at any point, rerun the pipeline.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT, STRICT
from matchmart.marts.catalog import MODELS, REPORT_INPUTS, REPORTS
from matchmart.operators.reshape import union_with_source_label
from matchmart.plans.steps import write_concurrently
from matchmart.sources.layout import split_responses
from matchmart.sources.tables import Tables, require_sync_complete, read_warehouse_raw
from matchmart.storage.csv_files import read_csv_fields, write_csv
from matchmart.storage.files import Folder
from matchmart.storage.warehouse import Warehouse


def extract_load(responses_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the raw tables with the documents from valid responses, and quarantine the other responses.

    Tables and columns are inferred from the documents. A table from an earlier load is truncated if the
    documents have no corresponding array.
    """
    tables, rejected_df = split_responses(responses_df)
    warehouse.quarantine.table("responses").overwrite(rejected_df)
    write_concurrently(
        warehouse.spark,
        "raw table",
        tables,
        lambda name: warehouse.raw.table(name).overwrite(tables[name]),
    )
    for name in set(warehouse.raw.table_names()).difference(tables):
        warehouse.raw.table(name).truncate()


def transform(raw_tables: Tables, warehouse: Warehouse, strict: bool = False) -> None:
    """Drop the mart schema and rebuild all marts. If `strict`, an unparseable value fails its model."""
    warehouse.marts.recreate()
    build_missing_marts(raw_tables, warehouse, strict)


def build_missing_marts(
    raw_tables: Tables,
    warehouse: Warehouse,
    strict: bool = False,
    wanted: Iterable[str] = MODELS,
) -> list[str]:
    """Build only the marts in `wanted` that are missing or incomplete, and return their names."""
    completed_marts = warehouse.marts.table_names()
    missing_marts = [name for name in wanted if name not in completed_marts]

    def write_mart(name: str) -> None:
        warehouse.marts.table(name).overwrite(
            MODELS[name](raw_tables, STRICT if strict else LENIENT)
        )

    write_concurrently(warehouse.spark, "model", missing_marts, write_mart)
    return missing_marts


def describe_build(warehouse: Warehouse, created_marts: list[str]) -> DataFrame:
    """Return each mart's `row_count` and its `build_action` in the last run (`created` or `kept`)."""

    def describe_mart(name: str) -> DataFrame:
        action = F.lit("created" if name in created_marts else "kept").alias(
            "build_action"
        )
        return (
            warehouse.marts.table(name)
            .read()
            .select(action, F.count("*").alias("row_count"))
        )

    return union_with_source_label(
        {name: describe_mart(name) for name in MODELS}, "table_name"
    )


def write_reports(warehouse: Warehouse, output_dir: str) -> None:
    """Build the four business reports from the stored marts, and write each to a single sorted CSV file."""
    require_sync_complete(warehouse)
    marts = {name: warehouse.marts.table(name).read() for name in REPORT_INPUTS}
    folder = Folder(warehouse.spark, output_dir)

    def write_report(name: str) -> None:
        write_csv(REPORTS[name](marts), folder, f"{name}.csv")

    write_concurrently(warehouse.spark, "report", REPORTS, write_report)


def read_reports(folder: Folder) -> DataFrame:
    """Read the report files in long format, with one row per `report`, record and column."""
    return union_with_source_label(
        {name: read_csv_fields(folder, f"{name}.csv") for name in REPORTS}, "report"
    )


def run_pipeline(
    responses_df: DataFrame, warehouse: Warehouse, output_dir: str, strict: bool = False
) -> None:
    """Run the load, transform and report steps in order, stopping at the first failure."""
    extract_load(responses_df, warehouse)
    transform(read_warehouse_raw(warehouse), warehouse, strict)
    write_reports(warehouse, output_dir)
