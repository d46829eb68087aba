"""Dry runs of the batch jobs. Each runs in a temporary warehouse and reports on what it wrote."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.marts.catalog import REPORT_INPUTS
from matchmart.operators.profile import profile_tables
from matchmart.operators.reshape import union_with_source_label
from matchmart.plans import appends, full_refresh, merges, sync
from matchmart.plans.backfill import backfill_windows
from matchmart.plans.inventory import describe_catalog
from matchmart.plans.standings import StoredStandings, diff_standings
from matchmart.sources.deliveries import get_latest_match_rows
from matchmart.sources.pull import DEFAULT_WINDOWS, RecordedFetcher
from matchmart.sources.tables import (
    import_raw,
    read_deliveries,
    read_raw,
    read_responses,
    read_warehouse_raw,
    under_input_names,
)
from matchmart.storage.scratch import materialize, create_scratch_folder
from matchmart.storage.warehouse import Warehouse


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched documents into raw tables and return a profile of every populated column."""
    warehouse = Warehouse.temporary(spark)
    full_refresh.extract_load(read_responses(spark, data_dir), warehouse)
    return profile_tables(warehouse.raw.read_all()).filter(F.col("filled") > 0)


def transform_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four fact and three dimension tables and return a profile of every column."""
    warehouse = Warehouse.temporary(spark)
    full_refresh.transform(read_raw(spark, data_dir), warehouse)
    return profile_tables(warehouse.marts.read_all())


def analytics_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four CSV reports from stored marts and return the fields read back from the files."""
    warehouse = Warehouse.temporary(spark)
    output_dir = create_scratch_folder(spark) / "reports"
    full_refresh.build_missing_marts(
        read_raw(spark, data_dir), warehouse, wanted=REPORT_INPUTS
    )
    full_refresh.write_reports(warehouse, output_dir.path)
    return full_refresh.read_reports(output_dir)


def feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from fetched documents to CSV reports and return the fields read back from the files."""
    output_dir = create_scratch_folder(spark) / "reports"
    full_refresh.run_pipeline(
        read_responses(spark, data_dir), Warehouse.temporary(spark), output_dir.path
    )
    return full_refresh.read_reports(output_dir)


def load_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new matches to each raw table and return each incoming match's row counts before and after."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir)
    before = warehouse.raw.read_all()
    incoming = appends.raw_rows(read_deliveries(spark, data_dir))
    appends.append_new_matches(incoming, warehouse)
    return appends.describe_append(
        *map(under_input_names, (before, incoming, warehouse.raw.read_all()))
    )


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each response atomically into a table with column length limits and return its load status."""
    warehouse = Warehouse.temporary(spark)
    return appends.load_whole_batches(read_responses(spark, data_dir), warehouse)


def upsert_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer match versions into the matches table and return it with each row's merge action."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    return merges.upsert_matches(read_deliveries(spark, data_dir), warehouse)


def replace_match_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the goals of every redelivered match, deleting retracted goals, and return the table."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "goalscorer")
    return merges.replace_match_goals(read_deliveries(spark, data_dir), warehouse)


def refresh_league_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the refetched league seasons and return row counts per league season."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    return merges.refresh_league_seasons(read_responses(spark, data_dir), warehouse)


def merge_dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored player dimension from new documents and return it with each row's merge action."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir)
    return merges.merge_players(read_deliveries(spark, data_dir), warehouse)


def refresh_changed_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge match updates into the stored standings and return the teams whose standing changed."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    stored = StoredStandings(warehouse)
    before = stored.standings.read()
    stored.merge(materialize(get_latest_match_rows(read_deliveries(spark, data_dir))))
    return diff_standings(before, stored.standings.read())


def sync_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate newer match versions to the raw tables and marts, and return the changes in each mart."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir)
    full_refresh.transform(read_warehouse_raw(warehouse), warehouse)
    before = warehouse.marts.read_all()
    sync.sync(read_deliveries(spark, data_dir), warehouse)
    return sync.describe_sync(before, warehouse.marts.read_all())


def paged_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the matches of each league window whose pages were all fetched and return counts for every window."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    responses = read_responses(spark, data_dir)
    return backfill_windows(
        responses.select("league_id"),
        DEFAULT_WINDOWS,
        RecordedFetcher(responses),
        warehouse,
    )


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, append and rebuild, and return the state of each SQL catalog table after each stage."""
    # A dry run must not repoint table names that others use in a shared metastore.
    is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    warehouse = Warehouse.temporary(
        spark, catalog_prefix="" if is_in_memory else "dry_run_"
    )
    warehouse.publish()
    full_refresh.transform(
        read_warehouse_raw(import_raw(warehouse, data_dir)), warehouse
    )
    snapshots = {1: describe_catalog(warehouse)}
    appends.append_new_matches(
        appends.raw_rows(read_deliveries(spark, data_dir)), warehouse
    )
    snapshots[2] = describe_catalog(warehouse)
    full_refresh.transform(read_warehouse_raw(warehouse), warehouse)
    snapshots[3] = describe_catalog(warehouse)
    return union_with_source_label(snapshots, "stage_no")
