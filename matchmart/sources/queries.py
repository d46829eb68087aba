"""Queries over the feed data in an input folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from matchmart.operators import nested
from matchmart.operators.reshape import union_with_source_label
from matchmart.schemas import prune_document_schema
from matchmart.sources import coverage, landing, responses, shapes
from matchmart.sources.pull import (
    ALL_DATES,
    DateWindow,
    PullResult,
    RecordedFetcher,
    pull,
)
from matchmart.sources.tables import read_deliveries, read_responses
from matchmart.storage.scratch import create_scratch_folder
from matchmart.storage.warehouse import Warehouse


def _replay_pull(
    spark: SparkSession,
    data_dir: str,
    leagues: DataFrame | None,
    windows: Sequence[DateWindow],
    *fields: str
) -> PullResult:
    """Replay a pull from the responses recorded in `data_dir`. If `leagues` is None, request all recorded leagues."""
    recorded_responses = read_responses(spark, data_dir)
    requested_leagues = recorded_responses if leagues is None else leagues
    return pull(
        requested_leagues,
        windows,
        RecordedFetcher(recorded_responses),
        prune_document_schema(*fields),
    )


def windowed_pull(
    spark: SparkSession,
    data_dir: str,
    leagues: DataFrame | None = None,
    windows: Sequence[DateWindow] = (ALL_DATES,),
) -> DataFrame:
    """Return the documents of each request's first successful response, and log requests that never succeed."""
    result = _replay_pull(
        spark, data_dir, leagues, windows, "match_id", "match_date", "match_status"
    )
    Warehouse.temporary(spark).logs.table("failed_requests").overwrite(result.failures)
    return result.documents.select("*", "document.*").drop("document")


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that never succeeded, with their window and the result of the last attempt."""
    return _replay_pull(spark, data_dir, None, [ALL_DATES], "match_id").failures


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the log of all pull attempts, with access keys redacted."""
    log = Warehouse.temporary(spark).logs.table("requests")
    log.append(responses.request_log(read_responses(spark, data_dir)))
    return log.read()


def pull_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date windows that must be backfilled to complete each league's season."""
    return coverage.find_coverage_gaps(read_responses(spark, data_dir))


def landing_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the response bodies as files, summarize their documents and quarantine corrupt bodies."""
    landing_dir = create_scratch_folder(spark).path
    landing.land_bodies(read_responses(spark, data_dir), landing_dir)
    quarantine = Warehouse.temporary(spark).quarantine.table("landed_bodies")
    return landing.scan_landed(landing.read_landed(spark, landing_dir), quarantine)


def schema_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every key path and type in the feed, flagging those that are absent from the first document."""
    return shapes.schema_paths(read_responses(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, by month, how the documents drift from the schema that the marts expect."""
    return shapes.schema_drift(read_responses(spark, data_dir))


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the delivered documents to string columns, dropping arrays and converting blanks to null."""
    return nested.flatten(
        read_deliveries(spark, data_dir).drop("fetched_at", "received_at"),
        ["delivery_id"],
    )


def split_lineup_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the six lineup arrays into one row per element, with its parent key and child table name."""
    documents = read_deliveries(spark, data_dir).select(
        "delivery_id", "match_id", "lineup"
    )
    tables = {
        leaf.name: nested.explode_array_field(
            documents, leaf, "match_id", ["delivery_id"]
        )
        for leaf in nested.get_array_leaves(documents.schema)
    }
    return union_with_source_label(tables, "table_name").withColumnRenamed(
        nested.ELEMENT_INDEX_COLUMN, "element_no"
    )
