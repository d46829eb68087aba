"""Streaming ingestion into the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions import football
from matchmart.operators.nested import split_documents
from matchmart.operators.pick import least_per_key
from matchmart.operators.reshape import union_with_source_label
from matchmart.plans.appends import append_new_keys
from matchmart.plans.steps import write_concurrently
from matchmart.schemas import RAW_TABLE_SCHEMAS
from matchmart.sources.deliveries import ARRIVAL_ORDER, match_rows
from matchmart.sources.layout import PARENT_KEY, PARENT_TABLE
from matchmart.sources.responses import (
    explode_documents,
    sanitize_responses,
    is_good,
    rejected,
    with_documents,
)
from matchmart.storage.warehouse import MicroBatch, Warehouse
from matchmart.streaming.runner import start_stream

LOADED_RESPONSES = "loaded_responses"


def load_responses(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append documents from valid responses to the nine raw tables and quarantine invalid responses.

    Each raw row includes its `response_id`, and the `loaded_responses` log records every processed response.
    """

    def write_batch(parsed_df: DataFrame, batch: MicroBatch) -> None:
        documents_df = explode_documents(parsed_df, "response_id")
        raw_dfs = split_documents(
            documents_df, PARENT_TABLE, PARENT_KEY, ["response_id"], null_elements=False
        )
        writes = {
            name: (warehouse.raw, raw_dfs[name].select(*schema.names, "response_id"))
            for name, schema in RAW_TABLE_SCHEMAS.items()
        }
        writes["responses"] = (warehouse.quarantine, rejected(parsed_df))
        writes[LOADED_RESPONSES] = (
            warehouse.logs,
            parsed_df.select("response_id", is_good().alias("is_good")),
        )

        def write_table(name: str) -> None:
            schema, df = writes[name]
            schema.table(name).append(df, batch)

        write_concurrently(warehouse.spark, "table", writes, write_table)

    return start_stream(
        sanitize_responses(with_documents(responses)),
        warehouse,
        "load_responses",
        write_batch,
        interval,
    )


def count_rows_per_response(warehouse: Warehouse) -> DataFrame:
    """Return the `is_good` flag and stored row counts for each response processed by `load_responses`."""
    table_name = F.col("table_name")
    conditions = {
        "match_rows": table_name == PARENT_TABLE,
        "goal_rows": table_name == "goalscorer",
        "card_rows": table_name == "cards",
        "player_rows": table_name.endswith("_starting_lineups")
        | table_name.endswith("_substitutes"),
        "coach_rows": table_name.endswith("_coach"),
    }
    raw_dfs = {
        name: warehouse.raw.table(name).read().select("response_id")
        for name in RAW_TABLE_SCHEMAS
    }
    return (
        union_with_source_label(
            {
                **raw_dfs,
                LOADED_RESPONSES: warehouse.logs.table(LOADED_RESPONSES).read(),
            },
            "table_name",
        )
        .groupBy("response_id")
        .agg(
            F.max("is_good").alias("is_good"),
            *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
        )
        .filter(F.isnotnull("is_good"))
    )


def append_finished_matches(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append the first finished version of each match that is not already in the raw matches table.

    Rows are deduplicated against the target table, so the stream is stateless. Appended rows include their
    `delivery_id`.
    """

    def write_batch(versions_df: DataFrame, batch: MicroBatch) -> None:
        earliest_df = least_per_key(versions_df, [PARENT_KEY], ARRIVAL_ORDER).drop(
            "received_at"
        )
        append_new_keys(
            warehouse.raw.table(PARENT_TABLE), earliest_df, PARENT_KEY, batch=batch
        )

    finished_df = match_rows(deliveries.filter(football.is_finished()), *ARRIVAL_ORDER)
    return start_stream(
        finished_df, warehouse, "append_finished_matches", write_batch, interval
    )
