"""Append-only loads into the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.keys import semi_join, anti_join
from matchmart.operators.nested import flatten, split_documents
from matchmart.operators.reshape import union_with_source_label
from matchmart.plans.steps import write_concurrently
from matchmart.schemas import MATCH_SCHEMA, MATCH_FIELDS, RAW_TABLE_SCHEMAS, TEXT_WIDTH
from matchmart.sources.layout import PARENT_KEY, PARENT_TABLE
from matchmart.sources.responses import explode_documents, is_good, with_documents
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import MicroBatch, Table, Warehouse


def raw_rows(deliveries_df: DataFrame) -> Tables:
    """Split the delivered documents into rows for each of the nine raw tables."""
    tables = split_documents(deliveries_df, PARENT_TABLE, PARENT_KEY)
    return {
        name: tables[name].select(*schema.names)
        for name, schema in RAW_TABLE_SCHEMAS.items()
    }


def append_new_keys(
    table: Table, df: DataFrame, *keys: str, batch: MicroBatch | None = None
) -> None:
    """Append the rows whose key is not yet in the table, without deduplicating them.

    Key comparison is null-safe, so the append is idempotent even for null keys.
    The table's keys are first filtered to the incoming ones, so a small load never shuffles a large table.
    """
    incoming_keys_df = df.select(*keys)
    table.append(
        anti_join(
            df, semi_join(table.read_as(incoming_keys_df.schema), incoming_keys_df)
        ),
        batch,
    )


def append_new_matches(incoming: Tables, warehouse: Warehouse) -> None:
    """Append to each raw table the rows for matches that are not yet in that table."""

    def append_to_table(name: str) -> None:
        append_new_keys(warehouse.raw.table(name), incoming[name], PARENT_KEY)

    write_concurrently(warehouse.spark, "raw table", incoming, append_to_table)


def describe_append(before: Tables, incoming: Tables, after: Tables) -> DataFrame:
    """Return `rows_before`, `rows_offered` and `rows_after` for each table and incoming match."""
    stages = {"rows_before": before, "rows_offered": incoming, "rows_after": after}
    keys_by_stage = {
        stage: union_with_source_label(
            {name: tables[name].select(PARENT_KEY) for name in incoming}, "table_name"
        )
        for stage, tables in stages.items()
    }
    return (
        semi_join(
            union_with_source_label(keys_by_stage, "stage"),
            keys_by_stage["rows_offered"].select(PARENT_KEY),
        )
        .groupBy("table_name", PARENT_KEY)
        .agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages])
        .filter(F.col("rows_offered") > 0)
    )


def load_whole_batches(
    responses: DataFrame, warehouse: Warehouse, width: int = TEXT_WIDTH
) -> DataFrame:
    """Atomically append each valid response's matches to a table with a column length limit.

    A response with any value longer than `width` characters is quarantined instead. Stored rows include
    their `response_id`. Returns each batch's `load_status` and counts.
    """
    target = warehouse.raw.table(PARENT_TABLE)
    quarantine = warehouse.quarantine.table("batches")

    def find_oversized_fields(document: Column) -> Column:
        return F.array_compact(
            F.array(
                *[
                    F.when(F.length(document[name]) > width, name)
                    for name in MATCH_FIELDS
                ]
            )
        )

    oversized_fields = F.flatten(F.transform("documents", find_oversized_fields)).alias(
        "too_long"
    )
    batches_df = materialize(
        with_documents(responses, MATCH_SCHEMA)
        .filter(is_good())
        .select("response_id", "documents", oversized_fields)
    )
    is_rejected = F.size("too_long") > 0
    reason = F.concat(
        F.lit(f"over {width} characters in "),
        F.array_join(F.array_distinct("too_long"), ", "),
    )
    rejected_df = batches_df.filter(is_rejected).select(
        "response_id", reason.alias("reason"), "documents"
    )
    append_new_keys(quarantine, rejected_df, "response_id")
    accepted_df = flatten(
        explode_documents(batches_df.filter(~is_rejected), "response_id"),
        keep=["response_id"],
    )
    append_new_keys(
        target, accepted_df.select(*MATCH_FIELDS, "response_id"), "response_id"
    )

    stored_counts_df = (
        target.read().groupBy("response_id").agg(F.count("*").alias("rows_stored"))
    )
    incoming_count = F.size("documents.match_id")
    return batches_df.join(stored_counts_df, "response_id", "left").select(
        "response_id",
        F.when(incoming_count == 0, "empty")
        .when(is_rejected, "rejected")
        .otherwise("loaded")
        .alias("load_status"),
        incoming_count.cast("bigint").alias("rows_offered"),
        F.size("too_long").cast("bigint").alias("values_too_long"),
        F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"),
    )
