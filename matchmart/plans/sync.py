"""Incrementally propagate newer match versions through the raw tables to the marts.

A sync updates sixteen tables, each in a separate write. It first journals the documents and the affected entity ids,
then truncates the journal on completion. A pending journal blocks mart builds, and the next sync replays it first.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT
from matchmart.marts.catalog import MODELS
from matchmart.marts.dimensions import extract_team_records
from matchmart.marts.facts import union_coach_tables, union_lineup_tables
from matchmart.operators.keys import semi_join, semi_join_on_value
from matchmart.operators.reshape import union_with_source_label, union_all
from matchmart.operators.skew import repartition_by_row_count
from matchmart.plans.appends import raw_rows
from matchmart.plans.full_refresh import build_missing_marts
from matchmart.plans.merges import quarantine_missing_keys
from matchmart.plans.steps import write_concurrently
from matchmart.schemas import DOCUMENT_SCHEMA, RAW_TABLE_SCHEMAS, SIDES
from matchmart.sources.deliveries import get_latest_versions
from matchmart.sources.tables import (
    SYNC_JOURNAL,
    RawTables,
    Tables,
    has_incomplete_sync,
    read_warehouse_raw,
)
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Warehouse

# The key column used to replace rows in each mart.
ENTITY_KEYS: Mapping[str, str] = {
    **dict.fromkeys(MODELS, "match_id"),
    "dim_teams": "id",
    "dim_players": "player_id",
    "dim_coaches": "coach_id",
}

_AFFECTED_ENTITIES_TABLE = "sync_affected"


def sync(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest version of each match into all raw tables and update the marts accordingly.

    Versions without an id are quarantined. Missing marts are built.
    """
    finish_sync(warehouse)
    quarantine_missing_keys(deliveries, warehouse)
    latest = materialize(get_latest_versions(deliveries, *DOCUMENT_SCHEMA.names))
    ids = latest.select("match_id")
    incoming = raw_rows(latest)
    affected_rows = RawTables(
        lambda name, schema: semi_join(
            warehouse.raw.table(name).read_near(ids, schema), ids
        ).union(incoming[name])
    )
    warehouse.logs.table(_AFFECTED_ENTITIES_TABLE).overwrite(
        _extract_entity_ids(affected_rows)
    )
    warehouse.logs.table(SYNC_JOURNAL).overwrite(latest)
    finish_sync(warehouse)
    build_missing_marts(read_warehouse_raw(warehouse), warehouse)


def finish_sync(warehouse: Warehouse) -> None:
    """Apply the pending journal, if there is one. Every step is idempotent."""
    if not has_incomplete_sync(warehouse):
        return
    journal = warehouse.logs.table(SYNC_JOURNAL)
    ids = journal.read().select("match_id")
    incoming = raw_rows(journal.read())
    affected_entities = warehouse.logs.table(_AFFECTED_ENTITIES_TABLE).read()

    def replace_raw_rows(name: str) -> None:
        warehouse.raw.table(name).replace(ids, incoming[name])

    def update_mart(name: str) -> None:
        key_column = ENTITY_KEYS[name]
        keys = affected_entities.filter(F.col("key") == key_column).select(
            F.col("entity_id").alias(key_column)
        )
        updated_rows = semi_join(
            MODELS[name](_filter_raw_by_entity_keys(warehouse, keys), LENIENT), keys
        )
        warehouse.marts.table(name).replace(keys, materialize(updated_rows))

    write_concurrently(
        warehouse.spark, "raw table", RAW_TABLE_SCHEMAS, replace_raw_rows
    )
    write_concurrently(
        warehouse.spark,
        "model",
        MODELS.keys() & warehouse.marts.table_names(),
        update_mart,
    )
    journal.truncate()


def describe_sync(before: Tables, after: Tables) -> DataFrame:
    """Return `rows_removed`, `rows_added` and `rows_after` for each mart and `entity_id` whose rows changed."""

    def diff_mart(name: str) -> DataFrame:
        combined = (
            before[name]
            .withColumn("_step", F.lit(-1))
            .unionByName(after[name].withColumn("_step", F.lit(1)))
        )
        repartitioned = repartition_by_row_count(combined, ENTITY_KEYS[name])
        row_deltas = repartitioned.groupBy(*after[name].columns).agg(
            F.sum("_step").alias("_gain"), F.count_if(F.col("_step") > 0).alias("_rows")
        )
        return row_deltas.groupBy(
            F.col(ENTITY_KEYS[name]).cast("bigint").alias("entity_id")
        ).agg(
            F.sum(F.greatest(-F.col("_gain"), F.lit(0))).alias("rows_removed"),
            F.sum(F.greatest("_gain", F.lit(0))).alias("rows_added"),
            F.sum("_rows").alias("rows_after"),
        )

    changes = union_with_source_label(
        {name: diff_mart(name) for name in MODELS}, "table_name"
    )
    return changes.filter(F.col("rows_removed") + F.col("rows_added") > 0)


def _extract_entity_ids(raw: Tables) -> DataFrame:
    """Return each distinct match, team, player and coach as its `entity_id` and its key column name, `key`."""
    ids_by_key = {
        "match_id": raw["matches"].select(LENIENT.long("match_id")),
        "id": extract_team_records(raw["matches"]).select(LENIENT.integer("team_id")),
        "player_id": union_lineup_tables(raw).select(LENIENT.long("player_key")),
        "coach_id": union_coach_tables(raw).select(LENIENT.long("player_key")),
    }
    return union_with_source_label(
        {key: df.toDF("entity_id") for key, df in ids_by_key.items()}, "key"
    ).distinct()


def _filter_raw_by_entity_keys(warehouse: Warehouse, keys: DataFrame) -> Tables:
    """Filter the raw tables to the rows needed to rebuild the mart rows for `keys`, a single `ENTITY_KEYS` column."""
    full_tables = RawTables(
        lambda name, schema: warehouse.raw.table(name).read_as(schema)
    )
    if keys.columns == ["match_id"]:
        # A null id represents all unparseable ids. Those can be in any file, which rules out file pruning.
        pruned_tables = RawTables(
            lambda name, schema: warehouse.raw.table(name).read_near(keys, schema)
        )
        raw = (
            pruned_tables
            if keys.filter(F.isnull("match_id")).isEmpty()
            else full_tables
        )
        return RawTables(
            lambda name, _: semi_join_on_value(
                raw[name], LENIENT.long("match_id"), keys
            )
        )
    if keys.columns == ["id"]:
        matches_by_side = (
            semi_join_on_value(
                full_tables["matches"], LENIENT.integer(f"match_{side}team_id"), keys
            )
            for side in SIDES
        )
        return {"matches": union_all(matches_by_side)}
    filtered = RawTables(
        lambda name, _: materialize(
            semi_join_on_value(full_tables[name], LENIENT.long("player_key"), keys)
        )
    )
    lineup_rows = (
        union_lineup_tables(filtered)
        if keys.columns == ["player_id"]
        else union_coach_tables(filtered)
    )
    matches = semi_join(full_tables["matches"], lineup_rows.select("match_id"))
    return RawTables(lambda name, _: matches if name == "matches" else filtered[name])
