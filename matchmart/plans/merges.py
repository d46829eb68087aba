"""Idempotent loads that replace stale rows. Each updates its target table in a single write."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT
from matchmart.functions.text import blank_to_null
from matchmart.marts.dimensions import (
    PLAYER_ATTRIBUTE_COLUMNS,
    dim_players_with_last_seen,
)
from matchmart.marts.facts import PLAYER_TYPES
from matchmart.operators import nested
from matchmart.operators.keys import semi_join
from matchmart.operators.pick import greatest_per_key
from matchmart.operators.reshape import explode_alternatives, union_with_source_label
from matchmart.plans.appends import append_new_keys
from matchmart.schemas import LEAGUE_SEASON, MATCH_SCHEMA, SEASON_ORDER, SIDES
from matchmart.sources.deliveries import (
    VERSION_ORDER,
    has_match_id,
    get_latest_match_rows,
    get_latest_versions,
)
from matchmart.sources.responses import explode_documents, with_documents
from matchmart.sources.tables import read_warehouse_raw
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Table, Warehouse


def _join_labels(table: Table, labels: DataFrame, default: str | bool) -> DataFrame:
    """Left join the table to `labels`, which has a key column and a label column. Unmatched rows get `default`."""
    key_column, label_column = labels.columns
    df = table.read()
    return df.join(labels, key_column, "left").select(
        *df.columns, F.coalesce(label_column, F.lit(default)).alias(label_column)
    )


def quarantine_missing_keys(deliveries: DataFrame, warehouse: Warehouse) -> None:
    invalid_rows = deliveries.filter(~has_match_id()).withColumn(
        "reason", F.lit("no match_id")
    )
    append_new_keys(
        warehouse.quarantine.table("deliveries"), invalid_rows, "delivery_id"
    )


def upsert_matches(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest version of each match, replacing all its stored rows. Quarantine versions without an id.

    Returns the merged table, with each row's `merge_action`: `updated`, `inserted` or `kept`.
    """
    target = warehouse.raw.table("matches")
    latest = materialize(get_latest_match_rows(deliveries))
    ids = latest.select("match_id")
    existing = target.read_as(MATCH_SCHEMA)
    quarantine_missing_keys(deliveries, warehouse)
    target.replace(ids, latest)
    updated = (
        semi_join(existing, ids)
        .select("match_id", F.lit("updated").alias("merge_action"))
        .distinct()
    )
    return _join_labels(
        target,
        ids.join(updated, "match_id", "left").fillna({"merge_action": "inserted"}),
        default="kept",
    )


def replace_match_goals(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace each match's stored goals with those of its latest version, even if that version has none.

    Returns the updated table, with `is_replaced` for each row.
    """
    target = warehouse.raw.table("goalscorer")
    latest = materialize(get_latest_versions(deliveries, "match_id", "goalscorer"))
    [goals_field] = nested.get_array_leaves(latest.schema)
    goals = nested.explode_array_field(latest, goals_field, "match_id").drop(
        nested.ELEMENT_INDEX_COLUMN
    )
    target.replace(latest.select("match_id"), goals)
    return _join_labels(
        target,
        latest.select("match_id", F.lit(True).alias("is_replaced")),
        default=False,
    )


def refresh_league_seasons(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite only the league seasons present in the fetched documents.

    Documents without a league or season are quarantined. Returns row counts per league season.
    """
    target = warehouse.raw.table("matches")
    quarantine = warehouse.quarantine.table("documents")
    fetched = materialize(
        nested.flatten(explode_documents(with_documents(responses, MATCH_SCHEMA)))
    )
    has_league_season = F.isnotnull("league_id") & F.isnotnull("league_year")
    quarantine.overwrite(
        fetched.filter(~has_league_season).withColumn(
            "reason", F.lit("no league or season")
        )
    )
    valid_rows = fetched.filter(has_league_season)
    before = target.read_as(MATCH_SCHEMA)
    target.replace(valid_rows.select(*SEASON_ORDER), valid_rows)

    stage = F.col("stage")
    finished_match_id = F.when(
        (stage == "after") & football.is_finished(), F.col("match_id")
    )
    return (
        union_with_source_label(
            {"before": before, "pulled": valid_rows, "after": target.read()}, "stage"
        )
        .groupBy(*LEAGUE_SEASON)
        .agg(
            F.bool_or(stage == "pulled").alias("refreshed"),
            F.count_if(stage == "before").alias("rows_before"),
            F.count_if(stage == "after").alias("rows_after"),
            F.count_distinct(finished_match_id).alias("finished_after"),
        )
    )


def get_latest_player_records(deliveries: DataFrame) -> DataFrame:
    """Return each identified player's latest dated record, with the columns of `dim_players_with_last_seen`."""
    lineup_fields = [
        {"team_id": f"match_{side}team_id", "players": f"lineup.{side}.{list_name}"}
        for side in SIDES
        for list_name in PLAYER_TYPES
    ]
    last_seen = LENIENT.date("match_date").cast("string").alias("last_seen")
    player_records = (
        deliveries.select(
            *VERSION_ORDER, last_seen, explode_alternatives(*lineup_fields)
        )
        .filter(F.isnotnull("last_seen"))
        .withColumn("last_known_team_id", LENIENT.long("team_id"))
        .select("*", F.inline("players"))
        .select(
            LENIENT.long("player_key").alias("player_id"),
            blank_to_null("lineup_player").alias("player_name"),
            LENIENT.integer("lineup_number").alias("last_known_shirt_number"),
            "last_known_team_id",
            "last_seen",
            *VERSION_ORDER,
        )
        .filter(football.is_identified("player_id"))
    )
    order_by = ["last_seen", *VERSION_ORDER, *PLAYER_ATTRIBUTE_COLUMNS]
    return greatest_per_key(
        player_records, ["player_id"], order_by, nulls_high=True
    ).drop(*VERSION_ORDER)


def merge_players(deliveries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert new deliveries into the live player dimension. Only the first run reads the raw tables.

    An incoming record replaces a player's row unless that row has a later, parseable date. Returns the dimension,
    with each row's `merge_action`: `inserted`, `updated` or `kept`.
    """
    target = warehouse.live.table("players")
    if not target.exists():
        target.overwrite(
            materialize(dim_players_with_last_seen(read_warehouse_raw(warehouse))),
            sort_by=["player_id"],
        )
    incoming = materialize(get_latest_player_records(deliveries))
    stored = target.read_near(incoming.select("player_id")).select(
        "player_id",
        F.struct(*PLAYER_ATTRIBUTE_COLUMNS).alias("stored"),
        LENIENT.date("last_seen").alias("stored_date"),
    )
    merge_action = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.col("stored") == F.struct(*PLAYER_ATTRIBUTE_COLUMNS), "kept")
        .otherwise("updated")
    )
    changes = materialize(
        incoming.join(stored, "player_id", "left")
        .filter(
            F.isnull("stored_date")
            | (F.col("stored_date") <= F.col("last_seen").cast("date"))
        )
        .select(*incoming.columns, merge_action.alias("merge_action"))
    )
    target.replace(changes.select("player_id"), changes.drop("merge_action"))
    return _join_labels(
        target, changes.select("player_id", "merge_action"), default="kept"
    ).drop("last_seen")
