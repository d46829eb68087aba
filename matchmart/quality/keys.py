"""Uniqueness and referential integrity checks for keys that the marts assume but do not enforce."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT
from matchmart.marts import facts
from matchmart.marts.catalog import MODELS
from matchmart.operators.reshape import union_with_source_label
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize_if_large

INTENDED_KEYS = {
    "fact_matches": "match_id",
    "fact_match_goalscorers": "goal_id",
    "fact_match_player_lineups": "player_lineup_id",
    "fact_match_cards": "card_id",
}

# The columns in each fact table that reference a match or a player.
FOREIGN_KEYS = {
    "fact_match_goalscorers": {
        "match_id": "match",
        "scorer_player_id": "player",
        "assist_player_id": "player",
    },
    "fact_match_player_lineups": {"match_id": "match", "player_id": "player"},
    "fact_match_cards": {"match_id": "match", "player_id": "player"},
}


def find_duplicate_keys(raw: Tables) -> DataFrame:
    """Return the null or duplicate keys in the fact tables. A single distinct row indicates a plain reload."""

    def check_uniqueness(table: str, key_column: str) -> DataFrame:
        if table == "fact_matches":
            fact = facts.fact_matches_with_counts(raw)
        else:
            fact = MODELS[table](raw, LENIENT).withColumn("copies", F.lit(1))
        return (
            fact.groupBy(*fact.drop("copies").columns)
            .agg(F.sum("copies").alias("copies"))
            .groupBy(F.col(key_column).cast("string").alias("key_value"))
            .agg(
                F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(F.isnull("key_value") | (F.col("row_count") > 1))
        )

    return union_with_source_label(
        {table: check_uniqueness(table, key) for table, key in INTENDED_KEYS.items()},
        "table_name",
    )


def find_orphan_keys(raw: Tables) -> DataFrame:
    """Return the foreign keys missing from `fact_matches` or `dim_players`, whose fact rows drop out of reports."""

    def count_references(table: str) -> DataFrame:
        fact = MODELS[table](raw, LENIENT)
        counts = {
            column: fact.groupBy(F.col(column).alias("id"))
            .count()
            .withColumn("kind", F.lit(kind))
            for column, kind in FOREIGN_KEYS[table].items()
        }
        return union_with_source_label(counts, "column_name")

    # Derive the parent ids from the raw tables to avoid building either mart.
    match_ids = raw["matches"].select("match_id")
    players = facts.union_lineup_tables(raw).join(
        materialize_if_large(match_ids.distinct()), "match_id", "left_semi"
    )
    parent_ids = {
        "match": match_ids.select(LENIENT.long("match_id").alias("id")),
        "player": players.select(LENIENT.long("player_key").alias("id")),
    }
    return (
        union_with_source_label(
            {table: count_references(table) for table in FOREIGN_KEYS}, "table_name"
        )
        .filter(F.isnotnull("id"))
        .join(
            union_with_source_label(parent_ids, "kind").distinct(),
            ["kind", "id"],
            "left_anti",
        )
        .select(
            "table_name",
            "column_name",
            F.col("id").alias("missing_id"),
            F.col("count").alias("row_count"),
        )
    )


def coach_fan_out(raw: Tables) -> DataFrame:
    """Return the matches whose coach joins fan out in `fact_matches`, with the one coach to keep per side."""
    match_row_counts = (
        raw["matches"].groupBy("match_id").agg(F.count("*").alias("match_rows"))
    )
    return match_row_counts.join(
        facts.aggregate_coaches_per_match(raw).filter(F.col("fan_out") > 1), "match_id"
    ).select(
        "match_id",
        "match_rows",
        "home_coach_rows",
        "away_coach_rows",
        (F.col("match_rows") * F.col("fan_out")).alias("fact_rows"),
        "home_coach_id",
        "away_coach_id",
    )
