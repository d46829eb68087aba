"""Dimension tables with one row per team, player and coach.

Dates are compared as raw feed strings, with nulls sorting highest. Teams use their earliest record, so dated records
take precedence. Players and coaches use their latest version, so a version that was never dated takes precedence.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT, ValueParser
from matchmart.marts.facts import STARTING, union_coach_tables, union_lineup_tables
from matchmart.operators.codebook import Codebook
from matchmart.operators.pick import greatest_per_key, least_per_key
from matchmart.operators.reshape import Fields, explode_sides
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize_if_large

PLAYER_ATTRIBUTE_COLUMNS = [
    "player_name",
    "last_known_shirt_number",
    "last_known_team_id",
]


def extract_team_records(matches: DataFrame) -> DataFrame:
    """Explode each raw match row into a home and an away team record, leaving values as strings."""

    def get_team_fields(side: str, _: str) -> Fields:
        return {
            "team_id": f"match_{side}team_id",
            "team_name": f"match_{side}team_name",
            "badge": f"team_{side}_badge",
        }

    return matches.select(
        "match_date", "country_id", "country_name", explode_sides(get_team_fields)
    )


def _aggregate_across_dates(
    df: DataFrame, **aggregates: Callable[[str], Column]
) -> DataFrame:
    """Aggregate `day` and the other `aggregates` columns of a `_split_match_date` result, grouping by the rest.

    Spark uses sort aggregation for strings but hash aggregation for dates. Well-formed dates sort the same way in
    both types, so pre-aggregating them as dates leaves few rows for the string comparison.
    """
    group_columns = [name for name in df.columns if name not in aggregates]
    aggregated = df.groupBy(*group_columns).agg(
        *[aggregate(name).alias(name) for name, aggregate in aggregates.items()]
    )
    return aggregated.withColumn(
        "match_date", F.coalesce(F.col("day").cast("string"), "odd_date")
    ).drop("day", "odd_date")


def _split_match_date(matches: DataFrame) -> DataFrame:
    """Replace `match_date` with `day` for valid date-only values and `odd_date` for all other raw strings."""
    parsed = matches.withColumn(
        "day", F.when(F.length("match_date") == 10, LENIENT.date("match_date"))
    )
    return parsed.withColumn(
        "odd_date", F.when(F.isnull("day"), F.col("match_date"))
    ).drop("match_date")


def dim_teams(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per team with the name, badge and country from its earliest record."""
    team_records = _split_match_date(
        extract_team_records(raw["matches"]).drop("is_home")
    )
    versions = _aggregate_across_dates(team_records, day=F.min).select(
        read.integer("team_id").alias("id"),
        "match_date",
        "team_name",
        "badge",
        read.integer("country_id").alias("country_id"),
        "country_name",
    )
    return least_per_key(versions, ["id"], versions.columns[1:], nulls_high=True).drop(
        "match_date"
    )


def _versions(lineups: DataFrame, matches: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct combination of `columns` and `team_id` in the lineups, with its `last_seen` date.

    `last_seen` is null if the version appears only undated in any one source table. `lists` has one bit per source.
    Matches are deduplicated first, so that a match loaded multiple times doesn't fan out its lineups in the join.
    The join spreads a version's rows across partitions, so they are repartitioned by version before aggregating.
    """
    home_id_column = "match_hometeam_id"
    away_id_column = "match_awayteam_id"
    distinct_matches = materialize_if_large(
        _split_match_date(
            matches.select(
                "match_id", "match_date", home_id_column, away_id_column
            ).distinct()
        )
    )
    lineup_records = (
        lineups.join(distinct_matches.hint("shuffle_hash"), "match_id")
        .withColumn(
            "team_id",
            F.when(F.col("is_home"), F.col(home_id_column)).otherwise(
                F.col(away_id_column)
            ),
        )
        .select(*columns, "team_id", "day", "odd_date", "lists")
        .repartition(*columns, "team_id")
        .withColumn(
            "dated_lists",
            F.when(F.isnotnull("day") | F.isnotnull("odd_date"), F.col("lists")),
        )
    )
    last_seen = F.when(
        F.bit_or("dated_lists") == F.bit_or("lists"), F.max("match_date")
    )
    aggregated = _aggregate_across_dates(
        lineup_records, day=F.max, lists=F.bit_or, dated_lists=F.bit_or
    )
    return aggregated.groupBy(*columns, "team_id").agg(last_seen.alias("last_seen"))


def _side_bitmask() -> Column:
    return F.when(F.col("is_home"), 0b01).otherwise(0b10)


def _get_latest_players(
    lineups: DataFrame, matches: DataFrame, read: ValueParser
) -> DataFrame:
    lineups = lineups.withColumn(
        "lists",
        _side_bitmask() * F.when(F.col("player_type") == STARTING, 0b100).otherwise(1),
    )
    codebook = Codebook.of(lineups, "player_key", "lineup_player", "lineup_number")
    versions = codebook.decode(
        _versions(codebook.encode(lineups), matches, "code")
    ).select(
        read.long("player_key").alias("player_id"),
        F.col("lineup_player").alias("player_name"),
        read.integer("lineup_number").alias("last_known_shirt_number"),
        read.long("team_id").alias("last_known_team_id"),
        "last_seen",
    )
    return greatest_per_key(
        versions,
        ["player_id"],
        ["last_seen", *PLAYER_ATTRIBUTE_COLUMNS],
        nulls_high=True,
    )


def dim_players_with_last_seen(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return `dim_players` plus `last_seen`, the date string of the version selected for each player."""
    return _get_latest_players(union_lineup_tables(raw), raw["matches"], read)


def get_players_by_id(raw: Tables, player_ids: DataFrame) -> DataFrame:
    """Compute `dim_players_with_last_seen` for only the `player_id` values in `player_ids`."""
    lineups = union_lineup_tables(raw).withColumn(
        "player_id", LENIENT.long("player_key")
    )
    return _get_latest_players(
        lineups.join(player_ids, "player_id", "left_semi"), raw["matches"], LENIENT
    )


def dim_players(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per player with the last known name, shirt number and team."""
    return dim_players_with_last_seen(raw, read).drop("last_seen")


def dim_coaches(raw: Tables, read: ValueParser = LENIENT) -> DataFrame:
    """Return one row per coach with the last known name and team. The team ID remains a string."""
    coaches = union_coach_tables(raw).withColumn("lists", _side_bitmask())
    versions = _versions(coaches, raw["matches"], "player_key", "lineup_player").select(
        read.long("player_key").alias("coach_id"),
        "last_seen",
        F.col("lineup_player").alias("coach_name"),
        F.col("team_id").alias("last_known_team_id"),
    )
    return greatest_per_key(
        versions, ["coach_id"], versions.columns[1:], nulls_high=True
    ).drop("last_seen")
