"""Cleaned base tables for all season analyses: deduplicated finished matches, goals, cards and appearances.

Child tables of a match are joined to the results before they are deduplicated. The aggregation can then
reuse the join's partitioning, so each table is shuffled only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.functions.parsing import LENIENT
from matchmart.marts.facts import STARTING, typed_matches
from matchmart.operators.ordered import OrderedGroups, row_number, running_count
from matchmart.operators.pick import greatest_per_key
from matchmart.operators.reshape import Fields, explode_sides, evaluate_once
from matchmart.operators.skew import repartition_by_row_count
from matchmart.schemas import LEAGUE_SEASON
from matchmart.storage.scratch import materialize_if_large

_REQUIRED_COLUMNS = [
    "match_date",
    *LEAGUE_SEASON,
    "home_team_id",
    "away_team_id",
    "home_team_score",
    "away_team_score",
]
_OPTIONAL_COLUMNS = ["match_round", "home_team_system", "away_team_system", "referee"]


def match_results(matches: DataFrame) -> DataFrame:
    """Return one row per finished match that has a date, a league season, two distinct teams and a valid score.

    Duplicates are resolved by keeping the greatest row, comparing columns from left to right.
    """
    columns = ["match_id", *_REQUIRED_COLUMNS, *_OPTIONAL_COLUMNS]
    valid_matches = (
        typed_matches(matches.filter(football.is_finished()))
        .select(evaluate_once({name: name for name in columns}))
        .dropna(subset=["match_id", *_REQUIRED_COLUMNS])
        .filter(F.col("home_team_id") != F.col("away_team_id"))
        .filter(F.least("home_team_score", "away_team_score") >= 0)
    )
    return greatest_per_key(
        valid_matches, ["match_id"], [*_REQUIRED_COLUMNS, *_OPTIONAL_COLUMNS]
    )


def team_view(own: str, other: str) -> Fields:
    """Map a typed match's team and score columns to one side's perspective, for use with `explode_sides`."""
    return {
        "team_id": f"{own}_team_id",
        "opponent_id": f"{other}_team_id",
        "goals_for": f"{own}_team_score",
        "goals_against": f"{other}_team_score",
    }


def team_id_for_side(is_home_column: str) -> Column:
    """Select the home or away team id as `team_id`, based on a boolean column."""
    return (
        F.when(F.col(is_home_column), F.col("home_team_id"))
        .otherwise(F.col("away_team_id"))
        .alias("team_id")
    )


def team_results(results: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per match and team, with the result (W/D/L) and points, followed by `extra_columns`."""
    return results.select("*", explode_sides(team_view)).select(
        "match_id",
        "team_id",
        "opponent_id",
        "is_home",
        "match_date",
        *LEAGUE_SEASON,
        "match_round",
        "goals_for",
        "goals_against",
        football.result().alias("result"),
        football.points().alias("points"),
        *extra_columns,
    )


def player_appearances(results: DataFrame, lineups: DataFrame) -> DataFrame:
    """Deduplicate `fact_match_player_lineups` to one row per identified player, finished match and team."""
    valid_lineups = lineups.filter(
        football.is_identified("player_id") & F.isnotnull("match_id")
    ).select(
        "match_id",
        "player_id",
        "is_home_lineup",
        (F.col("player_type") == STARTING).alias("started"),
    )
    return (
        repartition_by_row_count(valid_lineups, "match_id")
        .join(materialize_if_large(results), "match_id")
        .groupBy(
            "match_id",
            team_id_for_side("is_home_lineup"),
            "player_id",
            "match_date",
            *LEAGUE_SEASON,
        )
        .agg(F.bool_or("started").alias("started"))
        .select(
            "match_id", "team_id", "player_id", "started", "match_date", *LEAGUE_SEASON
        )
    )


def parse_match_clock(minute_alias: str) -> list[Column]:
    """Parse a raw `time` such as `45+2` into minute and `stoppage` columns. `stoppage` is 0 in regular time."""
    stoppage = F.coalesce(LENIENT.stoppage("time"), F.lit(0))
    return [LENIENT.minute("time").alias(minute_alias), stoppage.alias("stoppage")]


def deduplicate_goals(results: DataFrame, raw_goals: DataFrame) -> DataFrame:
    """Return the goals of the matches in `results`, dropping reloaded duplicates and goals missing a side or minute.

    An own goal counts for the side on which it is listed.
    """
    is_home = F.when(F.isnotnull("home_scorer"), True).when(
        F.isnotnull("away_scorer"), False
    )
    goals = raw_goals.select(
        LENIENT.long("match_id").alias("match_id"),
        is_home.alias("is_home"),
        *parse_match_clock("goal_minute"),
        "score",
    )
    return (
        goals.dropna(subset=["is_home", "goal_minute"])
        .join(materialize_if_large(results), "match_id")
        .select(*goals.columns, team_id_for_side("is_home"), *LEAGUE_SEASON)
        .distinct()
    )


def goal_timeline(goals: DataFrame) -> DataFrame:
    """Number the goals from `deduplicate_goals` within each match and add the running score."""
    order_by = ["goal_minute", "stoppage", F.asc_nulls_last("score"), F.desc("is_home")]
    numbered = OrderedGroups.of(goals, ["match_id"], order_by).add(
        goal_no=row_number(), home_goals=running_count(F.col("is_home"))
    )
    return numbered.rows.select(
        "match_id",
        "goal_no",
        "team_id",
        "is_home",
        "goal_minute",
        "stoppage",
        "home_goals",
        (F.col("goal_no") - F.col("home_goals")).alias("away_goals"),
        *LEAGUE_SEASON,
    )


def card_is_home() -> Column:
    """Return whether a raw card belongs to the home side: false if both player ids are set, null if neither is."""
    return F.when(F.isnotnull("away_player_id"), False).when(
        F.isnotnull("home_player_id"), True
    )


def with_card_counts(results: DataFrame, raw_cards: DataFrame) -> DataFrame:
    """Add `cards`, `red_cards`, `home_cards` and `away_cards` counts to the results, ignoring reloaded duplicates."""
    counts = {
        "cards": F.count("*"),
        "red_cards": F.count_if(F.col("card") == football.RED_CARD),
        "home_cards": F.count_if(card_is_home()),
        "away_cards": F.count_if(~card_is_home()),
    }
    cards_per_match = (
        raw_cards.filter(F.col("card").isin(football.YELLOW_CARD, football.RED_CARD))
        .select(
            LENIENT.long("match_id").alias("match_id"),
            "time",
            "card",
            "home_player_id",
            "away_player_id",
        )
        .distinct()
        .groupBy("match_id")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    return results.join(cards_per_match, "match_id", "left").fillna(0, list(counts))
