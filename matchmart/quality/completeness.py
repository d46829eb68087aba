"""Completeness checks for the goals, line-ups and fixtures associated with match results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.facts import STARTING, typed_matches
from matchmart.operators.reshape import Fields, explode_sides, explode_alternatives
from matchmart.schemas import LEAGUE_SEASON, SIDES

TEAM_SIZE = 11


def score_reconciliation(results: DataFrame, goals: DataFrame) -> DataFrame:
    """Return results whose score disagrees with `deduplicate_goals`, labelled `no_goals`, `too_many` or `too_few`."""
    goal_counts = goals.groupBy("match_id").agg(
        F.count_if("is_home").alias("home_goals_listed"),
        F.count_if(~F.col("is_home")).alias("away_goals_listed"),
    )
    home_goals, away_goals = (F.col(f"{side}_goals_listed") for side in SIDES)
    home_diff = home_goals - F.col("home_team_score")
    away_diff = away_goals - F.col("away_team_score")
    problem = (
        F.when(home_goals + away_goals == 0, "no_goals")
        .when(F.greatest(home_diff, away_diff) > 0, "too_many")
        .otherwise("too_few")
    )
    return (
        results.select("match_id", *LEAGUE_SEASON, "home_team_score", "away_team_score")
        .join(goal_counts, "match_id", "left")
        .fillna(0, goal_counts.columns[1:])
        .filter((home_diff != 0) | (away_diff != 0))
        .withColumn("problem", problem)
    )


def lineup_audit(results: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return the line-ups that are missing, incomplete or duplicated, or that share a player with the opponent."""
    side_filters = {"home": F.col("is_home_lineup"), "away": ~F.col("is_home_lineup")}
    is_starter = F.col("player_type") == STARTING
    has_position = is_starter & F.col("lineup_position").between(1, TEAM_SIZE)

    def build_player_aggs(side: str) -> list[Column]:
        position_bit = F.when(
            side_filters[side] & has_position, F.expr("shiftleft(1, lineup_position)")
        )
        return [
            F.count_if(side_filters[side] & is_starter).alias(f"{side}_rows"),
            F.bit_or(position_bit).alias(f"{side}_positions"),
        ]

    def build_match_aggs(side: str) -> list[Column]:
        return [
            F.sum(f"{side}_rows").alias(f"{side}_rows"),
            F.bit_count(F.bit_or(f"{side}_positions"))
            .cast("bigint")
            .alias(f"{side}_positions"),
        ]

    def get_lineup_fields(side: str, _: str) -> Fields:
        return {
            "team_id": f"{side}_team_id",
            "starter_rows": f"{side}_rows",
            "positions_filled": f"{side}_positions",
        }

    on_both_sides = F.bool_or(side_filters["home"]) & F.bool_or(side_filters["away"])
    shared_players = F.count_if(
        F.col("on_both_sides") & football.is_identified("player_id")
    )
    lineup_counts = (
        lineups.join(results, "match_id", "left_semi")
        .groupBy("match_id", "player_id")
        .agg(
            *build_player_aggs("home"),
            *build_player_aggs("away"),
            on_both_sides.alias("on_both_sides"),
        )
        .groupBy("match_id")
        .agg(
            *build_match_aggs("home"),
            *build_match_aggs("away"),
            shared_players.alias("shared_players"),
        )
    )
    is_complete = (F.col("starter_rows") == TEAM_SIZE) & (
        F.col("positions_filled") == TEAM_SIZE
    )
    return (
        results.join(lineup_counts, "match_id", "left")
        .fillna(0, lineup_counts.columns[1:])
        .select("match_id", "shared_players", explode_sides(get_lineup_fields))
        .filter(~is_complete | (F.col("shared_players") > 0))
        .select(
            "match_id",
            "team_id",
            "is_home",
            "starter_rows",
            "positions_filled",
            "shared_players",
        )
    )


def season_completeness(matches: DataFrame, results: DataFrame) -> DataFrame:
    """Check whether each league season has a result for every fixture and every home and away pairing.

    The expected number of pairings is derived from the team count, without enumerating them.
    """
    id_fields = [
        {"is_team": F.lit(column != "match_id"), "id": column}
        for column in ("match_id", "home_team_id", "away_team_id")
    ]
    scheduled_counts = (
        typed_matches(matches)
        .dropna(subset=LEAGUE_SEASON)
        .select(*LEAGUE_SEASON, explode_alternatives(*id_fields))
        .distinct()
        .groupBy(*LEAGUE_SEASON)
        .agg(
            F.count_if(F.isnotnull("id") & F.col("is_team")).alias("teams"),
            F.count_if(F.isnotnull("id") & ~F.col("is_team")).alias("fixtures"),
        )
    )
    played_counts = results.groupBy(*LEAGUE_SEASON).agg(
        F.count("*").alias("results"),
        F.count_distinct("home_team_id", "away_team_id").alias("pairings"),
    )
    missing_pairings = F.col("teams") * (F.col("teams") - 1) - F.col("pairings")
    is_complete = (missing_pairings == 0) & (F.col("results") == F.col("fixtures"))
    return (
        scheduled_counts.join(played_counts, LEAGUE_SEASON, "left")
        .fillna(0, ["results", "pairings"])
        .withColumns({"missing_pairings": missing_pairings, "is_complete": is_complete})
    )
