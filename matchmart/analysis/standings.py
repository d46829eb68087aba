"""Standings for all leagues and seasons, counting each match once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.results import team_results
from matchmart.operators.ordered import (
    OrderedGroups,
    lead,
    with_row_number,
    lag,
    running_sum,
)
from matchmart.schemas import LEAGUE_SEASON
from matchmart.storage.scratch import materialize_if_large

TEAM_SEASON_KEY = [*LEAGUE_SEASON, "team_id"]


def season_standings(team_matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute standings for each league season from `team_results` and `dim_teams`."""
    totals = team_matches.groupBy(*TEAM_SEASON_KEY).agg(
        F.count("*").alias("matches_played"),
        *football.result_counts(),
        F.sum("goals_for").alias("goals_scored"),
        F.sum("goals_against").alias("goals_conceded"),
        F.sum("points").alias("points"),
    )
    names = teams.select(F.col("id").cast("bigint").alias("team_id"), "team_name")
    ranked = with_row_number(
        totals.join(names, "team_id", "left"),
        LEAGUE_SEASON,
        football.standings_order(),
        "position",
    )
    return ranked.select(
        *TEAM_SEASON_KEY,
        "position",
        "team_name",
        *totals.drop(*TEAM_SEASON_KEY).columns,
    )


def standings_by_round(team_matches: DataFrame) -> DataFrame:
    """Compute standings after each round. Matches count toward their scheduled round, even if played later."""
    valid_matches = team_matches.filter(F.isnotnull("match_round"))
    aggs = {
        "matches_played": F.count("*"),
        "won": F.count_if(F.col("result") == "W"),
        "goals_scored": F.sum("goals_for"),
        "goals_conceded": F.sum("goals_against"),
        "points": F.sum("points"),
    }
    per_round = valid_matches.groupBy(*TEAM_SEASON_KEY, "match_round").agg(
        *[agg.alias(name) for name, agg in aggs.items()]
    )

    # Number rounds in descending order so a team's final totals can be forward-filled to 1, the season's last round.
    distinct_rounds = valid_matches.select(*LEAGUE_SEASON, "match_round").distinct()
    rounds = materialize_if_large(
        with_row_number(
            distinct_rounds, LEAGUE_SEASON, [F.desc("match_round")], "countdown"
        )
    )
    running_totals = (
        OrderedGroups.of(
            per_round.join(rounds, [*LEAGUE_SEASON, "match_round"]),
            TEAM_SEASON_KEY,
            ["match_round"],
        )
        .add(
            **{name: running_sum(name) for name in aggs}, next_played=lead("countdown")
        )
        .rows
    )
    forward_fill_range = F.sequence(
        "countdown", F.coalesce("next_played", F.lit(0)) + 1, F.lit(-1)
    )
    round_snapshots = running_totals.select(
        *TEAM_SEASON_KEY, *aggs, F.explode(forward_fill_range).alias("countdown")
    ).join(rounds, [*LEAGUE_SEASON, "countdown"])

    goal_difference = F.col("goals_scored") - F.col("goals_conceded")
    sort_order = [
        F.desc("points"),
        goal_difference.desc(),
        F.desc("goals_scored"),
        F.desc("won"),
        "team_id",
    ]
    ranked = with_row_number(
        round_snapshots, [*LEAGUE_SEASON, "countdown"], sort_order, "position"
    )
    return (
        OrderedGroups.of(ranked, TEAM_SEASON_KEY, ["match_round"])
        .add(previous_position=lag("position"))
        .rows.select(
            *LEAGUE_SEASON,
            "match_round",
            "team_id",
            "position",
            "previous_position",
            *aggs,
        )
    )


def head_to_head_standings(results: DataFrame, standings: DataFrame) -> DataFrame:
    """Re-rank `season_standings` using head-to-head results to break ties on points.

    The tiebreaker is applied once, not recursively. Teams that remain tied keep their original order.
    """
    overall = materialize_if_large(
        standings.select(
            *TEAM_SEASON_KEY, "points", F.col("position").alias("table_position")
        )
    )
    tie_key = [*LEAGUE_SEASON, "points"]
    home, away = (
        overall.select(*tie_key, F.col("team_id").alias(f"{side}_team_id"))
        for side in ("home", "away")
    )
    h2h_matches = results.join(home, [*LEAGUE_SEASON, "home_team_id"]).join(
        away, [*tie_key, "away_team_id"]
    )
    h2h_aggs = {
        "h2h_points": F.sum("points"),
        "h2h_goal_difference": F.sum(F.col("goals_for") - F.col("goals_against")),
        "h2h_goals": F.sum("goals_for"),
    }
    h2h_totals = (
        team_results(h2h_matches.drop("points"))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*[agg.alias(name) for name, agg in h2h_aggs.items()])
    )
    tie_counts = materialize_if_large(
        overall.groupBy(*tie_key).agg(F.count("*").alias("tied_teams"))
    )
    teams = (
        overall.join(h2h_totals, TEAM_SEASON_KEY, "left")
        .fillna(0, list(h2h_aggs))
        .join(tie_counts, tie_key)
    )
    sort_order = [F.desc("points"), *map(F.desc, h2h_aggs), "table_position"]
    return with_row_number(teams, LEAGUE_SEASON, sort_order, "position").select(
        *TEAM_SEASON_KEY,
        "position",
        "table_position",
        "points",
        "tied_teams",
        *h2h_aggs,
    )
