"""The four business reports.

The reports do not deduplicate the marts: a match that was loaded twice, or that has two coaches on one side, is
counted twice. See `matchmart.analysis` for versions that count each match once. All sorts treat null as the
largest value.

`matches` can be `fact_matches` or `weighted_matches`, which gives the same results from fewer rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.results import team_view
from matchmart.operators.ordered import with_row_number
from matchmart.operators.reshape import explode_sides
from matchmart.storage.scratch import materialize_if_large


def _row_weight(matches: DataFrame) -> Column:
    """Return the number of `fact_matches` rows that each row represents."""
    return F.col("copies") if "copies" in matches.columns else F.lit(1)


def _team_names(teams: DataFrame, id_column: str) -> DataFrame:
    return teams.select(F.col("id").cast("bigint").alias(id_column), "team_name")


def league_table(
    matches: DataFrame, teams: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Rank the teams that have finished both a home and an away match.

    All leagues and seasons are ranked together unless `per` lists columns to partition by. Each metric is the
    home total plus the away total, and is null if either is null. As a result, a team with no home points or
    no away points has null points and ranks at the top.
    """
    weight = _row_weight(matches)
    team_matches = matches.filter(football.is_finished()).select(
        "*", explode_sides(team_view)
    )

    def weighted_sum(value: Column) -> Column:
        is_home = F.col("is_home")
        return F.sum(F.when(is_home, value * weight)) + F.sum(
            F.when(~is_home, value * weight)
        )

    def weighted_count(condition: Column) -> Column:
        return weighted_sum(F.when(condition, 1).otherwise(0))

    metrics = {
        "matches_played": weighted_count(F.isnotnull("match_id")),
        "won": weighted_count(football.result() == "W"),
        "draw": weighted_count(football.result() == "D"),
        "lost": weighted_count(football.result() == "L"),
        "goals_scored": weighted_sum(F.col("goals_for")),
        "goals_conceded": weighted_sum(F.col("goals_against")),
        "points": weighted_sum(F.nullif(football.points(), F.lit(0))),
    }
    team_totals = (
        team_matches.groupBy(*per, "team_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .filter(F.isnotnull("matches_played"))
        .join(_team_names(teams, "team_id"), "team_id")
    )
    standings = with_row_number(
        team_totals, per, football.standings_order(), "position"
    )
    return standings.select(*per, "position", "team_name", *metrics).orderBy(
        *per, "position"
    )


def away_goals(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Sum the away goals in finished matches by team name, in descending order."""
    return (
        matches.filter(football.is_finished())
        .groupBy("away_team_id")
        .agg(F.sum(F.col("away_team_score") * _row_weight(matches)).alias("goals"))
        .join(_team_names(teams, "away_team_id"), "away_team_id")
        .groupBy("team_name")
        .agg(F.sum("goals").alias("goals"))
        .orderBy(F.desc_nulls_first("goals"), F.asc_nulls_last("team_name"))
    )


def cards_by_referee(matches: DataFrame, cards: DataFrame) -> DataFrame:
    """Count the cards shown by each referee, in descending order. Cards with a null `card_id` are not counted."""
    cards_per_match = materialize_if_large(
        cards.groupBy("match_id").agg(F.count("card_id").alias("cards"))
    )
    return (
        matches.join(cards_per_match, "match_id")
        .groupBy("referee")
        .agg(F.sum(F.col("cards") * _row_weight(matches)).alias("count"))
        .orderBy(F.desc("count"), F.asc_nulls_last("referee"))
    )


def top_scorers(
    matches: DataFrame,
    goals: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    last_round: int = 14,
    top_n: int = 3,
) -> DataFrame:
    """Return the top scorers through `last_round` by last known name and team, excluding own goals."""
    match_weights = (
        matches.filter(F.col("match_round") <= last_round)
        .groupBy("match_id")
        .agg(F.sum(_row_weight(matches)).alias("match_rows"))
    )
    goals_per_player = (
        goals.filter(~F.col("is_own_goal"))
        .join(materialize_if_large(match_weights), "match_id")
        .groupBy(F.col("scorer_player_id").alias("player_id"))
        .agg(
            F.sum(
                F.when(F.isnotnull("goal_id"), F.col("match_rows")).otherwise(0)
            ).alias("goals")
        )
    )
    return (
        goals_per_player.join(players, "player_id")
        .join(
            materialize_if_large(_team_names(teams, "last_known_team_id")),
            "last_known_team_id",
        )
        .groupBy("player_name", "team_name")
        .agg(F.sum("goals").alias("goals"))
        .orderBy(
            F.desc("goals"),
            F.asc_nulls_last("player_name"),
            F.asc_nulls_last("team_name"),
        )
        .limit(top_n)
    )
