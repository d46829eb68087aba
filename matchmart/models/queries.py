"""Entry points that compute ratings and forecasts from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.marts.base import BaseTables
from matchmart.marts.dimensions import dim_teams
from matchmart.marts.queries import match_results
from matchmart.marts.results import team_results
from matchmart.models import colley, elo, forecasts, goal_model, styles, unusual
from matchmart.models.blocks import TeamBlocks, assign_team_blocks
from matchmart.models.finish_odds import finish_odds
from matchmart.sources.tables import read_raw
from matchmart.storage.scratch import materialize


def _load_sides_and_blocks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, TeamBlocks]:
    sides_df = team_results(materialize(match_results(spark, data_dir)))
    return sides_df, assign_team_blocks(sides_df, read_raw(spark, data_dir)["matches"])


def _load_forecasts_and_sides(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    sides_df, blocks = _load_sides_and_blocks(spark, data_dir)
    fixtures_df = goal_model.open_fixtures(read_raw(spark, data_dir)["matches"])
    return (
        goal_model.forecast_fixtures(
            fixtures_df, goal_model.fit_goal_model(sides_df, blocks)
        ),
        sides_df,
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Elo rating history across leagues and seasons."""
    return elo.elo_ratings(*_load_sides_and_blocks(spark, data_dir))


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's Colley rating per season: wins and losses adjusted for strength of schedule."""
    return colley.colley_ratings(*_load_sides_and_blocks(spark, data_dir))


def team_rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into connected components of each season's match graph, within which ratings are comparable."""
    return colley.rating_pools(BaseTables.read(spark, data_dir).results)


def team_goal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's attack and defence strengths, fitted to the goals in all finished matches."""
    return goal_model.fit_goal_model(*_load_sides_and_blocks(spark, data_dir)).strengths


def season_points_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each team's season points over its remaining fixtures."""
    return goal_model.project_season_points(*_load_forecasts_and_sides(spark, data_dir))


def season_finish_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's probability of finishing first, in the top three or last after the remaining fixtures."""
    return finish_odds(
        *_load_forecasts_and_sides(spark, data_dir),
        dim_teams(read_raw(spark, data_dir))
    )


def match_outcome_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities for the latest season, training on earlier seasons."""
    return forecasts.forecast_outcomes(BaseTables.read(spark, data_dir).team_results)


def card_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the card count of each match in the latest season from its referee and teams."""
    return forecasts.forecast_cards(BaseTables.read(spark, data_dir).results_with_cards)


def starting_lineup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recently named player's probability of starting the team's next match."""
    return forecasts.forecast_starters(BaseTables.read(spark, data_dir).appearances)


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster team seasons across all leagues into five playing styles."""
    return styles.team_style_clusters(team_results(match_results(spark, data_dir)))


def unusual_match_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all matches by how anomalous their score, goal times, cards or line-ups are, with the main reason."""
    base_tables = BaseTables.read(spark, data_dir)
    return unusual.rank_unusual_matches(
        base_tables.results_with_cards, base_tables.goals, base_tables.starts
    )
