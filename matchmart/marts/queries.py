"""Entry points that build the marts, reports and base tables from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.marts import catalog, dimensions, facts, reports, results, statistics
from matchmart.schemas import LEAGUE_SEASON
from matchmart.sources.tables import read_raw, read_responses

SQUAD_TOTALS_SQL = """
WITH events AS (
    SELECT scorer_player_id AS player_id, goal_id, NULL AS card_id
    FROM fact_match_goalscorers
    WHERE NOT is_own_goal
    UNION
    SELECT player_id, NULL, card_id FROM fact_match_cards
),
per_player AS (
    SELECT player_id, count(goal_id) AS goals, count(card_id) AS cards FROM events GROUP BY player_id
),
squads AS (
    SELECT last_known_team_id, count(*) AS players, sum(goals) AS goals, sum(cards) AS cards
    FROM dim_players LEFT JOIN per_player USING (player_id)
    WHERE player_id <> 0
    GROUP BY last_known_team_id
)
SELECT
    id AS team_id,
    team_name,
    coalesce(players, 0) AS players,
    coalesce(goals, 0) AS goals,
    coalesce(cards, 0) AS cards
FROM dim_teams LEFT JOIN squads ON last_known_team_id = id
WHERE id IS NOT NULL
"""


def fact_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed match fact table with both coaches and the outcome."""
    return facts.fact_matches(read_raw(spark, data_dir))


def fact_matches_one_coach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match fact table with one coach per side to avoid join fan-out."""
    return facts.fact_matches_one_coach(read_raw(spark, data_dir))


def fact_match_goalscorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the goal fact table with scorer, assist, minute, stoppage time, and own-goal and penalty flags."""
    return facts.fact_match_goalscorers(read_raw(spark, data_dir))


def fact_match_player_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed lineup fact table with the starters and substitutes of both sides."""
    return facts.fact_match_player_lineups(read_raw(spark, data_dir))


def fact_match_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card fact table with player, colour, half and time."""
    return facts.fact_match_cards(read_raw(spark, data_dir))


def fact_match_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed fact table of fetched match statistics, such as shots, corners and possession."""
    return statistics.fact_match_statistics(
        statistics.extract_raw_tables(read_responses(spark, data_dir))["statistics"]
    )


def team_season_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare team and opponent statistics per league season, with the points earned when the team's was higher."""
    raw = statistics.extract_raw_tables(read_responses(spark, data_dir))
    match_stats = statistics.fact_match_statistics(
        raw["statistics"], *statistics.PULL_ORDER
    )
    return statistics.team_season_statistics(
        match_stats, results.team_results(results.match_results(raw["matches"]))
    )


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's earliest name, badge and country."""
    return dimensions.dim_teams(read_raw(spark, data_dir))


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's last known name, shirt number and team."""
    return dimensions.dim_players(read_raw(spark, data_dir))


def dim_coaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coach's last known name and team."""
    return dimensions.dim_coaches(read_raw(spark, data_dir))


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all teams by points from finished matches."""
    raw = read_raw(spark, data_dir)
    return reports.league_table(facts.weighted_matches(raw), dimensions.dim_teams(raw))


def league_table_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table report for every league season, as if each had been loaded separately."""
    raw = read_raw(spark, data_dir)
    return reports.league_table(
        facts.weighted_matches(raw), dimensions.dim_teams(raw), per=LEAGUE_SEASON
    )


def away_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total away goals scored by each team."""
    raw = read_raw(spark, data_dir)
    return reports.away_goals(facts.weighted_matches(raw), dimensions.dim_teams(raw))


def cards_by_referee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cards shown by each referee."""
    raw = read_raw(spark, data_dir)
    return reports.cards_by_referee(
        facts.weighted_matches(raw), facts.fact_match_cards(raw)
    )


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three scorers through round 14, excluding own goals."""
    raw = read_raw(spark, data_dir)
    return reports.top_scorers(
        facts.weighted_matches(raw),
        facts.fact_match_goalscorers(raw),
        dimensions.dim_players(raw),
        dimensions.dim_teams(raw),
    )


def sql_over_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the mart views with SQL to get player, goal and card totals per squad."""
    return catalog.run_sql(
        spark, catalog.build_mart_views(read_raw(spark, data_dir)), SQUAD_TOTALS_SQL
    )


def match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per finished match, without duplicates from reloads or coach join fan-out."""
    return results.match_results(read_raw(spark, data_dir)["matches"])


def team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per finished match and team, with the result and points."""
    return results.team_results(match_results(spark, data_dir))


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per identified player, finished match and team."""
    return results.player_appearances(
        match_results(spark, data_dir), fact_match_player_lineups(spark, data_dir)
    )


def goal_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished match's deduplicated goals, numbered in order, with the running score."""
    goals = results.deduplicate_goals(
        match_results(spark, data_dir), read_raw(spark, data_dir)["goalscorer"]
    )
    return results.goal_timeline(goals).drop(*LEAGUE_SEASON)
