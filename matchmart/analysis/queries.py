"""Query entry points that run each season analysis on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from matchmart.analysis import discipline, goals, history, players, standings, teams
from matchmart.marts import dimensions, facts
from matchmart.marts.base import BaseTables
from matchmart.marts.queries import match_results, team_results
from matchmart.sources.tables import read_deliveries, read_raw


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings for each league season, counting each match once."""
    team_names = dimensions.dim_teams(read_raw(spark, data_dir))
    return standings.season_standings(team_results(spark, data_dir), team_names)


def standings_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings after each round."""
    return standings.standings_by_round(BaseTables.read(spark, data_dir).team_results)


def head_to_head_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league standings using head-to-head results to break ties on points."""
    base = BaseTables.read(spark, data_dir)
    overall_standings = standings.season_standings(base.team_results, base.teams)
    return standings.head_to_head_standings(base.results, overall_standings)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's recent form and rest days before each match."""
    return teams.team_form(team_results(spark, data_dir))


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest and current winning, unbeaten, losing and clean-sheet streaks."""
    return teams.team_streaks(team_results(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time head-to-head record for each pair of teams that have played each other."""
    return teams.head_to_head_records(team_results(spark, data_dir))


def home_advantage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home advantage and scoring metrics by league season, league, season and overall."""
    return teams.home_advantage_totals(match_results(spark, data_dir))


def formation_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate results by team formation and opponent formation."""
    return teams.formation_matchups(match_results(spark, data_dir))


def coach_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's coach tenures, with their results and the previous coach's points per match."""
    return teams.coach_tenures(
        team_results(spark, data_dir),
        facts.union_coach_tables(read_raw(spark, data_dir)),
    )


def comeback_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each team recovered after trailing and dropped after leading."""
    base = BaseTables.read(spark, data_dir)
    return goals.comeback_points(base.results, base.timeline)


def goal_timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals per league season in 15-minute buckets."""
    return goals.goal_timing_profile(BaseTables.read(spark, data_dir).timeline)


def season_top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top scorers per league season, including ties, with the team each scored the most goals for."""
    base = BaseTables.read(spark, data_dir)
    return goals.season_top_scorers(base.results, base.raw)


def assist_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assists in both directions for each provider-scorer pair."""
    return goals.assist_partnerships(
        facts.fact_match_goalscorers(read_raw(spark, data_dir))
    )


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appearances, goals, assists and cards to one row per player and league season."""
    base = BaseTables.read(spark, data_dir)
    return players.player_season_stats(
        base.results,
        base.lineups,
        facts.fact_match_goalscorers(base.raw),
        facts.fact_match_cards(base.raw),
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's consecutive appearances for a team into spells."""
    return players.player_team_spells(BaseTables.read(spark, data_dir).appearances)


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player transfers by source and destination team."""
    return players.transfer_flows(BaseTables.read(spark, data_dir).appearances)


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared starts for each pair of teammates, and aggregate the team's results in those matches."""
    base = BaseTables.read(spark, data_dir)
    return players.teammate_pairs(base.starts, base.team_results)


def lineup_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's starting lineup changes between consecutive matches."""
    return players.lineup_rotation(BaseTables.read(spark, data_dir).starts)


def referee_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each referee's card rate alongside the league rate, with home and away card counts."""
    return discipline.referee_season_profile(
        BaseTables.read(spark, data_dir).results_with_cards
    )


def red_card_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals scored and conceded before and after each team's first red card in a match."""
    base = BaseTables.read(spark, data_dir)
    return discipline.red_card_impact(base.team_results, base.goals, base.raw["cards"])


def card_suspensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspensions for red or accumulated yellow cards, and flag players still listed for the next match."""
    base = BaseTables.read(spark, data_dir)
    return discipline.card_suspensions(
        base.team_results, base.appearances, facts.fact_match_cards(base.raw)
    )


def match_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to status, date, time, score or referee between consecutive versions of a match."""
    return history.match_change_feed(read_deliveries(spark, data_dir))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of team names and badges, with validity dates."""
    return history.team_name_history(read_raw(spark, data_dir)["matches"])
