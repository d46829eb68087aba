"""Registry of marts and reports, with helpers for querying the marts in SQL."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from matchmart.functions.parsing import LENIENT, ValueParser
from matchmart.marts import dimensions, facts, reports
from matchmart.sources.tables import Tables

# Mart tables in build order. Each reads only raw tables.
MODELS: Mapping[str, Callable[[Tables, ValueParser], DataFrame]] = {
    "fact_matches": facts.fact_matches,
    "fact_match_goalscorers": facts.fact_match_goalscorers,
    "fact_match_player_lineups": facts.fact_match_player_lineups,
    "dim_teams": dimensions.dim_teams,
    "dim_players": dimensions.dim_players,
    "dim_coaches": dimensions.dim_coaches,
    "fact_match_cards": facts.fact_match_cards,
}

# Functions that build each report from the marts, keyed by output file name.
REPORTS: Mapping[str, Callable[[Tables], DataFrame]] = {
    "query_a": lambda marts: reports.league_table(
        marts["fact_matches"], marts["dim_teams"]
    ),
    "query_b": lambda marts: reports.away_goals(
        marts["fact_matches"], marts["dim_teams"]
    ),
    "query_c": lambda marts: reports.cards_by_referee(
        marts["fact_matches"], marts["fact_match_cards"]
    ),
    "query_d": lambda marts: reports.top_scorers(
        marts["fact_matches"],
        marts["fact_match_goalscorers"],
        marts["dim_players"],
        marts["dim_teams"],
    ),
}

# The marts that the reports depend on.
REPORT_INPUTS = (
    "fact_matches",
    "fact_match_goalscorers",
    "fact_match_cards",
    "dim_teams",
    "dim_players",
)


def build_mart_views(raw: Tables) -> Tables:
    """Build all marts as lazy DataFrames over the raw tables, so that a query computes only what it uses."""
    return {name: model(raw, LENIENT) for name, model in MODELS.items()}


def run_sql(
    spark: SparkSession, tables: Tables, statement: str, **parameters: object
) -> DataFrame:
    """Register `tables` as temporary views and run one SQL statement, binding `parameters` to `:name` markers.

    Statements with no result set run eagerly and return a DataFrame with no columns. Failures raise an exception.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, parameters)
