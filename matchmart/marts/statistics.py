"""Typed fact table and team season aggregates for the feed's match statistics (shots, corners, possession, etc.)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT
from matchmart.marts.facts import natural_key
from matchmart.operators.nested import split_documents
from matchmart.operators.pick import greatest_per_key
from matchmart.schemas import LEAGUE_SEASON, MATCH_WITH_STATISTICS_SCHEMA, SIDES
from matchmart.sources.layout import PARENT_KEY, PARENT_TABLE
from matchmart.sources.responses import explode_documents, with_documents
from matchmart.sources.tables import Tables
from matchmart.storage.scratch import materialize

PULL_ORDER = ["fetched_at", "response_id"]


def extract_raw_tables(responses: DataFrame) -> Tables:
    """Extract the raw `matches` and `statistics` tables from valid responses, including the `PULL_ORDER` columns."""
    documents = materialize(
        explode_documents(
            with_documents(responses, MATCH_WITH_STATISTICS_SCHEMA), *PULL_ORDER
        )
    )
    return split_documents(
        documents, PARENT_TABLE, PARENT_KEY, PULL_ORDER, null_elements=False
    )


def fact_match_statistics(statistics: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one typed row per raw statistic, followed by `extra_columns`. A value such as `55%` is parsed as 55."""
    return statistics.select(
        natural_key("match_id", "type").alias("statistic_id"),
        LENIENT.long("match_id").alias("match_id"),
        F.col("type").alias("statistic_type"),
        *[
            LENIENT.long(F.regexp_replace(F.trim(side), r"%\z", "")).alias(
                f"{side}_value"
            )
            for side in SIDES
        ],
        (_is_percentage("home") | _is_percentage("away")).alias("is_percentage"),
        *extra_columns,
    )


def team_season_statistics(
    match_stats: DataFrame, team_matches: DataFrame
) -> DataFrame:
    """Compare team and opponent statistics per league season, with the points earned when the team's was higher.

    `match_stats` is `fact_match_statistics` with the `PULL_ORDER` columns, and `team_matches` is `team_results`. If a
    match was fetched more than once, the latest complete record of each statistic is used.
    """
    keys = ["match_id", "statistic_type"]
    values = ["home_value", "away_value"]
    complete_stats = match_stats.select(*keys, *PULL_ORDER, *values).dropna(
        subset=[*keys, *values]
    )
    team_value, opponent_value = (
        F.when(F.col("is_home"), F.col(a)).otherwise(F.col(b))
        for a, b in (values, values[::-1])
    )
    return (
        greatest_per_key(complete_stats, keys, [*PULL_ORDER, *values])
        .join(team_matches, "match_id")
        .groupBy(*LEAGUE_SEASON, "team_id", "statistic_type")
        .agg(
            F.count("*").alias("match_count"),
            F.avg(team_value).alias("mean_for"),
            F.avg(opponent_value).alias("mean_against"),
            F.count_if(team_value > opponent_value).alias("matches_ahead"),
            F.sum(
                F.when(team_value > opponent_value, F.col("points")).otherwise(0)
            ).alias("points_ahead"),
        )
    )


def _is_percentage(side: str) -> Column:
    return F.coalesce(F.trim(side).endswith("%"), F.lit(False))
