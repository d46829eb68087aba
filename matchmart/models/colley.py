"""Colley season ratings (win-loss records adjusted for strength of schedule) and pools of comparable teams."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.models.blocks import TeamBlocks
from matchmart.operators.components import connected_components
from matchmart.operators.relaxation import (
    BlockLinks,
    conjugate_gradient,
    solve_in_blocks,
)
from matchmart.session import register_module_by_value
from matchmart.storage.scratch import materialize_if_large

register_module_by_value(__name__)


def colley_ratings(team_matches: DataFrame, blocks: TeamBlocks) -> DataFrame:
    """Compute each team's Colley rating per season, across all leagues, from `team_results`.

    For every team, rating * (2 + matches) = 1 + (won - lost) / 2 + the sum of its opponents' ratings.
    """

    def build_node_id(team_column: str) -> Column:
        return F.concat_ws(" in ", team_column, "league_year")

    team_totals = team_matches.groupBy("league_year", "team_id").agg(
        F.count("*").alias("matches_played"), *football.result_counts()
    )
    nodes = team_totals.join(
        blocks.teams.select("team_id", "block"), "team_id"
    ).withColumns(
        {
            "node": build_node_id("team_id"),
            "block": F.xxhash64("block", "league_year"),
            "value": F.lit(0.5),
        }
    )
    edges = team_matches.groupBy(
        build_node_id("team_id").alias("node"),
        build_node_id("opponent_id").alias("other"),
    ).agg(F.count("*").alias("weight"))
    return solve_in_blocks(nodes, edges, _solve_block).select(
        "league_year",
        "team_id",
        "matches_played",
        "won",
        "lost",
        F.col("value").alias("rating"),
    )


def _solve_block(teams: pd.DataFrame, meetings: BlockLinks) -> np.ndarray:
    diagonal = 2.0 + teams["matches_played"].to_numpy()
    rhs = (1 + (teams["won"] - teams["lost"]) / 2 + teams["outside"]).to_numpy()
    return conjugate_gradient(
        lambda ratings: diagonal * ratings - meetings.gather(ratings),
        diagonal,
        rhs,
        1e-13,
    )


def rating_pools(results: DataFrame) -> DataFrame:
    """Find the connected components (pools) of each season's match graph. Ratings are only comparable within a pool."""
    pool_keys = ["league_year", "pool_id"]
    edges = results.select(
        "league_year",
        F.col("home_team_id").alias("a"),
        F.col("away_team_id").alias("b"),
    )
    members = materialize_if_large(
        connected_components(edges, ["league_year"]).toDF(
            "league_year", "team_id", "pool_id"
        )
    )
    home_team_leagues = results.select(
        "league_year", F.col("home_team_id").alias("team_id"), "league_id"
    ).distinct()
    sizes = (
        members.join(home_team_leagues, ["league_year", "team_id"], "left")
        .groupBy(*pool_keys)
        .agg(
            F.count_distinct("team_id").alias("pool_teams"),
            F.count_distinct("league_id").alias("pool_leagues"),
        )
    )
    return members.join(materialize_if_large(sizes), pool_keys).select(
        *members.columns, "pool_teams", "pool_leagues"
    )
