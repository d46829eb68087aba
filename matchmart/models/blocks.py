"""Partition teams into size-bounded blocks so that most matches fall within a single block."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.marts.facts import typed_matches
from matchmart.operators.ordered import OrderedGroups, running_sum
from matchmart.session import max_group_rows
from matchmart.storage.scratch import materialize, materialize_if_large

# Blocks are not shrunk below this size just to increase parallelism.
MIN_BLOCK_ROWS = 1000


@dataclass(frozen=True)
class TeamBlocks:
    """Block assignments: `teams` holds each `team_id` with its `matches_played` and a `block` index below `count`.

    `is_oversized` flags teams with too many matches to fit in any block. The remaining teams in a block have
    at most `max_group_rows` matches in total.
    """

    teams: DataFrame
    count: int


def assign_team_blocks(team_matches: DataFrame, raw_matches: DataFrame) -> TeamBlocks:
    """Pack the teams from `team_results` into blocks by cumulative match count.

    Teams are promoted and relegated between a country's leagues, so a country is kept in one block if it fits.
    Otherwise it is split by league, and a league that is still too large is split by team. Partitioning quality
    affects only how many iterations a model needs, not its results.
    """
    spark = team_matches.sparkSession
    league_countries = (
        typed_matches(raw_matches)
        .groupBy("league_id")
        .agg(F.max("country_id").alias("country_id"))
    )
    teams = team_units = materialize(
        team_matches.groupBy("team_id", "league_id")
        .agg(F.count("*").alias("played"))
        .groupBy("team_id")
        .agg(
            F.sum("played").alias("matches_played"),
            F.max_by("league_id", F.struct("played", "league_id")).alias("league_id"),
        )
        .join(materialize_if_large(league_countries), "league_id")
    )
    total_rows = teams.agg(F.sum("matches_played")).first()[0] or 0
    # A block starts every `stride` rows and its last unit is never split, so it stays below `2 * stride` rows.
    rows_per_core = max(
        math.ceil(total_rows / spark.sparkContext.defaultParallelism), MIN_BLOCK_ROWS
    )
    stride = min(rows_per_core, math.ceil(max_group_rows(spark) / 2))

    # A unit (teams packed together) is identified by the lowest team id in its country or league.
    for level in ("country_id", "league_id"):
        unit_id = F.when(F.sum("matches_played") <= stride, F.min("team_id")).alias(
            f"{level}_unit"
        )
        team_units = team_units.join(
            materialize_if_large(teams.groupBy(level).agg(unit_id)), level, "left"
        )
    team_units = materialize(
        team_units.withColumn(
            "unit", F.coalesce("country_id_unit", "league_id_unit", "team_id")
        )
    )
    units = team_units.groupBy("unit").agg(
        F.sum("matches_played").alias("weight"),
        F.min(F.struct("country_id", "league_id")).alias("origin"),
    )
    unit_offsets = (
        OrderedGroups.of(units, [], ["origin", "unit"])
        .add(end=running_sum("weight"))
        .rows
    )
    unit_blocks = unit_offsets.select(
        "unit", F.expr(f"(end - weight) div {stride}").alias("block")
    )
    is_oversized = (F.col("matches_played") > stride).alias("is_oversized")
    assignments = team_units.join(unit_blocks, "unit").select(
        "team_id", "matches_played", "block", is_oversized
    )
    return TeamBlocks(materialize(assignments), max(math.ceil(total_rows / stride), 1))
