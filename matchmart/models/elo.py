"""Compute Elo ratings without running a Spark job for every match day.

A rating depends on all earlier days, so a single pass is not enough. Instead, each block of teams replays its full
history in one task, using the previous iteration's ratings as estimates for opponents in other blocks. An error in
an estimate is damped about thirtyfold as it propagates to the opposing team, so the iterations converge quickly.
Only blocks whose estimates have changed are replayed.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.models.blocks import TeamBlocks
from matchmart.operators.keys import deduplicate_keys, semi_join, anti_join
from matchmart.operators.reshape import explode_alternatives
from matchmart.session import register_module_by_value
from matchmart.storage.scratch import discard, materialize

register_module_by_value(__name__)

INITIAL_RATING = 1500.0
HOME_ADVANTAGE = 60.0
RATING_SCALE = 400.0
K_FACTOR = 20.0

# Convergence threshold: iteration stops once no cross-block rating estimate changes by more than this.
TOLERANCE = 1e-7


def elo_ratings(team_matches: DataFrame, blocks: TeamBlocks) -> DataFrame:
    """Compute each team's rating before and after each of its match dates, from `team_results`."""
    matches = team_matches.select(
        "match_id",
        "team_id",
        "opponent_id",
        F.unix_date("match_date").alias("day"),
        F.when(F.col("is_home"), HOME_ADVANTAGE)
        .otherwise(-HOME_ADVANTAGE)
        .alias("advantage"),
        ((F.signum(F.col("goals_for") - F.col("goals_against")) + 1) / 2).alias(
            "actual"
        ),
    )
    history = _build_rating_history(
        _iterate_until_converged(materialize(_place(matches, blocks)))
    )
    return history.select(
        "team_id",
        F.date_from_unix_date("day").alias("match_date"),
        "rating_before",
        "rating_after",
        "matches_played",
    )


def _place(matches: DataFrame, blocks: TeamBlocks) -> DataFrame:
    """Assign each row to its team's `block`, and add the blocks that own the team and its opponent (`*_home`).

    An oversized team has no owning block. Its rows are hash-partitioned across all blocks by `match_id`.
    """
    owner_blocks = blocks.teams.select(
        "team_id", F.when(~F.col("is_oversized"), F.col("block"))
    )
    for column in ("team_id", "opponent_id"):
        matches = matches.join(owner_blocks.toDF(column, f"{column}_home"), column)
    fallback_block = F.pmod(F.xxhash64("match_id"), F.lit(blocks.count))
    return matches.withColumn("block", F.coalesce("team_id_home", fallback_block))


def _iterate_until_converged(matches: DataFrame) -> DataFrame:
    """Return each row's converged rating `change`. Each iteration makes one more day exact, so the loop terminates."""
    teams = explode_alternatives(
        *[
            {"rated": column, "home": f"{column}_home"}
            for column in ("team_id", "opponent_id")
        ]
    )
    external_teams = matches.select("block", "day", teams).where(
        ~F.col("block").eqNullSafe(F.col("home"))
    )
    estimates = external_teams.select(
        "block", F.col("rated").alias("team_id"), "day"
    ).distinct()
    estimates = materialize(estimates.withColumn("rating", F.lit(INITIAL_RATING)))
    changes = materialize(_replay_blocks(matches, estimates))
    while True:
        is_stale = (F.abs(F.col("rating") - F.col("rating_before")) > TOLERANCE).alias(
            "moved"
        )
        joined = estimates.join(_build_rating_history(changes), ["team_id", "day"])
        new_estimates = materialize(
            joined.select(
                "block",
                "team_id",
                "day",
                F.col("rating_before").alias("rating"),
                is_stale,
            )
        )
        stale_blocks = new_estimates.where("moved").select("block")
        if stale_blocks.isEmpty():
            return changes
        stale_blocks = deduplicate_keys(stale_blocks)
        replayed = _replay_blocks(
            semi_join(matches, stale_blocks), semi_join(new_estimates, stale_blocks)
        )
        new_changes = materialize(anti_join(changes, stale_blocks).union(replayed))
        discard(estimates, changes)
        estimates, changes = new_estimates, new_changes


def _replay_blocks(matches: DataFrame, estimates: DataFrame) -> DataFrame:
    grouped_matches = matches.select(
        "block", "team_id", "opponent_id", "day", "advantage", "actual"
    ).groupBy("block")
    return grouped_matches.cogroup(estimates.groupBy("block")).applyInPandas(
        _replay_block, "block bigint, team_id bigint, day int, change double"
    )


def _build_rating_history(changes: DataFrame) -> DataFrame:
    """Build each team's rating history from the cumulative sum of its rating changes."""
    daily = changes.groupBy("team_id", "day").agg(
        F.sum("change").alias("change"), F.count("*").alias("played")
    )
    # After aggregation, each window partition has at most one row per calendar day.
    team_window = Window.partitionBy("team_id").orderBy("day")
    return daily.withColumn(
        "rating_after", INITIAL_RATING + F.sum("change").over(team_window)
    ).select(
        "team_id",
        "day",
        F.lag("rating_after", default=INITIAL_RATING)
        .over(team_window)
        .alias("rating_before"),
        "rating_after",
        F.sum("played").over(team_window).alias("matches_played"),
    )


def _replay_block(block: pd.DataFrame, guests: pd.DataFrame) -> pd.DataFrame:
    """Compute the rating `change` for each row in a block, processing one day at a time as a vectorized batch.

    `guests` holds the rating estimates for teams that the block does not own.
    """
    block, id_columns = block.sort_values("day"), ["team_id", "opponent_id"]
    team_ids, team_idx = np.unique(block[id_columns].to_numpy(), return_inverse=True)
    lookup = guests.set_index(["team_id", "day"])["rating"]
    estimates = np.column_stack(
        [
            lookup.reindex(pd.MultiIndex.from_frame(block[[column, "day"]]))
            for column in id_columns
        ]
    )
    team_idx = team_idx.reshape(-1, 2)
    advantage = block["advantage"].to_numpy()
    actual = block["actual"].to_numpy()
    ratings = np.full(len(team_ids), INITIAL_RATING)
    changes = np.empty(len(block))
    for day_rows in np.split(
        np.arange(len(block)), np.flatnonzero(np.diff(block["day"])) + 1
    ):
        team_elo, opponent_elo = np.where(
            np.isnan(estimates[day_rows]),
            ratings[team_idx[day_rows]],
            estimates[day_rows],
        ).T
        expected = 1 / (
            1 + 10 ** ((opponent_elo - team_elo - advantage[day_rows]) / RATING_SCALE)
        )
        changes[day_rows] = K_FACTOR * (actual[day_rows] - expected)
        np.add.at(ratings, team_idx[day_rows, 0], changes[day_rows])
    return block[["block", "team_id", "day"]].assign(change=changes)
