"""Probabilities of finishing first, in the top three or last, from a Monte Carlo simulation of remaining fixtures.

Each fixture has its own random seed, so both teams draw the same scores even when simulated in different tasks.
A league can therefore be ranked in size-bounded shards (`heat` is the shard index and `heats` the shard count).
Only a shard's top three and last team can affect the result, so these are merged in stages until one shard remains.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.football import DRAW_POINTS, WIN_POINTS
from matchmart.operators.ordered import with_row_number
from matchmart.operators.reshape import union_all
from matchmart.schemas import LEAGUE_SEASON
from matchmart.session import register_module_by_value, shuffle_partitions
from matchmart.storage.scratch import materialize, materialize_if_large

register_module_by_value(__name__)

# At this sample size, a probability error of 0.04 is more than seven standard deviations.
NUM_SIMULATIONS = 8192
TEAMS_PER_SHARD = 64
TOP_POSITIONS = 3

TEAM_SEASON = [*LEAGUE_SEASON, "team_id"]
PROBABILITY_COLUMNS = ["p_first", "p_top_three", "p_last"]

# Ranking criteria, sorted descending. Goals conceded is implied by these, and `seat` breaks ties by name and id.
_RANKING_COLUMNS = ["points", "difference", "scored", "won"]
_SHARD_KEYS = [*LEAGUE_SEASON, "heats", "heat"]
_SHARD_RESULT_SCHEMA = """
    league_id bigint, league_year string, heats bigint, heat bigint, contenders binary,
    seat bigint, p_first double, p_top_three double, p_last double
"""


def finish_odds(
    forecasts: DataFrame,
    team_matches: DataFrame,
    teams: DataFrame,
    shard_size: int = TEAMS_PER_SHARD,
) -> DataFrame:
    """Estimate each team's finishing probabilities for the league seasons in `forecasts`.

    The inputs come from `forecast_fixtures`, `team_results` and `dim_teams`, respectively.
    """
    forecasts = materialize(forecasts)
    standings = materialize(_standings_with_tiebreaker(forecasts, team_matches, teams))
    shard_counts = materialize_if_large(
        standings.groupBy(*LEAGUE_SEASON).agg(
            F.ceil(F.count("*") / shard_size).alias("heats")
        )
    )
    sharded_teams = standings.join(shard_counts, LEAGUE_SEASON).withColumn(
        "heat", F.col("seat") % F.col("heats")
    )
    stages = [
        _run_shards(sharded_teams.join(forecasts, TEAM_SEASON, "left"), _simulate_shard)
    ]
    while not (unmerged := stages[-1].where(F.col("heats") > 1)).isEmpty():
        next_stage = unmerged.withColumn(
            "heats", F.ceil(F.col("heats") / max(shard_size // (TOP_POSITIONS + 1), 2))
        )
        stages.append(
            _run_shards(
                next_stage.withColumn("heat", F.col("heat") % F.col("heats")),
                _merge_contenders,
            )
        )
    probabilities = (
        union_all(stages)
        .where(F.col("heats") == 1)
        .select(*LEAGUE_SEASON, "seat", *PROBABILITY_COLUMNS)
    )
    team_odds = standings.join(probabilities, [*LEAGUE_SEASON, "seat"], "left").fillna(
        0.0, PROBABILITY_COLUMNS
    )
    return team_odds.select(
        *TEAM_SEASON, "open_fixtures", "points", *PROBABILITY_COLUMNS
    )


def _standings_with_tiebreaker(
    forecasts: DataFrame, team_matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each team's current totals and its final tiebreaker, `seat`: a row number ordered by name and id."""
    played = team_matches.join(
        forecasts.select(*LEAGUE_SEASON).distinct(), LEAGUE_SEASON, "left_semi"
    )
    team_totals = (
        union_all([played, forecasts])
        .groupBy(*TEAM_SEASON)
        .agg(
            F.count("seed").alias("open_fixtures"),
            F.sum("points").alias("points"),
            F.sum(F.col("goals_for") - F.col("goals_against")).alias("difference"),
            F.sum("goals_for").alias("scored"),
            F.count_if(F.col("result") == "W").alias("won"),
        )
        .fillna(0, _RANKING_COLUMNS)
    )
    standings = team_totals.join(
        teams.select(F.col("id").cast("bigint").alias("team_id"), "team_name"),
        "team_id",
        "left",
    )
    return with_row_number(
        standings, LEAGUE_SEASON, [F.asc_nulls_last("team_name"), "team_id"], "seat"
    ).drop("team_name")


def _run_shards(
    df: DataFrame, shard_fn: Callable[[pd.DataFrame], np.ndarray]
) -> DataFrame:
    def process_shard(heat: pd.DataFrame) -> pd.DataFrame:
        return _summarize_shard(heat.iloc[0][_SHARD_KEYS].to_dict(), shard_fn(heat))

    # Shards are small but compute-heavy, so set an explicit partition count to stop AQE coalescing them by size.
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *_SHARD_KEYS)
    return materialize(
        repartitioned.groupBy(*_SHARD_KEYS).applyInPandas(
            process_shard, _SHARD_RESULT_SCHEMA
        )
    )


def _simulate_shard(heat: pd.DataFrame) -> np.ndarray:
    """Simulate a shard's final totals, shaped (criterion, simulation, team). The last criterion is `-seat`."""
    final_totals = []
    for tiebreaker, fixtures in heat.groupby("seat"):
        totals = np.array([*fixtures[_RANKING_COLUMNS].iloc[0], -tiebreaker], np.int64)[
            :, None
        ].repeat(NUM_SIMULATIONS, axis=1)
        for fixture in fixtures.dropna(subset="seed").itertuples():
            step = 1 if fixture.is_home else -1
            # Round to keep sampling deterministic: the last digits of the fitted means depend on row order.
            means = np.round([fixture.own, fixture.other][::step], 3)
            scored, conceded = (
                np.random.default_rng(int(fixture.seed, 16))
                .poisson(means, (NUM_SIMULATIONS, 2))
                .T[::step]
            )
            points = WIN_POINTS * (scored > conceded) + DRAW_POINTS * (
                scored == conceded
            )
            totals[:-1] += [points, scored - conceded, scored, scored > conceded]
        final_totals.append(totals)
    return np.stack(final_totals, axis=2)


def _merge_contenders(heat: pd.DataFrame) -> np.ndarray:
    shape = (len(_RANKING_COLUMNS) + 1, NUM_SIMULATIONS, -1)
    return np.concatenate(
        [
            np.frombuffer(buffer, np.int64).reshape(shape)
            for buffer in heat["contenders"]
        ],
        axis=2,
    )


def _summarize_shard(heat: dict, final_totals: np.ndarray) -> pd.DataFrame:
    """Return each simulation's serialized contenders if other shards remain, otherwise the probabilities by `seat`."""
    rank_order = np.lexsort(final_totals[::-1])[:, ::-1]
    contenders = np.take_along_axis(
        final_totals,
        np.delete(rank_order, np.s_[TOP_POSITIONS:-1], axis=1)[None],
        axis=2,
    )
    if heat["heats"] > 1:
        return pd.DataFrame(
            [
                {
                    **heat,
                    "contenders": contenders.tobytes(),
                    **dict.fromkeys(["seat", *PROBABILITY_COLUMNS]),
                }
            ]
        )
    team_keys = -contenders[-1]
    finishers = zip(
        PROBABILITY_COLUMNS,
        (team_keys[:, 0], team_keys[:, :TOP_POSITIONS], team_keys[:, -1]),
        strict=True,
    )
    probabilities = pd.DataFrame(
        {
            name: pd.Series(keys.ravel()).value_counts() / NUM_SIMULATIONS
            for name, keys in finishers
        }
    )
    return (
        probabilities.rename_axis("seat").reset_index().assign(**heat, contenders=None)
    )
