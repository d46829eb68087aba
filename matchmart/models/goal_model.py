"""A Poisson goal model with per-team attack and defence strengths, and the fixture forecasts based on it."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import football
from matchmart.marts.facts import typed_matches
from matchmart.models.blocks import TeamBlocks
from matchmart.operators.relaxation import (
    BlockLinks,
    ConvergenceError,
    conjugate_gradient,
    solve_in_blocks,
)
from matchmart.operators.reshape import (
    Fields,
    explode_sides,
    explode_alternatives,
    record,
)
from matchmart.schemas import LEAGUE_SEASON, SIDES
from matchmart.session import register_module_by_value
from matchmart.storage.scratch import materialize_if_large

register_module_by_value(__name__)

# L2 penalty on the log strengths, which shrinks the strengths of teams with few matches towards 1.
PENALTY = 2.5

# Newton's method stops when the step is below the tolerance, or when the gradient is so small relative to
# the goal counts that it is only rounding error.
NEWTON_TOLERANCE = 1e-10
ROUNDING_EPSILON = 1e-15
MAX_NEWTON_STEPS = 200


@dataclass(frozen=True)
class GoalModel:
    """Fitted parameters. A side's expected goals are its `base_goals` * its `attack` * the opponent's `defence`."""

    strengths: DataFrame
    base_goals: dict[str, float]


def fit_goal_model(sides_df: DataFrame, blocks: TeamBlocks) -> GoalModel:
    """Fit the model to all `team_results` by penalised maximum likelihood.

    Each attack and each defence is a graph node. An edge connects an attack to each defence it has faced,
    weighted by the goals that average teams would have scored in those matches.
    """
    is_home = F.col("is_home")
    means = sides_df.agg(
        *[F.avg(F.when(is_side, F.col("goals_for"))) for is_side in (is_home, ~is_home)]
    ).first()
    base_goals = {side: mean or 0.0 for side, mean in zip(SIDES, means, strict=True)}

    attack = F.concat_ws(" ", F.lit("attack"), "team_id")
    defence = F.concat_ws(" ", F.lit("defence"), "opponent_id")
    base_rate = F.when(is_home, base_goals["home"]).otherwise(base_goals["away"])
    edges_df = (
        sides_df.groupBy("team_id", "opponent_id")
        .agg(F.sum(base_rate).alias("weight"))
        .select(
            explode_alternatives(
                {"node": attack, "other": defence}, {"node": defence, "other": attack}
            ),
            "weight",
        )
    )
    nodes_df = (
        sides_df.groupBy("team_id")
        .agg(
            F.sum("goals_for").alias("attack"), F.sum("goals_against").alias("defence")
        )
        .join(blocks.teams, "team_id")
        .unpivot(
            ["team_id", "matches_played", "block"],
            ["attack", "defence"],
            "role",
            "goals",
        )
        .withColumns({"node": F.concat_ws(" ", "role", "team_id"), "value": F.lit(0.0)})
    )
    strengths_df = (
        solve_in_blocks(nodes_df, edges_df, _solve_block, influence=F.exp)
        .groupBy("team_id", "matches_played")
        .agg(
            *[
                F.max(F.when(F.col("role") == role, F.exp("value"))).alias(role)
                for role in ("attack", "defence")
            ]
        )
    )
    return GoalModel(strengths_df, base_goals)


def _solve_block(nodes: pd.DataFrame, meetings: BlockLinks) -> np.ndarray:
    """Solve for a block's log strengths with Newton's method, capping the step size at 1 to avoid overshooting."""
    goals, external_sum, log_strength = (
        nodes[name].to_numpy(float) for name in ("goals", "outside", "value")
    )
    for _ in range(MAX_NEWTON_STEPS):
        strength = np.exp(log_strength)
        expected_goals = strength * (meetings.gather(strength) + external_sum)
        gradient = goals - expected_goals - 2 * PENALTY * log_strength
        if np.abs(gradient).max() <= ROUNDING_EPSILON * goals.max():
            return log_strength
        step = _newton_step(strength, gradient, expected_goals + 2 * PENALTY, meetings)
        step_norm = np.abs(step).max()
        log_strength = log_strength + step / max(step_norm, 1)
        if step_norm < NEWTON_TOLERANCE:
            return log_strength
    raise ConvergenceError(
        f"strengths still move by {step_norm:.1e} after {MAX_NEWTON_STEPS} steps"
    )


def _newton_step(
    strength: np.ndarray,
    gradient: np.ndarray,
    diagonal: np.ndarray,
    meetings: BlockLinks,
) -> np.ndarray:
    return conjugate_gradient(
        lambda step: diagonal * step + strength * meetings.gather(strength * step),
        diagonal,
        gradient,
        1e-4,
    )


def open_fixtures(matches: DataFrame) -> DataFrame:
    """Return the fixtures whose raw match rows are all either not started or postponed."""
    fixture_cols = ["match_id", *LEAGUE_SEASON, "home_team_id", "away_team_id"]
    typed_df = typed_matches(matches)
    is_open = F.coalesce(F.col("match_status") == football.POSTPONED, F.lit(True))
    open_df = (
        typed_df.where(is_open & (F.col("home_team_id") != F.col("away_team_id")))
        .select(*fixture_cols)
        .dropna()
    )
    started_ids_df = typed_df.where(~is_open).select("match_id").distinct()
    return open_df.distinct().join(started_ids_df, "match_id", "left_anti")


def expected_points(team_mean: Column, opponent_mean: Column) -> Column:
    """Compute a team's expected points, modelling both scores as independent Poisson variables with these means.

    The sum is truncated ten standard deviations above the mean, where further terms are below double precision.
    Probabilities are tracked in log space to avoid underflow with large means.
    """

    def next_log_prob(log_prob: Column, mean: Column, goals: Column) -> Column:
        return log_prob + F.coalesce(F.log(mean / (goals + 1)), F.lit(float("-inf")))

    def accumulate_points(acc: Column, goals: Column) -> Column:
        team_prob = F.exp(acc["own"])
        opponent_prob = F.exp(acc["other"])
        points_term = team_prob * (
            football.WIN_POINTS * acc["other_fewer"]
            + football.DRAW_POINTS * opponent_prob
        )
        return record(
            {
                "own": next_log_prob(acc["own"], team_mean, goals),
                "other": next_log_prob(acc["other"], opponent_mean, goals),
                "other_fewer": acc["other_fewer"] + opponent_prob,
                "points": acc["points"] + points_term,
            }
        )

    goal_counts = F.sequence(
        F.lit(0), F.ceil(team_mean + 10 * F.sqrt(team_mean) + 10).cast("int")
    )
    initial_acc = record(
        {
            "own": -team_mean,
            "other": -opponent_mean,
            "other_fewer": F.lit(0.0),
            "points": F.lit(0.0),
        }
    )
    return F.aggregate(goal_counts, initial_acc, accumulate_points)["points"]


def forecast_fixtures(fixtures_df: DataFrame, model: GoalModel) -> DataFrame:
    """Return one row per side of the `open_fixtures`, with expected goals (`own`, `other`) and a per-fixture `seed`."""
    seed = F.md5(F.concat_ws(" ", *fixtures_df.columns)).alias("seed")
    strengths_df = materialize_if_large(
        model.strengths.select("team_id", "attack", "defence")
    )
    for side in SIDES:
        lookup_df = strengths_df.toDF(
            f"{side}_team_id", f"{side}_attack", f"{side}_defence"
        )
        fixtures_df = fixtures_df.join(lookup_df, f"{side}_team_id", "left").fillna(
            1.0, lookup_df.columns[1:]
        )

    def mean_goals(side: str, opponent: str) -> Column:
        return (
            model.base_goals[side]
            * F.col(f"{side}_attack")
            * F.col(f"{opponent}_defence")
        )

    def forecast_fields(side: str, opponent: str) -> Fields:
        return {
            "team_id": f"{side}_team_id",
            "own": mean_goals(side, opponent),
            "other": mean_goals(opponent, side),
        }

    return fixtures_df.select(*LEAGUE_SEASON, seed, explode_sides(forecast_fields))


def project_season_points(forecasts_df: DataFrame, sides_df: DataFrame) -> DataFrame:
    """Sum earned and expected points for each team and league season in the output of `forecast_fixtures`."""
    team_season_keys = [*LEAGUE_SEASON, "team_id"]
    remaining_df = forecasts_df.groupBy(*team_season_keys).agg(
        F.count("*").alias("open_fixtures"),
        F.sum(expected_points(F.col("own"), F.col("other"))).alias("expected"),
    )
    earned_df = sides_df.groupBy(*team_season_keys).agg(F.sum("points").alias("points"))
    projected_points = (F.col("points") + F.col("expected")).alias("projected_points")
    return (
        remaining_df.join(earned_df, team_season_keys, "left")
        .fillna(0, ["points"])
        .select(*team_season_keys, "open_fixtures", "points", projected_points)
    )
