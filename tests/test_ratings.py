"""Test the rating models against single-machine reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from matchmart.marts.base import BaseTables
from matchmart.models import goal_model, queries
from matchmart.models.blocks import assign_team_blocks
from matchmart.operators.relaxation import BlockLinks, ConvergenceError
from matchmart.session import MAX_GROUP_ROWS, configure_session
from tests.made_up import match, write_tables
from tests.support import assert_same_rows, get_data_dir, collect_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def cup_dir(tmp_path_factory) -> str:
    """Write matches for four leagues and a cross-league cup in which team 99 exceeds the block size limit."""
    rng = random.Random(0)
    games = [
        (league, *rng.sample(range(4 * league, 4 * league + 4), 2))
        for league in range(4)
        for _ in range(15)
    ]
    games += [(9, *rng.sample(range(16), 2)) for _ in range(6)] + [
        (9, 99, rng.randrange(16)) for _ in range(51)
    ]
    matches = [
        match(
            match_id,
            home,
            away,
            f"{rng.randrange(4)}:{rng.randrange(3)}",
            f"2022-08-0{rng.randrange(1, 6)}",
        )
        | {"league_id": str(league)}
        for match_id, (league, home, away) in enumerate(games)
    ]
    return write_tables(tmp_path_factory.mktemp("cup"), raw_matches=matches)


@pytest.fixture(params=["given", "messy", "small blocks"])
def setting(request, spark, messy_dir, cup_dir):
    if request.param != "small blocks":
        return spark, messy_dir if request.param == "messy" else get_data_dir("sf0.01")
    session = configure_session(spark.newSession())
    session.conf.set(MAX_GROUP_ROWS, 50)
    return session, cup_dir


@pytest.mark.parametrize("limit", [None, 300])
def test_teams_are_partitioned_into_multiple_bounded_blocks(spark, limit):
    session = configure_session(spark.newSession())
    if limit:
        session.conf.set(MAX_GROUP_ROWS, limit)
    base_tables = BaseTables.read(session, get_data_dir("sf0.01"))
    teams_df = assign_team_blocks(
        base_tables.team_results, base_tables.raw["matches"]
    ).teams
    block_sizes = [
        size
        for _, size in collect_rows(teams_df.groupBy("block").sum("matches_played"))
    ]
    assert len(block_sizes) > 2 and max(block_sizes) <= (limit or sum(block_sizes) / 2)


def test_solver_raises_when_max_newton_steps_are_exhausted(monkeypatch):
    monkeypatch.setattr(goal_model, "MAX_NEWTON_STEPS", 1)
    nodes = pd.DataFrame({"goals": [9, 9], "outside": 0.0, "value": 0.0})
    with pytest.raises(ConvergenceError):
        goal_model._solve_block(
            nodes, BlockLinks(np.array([0, 1]), np.array([1, 0]), np.ones(2))
        )


def test_elo_ratings_match_sequential_daily_updates(setting):
    rows = fetch_sql_rows(
        setting[1],
        "SELECT match_date, team_id, opponent_id, is_home, result FROM team_results",
    )
    ratings = defaultdict(lambda: 1500.0)
    match_counts = Counter()
    expected = []
    for match_date, daily_rows in groupby(sorted(rows), key=lambda row: row[0]):
        deltas = Counter()
        for _, team, opponent, is_home, result in daily_rows:
            expected_score = 1 / (
                1
                + 10
                ** (
                    (ratings[opponent] - ratings[team] - (60 if is_home else -60)) / 400
                )
            )
            deltas[team] += 20 * ({"W": 1, "D": 0.5, "L": 0}[result] - expected_score)
            match_counts[team] += 1
        for team, delta in deltas.items():
            expected.append(
                (
                    team,
                    match_date,
                    ratings[team],
                    ratings[team] + delta,
                    match_counts[team],
                )
            )
            ratings[team] += delta
    assert_same_rows(
        collect_rows(queries.elo_ratings(*setting)), expected, tolerance=1e-7
    )


def test_colley_ratings_solve_the_linear_system(setting):
    rows = fetch_sql_rows(
        setting[1], "SELECT league_year, team_id, opponent_id, result FROM team_results"
    )
    index = {team: i for i, team in enumerate(dict.fromkeys(row[:2] for row in rows))}
    matrix = 2 * np.eye(len(index))
    results = defaultdict(Counter)
    for season, team, opponent, result in rows:
        matrix[index[season, team], [index[season, team], index[season, opponent]]] += [
            1,
            -1,
        ]
        results[season, team][result] += 1
    ratings = np.linalg.solve(
        matrix, [1 + (results[team]["W"] - results[team]["L"]) / 2 for team in index]
    )
    expected = [
        (*key, counts.total(), counts["W"], counts["L"], ratings[index[key]])
        for key, counts in results.items()
    ]
    assert_same_rows(
        collect_rows(queries.schedule_adjusted_ratings(*setting)),
        expected,
        tolerance=1e-8,
    )


def fit_reference_ratings(data_dir: str) -> tuple[dict, dict]:
    """Fit the goal model using Newton's method on dense matrices.

    Return the baseline goals by venue and each team's (matches, attack, defence).
    """
    rows = fetch_sql_rows(
        data_dir, "SELECT team_id, opponent_id, is_home, goals_for FROM team_results"
    )
    baseline = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT is_home, avg(goals_for) FROM team_results GROUP BY is_home",
        )
    )
    played = Counter(row[0] for row in rows)
    teams = list(played)
    design = np.zeros((len(rows), 2 * len(teams)))
    for i, (team, opponent, _, _) in enumerate(rows):
        design[i, [2 * teams.index(team), 2 * teams.index(opponent) + 1]] = 1
    base_rates, goals = np.array(
        [(baseline[is_home], goals_for) for _, _, is_home, goals_for in rows]
    ).T
    coef = np.zeros(2 * len(teams))
    for _ in range(60):
        means = base_rates * np.exp(design @ coef)
        hessian = design.T * means @ design + 5 * np.eye(len(coef))
        step = np.linalg.solve(hessian, design.T @ (goals - means) - 5 * coef)
        coef += step / max(1, np.abs(step).max())
    return baseline, {
        team: (played[team], *pair)
        for team, pair in zip(teams, np.exp(coef).reshape(-1, 2), strict=True)
    }


def test_strengths_maximise_the_penalised_likelihood(setting):
    # Compare in log space: strengths are multiplicative and range from under 0.001 to over 30 in the messy data.
    fitted_df = queries.team_goal_model(*setting).select(
        "team_id", "matches_played", F.log("attack"), F.log("defence")
    )
    expected = [
        (team, played, *np.log(pair))
        for team, (played, *pair) in fit_reference_ratings(setting[1])[1].items()
    ]
    assert_same_rows(collect_rows(fitted_df), expected, tolerance=1e-7)


def brute_force_expected_points(team_mean: float, opp_mean: float) -> float:
    pmf, opp_pmf = (
        [mean**k * math.exp(-mean) / math.factorial(k) for k in range(60)]
        for mean in (team_mean, opp_mean)
    )
    return sum(
        probability * (3 * sum(opp_pmf[:goals]) + opp_pmf[goals])
        for goals, probability in enumerate(pmf)
    )


def test_expected_points_at_extreme_means(spark):
    cases = [
        (0.0, 0.0, 1.0),
        (0.0, 1.0, math.exp(-1)),
        (2000.0, 1.0, 3.0),
        (9.0, 8.0, brute_force_expected_points(9, 8)),
    ]
    means_df = spark.createDataFrame(
        [case[:2] for case in cases], "own double, other double"
    )
    points_df = means_df.withColumn(
        "points", goal_model.expected_points(F.col("own"), F.col("other"))
    )
    assert_same_rows(collect_rows(points_df), cases, tolerance=1e-9)
