import math
from collections import Counter
from itertools import product

import pytest

from matchmart.marts.base import BaseTables
from matchmart.models.finish_odds import finish_odds
from matchmart.models.goal_model import GoalModel, forecast_fixtures, open_fixtures
from tests.made_up import match, write_tables
from tests.support import assert_same_rows, collect_rows

# Teams 1 and 2 are tied at the top, teams 7 to 10 are tied at the bottom, and team 11 has yet to play.
PLAYED_MATCHES = [
    (1, 7, 1, 0),
    (2, 8, 1, 0),
    (3, 4, 1, 1),
    (5, 9, 1, 0),
    (6, 10, 1, 0),
    (5, 6, 0, 0),
    (1, 2, 0, 0),
]
FIXTURES = [(3, 11), (7, 4)]
MEAN_GOALS = {"home": 1.4, "away": 0.9}


def brute_force_finish_probabilities() -> list[tuple]:
    def poisson_pmf(goals: int, mean: float) -> float:
        return mean**goals * math.exp(-mean) / math.factorial(goals)

    p_first = Counter()
    p_top_three = Counter()
    p_last = Counter()
    for scores in product(product(range(9), repeat=2), repeat=len(FIXTURES)):
        sort_keys = {team: [0, 0, 0, 0] for team in range(1, 12)}
        for home, away, home_goals, away_goals in PLAYED_MATCHES + [
            (*fixture, *score) for fixture, score in zip(FIXTURES, scores, strict=True)
        ]:
            for team, scored, conceded in (
                (home, home_goals, away_goals),
                (away, away_goals, home_goals),
            ):
                deltas = [
                    3 * (scored > conceded) + (scored == conceded),
                    scored - conceded,
                    scored,
                    scored > conceded,
                ]
                sort_keys[team] = [
                    total - delta
                    for total, delta in zip(sort_keys[team], deltas, strict=True)
                ]
        standings = sorted(
            sort_keys, key=lambda team: (sort_keys[team], f"Team {team}")
        )
        probability = math.prod(
            poisson_pmf(home, MEAN_GOALS["home"])
            * poisson_pmf(away, MEAN_GOALS["away"])
            for home, away in scores
        )
        for counter, teams in (
            (p_first, standings[:1]),
            (p_top_three, standings[:3]),
            (p_last, standings[-1:]),
        ):
            counter.update(dict.fromkeys(teams, probability))
    return [
        (team, *(float(counter[team]) for counter in (p_first, p_top_three, p_last)))
        for team in range(1, 12)
    ]


def test_finish_odds_approximate_brute_force_and_are_independent_of_group_size(
    spark, tmp_path
):
    matches = [
        match(i, home, away, f"{a}:{b}")
        for i, (home, away, a, b) in enumerate(PLAYED_MATCHES)
    ]
    matches += [
        match(20 + i, *teams, ":", match_status=None)
        for i, teams in enumerate(FIXTURES)
    ] * 2
    base = BaseTables.read(
        spark,
        write_tables(
            tmp_path, raw_matches=[*matches, match(30, 1, 2, "9:0", league_id="2")]
        ),
    )
    baseline_model = GoalModel(
        spark.createDataFrame([], "team_id long, attack double, defence double"),
        MEAN_GOALS,
    )
    forecasts_df = forecast_fixtures(open_fixtures(base.raw["matches"]), baseline_model)
    single_group_df, multi_group_df = (
        finish_odds(forecasts_df, base.team_results, base.teams, size)
        for size in (64, 3)
    )

    estimates = collect_rows(
        single_group_df, "team_id", "p_first", "p_top_three", "p_last"
    )
    assert_same_rows(estimates, brute_force_finish_probabilities(), tolerance=0.02)
    assert [sum(column) for column in zip(*estimates, strict=True)][
        1:
    ] == pytest.approx([1, 3, 1])
    assert {(11, 1, 0), (3, 1, 1), (1, 0, 4)} <= set(
        collect_rows(single_group_df, "team_id", "open_fixtures", "points")
    )
    assert_same_rows(collect_rows(multi_group_df), collect_rows(single_group_df))
