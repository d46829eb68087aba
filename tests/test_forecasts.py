"""Tests for the holdout accuracy of the trained models and for data leakage in forecasts."""

import math
from pathlib import Path
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest

from matchmart.models import queries
from tests.made_up import SCHEMAS, match, write_tables
from tests.support import assert_same_rows, get_data_dir, collect_rows, fetch_sql_rows

CUTOFF_DATE = "2022-08-05"
CHANGE_START_DATE = "2023-01-07"

CANDIDATES_SQL = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY team_id ORDER BY match_date, match_id) AS step FROM player_appearances
)
SELECT m.match_id, team_id, player_id, bool_or(p.step = m.step AND started), m.match_date >= '{CUTOFF_DATE}'
FROM (SELECT DISTINCT match_id, match_date, team_id, step FROM numbered) m JOIN numbered p USING (team_id)
WHERE p.step BETWEEN m.step - 5 AND m.step
GROUP BY ALL
HAVING bool_or(p.step < m.step)
"""


@pytest.fixture(scope="module")
def folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def forecasts(spark, folder) -> dict:
    models = (
        queries.match_outcome_forecast,
        queries.card_count_forecast,
        queries.starting_lineup_forecast,
    )
    return {model: collect_rows(model(spark, folder)) for model in models}


def read_raw_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
        if "raw" in name
    }


def test_outcome_forecast_beats_class_frequency_baseline(forecasts, folder):
    rows = forecasts[queries.match_outcome_forecast]
    results = fetch_sql_rows(
        folder,
        f"SELECT match_id, ['AW', 'D', 'HW'][2 + sign(home_team_score - away_team_score)], match_date >= '{CUTOFF_DATE}'"
        " FROM match_results",
    )
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in results if row[2]])
    assert all(min(row[2:]) > 0 and math.isclose(sum(row[2:]), 1) for row in rows)
    train_labels = [outcome for _, outcome, is_held_out in results if not is_held_out]
    log_loss = fmean(
        -math.log(probs[["HW", "D", "AW"].index(outcome)])
        for _, outcome, *probs in rows
    )
    assert log_loss <= 0.96 * fmean(
        -math.log(train_labels.count(row[1]) / len(train_labels)) for row in rows
    )


def assert_beats_mean_baseline(
    predictions: list[tuple], samples: list[tuple], max_mse_ratio: float
) -> None:
    """Compare MSE with the training-mean baseline. `predictions` end in (label, prediction), `samples` in (label, is_held_out)."""
    assert_same_rows(
        [row[:-1] for row in predictions],
        [sample[:-1] for sample in samples if sample[-1]],
    )
    train_mean = fmean(sample[-2] for sample in samples if not sample[-1])
    mse = fmean((prediction - label) ** 2 for *_, label, prediction in predictions)
    assert mse <= max_mse_ratio * fmean(
        (train_mean - row[-2]) ** 2 for row in predictions
    )


def test_card_forecast_beats_mean_baseline(forecasts, folder):
    rows = forecasts[queries.card_count_forecast]
    samples = fetch_sql_rows(
        folder,
        f"SELECT match_id, cards, match_date >= '{CUTOFF_DATE}' FROM results_with_cards",
    )
    assert_beats_mean_baseline(rows, samples, 0.95)
    assert all(0 <= row[-1] < math.inf for row in rows)


@pytest.fixture(scope="module")
def other_future(folder, tmp_path_factory) -> str:
    """Copy the dataset, altering scores, cards and starters from `CHANGE_START_DATE` onward."""
    future_rows = fetch_sql_rows(
        folder,
        f"SELECT match_id::VARCHAR FROM match_results WHERE match_date >= '{CHANGE_START_DATE}'",
    )
    future_ids = {match_id for (match_id,) in future_rows}
    tables = read_raw_tables(folder)
    for row in tables["raw_matches"]:
        if (
            row["match_id"] in future_ids
            and (row["match_awayteam_score"] or "").isdigit()
        ):
            row["match_awayteam_score"] = "7"
    tables["raw_cards"] = [
        row for row in tables["raw_cards"] if row["match_id"] not in future_ids
    ]
    extra_starters = [
        row
        for row in tables["raw_lineup_home_substitutes"]
        if row["match_id"] in future_ids
    ]
    tables["raw_lineup_home_starting_lineups"] += extra_starters
    return write_tables(tmp_path_factory.mktemp("other_future"), **tables)


@pytest.mark.parametrize(
    ("model", "key_length"),
    [
        (queries.match_outcome_forecast, 1),
        (queries.card_count_forecast, 1),
        (queries.starting_lineup_forecast, 3),
    ],
)
def test_forecast_has_no_same_day_or_future_data_leakage(
    spark, forecasts, folder, other_future, model, key_length
):
    match_dates = dict(
        fetch_sql_rows(
            folder, "SELECT match_id, match_date::VARCHAR FROM match_results"
        )
    )
    assert CHANGE_START_DATE in match_dates.values()
    original, perturbed = (
        {row[:key_length]: row[key_length + 1 :] for row in rows}
        for rows in (forecasts[model], collect_rows(model(spark, other_future)))
    )
    assert (
        min(match_dates[key[0]] for key in original if original[key] != perturbed[key])
        > CHANGE_START_DATE
    )


def test_team_style_clusters_are_compact(spark, folder):
    rows = collect_rows(queries.team_style_clusters(spark, folder))
    profiles_sql = """
        SELECT league_id, league_year, team_id, avg(goals_for), avg(goals_against),
            avg((result = 'D')::INT), avg((goals_against = 0)::INT)
        FROM team_results GROUP BY ALL HAVING count(*) >= 10
    """
    assert_same_rows([row[:-1] for row in rows], fetch_sql_rows(folder, profiles_sql))
    features = np.array([row[3:-1] for row in rows])
    labels = np.array([row[-1] for row in rows])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.array(
        [
            ((scaled - scaled[labels == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, distances).sum() <= 0.5 * (scaled**2).sum()


def test_injected_anomalies_rank_highest_in_review(spark, tmp_path):
    tables = read_raw_tables(get_data_dir("sf0.001"))
    unique_keys_sql = """
        SELECT match_key FROM typed_matches SEMI JOIN match_results USING (match_id) GROUP BY ALL HAVING count(*) = 1
    """
    [many_goals_id], [many_cards_id], [late_goals_id], [rare_starters_id] = sorted(
        fetch_sql_rows(get_data_dir("sf0.001"), unique_keys_sql)
    )[10:50:10]
    next(row for row in tables["raw_matches"] if row["match_id"] == many_goals_id)[
        "match_hometeam_score"
    ] = "19"
    for i in range(25):
        card = {
            "match_id": many_cards_id,
            "time": str(i),
            "card": "red card",
            "home_player_id": "1",
        }
        tables["raw_cards"].append(card)
        tables["raw_lineup_away_starting_lineups"].append(
            {"match_id": rare_starters_id, "player_key": str(i + 1)}
        )
    tables["raw_goalscorer"] += [
        {"match_id": late_goals_id, "time": f"90+{k}", "away_scorer": "Ann"}
        for k in range(12)
    ]

    review_df = queries.unusual_match_review(spark, write_tables(tmp_path, **tables))
    assert_same_rows(
        collect_rows(
            review_df.filter("review_rank <= 4").selectExpr(
                "string(match_id)", "reason"
            )
        ),
        [
            (many_goals_id, "goals"),
            (many_cards_id, "cards"),
            (late_goals_id, "late_goals"),
            (rare_starters_id, "rare_starters"),
        ],
    )
    results = fetch_sql_rows(
        get_data_dir("sf0.001"), "SELECT match_id FROM match_results"
    )
    assert sorted(collect_rows(review_df, "review_rank")) == [
        (rank + 1,) for rank in range(len(results))
    ]


@pytest.mark.parametrize(
    "model", [queries.match_outcome_forecast, queries.card_count_forecast]
)
@pytest.mark.parametrize("earlier", [[], ["1:0"], ["1:0", "0:0", "0:1"]], ids=len)
def test_forecast_handles_little_or_no_training_data(spark, tmp_path, model, earlier):
    matches = [
        match(k, 2 * k, 2 * k + 1, score, "2021-01-01")
        for k, score in enumerate(earlier)
    ]
    cards = [{"match_id": row["match_id"], "card": "red card"} for row in matches]
    folder = write_tables(
        tmp_path, raw_matches=[*matches, match(9, 0, 77, "1:1")], raw_cards=cards
    )
    [(match_id, _, *predictions)] = collect_rows(model(spark, folder))
    assert match_id == 9 and all(
        0 <= prediction < math.inf for prediction in predictions
    )
