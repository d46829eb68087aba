"""Tests for the full refresh pipeline on a season small enough to verify by hand."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from matchmart import cli
from matchmart.marts.catalog import MODELS, run_sql
from matchmart.operators.nested import NameClash
from matchmart.plans import full_refresh
from matchmart.plans.steps import StepFailedError
from matchmart.sources.tables import read_raw, read_responses
from matchmart.storage.warehouse import TableNotFoundError
from tests.made_up import match, make_response, write_tables
from tests.support import assert_same_rows, collect_rows, stopping_at


def goal(side: str, player_id: int, score: str, name: str = "") -> dict:
    return {
        "time": "10",
        f"{side}_scorer": name,
        f"{side}_scorer_id": str(player_id),
        "score": score,
    }


def make_lineup(player_id: int, name: str, *coach_ids: int) -> dict:
    return {
        "starting_lineups": [{"player_key": str(player_id), "lineup_player": name}],
        "coach": [{"player_key": str(coach_id)} for coach_id in coach_ids],
    }


YELLOW_CARD = {
    "time": "5",
    "card": "yellow card",
    "home_player_id": "11",
    "away_player_id": "",
}
SEASON = [
    # This match is counted twice because it has two home coaches.
    match(
        1,
        1,
        2,
        "2:0",
        "2022-08-06",
        match_referee="Ref, A",
        goalscorer=[goal("home", 11, "1 - 0"), goal("home", 21, "2 - 0", "Bo (o.g)")],
        cards=[YELLOW_CARD],
        lineup={
            "home": make_lineup(11, "Ann", 901, 902),
            "away": make_lineup(21, "Bo"),
        },
    ),
    match(
        2,
        2,
        1,
        "1:1",
        "2022-08-13",
        goalscorer=[goal("home", 21, "1 - 0"), goal("away", 11, "1 - 1")],
    ),
    # Bo has transferred to team 3, and team 2 keeps its original name.
    match(
        3,
        3,
        1,
        "0:1",
        "2022-08-20",
        match_round="15",
        goalscorer=[goal("away", 11, "0 - 1")],
    ),
    match(
        4,
        2,
        3,
        "3:0",
        "2022-08-27",
        match_hometeam_name="Renamed",
        lineup={"away": make_lineup(21, "Bo")},
    ),
    # Team 4 has no finished home match, and the match without a status contributes only its card.
    match(5, 1, 4, "0:0", "2022-09-03"),
    match(6, 4, 1, ":", "2022-09-10", match_status="", cards=[YELLOW_CARD]),
]
EXPECTED_REPORTS = {
    # Teams 2 and 3 earned no away points, so their totals are null and sort first.
    "query_a.csv": [
        "position,team_name,matches_played,won,draw,lost,goals_scored,goals_conceded,points",
        "1,Team 2,4,1,1,2,4,5,",
        "2,Team 3,2,0,0,2,0,4,",
        "3,Team 1,5,3,2,0,6,1,11",
    ],
    "query_b.csv": ["team_name,goals", "Team 1,2", "Team 2,0", "Team 3,0", "Team 4,0"],
    "query_c.csv": ["referee,count", '"Ref, A",2', ",1"],
    "query_d.csv": ["player_name,team_name,goals", "Ann,Team 1,3", "Bo,Team 3,1"],
}


@pytest.fixture
def season_dir(tmp_path) -> str:
    # The last two responses are synthetic failures.
    responses = [
        make_response(1, SEASON[:2]),
        make_response(2, SEASON[2:]),
        make_response(3, "[{"),
        make_response(4, [], status_code=500),
    ]
    return write_tables(tmp_path / "input", feed_responses=responses)


def read_reports(reports_dir: Path) -> dict[str, list[str]]:
    return {
        path.name: path.read_text().splitlines() for path in reports_dir.glob("*.csv")
    }


def load(warehouse, input_path: Path, *documents: dict) -> None:
    data_dir = write_tables(
        input_path, feed_responses=[make_response(1, list(documents))]
    )
    full_refresh.extract_load(read_responses(warehouse.spark, data_dir), warehouse)


def test_pipeline_steps_run_as_separate_cli_commands(
    spark, season_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    cli.main(["extract-load", "--source", season_dir, *warehouse_args])
    cli.main(["transform", "--strict", *warehouse_args])
    cli.main(["analytics", "--reports", str(tmp_path / "reports"), *warehouse_args])
    assert read_reports(tmp_path / "reports") == EXPECTED_REPORTS

    cli.main(
        [
            "sql",
            "SELECT count(*) FROM analytics.fact_matches JOIN raw_cards USING (match_id)",
            *warehouse_args,
        ]
    )
    assert "|3 " in capsys.readouterr().out


def test_rerun_recovers_from_crash(spark, warehouse, season_dir, tmp_path):
    def run() -> None:
        full_refresh.run_pipeline(
            read_responses(spark, season_dir), warehouse, str(tmp_path / "reports")
        )

    with stopping_at("cards"), pytest.raises(StepFailedError, match="raw table cards"):
        run()
    assert warehouse.marts.table_names() == []
    run()
    assert read_reports(tmp_path / "reports") == EXPECTED_REPORTS
    quarantined_df = warehouse.quarantine.table("responses").read()
    assert_same_rows(
        collect_rows(quarantined_df, "response_id", "reason"),
        [(3, "bad_body"), (4, "http_error")],
    )


def test_mixed_type_paths_load_into_separate_columns_and_tables(warehouse, tmp_path):
    load(
        warehouse,
        tmp_path / "input",
        {"match_id": 1, "venue": "Old Road", "tags": ["x", {}], "a.b": {"c`": True}},
        {
            "match_id": "",
            "venue": {
                "city": " Ys",
                "gates": [{"no": 1, "at": {"x": 0.5}, "inner": [{}]}, {"at": 2}, 7],
            },
        },
        {"venue": [{"city": "Ur"}], "venue_city": "Ur", "unset": None},
    )
    tables = {
        name: [row.asDict() for row in df.collect()]
        for name, df in warehouse.raw.read_all().items()
    }
    null_row = dict.fromkeys(["match_id", "venue", "venue_city", "a.b_c`", "unset"])
    assert tables == {
        "matches": [
            null_row | {"match_id": "1", "venue": "Old Road", "a.b_c`": "true"},
            null_row | {"venue_city": " Ys"},
            null_row | {"venue_city": "Ur"},
        ],
        "tags": [{"match_id": "1"}],
        "venue": [{"city": "Ur", "match_id": None}],
        "venue_gates": [
            {"no": "1", "at": None, "at_x": "0.5", "match_id": None},
            {"no": None, "at": "2", "at_x": None, "match_id": None},
        ],
    }


def test_load_overwrites_all_previously_loaded_rows(warehouse, tmp_path):
    load(warehouse, tmp_path / "first", {"match_id": "1", "cards": [YELLOW_CARD]})
    load(warehouse, tmp_path / "second", {"match_id": "2"})
    assert {
        name: collect_rows(df) for name, df in warehouse.raw.read_all().items()
    } == {
        "matches": [("2",)],
        "cards": [],
    }


def test_match_id_collision_in_array_element_fails_before_writing(warehouse, tmp_path):
    with pytest.raises(NameClash):
        load(warehouse, tmp_path / "input", {"cards": [{"match_id": None}]})
    assert warehouse.raw.table_names() == []


def test_strict_build_reports_failed_model_and_resumes_in_lenient_mode(
    spark, warehouse, tmp_path
):
    raw = read_raw(
        spark,
        write_tables(
            tmp_path / "input", raw_matches=[match(1, 1, 2, "0:0", match_round="Final")]
        ),
    )
    warehouse.marts.table("left_over").overwrite(spark.range(1))
    with pytest.raises(StepFailedError, match="model fact_matches") as exc_info:
        full_refresh.transform(raw, warehouse, strict=True)
    assert "'Final' is unreadable" in str(exc_info.value.__cause__)

    assert full_refresh.build_missing_marts(raw, warehouse) == ["fact_matches"]
    assert full_refresh.build_missing_marts(raw, warehouse) == []
    versions = {
        name: warehouse.marts.table(name).version()
        for name in warehouse.marts.table_names()
    }
    assert versions == dict.fromkeys(MODELS, 1)


def test_reports_require_materialized_marts(warehouse, tmp_path):
    with pytest.raises(TableNotFoundError):
        full_refresh.write_reports(warehouse, str(tmp_path / "reports"))


def test_run_sql_supports_ddl_and_queries_and_raises_on_missing_table(spark):
    session = spark.newSession()
    tables = {"dim_teams": session.range(5)}
    assert (
        run_sql(
            session,
            tables,
            "CREATE TEMP VIEW few AS SELECT * FROM dim_teams WHERE id < 3",
        ).columns
        == []
    )
    assert collect_rows(
        run_sql(session, tables, "SELECT count(*) FROM few WHERE id > :least", least=0)
    ) == [(2,)]
    with pytest.raises(AnalysisException):
        run_sql(session, tables, "SELECT * FROM dim_nothing")
