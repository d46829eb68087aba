"""Test report output and the physical plans of mart queries."""

import pytest
from matchmart.marts import queries, reports
from tests.made_up import match, write_tables
from tests.support import get_data_dir, get_physical_plan, collect_rows


def test_reports_count_duplicate_matches_without_join_fanout(spark, tmp_path):
    coaches = [{"match_id": "1", "player_key": "9"}] * 5000
    data_dir = write_tables(
        tmp_path,
        raw_matches=[match(1, 1, 2, "0:1")] * 5000,
        raw_lineup_home_coach=coaches,
        raw_lineup_away_coach=coaches,
    )
    assert collect_rows(queries.away_goals(spark, data_dir)) == [("Team 2", 5000**3)]


@pytest.mark.parametrize("query", [queries.dim_teams, queries.team_results])
def test_home_and_away_rows_use_single_column_pruned_scan(spark, query):
    plan = get_physical_plan(query(spark, get_data_dir("sf0.001")))
    assert plan.count("FileScan") == 1
    assert "match_stadium" not in plan


def test_status_filter_is_pushed_down(spark):
    assert "EqualTo(match_status,Finished)" in get_physical_plan(
        queries.match_results(spark, get_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.fact_match_goalscorers,
        queries.fact_match_player_lineups,
        queries.fact_match_cards,
    ],
)
def test_event_facts_need_no_shuffle(spark, query):
    assert "Exchange" not in get_physical_plan(query(spark, get_data_dir("sf0.001")))
