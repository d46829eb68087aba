"""Test the analysis and audit queries on a synthetic three-team season against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from matchmart.registry import discover_queries
from tests.made_up import (
    BASE_TIMESTAMP,
    make_delivery,
    match,
    make_response,
    write_tables,
)
from tests.support import assert_same_rows, collect_rows

SEASON_LABEL = "2022/2023"
AUG_1, AUG_2, AUG_8, AUG_9 = (date(2022, 8, day) for day in (1, 2, 8, 9))


def goal(
    match_id: int,
    time: str,
    side: str,
    scorer_id: int,
    score: str,
    assist: int | None = None,
    **overrides,
) -> dict:
    player_fields = {
        f"{side}_scorer": "Name",
        f"{side}_scorer_id": str(scorer_id),
        f"{side}_assist_id": assist and str(assist),
    }
    return {
        "match_id": str(match_id),
        "time": time,
        "score": score,
        **player_fields,
        **overrides,
    }


def card(match_id: int, time: object, card_type: str, **player_id_by_side: str) -> dict:
    player_fields = {
        f"{side}_player_id": player_id for side, player_id in player_id_by_side.items()
    }
    return {
        "match_id": str(match_id),
        "time": str(time),
        "card": card_type,
        **player_fields,
    }


def listed(match_id: int, *player_keys: int, **overrides) -> list[dict]:
    return [
        {
            "match_id": str(match_id),
            "player_key": str(key),
            "lineup_player": f"P{key}",
            "lineup_number": str(key),
        }
        | {"lineup_position": str(key % 10), **overrides}
        for key in player_keys
    ]


def make_formation_fields(home_formation: str, away_formation: str) -> dict:
    return {
        "match_hometeam_system": home_formation,
        "match_awayteam_system": away_formation,
        "match_referee": "Ada",
    }


TABLES = {
    "raw_matches": [
        # Match 1 has two identical rows, plus a stale row loaded before its result was corrected.
        *(
            match(
                1, 1, 2, score, "2022-08-01", **make_formation_fields("4-4-2", "3-5-2")
            )
            for score in ("2:1", "1:1", "2:1")
        ),
        match(2, 2, 3, "3:0", "2022-08-02", **make_formation_fields("4-4-2", "4-4-2")),
        # Team 3 plays twice on the same date, round 3 precedes round 2, and team 1 is renamed for one day.
        match(3, 3, 1, "1:1", "2022-08-08", match_round="3", match_awayteam_name="New"),
        match(4, 2, 3, "0:0", "2022-08-08", match_round="2", match_referee="Bo"),
        match(
            5, 1, 3, "0:0", "2022-08-09", match_round="Final", match_status="Postponed"
        ),
        match(6, 1, 2, "9:0", "2022-08-01") | {"match_id": None},
    ],
    "raw_goalscorer": [
        goal(1, "10", "away", 21, "0 - 1"),
        *[goal(1, "45+2", "home", 11, "1 - 1", assist=12)] * 2,
        goal(1, "80", "home", 12, "2 - 1", assist=11, info="Penalty"),
        # Two goal records are missing for match 2.
        goal(2, "15", "home", 21, "1 - 0"),
        goal(3, "16", "home", 11, "1 - 0", home_scorer="P11 (o.g)"),
        goal(3, "91", "away", 11, "1 - 1", assist=13),
        goal(77, "67'", "home", 55, "1 - 0"),
    ],
    "raw_cards": [
        *[card(1, "45+2", "red card", away="21")] * 2,
        *(card(1, minute, "yellow card", home="11") for minute in range(1, 5)),
        card(3, 5, "yellow card", away="11"),
        card(4, 7, "yellow card"),
        card(4, 8, "Yellow Card", home="22"),
    ],
    # Player 12 spends one match with team 2. Key 22 is a duplicate ID for player 21, listed for both teams in match 4.
    "raw_lineup_home_starting_lineups": [
        *listed(1, 11, 12, 11),
        *listed(1, 12, player_key="0", lineup_player=" p12 "),
        *listed(2, 21),
        *listed(4, 21, player_key="22"),
    ],
    "raw_lineup_away_starting_lineups": listed(1, 21) + listed(3, 11, 12, 13),
    "raw_lineup_home_substitutes": listed(2, 12),
    "raw_lineup_away_substitutes": listed(4, 22),
    "raw_lineup_home_coach": listed(1, 0, 92, 91) + listed(4, 94),
    "raw_lineup_away_coach": listed(1, 94) + listed(3, 93),
    "match_documents": [
        *[make_delivery(3, 10, {"match_id": "8", "match_status": "45"})] * 2,
        make_delivery(2, 10, {"match_id": "8"}, delay_minutes=90),
        make_delivery(1, 0, {"match_id": "8", "match_status": ""}),
        make_delivery(4, 20, {"match_id": "", "match_status": "Finished"}),
    ],
    "feed_responses": [
        make_response(1, []),
        make_response(2, [], date_from=date(2022, 9, 3), date_to=date(2023, 6, 1)),
        make_response(
            3,
            [],
            date_from=date(2022, 8, 31),
            date_to=date(2022, 9, 1),
            status_code=500,
        ),
        make_response(4, [], request_id=1, status_code=429),
    ],
}


def prepend_season_key(*rows: tuple) -> list[tuple]:
    return [(1, SEASON_LABEL, *row) for row in rows]


NO_FORM = ("", 0, 0, 0, None)
NO_EARLIER_SHEET = (None,) * 4

EXPECTED = {
    "goal_timeline": [
        (1, 1, 2, False, 10, 0, 0, 1),
        (1, 2, 1, True, 45, 2, 1, 1),
        (1, 3, 1, True, 80, 0, 2, 1),
        (2, 1, 2, True, 15, 0, 1, 0),
        (3, 1, 3, True, 16, 0, 1, 0),
        (3, 2, 1, False, 91, 0, 1, 1),
    ],
    "season_standings": prepend_season_key(
        (2, 1, "Team 2", 3, 1, 1, 1, 4, 2, 4),
        (1, 2, "Team 1", 2, 1, 1, 0, 3, 2, 4),
        (3, 3, "Team 3", 3, 0, 2, 1, 1, 4, 2),
    ),
    "head_to_head_standings": prepend_season_key(
        (1, 1, 2, 4, 2, 3, 1, 2), (2, 2, 1, 4, 2, 0, -1, 1), (3, 3, 3, 2, 1, 0, 0, 0)
    ),
    "standings_by_round": prepend_season_key(
        *[
            (1, 2, 1, None, 2, 1, 4, 2, 3),
            (1, 1, 2, None, 1, 1, 2, 1, 3),
            (1, 3, 3, None, 1, 0, 0, 3, 0),
        ],
        *[
            (2, 2, 1, 1, 3, 1, 4, 2, 4),
            (2, 1, 2, 2, 1, 1, 2, 1, 3),
            (2, 3, 3, 3, 2, 0, 0, 3, 1),
        ],
        *[
            (3, 2, 1, 1, 3, 1, 4, 2, 4),
            (3, 1, 2, 2, 2, 1, 3, 2, 4),
            (3, 3, 3, 3, 3, 0, 1, 4, 2),
        ],
    ),
    "team_form": [
        *[(1, 1, AUG_1, *NO_FORM), (3, 1, AUG_8, "W", 3, 2, 1, 7)],
        *[
            (1, 2, AUG_1, *NO_FORM),
            (2, 2, AUG_2, "L", 0, 1, 2, 1),
            (4, 2, AUG_8, "LW", 3, 4, 2, 6),
        ],
        *[
            (2, 3, AUG_2, *NO_FORM),
            (3, 3, AUG_8, "L", 0, 0, 3, 6),
            (4, 3, AUG_8, "LD", 1, 1, 4, 0),
        ],
    ],
    "team_streaks": [
        *[(1, "winning", 1, AUG_1, AUG_1, 0), (1, "unbeaten", 2, AUG_1, AUG_8, 2)],
        *[(2, "losing", 1, AUG_1, AUG_1, 0), (2, "winning", 1, AUG_2, AUG_2, 0)],
        *[(2, "unbeaten", 2, AUG_2, AUG_8, 2), (2, "clean_sheet", 2, AUG_2, AUG_8, 2)],
        *[(3, "losing", 1, AUG_2, AUG_2, 0), (3, "unbeaten", 2, AUG_8, AUG_8, 2)],
        (3, "clean_sheet", 1, AUG_8, AUG_8, 1),
    ],
    "head_to_head_records": [
        (1, 2, 1, 1, 0, 0, 2, 1, 1, AUG_1, 1),
        (2, 3, 2, 1, 1, 0, 3, 0, 4, AUG_8, None),
        (1, 3, 1, 0, 1, 0, 1, 1, 3, AUG_8, None),
    ],
    "home_advantage_totals": [
        (*grain, 4, 2, 2, 0, 0.5, 1.5, 0.5)
        for grain in [
            ("league_season", 1, SEASON_LABEL),
            ("league", 1, None),
            ("season", None, SEASON_LABEL),
            ("all", None, None),
        ]
    ],
    "formation_matchups": [
        ("4-4-2", "3-5-2", 1, 1, 0, 0, 2, 1, 3.0),
        ("3-5-2", "4-4-2", 1, 0, 0, 1, 1, 2, 0.0),
        ("4-4-2", "4-4-2", 2, 1, 0, 1, 3, 3, 1.5),
    ],
    "coach_tenures": [
        (1, 1, 91, AUG_1, AUG_1, 1, 1, 3, 3.0, None),
        (1, 2, 93, AUG_8, AUG_8, 1, 0, 1, 1.0, 3.0),
        (2, 1, 94, AUG_1, AUG_8, 2, 0, 1, 0.5, None),
    ],
    "comeback_points": prepend_season_key(
        (1, 2, 2, 1, 1, 4, 0), (2, 2, 1, 1, 0, 0, 3), (3, 2, 0, 1, 0, 0, 2)
    ),
    "goal_timing_profile": prepend_season_key(
        *[(1, 2, 1, 0, 0, 2 / 6), (2, 1, 1, 0, 0, 1 / 6), (3, 1, 1, 1, 1, 1 / 6)],
        *[(6, 1, 1, 0, 0, 1 / 6), (7, 1, 0, 0, 1, 1 / 6)],
    ),
    "season_top_scorers": prepend_season_key(
        (11, 1, "P11", 1, 2), (21, 1, "P21", 2, 2), (12, 3, "P12", 1, 1)
    ),
    "assist_partnerships": [
        (12, 11, 1, 1, 1, 1),
        (11, 12, 1, 1, 1, 1),
        (13, 11, 1, 1, 0, 1),
    ],
    "player_season_stats": prepend_season_key(
        (11, 2, 2, 2, 0, 1, 1, 5, 0),
        (12, 3, 2, 1, 1, 0, 1, 0, 0),
        (13, 1, 1, 0, 0, 0, 1, 0, 0),
        (21, 2, 2, 2, 0, 0, 0, 0, 1),
        (22, 1, 1, 0, 0, 0, 0, 0, 0),
    ),
    "player_team_spells": [
        *[
            (11, 1, 1, AUG_1, AUG_8, 2, 2),
            (13, 1, 1, AUG_8, AUG_8, 1, 1),
            (21, 1, 2, AUG_1, AUG_2, 2, 2),
        ],
        *[
            (12, 1, 1, AUG_1, AUG_1, 1, 1),
            (12, 2, 2, AUG_2, AUG_2, 1, 0),
            (12, 3, 1, AUG_8, AUG_8, 1, 1),
        ],
        *[(22, 1, 2, AUG_8, AUG_8, 1, 1), (22, 2, 3, AUG_8, AUG_8, 1, 0)],
    ],
    "transfer_flows": [
        (1, 2, 1, 1, 0, AUG_2, AUG_2),
        (2, 1, 1, 1, 1, AUG_8, AUG_8),
        (2, 3, 1, 1, 0, AUG_8, AUG_8),
    ],
    "teammate_pairs": [
        (1, 11, 12, 2, 4, 3, 2, AUG_1, AUG_8),
        (1, 11, 13, 1, 1, 1, 1, AUG_8, AUG_8),
        (1, 12, 13, 1, 1, 1, 1, AUG_8, AUG_8),
    ],
    "lineup_rotation": [
        *[(1, 1, 2, *NO_EARLIER_SHEET), (3, 1, 3, 1, 2, 1, 0)],
        *[(1, 2, 1, *NO_EARLIER_SHEET), (2, 2, 1, 1, 1, 0, 0), (4, 2, 1, 2, 0, 1, 1)],
    ],
    "referee_season_profile": prepend_season_key(
        ("Ada", 2, 5, 1, 4, 1, 2.5, 1.75), ("Bo", 1, 1, 0, 0, 0, 1.0, 1.75)
    ),
    "red_card_impact": [(1, 2, 45, 2, 1, 1, 0, 1, 0)],
    "card_suspensions": [
        (1, 2, 21, "red", 0, 2, True),
        (3, 1, 11, "yellows", 5, None, None),
    ],
    "match_change_feed": [
        (3, "match_status", "8", BASE_TIMESTAMP + timedelta(minutes=10), None, "45")
    ],
    "team_name_history": [
        *[
            (1, 1, "Team 1", None, AUG_1, AUG_8),
            (1, 2, "New", None, AUG_8, AUG_9),
            (1, 3, "Team 1", None, AUG_9, None),
        ],
        *[(2, 1, "Team 2", None, AUG_1, None), (3, 1, "Team 3", None, AUG_2, None)],
    ],
    "raw_value_audit": [
        ("raw_goalscorer", "time", "unreadable", "67'", 1),
        ("raw_matches", "match_round", "unreadable", "Final", 1),
    ],
    "duplicate_key_audit": [
        *[
            ("fact_matches", "1", 9, 6),
            ("fact_matches", None, 1, 1),
            ("fact_match_goalscorers", "1-11-1 - 1", 2, 1),
        ],
        *[
            ("fact_match_player_lineups", "1-11", 2, 1),
            ("fact_match_player_lineups", "4-22", 2, 2),
        ],
        *[
            ("fact_match_cards", "1-21-45+2-red card", 2, 1),
            ("fact_match_cards", None, 1, 1),
        ],
    ],
    "orphan_audit": [
        ("fact_match_goalscorers", *key, 1)
        for key in [("match_id", 77), ("scorer_player_id", 55)]
    ],
    "coach_fanout_audit": [("1", 3, 3, 1, 9, 91, 94)],
    "score_reconciliation": [(2, 1, SEASON_LABEL, 3, 0, 1, 0, "too_few")],
    "lineup_audit": [
        *[
            (1, 1, True, 4, 2, 0),
            (1, 2, False, 1, 1, 0),
            (2, 2, True, 1, 1, 0),
            (2, 3, False, 0, 0, 0),
        ],
        *[
            (3, 3, True, 0, 0, 0),
            (3, 1, False, 3, 3, 0),
            (4, 2, True, 1, 1, 1),
            (4, 3, False, 0, 0, 1),
        ],
    ],
    "season_completeness": prepend_season_key((3, 5, 4, 3, 3, False)),
    "resolve_unknown_players": [(1, SEASON_LABEL, 12, "p12", 1, 1, 12)],
    "player_id_clusters": [(21, 21, 2), (22, 21, 2)],
    "pull_coverage_gaps": [("1", date(2022, 8, 31), date(2022, 9, 2), 3)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("season"), **TABLES)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            lambda query: collect_rows(query(spark, data_dir)), discover_queries()[name]
        )
        for name in EXPECTED
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
