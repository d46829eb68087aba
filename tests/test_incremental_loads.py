"""Tests for idempotency, crash recovery and quarantine handling in incremental loads."""

import pytest

from matchmart.plans import appends, merges
from matchmart.plans.standings import StoredStandings
from matchmart.sources.deliveries import get_latest_match_rows
from matchmart.sources.tables import import_raw, read_deliveries, read_responses
from tests.made_up import make_delivery, match, make_response, write_tables
from tests.support import SimulatedCrash, assert_same_rows, collect_rows, stopping_at


def snapshot_warehouse(warehouse) -> dict:
    schemas = (warehouse.raw, warehouse.live, warehouse.quarantine)
    return {
        name: sorted(map(repr, collect_rows(df)))
        for schema in schemas
        for name, df in schema.read_all().items()
    }


def append_new(deliveries, warehouse) -> None:
    appends.append_new_matches(appends.raw_rows(deliveries), warehouse)


@pytest.mark.parametrize(
    ("load", "read"),
    [
        (append_new, read_deliveries),
        (appends.load_whole_batches, read_responses),
        (merges.upsert_matches, read_deliveries),
        (merges.replace_match_goals, read_deliveries),
        (merges.refresh_league_seasons, read_responses),
        (merges.merge_players, read_deliveries),
    ],
)
def test_load_is_idempotent(spark, warehouse, messy_dir, load, read):
    import_raw(warehouse, messy_dir, "matches", "goalscorer", "lineup_home_substitutes")
    before_load = snapshot_warehouse(warehouse)
    load(read(spark, messy_dir), warehouse)
    after_first_load = snapshot_warehouse(warehouse)
    load(read(spark, messy_dir), warehouse)
    assert before_load != after_first_load == snapshot_warehouse(warehouse)


def test_oversized_value_quarantines_entire_batch(spark, warehouse, tmp_path):
    valid, oversized = (
        {"match_id": str(length), "match_stadium": "😀" * length}
        for length in (255, 256)
    )
    data_dir = write_tables(
        tmp_path / "input",
        feed_responses=[
            make_response(1, [valid]),
            make_response(2, [valid, oversized]),
        ],
    )
    appends.load_whole_batches(read_responses(spark, data_dir), warehouse)
    assert collect_rows(
        warehouse.raw.table("matches").read(), "response_id", "match_id"
    ) == [(1, "255")]
    assert collect_rows(
        warehouse.quarantine.table("batches").read(), "reason", "documents.match_id"
    ) == [("over 255 characters in match_stadium", ["255", "256"])]


def test_rows_with_missing_keys_are_quarantined(spark, warehouse, tmp_path):
    documents = [match("", 1, 2, "1:0"), match(2, 1, 2, "1:0", league_year="")]
    deliveries = [make_delivery(i, 0, document) for i, document in enumerate(documents)]
    data_dir = write_tables(
        tmp_path / "input",
        match_documents=deliveries,
        feed_responses=[make_response(1, documents)],
    )
    merges.upsert_matches(read_deliveries(spark, data_dir), warehouse)
    merges.refresh_league_seasons(read_responses(spark, data_dir), warehouse)
    assert {
        name: collect_rows(df, "match_id", "reason")
        for name, df in warehouse.quarantine.read_all().items()
    } == {
        "deliveries": [("", "no match_id")],
        "documents": [("2", "no league or season")],
    }


def test_standings_merge_applies_league_changes_cancellations_and_renames_after_crash(
    spark, warehouse, tmp_path
):
    stored_matches = [
        match(1, 1, 2, "1:0", league_id="1"),
        match(2, 3, 4, "0:0", league_id="2"),
        match(3, 5, 6, "2:0", league_id="4"),
        match(" 3", 5, 6, "0:2", league_id="3"),
    ]
    updates = [
        match(1, 1, 2, "1:0", league_id="5"),
        # Once match 3 is cancelled, its duplicate (ID " 3") takes effect in a league that no update references.
        match(3, 5, 6, ":", league_id="4", match_status="Cancelled"),
        # A record with an earlier date renames team 4, which reverses the tiebreak in league 2.
        match(
            9,
            4,
            7,
            ":",
            "2020-01-01",
            league_id="6",
            match_status="",
            match_hometeam_name="A",
        ),
    ]
    deliveries = [make_delivery(i, 0, document) for i, document in enumerate(updates)]
    data_dir = write_tables(
        tmp_path / "input", raw_matches=stored_matches, match_documents=deliveries
    )
    store = StoredStandings(import_raw(warehouse, data_dir, "matches"))
    updates_df = get_latest_match_rows(read_deliveries(spark, data_dir))

    with stopping_at("matches"), pytest.raises(SimulatedCrash):
        store.merge(updates_df)
    store.merge(updates_df)
    leaders = collect_rows(
        store.standings.read().filter("position = 1"), "league_id", "team_name"
    )
    assert_same_rows(leaders, [(5, "Team 1"), (2, "A"), (3, "Team 6")])


def test_single_match_merge_rewrites_one_standings_file_and_reverts_team_name(
    spark, warehouse, tmp_path
):
    stored_matches = [
        match(n, 2 * n, 2 * n + 1, "0:0", league_id=str(n // 2)) for n in range(1, 9000)
    ]
    stored_matches.append(
        match(0, 3, 2, "0:0", "2022-08-01", league_id="0", match_hometeam_name="A")
    )
    updates = [make_delivery(1, 0, match(0, 0, 1, "1:0", league_id="0"))]
    data_dir = write_tables(
        tmp_path / "input", raw_matches=stored_matches, match_documents=updates
    )
    store = StoredStandings(import_raw(warehouse, data_dir, "matches"))
    original_files = set(store.standings.paths())
    store.merge(get_latest_match_rows(read_deliveries(spark, data_dir)))
    assert (
        len(original_files),
        len(original_files - set(store.standings.paths())),
    ) == (4, 1)
    standings_df = store.standings.read().filter("league_id = 0").orderBy("position")
    assert collect_rows(standings_df, "team_name") == [
        ("Team 0",),
        ("Team 2",),
        ("Team 3",),
        ("Team 1",),
    ]
