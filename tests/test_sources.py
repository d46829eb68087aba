import json
from datetime import date
from urllib.parse import parse_qs, urlsplit

import pytest

from matchmart.plans.backfill import backfill_windows
from matchmart.plans.pulls import EmptyPullError, fetch_and_log
from matchmart.sources import landing
from matchmart.sources.pull import plan_requests, pull
from matchmart.sources.queries import windowed_pull
from matchmart.sources.service import FeedClient, HttpFetcher
from matchmart.sources.tables import import_raw, read_responses
from tests.made_up import match, make_response, write_tables
from tests.support import assert_same_rows, collect_rows

# Fake API key with characters that require URL encoding.
API_KEY = "made up/key"
WINDOWS = [(date(2022, 8, 1), date(2022, 8, 31)), (date(2022, 9, 1), date(2022, 9, 30))]


@pytest.fixture
def fetcher(tmp_path) -> HttpFetcher:
    """Return a fetcher backed by a fake API that varies its responses by league and records call counts."""

    def fake_get(url: str) -> tuple[int, str]:
        params = {
            name: value for name, [value] in parse_qs(urlsplit(url).query).items()
        }
        assert (params["APIkey"], params["action"]) == (API_KEY, "get_events")
        request_key = f"{params['league_id']} {params['from']} {params['to']}"
        page = int(params["page"])
        with open(tmp_path / f"calls {request_key} {page}", "a") as call_log:
            call_log.write("x")
            attempt = call_log.tell()
        if params["league_id"] == "down":
            raise TimeoutError(f"no answer from {url}")
        if params["league_id"] == "paged":
            if (params["from"], page) == ("2022-09-01", 2):
                return 502, ""
            document = {
                "match_id": str(page),
                "league_id": "paged",
                "match_date": params["to"],
            }
            return 200, json.dumps([document] if page <= 3 else [])
        # The other leagues are not paginated and return the same payload for every page.
        if params["league_id"] == "flaky" and page == 1 and attempt < 3:
            return [(429, f"too many for {API_KEY}"), (200, '[{"match_id"')][
                attempt - 1
            ]
        return 200, json.dumps([None, {"match_id": request_key}])

    return HttpFetcher(
        FeedClient(
            "https://feed.invalid/", API_KEY, first_pause_seconds=0, get=fake_get
        ),
        connections=2,
    )


def leagues(spark, *league_ids):
    return spark.createDataFrame(list(league_ids), "string").toDF("league_id")


def make_requests(spark, *league_ids):
    return plan_requests(leagues(spark, *league_ids), WINDOWS)


def test_requests_are_retried_and_failures_reported(spark, fetcher, tmp_path):
    result = pull(leagues(spark, "fine", "flaky", "down"), WINDOWS, fetcher)
    assert_same_rows(
        collect_rows(result.documents, "document.match_id", "attempt", "doc_no"),
        [
            (f"{league} {a} {b}", attempt, 1)
            for league, attempt in (("fine", 1), ("flaky", 3))
            for a, b in WINDOWS
        ],
    )
    assert_same_rows(
        collect_rows(
            result.failures,
            "league_id",
            "date_from",
            "date_to",
            "attempts",
            "last_outcome",
        ),
        [("down", *window, 4, "request_error") for window in WINDOWS],
    )
    assert sum(path.stat().st_size for path in tmp_path.glob("calls *")) == 2 * (
        (1 + 1) + (3 + 1) + 4
    )


def test_backfill_fetches_all_pages_and_skips_window_with_failed_page(
    spark, fetcher, warehouse, tmp_path
):
    match_dates = {"august": "2022-08-31", "september": "2022-09-01", "undated": "TBC"}
    existing_matches = [
        match(match_id, 1, 2, "0:0", day, league_id="paged")
        for match_id, day in match_dates.items()
    ]
    import_raw(
        warehouse,
        write_tables(tmp_path / "input", raw_matches=existing_matches),
        "matches",
    )
    for august_rows in (1, 3):
        assert_same_rows(
            collect_rows(
                backfill_windows(leagues(spark, "paged"), WINDOWS, fetcher, warehouse)
            ),
            [
                ("paged", *WINDOWS[0], 4, 0, 4, 3, True, august_rows, 3),
                ("paged", *WINDOWS[1], 4, 1, 7, 2, False, 1, 1),
            ],
        )
        match_ids = sorted(
            match_id
            for (match_id,) in collect_rows(
                warehouse.raw.table("matches").read(), "match_id"
            )
        )
        assert match_ids == ["1", "2", "3", "september", "undated"]
    failed_requests_df = warehouse.logs.table("failed_requests").read()
    assert collect_rows(failed_requests_df, "date_from", "last_status_code") == [
        (date(2022, 9, 1), 502)
    ]


def test_recorded_responses_are_filtered_by_league_and_window(spark, tmp_path):
    overrides = [
        {},
        {"league_id": "2"},
        {"date_from": date(2022, 10, 1), "date_to": date(2022, 10, 9)},
    ]
    responses = [
        make_response(i, [{"match_id": i}], **fields)
        for i, fields in enumerate(overrides)
    ]
    result_df = windowed_pull(
        spark,
        write_tables(tmp_path, feed_responses=responses),
        leagues(spark, "1"),
        WINDOWS,
    )
    assert collect_rows(result_df, "match_id") == [("0",)]


def test_api_key_is_redacted_from_responses_logs_and_repr(spark, fetcher, warehouse):
    responses_df = fetch_and_log(
        make_requests(spark, "flaky", "down"), fetcher, warehouse
    )
    outputs = [
        collect_rows(df) for df in (responses_df, *warehouse.logs.read_all().values())
    ]
    assert [len(rows) for rows in outputs] == [14, 2, 14]
    assert "made" not in repr([fetcher, *outputs])


def test_pull_raises_when_all_requests_fail(spark, fetcher, warehouse):
    with pytest.raises(EmptyPullError):
        fetch_and_log(make_requests(spark, "down"), fetcher, warehouse)


def test_response_bodies_round_trip_through_landing_folder(spark, messy_dir, tmp_path):
    responses_df = read_responses(spark, messy_dir)
    landing.land_bodies(responses_df, str(tmp_path))
    assert_same_rows(
        collect_rows(landing.read_landed(spark, str(tmp_path)), "response_id", "body"),
        collect_rows(
            responses_df.filter("status_code = 200 AND body <> ''"),
            "response_id",
            "body",
        ),
    )


def test_corrupt_json_file_is_quarantined_with_raw_content(spark, warehouse, tmp_path):
    # The second file is intentionally truncated.
    (tmp_path / "1.json").write_text(
        '[\n{"match_id": 5, "cards": [{}, null], "lineup": []}\n]'
    )
    (tmp_path / "2.json").write_text('[{"match_id": "6"},\n{"ma')
    quarantine = warehouse.quarantine.table("files")
    scanned_df = landing.scan_landed(
        landing.read_json_files(spark, str(tmp_path)), quarantine
    )
    assert_same_rows(
        collect_rows(
            scanned_df,
            "response_id",
            "doc_no",
            "is_corrupt",
            "match_id",
            "card_count",
            "starter_count",
        ),
        [(1, 1, False, "5", 2, 0), (2, 0, True, None, None, None)],
    )
    assert collect_rows(quarantine.read()) == [
        (2, "bad_body", '[{"match_id": "6"},\n{"ma')
    ]
