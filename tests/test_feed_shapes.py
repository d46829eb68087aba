"""Tests for schema discovery and the statistics array. All response bodies, valid or malformed, are synthetic."""

from datetime import date, timedelta

from matchmart.marts import queries as marts
from matchmart.plans import queries as plans
from matchmart.sources import queries as sources
from tests.made_up import BASE_TIMESTAMP, match, make_response, write_tables
from tests.support import assert_same_rows, collect_rows


def feed(data_dir, *bodies) -> str:
    return write_tables(
        data_dir,
        feed_responses=[
            make_response(response_id, body)
            for response_id, body in enumerate(bodies, 1)
        ],
    )


def test_schema_paths_counts_documents_once_per_path_with_unusual_keys(spark, tmp_path):
    document = {"a.b": 1, "a": {"b": 2.5, "none": {}}, "x": {"y": [{"z": 1}]}}
    data_dir = feed(
        tmp_path,
        [7, document, {"a": {"b": None}, "": True}],
        '[{"\\ud83d": "v", "A": "1", "a.b": 3}]',
        "[{",
    )
    assert_same_rows(
        collect_rows(sources.schema_paths(spark, data_dir)),
        [
            ("a.b", "number", 2, True, None),
            ("x.y", "list", 1, True, "x_y"),
            ("a.b", "null", 1, False, None),
            ("", "boolean", 1, False, None),
            ("A", "string", 1, False, None),
            # An unpaired surrogate is not a valid character and cannot be encoded as UTF-8.
            ("?", "string", 1, False, None),
        ],
    )


def test_schema_drift_classifies_missing_wrong_type_and_unexpected_fields(
    spark, tmp_path
):
    data_dir = feed(
        tmp_path,
        [{"match_id": "", "cards": [], "extra": None}],
        [{"match_id": 1.5, "cards": None, "Id": 1}],
    )
    drift_df = sources.schema_drift(spark, data_dir).filter(
        "path IN ('match_id', 'cards', 'extra', 'Id', 'goalscorer')"
    )
    first_ts, second_ts = (
        BASE_TIMESTAMP + timedelta(minutes=minutes) for minutes in (1, 2)
    )
    expected = [
        ("goalscorer", "missing", 2, first_ts),
        ("cards", "missing", 1, second_ts),
        ("match_id", "wrong_type", 1, second_ts),
        ("Id", "unexpected", 1, second_ts),
    ]
    assert_same_rows(
        collect_rows(drift_df), [(date(2023, 3, 1), *row) for row in expected]
    )


def test_extract_load_handles_case_and_flattened_name_collisions(spark, tmp_path):
    documents = [
        {
            "match_id": "1",
            "match_status": "a",
            "x_y": [{"v": 1}],
            "matches": [{"Match_ID": "m"}],
        },
        {
            "match_id": "2",
            "Match_Status": "b",
            "Match_Status_2": "c",
            "x": {"y": [{"V": 2}, {"v": 1}]},
        },
    ]
    assert_same_rows(
        collect_rows(
            plans.extract_load(spark, feed(tmp_path, documents, '[{"\\ud83d": "v"}]'))
        ),
        [
            ("matches", "match_id", 3, 2, 2),
            *(
                ("matches", name, 3, 1, 1)
                for name in ("match_status", "Match_Status", "Match_Status_2", "?")
            ),
            *(("matches_list", name, 1, 1, 1) for name in ("Match_ID", "match_id")),
            *[
                ("x_y", "v", 3, 2, 1),
                ("x_y", "V", 3, 1, 1),
                ("x_y", "match_id", 3, 3, 2),
            ],
        ],
    )


def test_extract_load_flattens_deeply_nested_document(spark, tmp_path):
    body = (
        '[{"match_id":"1",'
        + '"a":{' * 900
        + '"b":1.50,"c":[{"d":{"e":true}},3]'
        + "}" * 900
        + '},{"a":"x"}]'
    )
    assert_same_rows(
        collect_rows(plans.extract_load(spark, feed(tmp_path, body))),
        [
            *(
                ("matches", name, 2, 1, 1)
                for name in ("match_id", "a", "a_" * 900 + "b")
            ),
            *(("a_" * 900 + "c", name, 1, 1, 1) for name in ("d_e", "match_id")),
        ],
    )


def test_request_log_rejects_injected_sentinel_and_distinguishes_too_deep_from_malformed(
    spark, tmp_path
):
    def make_nested_body(depth: int) -> str:
        return '[{"a":' + "[" * depth + '"]"' + "]" * depth + "}]"

    bodies = [
        '[{"match_id":"1"}],null],"seal":"é"} junk',
        make_nested_body(900),
        make_nested_body(1100),
        make_nested_body(1100)[:-2],
    ]
    log_df = sources.request_log(spark, feed(tmp_path, *bodies)).orderBy("response_id")
    assert collect_rows(log_df, "outcome") == [
        ("bad_body",),
        ("ok",),
        ("too_deep",),
        ("bad_body",),
    ]


def test_statistics_are_parsed_and_aggregated_from_latest_complete_entry(
    spark, tmp_path
):
    def make_match(match_id: int, home: int, away: int, *entries: tuple | None) -> dict:
        statistics = [
            entry and dict(zip(("type", "home", "away"), entry, strict=True))
            for entry in entries
        ]
        return match(match_id, home, away, "1:0", statistics=statistics)

    data_dir = feed(
        tmp_path,
        [
            make_match(1, 1, 2, ("Ball", "90%", "10%")),
            make_match(2, 2, 1, ("Ball", 40, 60), None, ("", "5%%", "")),
        ],
        [
            make_match(
                1,
                1,
                2,
                ("Ball", " 55 % ", "45"),
                ("Ball", "54", "46"),
                ("Ball", "99", "-"),
            )
        ],
    )
    assert_same_rows(
        collect_rows(marts.fact_match_statistics(spark, data_dir)),
        [
            *[
                ("1-Ball", 1, "Ball", 90, 10, True),
                ("2-Ball", 2, "Ball", 40, 60, False),
            ],
            *[(None, 2, None, None, None, True), ("1-Ball", 1, "Ball", 55, 45, True)],
            *[
                ("1-Ball", 1, "Ball", 54, 46, False),
                ("1-Ball", 1, "Ball", 99, None, False),
            ],
        ],
    )
    assert_same_rows(
        collect_rows(marts.team_season_statistics(spark, data_dir)),
        [
            (1, "2022/2023", 1, "Ball", 2, 57.5, 42.5, 2, 3),
            (1, "2022/2023", 2, "Ball", 2, 42.5, 57.5, 0, 0),
        ],
    )
