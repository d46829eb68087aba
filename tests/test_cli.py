import pytest

from matchmart import cli
from matchmart.registry import discover_queries
from tests.made_up import make_delivery, match, make_response, write_tables
from tests.support import collect_rows


def test_list_queries_prints_every_query_with_its_docstring(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {
        name: function.__doc__ for name, function in discover_queries().items()
    }


def test_successive_load_commands_update_warehouse(warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "input",
        raw_matches=[match(1, 1, 2, "0:0")],
        match_documents=[
            make_delivery(1, 0, match(1, 1, 2, "3:0")),
            make_delivery(2, 0, match(2, 2, 1, "1:1")),
        ],
        feed_responses=[make_response(1, [match(3, 1, 2, "5:0")])],
    )

    def run_and_get_home_scores(*command: str) -> list[tuple]:
        cli.main([*command, "--warehouse", warehouse.folder.path])
        return sorted(
            collect_rows(
                warehouse.raw.table("matches").read(),
                "match_id",
                "match_hometeam_score",
            )
        )

    assert run_and_get_home_scores("import-raw", "--data", data_dir) == [("1", "0")]
    assert run_and_get_home_scores("append", "--data", data_dir) == [
        ("1", "0"),
        ("2", "1"),
    ]
    assert run_and_get_home_scores("upsert", "--data", data_dir) == [
        ("1", "3"),
        ("2", "1"),
    ]
    assert run_and_get_home_scores(
        "backfill", "--source", data_dir, "--leagues", "1"
    ) == [("3", "5")]
    assert run_and_get_home_scores("stream", "append-finished", "--data", data_dir) == [
        ("1", "3"),
        ("2", "1"),
        ("3", "5"),
    ]


def test_extract_load_from_url_requires_api_key(warehouse, monkeypatch):
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        cli.main(
            [
                "extract-load",
                "--source",
                "https://feed.invalid/",
                "--warehouse",
                warehouse.folder.path,
            ]
        )
