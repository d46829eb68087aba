"""Test warehouse maintenance: incremental table sync and catalog views."""

import shutil
from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from matchmart.marts.catalog import build_mart_views
from matchmart.plans import full_refresh, queries, sync
from matchmart.plans.steps import StepFailedError
from matchmart.sources.tables import (
    IncompleteSyncError,
    import_raw,
    read_deliveries,
    read_warehouse_raw,
)
from matchmart.storage.warehouse import Warehouse
from tests.made_up import make_delivery, match, write_tables
from tests.support import assert_same_rows, collect_rows, stopping_at

ZERO_RETENTION = timedelta(0)


def player(player_key: int, name: str, match_id: int | None = None) -> dict:
    return {
        "player_key": str(player_key),
        "lineup_player": name,
        "match_id": str(match_id),
    }


@pytest.fixture
def corrected_dir(tmp_path) -> str:
    """Write input data with a correction to match 2 that removes its goal and replaces players 11 and 13 with 12."""
    correction = match(
        2,
        1,
        2,
        "0:0",
        "2022-08-13",
        cards=[None],
        lineup={"home": {"substitutes": [player(12, "Bo")]}},
    )
    return write_tables(
        tmp_path / "input",
        raw_matches=[match(1, 1, 2, "0:0"), *[match(2, 1, 2, "1:0", "2022-08-13")] * 2],
        raw_goalscorer=[{"match_id": "2", "home_scorer_id": "11", "score": "1 - 0"}],
        raw_lineup_home_substitutes=[
            player(11, "Ann", 1),
            player(11, "Ann B", 2),
            player(13, "Cy", 2),
        ],
        match_documents=[
            *[make_delivery(2, 5, correction)] * 2,
            make_delivery(1, 0, match(2, 1, 2, "5:0")),
            make_delivery(3, 0, {}),
        ],
    )


def test_correction_reverts_and_removes_dimension_rows(spark, corrected_dir):
    assert_same_rows(
        collect_rows(queries.sync_warehouse(spark, corrected_dir)),
        [
            ("fact_matches", 2, 2, 1, 1),
            ("fact_match_goalscorers", 2, 1, 0, 0),
            ("fact_match_player_lineups", 2, 2, 1, 1),
            ("fact_match_cards", 2, 0, 1, 1),
            ("dim_players", 11, 1, 1, 1),
            ("dim_players", 12, 0, 1, 1),
            ("dim_players", 13, 1, 0, 0),
        ],
    )


def test_interrupted_sync_blocks_builds_and_matches_full_refresh_after_recovery(
    spark, warehouse, messy_dir
):
    deliveries_df = read_deliveries(spark, messy_dir).filter("delivery_id < 60")
    full_refresh.transform(
        read_warehouse_raw(import_raw(warehouse, messy_dir)), warehouse
    )
    with stopping_at("cards"), pytest.raises(StepFailedError):
        sync.sync(deliveries_df, warehouse)
    with pytest.raises(IncompleteSyncError):
        read_warehouse_raw(warehouse)

    sync.finish_sync(warehouse)
    assert (
        collect_rows(
            sync.describe_sync(
                build_mart_views(read_warehouse_raw(warehouse)),
                warehouse.marts.read_all(),
            )
        )
        == []
    )
    missing_key_df = deliveries_df.filter("match_id IS NULL OR match_id = ''")
    assert (
        warehouse.quarantine.table("deliveries").read().count()
        == missing_key_df.count()
    )


def test_catalog_views_reflect_tables_at_each_stage(spark, corrected_dir):
    table_stats = {
        row[:3]: row[3:]
        for row in collect_rows(queries.publish_catalog(spark, corrected_dir))
    }
    assert len(table_stats) == 48
    assert [table_stats[stage, "raw", "matches"] for stage in (1, 2, 3)] == [
        (29, 3),
        (29, 4),
        (29, 4),
    ]
    assert [
        table_stats[stage, "analytics", "fact_match_cards"] for stage in (1, 2, 3)
    ] == [(6, 0), (6, 0), (6, 2)]
    assert (
        spark.sql(
            "SELECT * FROM raw.cards JOIN analytics.fact_matches USING (match_id)"
        ).count()
        == 4
    )


def test_catalog_view_reflects_every_table_write(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ware house"), catalog_prefix="own_")
    table = warehouse.raw.table("Odd.one")
    operations = [
        lambda: table.overwrite(spark.range(5000), sort_by=["id"]),
        lambda: table.append(spark.sql("SELECT -1L AS id, 'x' AS added")),
        lambda: table.replace(spark.range(2), spark.range(1)),
        table.truncate,
    ]
    for operation in operations:
        operation()
        assert_same_rows(
            collect_rows(spark.table("own_raw._x4f_dd_x2e_one")),
            collect_rows(table.read()),
        )

    spark.sql("CREATE VIEW own_raw.someone_else_s AS SELECT 1 AS one")
    warehouse.raw.recreate()
    assert warehouse.raw.views.names() == ["someone_else_s"]
    with pytest.raises(AnalysisException):
        spark.table("own_raw._x4f_dd_x2e_one")
