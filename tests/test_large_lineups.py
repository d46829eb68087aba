"""Tests for how the lineup tables, by far the largest, are shuffled on large inputs."""

import re

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from matchmart.marts.catalog import build_mart_views
from matchmart.operators.codebook import Codebook
from matchmart.operators.skew import repartition_by_row_count
from matchmart.plans.full_refresh import build_missing_marts
from matchmart.plans.sync import describe_sync
from matchmart.registry import discover_queries
from matchmart.session import (
    MAX_GROUP_ROWS,
    SMALL_INPUT_BYTES,
    TASK_ROWS,
    configure_session,
)
from matchmart.sources.tables import read_raw
from matchmart.storage.warehouse import Warehouse
from tests.made_up import match, write_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    recording_writes,
    collect_rows,
)

MATCHES, PLAYERS, ROWS_PER_TASK = 20, 10, 10


@pytest.fixture(scope="module")
def large(spark) -> SparkSession:
    """Create a session that simulates large inputs, with few rows per task and automatic broadcast joins disabled."""
    session = configure_session(spark.newSession())
    session.conf.set(SMALL_INPUT_BYTES, -1)
    session.conf.set(MAX_GROUP_ROWS, 1000)
    session.conf.set(TASK_ROWS, ROWS_PER_TASK)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="module")
def season_dir(tmp_path_factory) -> str:
    matches = [match(match_id, 1, 2, "0:0") for match_id in range(MATCHES)]
    starters = [
        {
            "match_id": str(match_id),
            "player_key": str(key),
            "lineup_player": f"Player {key}",
            "lineup_number": str(key),
        }
        for match_id in range(MATCHES)
        for key in range(1, PLAYERS + 1)
    ]
    data_dir = tmp_path_factory.mktemp("season")
    return write_tables(
        data_dir, raw_matches=matches, raw_lineup_home_starting_lineups=starters
    )


def capture_write_plans(
    session: SparkSession, query: str, data_dir: str, output_dir
) -> str:
    with recording_writes() as writes:
        discover_queries()[query](session, data_dir).write.parquet(
            str(output_dir / "result")
        )
    return "\n".join(plan for plan, _, _ in writes)


def get_match_partition_counts(plans: str) -> list[int]:
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(match_id#\w+, (\d+)\), REPARTITION_BY_NUM", plans
        )
    ]


def test_partition_count_scales_with_row_count_unless_key_is_skewed(large):
    assert [
        repartition_by_row_count(large.range(num_rows), "id").rdd.getNumPartitions()
        for num_rows in (200, 400)
    ] == [20, 40]
    skewed_df = large.range(2000).withColumn("key", F.lit(1))
    assert repartition_by_row_count(skewed_df, "key") is skewed_df


def test_describe_sync_bounds_partition_size(large, season_dir):
    marts = build_mart_views(read_raw(large, season_dir))
    assert 2 * MATCHES * PLAYERS // ROWS_PER_TASK in get_match_partition_counts(
        get_physical_plan(describe_sync(marts, marts))
    )


@pytest.mark.parametrize(
    "query",
    [
        "player_season_stats",
        "card_suspensions",
        "player_appearances",
        "player_team_spells",
        "transfer_flows",
        "starting_lineup_forecast",
    ],
)
def test_lineup_deduplication_bounds_partition_size(large, season_dir, tmp_path, query):
    assert MATCHES * PLAYERS // ROWS_PER_TASK in get_match_partition_counts(
        capture_write_plans(large, query, season_dir, tmp_path)
    )


def get_partition_counts(plans: str, *keys: str) -> list[int]:
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return [
        int(count)
        for count in re.findall(
            rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM", plans
        )
    ]


def test_player_team_spells_sort_bounds_partition_size(large, season_dir, tmp_path):
    plans = capture_write_plans(large, "player_team_spells", season_dir, tmp_path)
    assert MATCHES * PLAYERS // ROWS_PER_TASK in get_partition_counts(
        plans, "player_id"
    )


def test_transfer_flows_bounds_partition_size(large, season_dir, tmp_path):
    plans = capture_write_plans(large, "transfer_flows", season_dir, tmp_path)
    assert MATCHES * PLAYERS // ROWS_PER_TASK in get_partition_counts(
        plans, "player_id"
    )
    assert get_partition_counts(plans, "player_id", "team_id")


def test_starting_lineup_history_bounds_partition_size(large, season_dir, tmp_path):
    plans = capture_write_plans(large, "starting_lineup_forecast", season_dir, tmp_path)
    assert MATCHES * PLAYERS // ROWS_PER_TASK in get_partition_counts(
        plans, "team_id", "match_date", "match_id"
    )


def assert_names_pruned_before_join(plans: str) -> None:
    """Assert that lineup rows shuffled for the match join (the only ones with `is_home`) are dictionary-encoded."""
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans)
    shuffled_columns = [
        set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
    ]
    assert not any(
        {"is_home", "lineup_player", "lineup_number"} <= columns
        for columns in shuffled_columns
    )
    assert any({"is_home", "code"} <= columns for columns in shuffled_columns)


def test_mart_build_does_not_shuffle_player_names_per_appearance(
    large, season_dir, tmp_path
):
    with recording_writes() as writes:
        build_missing_marts(
            read_raw(large, season_dir),
            Warehouse(large, str(tmp_path)),
            wanted=["dim_players"],
        )
    assert_names_pruned_before_join("\n".join(plan for plan, _, _ in writes))


def test_codebook_resolves_hash_collisions(spark, monkeypatch):
    values = [("a", None), (None, "a"), ("a", ""), ("a", ""), (None, None)]
    df = spark.createDataFrame(values, "first string, second string")
    xxhash64 = F.xxhash64
    monkeypatch.setattr(
        F,
        "xxhash64",
        lambda seed, *cols: F.when(seed == 0, 0).otherwise(xxhash64(seed, *cols)),
    )
    codebook = Codebook.of(df, *df.columns)
    assert codebook.encode(df).distinct().count() == 4
    assert_same_rows(collect_rows(codebook.decode(codebook.encode(df))), values)


@pytest.mark.parametrize(
    "query",
    [
        "analytics_to_csv",
        "transform_marts",
        "dim_players",
        "top_scorers",
        "merge_dim_players",
        "sql_over_marts",
        "player_id_clusters",
    ],
)
def test_queries_do_not_shuffle_player_names_per_appearance(
    large, season_dir, tmp_path, query
):
    assert_names_pruned_before_join(
        capture_write_plans(large, query, season_dir, tmp_path)
    )
