"""Test that streaming results match batch results across micro-batch boundaries, input ordering and restarts."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from matchmart import plain_sql
from matchmart.sources.tables import import_raw, stream_deliveries, stream_responses
from matchmart.streaming import loads, monitors, scores
from tests.made_up import (
    BASE_TIMESTAMP,
    SCHEMAS,
    make_delivery,
    match,
    write_parquet_file,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    execute_sql,
    stopping_at,
)


class Feed:
    """A file-based streaming source that tests append to one Parquet file at a time."""

    def __init__(self, folder: Path, table: str = "match_documents"):
        self.folder = folder
        self.table = table
        self.files = 0

    def land(self, rows: list[dict]) -> None:
        self.files += 1
        path = self.folder / f"{self.table}.parquet" / f"{self.files}.parquet"
        write_parquet_file(path, rows, SCHEMAS[self.table])
        os.utime(path, (self.files, self.files))

    def run(self, start_query, warehouse) -> None:
        read_stream = (
            stream_deliveries if self.table == "match_documents" else stream_responses
        )
        start_query(
            read_stream(warehouse.spark, str(self.folder), files_per_batch=1), warehouse
        ).awaitTermination()


@pytest.fixture
def interrupted(warehouse, messy_dir, tmp_path):
    """Return a runner that streams the messy input in three micro-batches.

    The query fails once while writing the second batch and is then restarted.
    """

    def run_with_restart(
        start_query,
        stop_at: str,
        table: str = "match_documents",
        in_order: bool = False,
    ) -> None:
        rows = pq.read_table(f"{messy_dir}/{table}.parquet").to_pylist()
        random.Random(0).shuffle(rows)
        if in_order:
            rows.sort(key=lambda row: (row["received_at"], row["delivery_id"]))
        feed = Feed(tmp_path / "feed", table)
        batch_size = len(rows) // 3
        feed.land(rows[:batch_size])
        feed.run(start_query, warehouse)
        feed.land(rows[batch_size : 2 * batch_size])
        feed.land(rows[2 * batch_size :])
        with stopping_at(stop_at), pytest.raises(StreamingQueryException):
            feed.run(start_query, warehouse)
        feed.run(start_query, warehouse)

    return run_with_restart


def assert_table_matches_sql(table, folder: str, query_name: str) -> None:
    """Assert that the table matches the named SQL query's result, comparing only the query's columns."""
    columns, expected = execute_sql(folder, plain_sql.statement(query_name))
    assert_same_rows(collect_rows(table, *columns), expected)


def test_responses_are_loaded_exactly_once(interrupted, warehouse, messy_dir):
    interrupted(loads.load_responses, stop_at="cards", table="feed_responses")
    loaded = loads.count_rows_per_response(warehouse)
    assert_matches_sql(loaded, messy_dir, "stream_extract_load")
    quarantined = warehouse.quarantine.table("responses").read()
    assert_same_rows(
        collect_rows(quarantined, "response_id"),
        collect_rows(loaded.filter("NOT is_good"), "response_id"),
    )


def test_finished_matches_are_appended_once(interrupted, warehouse, messy_dir):
    import_raw(warehouse, messy_dir, "matches")
    interrupted(loads.append_finished_matches, stop_at="matches", in_order=True)
    appended = warehouse.raw.table("matches").read().filter("delivery_id IS NOT NULL")
    assert_table_matches_sql(appended, messy_dir, "stream_append_new")


def test_scoreboard_ignores_stale_updates(interrupted, warehouse, messy_dir):
    interrupted(scores.keep_scoreboard, stop_at=scores.SCOREBOARD)
    assert_table_matches_sql(
        warehouse.live.table(scores.SCOREBOARD).read(), messy_dir, "stream_scoreboard"
    )


def test_each_goal_is_announced_once(interrupted, warehouse, messy_dir):
    interrupted(scores.announce_goals, stop_at=scores.GOAL_ALERTS)
    alerts = warehouse.live.table(scores.GOAL_ALERTS).read()
    assert_table_matches_sql(alerts, messy_dir, "stream_goal_alerts")
    announcements = warehouse.logs.table(scores.GOAL_ANNOUNCEMENTS).read()
    assert_same_rows(
        collect_rows(announcements, "match_id", "score"),
        collect_rows(alerts, "match_id", "score"),
    )


def test_feed_health_counts_each_row_once(interrupted, warehouse, messy_dir):
    interrupted(monitors.watch_feed_health, stop_at=monitors.FEED_HEALTH)
    assert_table_matches_sql(
        warehouse.live.table(monitors.FEED_HEALTH).read(),
        messy_dir,
        "stream_feed_health",
    )


def test_stall_state_persists_across_batches_and_restarts(
    interrupted, warehouse, messy_dir
):
    interrupted(
        monitors.watch_stalled_matches, stop_at=monitors.FEED_GAPS, in_order=True
    )
    monitors.raise_due_alarms(warehouse)
    assert_table_matches_sql(
        monitors.get_stall_alarms(warehouse), messy_dir, "stream_stalled_matches"
    )


def test_stall_alarm_fires_without_new_delivery_for_match(warehouse, tmp_path):
    feed = Feed(tmp_path / "feed")

    def ingest_and_get_alarms(*deliveries: dict) -> list[tuple]:
        feed.land(list(deliveries))
        feed.run(monitors.watch_stalled_matches, warehouse)
        return collect_rows(
            monitors.get_stall_alarms(warehouse), "delivery_id", "resumed_at"
        )

    in_play = make_delivery(1, 0, match(1, 1, 2, "0:0", match_status="12"))
    resumed = make_delivery(4, 300, match(1, 1, 2, "0:0"))
    assert ingest_and_get_alarms(in_play) == []
    assert (
        ingest_and_get_alarms(in_play, make_delivery(2, 120, match(2, 3, 4, "0:0")))
        == []
    )
    assert ingest_and_get_alarms(make_delivery(3, 121, match(2, 3, 4, "0:0"))) == [
        (1, None)
    ]
    assert ingest_and_get_alarms() == [(1, None)]
    assert ingest_and_get_alarms(resumed) == [(1, resumed["received_at"])]


def test_stall_alarm_fires_on_timeout_when_feed_is_idle(warehouse, tmp_path):
    feed = Feed(tmp_path / "feed")
    feed.land([make_delivery(1, 0, match(1, 1, 2, "0:0", match_status="Half Time"))])
    feed.run(monitors.watch_stalled_matches, warehouse)
    for minutes, expected_count in ((120, 0), (121, 1)):
        monitors.raise_due_alarms(
            warehouse, BASE_TIMESTAMP + timedelta(minutes=minutes)
        )
        assert monitors.get_stall_alarms(warehouse).count() == expected_count
