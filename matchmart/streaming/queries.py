"""Dry runs of the streaming queries. Each processes an input directory into a temporary warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.sources.tables import import_raw, stream_deliveries, stream_responses
from matchmart.storage.warehouse import Warehouse
from matchmart.streaming import loads, monitors, scores


def stream_extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each response's documents to the raw tables exactly once and return row counts per response."""
    warehouse = Warehouse.temporary(spark)
    loads.load_responses(
        stream_responses(spark, data_dir), warehouse
    ).awaitTermination()
    return loads.count_rows_per_response(warehouse)


def stream_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each newly finished match to the matches table exactly once and return the appended rows."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    loads.append_finished_matches(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    appended_df = (
        warehouse.raw.table("matches").read().filter(F.isnotnull("delivery_id"))
    )
    return appended_df.select(
        "match_id",
        "delivery_id",
        "league_id",
        "match_date",
        "match_hometeam_score",
        "match_awayteam_score",
    )


def stream_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each match's latest status and score from versions that arrive out of order."""
    warehouse = Warehouse.temporary(spark)
    scores.keep_scoreboard(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.live.table(scores.SCOREBOARD).read()


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all league standings, retracting points when a result is corrected or cancelled."""
    warehouse = import_raw(Warehouse.temporary(spark), data_dir, "matches")
    scores.keep_standings(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return (
        warehouse.live.table("standings")
        .read()
        .drop("team_name", "won", "draw", "lost")
    )


def stream_goal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per goal and mark it as withdrawn if the goal is later removed."""
    warehouse = Warehouse.temporary(spark)
    scores.announce_goals(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.live.table(scores.GOAL_ALERTS).read().drop("last_version")


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for the live feed: volume, duplicates, late deliveries and missing keys."""
    warehouse = Warehouse.temporary(spark)
    monitors.watch_feed_health(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.live.table(monitors.FEED_HEALTH).read()


def stream_stalled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm whenever an in-play match receives no deliveries for two hours."""
    warehouse = Warehouse.temporary(spark)
    monitors.watch_stalled_matches(
        stream_deliveries(spark, data_dir), warehouse
    ).awaitTermination()
    monitors.raise_due_alarms(warehouse)
    return monitors.get_stall_alarms(warehouse)
