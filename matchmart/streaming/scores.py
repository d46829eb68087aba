"""Streaming queries for live scores, league standings and goal alerts.

Match versions can arrive out of order and days late, and none may be dropped, so these streams have no
watermark. Their state is a small aggregate per match that supports map-side partial aggregation and is
independent of arrival order. The scoreboard also keeps every delivery ID in state, because a duplicate
delivery must not count as a new version, however late it arrives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions.parsing import LENIENT
from matchmart.functions.text import blank_to_null
from matchmart.operators.keys import semi_join, anti_join
from matchmart.operators.reshape import record
from matchmart.plans.appends import append_new_keys
from matchmart.plans.standings import StoredStandings
from matchmart.sources.deliveries import (
    VERSION_ORDER,
    has_match_id,
    get_latest_match_rows,
)
from matchmart.storage.warehouse import MicroBatch, Warehouse
from matchmart.streaming.runner import start_stream

SCOREBOARD = "scoreboard"
GOAL_ALERTS = "goal_alerts"
GOAL_ANNOUNCEMENTS = "goal_announcements"


def keep_scoreboard(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live table `scoreboard` with each match's latest status, latest score and version count."""
    state_fields = {
        "match_status": blank_to_null("match_status"),
        "home_team_score": LENIENT.long("match_hometeam_score"),
        "away_team_score": LENIENT.long("match_awayteam_score"),
    }
    latest_version = F.max(
        F.struct(*VERSION_ORDER, record(state_fields).alias("state"))
    )
    scoreboard_df = (
        deliveries.filter(has_match_id())
        .select(
            "match_id",
            *VERSION_ORDER,
            "match_status",
            "match_hometeam_score",
            "match_awayteam_score"
        )
        .dropDuplicates(["delivery_id"])
        .groupBy("match_id")
        .agg(latest_version.alias("newest"), F.count("*").alias("versions"))
        .select(
            "match_id",
            "newest.delivery_id",
            "newest.fetched_at",
            "newest.state.*",
            "versions",
        )
    )

    def write_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        warehouse.live.table(SCOREBOARD).replace(
            updates_df.select("match_id"), updates_df, batch
        )

    return start_stream(scoreboard_df, warehouse, SCOREBOARD, write_batch, interval)


def keep_standings(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each match's latest version into the raw matches table and update the live table `standings`.

    Standings for the affected league seasons are recomputed from their matches, so points are retracted
    when a result is corrected or cancelled.
    """
    merge_batch = StoredStandings(warehouse).merge
    return start_stream(
        get_latest_match_rows(deliveries), warehouse, "standings", merge_batch, interval
    )


def announce_goals(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Announce each goal exactly once and track whether it has been withdrawn.

    A goal is keyed by its match and the resulting score. It is appended to the `goal_announcements` log when
    it first arrives. The live table `goal_alerts` stores the details from its earliest version and marks it
    as withdrawn while it is missing from the match's latest version.
    """

    def write_batch(updates_df: DataFrame, batch: MicroBatch) -> None:
        goals_df = updates_df.filter(F.isnotnull("score"))
        latest_df = updates_df.filter(F.isnull("score")).select(
            "match_id", F.col("last_version").alias("newest")
        )
        announcements_table = warehouse.logs.table(GOAL_ANNOUNCEMENTS)
        append_new_keys(
            announcements_table,
            goals_df.drop("last_version"),
            "match_id",
            "score",
            batch=batch,
        )

        alerts_table = warehouse.live.table(GOAL_ALERTS)
        existing_df = semi_join(
            alerts_table.read_near(latest_df, goals_df.schema),
            latest_df.select("match_id"),
        )
        unchanged_df = anti_join(
            existing_df, goals_df.select("match_id", "score")
        ).select(*goals_df.columns)
        is_withdrawn = (F.col("last_version") < F.col("newest")).alias("is_withdrawn")
        alerts_df = (
            goals_df.union(unchanged_df)
            .join(latest_df, "match_id")
            .select(*goals_df.columns, is_withdrawn)
        )
        alerts_table.replace(latest_df.select("match_id"), alerts_df, batch)

    return start_stream(
        _aggregate_goal_observations(deliveries),
        warehouse,
        GOAL_ALERTS,
        write_batch,
        interval,
    )


def _aggregate_goal_observations(deliveries: DataFrame) -> DataFrame:
    """Return each goal's earliest details and the `last_version` that lists it, keyed by match and `score`.

    Every version also contributes a sentinel goal with a null score, whose `last_version` is therefore the
    match's latest version.
    """

    def to_observation(goal: Column) -> Column:
        scorer = F.coalesce(
            blank_to_null(goal["home_scorer"]), blank_to_null(goal["away_scorer"])
        )
        return record(
            {
                "score": goal["score"],
                "time_text": blank_to_null(goal["time"]),
                "scorer_name": scorer,
            }
        )

    goals = F.transform(
        F.filter("goalscorer", lambda goal: goal["score"] != ""), to_observation
    )
    observations = F.concat(F.coalesce(goals, F.array()), F.array(F.lit(None)))
    return (
        deliveries.filter(has_match_id())
        .select(
            "match_id",
            *VERSION_ORDER,
            F.posexplode(observations).alias("place", "goal")
        )
        .groupBy("match_id", F.col("goal.score").alias("score"))
        .agg(
            F.min(
                F.struct(*VERSION_ORDER, "place", "goal.time_text", "goal.scorer_name")
            ).alias("first"),
            F.max(F.struct(*VERSION_ORDER)).alias("last_version"),
        )
        .withColumn("first_seen_at", F.col("first.fetched_at"))
        .select(
            "match_id",
            "score",
            "first_seen_at",
            "first.time_text",
            "first.scorer_name",
            "last_version",
        )
    )
