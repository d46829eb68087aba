"""Streaming queries that monitor feed health and detect stalled matches."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmart.functions import football
from matchmart.functions.text import blank_to_null
from matchmart.operators.keys import semi_join
from matchmart.operators.ordered import OrderedGroups, lead
from matchmart.sources.deliveries import has_match_id
from matchmart.storage.warehouse import MicroBatch, Warehouse
from matchmart.streaming.runner import start_stream

FEED_HEALTH = "feed_health"
FEED_GAPS = "silences"

LATENESS_THRESHOLD = timedelta(minutes=10)
STALL_TIMEOUT = timedelta(minutes=120)


def watch_feed_health(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain the live table `feed_health`: volume, duplicates, late deliveries and missing keys per fetch hour.

    Rows can arrive days late and must still count toward their fetch hour, and distinct counts are not additive.
    Arrivals are therefore appended to a narrow log, from which the hours affected by each batch are recomputed.
    """
    fetched_at = F.col("fetched_at")
    window_start = fetched_at.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(fetched_at)
    )
    arrivals_df = deliveries.select(
        window_start.alias("window_start"),
        "delivery_id",
        blank_to_null("match_id").alias("match_id"),
        (F.col("received_at") - fetched_at > F.lit(LATENESS_THRESHOLD)).alias(
            "is_late"
        ),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        log_table = warehouse.logs.table("arrivals")
        log_table.append(batch_df, batch)
        hours_df = batch_df.select("window_start")
        # Use a literal for the earliest hour so that Parquet predicate pushdown can skip older files.
        min_hour = F.lit(
            hours_df.select(F.min("window_start").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        recent_df = log_table.read().filter(F.col("window_start") >= min_hour)
        warehouse.live.table(FEED_HEALTH).replace(
            hours_df, _aggregate_hourly_metrics(semi_join(recent_df, hours_df)), batch
        )

    return start_stream(arrivals_df, warehouse, FEED_HEALTH, write_batch, interval)


def _aggregate_hourly_metrics(arrivals_df: DataFrame) -> DataFrame:
    deliveries_df = arrivals_df.groupBy(*arrivals_df.columns).agg(
        F.count("*").alias("copies")
    )
    return deliveries_df.groupBy("window_start").agg(
        F.sum("copies").alias("rows_received"),
        F.count("*").alias("deliveries"),
        F.count_if("is_late").alias("late_deliveries"),
        F.count_if(F.isnull("match_id")).alias("keyless_deliveries"),
        F.count_distinct("match_id").alias("match_count"),
    )


def watch_stalled_matches(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Raise an alarm when an in-play match receives no deliveries for two hours.

    The live table `silences` stores both alarms and open gaps, so they are updated atomically and survive
    a restart. The current time is derived from the deliveries of all matches, which must be processed in
    arrival order.
    """
    events_df = deliveries.filter(has_match_id()).select(
        "delivery_id",
        "match_id",
        "match_status",
        F.col("received_at").alias("silent_since"),
    )
    gap_schema = events_df.withColumn("resumed_at", F.col("silent_since")).schema

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        table = warehouse.live.table(FEED_GAPS)
        if table.exists() and batch_df.isEmpty():
            return
        open_gaps_df = table.read_as(gap_schema).filter(F.isnull("resumed_at"))
        timeline_df = open_gaps_df.drop("resumed_at").union(batch_df).distinct()
        now = batch_df.select(F.max("silent_since")).scalar()
        is_alarm = F.coalesce("resumed_at", now) - F.col("silent_since") > F.lit(
            STALL_TIMEOUT
        )
        gaps_df = (
            OrderedGroups.of(timeline_df, ["match_id"], ["silent_since", "delivery_id"])
            .add(resumed_at=lead("silent_since"))
            .rows.filter(football.is_in_play())
            .withColumn("is_alarm", is_alarm)
            .filter(F.col("is_alarm") | F.isnull("resumed_at"))
        )
        table.replace(open_gaps_df.select("delivery_id"), gaps_df, batch)

    return start_stream(events_df, warehouse, FEED_GAPS, write_batch, interval)


def raise_due_alarms(warehouse: Warehouse, now: datetime = datetime.max) -> None:
    """Flag open gaps that have timed out by `now` (UTC) as alarms. The default flags all, assuming the feed ended.

    Call this between runs of the stream, whose clock does not advance while the entire feed is idle.
    """
    table = warehouse.live.table(FEED_GAPS)
    cutoff = F.lit((now - STALL_TIMEOUT).isoformat()).cast("timestamp_ntz")
    timed_out_df = table.read().filter(
        ~F.col("is_alarm") & (F.col("silent_since") < cutoff)
    )
    table.replace(
        timed_out_df.select("delivery_id"),
        timed_out_df.withColumn("is_alarm", F.lit(True)),
    )


def get_stall_alarms(warehouse: Warehouse) -> DataFrame:
    """Return all alarms raised so far. `resumed_at` is null while the match is still stalled."""
    return warehouse.live.table(FEED_GAPS).read().filter("is_alarm").drop("is_alarm")
