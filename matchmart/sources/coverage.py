"""Detect the date ranges of a season that still need to be pulled."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.sources.pull import DEFAULT_WINDOWS, LEAGUE_WINDOW
from matchmart.sources.responses import is_good, with_outcome
from matchmart.storage.scratch import materialize, materialize_if_large


def find_coverage_gaps(
    responses: DataFrame,
    start_date: date = DEFAULT_WINDOWS[0][0],
    end_date: date = DEFAULT_WINDOWS[-1][1],
) -> DataFrame:
    """Return each league's ranges of missing days as `gap_from`, `gap_to` (both inclusive) and `day_count`.

    A day is missing if no successful response covers it. It also counts as missing if any request for it
    never succeeded, because the league's paginated results are then incomplete.
    """
    attempts = materialize(
        with_outcome(responses).select(
            "request_id", *LEAGUE_WINDOW, is_good().alias("is_good")
        )
    )
    requests = materialize_if_large(
        attempts.groupBy("request_id").agg((~F.bool_or("is_good")).alias("is_lost"))
    )
    status_aggs = [
        F.bool_or("is_good").alias("is_good"),
        F.bool_or("is_lost").alias("is_lost"),
    ]
    windows = (
        attempts.join(requests, "request_id").groupBy(*LEAGUE_WINDOW).agg(*status_aggs)
    )

    start = F.greatest("date_from", F.lit(start_date))
    end = F.least("date_to", F.lit(end_date))
    requested_days = windows.filter(start <= end).select(
        "*", F.explode(F.sequence(start, end)).alias("day")
    )
    season_day = F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("day")
    expected_days = (
        attempts.select("league_id").distinct().select("league_id", season_day)
    )
    daily_status = (
        requested_days.unionByName(expected_days, allowMissingColumns=True)
        .groupBy("league_id", "day")
        .agg(*status_aggs)
    )
    missing_days = daily_status.fillna(False).filter(
        ~F.col("is_good") | F.col("is_lost")
    )

    # Gaps and islands: consecutive days share the same date minus row number. A league has at most one row per day.
    gap_key = F.date_sub(
        "day", F.row_number().over(Window.partitionBy("league_id").orderBy("day"))
    )
    return (
        missing_days.withColumn("gap", gap_key)
        .groupBy("league_id", "gap")
        .agg(
            F.min("day").alias("gap_from"),
            F.max("day").alias("gap_to"),
            F.count("*").alias("day_count"),
        )
        .drop("gap")
    )
