"""Backfill league date windows by refetching them and replacing stored matches where the pull is complete."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions.parsing import LENIENT
from matchmart.operators.keys import semi_join
from matchmart.operators.nested import flatten
from matchmart.operators.reshape import union_with_source_label
from matchmart.plans.pulls import log_pull
from matchmart.schemas import MATCH_SCHEMA, MATCH_FIELDS
from matchmart.sources.pull import (
    LEAGUE_WINDOW,
    DateWindow,
    Fetcher,
    explode_windows,
    plan_requests,
    resolve_request_attempts,
)
from matchmart.storage.scratch import materialize
from matchmart.storage.warehouse import Warehouse


def backfill_windows(
    leagues_df: DataFrame,
    windows: Sequence[DateWindow],
    fetch: Fetcher,
    warehouse: Warehouse,
) -> DataFrame:
    """Atomically replace the raw matches of every league window with at least one page and no failed pages.

    Matches are assigned to windows by their own league and date; a match returned for another window is dropped.
    Failed pages are logged. Returns page, attempt, document and stored row counts for each league window.
    """
    _require_disjoint(windows)
    requests_df = plan_requests(leagues_df, windows)
    target = warehouse.raw.table("matches")
    fetch_result = fetch(requests_df)
    pull_result = resolve_request_attempts(fetch_result.responses, MATCH_SCHEMA)
    log_pull(fetch_result.responses, pull_result, warehouse)

    pages_df = fetch_result.pages.join(
        pull_result.requests.drop(*LEAGUE_WINDOW), "request_id"
    )
    totals_df = pages_df.groupBy(*LEAGUE_WINDOW).agg(
        F.count("*").alias("pages"),
        F.count_if(~F.col("is_good")).alias("lost_pages"),
        F.sum("attempt").alias("attempts"),
        F.sum("document_count").alias("documents"),
    )
    totals_df = materialize(
        totals_df.withColumn("is_replaced", F.col("lost_pages") == 0)
    )
    complete_windows_df = totals_df.filter("is_replaced").select(*LEAGUE_WINDOW)

    documents_df = flatten(
        pull_result.documents.select("request_id", "document.*"), keep=["request_id"]
    )
    incoming_df = semi_join(
        _filter_to_windows(documents_df, windows),
        semi_join(fetch_result.pages, complete_windows_df),
    )
    existing_df = _filter_to_windows(target.read_as(MATCH_SCHEMA), windows)
    stale_days_df = materialize(
        semi_join(existing_df, complete_windows_df)
        .select("league_id", "match_date")
        .distinct()
    )
    target.replace(stale_days_df, materialize(incoming_df.select(*MATCH_FIELDS)))

    stages = {
        "rows_before": existing_df,
        "rows_after": _filter_to_windows(target.read_as(MATCH_SCHEMA), windows),
    }
    count_exprs = [F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]
    stored_counts_df = (
        union_with_source_label(stages, "stage")
        .groupBy(*LEAGUE_WINDOW)
        .agg(*count_exprs)
    )
    summary_df = (
        requests_df.select(*LEAGUE_WINDOW)
        .join(totals_df, LEAGUE_WINDOW, "left")
        .join(stored_counts_df, LEAGUE_WINDOW, "left")
    )
    return (
        summary_df.fillna(0)
        .fillna(False)
        .withColumnsRenamed({"date_from": "window_from", "date_to": "window_to"})
    )


def _filter_to_windows(
    matches_df: DataFrame, windows: Sequence[DateWindow]
) -> DataFrame:
    """Keep the raw matches with a parseable date in one of the windows, and add that window's bounds."""
    exploded_df = matches_df.select("*", explode_windows(windows))
    return exploded_df.filter(
        LENIENT.date("match_date").between(F.col("date_from"), F.col("date_to"))
    )


def _require_disjoint(windows: Sequence[DateWindow]) -> None:
    bounds = [bound for window in windows for bound in window]
    sorted_windows = [] if None in bounds else sorted(windows)
    if not sorted_windows or any(
        curr[0] <= prev[1]
        for prev, curr in zip(sorted_windows, sorted_windows[1:], strict=False)
    ):
        raise ValueError(
            "a backfill needs windows that have both ends and do not overlap"
        )
