"""Pull multiple leagues and date windows as a single source.

The API paginates each league window. Each page is a separate request with its own retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart.operators.keys import semi_join
from matchmart.operators.ordered import OrderedGroups, lead, row_number, running_count
from matchmart.operators.reshape import explode_alternatives
from matchmart.schemas import DOCUMENT_SCHEMA
from matchmart.sources.responses import sanitize_responses, is_good, with_documents
from matchmart.storage.scratch import materialize, materialize_if_large

# Start and end dates, both inclusive.
DateWindow = tuple[date, date] | tuple[None, None]
ALL_DATES = (None, None)

# By default, pull the matches of one league's 2022/2023 season in two windows.
DEFAULT_ACTION = "get_events"
DEFAULT_LEAGUE = "152"
DEFAULT_WINDOWS = (
    (date(2022, 8, 5), date(2022, 11, 11)),
    (date(2022, 11, 12), date(2023, 5, 29)),
)

LEAGUE_WINDOW = ["league_id", "date_from", "date_to"]


@dataclass(frozen=True)
class FetchResult:
    """The `pages` of each `LEAGUE_WINDOW`, identified by `request_id`, and the `responses` to all their attempts."""

    pages: DataFrame
    responses: DataFrame


# Takes the output of `plan_requests` and fetches every page.
Fetcher = Callable[[DataFrame], FetchResult]


def explode_windows(windows: Sequence[DateWindow]) -> Column:
    """Return a `select` expression that generates one row per window, with `date_from` and `date_to`."""
    bounds = [[F.lit(bound).cast("date") for bound in window] for window in windows]
    return explode_alternatives(
        *[{"date_from": start, "date_to": end} for start, end in bounds]
    )


def plan_requests(
    leagues: DataFrame,
    windows: Sequence[DateWindow] = DEFAULT_WINDOWS,
    action: str = DEFAULT_ACTION,
) -> DataFrame:
    """Build one request row (`action` and `LEAGUE_WINDOW`) per distinct `league_id` and window."""
    league_ids = leagues.select(F.col("league_id").cast("string")).distinct()
    return league_ids.select(
        F.lit(action).alias("action"),
        "league_id",
        explode_windows([*dict.fromkeys(windows)]),
    )


@dataclass(frozen=True)
class RecordedFetcher:
    """Replays recorded API responses. A window's pages are its league's recorded requests that overlap it."""

    recording: DataFrame

    def __call__(self, requests: DataFrame) -> FetchResult:
        recorded = self.recording.select(*LEAGUE_WINDOW, "request_id").toDF(
            "league_id", "first", "last", "request_id"
        )
        overlaps = F.greatest("first", "date_from") <= F.least("last", "date_to")
        matched = recorded.join(materialize_if_large(requests), "league_id").filter(
            F.isnull("date_from") | overlaps
        )
        pages = materialize_if_large(
            matched.select(*LEAGUE_WINDOW, "request_id").distinct()
        )
        return FetchResult(pages, semi_join(self.recording, pages.select("request_id")))


@dataclass(frozen=True)
class PullResult:
    """The final outcome of each request and the documents fetched."""

    # The final `attempt` of each request, with its response columns, `is_good` and `document_count`.
    requests: DataFrame
    # Each `document` of a successful response, preceded by `request_id`, `doc_no`, `attempt` and `LEAGUE_WINDOW`.
    documents: DataFrame

    @property
    def failures(self) -> DataFrame:
        """The requests that never succeeded, with their window and the result of the last attempt."""
        return self.requests.filter(~F.col("is_good")).select(
            "request_id",
            *LEAGUE_WINDOW,
            F.col("attempt").alias("attempts"),
            F.col("fetched_at").alias("last_fetched_at"),
            F.col("status_code").alias("last_status_code"),
            F.col("outcome").alias("last_outcome"),
            F.col("error_text").alias("last_error"),
        )


def pull(
    leagues: DataFrame,
    windows: Sequence[DateWindow],
    fetch: Fetcher,
    document_schema: StructType = DOCUMENT_SCHEMA,
) -> PullResult:
    """Fetch all pages for the given leagues and windows. A page that never succeeds does not abort the others."""
    return resolve_request_attempts(
        fetch(plan_requests(leagues, windows)).responses, document_schema
    )


def resolve_request_attempts(
    responses: DataFrame, document_schema: StructType = DOCUMENT_SCHEMA
) -> PullResult:
    """Resolve each request to its earliest successful attempt, or to its last attempt if none succeeded."""
    parsed = sanitize_responses(with_documents(responses, document_schema)).drop("body")
    parsed = materialize(parsed.withColumn("document_count", F.array_size("documents")))
    outcomes = parsed.withColumn("is_good", is_good()).drop("documents")
    attempts = (
        OrderedGroups.of(outcomes, ["request_id"], ["fetched_at", "response_id"])
        .add(
            attempt=row_number(),
            successes=running_count(F.col("is_good")),
            retry=lead("response_id"),
        )
        .rows
    )
    is_first_success = F.col("is_good") & (F.col("successes") == 1)
    is_final_failure = F.isnull("retry") & (F.col("successes") == 0)
    documents = (
        attempts.filter(is_first_success)
        .join(parsed.select("response_id", "documents"), "response_id")
        .select(
            "request_id",
            "attempt",
            *LEAGUE_WINDOW,
            F.posexplode("documents").alias("place", "document"),
        )
        .withColumn("doc_no", F.col("place").cast("bigint") + 1)
        .select("request_id", "doc_no", "attempt", *LEAGUE_WINDOW, "document")
    )
    return PullResult(
        attempts.filter(is_first_success | is_final_failure).drop("successes", "retry"),
        documents,
    )
