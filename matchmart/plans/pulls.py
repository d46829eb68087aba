"""Fetch the feed for a load and log the outcome of each request."""

import logging

from pyspark.sql import DataFrame

from matchmart.schemas import prune_document_schema
from matchmart.sources.pull import Fetcher, PullResult, resolve_request_attempts
from matchmart.sources.responses import request_log
from matchmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class EmptyPullError(RuntimeError):
    """Raised when every request failed, since loading the result would empty the raw tables."""


def log_pull(
    responses: DataFrame, pull_result: PullResult, warehouse: Warehouse
) -> int:
    """Write the `requests` and `failed_requests` logs and return the number of pages that could not be fetched."""
    warehouse.logs.table("requests").append(request_log(responses))
    failures_table = warehouse.logs.table("failed_requests")
    failures_table.overwrite(pull_result.failures)
    failure_count = failures_table.read().count()
    if failure_count:
        log.error(
            "%d requests never succeeded; they are listed in %s",
            failure_count,
            failures_table.folder.path,
        )
    return failure_count


def fetch_and_log(
    requests: DataFrame, fetch: Fetcher, warehouse: Warehouse
) -> DataFrame:
    """Fetch all pages of the requests, record the outcome with `log_pull` and return the responses."""
    responses = fetch(requests).responses
    pull_result = resolve_request_attempts(responses, prune_document_schema("match_id"))
    failure_count = log_pull(responses, pull_result, warehouse)
    if failure_count and failure_count == pull_result.requests.count():
        raise EmptyPullError(f"all {failure_count} requests failed")
    return responses
