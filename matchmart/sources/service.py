"""Call the feed's HTTP API from the executors."""

import hashlib
import json
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from matchmart.schemas import RESPONSE_SCHEMA
from matchmart.session import register_module_by_value
from matchmart.sources.pull import LEAGUE_WINDOW, FetchResult
from matchmart.sources.responses import ACCESS_KEY, HTTP_OK
from matchmart.storage.scratch import materialize

register_module_by_value(__name__)

TIMEOUT_SECONDS = 30


def http_get(url: str) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        with urlopen(url, timeout=TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, error.read().decode(errors="replace")


@dataclass(frozen=True)
class FeedClient:
    """Fetches the pages of a league window sequentially, retrying each with exponential backoff.

    The access key is never included in returned values, stored data or exceptions.
    """

    base_url: str
    access_key: str = field(repr=False)
    max_attempts: int = 4
    first_pause_seconds: float = 1.0
    get: Callable[[str], tuple[int, str]] = http_get

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch every page of each league window and yield batches with one response row per attempt."""
        schema = to_arrow_schema(RESPONSE_SCHEMA)
        for batch in batches:
            for request in batch.to_pylist():
                yield from (
                    pa.RecordBatch.from_pylist(attempts, schema)
                    for attempts in self._pages(request)
                )

    def _pages(self, request: dict) -> Iterator[list[dict]]:
        """Yield each page's attempts, stopping after an empty page, a failed first page or two failed pages in a row.

        An API without pagination repeats the same body. That also ends the window, and the duplicate is dropped.
        """
        last_body, prev_page_succeeded = None, False
        for page in count(1):
            attempts = list(self._attempts(request, page))
            document_count = attempts[-1].get("length")
            if document_count and attempts[-1]["body"] == last_body:
                return
            yield attempts
            if (
                document_count == 0
                or document_count is None
                and not prev_page_succeeded
            ):
                return
            prev_page_succeeded = document_count is not None
            last_body = attempts[-1]["body"] if prev_page_succeeded else last_body

    def _attempts(self, request: dict, page: int) -> Iterator[dict]:
        # Query parameters defined by the API.
        params = {
            "action": request["action"],
            ACCESS_KEY: self.access_key,
            "from": request["date_from"],
            "to": request["date_to"],
            "league_id": request["league_id"],
            "page": page,
        }
        url = f"{self.base_url}?{urlencode({name: value for name, value in params.items() if value is not None})}"
        digest = hashlib.blake2b(repr((request, page)).encode(), digest_size=8).digest()
        request = {**request, "request_id": int.from_bytes(digest, signed=True)}
        for retries in range(self.max_attempts):
            if retries:
                time.sleep(self.first_pause_seconds * 2 ** (retries - 1))
            now = datetime.now(UTC).replace(tzinfo=None)
            attempt = {**request, "request_url": self._redact(url), "fetched_at": now}
            try:
                status, body = self.get(url)
            except (OSError, HTTPException, ValueError) as error:
                yield {**attempt, "error_text": self._redact(str(error))}
                continue
            if (
                status == HTTP_OK
                and (document_count := _array_length(body)) is not None
            ):
                yield {
                    **attempt,
                    "status_code": status,
                    "body": body,
                    "length": document_count,
                }
                return
            yield {**attempt, "status_code": status, "body": self._redact(body)}

    def _redact(self, text: str) -> str:
        if not self.access_key:
            return text
        return re.sub(
            f"{re.escape(quote_plus(self.access_key))}|{re.escape(self.access_key)}",
            "***",
            text,
        )


@dataclass(frozen=True)
class HttpFetcher:
    """Distributes requests across at most `connections` tasks, each with its own copy of the client."""

    client: FeedClient
    connections: int = 8

    def __call__(self, requests: DataFrame) -> FetchResult:
        attempts = requests.repartition(self.connections, *LEAGUE_WINDOW).mapInArrow(
            self.client.answer, RESPONSE_SCHEMA
        )
        # Materialize the responses immediately, so that downstream actions cannot repeat the API calls.
        responses = materialize(
            attempts.withColumn("response_id", F.xxhash64("request_id", "fetched_at"))
        )
        return FetchResult(
            responses.select(*LEAGUE_WINDOW, "request_id").distinct(), responses
        )


def _array_length(body: str) -> int | None:
    """Return the length of a JSON array body, or None for any other body.

    This only drives retries and pagination; the load step validates bodies independently.
    """
    try:
        payload = json.loads(body)
    except (ValueError, RecursionError):
        return None
    return len(payload) if isinstance(payload, list) else None
