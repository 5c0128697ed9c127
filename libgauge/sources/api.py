"""Client for calling the repository API from Spark tasks."""

import sys
import time
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

PUBLIC_API = "https://api.github.com"

# Endpoint paths, relative to /repos/<owner>/<repo>.
ENDPOINT_PATHS = {
    "repo": "",
    "contributors": "/stats/contributors",
    "commit_activity": "/stats/commit_activity",
}

# No response, statistics still being computed, rate limiting, and transient server errors.
RETRYABLE_STATUSES = (None, 202, 429, 500, 502, 503, 504)

RESPONSE_DDL = "owner string, repo string, endpoint string, status_code int, body string, collected_at timestamp"
RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "owner": pa.string(),
        "repo": pa.string(),
        "endpoint": pa.string(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "collected_at": pa.timestamp("us", "UTC"),
    }
)
REPOSITORIES_PER_BATCH = 64

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ApiResponse(NamedTuple):
    """An HTTP response. `status` is None if none was received; `wait` is the server's retry delay in seconds."""

    status: int | None
    body: str | None = None
    wait: float | None = None


Transport = Callable[[str, Mapping[str, str], float], ApiResponse]


class SameOriginRedirectHandler(urllib.request.HTTPRedirectHandler):
    """Follows only same-origin redirects for moved repositories, so the token is never sent to another host."""

    def redirect_request(self, request, stream, code, message, headers, new_url):
        if urlsplit(new_url)[:2] != urlsplit(request.full_url)[:2]:
            return None
        return super().redirect_request(
            request, stream, code, message, headers, new_url
        )


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> ApiResponse:
    """Send a GET request. HTTP errors are returned as normal responses; network errors have a status of None."""
    opener = urllib.request.build_opener(SameOriginRedirectHandler)
    try:
        try:
            response = opener.open(
                urllib.request.Request(url, headers=dict(headers)), timeout=timeout
            )
        except HTTPError as error:
            response = error
        with response:
            return ApiResponse(
                response.status,
                response.read().decode("utf-8", "replace"),
                parse_retry_delay(response.headers),
            )
    except (OSError, HTTPException):
        return ApiResponse(None)


def parse_retry_delay(headers: Mapping[str, str]) -> float | None:
    """Return the retry delay in seconds if the headers indicate rate limiting, otherwise None."""
    retry_after = headers.get("Retry-After", "")
    reset_at = headers.get("X-RateLimit-Reset", "")
    if retry_after.isdigit():
        return float(retry_after)
    if headers.get("X-RateLimit-Remaining") == "0" and reset_at.isdigit():
        return max(float(reset_at) - time.time(), 0.0)
    return None


@dataclass(frozen=True)
class RepositoryApiClient:
    """Repository API client with retries and a limit of `tasks * threads` concurrent requests."""

    token: str = field(repr=False)
    base_url: str = PUBLIC_API
    tasks: int = 8
    threads: int = 4
    attempts: int = 3
    pause_seconds: float = 2.0
    timeout_seconds: float = 30.0
    transport: Transport = http_get

    def call(self, repositories_df: DataFrame) -> DataFrame:
        """Return the API responses for each `(owner, repo)` row. Every action on the result repeats the requests."""
        repartitioned_df = repositories_df.select("owner", "repo").repartition(
            self.tasks, "owner", "repo"
        )
        return repartitioned_df.mapInArrow(self._answer_batches, RESPONSE_DDL)

    def answers_for(self, repository: Mapping[str, str]) -> list[dict]:
        """Call the endpoints of one repository. The statistics are skipped if the repository call fails."""
        owner, repo = (quote(repository[key], safe="") for key in ("owner", "repo"))
        url = f"{self.base_url}/repos/{owner}/{repo}"
        rows = []
        for endpoint, path in ENDPOINT_PATHS.items():
            status, body, _ = self._get(url + path)
            now = datetime.now(timezone.utc)
            rows.append(
                {
                    **repository,
                    "endpoint": endpoint,
                    "status_code": status,
                    "body": body,
                    "collected_at": now,
                }
            )
            if endpoint == "repo" and status != 200:
                break
        return rows

    def _get(self, url: str) -> ApiResponse:
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Accept": "application/vnd.github+json",
        }
        for attempt in range(1, self.attempts + 1):
            response = self.transport(url, headers, self.timeout_seconds)
            is_rate_limited = response.status == 403 and response.wait is not None
            if attempt == self.attempts or not (
                is_rate_limited or response.status in RETRYABLE_STATUSES
            ):
                break
            time.sleep(response.wait or self.pause_seconds * 2 ** (attempt - 1))
        return response

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, REPOSITORIES_PER_BATCH):
                    responses = pool.map(
                        self.answers_for,
                        batch.slice(start, REPOSITORIES_PER_BATCH).to_pylist(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [row for rows in responses for row in rows],
                        RESPONSE_ARROW_SCHEMA,
                    )
