"""Tests for collecting repository API responses. No test uses the network: the token and all responses are fake."""

import io
import time
import urllib.request
from collections import Counter
from datetime import date
from urllib.error import HTTPError, URLError

import pytest

from libgauge import schemas
from libgauge.jobs.collection import (
    collect_responses,
    landing_table,
    write_refetch_worklist,
)
from libgauge.jobs.mart import mart_table
from libgauge.jobs.refresh import RefreshSettings, run_refresh
from libgauge.sources import api
from tests.support import collect_multiset, download, entry, write_parquet

RUN_DATE = date(2025, 6, 30)
REPOSITORY = {"owner": "acme", "repo": "a/b c"}


def make_scripted_api(
    *responses: api.ApiResponse,
) -> tuple[api.RepositoryApiClient, list]:
    """Return a client that replays the given responses in order, and the list that records its calls."""
    calls = []

    def transport(url, headers, timeout):
        calls.append((url, headers["Authorization"]))
        return responses[len(calls) - 1]

    return (
        api.RepositoryApiClient("made-up", "https://api.invalid", transport=transport),
        calls,
    )


def make_stub_api() -> api.RepositoryApiClient:
    def transport(url, headers, timeout):
        if url.endswith("/gone"):
            return api.ApiResponse(404, "{}")
        return api.ApiResponse(
            200, '[{"total": 4}]' if "/stats/" in url else '{"stargazers_count": 7}'
        )

    return api.RepositoryApiClient("made-up", tasks=2, transport=transport)


@pytest.fixture
def pauses(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    return sleep_durations


@pytest.fixture
def registry(tmp_path) -> str:
    entries = [entry(1, "lib", "p"), entry(2, "twin", "q", repo="lib")]
    entries += [entry(3, "gone", "r"), entry(4, "lost", "s", None)]
    return write_parquet(tmp_path / "registry.parquet", schemas.REGISTRY, entries)


def test_calls_all_endpoints_with_bearer_token():
    client, calls = make_scripted_api(
        api.ApiResponse(200, "{}"), api.ApiResponse(204, ""), api.ApiResponse(200, "[]")
    )
    assert [row["status_code"] for row in client.answers_for(REPOSITORY)] == [
        200,
        204,
        200,
    ]
    base_url = "https://api.invalid/repos/acme/a%2Fb%20c"
    assert calls == [
        (base_url + path, "Bearer made-up")
        for path in ("", "/stats/contributors", "/stats/commit_activity")
    ]
    assert "made-up" not in repr(client)


@pytest.mark.parametrize("status", [301, 403, 404])
def test_non_retryable_repo_status_skips_stats_endpoints(status):
    client, calls = make_scripted_api(api.ApiResponse(status))
    assert [row["endpoint"] for row in client.answers_for(REPOSITORY)] == [
        "repo"
    ] and len(calls) == 1


def test_retries_transient_errors_with_backoff_or_requested_delay(pauses):
    repo_responses = [api.ApiResponse(None), api.ApiResponse(502), api.ApiResponse(200)]
    client, _ = make_scripted_api(
        *repo_responses,
        api.ApiResponse(403, wait=30),
        api.ApiResponse(200),
        *[api.ApiResponse(202)] * 3,
    )
    assert [row["status_code"] for row in client.answers_for(REPOSITORY)] == [
        200,
        200,
        202,
    ]
    assert pauses == [2, 4, 30, 2, 4]


def test_http_errors_return_response_and_network_errors_return_null_status(monkeypatch):
    errors = [
        HTTPError("url", 429, "slow down", {"Retry-After": "9"}, io.BytesIO(b"busy")),
        URLError("no route"),
    ]

    def raise_next_error(*_, **__):
        raise errors.pop(0)

    monkeypatch.setattr(urllib.request.OpenerDirector, "open", raise_next_error)
    assert [api.http_get("https://api.invalid", {}, 1) for _ in range(2)] == [
        (429, "busy", 9),
        (None, None, None),
    ]


def test_exhausted_rate_limit_delays_retry_until_reset():
    reset_time = str(int(time.time()) + 100)
    assert (
        90
        < api.parse_retry_delay(
            {"X-RateLimit-Remaining": "0", "X-RateLimit-Reset": reset_time}
        )
        <= 100
    )
    assert (
        api.parse_retry_delay(
            {"X-RateLimit-Remaining": "5", "X-RateLimit-Reset": reset_time}
        )
        is None
    )


def test_redirects_do_not_leak_token_to_other_origins():
    request = urllib.request.Request("https://api.invalid/old")
    targets = [
        "https://api.invalid/new",
        "https://other.invalid/new",
        "http://api.invalid/new",
    ]
    redirects = [
        api.SameOriginRedirectHandler().redirect_request(
            request, None, 301, "", {}, url
        )
        for url in targets
    ]
    assert [redirect is not None for redirect in redirects] == [True, False, False]


def test_collection_writes_responses_per_entry_and_is_idempotent(
    spark, registry, tmp_path
):
    landing = landing_table(spark, str(tmp_path / "landing"))
    assert [
        collect_responses(
            spark, registry, landing.location, make_stub_api(), RUN_DATE
        ).rows
        for _ in range(2)
    ] == [7, 0]
    assert collect_multiset(
        landing.read(), "request_id", "library_name", "status_code", "run_date"
    ) == {
        ("2025-06-30/1", "lib", 200, RUN_DATE): 3,
        ("2025-06-30/2", "twin", 200, RUN_DATE): 3,
        ("2025-06-30/3", "gone", 404, RUN_DATE): 1,
    }


def test_worklist_run_fetches_only_due_entries(spark, registry, tmp_path):
    landing = landing_table(spark, str(tmp_path / "landing"))
    worklist = str(tmp_path / "worklist")
    collect_responses(spark, registry, landing.location, make_stub_api(), RUN_DATE)
    entries = [entry(1, "lib", "p"), entry(3, "gone", "r"), entry(5, "new", "t")]
    updated_registry = write_parquet(
        tmp_path / "grown.parquet", schemas.REGISTRY, entries
    )
    write_refetch_worklist(spark, updated_registry, landing.location, worklist)
    write_result = collect_responses(
        spark,
        updated_registry,
        landing.location,
        make_stub_api(),
        date(2025, 7, 1),
        worklist,
    )
    assert collect_multiset(
        landing.read_written(write_result), "library_name", "status_code"
    ) == {("new", 200): 3}


def test_refresh_collects_responses_when_given_api_client(spark, registry, tmp_path):
    downloads = write_parquet(
        tmp_path / "downloads.parquet",
        schemas.FILE_DOWNLOADS,
        [download("p", "2025-06-30")],
    )
    landing, staging, mart = (
        str(tmp_path / name) for name in ("landing", "staging", "mart")
    )
    run_refresh(
        spark,
        RefreshSettings(
            registry, landing, downloads, staging, mart, RUN_DATE, api=make_stub_api()
        ),
    )
    mart_rows = collect_multiset(
        mart_table(spark, mart).read(),
        "name",
        "stars",
        "total_commits",
        "downloads_last_month",
    )
    assert mart_rows == Counter([("lib", 7, 4, 1), ("twin", 7, 4, None)])
