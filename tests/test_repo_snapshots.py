"""Tests for staging repository snapshots from API responses. Malformed payloads are synthetic."""

from collections import Counter
from datetime import date

import pytest

from libgauge import schemas
from libgauge.jobs import repo_snapshots as jobs
from libgauge.jobs.staging import StagingArea
from libgauge.plans import commits, payloads
from tests.support import (
    collect_multiset,
    make_df,
    collect_records,
    make_response,
    utc,
    write_parquet,
)

STATISTICS_COLUMNS = (
    "total_contributors",
    "total_commits",
    "commits_last_year",
    "commits_last_month",
)
SUNDAY = int(utc("2025-06-01").timestamp())


def totals(*values) -> list[dict]:
    return [{"total": value} for value in values]


def build_snapshots_by_request(spark, responses) -> dict[str, dict]:
    parsed_df = payloads.parse_responses(
        make_df(spark, schemas.API_RESPONSES, responses)
    )
    return {
        row["request_id"]: row
        for row in collect_records(
            payloads.snapshots(payloads.assemble_requests(parsed_df))
        )
    }


@pytest.fixture
def land(tmp_path):
    def write_responses(responses: list[dict]) -> str:
        file_index = len(list(tmp_path.glob("landed/*")))
        write_parquet(
            tmp_path / "landed" / f"{file_index}.parquet",
            schemas.API_RESPONSES,
            responses,
        )
        return str(tmp_path / "landed")

    return write_responses


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path / "staging"))


def test_missing_count_defaults_to_zero_and_null_or_mistyped_count_is_null(spark):
    body = {
        "stargazers_count": None,
        "forks_count": "17",
        "size": 20.5,
        "watchers_count": 5,
        "language": 3,
    }
    row = build_snapshots_by_request(spark, [make_response("r", "repo", body)])["r"]
    values = [
        row[column]
        for column in (
            "stars",
            "forks",
            "size_kb",
            "watchers",
            "open_issues",
            "language",
        )
    ]
    assert values == [None, None, None, 5, 0, None]


def test_snapshot_requires_200_repo_response_with_json_object(spark):
    responses = [
        make_response(str(status), "repo", {}, status)
        for status in (200, 202, 404, None)
    ]
    responses += [
        make_response("array", "repo", []),
        make_response("cut", "repo", '{"size": 1'),
    ]
    responses += [make_response("404", "contributors", [])]
    assert list(build_snapshots_by_request(spark, responses)) == ["200"]


def test_statistics_for_valid_and_malformed_payloads(spark):
    null_stats = (None, None, None, None)
    cases = [
        ([], (0, 0, 0, 0)),
        ({}, (0, 0, 0, 0)),
        (totals(1, 2), (2, 3, 3, 3)),
        (totals(1, 2, 3, 4, 5), (5, 15, 15, 14)),
        ([{"total": 3}, {}, {"total": None}, {"total": 4}], (4, 7, 7, 7)),
        *(
            (body, null_stats)
            for body in (
                "",
                "<html>",
                "null",
                {"message": "x"},
                [1],
                totals("7"),
                totals(1.5),
                None,
            )
        ),
    ]
    responses = [
        make_response(str(index), endpoint, {} if endpoint == "repo" else body)
        for index, (body, _) in enumerate(cases)
        for endpoint in schemas.ENDPOINTS
    ]
    snapshots = build_snapshots_by_request(spark, responses)
    assert [
        tuple(snapshots[str(index)][column] for column in STATISTICS_COLUMNS)
        for index in range(len(cases))
    ] == [expected for _, expected in cases]


def test_failed_statistics_call_nulls_only_its_own_columns(spark):
    responses = [
        make_response("r", "repo", {}),
        make_response("r", "contributors", {}, 202),
    ]
    responses += [make_response("r", "commit_activity", totals(2))]
    assert [
        build_snapshots_by_request(spark, responses)["r"][column]
        for column in STATISTICS_COLUMNS
    ] == [None, None, 2, 2]


def test_staging_appends_snapshots_reports_row_count_and_quarantines_malformed_responses(
    spark, land, staging
):
    malformed = [
        make_response("b", "repo", "<html>"),
        make_response("a", "contributors", [7]),
    ]
    landing_dir = land([make_response("a", "repo", {})] * 3 + malformed)
    assert [
        jobs.stage_repo_snapshots(spark, landing_dir, staging.folder).rows
        for _ in range(2)
    ] == [1, 1]
    assert collect_multiset(staging.repo_snapshots.read(), "name") == {("a",): 2}
    quarantined = collect_multiset(staging.quarantine.read(), "reason", "body")
    assert quarantined == Counter([("invalid_json", "<html>"), ("wrong_shape", "[7]")])


def test_staging_filters_by_run_date_and_is_idempotent_per_run_id(spark, land, staging):
    landing_dir = land(
        [
            make_response("old", "repo", {}),
            make_response("new", "repo", {}, run="2025-06-16"),
        ]
    )
    for _ in range(2):
        jobs.stage_repo_snapshots(
            spark,
            landing_dir,
            staging.folder,
            run_date=date(2025, 6, 16),
            run_id="second",
        )
    assert collect_multiset(staging.repo_snapshots.read(), "name") == {("new",): 1}


def test_staging_skips_commit_without_snapshots(spark, land, staging):
    assert (
        jobs.stage_repo_snapshots(
            spark, land([make_response("a", "repo", {}, 404)]), staging.folder
        ).rows
        == 0
    )
    assert staging.repo_snapshots.commit().version == 0


def test_empty_run_can_be_retried_after_responses_arrive(spark, land, staging):
    run_kwargs = {"run_date": date(2025, 6, 16), "run_id": "second"}
    assert (
        jobs.stage_repo_snapshots(
            spark,
            land([make_response("old", "repo", {})]),
            staging.folder,
            **run_kwargs,
        ).rows
        == 0
    )
    landing_dir = land([make_response("new", "repo", {}, run="2025-06-16")])
    assert (
        jobs.stage_repo_snapshots(spark, landing_dir, staging.folder, **run_kwargs).rows
        == 1
    )


@pytest.mark.parametrize(
    "other", [{"body": "[]"}, {"status_code": 502}, {"library_name": None}]
)
def test_staging_fails_on_conflicting_responses(spark, land, staging, other):
    response = make_response("twice", "contributors", {})
    with pytest.raises(jobs.ConflictingResponsesError, match="twice"):
        jobs.stage_repo_snapshots(
            spark,
            land([make_response("fine", "repo", {}), response, response | other]),
            staging.folder,
        )
    assert staging.repo_snapshots.commit().version == 0


def test_strict_staging_rejects_only_the_malformed_run(spark, land, staging):
    landing_dir = land(
        [
            make_response("fine", "repo", {}),
            make_response("spoiled", "repo", {}),
            make_response("spoiled", "contributors", totals(None)),
            make_response("later", "repo", {"size": "mistyped"}, run="2025-06-16"),
            make_response("dead", "repo", {}, 404, run="2025-06-16"),
            make_response("dead", "contributors", "<html>", run="2025-06-16"),
        ]
    )
    outcomes = jobs.stage_runs_strictly(spark, landing_dir, staging.folder)
    assert [
        (run.status, run.live_requests, run.rows_appended, run.offender)
        for run in outcomes
    ] == [
        ("FAILED", 2, 0, "spoiled contributors"),
        ("SUCCESS", 1, 1, None),
    ]
    assert [
        run.rows_appended
        for run in jobs.stage_runs_strictly(spark, landing_dir, staging.folder)
    ] == [0, 0]
    assert collect_multiset(staging.repo_snapshots.read(), "name") == {("later",): 1}


def test_quarantine_job_returns_counts_by_reason(spark, land, tmp_path):
    bodies = [None, "", "{", "null", {"size": "1"}, {"size": None}]
    landing_dir = land(
        [make_response(str(index), "repo", body) for index, body in enumerate(bodies)]
        * 2
    )
    counts = jobs.quarantine_responses(spark, landing_dir, str(tmp_path / "quarantine"))
    assert counts == {"empty": 2, "invalid_json": 1, "wrong_shape": 1, "wrong_type": 1}


def test_merge_commit_weeks_is_order_independent_and_idempotent(spark, land, tmp_path):
    def make_activity_response(run_date: str, commits_by_week: dict[int, int]) -> dict:
        weeks = [
            {"week": SUNDAY + 604_800 * week, "total": total}
            for week, total in commits_by_week.items()
        ]
        return make_response(
            run_date, "commit_activity", weeks, run=run_date, library_name="lib"
        )

    series_path = str(tmp_path / "series")
    jobs.merge_commit_weeks(
        spark, land([make_activity_response("2025-06-16", {1: 9, 2: 1})]), series_path
    )
    landing_dir = land([make_activity_response("2025-06-09", {0: 4, 1: 2})])
    jobs.merge_commit_weeks(spark, landing_dir, series_path)
    assert jobs.merge_commit_weeks(spark, landing_dir, series_path).rows == 0
    series_df = commits.build_weekly_series(
        jobs.weekly_commits_table(spark, series_path).read()
    )
    assert collect_multiset(
        series_df, "week_start", "commits", "reports", "revised"
    ) == Counter(
        [
            (date(2025, 6, 1), 4, 1, False),
            (date(2025, 6, 8), 9, 2, True),
            (date(2025, 6, 15), 1, 1, False),
        ]
    )
