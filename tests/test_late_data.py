"""Tests that jobs neither lose nor duplicate rows when run on partially landed input or rerun the next day."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from libgauge import schemas
from libgauge.jobs import download_snapshots, mart, refresh, repo_snapshots
from libgauge.jobs.staging import StagingArea
from libgauge.plans import download_counts, payloads
from libgauge.plans import mart as mart_plans
from libgauge.sources.table import Table
from tests.support import (
    collect_multiset,
    crashing_before_commit,
    download,
    entry,
    make_df,
    make_response,
    snapshot,
    utc,
    write_parquet,
)

# Download files in arrival order: the two halves of one load, later loads, and a late file from an earlier load.
FILES = [
    [
        download("p", "2025-06-23T05:10", "2025-06-23T06:00"),
        download("p", None, "2025-06-23T06:00"),
    ],
    [
        download("p", "2025-06-23T05:10", "2025-06-23T06:00"),
        download("p", "2023-01-01", "2025-06-23T06:00"),
    ],
    [
        download("p", None, "2025-06-23T06:00"),
        download("p", "2025-06-23T20:00", "2025-06-23T21:00"),
    ],
    [download("p", "2025-06-23T23:59", "2025-06-24T01:00")],
    [download("p", "2025-06-22T01:00", "2025-06-22T02:00")],
]
# A file whose load timestamp is weeks older than those in FILES.
VERY_LATE_DOWNLOADS = [
    download("p", day, "2025-06-05") for day in ("2025-06-04", "2023-01-01", None)
]


@pytest.fixture
def land(tmp_path):
    def write_batch(schema, rows: list[dict]) -> str:
        write_parquet(
            tmp_path / "landing" / f"{len(list(tmp_path.glob('landing/*')))}.parquet",
            schema,
            rows,
        )
        return str(tmp_path / "landing")

    return write_batch


@pytest.fixture
def staging(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path / "staging"))


@pytest.mark.parametrize("through", [None, date(2025, 6, 24)])
def test_rollup_updated_during_partial_load_matches_full_recompute(
    spark, land, tmp_path, through
):
    rollup = download_snapshots.rollup_table(spark, str(tmp_path / "rollup"))
    download_snapshots.rebuild_rollup(
        spark, land(schemas.FILE_DOWNLOADS, FILES[0]), rollup.location
    )
    for rows in FILES[1:]:
        feed = land(schemas.FILE_DOWNLOADS, rows)
        download_snapshots.update_rollup(spark, feed, rollup.location, through)
        assert collect_multiset(rollup.read()) == collect_multiset(
            download_counts.count_by_day(download_snapshots.read_downloads(spark, feed))
        )
    assert (
        download_snapshots.update_rollup(spark, feed, rollup.location, through).rows
        == 0
    )


def test_rollup_update_recovers_from_crash_before_commit(spark, land, tmp_path):
    rollup = download_snapshots.rollup_table(spark, str(tmp_path / "rollup"))
    download_snapshots.update_rollup(
        spark, land(schemas.FILE_DOWNLOADS, FILES[0]), rollup.location
    )
    feed = land(schemas.FILE_DOWNLOADS, FILES[1])
    with crashing_before_commit(rollup):
        download_snapshots.update_rollup(spark, feed, rollup.location)
    download_snapshots.update_rollup(spark, feed, rollup.location)
    assert collect_multiset(rollup.read(), "downloads") == {(2,): 1, (1,): 2}


def test_same_day_loads_after_snapshot_are_counted_in_next_snapshot(
    spark, land, tmp_path
):
    registry = write_parquet(
        tmp_path / "registry.parquet", schemas.REGISTRY, [entry(1, "lib", "p")]
    )
    table_paths = str(tmp_path / "ledger"), str(tmp_path / "snapshots")
    feed = land(schemas.FILE_DOWNLOADS, FILES[0])
    download_snapshots.snapshot_incrementally(
        spark, registry, feed, *table_paths, date(2025, 6, 23)
    )
    for rows in FILES[1:]:
        land(schemas.FILE_DOWNLOADS, rows)
    for _ in range(2):
        download_snapshots.snapshot_incrementally(
            spark, registry, feed, *table_paths, date(2025, 6, 30)
        )
    assert collect_multiset(
        download_snapshots.dated_snapshot_table(spark, table_paths[1]).read()
    ) == Counter(
        [
            (date(2025, 6, 23), "lib", "p", 2, 1, 1),
            (date(2025, 6, 30), "lib", "p", 8, 5, 5),
        ]
    )


@pytest.mark.parametrize(
    "first_job", [download_snapshots.rebuild_rollup, download_snapshots.update_rollup]
)
def test_very_late_file_triggers_single_rollup_recompute(
    spark, land, tmp_path, caplog, first_job
):
    rollup = download_snapshots.rollup_table(spark, str(tmp_path / "rollup"))
    first_job(
        spark,
        land(schemas.FILE_DOWNLOADS, FILES[0] + FILES[1] + VERY_LATE_DOWNLOADS),
        rollup.location,
    )
    for rows in (VERY_LATE_DOWNLOADS + FILES[2], FILES[3]):
        feed = land(schemas.FILE_DOWNLOADS, rows)
        download_snapshots.update_rollup(spark, feed, rollup.location)
        assert collect_multiset(rollup.read()) == collect_multiset(
            download_counts.count_by_day(download_snapshots.read_downloads(spark, feed))
        )
    assert caplog.text.count("Recounting") == 1


def test_very_late_file_is_counted_in_next_snapshot(spark, land, tmp_path):
    registry = write_parquet(
        tmp_path / "registry.parquet", schemas.REGISTRY, [entry(1, "lib", "p")]
    )
    table_paths = str(tmp_path / "ledger"), str(tmp_path / "snapshots")
    for as_of, rows in {
        date(2025, 6, 23): FILES[0] + FILES[1],
        date(2025, 6, 30): VERY_LATE_DOWNLOADS,
    }.items():
        download_snapshots.snapshot_incrementally(
            spark, registry, land(schemas.FILE_DOWNLOADS, rows), *table_paths, as_of
        )
    assert collect_multiset(
        download_snapshots.dated_snapshot_table(spark, table_paths[1]).read()
    ) == Counter(
        [
            (date(2025, 6, 23), "lib", "p", 4, 2, 2),
            (date(2025, 6, 30), "lib", "p", 7, 3, 3),
        ]
    )


def test_commit_weeks_are_merged_exactly_once_when_run_lands_in_batches(
    spark, land, tmp_path
):
    weeks = [{"week": int(utc("2025-06-01").timestamp()), "total": 4}]
    first, second = (
        make_response(request_id, "commit_activity", weeks, library_name="lib")
        for request_id in "ab"
    )
    weekly_commits = repo_snapshots.weekly_commits_table(
        spark, str(tmp_path / "series")
    )
    repo_snapshots.merge_commit_weeks(
        spark, land(schemas.API_RESPONSES, [first]), weekly_commits.location
    )
    landing_path = land(schemas.API_RESPONSES, [first, second])
    with crashing_before_commit(weekly_commits):
        repo_snapshots.merge_commit_weeks(spark, landing_path, weekly_commits.location)
    assert [
        repo_snapshots.merge_commit_weeks(
            spark, landing_path, weekly_commits.location
        ).rows
        for _ in range(2)
    ] == [1, 0]
    assert collect_multiset(weekly_commits.read(), "commits", "reports") == {(4, 2): 1}


def test_strict_run_landing_in_batches_matches_single_batch_result(
    spark, land, staging
):
    def land_and_stage(*responses: dict) -> tuple:
        outcome = repo_snapshots.stage_runs_strictly(
            spark, land(schemas.API_RESPONSES, responses), staging.folder
        )[0]
        staged_rows = sorted(
            collect_multiset(
                staging.repo_snapshots.read(), "name", "total_commits"
            ).elements()
        )
        return outcome.status, outcome.live_requests, outcome.rows_appended, staged_rows

    staging.repo_snapshots.append(
        make_df(spark, schemas.REPO_SNAPSHOTS, [snapshot("old", None)])
    )
    old_row = ("old", None)
    assert land_and_stage(make_response("a", "repo", {})) == (
        "SUCCESS",
        1,
        1,
        [("a", None), old_row],
    )
    assert land_and_stage(make_response("b", "repo", {})) == (
        "SUCCESS",
        2,
        1,
        [("a", None), ("b", None), old_row],
    )
    assert land_and_stage(make_response("a", "contributors", [{"total": 5}])) == (
        "SUCCESS",
        2,
        1,
        [("a", 5), ("b", None), old_row],
    )
    assert land_and_stage(make_response("b", "repo", {})) == (
        "SUCCESS",
        2,
        0,
        [("a", 5), ("b", None), old_row],
    )
    assert land_and_stage(
        make_response("b", "contributors", "deliberately not JSON")
    ) == ("FAILED", 2, 0, [old_row])


def test_lenient_rerun_stages_newly_landed_responses(spark, land, staging):
    batches = (
        [make_response("a", "repo", {})],
        [
            make_response("b", "repo", {}),
            make_response("a", "contributors", [{"total": 5}]),
        ],
        [],
    )
    row_counts = [
        repo_snapshots.stage_repo_snapshots(
            spark, land(schemas.API_RESPONSES, batch), staging.folder, run_id="1.0"
        ).rows
        for batch in batches
    ]
    assert row_counts == [1, 2, 0]
    assert collect_multiset(staging.repo_snapshots.read(), "name", "total_commits") == {
        ("a", 5): 1,
        ("b", None): 1,
    }


def test_rerun_with_unchanged_responses_skips_parsing_and_writing(
    spark, land, staging, monkeypatch
):
    # The malformed bodies are synthetic test data.
    malformed = [
        make_response("a", "contributors", "deliberately not JSON"),
        make_response("a", "commit_activity", None),
    ]
    valid = [
        make_response("a", "repo", {}),
        make_response("nameless", "repo", {}, library_name=None),
    ]
    landing_path = land(schemas.API_RESPONSES, valid * 2 + malformed)
    assert (
        repo_snapshots.stage_repo_snapshots(
            spark, landing_path, staging.folder, date(2025, 6, 9), "1.0"
        ).rows
        == 2
    )
    commits_before = staging.repo_snapshots.commit(), staging.quarantine.commit()

    land(schemas.API_RESPONSES, [make_response("b", "repo", {}, run="2025-06-16")])
    monkeypatch.setattr(
        payloads,
        "parse_responses",
        lambda _: pytest.fail("The responses were parsed again"),
    )
    assert (
        repo_snapshots.stage_repo_snapshots(
            spark, landing_path, staging.folder, date(2025, 6, 9), "1.0"
        ).rows
        == 0
    )
    assert (
        staging.repo_snapshots.commit(),
        staging.quarantine.commit(),
    ) == commits_before


def test_rerun_picks_up_responses_overwritten_in_place(spark, staging, tmp_path):
    def overwrite_and_stage(*responses: dict) -> tuple:
        landing_path = write_parquet(
            tmp_path / "responses.parquet", schemas.API_RESPONSES, responses
        )
        write_result = repo_snapshots.stage_repo_snapshots(
            spark, landing_path, staging.folder, run_id="1.0"
        )
        return write_result.rows, list(
            collect_multiset(staging.repo_snapshots.read(), "name", "stars").elements()
        )

    original, updated = (
        make_response("a", "repo", {"stargazers_count": stars}, library_name=None)
        for stars in (1, 2)
    )
    assert overwrite_and_stage() == overwrite_and_stage() == (0, [])
    assert overwrite_and_stage(original, original) == (1, [(None, 1)])
    assert overwrite_and_stage(updated, updated) == (1, [(None, 2)])
    assert overwrite_and_stage(original, original) == (1, [(None, 1)])
    with pytest.raises(repo_snapshots.ConflictingResponsesError):
        overwrite_and_stage(original, updated)


def test_rerun_recovers_from_crash_between_delete_and_append(spark, staging, tmp_path):
    def overwrite_and_stage(*responses: dict) -> int:
        landing_path = write_parquet(
            tmp_path / "responses.parquet", schemas.API_RESPONSES, responses
        )
        return repo_snapshots.stage_repo_snapshots(
            spark, landing_path, staging.folder, run_id="1.0"
        ).rows

    def simulate_crash(*_) -> None:
        raise KeyboardInterrupt

    overwrite_and_stage(make_response("a", "repo", {}))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "append", simulate_crash)
        overwrite_and_stage(
            make_response("a", "repo", {}),
            make_response("a", "contributors", [{"total": 5}]),
        )
    assert overwrite_and_stage(make_response("a", "repo", {})) == 1
    assert collect_multiset(staging.repo_snapshots.read(), "name", "total_commits") == {
        ("a", None): 1
    }


def test_strict_and_lenient_jobs_do_not_stage_same_run_twice(spark, land, staging):
    landing_path = land(
        schemas.API_RESPONSES,
        [
            make_response("a", "repo", {}),
            make_response("b", "repo", {}, run="2025-06-16"),
        ],
    )
    repo_snapshots.stage_repo_snapshots(
        spark, landing_path, staging.folder, date(2025, 6, 9), "2025-06-09"
    )
    repo_snapshots.stage_runs_strictly(spark, landing_path, staging.folder)
    repo_snapshots.stage_repo_snapshots(
        spark, landing_path, staging.folder, date(2025, 6, 16), "2025-06-16"
    )
    assert collect_multiset(staging.repo_snapshots.read(), "name") == {
        ("a",): 1,
        ("b",): 1,
    }

    land(
        schemas.API_RESPONSES,
        [make_response("a", "contributors", "deliberately not JSON")],
    )
    assert (
        repo_snapshots.stage_runs_strictly(spark, landing_path, staging.folder)[
            0
        ].status
        == "FAILED"
    )
    assert collect_multiset(staging.repo_snapshots.read(), "name") == {
        ("a",): 1,
        ("b",): 1,
    }


@pytest.mark.parametrize("rule", [mart_plans.mart_rows, mart_plans.one_row_per_library])
def test_merge_applies_all_staged_changes_and_rewrites_only_affected_partitions(
    spark, staging, tmp_path, rule
):
    repos = staging.repo_snapshots
    downloads = staging.download_snapshots
    table = mart.mart_table(spark, str(tmp_path / "mart"))

    def merge_and_list_partitions() -> set[str]:
        mart.merge_into_mart(spark, staging.folder, table.location, date(2025, 6, 1))
        assert collect_multiset(table.read()) == collect_multiset(
            rule(repos.read(), downloads.read())
        )
        return set(table.commit().folders_of())

    repos.append(
        make_df(
            spark,
            repos.schema,
            [snapshot(f"lib{i}", "2025-05-01") for i in range(20)] * 2,
        )
    )
    mart.rebuild_mart(
        spark, staging.folder, table.location, rule is mart_plans.one_row_per_library
    )
    repos.append(
        make_df(
            spark,
            repos.schema,
            [snapshot(name, "2024-01-01", stars=1) for name in ("late", "lib0")],
        )
    )
    partitions_before = merge_and_list_partitions()
    downloads.append(make_df(spark, downloads.schema, [("lib1", "p", 3, 1, 2)]))
    assert (
        len(partitions_before - merge_and_list_partitions())
        == 1
        < len(partitions_before)
    )
    repos.rewrite(lambda df: df.filter("name <> 'lib2'"))
    merge_and_list_partitions()


def test_next_day_restart_resumes_incomplete_run(spark, staging, tmp_path):
    settings = refresh.RefreshSettings(
        registry=write_parquet(
            tmp_path / "registry.parquet", schemas.REGISTRY, [entry(1, "lib", "p")]
        ),
        responses=write_parquet(
            tmp_path / "responses.parquet",
            schemas.API_RESPONSES,
            [make_response("lib", "repo", {})],
        ),
        downloads=write_parquet(
            tmp_path / "downloads.parquet",
            schemas.FILE_DOWNLOADS,
            [download("p", "2025-07-01")],
        ),
        staging=staging.folder,
        mart=str(tmp_path / "mart"),
        as_of=date(2025, 6, 30),
    )
    next(refresh.run_phases(spark, settings))
    for _ in range(2):
        refresh.run_refresh(spark, replace(settings, as_of=date(2025, 7, 1)))
    assert staging.repo_snapshots.read().count() == 1
    assert collect_multiset(
        Table(spark, settings.mart).read(), "name", "downloads_last_month"
    ) == {("lib", 0): 1}

    refresh.run_refresh(spark, replace(settings, as_of=date(2025, 7, 2)))
    assert collect_multiset(
        staging.download_snapshots.read(), "downloads_last_month"
    ) == {(0,): 1, (1,): 1}
