"""Tests for all-time, monthly and yearly download counts, and the rollup and ledger tables that avoid full scans."""

from collections import Counter
from datetime import date

import pytest

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs import download_snapshots as jobs
from libgauge.jobs.staging import StagingArea
from libgauge.plans import download_counts
from tests.support import (
    collect_multiset,
    download,
    entry,
    make_df,
    collect_records,
    write_parquet,
)

REGISTRY = [
    entry(1, "First", "p"),
    entry(2, "Last", "p"),
    entry(3, "Quoted", "it's"),
    entry(4, "Unused", "idle"),
]


def counts(spark, downloads, as_of, registry=REGISTRY) -> Counter:
    events_df = make_df(spark, schemas.FILE_DOWNLOADS, downloads)
    registry_df = make_df(spark, schemas.REGISTRY, registry)
    return collect_multiset(
        download_counts.download_snapshots(events_df, registry_df, as_of)
    )


@pytest.fixture
def registry(tmp_path) -> str:
    return write_parquet(tmp_path / "registry.parquet", schemas.REGISTRY, REGISTRY)


@pytest.fixture
def load(tmp_path):
    def write_batch(downloads: list[dict]) -> str:
        file_index = len(list(tmp_path.glob("feed/*")))
        write_parquet(
            tmp_path / "feed" / f"{file_index}.parquet",
            schemas.FILE_DOWNLOADS,
            downloads,
        )
        return str(tmp_path / "feed")

    return write_batch


def test_month_window_spans_29_utc_dates(spark):
    timestamps = [
        "2024-02-01T23:59:59",
        "2024-02-02",
        "2024-03-01T23:59:59",
        "2024-03-02",
        None,
    ]
    assert counts(
        spark, [download("p", ts) for ts in timestamps], date(2024, 3, 1)
    ) == {("Last", "p", 5, 2, 3): 1}


def test_year_window_ending_on_leap_day_starts_on_february_28(spark):
    timestamps = ["2023-02-27T23:59:59", "2023-02-28", "2024-02-29", "2024-03-01"]
    assert counts(
        spark, [download("p", ts) for ts in timestamps], date(2024, 2, 29)
    ) == {("Last", "p", 4, 1, 2): 1}


@pytest.mark.parametrize("calendar", [dates.days_between, dates.month_ends])
@pytest.mark.parametrize("year", [2024, 2025])
def test_trailing_counts_match_full_recompute_around_leap_days(spark, year, calendar):
    days = dates.days_between(date(2023, 1, 20), date(2025, 4, 5))
    as_of_dates = calendar(date(year, 1, 31), date(year, 3, 31))
    expected = Counter()
    for as_of in as_of_dates:
        window_starts = date.min, dates.month_before(as_of), dates.year_before(as_of)
        expected[
            "p",
            as_of,
            *(sum(start <= day <= as_of for day in days) for start in window_starts),
        ] += 1
    events_df = make_df(
        spark, schemas.FILE_DOWNLOADS, [download("p", str(day)) for day in days]
    )
    registry_df = make_df(spark, schemas.REGISTRY, REGISTRY)
    counts_df = download_counts.compute_trailing_counts(
        events_df, registry_df, schemas.DOWNLOAD_COUNTS, as_of_dates
    )
    assert collect_multiset(counts_df) == expected


@pytest.mark.parametrize("pushed_packages", [0, 200])
def test_package_names_match_exactly_with_and_without_pushdown(
    spark, monkeypatch, pushed_packages
):
    monkeypatch.setattr(download_counts, "MAX_PUSHED_PACKAGES", pushed_packages)
    events = [download(project, None) for project in ("P", "p ", "it's", "it's", None)]
    assert counts(spark, events, date(2025, 1, 1)) == {("Quoted", "it's", 2, 0, 0): 1}
    assert counts(spark, events, date(2025, 1, 1), registry=[]) == {}


def test_staging_appends_in_package_order_and_defaults_to_today(
    spark, registry, load, tmp_path
):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    feed = load([download(project, str(dates.today())) for project in ("p", "it's")])
    jobs.stage_download_snapshots(
        spark, registry, feed, staging.folder, date(2020, 1, 1)
    )
    write_result = jobs.stage_download_snapshots(spark, registry, feed, staging.folder)
    appended_rows = collect_records(
        staging.download_snapshots.read_written(write_result)
    )
    assert [
        (row["pypi_name"], row["downloads_last_month"]) for row in appended_rows
    ] == [("it's", 1), ("p", 1)]
    assert (write_result.rows, staging.download_snapshots.read().count()) == (2, 4)


def test_rollup_rebuild_overwrites_and_range_read_prunes_partitions(
    spark, load, tmp_path
):
    rollup = str(tmp_path / "rollup")
    feed = load(
        [download("p", ts) for ts in ("2025-01-05", "2025-02-05", "2025-02-20", None)]
    )
    assert [jobs.rebuild_rollup(spark, feed, rollup).rows for _ in range(2)] == [4, 4]
    february_df = jobs.read_daily_counts(
        spark, rollup, date(2025, 2, 1), date(2025, 2, 10)
    )
    assert collect_multiset(february_df) == {("p", date(2025, 2, 5), 1): 1}
    assert all("2025-02" in file for file in february_df.inputFiles())


def test_late_rows_are_merged_once_into_affected_partitions_only(spark, load, tmp_path):
    rollup = str(tmp_path / "rollup")
    jobs.update_rollup(
        spark,
        load([download("p", ts, "2025-03-01") for ts in ("2025-01-05", "2025-02-05")]),
        rollup,
    )
    feed = load(
        [
            download("p", "2025-01-05", "2025-03-01T01:00"),
            download("q", None, "2025-03-02"),
        ]
    )
    assert sorted(jobs.update_rollup(spark, feed, rollup).folders) == [
        "2025-01",
        "undated",
    ]
    assert jobs.update_rollup(spark, feed, rollup).rows == 0
    expected_df = download_counts.count_by_day(jobs.read_downloads(spark, feed))
    assert collect_multiset(
        jobs.rollup_table(spark, rollup).read()
    ) == collect_multiset(expected_df)


def test_rollup_update_resumes_after_rebuild(spark, load, tmp_path):
    rollup = str(tmp_path / "rollup")
    jobs.update_rollup(spark, load([]), rollup)
    jobs.rebuild_rollup(spark, load([]), rollup)
    jobs.update_rollup(spark, load([download("p", "2025-01-05", "2025-03-01")]), rollup)
    jobs.rebuild_rollup(
        spark, load([download("p", "2025-01-05", "2025-03-02")]), rollup
    )
    jobs.update_rollup(spark, load([download("p", "2025-01-05", "2025-03-03")]), rollup)
    assert collect_multiset(jobs.rollup_table(spark, rollup).read()) == {
        ("p", date(2025, 1, 5), 3): 1
    }


def test_failed_merge_leaves_rollup_unchanged(spark, load, tmp_path):
    rollup = str(tmp_path / "rollup")
    feed = load([download("p", "2025-01-05", "2025-03-01")])
    jobs.update_rollup(spark, feed, rollup)
    (tmp_path / "feed" / "damaged.parquet").write_text("deliberately not Parquet")
    with pytest.raises(Exception, match="damaged"):
        jobs.update_rollup(spark, feed, rollup, date(2025, 4, 1))
    assert collect_multiset(jobs.rollup_table(spark, rollup).read()) == {
        ("p", date(2025, 1, 5), 1): 1
    }


def test_incremental_runs_count_each_load_exactly_once(spark, registry, load, tmp_path):
    ledger = str(tmp_path / "ledger")
    snapshots = str(tmp_path / "snapshots")
    feed = load(
        [
            download("p", "2025-06-01", "2025-06-09T23:59:59"),
            download("p", "2025-01-01", "2025-06-10"),
        ]
    )
    with pytest.raises(FileNotFoundError):
        jobs.snapshot_incrementally(
            spark,
            str(tmp_path / "no registry"),
            feed,
            ledger,
            snapshots,
            date(2025, 6, 9),
        )
    for day in (9, 9, 16, 9, 16):
        jobs.snapshot_incrementally(
            spark, registry, feed, ledger, snapshots, date(2025, 6, day)
        )
    assert collect_multiset(
        jobs.dated_snapshot_table(spark, snapshots).read()
    ) == Counter(
        [
            (date(2025, 6, 9), "Last", "p", 1, 1, 1),
            (date(2025, 6, 16), "Last", "p", 2, 1, 2),
        ]
    )
    with pytest.raises(ValueError, match="already holds loads"):
        jobs.snapshot_incrementally(
            spark, registry, feed, ledger, snapshots, date(2025, 6, 12)
        )


def test_incremental_run_works_without_old_events_and_drops_expired_partitions(
    spark, registry, load, tmp_path
):
    ledger = str(tmp_path / "ledger")
    snapshots = str(tmp_path / "snapshots")
    old_feed = load(
        [
            download("p", ts, "2024-01-20")
            for ts in ("2020-01-01", "2024-01-10", "2025-06-10", None)
        ]
    )
    jobs.snapshot_incrementally(
        spark, registry, old_feed, ledger, snapshots, date(2024, 1, 31)
    )
    assert sorted(jobs.ledger_table(spark, ledger).commit().folders) == [
        "2024-01",
        "2025-06",
        "undated",
    ]

    new_feed = write_parquet(
        tmp_path / "new.parquet",
        schemas.FILE_DOWNLOADS,
        [download("p", "2025-06-29", "2025-06-30")],
    )
    write_result = jobs.snapshot_incrementally(
        spark, registry, new_feed, ledger, snapshots, date(2025, 6, 30)
    )
    assert sorted(jobs.ledger_table(spark, ledger).commit().folders) == [
        "2025-06",
        "undated",
    ]
    written_df = jobs.dated_snapshot_table(spark, snapshots).read_written(write_result)
    assert collect_multiset(written_df) == {
        (date(2025, 6, 30), "Last", "p", 5, 2, 2): 1
    }


def test_backfill_overwrites_only_requested_dates(spark, registry, load, tmp_path):
    snapshots = str(tmp_path / "snapshots")
    january = date(2025, 1, 1)
    march = date(2025, 3, 1)
    jobs.backfill_snapshots(
        spark, registry, load([download("p", "2024-02-28")]), snapshots, january, march
    )
    jobs.backfill_snapshots(
        spark, registry, load([download("p", None)]), snapshots, march, march
    )
    snapshots_df = jobs.dated_snapshot_table(spark, snapshots).read()
    assert collect_multiset(
        snapshots_df, "as_of", "total_downloads_alltime", "downloads_last_year"
    ) == Counter(
        [
            (date(2025, 1, 31), 1, 1),
            (date(2025, 2, 28), 1, 1),
            (date(2025, 3, 31), 2, 0),
        ]
    )
