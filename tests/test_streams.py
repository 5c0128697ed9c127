"""Tests that stream output is independent of arrival order, batch boundaries, crashes and restarts."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from libgauge.functions.dates import is_before_date
from libgauge.jobs.collection import landing_table
from libgauge.jobs.staging import StagingArea
from libgauge.queries import quality_sql, streams_sql
from libgauge.queries.common import AS_OF
from libgauge.queries.common_sql import REGISTERED_DOWNLOADS
from libgauge.queries.streams import LIVE_MART_COLUMNS
from libgauge.schemas import (
    API_RESPONSES,
    ENDPOINTS,
    FILE_DOWNLOADS,
    REGISTRY,
    REPO_SNAPSHOTS,
)
from libgauge.sources.inputs import Dataset
from libgauge.sources.table import Table
from libgauge.streaming.downloads import (
    BurstStream,
    DownloadCountStream,
    FourWeekStream,
)
from libgauge.streaming.repositories import (
    FailureAlertStream,
    MartStream,
    RepoSnapshotStream,
)
from libgauge.streaming.runner import TriggerConfig
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    download,
    entry,
    make_response,
    snapshot,
    utc,
    write_parquet,
)

NUM_FILES = 3
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def feed(odd, tmp_path, monkeypatch):
    """Stream a table's rows in random order across several files, restarting after a clean stop and after a crash."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(table_name: str, start_stream, crash_after: Table) -> None:
        rows = pq.read_table(Path(odd) / f"{table_name}.parquet")
        shuffled_indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        pq.write_table(
            rows.take(shuffled_indices[0::NUM_FILES]), landing_dir / "0.parquet"
        )
        start_stream(str(landing_dir)).awaitTermination()
        for file_index in range(1, NUM_FILES):
            pq.write_table(
                rows.take(shuffled_indices[file_index::NUM_FILES]),
                landing_dir / f"{file_index}.parquet",
            )

        original_publish = Table._publish

        def publish_then_crash(self, commit):
            original_publish(self, commit)
            if self.location == crash_after.location:
                raise RuntimeError("a made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="a made-up crash"
        ):
            patch.setattr(Table, "_publish", publish_then_crash)
            start_stream(str(landing_dir)).awaitTermination()
        start_stream(str(landing_dir)).awaitTermination()

    return run_stream


def test_download_counts(spark, odd, feed, tmp_path):
    stream = DownloadCountStream(spark, str(tmp_path))
    registry_path = f"{odd}/library_registry.parquet"
    feed(
        "file_downloads",
        lambda source: stream.start(source, registry_path, AS_OF, ONE_FILE_PER_BATCH),
        stream.counts,
    )
    assert_matches_sql(stream.counts.read(), odd, streams_sql.STREAM_DOWNLOAD_STATS)


def test_four_week_windows_and_late_rows(spark, odd, feed, tmp_path):
    stream = FourWeekStream(spark, str(tmp_path))
    registry_path = f"{odd}/library_registry.parquet"
    feed(
        "file_downloads",
        lambda source: stream.start(source, registry_path, ONE_FILE_PER_BATCH),
        stream.windows,
    )
    assert_matches_sql(
        stream.windows.read(), odd, streams_sql.STREAM_FOUR_WEEK_DOWNLOADS
    )
    late_predicate = "epoch_us(loaded_at) - epoch_us(timestamp) > 168 * 3600e6"
    late_rows_sql = f"SELECT pypi_name, timestamp, loaded_at FROM ({REGISTERED_DOWNLOADS}) WHERE {late_predicate}"
    assert_matches_sql(stream.late_rows.read(), odd, late_rows_sql)


@pytest.mark.parametrize("crash_after", ["ticks", "spells"])
def test_bursts(spark, odd, feed, tmp_path, crash_after):
    stream = BurstStream(spark, str(tmp_path))
    feed(
        "file_downloads",
        lambda source: stream.start(source, ONE_FILE_PER_BATCH),
        getattr(stream, crash_after),
    )
    assert stream.bursts.read().count() >= 3
    assert_matches_sql(stream.bursts.read(), odd, streams_sql.STREAM_DOWNLOAD_BURSTS)


@pytest.mark.parametrize("crash_after", ["quarantine", "snapshots", "waiting"])
def test_repo_snapshots_and_quarantine(spark, odd, feed, tmp_path, crash_after):
    stream = RepoSnapshotStream(spark, str(tmp_path))
    crash_table = Table(spark, str(tmp_path / crash_after))
    feed(
        "api_responses",
        lambda source: stream.start(source, ONE_FILE_PER_BATCH),
        crash_table,
    )
    assert_matches_sql(stream.snapshots.read(), odd, streams_sql.STREAM_REPO_SNAPSHOTS)
    assert_matches_sql(
        stream.quarantine.read().drop("run_date"), odd, quality_sql.RESPONSE_QUARANTINE
    )


def test_only_incomplete_requests_are_buffered_and_late_duplicate_preserves_snapshot(
    spark, tmp_path
):
    stream = RepoSnapshotStream(spark, str(tmp_path))
    complete_responses = [
        make_response("whole", endpoint, {}) for endpoint in ENDPOINTS
    ]
    other_responses = [
        make_response("gone", "repo", {}, 404),
        make_response("half", "repo", {}),
        make_response("early", "contributors", []),
    ]
    write_parquet(
        tmp_path / "landing" / "first.parquet",
        API_RESPONSES,
        complete_responses + other_responses,
    )
    stream.start(str(tmp_path / "landing")).awaitTermination()
    assert collect_multiset(
        Table(spark, str(tmp_path / "waiting")).read(), "request_id"
    ) == {("half",): 1, ("early",): 1}

    write_parquet(
        tmp_path / "landing" / "second.parquet", API_RESPONSES, complete_responses[:1]
    )
    stream.start(str(tmp_path / "landing")).awaitTermination()
    assert collect_multiset(stream.snapshots.read(), "request_id", "total_commits") == {
        ("whole", 0): 1,
        ("half", None): 1,
    }


@pytest.mark.parametrize("crash_after", ["streaks", "attempts", "alerts"])
def test_failure_alerts(spark, odd, feed, tmp_path, crash_after):
    stream = FailureAlertStream(spark, str(tmp_path))
    crash_table = Table(spark, str(tmp_path / crash_after))
    feed(
        "api_responses",
        lambda source: stream.start(source, ONE_FILE_PER_BATCH),
        crash_table,
    )
    assert_matches_sql(stream.alerts.read(), odd, streams_sql.STREAM_FAILURE_STREAKS)


def test_failure_alerts_prune_success_partitions_from_earlier_days(
    spark, odd, tmp_path
):
    stream = FailureAlertStream(spark, str(tmp_path))
    responses_df = Dataset(spark, odd).responses
    is_before_cutoff = is_before_date("collected_at", date(2025, 6, 20))
    for predicate in (is_before_cutoff, ~is_before_cutoff):
        for success_file in tmp_path.glob("attempts/data/*/part=2*/*.parquet"):
            success_file.write_text("deliberately not Parquet")
        responses_df.filter(predicate).write.parquet(
            str(tmp_path / "landing"), mode="append"
        )
        stream.start(str(tmp_path / "landing")).awaitTermination()
    assert_matches_sql(stream.alerts.read(), odd, streams_sql.STREAM_FAILURE_STREAKS)


def test_live_mart(spark, odd, feed, tmp_path):
    stream = MartStream(spark, str(tmp_path))
    downloads_path = f"{odd}/pypi_download_stats.parquet"
    feed(
        "github_repo_metrics",
        lambda source: stream.start(source, downloads_path, ONE_FILE_PER_BATCH),
        stream.mart,
    )
    assert_matches_sql(
        stream.mart.read().select(*LIVE_MART_COLUMNS),
        odd,
        streams_sql.STREAM_MART_UPSERT,
    )


def test_live_mart_consumes_staging_appends_and_ignores_uncommitted_writes_and_compaction(
    spark, odd, tmp_path
):
    staging_table = StagingArea(spark, str(tmp_path / "staging")).repo_snapshots
    snapshots_df = Dataset(spark, odd).repo_snapshots
    stream = MartStream(spark, str(tmp_path / "live"))
    downloads_path = f"{odd}/pypi_download_stats.parquet"
    staging_table.append(snapshots_df.filter("stars < 3"))
    stream.start(staging_table.location, downloads_path).awaitTermination()
    staging_table.write_files(snapshots_df)
    staging_table.append(snapshots_df.filter("stars IS NULL"))
    staging_table.compact()
    staging_table.append(snapshots_df.filter("stars >= 3"))
    stream.start(
        staging_table.location, downloads_path, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert_matches_sql(
        stream.mart.read().select(*LIVE_MART_COLUMNS),
        odd,
        streams_sql.STREAM_MART_UPSERT,
    )


def test_snapshot_and_alert_streams_consume_landing_table(spark, odd, tmp_path):
    source_table = landing_table(spark, str(tmp_path / "landing"))
    responses_df = Dataset(spark, odd).responses
    snapshot_stream = RepoSnapshotStream(spark, str(tmp_path / "a"))
    alert_stream = FailureAlertStream(spark, str(tmp_path / "w"))
    for predicate in ("endpoint <> 'repo'", "endpoint = 'repo'"):
        source_table.append(responses_df.filter(predicate))
        snapshot_stream.start(source_table.location).awaitTermination()
        alert_stream.start(source_table.location).awaitTermination()
    assert_matches_sql(
        snapshot_stream.snapshots.read(), odd, streams_sql.STREAM_REPO_SNAPSHOTS
    )
    assert_matches_sql(
        alert_stream.alerts.read(), odd, streams_sql.STREAM_FAILURE_STREAKS
    )


def test_count_stream_rejects_committed_table_as_source(spark, odd, tmp_path):
    events_table = Table(spark, str(tmp_path / "events"))
    events_table.append(Dataset(spark, odd).downloads)
    with pytest.raises(ValueError, match="committed table"):
        DownloadCountStream(spark, str(tmp_path)).start(
            events_table.location, f"{odd}/library_registry.parquet", AS_OF
        )


def count_replaced_folders(
    tables: list[Table], start_stream, landing_dir: Path, schema, *batches: list[dict]
) -> list[int]:
    """Count the folders the last batch replaces in each table. Each table must have more than five before that batch."""
    for batch_index, rows in enumerate(batches):
        folders_before = [set(table.commit().folders_of()) for table in tables]
        write_parquet(landing_dir / f"{batch_index}.parquet", schema, rows)
        start_stream(str(landing_dir)).awaitTermination()
    assert all(len(folders) > 5 for folders in folders_before)
    return [
        len(folders - set(table.commit().folders_of()))
        for folders, table in zip(folders_before, tables)
    ]


def test_single_library_batch_rewrites_one_live_mart_partition(spark, odd, tmp_path):
    stream = MartStream(spark, str(tmp_path))
    snapshots = [snapshot(f"lib{n}", "2025-01-01") for n in range(30)]

    def start_stream(source: str):
        return stream.start(source, f"{odd}/pypi_download_stats.parquet")

    assert count_replaced_folders(
        [stream.mart],
        start_stream,
        tmp_path / "in",
        REPO_SNAPSHOTS,
        snapshots,
        snapshots[:1],
    ) == [1]
    assert collect_multiset(stream.mart.read(), "snapshots_seen") == {(1,): 29, (2,): 1}


def test_single_package_batch_rewrites_one_counts_partition(spark, tmp_path):
    entries = [entry(n, f"lib{n}", f"p{n}") for n in range(30)]
    registry_path = write_parquet(tmp_path / "registry.parquet", REGISTRY, entries)
    stream = DownloadCountStream(spark, str(tmp_path))
    events = [download(f"p{n}", "2025-06-10") for n in range(30)]

    def start_stream(source: str):
        return stream.start(source, registry_path, AS_OF)

    assert count_replaced_folders(
        [stream.counts],
        start_stream,
        tmp_path / "in",
        FILE_DOWNLOADS,
        events,
        events[:1],
    ) == [1]
    assert collect_multiset(stream.counts.read(), "total_downloads_alltime") == {
        (1,): 29,
        (2,): 1,
    }


@pytest.mark.parametrize("next_as_of", [AS_OF, date(2025, 7, 1)])
def test_counts_reflect_registry_changes_without_new_downloads(
    spark, tmp_path, next_as_of
):
    stream = DownloadCountStream(spark, str(tmp_path))
    landing_dir = tmp_path / "in"
    events = [
        download(package, day)
        for package in "abc"
        for day in ("2023-01-01", "2025-01-01", "2025-06-10")
    ]
    write_parquet(landing_dir / "0.parquet", FILE_DOWNLOADS, events)
    for run_index, library_by_package in enumerate(
        [{"a": "old", "b": "retired"}, {"a": "renamed", "c": "added"}]
    ):
        entries = [
            entry(index, name, package)
            for index, (package, name) in enumerate(library_by_package.items())
        ]
        registry_path = write_parquet(
            tmp_path / f"registry-{run_index}.parquet", REGISTRY, entries
        )
        stream.start(
            str(landing_dir), registry_path, next_as_of if run_index else AS_OF
        ).awaitTermination()
    assert collect_multiset(stream.counts.read()) == {
        ("renamed", "a", 3, 1, 2): 1,
        ("added", "c", 3, 1, 2): 1,
    }


def test_recovery_rewrites_only_open_streaks_in_affected_partition(spark, tmp_path):
    def make_repo_response(repo: int, day: str, status: int) -> dict:
        return make_response(
            f"{repo} {day}", "repo", {}, status, f"2025-{day}", repo=str(repo)
        )

    status_by_day = {
        "04-01": 502,
        "04-02": 502,
        "04-03": 200,
        "05-01": 404,
        "05-02": 404,
    }
    initial_batch = [
        make_repo_response(repo, day, status)
        for repo in range(30)
        for day, status in status_by_day.items()
    ]
    stream = FailureAlertStream(spark, str(tmp_path))
    tables = [stream.alerts, Table(spark, str(tmp_path / "streaks"))]
    batches = (initial_batch, [make_repo_response(0, "06-09", 200)])
    assert count_replaced_folders(
        tables, stream.start, tmp_path / "in", API_RESPONSES, *batches
    ) == [1, 1]
    assert collect_multiset(
        stream.alerts.read().selectExpr("failures", "recovered_at IS NULL")
    ) == {(2, True): 29, (2, False): 31}


def test_late_download_rewrites_one_burst_partition_and_no_activity_partitions(
    spark, tmp_path
):
    ci_downloads = [
        download(f"p{n}", f"2025-0{1 + n % 6}-10", details={"ci": True})
        for n in range(30)
    ]
    stream = BurstStream(spark, str(tmp_path))
    tables = [stream.ticks, stream.spells, stream.bursts]
    assert count_replaced_folders(
        tables,
        stream.start,
        tmp_path / "in",
        FILE_DOWNLOADS,
        ci_downloads * 20,
        ci_downloads[:1],
    ) == [0, 1, 1]
    assert collect_multiset(stream.bursts.read(), "downloads") == {(20,): 29, (21,): 1}


def make_ci_downloads(
    project: str | None,
    timestamp: str | None,
    count: int = 1,
    country: str | None = None,
) -> list[dict]:
    return [
        download(project, timestamp, details={"ci": True}, country_code=country)
    ] * count


def test_batch_scans_only_activity_from_previous_batches(spark, tmp_path, monkeypatch):
    stream = BurstStream(spark, str(tmp_path))
    scanned_folders = []
    original_scan = Table._scan

    def record_and_scan(table, commit, folders):
        if table.location == str(tmp_path / "ticks"):
            scanned_folders.extend(folders)
        return original_scan(table, commit, folders)

    monkeypatch.setattr(Table, "_scan", record_and_scan)
    for batch_index in range(2):
        folders_before = stream.ticks.commit().folders_of()
        write_parquet(
            tmp_path / "in" / f"{batch_index}.parquet",
            FILE_DOWNLOADS,
            make_ci_downloads("p", "2025-06-10", 10),
        )
        stream.start(str(tmp_path / "in")).awaitTermination()
        assert scanned_folders == folders_before
    assert collect_multiset(stream.bursts.read(), "downloads") == {(20,): 1}


def test_batch_of_isolated_downloads_rewrites_no_partitions(spark, tmp_path):
    burst_events = [
        row for n in range(30) for row in make_ci_downloads(f"p{n}", "2025-05-10", 20)
    ]
    isolated_events = [
        row for n in range(30) for row in make_ci_downloads(f"p{n}", "2025-06-10")
    ]
    stream = BurstStream(spark, str(tmp_path))
    tables = [stream.spells, stream.bursts]
    assert count_replaced_folders(
        tables,
        stream.start,
        tmp_path / "in",
        FILE_DOWNLOADS,
        burst_events,
        isolated_events,
    ) == [0, 0]
    assert collect_multiset(stream.bursts.read(), "downloads") == {(20,): 30}


@pytest.mark.parametrize("size", ["small", "huge"])
def test_bursts_grow_and_merge_across_batches_with_nulls_duplicates_or_no_rows(
    spark, tmp_path, request, size
):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    stream = BurstStream(spark, str(tmp_path))
    landing_dir = tmp_path / "in"

    def run_batch(rows: list[dict]) -> list[tuple]:
        write_parquet(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            FILE_DOWNLOADS,
            rows,
        )
        stream.start(str(landing_dir)).awaitTermination()
        return sorted(collect_multiset(stream.bursts.read()).elements())

    def make_burst(start: str, end: str, downloads: int) -> tuple:
        return "p", None, utc(start), utc(end), downloads

    start_ts, middle_ts, end_ts = (f"2025-05-31T23:5{minute}" for minute in (0, 1, 2))
    gap_ts = "2025-05-31T23:56"
    june_ts = "2025-06-01T00:00"
    ignored_events = (
        make_ci_downloads(None, start_ts, 20)
        + make_ci_downloads("p", None, 20)
        + make_ci_downloads("p", start_ts, country="")
    )
    assert run_batch([]) == []
    assert (
        run_batch(
            make_ci_downloads("p", start_ts, 18)
            + make_ci_downloads("p", end_ts)
            + ignored_events
        )
        == []
    )
    separate_bursts = [
        make_burst(start_ts, end_ts, 20),
        make_burst(june_ts, june_ts, 20),
    ]
    assert (
        run_batch(
            make_ci_downloads("p", middle_ts) + make_ci_downloads("p", june_ts, 20)
        )
        == run_batch([])
        == separate_bursts
    )
    assert run_batch(make_ci_downloads("p", gap_ts)) == [
        make_burst(start_ts, june_ts, 41)
    ]
