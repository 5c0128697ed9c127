"""Queries that run each stream over all available data in a dataset and return its output table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from libgauge.queries.common import AS_OF
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset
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

LIVE_MART_COLUMNS = (
    "name",
    "collected_at",
    "github_owner",
    "github_repository_name",
    "language",
    "stars",
    "forks",
    "open_issues",
    "commits_last_year",
    "downloads_last_year",
    "snapshots_seen",
)


def stream_download_stats(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return all-time, yearly and monthly download counts per registered package.

    The counts stay current between refreshes and match the batch job regardless of event arrival order.
    """
    dataset = Dataset(spark, folder)
    stream = DownloadCountStream(spark, make_scratch_path(spark, "stream"))
    stream.start(
        dataset.location("file_downloads"), dataset.location("library_registry"), as_of
    ).awaitTermination()
    return stream.counts.read()


def stream_four_week_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-time and late download counts per package in sliding four-week windows.

    Windows start every Sunday, aligned with commit weeks. Downloads loaded more than a week after their event time
    are counted separately and written to a side table instead of being dropped.
    """
    dataset = Dataset(spark, folder)
    stream = FourWeekStream(spark, make_scratch_path(spark, "stream"))
    stream.start(
        dataset.location("file_downloads"), dataset.location("library_registry")
    ).awaitTermination()
    return stream.windows.read()


def stream_download_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts of automated downloads that inflate a project's counts.

    A looping CI build appears as 20 or more downloads of a project from one country, with every gap under five minutes.
    A late-arriving event can still extend a burst or merge two bursts.
    """
    stream = BurstStream(spark, make_scratch_path(spark, "stream"))
    stream.start(Dataset(spark, folder).location("file_downloads")).awaitTermination()
    return stream.bursts.read()


def stream_repo_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the repository snapshot for each request.

    A snapshot is available as soon as its repository response lands, and is updated with statistics no matter how
    late they arrive. The values match the batch job.
    """
    stream = RepoSnapshotStream(spark, make_scratch_path(spark, "stream"))
    stream.start(Dataset(spark, folder).location("api_responses")).awaitTermination()
    return stream.snapshots.read()


def stream_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return open and closed alerts for repositories with consecutive failed API calls.

    An alert opens on an endpoint's second consecutive failure and closes on its next success. Responses are ordered
    by event time, so a late arrival can extend, split or retract an alert.
    """
    stream = FailureAlertStream(spark, make_scratch_path(spark, "stream"))
    stream.start(Dataset(spark, folder).location("api_responses")).awaitTermination()
    return stream.alerts.read()


def stream_mart_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live mart, with one row per library.

    Each micro-batch is upserted atomically, and the latest snapshot is kept regardless of arrival order.
    """
    dataset = Dataset(spark, folder)
    stream = MartStream(spark, make_scratch_path(spark, "stream"))
    stream.start(
        dataset.location("github_repo_metrics"), dataset.location("pypi_download_stats")
    ).awaitTermination()
    return stream.mart.read().select(*LIVE_MART_COLUMNS)
