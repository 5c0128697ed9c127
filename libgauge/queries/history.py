"""Queries that track library metrics and attributes over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from libgauge.functions import dates
from libgauge.jobs import mart, repo_snapshots
from libgauge.jobs.staging import thin_repo_snapshots
from libgauge.plans import commits, history
from libgauge.queries.common import AS_OF, create_staging_copy
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset
from libgauge.sources.table import Table

LEADERS_PER_LANGUAGE = 10


def repo_change_feed(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a column-level feed of repository changes since the start of last month.

    Lets mart consumers process changes without diffing full tables. Values are cast to strings, and libraries
    first seen since the cutoff are marked as added.
    """
    return history.build_change_feed(
        Dataset(spark, folder).repo_snapshots, dates.month_start(as_of, -1)
    )


def mart_month_end_history(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return point-in-time metrics for each library at the last twelve month ends.

    The mart only stores current state. Each row holds the library's latest snapshot as of the month end, regardless
    of age, and its package's downloads over the preceding four weeks. Data after the month end is excluded.
    """
    data = Dataset(spark, folder)
    output_path = make_scratch_path(spark, "month-ends")
    inputs = (
        create_staging_copy(spark, folder).folder,
        data.location("library_registry"),
        data.location("file_downloads"),
    )
    mart.write_month_end_history(
        spark, *inputs, output_path, dates.month_start(as_of, -11), as_of
    )
    return mart.month_end_table(spark, output_path).read()


def repo_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 history of each library's owner, repository and language.

    A library's validity intervals have no gaps or overlaps, and the current version has a null `valid_to`.
    Reverting to earlier values starts a new version.
    """
    output_path = make_scratch_path(spark, "attributes")
    mart.write_attribute_history(
        spark, create_staging_copy(spark, folder).folder, output_path
    )
    return Table(spark, output_path).read()


def snapshot_retention(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return deduplicated repository snapshots, downsampled to monthly before the last three months.

    Limits the growth of the append-only staging table. Each library's latest snapshot is retained, as are rows
    with a null name or timestamp, which cannot be grouped by library and month.
    """
    staging = create_staging_copy(spark, folder)
    thin_repo_snapshots(spark, staging.folder, dates.month_start(as_of, -2))
    return staging.repo_snapshots.read()


def snapshot_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill contributor and commit statistics left null by failed API calls.

    A failed call should not look like a drop in activity. Each column is filled with its own last non-null value,
    and `was_filled` flags rows with at least one filled value.
    """
    return history.forward_fill_statistics(Dataset(spark, folder).repo_snapshots)


def snapshot_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in stars, forks, issues and commits between consecutive snapshots.

    Snapshots hold running totals, but trend analysis needs deltas. A delta is null if either value is null, and
    `stars_per_day` normalizes for the interval between snapshots.
    """
    return history.compute_deltas(Dataset(spark, folder).repo_snapshots)


def star_growth_leaders(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten libraries per language by stars gained in the last four calendar months.

    A library must have a star count both before and during the period. Ties are broken by name.
    """
    start_date = dates.month_start(as_of, -3)
    return history.star_growth_leaders(
        Dataset(spark, folder).repo_snapshots, start_date, LEADERS_PER_LANGUAGE
    )


def weekly_commit_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly commits per library after upserting all landed runs into the stored series.

    Each run reports about a year of weekly counts and may revise earlier values. The latest report for each week is
    used. Weeks no longer in the payloads are retained, so the series extends beyond any single response.
    """
    series_path = make_scratch_path(spark, "weekly-commits")
    repo_snapshots.merge_commit_weeks(
        spark, Dataset(spark, folder).location("api_responses"), series_path
    )
    return commits.build_weekly_series(
        repo_snapshots.weekly_commits_table(spark, series_path).read()
    )


def commits_and_downloads_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Join each library's weekly commits with its weekly downloads.

    Used to compare development activity with usage. Downloads cover the same seven days as the commits and are null
    for libraries with no package in the registry.
    """
    data = Dataset(spark, folder)
    weeks = commits.merge_weekly_commits(
        commits.explode_report_weeks(commits.parse_activity_reports(data.responses))
    )
    return commits.join_weekly_downloads(weeks, data.registry, data.downloads)
