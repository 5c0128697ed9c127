"""Queries for stored download counts and package usage reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from libgauge.functions import dates
from libgauge.jobs import download_snapshots as jobs
from libgauge.plans import download_counts, download_trends
from libgauge.queries.common import AS_OF
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset

WEEKLY_RUNS = 4
BACKFILLED_MONTHS = 18
TOP_PACKAGES = 100


def daily_download_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Build and return the rollup table of downloads per project and day.

    The rollup is far smaller than the raw events and supports any date range. Unregistered projects are included, and
    downloads without a timestamp are grouped under a null day, so a project's rows sum to its all-time count.
    """
    rollup_path = make_scratch_path(spark, "rollup")
    jobs.rebuild_rollup(
        spark, Dataset(spark, folder).location("file_downloads"), rollup_path
    )
    return jobs.rollup_table(spark, rollup_path).read()


def download_rollup_late_merge(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Merge all later loads into a rollup from a week before `as_of` and return the changed daily counts.

    Downloads can arrive months late, so historical counts can still grow. Returns one row per project and day
    affected by the merge, with its count before and after.
    """
    downloads_path = Dataset(spark, folder).location("file_downloads")
    table = jobs.rollup_table(spark, make_scratch_path(spark, "rollup"))
    jobs.update_rollup(
        spark,
        downloads_path,
        table.location,
        loaded_through=dates.days_before(as_of, 7),
    )
    pre_merge_commit = table.commit()
    written = jobs.update_rollup(spark, downloads_path, table.location)
    previous_counts = table.read(written.folders.__contains__, pre_merge_commit)
    return download_counts.diff_daily_counts(
        previous_counts, table.read_written(written)
    )


def download_stats_incremental(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the snapshots of four weekly incremental runs up to `as_of`, each reading only newly loaded data.

    Each run counts the downloads loaded by the end of its run date. A late-arriving download therefore appears from
    the first run that loads it onward, and earlier snapshots never change.
    """
    data = Dataset(spark, folder)
    work_dir = make_scratch_path(spark, "incremental")
    input_paths = data.location("library_registry"), data.location("file_downloads")
    for weeks_ago in reversed(range(WEEKLY_RUNS)):
        run_date = dates.days_before(as_of, 7 * weeks_ago)
        jobs.snapshot_incrementally(
            spark, *input_paths, f"{work_dir}/ledger", f"{work_dir}/snapshots", run_date
        )
    return jobs.dated_snapshot_table(spark, f"{work_dir}/snapshots").read()


def download_stats_backfill(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill dated download snapshots for the last 18 month ends.

    The download staging table has no dates, so it cannot answer point-in-time queries. These snapshots are recomputed
    from the events, and their all-time count is also cut off at the month end.
    """
    data = Dataset(spark, folder)
    output_path = make_scratch_path(spark, "backfill")
    input_paths = data.location("library_registry"), data.location("file_downloads")
    jobs.backfill_snapshots(
        spark,
        *input_paths,
        output_path,
        dates.month_start(as_of, 1 - BACKFILLED_MONTHS),
        as_of,
    )
    return jobs.dated_snapshot_table(spark, output_path).read()


def download_stats_by_traffic(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count each package's all-time, last-month and last-year downloads by traffic type.

    The types are mirror, CI, unknown and direct, and they sum to the staged counts. Mirror and CI traffic says little
    about how many people use a package.
    """
    data = Dataset(spark, folder)
    return download_counts.count_by_traffic_type(data.downloads, data.registry, as_of)


def rolling_download_windows(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each package's trailing week, month and year download counts for every day of the year to date.

    The time series is gap-filled for charting: any package that was ever downloaded has a row for each day, and its
    windows extend back before the start of the year.
    """
    data = Dataset(spark, folder)
    return download_counts.compute_rolling_windows(
        data.downloads, data.registry, date(as_of.year, 1, 1), as_of
    )


def monthly_download_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank packages by monthly downloads, with market share, previous rank and year-over-year growth.

    Only registered packages are ranked, and ties share a rank. Comparisons are with the previous calendar month and
    the same month a year earlier; they are null if the package had no downloads in that month.
    """
    data = Dataset(spark, folder)
    return download_trends.rank_packages_by_month(data.downloads, data.registry)


def trending_packages(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 100 fastest-growing registered packages over the last four weeks.

    Growth is the ratio to the previous four weeks. Additive smoothing adds 10 downloads to both counts, so that an
    increase from one download to five does not rank first.
    """
    data = Dataset(spark, folder)
    return download_trends.find_trending_packages(
        data.downloads, data.registry, as_of, TOP_PACKAGES
    )


def unregistered_top_packages(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 100 most downloaded projects that are not in the registry.

    These are candidates for registration, ranked by downloads in the last year.
    """
    data = Dataset(spark, folder)
    return download_trends.find_top_unregistered_packages(
        data.downloads, data.registry, as_of, TOP_PACKAGES
    )


def version_adoption(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report the adoption speed and current usage of each release.

    Helps to decide which releases still need support. Returns one row per registered package and version.
    `days_to_majority` is the time from a version's first download to the first day it exceeded half of the package's
    daily downloads.
    """
    data = Dataset(spark, folder)
    return download_trends.version_adoption(data.downloads, data.registry, as_of)


def download_breakdown(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Break down each package's yearly downloads by country, installer, operating system and interpreter version.

    Describes a package's user base. Every download is counted once per dimension, with unknown values grouped under
    null, so the shares within a dimension sum to one.
    """
    data = Dataset(spark, folder)
    return download_trends.count_by_dimension(data.downloads, data.registry, as_of)


def download_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in each package's daily downloads.

    A single spike distorts the trailing counts for up to a year. A spike has at least 20 downloads and over five
    times the daily mean of the previous four weeks; its CI downloads and top country help identify the cause.
    """
    data = Dataset(spark, folder)
    return download_trends.detect_spikes(data.downloads, data.registry)
