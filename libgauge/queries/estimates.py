"""Approximate queries and models. Results are validated against error bounds rather than exact values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from libgauge.functions import dates
from libgauge.models.commit_estimates import estimate_yearly_commits
from libgauge.models.communities import find_communities
from libgauge.models.dormancy import predict_dormancy
from libgauge.models.forecast import forecast_downloads
from libgauge.models.segments import segment_libraries
from libgauge.plans import contributors, estimates
from libgauge.queries.common import AS_OF
from libgauge.sources.inputs import Dataset

FORECAST_WEEKS = 4
NUM_SEGMENTS = 5


def approx_download_stats(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate each registered package's all-time, last-month and last-year downloads from a 10% sample.

    Accurate enough for high-volume packages: the standard error for a true count T is 3 * sqrt(T).
    """
    data = Dataset(spark, folder)
    return estimates.estimate_download_counts(data.downloads, data.registry, as_of)


def approx_heavy_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Find each month's heavy-hitter projects, including unregistered ones.

    A frequent-items sketch avoids keeping a count for every project. All projects with more than 1% of a month's
    downloads are reported, and none with less than 0.5%.
    """
    return estimates.find_heavy_hitters(Dataset(spark, folder).downloads)


def approx_distinct_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct contributors per owner and overall.

    Summing per-library counts would double-count many contributors. These estimates have a standard error below 1%,
    while `appearances` is the exact number of entries in all contributor lists.
    """
    return estimates.estimate_distinct_contributors(Dataset(spark, folder).responses)


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of repository metrics for each language.

    Reports the median, p90 and p99 of stars, forks, open issues and yearly commits. Each library contributes only its
    monthly maximum, and each quantile is an observed value within 0.1% of the true rank.
    """
    return estimates.estimate_metric_quantiles(Dataset(spark, folder).repo_snapshots)


def download_forecast(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Backtest the download forecast against actuals, holding out the four weeks before `as_of`.

    Returns one row per registered package and week. `baseline` is a naive forecast repeating the last observed week.
    """
    data = Dataset(spark, folder)
    first_week = dates.days_before(as_of, 7 * FORECAST_WEEKS)
    return forecast_downloads(data.downloads, data.registry, first_week, FORECAST_WEEKS)


def library_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster libraries into five segments by popularity and activity.

    Uses k-means on stars, forks, contributors and yearly commits. Segment numbers are arbitrary labels.
    """
    return segment_libraries(Dataset(spark, folder).repo_snapshots, NUM_SEGMENTS)


def library_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of libraries that share many contributors with each other and few with the rest.

    Returns one row per library, with its community and how many of its shared contributors mainly work within it.
    """
    return find_communities(
        contributors.extract_memberships(Dataset(spark, folder).responses)
    )


def dormancy_prediction(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Predict each library's probability of having no commits last month, with a cutoff two months before its start.

    Gives early warning of dependencies that are being abandoned. `went_idle` is the observed label, for evaluation.
    """
    return predict_dormancy(
        Dataset(spark, folder).repo_snapshots, dates.month_start(as_of, -3)
    )


def missing_commits_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each library's yearly commits from its other metrics, to impute them when the activity API call fails.

    A library's own commit activity is excluded from its estimate, so the known values can be used to measure accuracy.
    """
    return estimate_yearly_commits(Dataset(spark, folder).repo_snapshots)
