"""Shared defaults and helpers for the built-in queries."""

from datetime import date

from pyspark.sql import SparkSession

from libgauge.jobs.staging import StagingArea, adopt_staging
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset

# Default reporting date. Queries derive all their other dates from the reporting date.
AS_OF = date(2025, 6, 30)


def create_staging_copy(spark: SparkSession, folder: str) -> StagingArea:
    """Create a writable staging area initialized with the dataset's snapshots."""
    data = Dataset(spark, folder)
    snapshot_paths = data.location("github_repo_metrics"), data.location(
        "pypi_download_stats"
    )
    return adopt_staging(spark, *snapshot_paths, make_scratch_path(spark, "staging"))
