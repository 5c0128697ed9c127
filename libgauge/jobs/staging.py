"""The staging area and maintenance jobs for its append-only tables."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from libgauge import schemas
from libgauge.plans import history, staging_quality
from libgauge.sources.table import ProgressMarkers, Table, partition_by_day

log = logging.getLogger(__name__)


def build_run_markers(run_id: str | None) -> ProgressMarkers | None:
    """Build the commit marker that records a run in a table, making the run's write idempotent."""
    return {f"run {run_id}": 1} if run_id else None


def quarantine_table(spark: SparkSession, location: str) -> Table:
    """Return the table of malformed responses and their raw bodies, partitioned by run date."""
    return Table(
        spark,
        location,
        schemas.QUARANTINED_RESPONSES,
        partition_by_day(col("run_date")),
    )


@dataclass(frozen=True)
class StagingArea:
    """The tables in one staging folder."""

    spark: SparkSession
    folder: str

    @property
    def repo_snapshots(self) -> Table:
        """Append-only table with one row per library and collection run."""
        return Table(
            self.spark, f"{self.folder}/github_repo_metrics", schemas.REPO_SNAPSHOTS
        )

    @property
    def download_snapshots(self) -> Table:
        """Append-only table with one row per package and run. The rows have no timestamp."""
        return Table(
            self.spark, f"{self.folder}/pypi_download_stats", schemas.DOWNLOAD_SNAPSHOTS
        )

    @property
    def snapshot_tables(self) -> tuple[Table, Table]:
        """The repository and download snapshot tables, in that order."""
        return self.repo_snapshots, self.download_snapshots

    @property
    def quarantine(self) -> Table:
        """Table of the responses quarantined during staging."""
        return quarantine_table(self.spark, f"{self.folder}/quarantined_responses")


def open_staging(spark: SparkSession, staging: str) -> StagingArea:
    """Open a staging area for reading. Raise if it has no commits, so a wrong path cannot empty downstream tables."""
    tables = StagingArea(spark, staging)
    if not (
        tables.repo_snapshots.commit().version
        or tables.download_snapshots.commit().version
    ):
        raise FileNotFoundError(f"Nothing has been staged in {staging}")
    return tables


def adopt_staging(
    spark: SparkSession, repo_snapshots: str, download_snapshots: str, staging: str
) -> StagingArea:
    """Initialize a staging area from existing Parquet snapshots. The files are never copied or modified."""
    tables = StagingArea(spark, staging)
    tables.repo_snapshots.adopt(repo_snapshots)
    tables.download_snapshots.adopt(download_snapshots)
    return tables


@dataclass(frozen=True)
class DownsampleResult:
    """Counts of the rows kept and removed by downsampling."""

    kept: int
    removed: int


def thin_repo_snapshots(
    spark: SparkSession, staging: str, keep_from: date
) -> DownsampleResult:
    """Deduplicate repository staging, and downsample snapshots before `keep_from` to one per month."""
    table = open_staging(spark, staging).repo_snapshots
    initial_count = table.read().count()
    retained_count = table.rewrite(lambda df: history.retained(df, keep_from)).rows
    log.info(
        "Kept %d repository snapshots and removed %d",
        retained_count,
        initial_count - retained_count,
    )
    return DownsampleResult(retained_count, initial_count - retained_count)


def validate_repo_snapshots(
    spark: SparkSession, staging: str, clean: str, quarantine: str
) -> dict[str, int]:
    """Split repository staging into a clean table and a quarantine table. Returns the violation count per rule."""
    validated_df = staging_quality.validate_snapshots(
        open_staging(spark, staging).repo_snapshots.read()
    )
    rules = staging_quality.snapshot_rules()
    quarantine_result = Table(spark, quarantine).replace(
        validated_df.filter("reasons IS NOT NULL"), tally=rules
    )
    clean_result = Table(spark, clean).replace(
        validated_df.filter("reasons IS NULL").drop("reasons")
    )
    log.info(
        "%d snapshots are clean, %d quarantined: %s",
        clean_result.rows,
        quarantine_result.rows,
        quarantine_result.tally,
    )
    return dict(quarantine_result.tally)
