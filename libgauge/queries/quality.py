"""Data quality checks for the sources, staging tables and mart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from libgauge.functions import dates
from libgauge.jobs.collection import write_refetch_worklist
from libgauge.jobs.repo_snapshots import quarantine_responses
from libgauge.jobs.staging import quarantine_table, validate_repo_snapshots
from libgauge.plans import (
    collection,
    download_quality,
    history,
    mart,
    payload_details,
    staging_quality,
)
from libgauge.queries.common import AS_OF, create_staging_copy
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset
from libgauge.sources.table import Table

FEED_HEALTH_MONTHS = 30


def response_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return successful responses quarantined for malformed or mistyped payloads.

    HTTP 200 does not guarantee a valid body. The raw text is kept for debugging, along with the first matching
    reason: empty, invalid_json, wrong_shape or wrong_type.
    """
    quarantine_path = make_scratch_path(spark, "quarantine")
    quarantine_responses(
        spark, Dataset(spark, folder).location("api_responses"), quarantine_path
    )
    return quarantine_table(spark, quarantine_path).read().drop("run_date")


def api_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize API responses by run, endpoint and status code.

    Surfaces rate limiting, pending statistics and duplicate deliveries. `deliveries` counts all rows, while
    `responses` counts each call once.
    """
    return collection.build_status_report(Dataset(spark, folder).responses)


def refetch_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the collector's outstanding API calls and the registry entries that no longer resolve.

    Returns one row per registered repository and endpoint that was never called or whose last call failed.
    `next_action` is first_call, retry, or check_registry if the repository has moved or was not found.
    """
    data = Dataset(spark, folder)
    worklist_path = make_scratch_path(spark, "worklist")
    write_refetch_worklist(
        spark,
        data.location("library_registry"),
        data.location("api_responses"),
        worklist_path,
    )
    return Table(spark, worklist_path).read()


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and value types in each run's repository payloads, flagging new combinations.

    Missing counts are staged as 0, so a key renamed by the API would otherwise go undetected.
    """
    return collection.detect_schema_drift(Dataset(spark, folder).responses)


def repo_snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of valid and quarantined repository snapshots, with any rule violations.

    Identical rows are deduplicated and counted in `copies`. The rules check for a missing name or timestamp,
    negative counts, inconsistent timestamps or counts, and paired statistics where only one value is present.
    """
    base_path = make_scratch_path(spark, "validation")
    clean = Table(spark, f"{base_path}/clean")
    quarantine = Table(spark, f"{base_path}/quarantine")
    validate_repo_snapshots(
        spark,
        create_staging_copy(spark, folder).folder,
        clean.location,
        quarantine.location,
    )
    return clean.read().unionByName(quarantine.read(), allowMissingColumns=True)


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each library's weekly snapshots.

    A gap is more than ten days without a snapshot. It is open-ended if the library is stale relative to the
    latest snapshot in the whole table.
    """
    return history.find_snapshot_gaps(Dataset(spark, folder).repo_snapshots)


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of both staging tables.

    Provides a sanity check before downstream use: null counts, exact distinct counts, the min and max of count
    columns, and the max length of string columns.
    """
    data = Dataset(spark, folder)
    tables = {
        "github_repo_metrics": data.repo_snapshots,
        "pypi_download_stats": data.download_snapshots,
    }
    return staging_quality.profile_columns(tables)


def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which libraries are missing from a source or are no longer registered.

    Returns one row per name in the registry or staging, with row counts per source and whether it is in the mart.
    """
    data = Dataset(spark, folder)
    return staging_quality.source_coverage(
        data.registry, data.repo_snapshots, data.download_snapshots
    )


def mart_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries with multiple mart rows and identify the cause of the join fan-out.

    Tied rows fan out in the standard mart, so sums overcount these libraries. `cause` identifies the staging
    table with the ties, and `distinct_mart_rows` is the row count that would remain after deduplication.
    """
    data = Dataset(spark, folder)
    return mart.audit_fanout(data.repo_snapshots, data.download_snapshots)


def mart_stale_download_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries whose download count in the mart is a stale peak.

    The mart selects the highest yearly count, so a library with declining downloads keeps its peak value. This
    compares that value with the latest snapshot, identified by the highest all-time count.
    """
    return mart.audit_stale_downloads(Dataset(spark, folder).download_snapshots)


def download_stats_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check staged download counts for consistency and reconcile them against a recount of raw events.

    Returns one row per staged package. A valid snapshot has month <= year <= all-time and no null or negative counts.
    A count above the recount is flagged as overstated, since later downloads cannot explain the difference.
    """
    data = Dataset(spark, folder)
    return download_quality.reconcile_snapshots(data.download_snapshots, data.downloads)


def package_spelling_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count downloads that exact matching misses because of package name variants.

    Names are equivalent if they differ only in surrounding spaces, ASCII case, and the separators `-`, `_` and `.`.
    """
    data = Dataset(spark, folder)
    return download_quality.count_name_variant_downloads(data.downloads, data.registry)


def download_feed_health(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Report daily outages, late-arriving rows and null projects in the download feed for the last thirty months.

    A missing day silently lowers every count. A day is flagged as low volume if it is below half the median for the
    same weekday over the previous four weeks. A row is late if it is loaded more than 24 hours after the event.
    """
    start_date = dates.month_start(as_of, 1 - FEED_HEALTH_MONTHS)
    return download_quality.check_feed_health(
        Dataset(spark, folder).downloads, start_date, as_of
    )


def download_arrival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative share of each month's downloads by ingestion lag in days.

    Shows how long to wait before a daily count is stable enough to report, and whether feed latency is increasing.
    Months that can still receive late-arriving rows are flagged because their shares are overstated.
    """
    return download_quality.compute_arrival_curve(Dataset(spark, folder).downloads)


def staging_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each week of repository staging for missing runs and duplicate loads.

    A run is missing if its week has fewer than half the libraries of the last week with a run. It is a duplicate load
    if over 5% of the week's rows are duplicates by name and timestamp. Rows with a null name or timestamp are excluded.
    """
    return staging_quality.audit_weekly_runs(Dataset(spark, folder).repo_snapshots)


def commit_window_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find libraries whose monthly or yearly commit counts cover the wrong time window.

    Snapshots sum the last four elements of an activity payload for the month and all elements for the year. This is
    incorrect if the payload is sorted newest first or spans more than 52 weeks. Each library is checked using its
    latest payload in which every element has a week and a total.
    """
    return payload_details.commit_window_audit(Dataset(spark, folder).responses)
