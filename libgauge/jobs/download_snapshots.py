"""Jobs that aggregate download events into staging snapshots, daily rollups and dated snapshots."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.registry import read_registry
from libgauge.jobs.staging import StagingArea, build_run_markers
from libgauge.plans import download_counts as plans
from libgauge.sources.inputs import read_input
from libgauge.sources.receipts import ReceiptStore
from libgauge.sources.table import (
    ProgressMarkers,
    Table,
    WriteResult,
    partition_by_day,
    partition_by_month,
    months_between,
    only,
    undated_or_before,
)

log = logging.getLogger(__name__)

# Watermark of a daily counts table: the latest `loaded_at` it has ingested, in epoch microseconds.
LOADED_THROUGH = "loaded through"
MIN_WATERMARK = -(2**62)
COUNTED_FOR = "counted for day"
# Loads up to this many hours before the watermark are "open" and are recounted on the next incremental run.
LATE_ARRIVAL_HOURS = 48
# Older loads are "closed". Only their row count is stored, which is used to detect late-arriving files.
CLOSED_ROWS = "rows of closed loads"


def read_downloads(spark: SparkSession, location: str) -> DataFrame:
    """Read the download events from `location`."""
    return read_input(spark, location, schemas.FILE_DOWNLOADS)


def stage_download_snapshots(
    spark: SparkSession,
    registry: str,
    downloads: str,
    staging: str,
    as_of: date | None = None,
    run_id: str | None = None,
) -> WriteResult:
    """Append each registered package's download counts to staging, as of a given date (today by default).

    A `run_id` that has already been staged is skipped.
    """
    table = StagingArea(spark, staging).download_snapshots
    markers = build_run_markers(run_id)
    if table.commit().has_reached(markers):
        log.info("Download snapshots of run %s are already staged", run_id)
        return WriteResult()
    registry_df = read_registry(spark, registry)
    events_df = read_downloads(spark, downloads)
    snapshots = plans.download_snapshots(events_df, registry_df, as_of or dates.today())
    result = table.append(snapshots.orderBy("pypi_name"), markers)
    log.info("Staged %d download snapshots", result.rows)
    return result


def rollup_table(spark: SparkSession, location: str) -> Table:
    """Return the table of daily download counts per project, partitioned by month."""
    layout = partition_by_month(col("download_day"), "download_day", "pypi_name")
    return Table(spark, location, schemas.DAILY_DOWNLOADS, layout)


def read_daily_counts(
    spark: SparkSession, rollup: str, first: date, last: date
) -> DataFrame:
    """Read the daily counts from `first` to `last`, inclusive, pruning the partitions of other months."""
    counts_df = rollup_table(spark, rollup).read(months_between(first, last))
    return counts_df.filter(col("download_day").between(first, last))


def rebuild_rollup(spark: SparkSession, downloads: str, rollup: str) -> WriteResult:
    """Rebuild the daily counts from all download events. Incremental updates then resume from the latest load."""
    table = rollup_table(spark, rollup)
    events_df = read_downloads(spark, downloads)
    markers = _checkpoint_open_loads(
        events_df,
        events_df,
        _get_latest_load_time(events_df),
        _open_load_receipts(table),
    )
    result = table.replace(plans.count_by_day(events_df), marks=markers)
    log.info("Wrote %d daily counts", result.rows)
    return result


def _timestamp_literal(micros: int) -> Column:
    return timestamp_micros(lit(micros))


def _get_latest_load_time(downloads: DataFrame) -> int:
    return downloads.select(
        coalesce(unix_micros(F.max("loaded_at")), lit(MIN_WATERMARK))
    ).first()[0]


def _open_load_receipts(table: Table) -> ReceiptStore:
    return ReceiptStore(table, "open_loads", schemas.DAILY_DOWNLOADS)


def _is_open_load(watermark: int) -> Column:
    return col("loaded_at") >= _timestamp_literal(
        watermark - LATE_ARRIVAL_HOURS * dates.MICROS_PER_HOUR
    )


def _count_closed_load_rows(downloads: DataFrame, watermark: int) -> int:
    """Count the rows of closed loads without scanning their data, using the row counts in columnar file metadata."""
    return downloads.count() - downloads.filter(_is_open_load(watermark)).count()


def _checkpoint_open_loads(
    downloads: DataFrame, ingested_df: DataFrame, watermark: int, receipts: ReceiptStore
) -> ProgressMarkers:
    """Checkpoint the counts of open loads so that the next run adds only the delta. Return the markers to commit."""
    receipts.prepare(plans.count_by_day(ingested_df.filter(_is_open_load(watermark))))
    return {
        **receipts.marks,
        LOADED_THROUGH: watermark,
        CLOSED_ROWS: _count_closed_load_rows(downloads, watermark),
    }


def _compute_incremental_counts(
    downloads: DataFrame,
    table: Table,
    cutoff_date: date | None,
    add_counts: plans.AddCounts,
) -> tuple[DataFrame, ProgressMarkers]:
    """Return the table's missing daily counts for loads through `cutoff_date` (or all), and the markers to commit."""
    markers = table.commit().marks
    receipts = _open_load_receipts(table)
    watermark = markers.get(LOADED_THROUGH, MIN_WATERMARK)
    loaded_df = (
        downloads.filter(dates.is_on_or_before_date("loaded_at", cutoff_date))
        if cutoff_date
        else downloads
    )
    open_loads_df = (
        loaded_df
        if watermark == MIN_WATERMARK
        else loaded_df.filter(_is_open_load(watermark))
    )
    is_new = col("loaded_at") > _timestamp_literal(watermark)
    new_watermark = _get_latest_load_time(open_loads_df)
    delta_df = plans.count_by_day(open_loads_df.filter(is_new))
    if new_watermark < watermark:
        return delta_df, {}
    if (
        CLOSED_ROWS in markers
        and (
            num_late := _count_closed_load_rows(downloads, watermark)
            - markers[CLOSED_ROWS]
        )
        > 0
    ):
        log.warning(
            "Recounting all downloads, because %d have landed more than %d hours behind",
            num_late,
            LATE_ARRIVAL_HOURS,
        )
        delta_df = plans.compute_missing_counts(
            table.read(), plans.count_by_day(loaded_df), add_counts
        )
    elif receipts.issued:
        late_delta_df = plans.compute_missing_counts(
            receipts.latest(), plans.count_by_day(open_loads_df.filter(~is_new))
        )
        delta_df = plans.add_daily_counts(delta_df, late_delta_df)
    return delta_df, _checkpoint_open_loads(
        downloads, open_loads_df, new_watermark, receipts
    )


def update_rollup(
    spark: SparkSession, downloads: str, rollup: str, loaded_through: date | None = None
) -> WriteResult:
    """Merge the downloads loaded since the last update into the daily counts, regardless of their event time.

    The update is idempotent and rewrites only the affected monthly partitions. It can run at any time, even during a
    load, and files may arrive in any order. A file more than `LATE_ARRIVAL_HOURS` behind the latest load triggers a
    full recount. Such files are detected from the source row count, so deleting old files can mask them.
    """
    table = rollup_table(spark, rollup)
    delta_df, markers = _compute_incremental_counts(
        read_downloads(spark, downloads), table, loaded_through, plans.add_daily_counts
    )
    result = table.merge(delta_df, plans.add_daily_counts, markers)
    log.info("Rewrote %d months of daily counts", len(result.folders))
    return result


def dated_snapshot_table(spark: SparkSession, location: str) -> Table:
    """Return the table of dated download snapshots, partitioned by `as_of` date."""
    return Table(
        spark,
        location,
        schemas.DATED_DOWNLOAD_SNAPSHOTS,
        partition_by_day(col("as_of"), "pypi_name"),
    )


def ledger_table(spark: SparkSession, location: str) -> Table:
    """Return the state table of download counts used to build incremental snapshots."""
    return Table(
        spark,
        location,
        schemas.DAILY_DOWNLOADS,
        partition_by_month(col("download_day")),
    )


def snapshot_incrementally(
    spark: SparkSession,
    registry: str,
    downloads: str,
    ledger: str,
    snapshots: str,
    as_of: date,
) -> WriteResult:
    """Append a dated snapshot of the data loaded through `as_of`, reading only newly loaded downloads.

    Their daily counts are merged into the `ledger` state table. Months before the one-year window are aggregated into
    one row per project, so the cost of a run does not grow with the history. The ledger covers all projects, so counts
    are immediately available for packages that are registered later.
    """
    state_table = ledger_table(spark, ledger)
    snapshot_table = dated_snapshot_table(spark, snapshots)
    if snapshot_table.commit().has_reached(build_run_markers(str(as_of))):
        return WriteResult()
    if state_table.commit().has_reached({COUNTED_FOR: dates.epoch_day(as_of) + 1}):
        raise ValueError(f"{ledger} already holds loads for a day after {as_of}")

    daily_start = dates.month_start(dates.year_before(as_of))
    add_counts = partial(plans.ledger_entries, dated_from=daily_start)
    old_partitions = undated_or_before(daily_start)
    delta_df, markers = _compute_incremental_counts(
        read_downloads(spark, downloads), state_table, as_of, add_counts
    )
    state_table.replace(
        add_counts(state_table.read(old_partitions), delta_df),
        old_partitions,
        {**markers, COUNTED_FOR: dates.epoch_day(as_of)},
    )

    package_counts_df = plans.roll_up_daily_counts(state_table.read(), as_of)
    snapshots_df = plans.named(
        package_counts_df, read_registry(spark, registry), lit(as_of).alias("as_of")
    )
    result = snapshot_table.append(snapshots_df, build_run_markers(str(as_of)))
    log.info("Wrote %d download snapshots as of %s", result.rows, as_of)
    return result


def backfill_snapshots(
    spark: SparkSession,
    registry: str,
    downloads: str,
    snapshots: str,
    first: date,
    last: date,
) -> WriteResult:
    """Backfill month-end snapshots for the months from `first` to `last`, overwriting only those partitions."""
    month_ends = dates.month_ends(first, last)
    snapshots_df = plans.past_snapshots(
        read_downloads(spark, downloads), read_registry(spark, registry), month_ends
    )
    result = dated_snapshot_table(spark, snapshots).replace(
        snapshots_df, only(*month_ends)
    )
    log.info("Backfilled %d download snapshots", result.rows)
    return result
