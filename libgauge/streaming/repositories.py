"""Streaming jobs over repository data: snapshots from API responses, failure alerts and a live data mart."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, concat_ws, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.staging import quarantine_table
from libgauge.operators.extremes import max_per_key
from libgauge.operators.skew import skew_join_lookup
from libgauge.plans import assembly, collection, failures, live_mart, payloads
from libgauge.plans.history import dated
from libgauge.session import cached, materialize
from libgauge.sources.inputs import read_input
from libgauge.sources.table import (
    PartitionSpec,
    ProgressMarkers,
    Table,
    partition_by_day,
    partition_by_hash,
    partition_by_month,
)
from libgauge.streaming.runner import AVAILABLE_NOW, StreamSource, TriggerConfig

FAILED = "failed_"


@dataclass(frozen=True)
class RepoSnapshotStream:
    """Assembles snapshots from responses whose three parts may arrive separately, late or duplicated.

    Only the parts of pending requests are kept as state between batches.
    """

    spark: SparkSession
    folder: str

    @property
    def snapshots(self) -> Table:
        """One repository snapshot per answered request, with the statistics received so far."""
        partition_spec = partition_by_day(
            dates.to_utc_date("collected_at"), "request_id"
        )
        return Table(
            self.spark,
            f"{self.folder}/snapshots",
            schemas.REQUEST_SNAPSHOTS,
            partition_spec,
        )

    @property
    def quarantine(self) -> Table:
        """Malformed responses with their rejection reasons."""
        return quarantine_table(self.spark, f"{self.folder}/quarantine")

    def start(
        self, responses_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the stream over `responses_path`, or resume from its checkpoint."""

        def parse(df: DataFrame) -> DataFrame:
            return payloads.parse_responses(df).drop("fingerprint", "is_fatal")

        source = StreamSource(self.spark, responses_path, schemas.API_RESPONSES, parse)
        return source.start(self._apply_batch, f"{self.folder}/checkpoint", trigger)

    def _apply_batch(self, parsed_df: DataFrame, marks: ProgressMarkers) -> None:
        with cached(parsed_df):
            self.quarantine.upsert(
                payloads.get_quarantined_responses(parsed_df),
                payloads.RESPONSE_KEY,
                marks,
            )
            updates_df = assembly.build_request_updates(parsed_df)
            pending_table = Table(
                self.spark, f"{self.folder}/waiting", updates_df.schema.toNullable()
            )
            requests_df = assembly.merge_request_updates(
                pending_table.read(), updates_df
            )
            self.snapshots.merge(
                payloads.snapshots(requests_df.filter("is_touched")),
                assembly.add_snapshots,
                marks,
            )
            pending_table.replace(
                assembly.filter_pending_requests(requests_df), marks=marks
            )


def _month_partition(timestamp_col: str) -> Column:
    return partition_by_month(dates.to_utc_date(timestamp_col)).partition


def _streak_partition_spec() -> PartitionSpec:
    """Partition by hash bucket and recovery month (7_2025-06). Open streaks (7_undated) sort after every month."""
    bucket = partition_by_hash(*collection.CALL_KEY).partition
    return PartitionSpec(
        concat_ws("_", bucket, _month_partition("recovered_at")), collection.CALL_KEY
    )


def _attempt_partition_spec() -> PartitionSpec:
    """Partition successful attempts by day (2025-06-30) and failed attempts by month (failed_2025-06)."""
    day = dates.to_utc_date("collected_at").cast("string")
    partition = when(col("status_code") == 200, day).otherwise(
        concat(lit(FAILED), _month_partition("collected_at"))
    )
    return PartitionSpec(partition, collection.CALL_KEY)


@dataclass(frozen=True)
class FailureAlertStream:
    """Raises and resolves alerts for repository endpoints with consecutive failed calls.

    A late response can extend, split or cancel any failure streak, so all attempts are logged, without their bodies.
    Streaks are partitioned by key hash and recovery month, with open streaks stored separately. A batch recomputes
    only the streaks for its keys that had not ended before its earliest date, and reads the log only from that point.
    """

    spark: SparkSession
    folder: str

    @property
    def alerts(self) -> Table:
        """One row per failure streak; `recovered_at` is null while the streak is open."""
        return Table(
            self.spark,
            f"{self.folder}/alerts",
            schemas.FAILURE_ALERTS,
            _streak_partition_spec(),
        )

    def start(
        self, responses_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the stream over `responses_path`, or resume from its checkpoint."""
        source = StreamSource(
            self.spark, responses_path, schemas.API_RESPONSES, collection.attempts
        )
        return source.start(self._apply_batch, f"{self.folder}/checkpoint", trigger)

    def _apply_batch(self, batch_df: DataFrame, marks: ProgressMarkers) -> None:
        attempts_table = Table(
            self.spark,
            f"{self.folder}/attempts",
            schemas.CALL_ATTEMPTS,
            _attempt_partition_spec(),
        )
        streaks_table = Table(
            self.spark,
            f"{self.folder}/streaks",
            schemas.FAILURE_ALERTS,
            _streak_partition_spec(),
        )
        min_date, buckets = batch_df.select(
            dates.to_utc_date(F.min("collected_at")),
            collect_set(partition_by_hash(*collection.CALL_KEY).partition),
        ).first()
        if min_date is None:
            return
        min_month = str(min_date)[:7]

        def is_affected(partition: str) -> bool:
            bucket, _, month = partition.partition("_")
            return bucket in buckets and month >= min_month

        existing_streaks_df = streaks_table.read(is_affected)
        affected_streaks_df = skew_join_lookup(
            existing_streaks_df,
            batch_df.select(*collection.CALL_KEY).distinct(),
            collection.CALL_KEY,
            "left_semi",
        )
        (failure_start_month,) = affected_streaks_df.select(
            least(F.min(_month_partition("started_at")), lit(min_month))
        ).first()
        logged_df = attempts_table.read(
            lambda name: name
            >= (FAILED + failure_start_month if FAILED in name else str(min_date))
        )

        updated_streaks_df = failures.update_failure_streaks(
            existing_streaks_df, logged_df, batch_df, dates.utc_midnight(min_date)
        )
        streaks_table.replace(updated_streaks_df, is_affected, marks)
        attempts_table.append(batch_df, marks)
        self.alerts.replace(
            failures.alerts(streaks_table.read(is_affected)), is_affected, marks
        )


@dataclass(frozen=True)
class MartStream:
    """Maintains a data mart with one row per library. A late-arriving snapshot never overwrites a newer one."""

    spark: SparkSession
    folder: str

    @property
    def mart(self) -> Table:
        """The latest snapshot, yearly downloads and running snapshot count for each library."""
        return Table(
            self.spark,
            f"{self.folder}/mart",
            schemas.LIVE_MART,
            partition_by_hash("name"),
        )

    def start(
        self,
        repo_snapshots_path: str,
        download_snapshots_path: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the stream over `repo_snapshots_path`, or resume from its checkpoint.

        Download snapshots are read once at startup.
        """
        downloads_df = read_input(
            self.spark, download_snapshots_path, schemas.DOWNLOAD_SNAPSHOTS
        )
        yearly_downloads_df = materialize(
            max_per_key(downloads_df, ["name"], "downloads_last_year")
        )

        def apply_batch(snapshots_df: DataFrame, marks: ProgressMarkers) -> None:
            self.mart.merge(
                live_mart.build_library_rows(snapshots_df, yearly_downloads_df),
                live_mart.add_library_rows,
                marks,
            )

        source = StreamSource(
            self.spark, repo_snapshots_path, schemas.REPO_SNAPSHOTS, dated
        )
        return source.start(apply_batch, f"{self.folder}/checkpoint", trigger)
