"""Streaming jobs over download events: running counts, four-week windows and automated build bursts."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from libgauge import schemas
from libgauge.functions import dates
from libgauge.jobs.registry import read_registry
from libgauge.operators.skew import look_up
from libgauge.plans import download_activity as activity
from libgauge.plans.download_counts import named, count_by_package
from libgauge.plans.registry import filter_registered
from libgauge.session import cached, materialize
from libgauge.sources.files import FileSystemClient
from libgauge.sources.inputs import stream_input
from libgauge.sources.table import (
    ProgressMarkers,
    Table,
    partition_by_hash,
    partition_by_month,
    only,
)
from libgauge.streaming.runner import AVAILABLE_NOW, StreamSource, TriggerConfig, start


@dataclass(frozen=True)
class DownloadCountStream:
    """Maintains the three download counts for each registered package.

    Spark's state store holds one row per project, so a package registered later starts with its full history. The
    windows are part of that state: a stream is tied to one as-of date, and a different date recounts from scratch.
    """

    spark: SparkSession
    folder: str

    @property
    def counts(self) -> Table:
        """One row per registered package with at least one download, as in download staging."""
        return Table(
            self.spark,
            f"{self.folder}/counts",
            schemas.DOWNLOAD_SNAPSHOTS,
            partition_by_hash("pypi_name"),
        )

    def start(
        self,
        downloads_path: str,
        registry_path: str,
        as_of: date,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the stream over `downloads_path`, or resume from its checkpoint, using the current registry."""
        events_df = stream_input(
            self.spark, downloads_path, schemas.FILE_DOWNLOADS, trigger.files_per_batch
        )
        registry_df = read_registry(self.spark, registry_path)
        checkpoint_path = f"{self.folder}/checkpoint-{as_of}"
        self._follow_registry(registry_df, checkpoint_path)
        return start(
            named(count_by_package(events_df, as_of), registry_df),
            self._store,
            checkpoint_path,
            trigger,
            mode="update",
        )

    def _follow_registry(self, registry_df: DataFrame, checkpoint_path: str) -> None:
        """Sync added, renamed and removed packages first, since batches only contain packages with new downloads."""
        if FileSystemClient(self.spark).exists(f"{checkpoint_path}/commits/[0-9]*"):
            counts_df = self._counts_in_state(checkpoint_path)
        elif self.counts.commit().version:
            counts_df = self.counts.read().drop("name")
        else:
            return
        expected_df = materialize(named(counts_df, registry_df))
        existing_df = self.counts.read()
        if (
            not expected_df.subtract(existing_df)
            .union(existing_df.subtract(expected_df))
            .isEmpty()
        ):
            self.counts.replace(expected_df)

    def _counts_in_state(self, checkpoint_path: str) -> DataFrame:
        """Read counts from the state store. Its three count fields share a name, so a positional cast renames them."""
        counts_col = col("value").cast(
            StructType(
                [schemas.DOWNLOAD_SNAPSHOTS[name] for name in schemas.DOWNLOAD_COUNTS]
            )
        )
        state_df = self.spark.read.format("statestore").load(checkpoint_path)
        return (
            state_df.select("key.*", counts_col)
            .toDF("pypi_name", "counts")
            .select("pypi_name", "counts.*")
        )

    def _store(self, updates_df: DataFrame, _: ProgressMarkers) -> None:
        """Upsert a batch of counts. They are totals rather than deltas, so the write is idempotent."""
        self.counts.upsert(updates_df, ["pypi_name"])


@dataclass(frozen=True)
class FourWeekStream:
    """Counts downloads in sliding windows aligned with the commit weeks, and tracks late events separately."""

    spark: SparkSession
    folder: str

    @property
    def windows(self) -> Table:
        """On-time and late download counts per registered package and window."""
        partition_spec = partition_by_month(
            col("window_start"), "window_start", "pypi_name"
        )
        return Table(
            self.spark,
            f"{self.folder}/windows",
            schemas.DOWNLOAD_WINDOWS,
            partition_spec,
        )

    @property
    def late_rows(self) -> Table:
        """Downloads of registered packages that were ingested more than a week after their event time."""
        return Table(self.spark, f"{self.folder}/late_rows", schemas.LATE_DOWNLOADS)

    def start(
        self,
        downloads_path: str,
        registry_path: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start the stream over `downloads_path`, or resume from its checkpoint."""
        registry_df = read_registry(self.spark, registry_path)

        def apply_batch(events_df: DataFrame, marks: ProgressMarkers) -> None:
            self.late_rows.append(
                filter_registered(events_df.filter(activity.is_late()), registry_df),
                marks,
            )
            self.windows.merge(
                activity.aggregate_four_week_windows(events_df, registry_df),
                activity.add_windows,
                marks,
            )

        source = StreamSource(
            self.spark, downloads_path, schemas.FILE_DOWNLOADS, activity.dated_downloads
        )
        return source.start(apply_batch, f"{self.folder}/checkpoint", trigger)


@dataclass(frozen=True)
class BurstStream:
    """Detects bursts of automated downloads incrementally.

    A late event can turn earlier activity into a burst, so all activity is logged. Each batch appends to the log,
    reads back earlier entries only for its own projects, countries and months, and recomputes only their sessions
    and bursts.
    """

    spark: SparkSession
    folder: str

    @property
    def ticks(self) -> Table:
        """Append-only log of each batch's automated downloads in five-minute intervals."""
        partition_spec = partition_by_month(
            dates.to_utc_date("started_at"), *activity.BURST_KEY
        )
        return Table(
            self.spark, f"{self.folder}/ticks", schemas.BUILD_BURSTS, partition_spec
        )

    @property
    def spells(self) -> Table:
        """Sessions of continuous activity, split at month boundaries, that may be part of a burst."""
        return Table(
            self.spark,
            f"{self.folder}/spells",
            schemas.BUILD_BURSTS,
            partition_by_hash(*activity.BURST_KEY),
        )

    @property
    def bursts(self) -> Table:
        """Sessions that meet the reporting threshold."""
        return Table(
            self.spark,
            f"{self.folder}/bursts",
            schemas.BUILD_BURSTS,
            partition_by_hash(*activity.BURST_KEY),
        )

    def start(
        self, downloads_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start the stream over `downloads_path`, or resume from its checkpoint."""
        source = StreamSource(
            self.spark,
            downloads_path,
            schemas.FILE_DOWNLOADS,
            activity.automated_downloads,
        )
        return source.start(self._apply_batch, f"{self.folder}/checkpoint", trigger)

    def _apply_batch(self, events_df: DataFrame, marks: ProgressMarkers) -> None:
        burst_keys = list(activity.BURST_KEY)
        month_keys = list(activity.BURST_MONTH_KEY)
        with cached(activity.ticks(events_df)) as intervals_df:
            updated_sessions_df = materialize(
                self._log_and_find_spells(intervals_df, marks)
            )

        # Sessions only grow, so a key with no session in a month had none before either and needs no update.
        affected_months_df = (
            activity.add_month_column(updated_sessions_df)
            .select(*month_keys)
            .distinct()
        )
        bucket_filter = self.spells.layout.partitions_of(updated_sessions_df)
        unchanged_sessions_df = look_up(
            activity.add_month_column(self.spells.read(bucket_filter)),
            affected_months_df,
            month_keys,
            "left_anti",
        )
        self.spells.replace(
            unchanged_sessions_df.drop("month").unionByName(updated_sessions_df),
            bucket_filter,
            marks,
        )

        affected_keys_df = updated_sessions_df.select(*burst_keys).distinct()
        affected_sessions_df = look_up(
            self.spells.read(bucket_filter), affected_keys_df, burst_keys, "left_semi"
        )
        unchanged_bursts_df = look_up(
            self.bursts.read(bucket_filter), affected_keys_df, burst_keys, "left_anti"
        )
        self.bursts.replace(
            unchanged_bursts_df.unionByName(activity.bursts(affected_sessions_df)),
            bucket_filter,
            marks,
        )

    def _log_and_find_spells(
        self, intervals_df: DataFrame, marks: ProgressMarkers
    ) -> DataFrame:
        """Log a batch's five-minute intervals and return all sessions for their projects, countries and months."""
        base_commit = self.ticks.commit()
        month_keys = list(activity.BURST_MONTH_KEY)
        if base_commit.has_reached(marks):
            # A batch replayed after a crash is already in the log and must not be double-counted.
            new_df = intervals_df.limit(0)
            month_filter = self.ticks.layout.partitions_of(intervals_df)
        else:
            new_df = intervals_df
            month_filter = only(*self.ticks.append(intervals_df, marks).folders)

        logged_df = self.ticks.read(month_filter, base_commit)
        if base_commit.folders_of(month_filter):
            affected_months_df = (
                activity.add_month_column(intervals_df).select(*month_keys).distinct()
            )
            logged_df = look_up(
                activity.add_month_column(logged_df),
                affected_months_df,
                month_keys,
                "left_semi",
            )
        return activity.find_candidate_bursts(logged_df, new_df)
