"""Helpers for starting streaming queries that commit their micro-batches to tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from libgauge.sources.inputs import is_committed_table, stream_input
from libgauge.sources.table import ProgressMarkers, Table

BatchHandler = Callable[[DataFrame, ProgressMarkers], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size. Without an `interval`, the query processes all available data and stops."""

    interval: str | None = None
    files_per_batch: int = 1_000


AVAILABLE_NOW = TriggerConfig()


def start(
    stream_df: DataFrame,
    apply_batch: BatchHandler,
    checkpoint_path: str,
    trigger: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `apply_batch`, with progress markers for idempotent writes."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        apply_batch(batch_df, {"batch": batch_id})

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger_options).foreachBatch(on_batch).start()


@dataclass(frozen=True)
class StreamSource:
    """The rows that arrive at a location: files that land in a folder, or appends to a committed table.

    `prepare` filters and projects them row by row. It is applied at the source, where it can prune the scan.
    """

    spark: SparkSession
    location: str
    schema: StructType
    prepare: Callable[[DataFrame], DataFrame]

    def start(
        self, apply_batch: BatchHandler, checkpoint_path: str, trigger: TriggerConfig
    ) -> StreamingQuery:
        """Start a query that passes each prepared micro-batch to `apply_batch`."""
        if not is_committed_table(self.spark, self.location):
            stream_df = stream_input(
                self.spark, self.location, self.schema, trigger.files_per_batch
            )
            return start(self.prepare(stream_df), apply_batch, checkpoint_path, trigger)

        # Stream the commit log, because the table directory also contains failed writes and rewritten rows.
        table = Table(self.spark, self.location, self.schema)

        def apply_commits(commits_df: DataFrame, marks: ProgressMarkers) -> None:
            versions = [commit.version for commit in commits_df.collect()]
            apply_batch(self.prepare(table.read_appended(versions)), marks)

        return start(
            table.stream_versions(trigger.files_per_batch),
            apply_commits,
            checkpoint_path,
            trigger,
        )
