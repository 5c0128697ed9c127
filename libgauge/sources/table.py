"""Parquet tables with atomic, versioned commits.

Spark's `overwrite` mode destroys a table if the write fails partway, and its `append` mode is not idempotent.
Here each write goes to a new directory, and a small commit file, published last, lists the directories that
make up the table. Readers never see a partial write, and existing files are never modified or deleted.

    <location>/data/<write id>/[part=<partition>/]*.parquet
    <location>/_commits/<version>.json
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from libgauge.session import cached
from libgauge.sources.files import FileSystemClient

ProgressMarkers = Mapping[str, int]
WriteMetrics = Mapping[str, Column]
PartitionFilter = Callable[[str], bool]

COMMITS_DIR = "_commits"
UNPARTITIONED = ""
UNDATED = "undated"
NUM_BUCKETS = 16


def every_partition(_: str) -> bool:
    """Match all partitions."""
    return True


def no_partition(_: str) -> bool:
    """Match no partitions."""
    return False


def only(*partitions: str | int | date) -> PartitionFilter:
    """Return a filter matching the given partition names, numbers or dates."""
    names = {str(partition) for partition in partitions}
    return lambda name: name in names


def months_between(start_date: date, end_date: date) -> PartitionFilter:
    """Return a filter matching the monthly partitions from `start_date` to `end_date`, inclusive."""
    return lambda month: f"{start_date:%Y-%m}" <= month <= f"{end_date:%Y-%m}"


def undated_or_before(cutoff_date: date) -> PartitionFilter:
    """Return a filter matching the null-date partition and all months before that of `cutoff_date`."""
    return lambda month: month == UNDATED or month < f"{cutoff_date:%Y-%m}"


class CommitConflictError(RuntimeError):
    """Another writer committed to the table while this write was running."""


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition expression and sort order. Partitions can be read or overwritten independently."""

    partition: Column
    sort_by: Sequence[str] = ()

    def partitions_of(self, df: DataFrame) -> PartitionFilter:
        """Return a filter matching the partitions that the rows of `df` belong to."""
        return only(
            *(name for (name,) in df.select(self.partition).distinct().collect())
        )


def partition_by_hash(*keys: str) -> PartitionSpec:
    """Hash-partition into a fixed number of buckets, so updating a few keys rewrites only part of the table."""
    return PartitionSpec(pmod(xxhash64(*keys), lit(NUM_BUCKETS)).cast("string"), keys)


def partition_by_month(date_col: Column, *sort_by: str) -> PartitionSpec:
    """Partition by calendar month, with names like 2025-06."""
    return PartitionSpec(
        coalesce(substring(date_col.cast("string"), 1, 7), lit(UNDATED)), sort_by
    )


def partition_by_day(date_col: Column, *sort_by: str) -> PartitionSpec:
    """Partition by date, with names like 2025-06-30."""
    return PartitionSpec(coalesce(date_col.cast("string"), lit(UNDATED)), sort_by)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version: its schema, directories per partition and cumulative progress markers."""

    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    def folders_of(
        self, partition_filter: PartitionFilter = every_partition
    ) -> list[str]:
        """Return the data directories of the matching partitions."""
        return [
            folder
            for name, folders in self.folders.items()
            if partition_filter(name)
            for folder in folders
        ]

    def has_reached(self, marks: ProgressMarkers | None) -> bool:
        """Return whether this version already includes the write with these progress markers."""
        return bool(marks) and all(
            name in self.marks and self.marks[name] >= marks[name] for name in marks
        )


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: its row count, output directory per partition and observed metrics."""

    rows: int = 0
    folders: Mapping[str, str] = field(default_factory=dict)
    tally: Mapping[str, int] = field(default_factory=dict)


class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    Every write accepts optional progress markers in `marks`, such as `{"run 2025-06-30": 1}` or `{"batch": batch_id}`.
    They are committed atomically with the data, and a write is skipped if the table has already reached its markers,
    which makes reruns and restarts idempotent. `tally` maps metric names to conditions to count during the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        layout: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.layout = layout
        self._files = FileSystemClient(spark)

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for `version`, defaulting to the latest. Version 0 is the empty table."""
        if version is None:
            latest_file = self._files.last_name(f"{self.location}/{COMMITS_DIR}/*.json")
            version = int(latest_file.removesuffix(".json")) if latest_file else 0
        if version:
            return Commit(
                **json.loads(self._files.read_text(self._commit_file(version)))
            )
        if self._files.exists(f"{self.location}/*.parquet"):
            raise ValueError(
                f"{self.location} holds plain Parquet files; adopt them into a table at a new location"
            )
        return Commit()

    def read(
        self,
        partition_filter: PartitionFilter = every_partition,
        commit: Commit | None = None,
    ) -> DataFrame:
        """Read the matching partitions as of `commit`, defaulting to the latest."""
        commit = commit or self.commit()
        return self._scan(commit, commit.folders_of(partition_filter))

    def read_written(self, write_result: WriteResult) -> DataFrame:
        """Read only the rows produced by the given write."""
        return self._scan(self.commit(), list(write_result.folders.values()))

    def read_appended(self, versions: Sequence[int]) -> DataFrame:
        """Read the rows appended by the given versions, skipping any version that rewrote existing rows."""
        appended_folders = []
        for version in versions:
            previous_folders, current_folders = (
                set(self.commit(v).folders_of()) for v in (version - 1, version)
            )
            if previous_folders <= current_folders:
                appended_folders += sorted(current_folders - previous_folders)
        return self._scan(self.commit(), appended_folders)

    def stream_versions(self, versions_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame with one row per committed `version`."""
        reader = self.spark.readStream.schema("version bigint").option(
            "maxFilesPerTrigger", versions_per_batch
        )
        return reader.json(f"{self.location}/{COMMITS_DIR}/*.json")

    def paths(self, commit: Commit) -> list[str]:
        """Return the absolute paths of the Parquet directories referenced by `commit`."""
        return [
            self._files.qualified(self._path(folder)) for folder in commit.folders_of()
        ]

    def adopt(self, source_path: str) -> None:
        """Create an unpartitioned table as a writable shallow clone of Parquet data. Source files stay unmodified."""
        if not self._files.exists(source_path):
            raise FileNotFoundError(f"Nothing to adopt at {source_path}")
        self._publish(
            Commit(
                1,
                self.schema.jsonValue(),
                {UNPARTITIONED: [self._files.qualified(source_path)]},
            )
        )

    def append(
        self,
        df: DataFrame,
        marks: ProgressMarkers | None = None,
        tally: WriteMetrics | None = None,
    ) -> WriteResult:
        """Append `df`. If it is empty, the progress markers are not committed either, so the write can be retried."""
        return self._write(self.commit(), df, no_partition, marks, tally)

    def replace(
        self,
        df: DataFrame,
        partition_filter: PartitionFilter = every_partition,
        marks: ProgressMarkers | None = None,
        tally: WriteMetrics | None = None,
    ) -> WriteResult:
        """Overwrite the matching partitions (all by default) with `df`. Rows for other partitions are appended."""
        return self._write(self.commit(), df, partition_filter, marks, tally)

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
        base_commit: Commit | None = None,
    ) -> WriteResult:
        """Overwrite the table by applying `transform` to its rows. If given, `base_commit` must still be the latest."""
        base_commit = base_commit or self.commit()
        if base_commit.has_reached(marks):
            return WriteResult()
        return self._write(
            base_commit,
            transform(self.read(commit=base_commit)),
            every_partition,
            marks,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        marks: ProgressMarkers | None = None,
    ) -> WriteResult:
        """Overwrite only the partitions affected by `df` with `merge_fn(existing_df, df)`.

        If the table is empty, `df` is written without calling `merge_fn`, so it must already be in its final form.
        """
        base_commit = self.commit()
        if base_commit.has_reached(marks) or not base_commit.folders:
            return self._write(base_commit, df, no_partition, marks)
        if not self.layout:
            return self._write(
                base_commit,
                merge_fn(self.read(commit=base_commit), df),
                every_partition,
                marks,
            )
        with cached(df):
            partition_filter = self.layout.partitions_of(df)
            return self._write(
                base_commit,
                merge_fn(self.read(partition_filter, base_commit), df),
                partition_filter,
                marks,
            )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], marks: ProgressMarkers | None = None
    ) -> WriteResult:
        """Upsert `df`, keeping one row per key and preferring incoming rows. A key must not change partition."""

        def merge_by_key(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("_is_new", lit(False)).unionByName(
                updates_df.withColumn("_is_new", lit(True))
            )
            return (
                combined_df.groupBy(*keys)
                .agg(max_by(struct(*existing_df.columns), "_is_new").alias("row"))
                .select("row.*")
            )

        return self.merge(df, merge_by_key, marks)

    def mark(self, marks: ProgressMarkers) -> None:
        """Commit progress markers without writing data."""
        base_commit = self.commit()
        if not base_commit.has_reached(marks):
            self._publish(
                Commit(
                    base_commit.version + 1,
                    base_commit.schema,
                    base_commit.folders,
                    {**base_commit.marks, **marks},
                )
            )

    def compact(self) -> None:
        """Compact each multi-directory partition into one directory of large files, without changing its rows."""
        for name in [
            name for name, folders in self.commit().folders.items() if len(folders) > 1
        ]:
            table = Table(
                self.spark,
                self.location,
                layout=None if name == UNPARTITIONED else PartitionSpec(lit(name)),
            )
            base_commit = table.commit()
            table._write(
                base_commit, table.read(only(name), base_commit), only(name), marks=None
            )

    def write_files(
        self, df: DataFrame, tally: WriteMetrics | None = None
    ) -> WriteResult:
        """Stage `df` in a new directory, invisible to readers until committed. This is the first phase of a write."""
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        metric_exprs = [
            count("*").alias("_rows"),
            *(
                count_if(condition).alias(name)
                for name, condition in (tally or {}).items()
            ),
        ]
        if self.layout:
            rebalanced_df = df.withColumn("part", self.layout.partition).hint(
                "rebalance", "part"
            )
            sorted_df = rebalanced_df.observe(
                observation, *metric_exprs
            ).sortWithinPartitions("part", *self.layout.sort_by)
            sorted_df.write.partitionBy("part").parquet(f"{self.location}/{folder}")
        else:
            df.observe(observation, *metric_exprs).write.parquet(
                f"{self.location}/{folder}"
            )
        metrics = dict(observation.get)
        row_count = metrics.pop("_rows")
        return WriteResult(
            row_count, self._partitions_in(folder) if row_count else {}, metrics
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Folders that none of the newest versions reads: superseded rows and writes that never committed.

        The library never deletes them. Expire them while no job is writing to the table.
        """
        latest_version = self.commit().version
        if not latest_version:
            raise FileNotFoundError(f"No table has been committed at {self.location}")
        if keep_versions < 1:
            raise ValueError("At least the newest version must be kept")
        retained_commits = [
            self.commit(version)
            for version in range(
                max(latest_version - keep_versions, 0) + 1, latest_version + 1
            )
        ]
        referenced_folders = {
            folder for commit in retained_commits for folder in commit.folders_of()
        }
        write_folders = [
            f"data/{write_id}"
            for write_id in self._files.names(f"{self.location}/data/*")
        ]
        all_folders = [
            folder
            for write_folder in write_folders
            for folder in self._partitions_in(write_folder).values()
        ]
        return [
            f"{self.location}/{folder}"
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def _write(
        self,
        base_commit: Commit,
        df: DataFrame,
        overwrite_filter: PartitionFilter,
        marks: ProgressMarkers | None,
        tally: WriteMetrics | None = None,
    ) -> WriteResult:
        if base_commit.has_reached(marks):
            return WriteResult()
        schema = self._schema_at(base_commit) or df.schema.toNullable()
        write_result = self.write_files(df.select(*schema.names).to(schema), tally)
        folders = {
            name: paths
            for name, paths in base_commit.folders.items()
            if not overwrite_filter(name)
        }
        for name, folder in write_result.folders.items():
            folders[name] = [*folders.get(name, []), folder]
        if write_result.rows or overwrite_filter is not no_partition:
            self._publish(
                Commit(
                    base_commit.version + 1,
                    schema.jsonValue(),
                    folders,
                    {**base_commit.marks, **(marks or {})},
                )
            )
        return write_result

    def _publish(self, commit: Commit) -> None:
        try:
            self._files.publish_text(
                self._commit_file(commit.version), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.location} already has a version {commit.version}"
            ) from error

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/{COMMITS_DIR}/{version:012d}.json"

    def _schema_at(self, commit: Commit) -> StructType | None:
        return self.schema or (
            StructType.fromJson(commit.schema) if commit.schema else None
        )

    def _partitions_in(self, folder: str) -> dict[str, str]:
        names = self._files.names(f"{self.location}/{folder}/part=*")
        return {name.removeprefix("part="): f"{folder}/{name}" for name in names} or {
            UNPARTITIONED: folder
        }

    def _scan(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = self._schema_at(commit)
        if schema is None:
            raise FileNotFoundError(f"No table has been committed at {self.location}")
        if not folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self._path, folders))
            .select(*schema.names)
        )

    def _path(self, folder: str) -> str:
        """Resolve a data directory. Table-owned paths are relative so the table can move; adopted ones are absolute."""
        return f"{self.location}/{folder}" if folder.startswith("data/") else folder
