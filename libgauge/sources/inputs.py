"""Read inputs with their declared schemas, as batches or streams.

A location is a Parquet path, the directory of a committed `Table`, or `<format>::<path_or_table>` for any other source
Spark can read: `json::/landing/responses`, `table::analytics.downloads`, or `jdbc::public.downloads`.
"""

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from libgauge import schemas
from libgauge.sources.files import FileSystemClient
from libgauge.sources.table import COMMITS_DIR, Table

CATALOG = "table"
FILE_FORMATS = ("parquet", "orc", "json", "csv")
OPTION_SETTING_PREFIX = "spark.libgauge.option"

# Fail on malformed records instead of parsing them as rows of nulls.
FILE_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC", "header": "true"}


class MissingInputError(FileNotFoundError):
    """Raised when an input location does not exist."""


def split_location(location: str) -> tuple[str, str]:
    """Split a location into its format and its path or table name."""
    source_format, separator, path_or_table = location.partition("::")
    return (
        (source_format, path_or_table)
        if separator and source_format.isidentifier()
        else ("parquet", location)
    )


def is_plain_path(location: str) -> bool:
    """Return whether the location has no format prefix."""
    return split_location(location)[1] == location


def require_path(spark: SparkSession, path: str) -> None:
    """Fail fast with MissingInputError if the path does not exist."""
    if not FileSystemClient(spark).exists(path):
        raise MissingInputError(f"Input not found: {path}")


def get_format_options(
    spark: SparkSession, source_format: str, path_or_table: str
) -> dict[str, str]:
    """Return reader or writer options, including any set through `spark.libgauge.option.<format>.<option>`.

    These settings supply the URL and credentials for warehouse connectors. Connectors expect the table name
    either as the path or as `dbtable`, so both are provided.
    """
    if source_format == "parquet":
        return {}
    prefix = f"{OPTION_SETTING_PREFIX}.{source_format}."
    overrides = {
        key.removeprefix(prefix): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(prefix)
    }
    return (
        FILE_OPTIONS if source_format in FILE_FORMATS else {"dbtable": path_or_table}
    ) | overrides


def is_committed_table(spark: SparkSession, location: str) -> bool:
    """Return whether the location is the directory of a `Table` with a commit log."""
    return is_plain_path(location) and FileSystemClient(spark).exists(
        f"{location}/{COMMITS_DIR}"
    )


def read_input(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a location into a DataFrame that conforms to the given schema."""
    if is_committed_table(spark, location):
        return Table(spark, location, schema).read()
    source_format, path_or_table = split_location(location)
    if source_format == CATALOG:
        return spark.table(path_or_table).select(*schema.names).to(schema)
    reader = spark.read.format(source_format).options(
        **get_format_options(spark, source_format, path_or_table)
    )
    if source_format not in FILE_FORMATS:
        return reader.load(path_or_table).select(*schema.names).to(schema)
    require_path(spark, path_or_table)
    return reader.schema(schema).load(path_or_table).select(*schema.names)


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read registry submissions from a table, or from `documents::<path>` with one submission per JSON file.

    For files, `submitted_at` is the modification time and `file_id` is a hash of the path.
    """
    source_format, path = split_location(location)
    if source_format != "documents":
        return read_input(spark, location, schemas.REGISTRY_SUBMISSIONS)
    require_path(spark, path)
    files_df = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files_df.select(
        xxhash64("_metadata.file_path").alias("file_id"),
        col("_metadata.file_modification_time").alias("submitted_at"),
        col("value").alias("body"),
    )


def stream_input(
    spark: SparkSession, location: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving files at a location as a streaming DataFrame."""
    if is_committed_table(spark, location):
        raise ValueError(
            f"{location} is a committed table, but this stream needs a folder in which files land"
        )
    source_format, path = split_location(location)
    require_path(spark, path)
    if FileSystemClient(spark).is_file(path):
        # The streaming file source accepts a directory or a glob pattern, but not a single file path.
        directory, filename = posixpath.split(path)
        path = posixpath.join(directory, "{" + filename + "}")
    reader = spark.readStream.format(source_format).options(
        **get_format_options(spark, source_format, path)
    )
    return reader.schema(schema).load(path, maxFilesPerTrigger=files_per_batch)


@dataclass(frozen=True)
class Dataset:
    """A directory of source tables, each stored as `<table>.parquet`."""

    spark: SparkSession
    folder: str

    def location(self, table_name: str) -> str:
        """Return the path of a source table."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_input(self.spark, self.location(table_name), schema)

    @property
    def registry(self) -> DataFrame:
        """The tracked libraries, each with its repository and package."""
        return self._read("library_registry", schemas.REGISTRY)

    @property
    def submissions(self) -> DataFrame:
        """Registry documents that have been submitted but not yet merged."""
        return self._read("registry_files", schemas.REGISTRY_SUBMISSIONS)

    @property
    def responses(self) -> DataFrame:
        """Raw repository API responses that have not yet been staged."""
        return self._read("api_responses", schemas.API_RESPONSES)

    @property
    def downloads(self) -> DataFrame:
        """Download events for all projects, one row per download."""
        return self._read("file_downloads", schemas.FILE_DOWNLOADS)

    @property
    def repo_snapshots(self) -> DataFrame:
        """Repository snapshots from previous runs."""
        return self._read("github_repo_metrics", schemas.REPO_SNAPSHOTS)

    @property
    def download_snapshots(self) -> DataFrame:
        """Download snapshots from previous runs."""
        return self._read("pypi_download_stats", schemas.DOWNLOAD_SNAPSHOTS)

    @property
    def lookups(self) -> DataFrame:
        """Raw API responses from the lookups that validate repository addresses."""
        return self._read("repo_lookups", schemas.REPO_LOOKUPS)
