"""Jobs that load registry documents, upsert them into the registry, and assign stable library ids."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from libgauge import schemas
from libgauge.jobs.staging import open_staging
from libgauge.plans import identity, moves
from libgauge.plans import registry as plans
from libgauge.session import cached
from libgauge.sources.inputs import is_plain_path, read_documents, read_input
from libgauge.sources.table import Table, WriteResult

log = logging.getLogger(__name__)


class InvalidRegistryError(ValueError):
    """Raised when a registry document is empty or fails validation."""


def read_registry(spark: SparkSession, location: str) -> DataFrame:
    """Read the registry from a table of entries or a single `.json` document. Raise if the document has any error."""
    if not (is_plain_path(location) and location.endswith(".json")):
        return read_input(spark, location, schemas.REGISTRY)
    document = read_documents(spark, f"documents::{location}")
    if document.isEmpty():
        raise InvalidRegistryError(f"{location}: empty")
    parsed = plans.parse_documents(document)
    if rejected_row := plans.get_rejected_records(parsed).first():
        entry_suffix = (
            ""
            if rejected_row.entry_pos is None
            else f" in entry {rejected_row.entry_pos}"
        )
        raise InvalidRegistryError(f"{location}: {rejected_row.reason}{entry_suffix}")
    entries = plans.get_valid_entries(parsed)
    return entries.select(
        col("entry_pos").cast("bigint").alias("entry_no"), *plans.ENTRY_FIELDS
    )


@contextmanager
def _validate_entries(
    spark: SparkSession, documents: str, quarantine: str
) -> Iterator[DataFrame]:
    """Write invalid documents and entries to the quarantine table, then yield the valid entries."""
    with cached(plans.parse_documents(read_documents(spark, documents))) as parsed:
        quarantine_result = Table(spark, quarantine).replace(
            plans.get_rejected_records(parsed)
        )
        log.info(
            "Quarantined %d registry documents and entries", quarantine_result.rows
        )
        yield plans.get_valid_entries(parsed)


def load_registry_documents(
    spark: SparkSession, documents: str, entries: str, quarantine: str
) -> WriteResult:
    """Validate registry documents and write their entries as a table."""
    with _validate_entries(spark, documents, quarantine) as valid_df:
        result = Table(spark, entries).replace(valid_df.drop("submitted_at"))
    log.info("Loaded %d registry entries", result.rows)
    return result


def registry_table(spark: SparkSession, location: str) -> Table:
    """Return the registry table that documents are merged into. Any job can use its location as the registry input."""
    return Table(spark, location, schemas.MERGED_REGISTRY)


def merge_registry_documents(
    spark: SparkSession, documents: str, registry: str, quarantine: str
) -> WriteResult:
    """Upsert the documents' valid entries into the registry table."""
    with _validate_entries(spark, documents, quarantine) as valid_df:
        result = registry_table(spark, registry).rewrite(
            lambda target_df: plans.upsert_entries(target_df, valid_df)
        )
    log.info("The registry now has %d libraries", result.rows)
    return result


def _assign_ids(table: Table, names: DataFrame) -> None:
    """Assign ids to new names under the next load number. The table is append-only, so existing ids never change."""
    base_commit = table.commit()
    existing_ids = table.read(commit=base_commit)
    load_no = base_commit.marks.get("load", 0) + 1
    max_id = (
        existing_ids.select(F.max("library_id")).first()[0]
        if base_commit.folders
        else 0
    )
    new_ids = identity.assign_new_library_ids(names, existing_ids, max_id).withColumn(
        "load_no", lit(load_no)
    )
    markers = {"load": load_no}
    result = table.append(new_ids, markers)
    table.mark(markers)
    log.info("Load %d gave ids to %d libraries", load_no, result.rows)


@dataclass(frozen=True)
class KeyedStaging:
    """The table of library ids, and both staging tables with `library_id` added."""

    ids: Table
    repo_snapshots: Table
    download_snapshots: Table


def key_staging_by_id(
    spark: SparkSession, registry: str, staging: str, output: str
) -> KeyedStaging:
    """Assign every library a stable id, and write both staging tables to `output` with that id added.

    Each call assigns ids in two loads: first to staged names, then to names that appear only in the registry.
    """
    tables = open_staging(spark, staging)
    repo_df = tables.repo_snapshots.read()
    download_df = tables.download_snapshots.read()
    keyed_tables = KeyedStaging(
        Table(spark, f"{output}/library_ids", schemas.LIBRARY_IDS),
        Table(spark, f"{output}/github_repo_metrics"),
        Table(spark, f"{output}/pypi_download_stats"),
    )
    _assign_ids(
        keyed_tables.ids, repo_df.select("name").union(download_df.select("name"))
    )
    _assign_ids(keyed_tables.ids, read_registry(spark, registry))
    ids = keyed_tables.ids.read()
    keyed_tables.repo_snapshots.replace(identity.join_library_id(repo_df, ids))
    keyed_tables.download_snapshots.replace(identity.join_library_id(download_df, ids))
    return keyed_tables


def propose_moves(
    spark: SparkSession, registry: str, lookups: str, output: str
) -> WriteResult:
    """Write registry corrections suggested by the repository lookups, for review. The registry is not modified."""
    proposals = moves.resolve_repo_redirects(
        read_registry(spark, registry), read_input(spark, lookups, schemas.REPO_LOOKUPS)
    )
    result = Table(spark, output).replace(
        proposals, tally={"moved": col("outcome") == "moved"}
    )
    log.info(
        "%d registry entries need review, of which %d have a new address",
        result.rows,
        result.tally["moved"],
    )
    return result
