"""Rename-aware jobs that build the mart by library id and archive retired libraries."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit

from libgauge import schemas
from libgauge.jobs.mart import rebuild_mart
from libgauge.jobs.registry import read_registry
from libgauge.jobs.staging import open_staging
from libgauge.operators.skew import look_up
from libgauge.plans import identity
from libgauge.plans import mart as plans
from libgauge.session import materialize
from libgauge.sources.receipts import ReceiptStore
from libgauge.sources.table import Table, WriteResult

log = logging.getLogger(__name__)

MAX_ID_KEY = "highest id"


@dataclass(frozen=True)
class LibraryMart:
    """A mart with one row per library id, plus its name-to-id mapping. Both are updated in a single commit."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.location, schemas.LIBRARY_MART)

    def ids(self) -> DataFrame:
        """Return the `library_id` for every current and former `name`."""
        return self._ids().latest()

    def load(
        self,
        registry: DataFrame,
        repo_snapshots: DataFrame,
        download_snapshots: DataFrame,
    ) -> WriteResult:
        """Recompute the identity groups, carry over existing ids, and overwrite the mart."""
        id_store = self._ids()
        max_id = self.table.commit().marks.get(MAX_ID_KEY, 0)
        groups = materialize(
            identity.resolve_identity_groups(
                registry, repo_snapshots, download_snapshots
            )
        )
        libraries = materialize(
            identity.assign_group_ids(groups, id_store.latest(), max_id)
        )
        ids, _ = id_store.prepare(
            identity.map_names_to_ids(groups, libraries, id_store.latest())
        )
        max_id = libraries.select(greatest(F.max("library_id"), lit(max_id))).first()[0]
        mart_df = plans.one_row_per_id(
            libraries, ids, repo_snapshots, download_snapshots
        )
        result = self.table.replace(
            mart_df, marks={**id_store.marks, MAX_ID_KEY: max_id}
        )
        log.info("Wrote the mart rows of %d libraries", result.rows)
        return result

    def _ids(self) -> ReceiptStore:
        return ReceiptStore(self.table, "library_ids", schemas.NAME_ID_MAPPING)


def build_mart_by_id(
    spark: SparkSession, registry: str, staging: str, mart: str
) -> WriteResult:
    """Publish a mart with one row per library, keyed by an id that is stable across renames."""
    tables = open_staging(spark, staging)
    snapshots = tables.repo_snapshots.read(), tables.download_snapshots.read()
    return LibraryMart(spark, mart).load(read_registry(spark, registry), *snapshots)


@dataclass(frozen=True)
class ArchiveResult:
    """Counts of the rows that this run kept in and archived from one staging table."""

    kept: int
    archived: int


def _get_archive(table: Table) -> ReceiptStore:
    return ReceiptStore(table, "archive", table.schema)


def read_archived_rows(table: Table) -> DataFrame:
    """Read all rows ever archived from a staging table."""
    return _get_archive(table).all()


def archive_retired_libraries(
    spark: SparkSession, registry: str, staging: str, mart: str
) -> list[ArchiveResult]:
    """Move libraries no longer in the registry from both staging tables to their archives, then rebuild the mart.

    Rows under a registered library's former names are retained. Each row is archived and deleted from staging in
    the same commit, so the job is safe to interrupt and rerun.
    """
    tables = open_staging(spark, staging).snapshot_tables
    groups = identity.resolve_identity_groups(
        read_registry(spark, registry), *(table.read() for table in tables)
    )
    retired_names = materialize(identity.find_retired_names(materialize(groups)))
    results = [_move_to_archive(table, retired_names) for table in tables]
    log.info("Repository snapshots: %s; download snapshots: %s", *results)
    rebuild_mart(spark, staging, mart)
    return results


def _move_to_archive(table: Table, names: DataFrame) -> ArchiveResult:
    base_commit = table.commit()
    archive = _get_archive(table)
    _, archived_count = archive.prepare(
        look_up(table.read(commit=base_commit), names, ["name"], "left_semi")
    )
    if not archived_count:
        return ArchiveResult(table.read(commit=base_commit).count(), 0)
    result = table.rewrite(
        lambda df: look_up(df, names, ["name"], "left_anti"), archive.marks, base_commit
    )
    return ArchiveResult(result.rows, archived_count)
