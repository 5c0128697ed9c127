"""Queries for the registry and for identity resolution of its libraries and repositories."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from libgauge.functions import dates
from libgauge.jobs import registry as jobs
from libgauge.jobs.libraries import (
    LibraryMart,
    archive_retired_libraries,
    read_archived_rows,
)
from libgauge.jobs.mart import mart_table
from libgauge.plans import identity, registry
from libgauge.queries.common import AS_OF, create_staging_copy
from libgauge.session import make_scratch_path
from libgauge.sources.inputs import Dataset
from libgauge.sources.table import Table


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the submitted documents into the registry and return it with each library's change type.

    Lets teams register and correct their own libraries. For each name, the latest submitted entry overwrites all
    fields, and nothing is deleted. Invalid documents and entries are quarantined.
    """
    dataset = Dataset(spark, folder)
    work_dir = make_scratch_path(spark, "registry")
    table = jobs.registry_table(spark, f"{work_dir}/registry")
    table.adopt(dataset.location("library_registry"))
    jobs.merge_registry_documents(
        spark,
        dataset.location("registry_files"),
        table.location,
        f"{work_dir}/quarantine",
    )
    return table.read().drop("entry_no")


def registry_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return registry entries with a missing field or a duplicate name, package or repository.

    The registry is edited by hand, and a duplicate value means one entry shadows or double-counts another. Returns
    one row per entry and problem, with the size and last entry of the duplicate group.
    """
    return registry.find_conflicts(Dataset(spark, folder).registry)


def library_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign library ids from staging, then from the registry, and return them with their staged row counts.

    Display names make poor keys. Each surrogate id is assigned once and never changed or reused; ids may have gaps.
    """
    registry_path = Dataset(spark, folder).location("library_registry")
    staging_path = create_staging_copy(spark, folder).folder
    keyed_staging = jobs.key_staging_by_id(
        spark, registry_path, staging_path, make_scratch_path(spark, "keyed")
    )
    first_load_ids_df = keyed_staging.ids.read(
        commit=keyed_staging.ids.commit(version=1)
    )
    rekeyed_dfs = (
        keyed_staging.repo_snapshots.read(),
        keyed_staging.download_snapshots.read(),
    )
    return identity.audit_id_usage(
        keyed_staging.ids.read(), first_load_ids_df, *rekeyed_dfs
    )


def library_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the display names that refer to the same library, based on shared repositories and packages.

    A renamed library starts a new history under its new name. Names are linked transitively through shared
    repositories or packages in the registry or staging. Each connected component is labeled with its minimum name.
    """
    dataset = Dataset(spark, folder)
    return identity.resolve_identity_groups(
        dataset.registry, dataset.repo_snapshots, dataset.download_snapshots
    )


def mart_by_library_id(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the mart keyed by library id after loading prior years' repository snapshots and then all data.

    A renamed library has one row, with the latest values across all its names. `earlier_ids` counts the ids that its
    names had after the first load, and `first_load_id` is the surviving one.
    """
    dataset = Dataset(spark, folder)
    mart = LibraryMart(spark, make_scratch_path(spark, "mart"))
    prior_years_df = dataset.repo_snapshots.filter(
        dates.is_before_date("collected_at", date(as_of.year, 1, 1))
    )
    mart.load(
        dataset.registry.limit(0), prior_years_df, dataset.download_snapshots.limit(0)
    )
    first_load_ids_df = mart.ids()
    mart.load(dataset.registry, dataset.repo_snapshots, dataset.download_snapshots)
    return identity.add_previous_ids(mart.table.read(), mart.ids(), first_load_ids_df)


def retired_library_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive retired libraries and return row counts per staged name in staging, the archives and the mart.

    A library is retired once none of its names is in the registry. Its history is kept but excluded from the mart.
    """
    registry_path = Dataset(spark, folder).location("library_registry")
    staging = create_staging_copy(spark, folder)
    mart = mart_table(spark, make_scratch_path(spark, "mart"))
    archive_retired_libraries(spark, registry_path, staging.folder, mart.location)
    table_dfs = {
        "repo_rows": staging.repo_snapshots.read(),
        "download_rows": staging.download_snapshots.read(),
        "archived_repo_rows": read_archived_rows(staging.repo_snapshots),
        "archived_download_rows": read_archived_rows(staging.download_snapshots),
        "mart_rows": mart.read(),
    }
    names_df = reduce(
        DataFrame.union,
        (df.select("name", lit(name).alias("table")) for name, df in table_dfs.items()),
    )
    count_exprs = (count_if(col("table") == name).alias(name) for name in table_dfs)
    return names_df.groupBy("name").agg(
        F.max(col("table").startswith("archived")).alias("retired"), *count_exprs
    )


def moved_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Write proposed registry corrections from the repository lookups for review, and return them.

    Repositories get renamed or transferred, and the old URL only redirects temporarily. Each entry's redirect chain
    is fully resolved; `already_registered` flags corrections that would merge two entries into one library.
    """
    dataset = Dataset(spark, folder)
    output_path = make_scratch_path(spark, "moves")
    jobs.propose_moves(
        spark,
        dataset.location("library_registry"),
        dataset.location("repo_lookups"),
        output_path,
    )
    return Table(spark, output_path).read()


def fork_families(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's root, with the size and total stars of its fork family.

    Forks split a project's stars. Parent links are followed to the first repository that has no parent or was not
    collected. If the links form a cycle, there is no root and the family columns are null.
    """
    return identity.build_fork_families(Dataset(spark, folder).responses)
