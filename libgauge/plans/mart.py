"""Build the wide mart that joins both staging tables, and audit its selection rule.

The standard rule selects each name's latest repository snapshots and its download snapshots with the highest
yearly count. Ties are kept on both sides, so the join fans out. `one_row_per_library` is the deduplicated alternative.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from libgauge import schemas
from libgauge.operators.extremes import (
    deduplicate_by_max,
    max_per_key,
    filter_max_rows,
    filter_not_null,
)
from libgauge.operators.skew import (
    deduplicate_with_counts,
    left_join_many_to_many,
    look_up,
    expand_duplicates_sorted,
)

# Builds mart rows from repository snapshots and download snapshots.
MartRule = Callable[[DataFrame, DataFrame], DataFrame]


def get_latest_repo_rows(repo_snapshots: DataFrame) -> DataFrame:
    """Return each name's latest repository snapshots by collection time, including ties."""
    return filter_max_rows(repo_snapshots, ["name"], "collected_at")


def get_max_download_rows(download_snapshots: DataFrame) -> DataFrame:
    """Return each name's download snapshots with the highest yearly count (not always the latest), including ties."""
    return filter_max_rows(download_snapshots, ["name"], "downloads_last_year")


def mart_rows(repo_snapshots: DataFrame, download_snapshots: DataFrame) -> DataFrame:
    """Build the mart using the standard rule, sorted by name.

    Reruns leave many duplicate rows. To avoid skew, they are collapsed to one row with a count and expanded after
    the join. Otherwise, a name with a thousand duplicates on each side would produce a million rows in one task.
    """
    latest_repos = deduplicate_with_counts(
        get_latest_repo_rows(repo_snapshots), "repo_copies"
    )
    max_downloads = deduplicate_with_counts(
        get_max_download_rows(download_snapshots), "download_copies"
    )
    copies = col("repo_copies") * coalesce("download_copies", lit(1))
    joined = left_join_many_to_many(latest_repos, max_downloads, ["name"]).select(
        *schemas.MART.names, copies.alias("copies")
    )
    return expand_duplicates_sorted(joined, ["name"])


def rebuild_rows_for_names(
    mart: DataFrame,
    names: DataFrame,
    repo_snapshots: DataFrame,
    download_snapshots: DataFrame,
    rule: MartRule,
) -> DataFrame:
    """Return the mart with the rows for `names` rebuilt from all of their own snapshots. `names` must be distinct."""
    affected_snapshots = (
        look_up(df, names, ["name"], "left_semi")
        for df in (repo_snapshots, download_snapshots)
    )
    return look_up(mart, names, ["name"], "left_anti").unionByName(
        rule(*affected_snapshots)
    )


def add_change_type(
    mart: DataFrame, previous_mart: DataFrame, new_snapshots: DataFrame
) -> DataFrame:
    """Mark each mart row as inserted, updated or kept by the merge of `new_snapshots`."""
    name_flags = new_snapshots.select(
        "name", lit(True).alias("is_touched")
    ).unionByName(
        previous_mart.select("name", lit(True).alias("was_present")),
        allowMissingColumns=True,
    )
    was_present = F.max("was_present")
    is_touched = F.max("is_touched")
    change_type = (
        when(was_present.isNull(), "inserted")
        .when(is_touched, "updated")
        .otherwise("kept")
    )
    return look_up(
        mart, name_flags.groupBy("name").agg(change_type.alias("change_type")), ["name"]
    )


def _recency_sort_key() -> Column:
    """Return a latest-first sort key. Download snapshots have no timestamp, but the all-time count never decreases."""
    tie_breakers = ("downloads_last_year", "downloads_last_month", "pypi_name")
    nulls_last_keys = [
        sort_key
        for column in tie_breakers
        for sort_key in (isnull(column), col(column))
    ]
    alltime_downloads = col("total_downloads_alltime")
    # Bitwise NOT reverses the sort order and, unlike negation, cannot overflow.
    return when(
        alltime_downloads.isNotNull(),
        struct(bitwise_not(alltime_downloads), *nulls_last_keys),
    )


def _latest_download_struct() -> Column:
    return min_by(
        struct("pypi_name", *schemas.DOWNLOAD_COUNTS), _recency_sort_key()
    ).alias("newest")


def _get_latest_per_source(
    repo_snapshots: DataFrame, download_snapshots: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    latest_downloads = (
        download_snapshots.groupBy(key)
        .agg(_latest_download_struct())
        .select(key, "newest.*")
    )
    return deduplicate_by_max(repo_snapshots, [key], "collected_at"), latest_downloads


def one_row_per_library(
    repo_snapshots: DataFrame, download_snapshots: DataFrame
) -> DataFrame:
    """Build a mart with one row per name from its latest snapshot in each source, sorted by name."""
    latest_repos, latest_downloads = _get_latest_per_source(
        repo_snapshots, download_snapshots, "name"
    )
    return (
        latest_repos.join(latest_downloads, "name", "left")
        .select(*schemas.MART.names)
        .orderBy("name")
    )


def one_row_per_id(
    libraries: DataFrame,
    ids: DataFrame,
    repo_snapshots: DataFrame,
    download_snapshots: DataFrame,
) -> DataFrame:
    """Build a mart with one row per `library_id` from the latest snapshot in each source across all of its names.

    Snapshots are deduplicated by name first, so that only the latest ones need to be joined to `ids`.
    """
    by_name = _get_latest_per_source(repo_snapshots, download_snapshots, "name")
    latest_repos, latest_downloads = _get_latest_per_source(
        *(df.join(ids, "name") for df in by_name), "library_id"
    )
    joined = latest_repos.join(latest_downloads, "library_id", "left")
    return libraries.join(joined, "library_id").select(*schemas.LIBRARY_MART.names)


def get_current_libraries(
    repo_snapshots: DataFrame, download_snapshots: DataFrame
) -> DataFrame:
    """Return each name's latest repository snapshot with its highest yearly download count, as shown in the mart."""
    yearly_downloads = max_per_key(download_snapshots, ["name"], "downloads_last_year")
    return deduplicate_by_max(repo_snapshots, ["name"], "collected_at").join(
        yearly_downloads, "name", "left"
    )


def audit_fanout(repo_snapshots: DataFrame, download_snapshots: DataFrame) -> DataFrame:
    """Report the names that fan out to multiple mart rows under the standard rule, and which source has the ties."""

    def count_rows_by_name(df: DataFrame, source: str) -> DataFrame:
        by_name = deduplicate_with_counts(df).groupBy("name")
        return by_name.agg(
            F.sum("copies").alias(f"{source}_rows"),
            count("*").alias(f"{source}_distinct"),
        )

    repo_rows = col("repo_rows")
    download_rows = col("download_rows")
    return (
        count_rows_by_name(get_latest_repo_rows(repo_snapshots), "repo")
        .join(
            count_rows_by_name(get_max_download_rows(download_snapshots), "download"),
            "name",
            "left",
        )
        .fillna({"download_rows": 0, "download_distinct": 1})
        .select(
            "name",
            repo_rows,
            download_rows,
            (repo_rows * greatest(download_rows, lit(1))).alias("mart_rows"),
            (col("repo_distinct") * col("download_distinct")).alias(
                "distinct_mart_rows"
            ),
            when(download_rows <= 1, "repo")
            .when(repo_rows == 1, "downloads")
            .otherwise("both")
            .alias("cause"),
        )
        .filter("mart_rows > 1")
    )


def audit_stale_downloads(download_snapshots: DataFrame) -> DataFrame:
    """Report the names for which the standard rule shows a stale peak in yearly downloads instead of the latest count."""
    by_name = filter_not_null(
        download_snapshots, "name", "downloads_last_year"
    ).groupBy("name")
    return (
        by_name.agg(
            F.max("downloads_last_year").alias("shown_last_year"),
            _latest_download_struct(),
        )
        .select(
            "name",
            "shown_last_year",
            col("newest.downloads_last_year").alias("newest_last_year"),
            col("newest.total_downloads_alltime").alias("newest_alltime"),
        )
        .filter("shown_last_year > newest_last_year")
        .withColumn(
            "overstated_by", try_subtract("shown_last_year", "newest_last_year")
        )
    )
