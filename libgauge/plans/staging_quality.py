"""Data quality checks on the staging tables before they reach analysts: validation, profiling and coverage."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    last,
    least,
    length,
    lit,
    nullif,
    sequence,
    sort_array,
    struct,
    trunc,
    try_element_at,
    unix_micros,
    when,
)

from libgauge import schemas
from libgauge.functions import dates
from libgauge.functions.text import is_null_or_empty
from libgauge.operators.skew import deduplicate_with_counts
from libgauge.plans.history import SNAPSHOT_KEY, dated
from libgauge.session import create_literal_df, materialize

# The normal duplicate rate is about 1%, so a rate above 5% indicates that a load was rerun.
DUPLICATE_LOAD_THRESHOLD = 0.05


def snapshot_rules() -> dict[str, Column]:
    """Map each validation rule for repository snapshots to a condition that is true when it is violated."""

    def exactly_one_null(left: str, right: str) -> Column:
        return isnull(left) != isnull(right)

    return {
        "no_name": is_null_or_empty("name"),
        "no_time": isnull("collected_at"),
        "negative_count": least(*schemas.REPO_COUNTS) < 0,
        "time_order": col("updated_at") < col("created_at"),
        "month_over_year": col("commits_last_month") > col("commits_last_year"),
        "half_pair": (
            exactly_one_null("total_contributors", "total_commits")
            | exactly_one_null("commits_last_year", "commits_last_month")
        ),
    }


def validate_snapshots(repo_snapshots: DataFrame) -> DataFrame:
    """Deduplicate snapshots, adding a `copies` count and the violated rules as `reasons` (null if valid)."""
    violations = concat_ws(
        ",",
        *(when(is_violated, rule) for rule, is_violated in snapshot_rules().items()),
    )
    return deduplicate_with_counts(repo_snapshots).withColumn(
        "reasons", nullif(violations, lit(""))
    )


def audit_weekly_runs(repo_snapshots: DataFrame) -> DataFrame:
    """Count snapshots, duplicates and libraries per UTC week (starting Monday), with the run status as `verdict`.

    Every week from the first snapshot to the last has a row. Each is compared with `libraries_expected`, the library
    count of the most recent earlier week whose run was not missing. That comparison moves only one row per week to a
    single partition.
    """
    week_start = trunc(dates.to_utc_date("collected_at"), "week")
    weekly_counts = materialize(
        deduplicate_with_counts(dated(repo_snapshots).select(*SNAPSHOT_KEY))
        .groupBy(week_start.alias("week_start"))
        .agg(
            F.sum("copies").alias("snapshots"),
            F.sum(col("copies") - 1).alias("repeats"),
            count_distinct("name").alias("libraries"),
        )
    )
    calendar = explode(
        sequence(F.min("week_start"), F.max("week_start"), expr("INTERVAL 7 DAYS"))
    )
    preceding_window = Window.orderBy("week_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    verdict = (
        when(_is_run_missing(col("libraries"), col("libraries_expected")), "missing")
        .when(
            col("repeats") > DUPLICATE_LOAD_THRESHOLD * col("snapshots"), "loaded_twice"
        )
        .otherwise("ok")
    )
    return (
        weekly_counts.select(calendar.alias("week_start"))
        .join(weekly_counts, "week_start", "left")
        .join(_find_weeks_with_runs(weekly_counts), "week_start", "left")
        .withColumn(
            "libraries_expected",
            last("libraries_expected", ignorenulls=True).over(preceding_window),
        )
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def _is_run_missing(library_count: Column, expected_count: Column) -> Column:
    return 2 * library_count < expected_count


def _find_weeks_with_runs(weekly_counts: DataFrame) -> DataFrame:
    """Return the weeks that had a run, folding in date order because each is compared with the previous run."""

    def append_if_has_run(acc: Column, week: Column) -> Column:
        expected_count = try_element_at(acc, lit(-1))["libraries"]
        return when(_is_run_missing(week["libraries"], expected_count), acc).otherwise(
            array_append(acc, week)
        )

    sorted_weeks = sort_array(collect_list(struct("week_start", "libraries")))
    initial = array().cast("array<struct<week_start: date, libraries: bigint>>")
    return weekly_counts.select(
        inline(aggregate(sorted_weeks, initial, append_if_has_run))
    ).toDF("week_start", "libraries_expected")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, value range and maximum length for each table's columns."""
    cells = _union_by_name(
        [
            unpivoted
            for name, df in tables.items()
            for unpivoted in _unpivot_by_type(name, df)
        ]
    )
    value_counts = deduplicate_with_counts(cells)

    # Add a zero-count row per column so that the columns of empty tables are still reported.
    placeholder_rows = [
        (name, column, 0) for name, df in tables.items() for column in df.columns
    ]
    placeholders = create_literal_df(
        cells.sparkSession,
        placeholder_rows,
        "table_name string, column_name string, copies bigint",
    )

    is_null = isnull("number") & isnull("text")
    count_value = when(col("is_count"), col("number"))
    return (
        _union_by_name([value_counts, placeholders])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(when(is_null, col("copies"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min(count_value).alias("min_value"),
            F.max(count_value).alias("max_value"),
            F.max(length("text")).cast("bigint").alias("max_length"),
        )
    )


def _unpivot_by_type(table_name: str, df: DataFrame) -> list[DataFrame]:
    """Unpivot to one `text` or `number` row per cell. Each returned DataFrame reads only the columns of one type."""
    conversions = [
        (schemas.TEXT, "text", col),
        (schemas.COUNT, "number", col),
        (schemas.INSTANT, "number", unix_micros),
    ]
    return [
        df.select(*(convert(column).alias(column) for column in columns))
        .unpivot([], columns, "column_name", value_column)
        .withColumns(
            {"table_name": lit(table_name), "is_count": lit(data_type == schemas.COUNT)}
        )
        for data_type, value_column, convert in conversions
        if (columns := schemas.get_columns_of_type(df.schema, data_type))
    ]


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def source_coverage(
    registry: DataFrame, repo_snapshots: DataFrame, download_snapshots: DataFrame
) -> DataFrame:
    """Count rows per name in the registry and both staging tables, and derive a coverage `status`."""
    source_rows = _union_by_name(
        [
            registry.select("name", lit(True).alias("registry_entries")),
            repo_snapshots.select(
                "name", lit(True).alias("repo_snapshots"), "collected_at"
            ),
            download_snapshots.select("name", lit(True).alias("download_snapshots")),
        ]
    )
    counts = [
        count(source).alias(source)
        for source in ("registry_entries", "repo_snapshots", "download_snapshots")
    ]
    has_repo = col("repo_snapshots") > 0
    has_downloads = col("download_snapshots") > 0
    status = (
        when(col("registry_entries") == 0, "unregistered")
        .when(has_repo & has_downloads, "complete")
        .when(has_repo, "repo_only")
        .when(has_downloads, "downloads_only")
        .otherwise("no_data")
    )
    return (
        source_rows.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(*counts, F.max("collected_at").alias("last_collected_at"))
        .withColumns({"in_mart": isnotnull("last_collected_at"), "status": status})
    )
