"""Historical views and change metrics derived from accumulated repository snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    sequence,
    struct,
    try_subtract,
    when,
)

from libgauge import schemas
from libgauge.functions import dates
from libgauge.operators.extremes import (
    max_struct,
    filter_max_rows,
    top_n_per_key,
    filter_not_null,
)
from libgauge.operators.ordered import (
    Ordering,
    last_non_null,
    lag_struct,
    collapse_consecutive_runs,
    add_window_columns,
)
from libgauge.operators.skew import skew_join_lookup, look_up
from libgauge.plans.download_counts import compute_trailing_counts
from libgauge.plans.registry import map_names_to_packages

ATTRIBUTES = ("github_owner", "github_repository_name", "language")
STATISTICS = (
    "total_contributors",
    "total_commits",
    "commits_last_year",
    "commits_last_month",
)
SNAPSHOT_KEY = ("name", "collected_at")
DELTAS = {
    "stars_change": "stars",
    "forks_change": "forks",
    "open_issues_change": "open_issues",
    "commits_change": "total_commits",
}

# Runs are weekly, so ten days without a snapshot mean that at least one run was missed.
GAP_HOURS = 240


def dated(repo_snapshots: DataFrame) -> DataFrame:
    """Return the snapshots with a non-null `name` and `collected_at`."""
    return filter_not_null(repo_snapshots, *SNAPSHOT_KEY)


def _snapshot_ordering(repo_snapshots: DataFrame) -> Ordering:
    return Ordering(["name"], ["collected_at"], sized_by=dated(repo_snapshots))


def latest_snapshot(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest snapshot as a struct, breaking ties by the greatest values in column order."""
    value_columns = [
        name for name in schemas.REPO_SNAPSHOTS.names if name not in SNAPSHOT_KEY
    ]
    return max_struct(["collected_at", *value_columns], condition)


def build_change_feed(repo_snapshots: DataFrame, since: date) -> DataFrame:
    """Return one row per library and column whose latest value differs from the last one collected before `since`."""
    old_and_new = (
        dated(repo_snapshots)
        .groupBy("name")
        .agg(
            latest_snapshot(dates.is_before_date("collected_at", since)).alias("old"),
            latest_snapshot().alias("new"),
        )
    )
    comparisons = [
        struct(
            lit(column).alias("column_name"),
            col(f"old.{column}").cast("string").alias("old_value"),
            col(f"new.{column}").cast("string").alias("new_value"),
        )
        for column in (*ATTRIBUTES, *schemas.REPO_COUNTS)
    ]
    change_type = when(col("old").isNull(), "added").otherwise("changed")
    return (
        old_and_new.select(
            "name", change_type.alias("change_type"), inline(array(*comparisons))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("name", "column_name", "change_type", "old_value", "new_value")
    )


def month_end_history(
    repo_snapshots: DataFrame,
    registry: DataFrame,
    downloads: DataFrame,
    first: date,
    last: date,
) -> DataFrame:
    """Return each library's state and trailing four-week downloads as of every month end from `first` to `last`."""
    effective_month = greatest(
        dates.utc_month_start("collected_at"), lit(dates.month_start(first))
    )
    monthly_snapshots = (
        dated(repo_snapshots)
        .filter(dates.is_on_or_before_date("collected_at", last))
        .groupBy("name", effective_month.alias("month"))
        .agg(latest_snapshot().alias("snapshot"))
    )
    next_month = lead("month").over(Window.partitionBy("name").orderBy("month"))
    last_valid_month = coalesce(
        add_months(next_month, -1), lit(dates.month_start(last))
    )
    month_end_states = (
        monthly_snapshots.withColumn("holds_until", last_valid_month)
        .join(map_names_to_packages(registry), "name", "left")
        .withColumn(
            "month", explode(sequence("month", "holds_until", expr("INTERVAL 1 MONTH")))
        )
        .select(
            last_day("month").alias("month_end"),
            "name",
            *(
                f"snapshot.{column}"
                for column in ("collected_at", "stars", "forks", "commits_last_month")
            ),
            "pypi_name",
        )
    )

    downloads_in_range = downloads.filter(
        dates.is_between_dates("timestamp", dates.month_before(first), last)
    )
    counts = compute_trailing_counts(
        downloads_in_range,
        registry,
        ["downloads_last_month"],
        dates.month_ends(first, last),
    )
    filled_count = when(
        col("pypi_name").isNotNull(), coalesce("downloads_last_month", lit(0))
    )
    with_counts = skew_join_lookup(
        month_end_states,
        counts.withColumnRenamed("as_of", "month_end"),
        ["pypi_name", "month_end"],
        "left",
    )
    return with_counts.withColumn("downloads_last_month", filled_count)


def attribute_history(repo_snapshots: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each library's owner, repository and language."""
    snapshot_attributes = (
        dated(repo_snapshots)
        .groupBy(*SNAPSHOT_KEY)
        .agg(max_struct(ATTRIBUTES).alias("attributes"))
    )
    return collapse_consecutive_runs(
        snapshot_attributes, _snapshot_ordering(repo_snapshots), "attributes"
    ).select(
        "name",
        col("number").cast("int").alias("version_no"),
        "first.attributes.*",
        col("first.collected_at").alias("valid_from"),
        col("next.collected_at").alias("valid_to"),
        col("length").alias("snapshots"),
    )


def retained(repo_snapshots: DataFrame, keep_from: date) -> DataFrame:
    """Deduplicate snapshots and downsample those before `keep_from` to the latest per library and month."""
    is_old = (
        col("name").isNotNull()
        & col("collected_at").isNotNull()
        & dates.is_before_date("collected_at", keep_from)
    )
    old_snapshots = repo_snapshots.filter(is_old).withColumn(
        "month", dates.utc_month_start("collected_at")
    )
    downsampled = filter_max_rows(
        old_snapshots, ["name", "month"], "collected_at"
    ).drop("month")
    return repo_snapshots.filter(~is_old).unionByName(downsampled).distinct()


def forward_fill_statistics(repo_snapshots: DataFrame) -> DataFrame:
    """Return every snapshot's statistics, forward-filling the nulls left by failed API calls."""
    stats = dated(repo_snapshots).select(*SNAPSHOT_KEY, *STATISTICS)
    has_nulls = greatest(*map(isnull, STATISTICS))
    stats_by_timestamp = stats.groupBy(*SNAPSHOT_KEY).agg(
        F.max(has_nulls).alias("has_gap"),
        *(F.max(column).alias(column) for column in STATISTICS),
    )
    previous_values = {
        f"{column}_before": last_non_null(column) for column in STATISTICS
    }
    with_previous = add_window_columns(
        stats_by_timestamp, _snapshot_ordering(repo_snapshots), **previous_values
    )
    fill_values = with_previous.filter("has_gap").select(
        *SNAPSHOT_KEY, *previous_values
    )
    filled_flags = [
        isnull(column) & isnotnull(f"{column}_before") for column in STATISTICS
    ]
    return look_up(stats, fill_values, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        *(coalesce(column, f"{column}_before").alias(column) for column in STATISTICS),
        greatest(*filled_flags).alias("was_filled"),
    )


def compute_deltas(repo_snapshots: DataFrame) -> DataFrame:
    """Compute the change in stars, forks, issues and commits between consecutive snapshots of each library.

    A delta that overflows 64 bits is null.
    """
    metrics = list(DELTAS.values())
    by_timestamp = (
        dated(repo_snapshots)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*(F.max(metric).alias(metric) for metric in metrics))
    )
    previous = lag_struct("collected_at", *metrics)
    deltas = add_window_columns(
        by_timestamp, _snapshot_ordering(repo_snapshots), previous=previous
    ).select(
        *SNAPSHOT_KEY,
        col("previous.collected_at").alias("previous_at"),
        *(
            try_subtract(metric, f"previous.{metric}").alias(delta_column)
            for delta_column, metric in DELTAS.items()
        ),
    )
    elapsed_days = (
        dates.micros_between("previous_at", "collected_at") / dates.MICROS_PER_DAY
    )
    return deltas.withColumn("stars_per_day", col("stars_change") / elapsed_days)


def find_snapshot_gaps(repo_snapshots: DataFrame) -> DataFrame:
    """Find the gaps in each library's snapshots; `gap_end` is null if the gap is still open.

    A gap is longer than a day, so only the first and last snapshot of each day matter. That limits each window
    partition to one row per day, however often the library is polled.
    """
    by_day = dated(repo_snapshots).groupBy("name", dates.to_utc_date("collected_at"))
    daily_bounds = by_day.agg(
        F.min("collected_at").alias("first_at"),
        F.max("collected_at").alias("gap_start"),
    )
    intervals = daily_bounds.withColumn(
        "gap_end", lead("first_at").over(Window.partitionBy("name").orderBy("first_at"))
    )
    max_collected_at = repo_snapshots.select(F.max("collected_at")).scalar()
    gap_micros = dates.micros_between(
        "gap_start", coalesce("gap_end", max_collected_at)
    )
    return (
        intervals.withColumn("length", gap_micros)
        .filter(col("length") > GAP_HOURS * dates.MICROS_PER_HOUR)
        .select(
            "name",
            "gap_start",
            "gap_end",
            expr(f"length DIV {dates.MICROS_PER_DAY}").alias("gap_days"),
        )
    )


def star_growth_leaders(repo_snapshots: DataFrame, since: date, size: int) -> DataFrame:
    """Return the top `size` libraries per language by stars gained since their last snapshot before `since`."""
    is_before_cutoff = dates.is_before_date("collected_at", since)
    star_gains = (
        filter_not_null(dated(repo_snapshots), "stars")
        .groupBy("name")
        .agg(
            latest_snapshot(is_before_cutoff).alias("start"),
            latest_snapshot(~is_before_cutoff).alias("end"),
        )
        .withColumns(
            {"stars_before": col("start.stars"), "stars_after": col("end.stars")}
        )
        .select("end.language", "name", "stars_before", "stars_after")
        .withColumn("stars_gained", try_subtract("stars_after", "stars_before"))
        .filter("stars_gained IS NOT NULL")
    )
    leaders = top_n_per_key(
        star_gains, ["language"], [desc("stars_gained"), asc("name")], size
    )
    return leaders.select(
        "language", "place", "name", "stars_before", "stars_after", "stars_gained"
    )
