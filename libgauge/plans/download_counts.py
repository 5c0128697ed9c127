"""Download aggregations: snapshot counts, daily counts and trailing windows.

Every plan scans the events once and pre-aggregates them before the first shuffle, so a hot package with a third of
all downloads costs no more than any other.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    sequence,
    when,
)

from libgauge import schemas
from libgauge.functions import dates
from libgauge.functions.arrays import array_literal
from libgauge.operators.skew import look_up
from libgauge.plans.registry import map_packages_to_names, filter_registered, packages

AddCounts = Callable[[DataFrame, DataFrame], DataFrame]

MAX_PUSHED_PACKAGES = 200
DAY_KEY = ("pypi_name", "download_day")

# The start date of each trailing window, given its end date. The all-time count has no start date.
WINDOW_STARTS = {
    "downloads": lambda as_of: as_of,
    "downloads_last_week": lambda as_of: dates.days_before(as_of, 6),
    "downloads_last_month": dates.month_before,
    "downloads_last_year": dates.year_before,
}


def package_column() -> Column:
    """Return the project of a download, aliased as `pypi_name`."""
    return col("file.project").alias("pypi_name")


def download_day() -> Column:
    """Return the UTC date of a download."""
    return dates.to_utc_date("timestamp").alias("download_day")


def in_last_month(as_of: date) -> Column:
    """Return whether a download falls within the 29 days ending on `as_of`."""
    return dates.is_between_dates("timestamp", dates.month_before(as_of), as_of)


def in_last_year(as_of: date) -> Column:
    """Return whether a download falls between the same date a year earlier and `as_of`, inclusive."""
    return dates.is_between_dates("timestamp", dates.year_before(as_of), as_of)


def snapshot_count_aggregates(as_of: date) -> list[Column]:
    """Return the snapshot aggregates. Downloads with no timestamp or after `as_of` count only toward all-time."""
    return [
        count("*").alias("total_downloads_alltime"),
        count_if(in_last_month(as_of)).alias("downloads_last_month"),
        count_if(in_last_year(as_of)).alias("downloads_last_year"),
    ]


def count_by_package(downloads: DataFrame, as_of: date) -> DataFrame:
    """Count all-time, last-month and last-year downloads per project."""
    return downloads.groupBy(package_column()).agg(*snapshot_count_aggregates(as_of))


def push_down_registry_filter(downloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Push a small registry down as an IN predicate so the scan can skip other projects' data."""
    registry_rows = registry.select("pypi_package").take(MAX_PUSHED_PACKAGES + 1)
    if len(registry_rows) > MAX_PUSHED_PACKAGES:
        return downloads
    return downloads.filter(
        col("file.project").isin(
            [name for (name,) in registry_rows if name is not None]
        )
    )


def get_registered_downloads(downloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the package and timestamp of each download of a registered package."""
    events = push_down_registry_filter(downloads, registry).select(
        package_column(), "timestamp"
    )
    return look_up(events, packages(registry), ["pypi_name"], "left_semi")


def named(
    counts: DataFrame, registry: DataFrame, *leading_cols: Column | str
) -> DataFrame:
    """Join display names onto per-package counts to form snapshot rows. Unregistered packages are dropped."""
    return counts.join(map_packages_to_names(registry), "pypi_name").select(
        *leading_cols, *schemas.DOWNLOAD_SNAPSHOTS.names
    )


def download_snapshots(
    downloads: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Build the rows that one run adds to download staging: one per registered package with any downloads.

    Counting a download costs no more than looking up its project, so all projects are aggregated first and only
    the counts are joined to the registry.
    """
    return named(
        count_by_package(push_down_registry_filter(downloads, registry), as_of),
        registry,
    )


def count_by_traffic_type(
    downloads: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Compute snapshot counts per registered package and traffic type: mirror, CI, unknown client or direct."""
    installer = col("details.installer.name")
    traffic_type = (
        when(installer == "mirror", "mirror")
        .when(col("details.ci"), "ci")
        .when(installer.isNull(), "unknown")
        .otherwise("direct")
    )
    return filter_registered(
        downloads.groupBy(package_column(), traffic_type.alias("traffic")).agg(
            *snapshot_count_aggregates(as_of)
        ),
        registry,
    )


def count_by_day(downloads: DataFrame) -> DataFrame:
    """Count `downloads` per project and UTC day. Downloads with no timestamp are grouped under a null day."""
    with_project = downloads.filter("file.project IS NOT NULL")
    return with_project.groupBy(package_column(), download_day()).agg(
        count("*").alias("downloads")
    )


def add_daily_counts(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two outputs of `count_by_day` by summing their counts."""
    return (
        stored.unionByName(more)
        .groupBy(*DAY_KEY)
        .agg(F.sum("downloads").alias("downloads"))
    )


def compute_missing_counts(
    stored: DataFrame, recounted: DataFrame, add_counts: AddCounts = add_daily_counts
) -> DataFrame:
    """Compute the positive deltas that bring stored daily counts up to a recount. Counts are never decreased."""
    return add_counts(
        stored.withColumn("downloads", -col("downloads")), recounted
    ).filter("downloads > 0")


def diff_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a change record for each daily count that increased between two versions."""
    combined = before.withColumnRenamed("downloads", "before").unionByName(
        after, allowMissingColumns=True
    )
    compared = combined.groupBy(*DAY_KEY).agg(
        coalesce(F.sum("before"), lit(0)).alias("downloads_before"),
        F.sum("downloads").alias("downloads_after"),
    )
    return compared.filter("downloads_after > downloads_before").select(
        *DAY_KEY,
        "downloads_before",
        (col("downloads_after") - col("downloads_before")).alias("downloads_added"),
        "downloads_after",
        when(col("downloads_before") == 0, "inserted")
        .otherwise("updated")
        .alias("change_type"),
    )


def sum_downloads_between(first: date, last: date) -> Column:
    """Return an aggregate that sums daily counts from `first` to `last`, inclusive."""
    return F.sum(
        when(col("download_day").between(first, last), col("downloads")).otherwise(0)
    )


def ledger_entries(stored: DataFrame, more: DataFrame, dated_from: date) -> DataFrame:
    """Merge stored and new daily counts, compacting days before `dated_from` into the null day.

    Those days are outside every trailing window, so like downloads with no timestamp they count only toward all-time.
    """
    recent_day = when(col("download_day") >= dated_from, col("download_day"))
    return add_daily_counts(
        *(df.withColumn("download_day", recent_day) for df in (stored, more))
    )


def roll_up_daily_counts(daily_counts: DataFrame, as_of: date) -> DataFrame:
    """Roll up daily counts to the same result as `count_by_package`."""
    return daily_counts.groupBy("pypi_name").agg(
        F.sum("downloads").alias("total_downloads_alltime"),
        sum_downloads_between(dates.month_before(as_of), as_of).alias(
            "downloads_last_month"
        ),
        sum_downloads_between(dates.year_before(as_of), as_of).alias(
            "downloads_last_year"
        ),
    )


def compute_trailing_counts(
    downloads: DataFrame,
    registry: DataFrame,
    counts: Sequence[str],
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Compute the trailing `counts` of each registered package with downloads at each of the ascending `as_of_dates`.

    Each date is one `step`. A download enters all windows at one step and leaves each window at a later one. A
    running sum of these deltas yields every window at once, at a cost independent of the window lengths.
    """
    step_window = Window.partitionBy("pypi_name").orderBy("step")
    return (
        _compute_window_deltas(downloads, registry, counts, as_of_dates)
        .withColumns(
            {count_col: F.sum(count_col).over(step_window) for count_col in counts}
        )
        .withColumn(
            "next_step", lead("step", default=len(as_of_dates)).over(step_window)
        )
        .withColumn("step", explode(sequence("step", col("next_step") - 1)))
        .select(
            "pypi_name",
            get(array_literal(as_of_dates, "date"), "step").alias("as_of"),
            *counts,
        )
    )


def _compute_window_deltas(
    downloads: DataFrame,
    registry: DataFrame,
    counts: Sequence[str],
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Compute each package's count deltas at the first `step` and wherever downloads enter or leave a window.

    Earlier changes are clamped to the first step, so a download with no timestamp enters and leaves at that step.
    """
    day = dates.to_utc_date("timestamp")
    steps = {
        "enter": dates.count_dates_on_or_before(
            day, [dates.days_after(as_of, 1) for as_of in as_of_dates]
        )
    }
    for count_col, get_window_start in WINDOW_STARTS.items():
        if count_col in counts:
            steps[count_col] = dates.count_dates_on_or_before(
                day, [get_window_start(as_of) for as_of in as_of_dates]
            )

    def sum_deltas(count_col: str) -> Column:
        event, amount = col("event"), col("amount")
        return F.sum(
            when(event == "enter", amount)
            .when(event == count_col, -amount)
            .otherwise(0)
        ).alias(count_col)

    grouped = downloads.groupBy(
        package_column(), *(step.alias(event) for event, step in steps.items())
    )
    return (
        filter_registered(grouped.agg(count("*").alias("amount")), registry)
        .withColumn("first", lit(0))
        .unpivot(["pypi_name", "amount"], ["first", *steps], "event", "step")
        .filter(col("step") < len(as_of_dates))
        .groupBy("pypi_name", "step")
        .agg(*map(sum_deltas, counts))
    )


def compute_rolling_windows(
    downloads: DataFrame, registry: DataFrame, first: date, last: date
) -> DataFrame:
    """Build a gap-free daily series of each registered package's day, week, month and year counts."""
    with_timestamp = downloads.filter("timestamp IS NOT NULL")
    series = compute_trailing_counts(
        with_timestamp, registry, list(WINDOW_STARTS), dates.days_between(first, last)
    )
    return series.withColumnRenamed("as_of", "download_day")


def past_snapshots(
    downloads: DataFrame, registry: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Reconstruct historical download snapshots for the given ascending dates."""
    series = compute_trailing_counts(
        downloads, registry, schemas.DOWNLOAD_COUNTS, as_of_dates
    )
    return named(series.filter("total_downloads_alltime > 0"), registry, "as_of")
