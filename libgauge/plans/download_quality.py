"""Data quality checks for the download feed and the counts staged from it."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    dayofweek,
    greatest,
    last_day,
    lit,
    percentile,
    when,
)

from libgauge.functions import dates
from libgauge.functions.text import normalize_package_name
from libgauge.operators.extremes import filter_not_null
from libgauge.operators.skew import skew_join_lookup
from libgauge.plans.download_counts import download_day, package_column
from libgauge.plans.registry import packages

LATE_AFTER_HOURS = 24
BASELINE_WEEKS = 4


def check_feed_health(
    downloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count total, late and null-project rows per day, comparing volume to that weekday's prior four-week median."""
    baseline_start = dates.days_before(start_date, 7 * BASELINE_WEEKS)
    is_late = (
        dates.micros_between("timestamp", "loaded_at")
        > LATE_AFTER_HOURS * dates.MICROS_PER_HOUR
    )
    daily_counts = (
        downloads.filter(dates.is_between_dates("timestamp", baseline_start, end_date))
        .groupBy(download_day())
        .agg(
            count("*").alias("downloads"),
            count_if(col("file.project").isNull()).alias("no_project"),
            count_if(is_late).alias("late_rows"),
        )
    )
    epoch_days = downloads.sparkSession.range(
        dates.epoch_day(baseline_start), dates.epoch_day(end_date) + 1, numPartitions=1
    )
    date_spine = epoch_days.select(
        date_from_unix_date(col("id").cast("int")).alias("download_day")
    )
    weekday_window = Window.partitionBy(dayofweek("download_day")).orderBy(
        "download_day"
    )
    baseline_window = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    return (
        date_spine.join(daily_counts, "download_day", "left")
        .fillna(0)
        .withColumn(
            "usual_downloads", percentile("downloads", 0.5).over(baseline_window)
        )
        .filter(col("download_day") >= start_date)
        .withColumn("low_volume", 2 * col("downloads") < col("usual_downloads"))
    )


def compute_arrival_curve(
    downloads: DataFrame, grace_period_days: int = 62
) -> DataFrame:
    """Compute the cumulative share of each month's downloads by ingestion delay in days.

    Until the feed has run `grace_period_days` past the end of a month, that month is flagged `is_filling`: late
    data may still arrive, so its shares are overstated.
    """
    days_late = greatest(
        datediff(dates.to_utc_date("loaded_at"), dates.to_utc_date("timestamp")), lit(0)
    )
    delay_counts = (
        filter_not_null(downloads, "timestamp")
        .groupBy(
            dates.utc_month_start("timestamp").alias("month_start"),
            days_late.alias("days_late"),
        )
        .agg(count("*").alias("downloads"), F.max("loaded_at").alias("loaded_at"))
    )
    last_load_date = dates.to_utc_date(F.max("loaded_at").over(Window.partitionBy()))
    is_incomplete = (
        datediff(last_load_date, last_day("month_start")) < grace_period_days
    )
    month_window = Window.partitionBy("month_start")
    cumulative_downloads = F.sum("downloads").over(month_window.orderBy("days_late"))
    cumulative_share = cumulative_downloads / F.sum("downloads").over(month_window)
    return delay_counts.withColumns(
        {"share_arrived": cumulative_share, "is_filling": is_incomplete}
    ).drop("loaded_at")


def count_name_variant_downloads(
    downloads: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count each registered package's downloads that exact matching misses because the feed uses a name variant."""
    canonical_name = normalize_package_name("pypi_name").alias("canonical_name")
    exact_counts = (
        filter_not_null(downloads, "file.project")
        .groupBy(package_column())
        .agg(count("*").alias("exact_downloads"))
    )
    canonical_counts = exact_counts.groupBy(canonical_name).agg(
        F.sum("exact_downloads").alias("canonical_downloads"),
        count("*").alias("spellings"),
    )
    registered_counts = (
        packages(registry)
        .join(exact_counts, "pypi_name", "left")
        .fillna(0, ["exact_downloads"])
    )
    return (
        skew_join_lookup(
            registered_counts.select("*", canonical_name),
            canonical_counts,
            ["canonical_name"],
        )
        .select(
            col("pypi_name").alias("pypi_package"),
            "canonical_name",
            "exact_downloads",
            "canonical_downloads",
            (col("canonical_downloads") - col("exact_downloads")).alias(
                "missed_downloads"
            ),
            "spellings",
        )
        .filter("missed_downloads > 0")
    )


def reconcile_snapshots(
    download_snapshots: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Count each staged package's inconsistent snapshots and compare its highest all-time count with a recount."""
    month_count = col("downloads_last_month")
    year_count = col("downloads_last_year")
    is_consistent = (
        (month_count >= 0)
        & (month_count <= year_count)
        & (year_count <= col("total_downloads_alltime"))
    )
    staged = (
        filter_not_null(download_snapshots, "pypi_name")
        .groupBy("pypi_name")
        .agg(
            count("*").alias("snapshots"),
            (count("*") - count_if(is_consistent)).alias("bad_snapshots"),
            F.max("total_downloads_alltime").alias("staged_alltime"),
        )
    )
    recounted = downloads.groupBy(package_column()).agg(count("*").alias("recount"))
    staged_count = col("staged_alltime")
    recount = col("recount")
    status = (
        when(staged_count.isNull(), "unknown")
        .when(staged_count > recount, "overstated")
        .when(staged_count < recount, "behind")
        .otherwise("equal")
    )
    return (
        staged.join(recounted, "pypi_name", "left")
        .fillna(0, ["recount"])
        .withColumn("verdict", status)
    )
