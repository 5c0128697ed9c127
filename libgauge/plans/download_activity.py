"""Download event aggregates that can be merged in any order, as the streaming jobs require."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    explode,
    floor,
    lit,
    next_day,
    trunc,
    unix_seconds,
)

from libgauge.functions import dates
from libgauge.operators.extremes import filter_not_null
from libgauge.plans.download_counts import package_column
from libgauge.plans.registry import filter_registered

WEEKS_PER_WINDOW = 4
LATE_AFTER_HOURS = 168
WINDOW_COUNTS = ("downloads", "late_downloads")

BURST_KEY = ("pypi_name", "country_code")
BURST_MONTH_KEY = (*BURST_KEY, "month")
BURST_GAP_SECONDS = 300
BURST_MIN_DOWNLOADS = 20


def dated_downloads(downloads: DataFrame) -> DataFrame:
    """Select downloads with a project and timestamp, keeping the columns `aggregate_four_week_windows` needs."""
    return filter_not_null(downloads, "timestamp", "file.project").select(
        package_column(), "timestamp", "loaded_at"
    )


def automated_downloads(downloads: DataFrame) -> DataFrame:
    """Select CI downloads with a project and timestamp, keeping the columns `ticks` needs."""
    ci_downloads = filter_not_null(downloads, "timestamp", "file.project").filter(
        "details.ci"
    )
    return ci_downloads.select(package_column(), "country_code", "timestamp")


def is_late() -> Column:
    """Return whether a download was loaded more than a week after its event time."""
    return (
        dates.micros_between("timestamp", "loaded_at")
        > LATE_AFTER_HOURS * dates.MICROS_PER_HOUR
    )


def aggregate_four_week_windows(events: DataFrame, registry: DataFrame) -> DataFrame:
    """Count on-time and late downloads per registered package in sliding four-week windows starting every Sunday."""
    week_start = next_day(date_sub(dates.to_utc_date("timestamp"), 7), "Sunday")
    weekly_counts = events.groupBy("pypi_name", week_start.alias("week_start")).agg(
        count_if(~is_late()).alias("downloads"),
        count_if(is_late()).alias("late_downloads"),
    )
    window_starts = array(
        *(date_sub("week_start", 7 * weeks) for weeks in range(WEEKS_PER_WINDOW))
    )
    return _sum_windows(
        filter_registered(weekly_counts, registry).withColumn(
            "window_start", explode(window_starts)
        )
    )


def add_windows(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two outputs of `aggregate_four_week_windows` by summing their counts."""
    return _sum_windows(stored.unionByName(more))


def _sum_windows(df: DataFrame) -> DataFrame:
    return df.groupBy("pypi_name", "window_start").agg(
        *(F.sum(count_col).alias(count_col) for count_col in WINDOW_COUNTS)
    )


def ticks(events: DataFrame) -> DataFrame:
    """Aggregate downloads into one interval per project, country and tick (a five-minute tumbling window).

    Rows in one tick always belong to the same session, so they are pre-aggregated before the shuffle. This leaves
    fewer than 9,000 rows per key and month, regardless of download volume.
    """
    event_time = col("timestamp")
    return _aggregate_by_tick(
        events.withColumns(
            {"started_at": event_time, "ended_at": event_time, "downloads": lit(1)}
        )
    )


def add_month_column(intervals: DataFrame) -> DataFrame:
    return intervals.withColumn("month", dates.utc_month_start("started_at"))


def find_candidate_bursts(logged_ticks: DataFrame, new_ticks: DataFrame) -> DataFrame:
    """Sessionize each UTC month with a five-minute gap, keeping sessions of burst size or near a month boundary.

    Several batches may have logged the same tick, so logged ticks are re-aggregated first. The `ticks` of a single
    batch are already aggregated.
    """

    def month_at(timestamp_col: str, offset_seconds: int) -> Column:
        return trunc(
            dates.epoch_seconds_to_date(unix_seconds(timestamp_col) + offset_seconds),
            "month",
        )

    near_month_boundary = month_at("started_at", -BURST_GAP_SECONDS) != month_at(
        "ended_at", BURST_GAP_SECONDS
    )
    all_ticks = _aggregate_by_tick(logged_ticks).unionByName(new_ticks)
    sessions = _merge_intervals(add_month_column(all_ticks), BURST_MONTH_KEY).drop(
        "month"
    )
    return sessions.filter(
        (col("downloads") >= BURST_MIN_DOWNLOADS) | near_month_boundary
    )


def bursts(sessions: DataFrame) -> DataFrame:
    """Merge `find_candidate_bursts` sessions across month boundaries and keep those with at least 20 downloads."""
    return _merge_intervals(sessions, BURST_KEY).filter(
        col("downloads") >= BURST_MIN_DOWNLOADS
    )


def _aggregate_by_tick(intervals: DataFrame) -> DataFrame:
    tick = floor(unix_seconds("started_at") / BURST_GAP_SECONDS)
    return _aggregate_sessions(intervals.withColumn("spell", tick), BURST_KEY)


def _aggregate_sessions(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate to one interval per key and session ID (the `spell` column)."""
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    return (
        intervals.groupBy(*keys, "spell")
        .agg(*bounds, F.sum("downloads").alias("downloads"))
        .drop("spell")
    )


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's intervals that overlap or are less than `BURST_GAP_SECONDS` apart."""
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        dates.micros_between(previous_max_end, "started_at")
        >= BURST_GAP_SECONDS * dates.MICROS_PER_SECOND
    )
    flagged = intervals.withColumn("follows_pause", is_new_session)
    return _aggregate_sessions(
        flagged.withColumn("spell", count_if("follows_pause").over(key_window)), keys
    )
