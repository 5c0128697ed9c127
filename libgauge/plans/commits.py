"""Weekly commit time series, merged from the overlapping activity payloads of multiple runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_set,
    date_sub,
    dayofweek,
    explode,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from libgauge.functions import dates
from libgauge.operators.extremes import max_struct, filter_not_null
from libgauge.operators.skew import skew_join_lookup
from libgauge.plans import payloads
from libgauge.plans.download_counts import count_by_day
from libgauge.plans.registry import filter_registered, map_names_to_packages
from libgauge.schemas import COUNT, build_struct
from libgauge.session import materialize_with_metrics

WEEK_KEY = ("name", "week_start")
WEEK_SCHEMA = build_struct(week=COUNT, total=COUNT)


def parse_activity_reports(responses: DataFrame) -> DataFrame:
    """Parse and deduplicate commit activity responses, returning each with a sorted array of valid `weeks`."""

    def parse_week(item: Column) -> Column:
        return struct(
            dates.epoch_seconds_to_date(item["week"]).alias("week_start"),
            item["total"].alias("commits"),
        )

    weeks = transform("items", parse_week)
    valid_weeks = F.filter(
        weeks, lambda week: week["week_start"].isNotNull() & week["commits"].isNotNull()
    )
    # Deduplicate deliveries before each response is exploded into 52 weekly rows.
    return (
        payloads.parse_statistics_arrays(
            filter_not_null(responses, "library_name"), "commit_activity", WEEK_SCHEMA
        )
        .groupBy("request_id", "library_name", "collected_at")
        .agg(any_value(sort_array(valid_weeks)).alias("weeks"))
    )


def explode_report_weeks(reports: DataFrame) -> DataFrame:
    """Explode the output of `parse_activity_reports` into the weekly rows that `merge_weekly_commits` aggregates."""
    is_first_entry_for_week = ~col("week.week_start").eqNullSafe(
        get("weeks", col("position") - 1)["week_start"]
    )
    return reports.select("*", posexplode("weeks").alias("position", "week")).select(
        col("library_name").alias("name"),
        "week.*",
        col("collected_at").alias("reported_at"),
        is_first_entry_for_week.cast("bigint").alias("reports"),
        col("week.commits").alias("least_commits"),
        col("week.commits").alias("most_commits"),
    )


def merge_weekly_commits(weeks: DataFrame) -> DataFrame:
    """Aggregate to one row per library and week, keeping the latest reported count. Supports incremental merging."""
    return (
        weeks.groupBy(*WEEK_KEY)
        .agg(
            max_struct(["reported_at", "commits"]).alias("newest"),
            F.sum("reports").alias("reports"),
            F.min("least_commits").alias("least_commits"),
            F.max("most_commits").alias("most_commits"),
        )
        .select(
            *WEEK_KEY,
            "newest.commits",
            "newest.reported_at",
            "reports",
            "least_commits",
            "most_commits"
        )
    )


def add_weeks(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge the weekly commits from two disjoint sets of requests."""
    return merge_weekly_commits(stored.unionByName(more))


def build_weekly_series(weekly_commits: DataFrame) -> DataFrame:
    """Build the weekly series for downstream consumers. `revised` flags weeks with conflicting reported counts."""
    is_revised = col("least_commits") != col("most_commits")
    return weekly_commits.select(
        *WEEK_KEY, "commits", "reported_at", "reports", is_revised.alias("revised")
    )


def join_weekly_downloads(
    weekly_commits: DataFrame, registry: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Join each library's weekly commits to its package's download count for the same seven days."""
    weeks, week_stats = materialize_with_metrics(
        weekly_commits.select(*WEEK_KEY, "commits").join(
            map_names_to_packages(registry), "name", "left"
        ),
        first_day=F.min(unix_date("week_start")),
        last_day=F.max(unix_date("week_start")),
        weekdays=collect_set(dayofweek("week_start")),
    )
    in_date_range = dates.is_between_epoch_days(
        "timestamp", week_stats["first_day"] or 0, (week_stats["last_day"] or 0) + 6
    )
    daily_downloads = filter_registered(
        count_by_day(downloads.filter(in_date_range)), registry
    )

    # Each day is assigned to one week per distinct week-start weekday; normally that is only Sunday.
    day = col("download_day")
    start_weekdays = lit(list(week_stats["weekdays"])).cast("array<int>")
    week_start = date_sub(day, pmod(dayofweek(day) - col("weekday"), lit(7)))
    weekly_downloads = (
        daily_downloads.withColumn("weekday", explode(start_weekdays))
        .groupBy("pypi_name", week_start.alias("week_start"))
        .agg(F.sum("downloads").alias("downloads"))
    )
    download_count = when(col("pypi_name").isNotNull(), coalesce("downloads", lit(0)))
    return skew_join_lookup(
        weeks, weekly_downloads, ["pypi_name", "week_start"], "left"
    ).withColumn("downloads", download_count)
