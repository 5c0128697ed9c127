"""Package download trends: rankings, growth, version adoption, dimension breakdowns and spikes.

Events are aggregated first, so a window partition holds at most one package's days or months, or its releases on a
single day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from libgauge.functions import dates
from libgauge.functions.text import extract_minor_version
from libgauge.operators.extremes import top, filter_not_null
from libgauge.operators.skew import skew_join_lookup, add_group_aggregates
from libgauge.plans.download_counts import (
    DAY_KEY,
    download_day,
    sum_downloads_between,
    in_last_month,
    in_last_year,
    package_column,
)
from libgauge.plans.registry import map_packages_to_names, filter_registered, packages
from libgauge.session import materialize

TREND_DAYS = 28
GROWTH_DAMPING = 10
SPIKE_MIN_DOWNLOADS = 20
SPIKE_FACTOR = 5


def _download_count() -> Column:
    return F.count("*").alias("downloads")


def rank_packages_by_month(downloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each registered package's downloads, market share, rank and year-on-year ratio per calendar month.

    Ranks are computed over a month's distinct counts rather than its packages: N downloads yield at most
    sqrt(2N) distinct counts, regardless of the number of packages.
    """
    month_start = dates.utc_month_start("timestamp").alias("month_start")
    by_month = filter_not_null(downloads, "timestamp").groupBy(
        month_start, package_column()
    )
    monthly_counts = materialize(
        filter_registered(by_month.agg(_download_count()), registry)
    )

    month_window = Window.partitionBy("month_start")
    preceding_window = month_window.orderBy(desc("downloads")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = monthly_counts.groupBy("month_start", "downloads").agg(
        F.count("*").alias("packages")
    )
    ranks = histogram.select(
        "month_start",
        "downloads",
        (
            col("downloads")
            / F.sum(col("downloads") * col("packages")).over(month_window)
        ).alias("download_share"),
        (coalesce(F.sum("packages").over(preceding_window), lit(0)) + 1).alias(
            "download_rank"
        ),
    )

    def lag_months(column: str, months: int) -> Column:
        package_window = Window.partitionBy("pypi_name").orderBy(
            dates.month_index("month_start")
        )
        return F.max(column).over(package_window.rangeBetween(-months, -months))

    return skew_join_lookup(monthly_counts, ranks, ["month_start", "downloads"]).select(
        "month_start",
        "pypi_name",
        "downloads",
        "download_share",
        "download_rank",
        lag_months("download_rank", 1).alias("previous_rank"),
        (col("downloads") / lag_months("downloads", 12)).alias("yearly_ratio"),
    )


def find_trending_packages(
    downloads: DataFrame, registry: DataFrame, as_of: date, limit: int
) -> DataFrame:
    """Return the top registered packages by growth over the previous four-week period, smoothed for low counts."""
    is_recent = dates.is_on_or_after_date(
        "timestamp", dates.days_before(as_of, TREND_DAYS - 1)
    )
    counts = (
        downloads.filter(
            dates.is_between_dates(
                "timestamp", dates.days_before(as_of, 2 * TREND_DAYS - 1), as_of
            )
        )
        .groupBy(package_column())
        .agg(
            count_if(is_recent).alias("recent_downloads"),
            count_if(~is_recent).alias("earlier_downloads"),
        )
        .filter("recent_downloads > 0")
    )
    growth = (col("recent_downloads") + GROWTH_DAMPING) / (
        col("earlier_downloads") + GROWTH_DAMPING
    )
    scored = counts.join(map_packages_to_names(registry), "pypi_name").withColumn(
        "growth", growth
    )
    ranked = top(
        scored, [desc("growth"), desc("recent_downloads"), asc("pypi_name")], limit
    )
    return ranked.select(
        "place", "pypi_name", "name", "recent_downloads", "earlier_downloads", "growth"
    )


def find_top_unregistered_packages(
    downloads: DataFrame, registry: DataFrame, as_of: date, limit: int
) -> DataFrame:
    """Return the unregistered projects with the most downloads in the last year."""
    counts = (
        filter_not_null(downloads, "file.project")
        .filter(in_last_year(as_of))
        .groupBy(package_column())
        .agg(
            F.count("*").alias("downloads_last_year"),
            count_if(in_last_month(as_of)).alias("downloads_last_month"),
        )
    )
    unregistered = counts.join(packages(registry), "pypi_name", "left_anti")
    ranked = top(unregistered, [desc("downloads_last_year"), asc("pypi_name")], limit)
    return ranked.select("place", *counts.columns)


def version_adoption(
    downloads: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Compute each release's first download date, days to reach a majority of daily downloads, and last-month share."""
    valid_downloads = filter_not_null(
        downloads, "file.project", "file.version", "timestamp"
    )
    version_counts = valid_downloads.groupBy(
        package_column(), "file.version", download_day()
    ).agg(_download_count())
    daily_counts = filter_registered(version_counts, registry, split_hot=True)
    last_month_sum = sum_downloads_between(dates.month_before(as_of), as_of)

    has_majority = 2 * col("downloads") > F.sum("downloads").over(
        Window.partitionBy(*DAY_KEY)
    )
    releases = (
        daily_counts.withColumn("majority_day", when(has_majority, col("download_day")))
        .groupBy("pypi_name", "version")
        .agg(
            F.min("download_day").alias("first_day"),
            F.sum("downloads").alias("downloads"),
            last_month_sum.alias("downloads_last_month"),
            F.min("majority_day").alias("majority_day"),
        )
    )
    package_totals = daily_counts.groupBy("pypi_name").agg(
        last_month_sum.alias("all_releases")
    )
    return (
        skew_join_lookup(releases, package_totals, ["pypi_name"])
        .withColumn(
            "share_last_month", try_divide("downloads_last_month", "all_releases")
        )
        .withColumn("days_to_majority", datediff("majority_day", "first_day"))
        .drop("all_releases", "majority_day")
    )


def count_by_dimension(
    downloads: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Count each registered package's downloads in the last year by country, installer, system and Python version."""
    dimensions = {
        "country": "country_code",
        "installer": "details.installer.name",
        "system": "details.system.name",
        "python": "details.python",
    }
    group_keys = ["pypi_name", "dimension", "dimension_value"]
    raw_counts = (
        downloads.filter(in_last_year(as_of))
        .select(
            package_column(),
            *(col(path).alias(name) for name, path in dimensions.items())
        )
        .unpivot("pypi_name", list(dimensions), "dimension", "dimension_value")
        .groupBy(*group_keys)
        .agg(_download_count())
    )
    # Extract Python minor versions after aggregating, so the regex runs once per value rather than per download.
    value = col("dimension_value")
    counts = materialize(
        filter_registered(raw_counts, registry, split_hot=True)
        .withColumn(
            "dimension_value",
            when(col("dimension") == "python", extract_minor_version(value)).otherwise(
                value
            ),
        )
        .groupBy(*group_keys)
        .agg(F.sum("downloads").alias("downloads"))
    )
    with_totals = add_group_aggregates(
        counts, ["pypi_name", "dimension"], whole=F.sum("downloads")
    )
    return with_totals.select(
        *counts.columns, (col("downloads") / col("whole")).alias("download_share")
    )


def detect_spikes(downloads: DataFrame, registry: DataFrame) -> DataFrame:
    """Find days when a registered package's downloads exceeded five times its mean over the previous four weeks."""
    country_counts = (
        filter_not_null(downloads, "timestamp")
        .groupBy(package_column(), download_day(), "country_code")
        .agg(_download_count(), count_if("details.ci").alias("ci_downloads"))
    )
    country_sort_key = when(
        col("country_code").isNotNull(), struct(-col("downloads"), "country_code")
    )
    daily_counts = (
        filter_registered(country_counts, registry)
        .groupBy(*DAY_KEY)
        .agg(
            F.sum("downloads").alias("downloads"),
            F.sum("ci_downloads").alias("ci_downloads"),
            F.min(country_sort_key)["country_code"].alias("top_country"),
        )
    )
    baseline_window = (
        Window.partitionBy("pypi_name")
        .orderBy(unix_date("download_day"))
        .rangeBetween(-TREND_DAYS, -1)
    )
    count = col("downloads")
    prior_count = col("prior_downloads")
    return (
        daily_counts.withColumn(
            "prior_downloads", coalesce(F.sum(count).over(baseline_window), lit(0))
        )
        .filter(
            (count >= SPIKE_MIN_DOWNLOADS)
            & (TREND_DAYS * count > SPIKE_FACTOR * prior_count)
        )
        .select(*DAY_KEY, "downloads", "prior_downloads", "ci_downloads", "top_country")
    )
