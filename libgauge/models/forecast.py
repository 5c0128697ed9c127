"""Forecast weekly downloads for all packages using exponential smoothing."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    when,
)

from libgauge.functions import dates
from libgauge.plans.download_counts import package_column
from libgauge.plans.registry import filter_registered

# Weight of the latest week: about 0.1 at one download per week, scaling with the fourth root of download volume.
BASE_SMOOTHING_FACTOR = 0.1
SMOOTHING_RANGE = (0.05, 0.5)
VOLUME_WEEKS = 13


def forecast_downloads(
    downloads: DataFrame, registry: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Return a weekly `forecast` for `num_weeks` weeks starting at `first_week`, using only earlier data.

    Smoothing covers all weeks since a package's first download. The forecast is the median of a Poisson distribution
    with the smoothed mean, because the median minimizes absolute error. For evaluation, `actual` holds the observed
    count and `baseline` the count for the week before `first_week`.
    """
    week = col("week")
    count = col("downloads")
    decay = col("decay")
    weekly_downloads = (
        downloads.filter(
            dates.is_before_date(
                "timestamp", dates.days_after(first_week, 7 * num_weeks)
            )
        )
        .groupBy(
            package_column(),
            floor(datediff(dates.to_utc_date("timestamp"), lit(first_week)) / 7).alias(
                "week"
            ),
        )
        .agg(F.count("*").alias("downloads"))
    )
    # Weeks with no downloads have no row. They add nothing to the sum but still count toward the total weight.
    mean = (
        F.sum(col("steady") * F.pow(decay, -1 - week))
        * (1 - decay)
        / (1 - F.pow(decay, "age"))
    )
    counts = [
        F.sum(when(week == offset, count).otherwise(0))
        for offset in range(-1, num_weeks)
    ]
    return (
        _add_smoothing_columns(filter_registered(weekly_downloads, registry))
        .groupBy("pypi_name", "age", "decay")
        .agg(
            mean.alias("mean"),
            counts[0].alias("baseline"),
            array(*counts[1:]).alias("ahead"),
        )
        .select("*", posexplode("ahead").alias("week", "actual"))
        .select(
            "pypi_name",
            date_add(lit(first_week), 7 * week).alias("week_start"),
            "actual",
            "baseline",
            floor(col("mean") + 1 / 3).cast("double").alias("forecast"),
        )
    )


def _add_smoothing_columns(weekly_downloads: DataFrame) -> DataFrame:
    """Add the package's `age` in weeks, its weekly `decay`, and each historical week's outlier-capped count, `steady`.

    A single-week spike far above both adjacent weeks is treated as a looping build and capped; a level sustained for
    two weeks is not. Low-volume packages are mostly noise and decay slowly, while high-volume packages show real
    trends and decay faster.
    """
    package_window = Window.partitionBy("pypi_name")
    week = col("week")
    age = col("age")
    past_downloads = when(week < 0, col("downloads"))
    neighbors = (
        F.max(past_downloads).over(
            package_window.orderBy(week).rangeBetween(step, step)
        )
        for step in (-1, 1)
    )
    neighbor_max = greatest(*neighbors, lit(0))
    outlier_cap = when(age > 1, 2 * neighbor_max + 4 * sqrt(neighbor_max) + 4)
    recent_total = F.sum(when(week >= -VOLUME_WEEKS, col("steady")).otherwise(0)).over(
        package_window
    )
    min_alpha, max_alpha = map(lit, SMOOTHING_RANGE)
    alpha = BASE_SMOOTHING_FACTOR * F.pow(
        recent_total / least(age, lit(VOLUME_WEEKS)), 0.25
    )
    return (
        weekly_downloads.withColumn("age", -F.min(week).over(package_window))
        .filter(age > 0)
        .withColumn("steady", when(week < 0, least("downloads", outlier_cap)))
        .withColumn("decay", 1 - least(greatest(alpha, min_alpha), max_alpha))
    )
