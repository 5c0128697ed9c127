"""Approximate aggregations using samples and sketches, with fixed memory per group regardless of data size."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from libgauge.functions import dates
from libgauge.operators.extremes import filter_not_null
from libgauge.plans.contributors import parse_contributor_lists
from libgauge.plans.download_counts import package_column, count_by_package
from libgauge.plans.history import dated
from libgauge.plans.registry import packages
from libgauge.session import materialize

SAMPLE_SCALE_FACTOR = 10
SAMPLE_SEED = 20_250_630
ESTIMATE_COLUMNS = {
    "alltime_estimate": "total_downloads_alltime",
    "last_month_estimate": "downloads_last_month",
    "last_year_estimate": "downloads_last_year",
}

# Sketch error is under 0.1% of a month's downloads, so this threshold keeps all shares above 1% and none below 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075
HEAVY_HITTER_CANDIDATES = 200
SKETCH_MAX_ITEMS_TRACKED = 5_000
NUM_MERGE_BUCKETS = 256

# 2^14 registers give a standard error of 0.8%, and small groups are counted almost exactly.
HLL_PRECISION_BITS = 14

BENCHMARK_METRICS = ("stars", "forks", "open_issues", "commits_last_year")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1_000


def estimate_download_counts(
    downloads: DataFrame, registry: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each registered package's all-time, last-month and last-year downloads from a 10% sample."""
    sample_counts = count_by_package(
        downloads.sample(1 / SAMPLE_SCALE_FACTOR, SAMPLE_SEED), as_of
    )
    scaled_counts = [
        (SAMPLE_SCALE_FACTOR * coalesce(count_col, lit(0))).alias(estimate_col)
        for estimate_col, count_col in ESTIMATE_COLUMNS.items()
    ]
    return (
        packages(registry)
        .join(sample_counts, "pypi_name", "left")
        .select("pypi_name", *scaled_counts)
    )


def find_heavy_hitters(downloads: DataFrame) -> DataFrame:
    """Find projects with more than about 1% of a month's downloads, using a frequent-items sketch per month.

    Partial sketches are merged in two stages, so no single task has to merge all of a month's sketches.
    """
    merge_bucket = spark_partition_id() % NUM_MERGE_BUCKETS
    max_items_tracked = lit(SKETCH_MAX_ITEMS_TRACKED)
    sketch = call_function(
        "approx_top_k_accumulate", col("pypi_name"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(HEAVY_HITTER_CANDIDATES)
    )
    return (
        filter_not_null(downloads, "timestamp", "file.project")
        .select(
            dates.utc_month_start("timestamp").alias("month_start"),
            package_column(),
            merge_bucket.alias("lane"),
        )
        .groupBy("month_start", "lane")
        .agg(count("*").alias("downloads"), sketch.alias("sketch"))
        .groupBy("month_start")
        .agg(
            F.sum("downloads").alias("month_downloads"),
            frequent_items.alias("frequent"),
        )
        .select(
            "month_start",
            "month_downloads",
            inline("frequent").alias("pypi_name", "downloads_estimate"),
        )
        .filter(
            col("downloads_estimate") >= HEAVY_HITTER_MIN_SHARE * col("month_downloads")
        )
        .select("month_start", "pypi_name", "month_downloads", "downloads_estimate")
    )


def estimate_distinct_contributors(responses: DataFrame) -> DataFrame:
    """Estimate distinct contributors per owner and overall, using mergeable HyperLogLog sketches."""
    contributor_lists = (
        parse_contributor_lists(responses)
        .select("request_id", "owner", "people.person")
        .distinct()
    )
    owner_sketches = materialize(
        contributor_lists.select("owner", explode("person").alias("person"))
        .groupBy("owner")
        .agg(
            count("*").alias("appearances"),
            hll_sketch_agg("person", HLL_PRECISION_BITS).alias("sketch"),
        )
    )
    overall_sketch = owner_sketches.agg(
        coalesce(F.sum("appearances"), lit(0)).alias("appearances"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return (
        owner_sketches.withColumn("group_level", lit("owner"))
        .unionByName(
            overall_sketch.withColumn("group_level", lit("all")),
            allowMissingColumns=True,
        )
        .select(
            "group_level",
            "owner",
            "appearances",
            hll_sketch_estimate("sketch").alias("people_estimate"),
        )
    )


def estimate_metric_quantiles(repo_snapshots: DataFrame) -> DataFrame:
    """Estimate quantiles per month, language and metric, using each library's monthly maximum."""
    monthly_maxima = (
        dated(repo_snapshots)
        .groupBy(
            dates.utc_month_start("collected_at").alias("month_start"),
            "language",
            "name",
        )
        .agg(*(F.max(metric).alias(metric) for metric in BENCHMARK_METRICS))
    )
    quantiles = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        monthly_maxima.unpivot(
            ["month_start", "language"], list(BENCHMARK_METRICS), "metric", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("month_start", "language", "metric")
        .agg(
            count("*").alias("libraries"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
