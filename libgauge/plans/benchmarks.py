"""Cross-library benchmarks. The input is one row per library, from `mart.get_current_libraries`.

Medians, percentiles and ranks are exact. They are derived from cumulative sums of library counts per value,
which keeps the computation distributed even for the group containing all libraries.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    inline,
    isnotnull,
    lit,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from libgauge.functions.arrays import array_sum_float
from libgauge.operators.ordered import (
    Ordering,
    sum_preceding,
    sum_over_partition,
    add_window_columns,
)
from libgauge.operators.skew import skew_join_lookup
from libgauge.session import create_literal_df, materialize

SUM_METRICS = ("stars", "forks", "commits_last_year", "downloads_last_year")
PERCENTILE_METRICS = {
    "stars_pct": "stars",
    "contributors_pct": "total_contributors",
    "commits_pct": "commits_last_year",
    "downloads_pct": "downloads_last_year",
}
CORRELATION_METRICS = (
    "commits_last_year",
    "downloads_last_year",
    "forks",
    "open_issues",
    "stars",
    "total_contributors",
)
METRIC_VALUE_ORDERING = Ordering(["metric"], ["value"])

GROUP_LEVELS = {
    "language_owner": ("language", "github_owner"),
    "language": ("language",),
    "owner": ("github_owner",),
    "all": (),
}


def build_language_owner_rollup(libraries: DataFrame) -> DataFrame:
    """Compute totals and median stars by language, by owner, by both and overall."""
    group_keys = ["group_level", "language", "github_owner"]
    grouping_sets = [
        struct(lit(level).alias("group_level"), *_get_grouping_columns(keys))
        for level, keys in GROUP_LEVELS.items()
    ]
    by_stars = (
        libraries.select(
            inline(array(*grouping_sets)),
            col("stars").alias("star_value"),
            *SUM_METRICS,
        )
        .groupBy(*group_keys, "star_value")
        .agg(
            count("*").alias("libraries"),
            count("stars").alias("starred"),
            *(F.sum(metric).alias(metric) for metric in SUM_METRICS),
        )
    )
    # Ensure the grand total row exists even when the input is empty.
    default_total = create_literal_df(
        libraries.sparkSession, [("all", 0)], "group_level string, libraries bigint"
    )
    by_stars = materialize(
        by_stars.unionByName(default_total, allowMissingColumns=True)
    )

    def get_stars_at_rank(rank: Column) -> Column:
        contains_rank = (rank > col("below")) & (rank <= col("below") + col("starred"))
        return F.max(when(contains_rank, col("star_value").cast("double")))

    median_rank = (col("overall") + 1) / 2
    star_ordering = Ordering(group_keys, ["star_value"])
    return (
        add_window_columns(
            by_stars,
            star_ordering,
            below=sum_preceding("starred"),
            overall=sum_over_partition("starred"),
        )
        .groupBy(*group_keys)
        .agg(
            *(F.sum(column).alias(column) for column in ("libraries", *SUM_METRICS)),
            (
                (
                    get_stars_at_rank(floor(median_rank))
                    + get_stars_at_rank(ceil(median_rank))
                )
                / 2
            ).alias("median_stars"),
        )
    )


def _get_grouping_columns(grouping_set: tuple[str, ...]) -> list[Column]:
    """Return all grouping columns, replacing those outside `grouping_set` with null."""
    return [
        when(lit(name in grouping_set), col(name)).alias(name)
        for name in GROUP_LEVELS["language_owner"]
    ]


def _pivot_metrics(
    metric_values: DataFrame, metrics: Iterable[str], value_column: str
) -> DataFrame:
    """Pivot from one row per library and metric to one row per library."""
    metric_columns = [
        F.max(when(col("metric") == metric, col(value_column))).alias(metric)
        for metric in metrics
    ]
    return metric_values.groupBy("name").agg(*metric_columns)


def build_scorecard(libraries: DataFrame) -> DataFrame:
    """Compute each library's percentiles for stars, contributors, commits and downloads, and their mean as `score`."""
    metrics = materialize(
        libraries.select(
            "name",
            *(col(metric).alias(pct) for pct, metric in PERCENTILE_METRICS.items()),
        )
    )
    metric_values = metrics.unpivot("name", list(PERCENTILE_METRICS), "metric", "value")
    counts = (
        metric_values.filter("value IS NOT NULL")
        .groupBy("metric", "value")
        .agg(count("*").alias("equal"))
    )
    cumulative_counts = add_window_columns(
        counts,
        METRIC_VALUE_ORDERING,
        below=sum_preceding("equal"),
        overall=sum_over_partition("equal"),
    )
    percentiles = cumulative_counts.select(
        "metric", "value", ((col("below") + col("equal")) / col("overall")).alias("pct")
    )
    scorecard = _pivot_metrics(
        skew_join_lookup(metric_values, percentiles, ["metric", "value"], "left"),
        PERCENTILE_METRICS,
        "pct",
    )
    non_null_percentiles = array_compact(array(*PERCENTILE_METRICS))
    return scorecard.withColumn(
        "score",
        try_divide(array_sum_float(non_null_percentiles), size(non_null_percentiles)),
    )


def compute_correlations(libraries: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each metric pair, over libraries where both are non-null."""
    pairs = list(combinations(CORRELATION_METRICS, 2))

    def build_observation(a: str, b: str) -> Column:
        field_paths = {
            "x": f"{a}.value",
            "y": f"{b}.value",
            "x_rank": f"{a}.{b}",
            "y_rank": f"{b}.{a}",
        }
        fields = [col(path).alias(name) for name, path in field_paths.items()]
        return struct(lit(a).alias("metric_a"), lit(b).alias("metric_b"), *fields)

    observations = (
        _compute_pairwise_ranks(
            materialize(libraries.select("name", *CORRELATION_METRICS))
        )
        .select(inline(array(*(build_observation(a, b) for a, b in pairs))))
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    both_have_variance = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))

    def compute_safe_corr(x: str, y: str) -> Column:
        return when(
            both_have_variance,
            try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
        )

    correlations = observations.groupBy("metric_a", "metric_b").agg(
        count("*").alias("libraries"),
        compute_safe_corr("x", "y").alias("pearson"),
        compute_safe_corr("x_rank", "y_rank").alias("spearman"),
    )
    all_pairs = create_literal_df(
        libraries.sparkSession, pairs, "metric_a string, metric_b string"
    )
    return all_pairs.join(correlations, ["metric_a", "metric_b"], "left").fillna(
        0, ["libraries"]
    )


def _compute_pairwise_ranks(libraries: DataFrame) -> DataFrame:
    """Return one row per library with a struct per metric.

    Each struct holds the metric's `value` and, for every paired metric, its average rank among libraries with both.
    """
    flag_columns = {metric: f"has_{metric}" for metric in CORRELATION_METRICS}
    flagged = libraries.withColumns(
        {flag: isnotnull(metric) for metric, flag in flag_columns.items()}
    )
    metric_values = flagged.unpivot(
        ["name", *flag_columns.values()], list(CORRELATION_METRICS), "metric", "value"
    ).filter("value IS NOT NULL")
    counts = metric_values.groupBy("metric", "value").agg(
        *(count_if(flag).alias(metric) for metric, flag in flag_columns.items())
    )
    preceding_counts = {
        f"{metric}_below": sum_preceding(metric) for metric in CORRELATION_METRICS
    }
    mean_ranks = [
        (col(f"{metric}_below") + (col(metric) + 1) / 2).alias(metric)
        for metric in CORRELATION_METRICS
    ]
    ranks = add_window_columns(
        counts, METRIC_VALUE_ORDERING, **preceding_counts
    ).select("metric", "value", struct("value", *mean_ranks).alias("ranks"))
    return _pivot_metrics(
        skew_join_lookup(metric_values, ranks, ["metric", "value"]),
        CORRELATION_METRICS,
        "ranks",
    )
