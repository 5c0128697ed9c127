"""Segment libraries by popularity and activity using k-means."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop

from libgauge.operators.extremes import deduplicate_by_max
from libgauge.session import materialize_with_metrics

log = logging.getLogger(__name__)

METRICS = ("stars", "forks", "total_contributors", "commits_last_year")
SEED = 7
MAX_ITERATIONS = 50

# Convergence tolerance in standard deviations. Smaller centroid shifts change only a few assignments.
TOLERANCE = 0.01
MIN_STDDEV = 1e-9


def segment_libraries(repo_snapshots: DataFrame, num_segments: int) -> DataFrame:
    """Assign a `segment` to each library whose latest snapshot has all four metrics, using standardized log values."""
    has_all_metrics = " AND ".join(f"{metric} >= 0" for metric in METRICS)
    libraries, stats = materialize_with_metrics(
        deduplicate_by_max(repo_snapshots, ["name"], "collected_at")
        .filter(has_all_metrics)
        .select("name", *METRICS),
        **{f"mean_{metric}": avg(log1p(metric)) for metric in METRICS},
        **{f"spread_{metric}": stddev_pop(log1p(metric)) for metric in METRICS},
    )
    varying_metrics = [
        metric for metric in METRICS if (stats[f"spread_{metric}"] or 0) > MIN_STDDEV
    ]
    if not varying_metrics:
        return libraries.withColumn("segment", lit(0))

    z_scores = [
        (log1p(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in varying_metrics
    ]
    features_df = libraries.withColumn("features", array_to_vector(array(*z_scores)))
    k_means = KMeans(
        k=num_segments,
        seed=SEED,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
        predictionCol="segment",
    )
    model = k_means.fit(features_df)
    if model.summary.numIter >= MAX_ITERATIONS:
        log.warning("The segments had not settled after %d iterations", MAX_ITERATIONS)
    return model.transform(features_df).drop("features")
