"""Queries that compare library metrics and analyze the contributor network."""

from pyspark.sql import DataFrame, SparkSession

from libgauge.plans import benchmarks, contributors, payload_details
from libgauge.plans.mart import get_current_libraries
from libgauge.sources.inputs import Dataset

PAGERANK_ITERATIONS = 20


def _load_libraries(spark: SparkSession, folder: str) -> DataFrame:
    data = Dataset(spark, folder)
    return get_current_libraries(data.repo_snapshots, data.download_snapshots)


def _load_memberships(spark: SparkSession, folder: str) -> DataFrame:
    return contributors.extract_memberships(Dataset(spark, folder).responses)


def language_owner_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate current metrics by language, by owner, by both and overall.

    Each library is counted once, using its latest snapshot. `group_level` identifies the aggregation level, and a
    null language or owner forms its own group. The median star count is exact.
    """
    return benchmarks.build_language_owner_rollup(_load_libraries(spark, folder))


def library_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each library's metric percentiles and overall score.

    Normalizes stars, contributors, yearly commits and yearly downloads to their cumulative distribution: the share
    of libraries with an equal or lower value. The score is the mean of the non-null percentiles.
    """
    return benchmarks.build_scorecard(_load_libraries(spark, folder))


def metric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between six popularity, development activity and download metrics.

    Returns one row per pair. Spearman's coefficient is included because a few large outliers dominate Pearson's.
    """
    return benchmarks.compute_correlations(_load_libraries(spark, folder))


def contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each library's commits are among its top contributors.

    Uses the latest contributor list, excluding bots. Reports the top contributor's commit share and `key_people`
    (the bus factor): the minimum number of contributors who account for at least half of the commits.
    """
    return contributors.compute_concentration(_load_memberships(spark, folder))


def contributor_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find library pairs with at least two contributors in common, excluding bots.

    Shared contributors imply shared risk. `overlap` is the Jaccard similarity of the two contributor sets:
    the size of their intersection divided by the size of their union.
    """
    return contributors.overlap(_load_memberships(spark, folder))


def contributor_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly active contributors and contributor retention for each library.

    The all-time contributor count never decreases, so it hides churn. This classifies each week's active
    contributors, excluding bots, as first seen, continuing from the previous week or returning, and counts those
    who are also active in another library that week.
    """
    return contributors.compute_turnover(
        contributors.extract_active_weeks(Dataset(spark, folder).responses)
    )


def library_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each library's centrality in the contributor network.

    Runs twenty PageRank iterations: a library scores higher when contributors to other central libraries commit
    to it. Scores sum to one.
    """
    return contributors.compute_pagerank(
        _load_memberships(spark, folder), PAGERANK_ITERATIONS
    )


def bot_commit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each library's commits made by bots.

    The mart's `total_commits` includes all authors, so automated updates can inflate development activity. This
    splits commits in the latest contributor list by author type: humans, bots and authors without an ID.
    """
    return payload_details.sum_commits_by_author_type(Dataset(spark, folder).responses)


def topic_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate library counts, stars and yearly downloads by repository topic.

    Topics allow comparisons by domain, which language and owner do not capture. A library is counted in full under
    every topic in its latest repository payload, so the metrics are not additive across topics.
    """
    data = Dataset(spark, folder)
    return payload_details.topic_rollup(data.responses, data.download_snapshots)
