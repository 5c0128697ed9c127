"""Test that query plans scale: scans are pruned, events are read once, and hot keys do not cause skew."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from libgauge.operators import graph, ordered, skew
from libgauge.operators.extremes import filter_max_rows
from libgauge.operators.graph import find_overlapping_set_pairs
from libgauge.plans import identity, payloads, registry
from libgauge.queries.catalog import get_all_queries
from libgauge.session import materialize
from libgauge.sources.inputs import Dataset
from tests.support import session_settings

QUERIES = get_all_queries()
ROWS, PARTITIONS = 240_000, 24

# Required fields for each query that reads the download events.
EVENT_FIELDS = {
    "package_download_counts": "timestamp project",
    "download_snapshot_job": "timestamp project",
    "daily_download_rollup": "timestamp project",
    "download_stats_backfill": "timestamp project",
    "mart_month_end_history": "timestamp project",
    "commits_and_downloads_weekly": "timestamp project",
    "monthly_download_ranking": "timestamp project",
    "download_stats_by_traffic": "timestamp project name ci",
    "rolling_download_windows": "timestamp project",
    "trending_packages": "timestamp project",
    "unregistered_top_packages": "timestamp project",
    "version_adoption": "timestamp project version",
    "download_breakdown": "timestamp country_code project name python name",
    "download_spikes": "timestamp country_code project ci",
    "download_stats_reconciliation": "project",
    "package_spelling_losses": "project",
    "download_feed_health": "timestamp project loaded_at",
    "download_arrival_curve": "timestamp loaded_at",
    "approx_download_stats": "timestamp project",
    "approx_heavy_packages": "timestamp project",
    "download_forecast": "timestamp project",
}


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
        yield


@pytest.fixture
def small_cluster(spark):
    """Lower the Spark thresholds so that test data is planned like a terabyte-scale table."""
    settings = {
        "spark.sql.shuffle.partitions": str(PARTITIONS),
        "spark.sql.files.minPartitionNum": str(PARTITIONS),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return distinct rows where key 0 holds a third of the data and every other key has a few rows."""
    key = when(col("id") % 3 == 0, 0).otherwise(floor(col("id") / 6) + 1)
    return spark.range(ROWS, numPartitions=PARTITIONS).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rpartition("== Initial Plan ==")[0]
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of every intermediate Parquet write in a query."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def find_event_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "file_downloads" in line
    ]


def get_max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
        .field("counts")
    )
    return max(sizes.to_pylist()) / sum(sizes.to_pylist())


@pytest.mark.parametrize("size", ["small", "huge"])
@pytest.mark.parametrize("name", EVENT_FIELDS)
def test_events_are_scanned_once_with_pruning_and_partial_aggregation(
    spark, regular, request, written_plans, name, size
):
    if size == "huge":
        request.getfixturevalue("as_if_huge")
    final_plan = get_executed_plan(QUERIES[name](spark, regular))
    plan = "\n".join([*written_plans, final_plan])
    # Ignore the extra scan a rollup uses to record its latest loads; a pushed-down filter skips all other loads.
    [scan] = [
        scan
        for scan in find_event_scans(plan)
        if "GreaterThanOrEqual(loaded_at" not in scan
    ]
    assert (
        re.findall(r"(\w+):(?!struct)", scan.partition("ReadSchema: ")[2])
        == EVENT_FIELDS[name].split()
    )
    before_first_shuffle = plan.partition(scan)[0].rpartition("Exchange ")[2]
    assert "partial_" in before_first_shuffle
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


def test_small_registry_and_date_range_filters_are_pushed_down(spark, regular):
    [counts_scan] = find_event_scans(
        get_executed_plan(QUERIES["package_download_counts"](spark, regular))
    )
    [trends_scan] = find_event_scans(
        get_executed_plan(QUERIES["trending_packages"](spark, regular))
    )
    assert "PushedFilters: [In(file.project" in counts_scan
    assert (
        "GreaterThanOrEqual(timestamp" in trends_scan
        and "LessThan(timestamp" in trends_scan
    )


def test_top_n_limit_is_applied_per_partition_before_shuffle(spark, regular):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["star_growth_leaders"](spark, regular)),
    )
    assert "TakeOrderedAndProject" in get_executed_plan(
        QUERIES["trending_packages"](spark, regular)
    )


@pytest.mark.parametrize("is_checked", [False, True])
def test_response_body_is_parsed_once_and_never_shuffled(spark, regular, is_checked):
    parsed_df = payloads.parse_responses(Dataset(spark, regular).responses)
    unchecked_df = payloads.snapshots(
        payloads.assemble_requests(payloads.extract_valid_parts(parsed_df))
    )
    plan = get_executed_plan(
        payloads.validate_requests(parsed_df) if is_checked else unchecked_df
    )
    assert (
        plan.count("parseJson("),
        plan.count("from_json("),
        plan.count("Exchange "),
    ) == (1, 1, 1)
    assert "body#" not in plan.partition("partial_")[0]


def test_lookup_table_is_broadcast_only_within_size_limit(spark, skewed, monkeypatch):
    lookup_df = spark.range(1_000).select(
        col("id").alias("key"), repeat(lit("x"), 1_000).alias("name")
    )
    unskewed_df = skewed.filter("key > 0")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "hashpartitioning" not in get_executed_plan(
            skew.look_up(unskewed_df, lookup_df, ["key"])
        )
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000_000)
        assert "Broadcast" not in get_executed_plan(
            skew.look_up(unskewed_df, lookup_df, ["key"])
        )


def test_skew_join_distributes_hot_key_unlike_plain_join(skewed, small_cluster):
    counts_df = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(counts_df, "key")) > 0.3
    assert (
        get_max_partition_share(skew.skew_join_lookup(skewed, counts_df, ["key"])) < 0.1
    )


def test_left_join_avoids_skew_from_right_side_hot_key(spark, skewed, small_cluster):
    joined_df = skew.left_join_many_to_many(
        spark.range(-5, ROWS // 6 + 1).toDF("key"), skewed, ["key"]
    )
    assert get_max_partition_share(joined_df) < 0.1 and joined_df.count() == ROWS + 5


def test_filter_max_rows_avoids_skew_from_duplicates(skewed, small_cluster):
    duplicates_df = skewed.withColumn("value", xxhash64("key"))
    assert (
        get_max_partition_share(filter_max_rows(duplicates_df, ["key"], "value")) < 0.1
    )


def test_expand_duplicates_distributes_rows_across_partitions(
    skewed, small_cluster, monkeypatch
):
    monkeypatch.setattr(skew, "COPIES_PER_BLOCK", 1_000)
    assert (
        get_max_partition_share(
            skew.expand_duplicates_sorted(
                skew.deduplicate_with_counts(skewed.select("key")), ["key"]
            )
        )
        < 0.1
    )


def test_window_distributes_hot_key_across_partitions(skewed, small_cluster):
    numbered_df = ordered.add_window_columns(
        skewed, ordered.Ordering(["key"], ["value"]), place=ordered.position()
    )
    assert get_max_partition_share(numbered_df) < 1 / PARTITIONS
    assert numbered_df.filter("key = 0").select(
        count_distinct("place"), F.max("place")
    ).first() == (ROWS / 3, ROWS / 3)


def test_member_of_every_set_does_not_cause_pair_explosion(spark):
    """Use 200,000 sets so that an all-pairs comparison would not finish."""
    members_df = spark.range(200_000).select(
        col("id").alias("set"),
        explode(array(lit(-1), floor(col("id") / 2))).alias("member"),
    )
    assert find_overlapping_set_pairs(members_df).count() == 100_000


def test_high_frequency_members_produce_no_false_positive_candidates(spark):
    """600 sets share one member, and each also contains one of ten even more frequent members."""
    members_expr = "IF(id < 600, array(-1, id % 10), array(id % 10))"
    members_df = spark.range(7_000).selectExpr(
        "id AS set", f"explode({members_expr}) AS member"
    )
    candidates_df = graph.generate_candidate_pairs(
        graph.build_ranked_member_lists(members_df)
    )
    assert (
        candidates_df.count()
        == find_overlapping_set_pairs(members_df).count()
        == 10 * 60 * 59 // 2
    )


def test_sets_sharing_many_high_frequency_members_are_not_joined_on_every_member_pair(
    spark,
):
    members_df = spark.range(40 * 30).selectExpr(
        "id % 40 AS set", "id DIV 40 AS member"
    )
    assert graph.generate_candidate_pairs(
        graph.build_ranked_member_lists(members_df)
    ).count() < 30 * (40 * 39 // 2)


@pytest.fixture
def without_adaptive_splitting(spark, small_cluster):
    with session_settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        yield


def test_conflicts_and_claim_edges_avoid_hot_key_skew(
    skewed, without_adaptive_splitting
):
    fields = [
        "'n' || value name",
        "'o' github_owner",
        "'r' || value github_repo",
        "'p' || key pypi_package",
    ]
    assert (
        get_max_partition_share(
            registry.find_conflicts(skewed.selectExpr("value entry_no", *fields))
        )
        < 0.1
    )
    assert (
        get_max_partition_share(
            identity.build_claim_edges(
                skewed.selectExpr("'' owner", "key target", "value node")
            )
        )
        < 0.1
    )


def test_connected_components_avoids_hub_skew_in_every_iteration(
    spark, skewed, without_adaptive_splitting, monkeypatch
):
    partition_shares = []
    original_join = graph.attach_splitting

    def record_and_join(*args) -> DataFrame:
        partition_shares.append(get_max_partition_share(original_join(*args)))
        return original_join(*args)

    monkeypatch.setattr(graph, "attach_splitting", record_and_join)
    edges_df = materialize(
        skewed.selectExpr("abs(value) high", "key low").union(
            spark.sql("SELECT 0L, -1L")
        )
    )
    assert (
        graph.connected_components(edges_df).filter("component = -1").count()
        == ROWS // 3 + 1
    )
    assert partition_shares and max(partition_shares) < 0.1


def test_broadcast_size_estimate_includes_nested_fields(spark, skewed, monkeypatch):
    nested_df = spark.range(1_000).selectExpr(
        "id AS key", "struct(repeat('x', 1000)) AS carried"
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 500_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in get_executed_plan(
            skew.look_up(skewed.filter("key > 0"), nested_df, ["key"])
        )


@pytest.mark.parametrize("name", ["library_communities", "library_influence_rank"])
def test_iterative_contributor_graph_queries_do_not_broadcast(
    spark, odd, written_plans, name
):
    final_plan = get_executed_plan(QUERIES[name](spark, odd))
    plan = "\n".join([*written_plans, final_plan])
    assert plan.count("BroadcastExchange") == 0 < plan.count("SortMergeJoin")
