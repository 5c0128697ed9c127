"""Payload details that snapshots do not capture: commits by author type, commits by week, and repository topics.

Each plan reduces response bodies map-side, before the shuffle, and then keeps one result per library.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    forall,
    isnotnull,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from libgauge.functions import json
from libgauge.functions.arrays import array_sum, last_elements
from libgauge.operators.extremes import max_per_key
from libgauge.plans import payloads
from libgauge.plans.commits import WEEK_SCHEMA
from libgauge.plans.contributors import CONTRIBUTOR_SCHEMA, is_bot, is_person

WEEKS_IN_LAST_YEAR = 52


def commit_window_audit(responses: DataFrame) -> DataFrame:
    """Report the libraries whose commit counts by array position differ from those of their latest weeks by date."""
    totals_by_position = col("items.total")
    totals_by_date = sort_array("items")["total"]
    weeks_in_month = payloads.WEEKS_IN_LAST_MONTH
    counts = struct(
        size("items").alias("weeks"),
        array_sum(last_elements(totals_by_position, weeks_in_month)).alias(
            "commits_last_month"
        ),
        array_sum(last_elements(totals_by_date, weeks_in_month)).alias(
            "commits_newest_4_weeks"
        ),
        array_sum(totals_by_position).alias("commits_last_year"),
        array_sum(last_elements(totals_by_date, WEEKS_IN_LAST_YEAR)).alias(
            "commits_newest_52_weeks"
        ),
    )
    is_complete = forall(
        "items", lambda item: item["week"].isNotNull() & item["total"].isNotNull()
    )
    activity = payloads.parse_statistics_arrays(
        responses, "commit_activity", WEEK_SCHEMA
    )
    return (
        payloads.get_latest_per_library(activity, when(is_complete, counts))
        .select("name", "latest.*")
        .filter(
            "commits_last_month <> commits_newest_4_weeks OR commits_last_year <> commits_newest_52_weeks"
        )
    )


def sum_commits_by_author_type(responses: DataFrame) -> DataFrame:
    """Sum each library's commits by author type: human, bot or unknown."""
    totals = struct(
        array_sum(col("items.total")).alias("total_commits"),
        array_sum(F.filter("items", is_person)["total"]).alias("people_commits"),
        array_sum(F.filter("items", is_bot)["total"]).alias("bot_commits"),
    )
    contributor_lists = payloads.parse_statistics_arrays(
        responses, "contributors", CONTRIBUTOR_SCHEMA
    )
    return (
        payloads.get_latest_per_library(
            contributor_lists, when(isnotnull("items"), totals)
        )
        .select("name", "latest.*")
        .withColumn(
            "unknown_commits",
            col("total_commits") - col("people_commits") - col("bot_commits"),
        )
        .withColumn("bot_share", try_divide("bot_commits", "total_commits"))
    )


def topic_rollup(responses: DataFrame, download_snapshots: DataFrame) -> DataFrame:
    """Aggregate the library count, stars and yearly downloads by repository topic."""
    library_topics = payloads.get_latest_per_library(
        payloads.parse_repo_documents(responses), _extract_stars_and_topics()
    )
    return (
        library_topics.join(
            max_per_key(download_snapshots, ["name"], "downloads_last_year"),
            "name",
            "left",
        )
        .withColumn("topic", explode("latest.topics"))
        .groupBy("topic")
        .agg(
            count("*").alias("libraries"),
            F.sum("latest.stars").alias("stars"),
            F.sum("downloads_last_year").alias("downloads_last_year"),
        )
    )


def _extract_stars_and_topics() -> Column:
    """Extract `stars` and the distinct `topics` from a repository document; null if it is not a JSON object."""
    fields = json.members("document", "stargazers_count", "topics")
    topics = array_distinct(
        array_compact(transform(json.elements(fields["topics"]), json.as_text))
    )
    stars = json.as_integer(fields["stargazers_count"])
    return when(
        fields.isNotNull(), struct(stars.alias("stars"), topics.alias("topics"))
    )
