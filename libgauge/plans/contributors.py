"""Contributor metrics and the library-contributor graph. Bots are excluded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    lit,
    row_number,
    struct,
    transform,
    unix_date,
    when,
)
from pyspark.sql.types import ArrayType

from libgauge.functions import dates
from libgauge.operators.extremes import filter_not_null
from libgauge.operators.graph import find_overlapping_set_pairs
from libgauge.operators.skew import (
    skew_join_lookup,
    force_shuffle_join,
    add_group_aggregates,
)
from libgauge.plans import payloads
from libgauge.schemas import COUNT, TEXT, build_struct, get_column_types
from libgauge.session import materialize, materialize_with_metrics

CONTRIBUTOR_SCHEMA = build_struct(total=COUNT, author=build_struct(id=COUNT, type=TEXT))
CONTRIBUTOR_ACTIVITY_SCHEMA = build_struct(
    **get_column_types(CONTRIBUTOR_SCHEMA),
    weeks=ArrayType(build_struct(w=COUNT, c=COUNT)),
)
# The last second of the year 9999.
MAX_EPOCH_SECONDS = 253_402_300_799
DAMPING = 0.85
CHECKPOINT_INTERVAL = 5


def is_bot(item: Column) -> Column:
    """Return whether a contributor list entry is marked as a bot."""
    return item["author"]["type"].eqNullSafe("Bot")


def is_person(item: Column) -> Column:
    """Return whether a contributor list entry has an author ID and is not a bot."""
    return item["author"]["id"].isNotNull() & ~is_bot(item)


def parse_contributor_lists(responses: DataFrame) -> DataFrame:
    """Parse contributor responses, adding a `people` array of `(person, commits)`; null if the body is not an array."""

    def to_contribution(item: Column) -> Column:
        return struct(
            item["author"]["id"].alias("person"), item["total"].alias("commits")
        )

    contributor_lists = payloads.parse_statistics_arrays(
        responses, "contributors", CONTRIBUTOR_SCHEMA
    )
    return contributor_lists.withColumn(
        "people", transform(F.filter("items", is_person), to_contribution)
    )


def extract_memberships(responses: DataFrame) -> DataFrame:
    """Return `commits` per library and contributor from the latest list. An empty list yields a null `person`.

    A library's contributors come from one response, so a window partitioned by name is bounded by the body size.
    """
    latest = payloads.get_latest_per_library(
        parse_contributor_lists(responses), col("people")
    )
    active_contributors = F.filter("latest", lambda entry: entry["commits"] > 0)
    contributions = latest.select("name", inline_outer(active_contributors))
    return contributions.groupBy("name", "person").agg(
        F.sum("commits").alias("commits")
    )


def compute_concentration(memberships: DataFrame) -> DataFrame:
    """Compute each library's top contributor share and the fewest contributors that account for half its commits."""
    library_window = Window.partitionBy("name")
    preceding_window = library_window.orderBy(desc("commits")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_commits = coalesce(F.sum("commits").over(preceding_window), lit(0))
    return (
        filter_not_null(memberships, "person")
        .withColumn(
            "is_key",
            preceding_commits
            < F.sum("commits").over(library_window) - preceding_commits,
        )
        .groupBy("name")
        .agg(
            count("*").alias("people"),
            F.sum("commits").alias("commits"),
            (F.max("commits") / F.sum("commits")).alias("top_share"),
            count_if("is_key").alias("key_people"),
        )
    )


def overlap(memberships: DataFrame) -> DataFrame:
    """Return the library pairs that share at least two contributors, with their Jaccard similarity."""
    edges = materialize(
        filter_not_null(memberships, "person")
        .select("name", "person")
        .toDF("set", "member")
    )
    set_sizes = edges.groupBy("set").count()
    pairs = find_overlapping_set_pairs(edges).toDF("name_a", "name_b", "shared_people")
    for side in "ab":
        pairs = skew_join_lookup(
            pairs, set_sizes.toDF(f"name_{side}", f"people_{side}"), [f"name_{side}"]
        )
    union_size = col("people_a") + col("people_b") - col("shared_people")
    return pairs.withColumn("overlap", col("shared_people") / union_size)


def extract_active_weeks(responses: DataFrame) -> DataFrame:
    """Return the distinct `(name, person, week_start)` rows with a commit in any run's contributor list."""

    def is_active(week: Column) -> Column:
        return (week["c"] > 0) & week["w"].between(0, MAX_EPOCH_SECONDS)

    contributor_lists = payloads.parse_statistics_arrays(
        filter_not_null(responses, "library_name"),
        "contributors",
        CONTRIBUTOR_ACTIVITY_SCHEMA,
    )
    return (
        contributor_lists.select(
            col("library_name").alias("name"), inline(F.filter("items", is_person))
        )
        .select(
            "name",
            col("author.id").alias("person"),
            inline(F.filter("weeks", is_active)),
        )
        .select(
            "name", "person", dates.epoch_seconds_to_date(col("w")).alias("week_start")
        )
        .distinct()
    )


def compute_turnover(active_weeks: DataFrame) -> DataFrame:
    """Count active contributors per library and week: new, continuing, returning, and shared with other libraries.

    A contributor has at most one row per library and week, so the window partitions stay small.
    """
    active_weeks = materialize(active_weeks)
    contributor_window = Window.partitionBy("name", "person").orderBy(
        unix_date("week_start")
    )
    shared_contributors = (
        active_weeks.groupBy("person", "week_start")
        .agg(count("*").alias("libraries"))
        .filter("libraries > 1")
    )
    return (
        skew_join_lookup(
            active_weeks, shared_contributors, ["person", "week_start"], "left"
        )
        .withColumn("is_first", row_number().over(contributor_window) == 1)
        .withColumn(
            "continues", count("*").over(contributor_window.rangeBetween(-7, -7)) > 0
        )
        .groupBy("name", "week_start")
        .agg(
            count("*").alias("active_people"),
            count_if("is_first").alias("first_seen"),
            count_if("continues").alias("continuing"),
            count_if(~col("is_first") & ~col("continues")).alias("returned"),
            count("libraries").alias("shared_people"),
        )
    )


def compute_pagerank(memberships: DataFrame, iterations: int) -> DataFrame:
    """Compute PageRank on the bipartite library-contributor graph.

    A library splits its score evenly among its contributors, who redistribute it weighted by their commits.
    Dangling nodes (libraries without contributors) all have only the `base_score` that every library gets, so
    their contribution is computed on the driver without a pass over the data.
    """
    contributor_count = count("person").over(Window.partitionBy("name"))
    memberships = materialize(memberships.withColumn("people", contributor_count))
    libraries, metrics = materialize_with_metrics(
        memberships.select("name", "people").distinct(),
        total=count("*"),
        deserted=count_if(col("people") == 0),
    )
    edges = materialize(_build_pagerank_edges(memberships))

    num_libraries = max(metrics["total"], 1)
    base_score = 1 / num_libraries
    incoming_scores = libraries.select("name", lit(0.0).alias("received"))
    for iteration in range(1, iterations + 1):
        contributor_score_agg = F.sum(
            (base_score + DAMPING * col("received")) * col("portion")
        ).alias("held")
        contributor_scores = (
            skew_join_lookup(force_shuffle_join(edges), incoming_scores, ["name"])
            .groupBy("person")
            .agg(contributor_score_agg)
        )
        incoming_score_agg = F.sum(col("held") * col("devotion")).alias("received")
        incoming_scores = (
            skew_join_lookup(force_shuffle_join(edges), contributor_scores, ["person"])
            .groupBy("name")
            .agg(incoming_score_agg)
        )
        base_score = (
            1 - DAMPING + DAMPING * metrics["deserted"] * base_score
        ) / num_libraries
        if iteration % CHECKPOINT_INTERVAL == 0:
            incoming_scores = materialize(incoming_scores)
    score = base_score + DAMPING * coalesce("received", lit(0.0))
    return libraries.join(force_shuffle_join(incoming_scores), "name", "left").select(
        "name", "people", score.alias("score")
    )


def _build_pagerank_edges(memberships: DataFrame) -> DataFrame:
    """Build edges weighted by `portion` (library to contributor) and `devotion` (contributor to library).

    Most contributors work on one library and return their whole score to it, so they are collapsed into one
    representative node per library.
    """
    with_totals = add_group_aggregates(
        force_shuffle_join(filter_not_null(memberships, "person")),
        ["person"],
        all_commits=F.sum("commits"),
    )
    shared_person = when(col("commits") < col("all_commits"), col("person"))
    return (
        with_totals.groupBy("name", shared_person.alias("shared_person"))
        .agg(
            F.min("person").alias("person"),
            F.sum(1 / col("people")).alias("portion"),
            F.max(col("commits") / col("all_commits")).alias("devotion"),
        )
        .drop("shared_person")
    )
