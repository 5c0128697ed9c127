"""Detect communities of libraries with shared members using label propagation.

Labels propagate over the bipartite library-person graph, so cost scales with the number of memberships rather than
the library pairs connected by a high-degree person. A library's label depends only on its connected component.
All tables scale with the input, so none is broadcast. The driver only collects the number of changed labels.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
)

from libgauge.operators.extremes import filter_not_null
from libgauge.operators.skew import (
    skew_join_lookup,
    force_shuffle_join,
    add_group_aggregates,
)
from libgauge.session import materialize, materialize_with_metrics

# Number of initial iterations in which a library may switch labels on a tie, letting community fragments merge.
# After that, switching requires strictly more votes. Each switch then increases the total votes that agree with their
# library's label, so labels converge to a fixed point without oscillating.
GROWING_ITERATIONS = 4

# People in many libraries are a weaker signal for each one. Their vote weight is halved at this library count.
HALF_VOTE_LIBRARIES = 100
FULL_VOTE = 10


def find_communities(members: DataFrame) -> DataFrame:
    """Assign each library a `community` and count how many of its `shared_people` have it as their primary community.

    Each community is named after its lexicographically smallest library name. A person's primary community is the one
    with the most of their libraries. A library is a singleton community if it shares no members, or shares only one
    person and no community contains at least half of that person's libraries.
    """
    members = materialize(members.select("name", "person"))
    people = add_group_aggregates(
        force_shuffle_join(filter_not_null(members, "person")),
        ["person"],
        libraries=F.count("*"),
    )
    vote_weight = ceil(
        FULL_VOTE / (1 + F.pow(col("libraries") / HALF_VOTE_LIBRARIES, 2))
    )
    edges = materialize(
        people.filter("libraries > 1")
        .withColumn("vote", vote_weight)
        .repartition("name")
    )

    labels = (
        edges.groupBy("name")
        .agg(F.sum("vote").alias("volume"))
        .withColumn("label", col("name"))
    )
    for iteration in count():
        propagated = _propagate_labels(
            edges, labels, follow_ties=iteration < GROWING_ITERATIONS
        )
        labels, metrics = materialize_with_metrics(propagated, moved=count_if("moved"))
        if not metrics["moved"]:
            break

    singleton_key = when((col("shared_people") == 1) & ~col("is_anchored"), col("name"))
    labels = force_shuffle_join(labels.withColumn("alone", singleton_key))
    communities = add_group_aggregates(
        labels, ["label", "alone"], community=F.min("name"), community_size=F.count("*")
    )
    return (
        members.select("name")
        .distinct()
        .join(force_shuffle_join(communities), "name", "left")
        .select(
            "name",
            coalesce("community", "name").alias("community"),
            coalesce("community_size", lit(1)).alias("community_size"),
            coalesce("shared_people", lit(0)).alias("shared_people"),
            coalesce(when(isnull("alone"), col("people_at_home")), lit(0)).alias(
                "people_at_home"
            ),
        )
    )


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, follow_ties: bool
) -> DataFrame:
    """Assign each person their libraries' most common label, then relabel each library by its members' weighted vote.

    Ties go to the label with the higher total vote weight. Unless `follow_ties` is set, a library keeps its current
    label when that label is tied for first.
    """
    weighted = add_group_aggregates(
        force_shuffle_join(labels.select("name", "label", "volume")),
        ["label"],
        weight=F.sum("volume"),
    )
    labeled_edges = skew_join_lookup(
        force_shuffle_join(edges),
        weighted.select("name", struct("weight", "label").alias("held")),
        ["name"],
    )
    person_labels = (
        labeled_edges.groupBy("person", "held")
        .agg(F.count("*").alias("votes"))
        .groupBy("person")
        .agg(
            F.max(struct("votes", "held"))["held"].alias("home"),
            F.max("votes").alias("at_home"),
        )
    )
    prefer_current = (col("home") == col("held")) & lit(not follow_ties)
    best_label = F.max(struct("votes", prefer_current, "home", "people", "is_anchored"))
    return (
        skew_join_lookup(force_shuffle_join(labeled_edges), person_labels, ["person"])
        .groupBy("name", "held", "home")
        .agg(
            F.sum("vote").alias("votes"),
            F.count("*").alias("people"),
            F.max(2 * col("at_home") >= col("libraries")).alias("is_anchored"),
        )
        .groupBy("name", "held")
        .agg(
            best_label.alias("winner"),
            F.sum("votes").alias("volume"),
            F.sum("people").alias("shared_people"),
        )
        .select(
            "name",
            "volume",
            "shared_people",
            "winner.is_anchored",
            col("winner.home.label").alias("label"),
            col("winner.people").alias("people_at_home"),
            (col("winner.home.label") != col("held.label")).alias("moved"),
        )
    )
