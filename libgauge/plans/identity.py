"""Entity resolution: assign surrogate keys to names, link renamed libraries and group forks into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from libgauge.functions import json
from libgauge.operators.extremes import max_struct, filter_not_null
from libgauge.operators.graph import connected_components, find_roots
from libgauge.operators.keys import assign_surrogate_keys
from libgauge.operators.skew import skew_join_lookup, look_up
from libgauge.plans import payloads
from libgauge.session import materialize

CLAIM_KEY = ("owner", "target")


def assign_new_library_ids(
    names: DataFrame, existing_ids: DataFrame, max_id: int
) -> DataFrame:
    """Assign a `library_id` greater than `max_id` to every name that does not have one yet."""
    new_names = (
        filter_not_null(names, "name")
        .select("name")
        .distinct()
        .join(existing_ids, "name", "left_anti")
    )
    return assign_surrogate_keys(new_names, "name", "library_id", max_id)


def join_library_id(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Look up `library_id` by name and add it as the first column; it is null for a null name."""
    return look_up(df, ids.select("name", "library_id"), ["name"], "left").select(
        "library_id", *df.columns
    )


def audit_id_usage(
    ids: DataFrame,
    first_load_ids: DataFrame,
    repo_rows: DataFrame,
    download_rows: DataFrame,
) -> DataFrame:
    """Report each name's current id, its id after the first load, and the counts of re-keyed rows with the current id."""
    usage = ids.join(
        first_load_ids.select("name", col("library_id").alias("first_load_id")),
        "name",
        "left",
    )
    for column, df in {"repo_rows": repo_rows, "download_rows": download_rows}.items():
        usage = usage.join(
            df.groupBy("library_id").agg(count("*").alias(column)), "library_id", "left"
        )
    count_columns = ["repo_rows", "download_rows"]
    return usage.fillna(0, count_columns).select(
        "name", "library_id", "first_load_id", "load_no", *count_columns
    )


def resolve_identity_groups(
    registry: DataFrame, repo_snapshots: DataFrame, download_snapshots: DataFrame
) -> DataFrame:
    """Group the names that are transitively linked by having shared a repository or a package at any time."""

    def select_claims(
        df: DataFrame, is_registered: bool, owner: Column, target: str
    ) -> DataFrame:
        return df.select("name", owner, target, lit(is_registered)).toDF(
            "name", "owner", "target", "is_registered"
        )

    # Packages use an empty owner; the slash distinguishes them from repositories whose owner name is empty.
    package_owner = lit("")
    repo_owner = concat("github_owner", lit("/"))
    all_claims = (
        select_claims(registry, True, repo_owner, "github_repo")
        .union(select_claims(registry, True, package_owner, "pypi_package"))
        .union(
            select_claims(repo_snapshots, False, repo_owner, "github_repository_name")
        )
        .union(select_claims(download_snapshots, False, package_owner, "pypi_name"))
    )
    distinct_claims = materialize(filter_not_null(all_claims, "name").distinct())

    # The graph algorithm iterates on numeric node ids. Materialize them so that recomputation cannot change them.
    nodes = distinct_claims.groupBy("name").agg(
        F.max("is_registered").alias("is_registered")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    node_claims = look_up(
        filter_not_null(distinct_claims, *CLAIM_KEY),
        nodes.select("name", "node"),
        ["name"],
    )
    members = nodes.join(
        connected_components(build_claim_edges(node_claims)), "node", "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))
    groups = members.groupBy("component").agg(
        F.min("name").alias("group_name"), count("*").alias("group_size")
    )
    return look_up(
        members, groups.filter("group_size > 1"), ["component"], "left"
    ).select(
        "name",
        coalesce("group_name", "name").alias("group_name"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "is_registered",
    )


def build_claim_edges(claims: DataFrame) -> DataFrame:
    """Link each `node` to the smallest node with the same target, giving the same connectivity as all-pairs edges."""
    node_bounds = claims.groupBy(*CLAIM_KEY).agg(
        F.min("node").alias("low"), F.max("node").alias("highest")
    )
    shared_targets = node_bounds.filter("low < highest").drop("highest")
    return (
        look_up(claims, shared_targets, CLAIM_KEY)
        .filter("node > low")
        .select(col("node").alias("high"), "low")
    )


def find_retired_names(groups: DataFrame) -> DataFrame:
    """Return the names whose group from `resolve_identity_groups` has no member in the registry."""
    registered_groups = groups.filter("is_registered").select("group_name").distinct()
    return look_up(groups, registered_groups, ["group_name"], "left_anti").select(
        "name"
    )


def assign_group_ids(
    groups: DataFrame, existing_ids: DataFrame, max_id: int
) -> DataFrame:
    """Return one row per identity group, with the smallest existing `library_id` among its names or else a new one.

    If several groups would reuse the same id after a split, the first by group name keeps it.
    """
    candidate_ids = (
        groups.join(existing_ids, "name", "left")
        .groupBy("group_name", "group_size")
        .agg(F.min("library_id").alias("library_id"))
    )
    first_group = F.min(struct("group_name", "group_size")).alias("first")
    reused_ids = (
        filter_not_null(candidate_ids, "library_id")
        .groupBy("library_id")
        .agg(first_group)
        .select("first.*", "library_id")
    )
    unassigned_groups = candidate_ids.join(reused_ids, "group_name", "left_anti")
    return reused_ids.unionByName(
        assign_surrogate_keys(unassigned_groups, "group_name", "library_id", max_id)
    )


def map_names_to_ids(
    groups: DataFrame, libraries: DataFrame, existing_ids: DataFrame
) -> DataFrame:
    """Map every name to its `library_id`. A name no longer in any table inherits the id of its library's other names."""
    current_ids = look_up(groups, libraries.drop("group_size"), ["group_name"]).select(
        "name", "library_id"
    )
    successor_ids = (
        existing_ids.join(current_ids.toDF("name", "successor"), "name")
        .groupBy("library_id")
        .agg(F.min("successor").alias("successor"))
    )
    former_names = skew_join_lookup(
        existing_ids.join(current_ids, "name", "left_anti"),
        successor_ids,
        ["library_id"],
        "left",
    )
    return current_ids.union(
        former_names.select("name", coalesce("successor", "library_id"))
    )


def add_previous_ids(
    mart: DataFrame, ids: DataFrame, previous_ids: DataFrame
) -> DataFrame:
    """Add each library's number of previous ids, and the one it retained, to a mart keyed by `library_id`."""
    by_library = ids.join(previous_ids.toDF("name", "earlier_id"), "name").groupBy(
        "library_id"
    )
    id_history = by_library.agg(
        F.max(when(col("earlier_id") == col("library_id"), col("earlier_id"))).alias(
            "first_load_id"
        ),
        count_distinct("earlier_id").alias("earlier_ids"),
    )
    return id_history.join(mart, "library_id", "right").fillna(0, "earlier_ids")


def build_fork_families(responses: DataFrame) -> DataFrame:
    """Resolve every repository to the root of its fork tree, and add each family's size and total stars."""

    def extract_integer(path: str) -> Column:
        return json.as_integer(json.member("document", path))

    repo_records = payloads.parse_repo_documents(responses).select(
        "collected_at",
        "request_id",
        extract_integer("id").alias("repo_id"),
        extract_integer("parent.id").alias("parent_id"),
        coalesce(extract_integer("stargazers_count"), lit(0)).alias("stars"),
    )
    latest_record = max_struct(["collected_at", "request_id", "parent_id", "stars"])
    latest = repo_records.groupBy("repo_id").agg(latest_record.alias("latest"))
    repositories = materialize(
        filter_not_null(latest, "repo_id").select(
            "repo_id", "latest.parent_id", "latest.stars"
        )
    )

    edges = (
        filter_not_null(repositories, "parent_id")
        .select("repo_id", "parent_id")
        .toDF("node", "parent")
    )
    is_root = col("parent_id").isNull()
    with_roots = repositories.join(
        find_roots(edges).withColumnRenamed("node", "repo_id"), "repo_id", "left"
    ).select(
        *repositories.columns,
        when(is_root, col("repo_id")).otherwise(col("root")).alias("root_id"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
    )
    by_root = filter_not_null(with_roots, "root_id").groupBy("root_id")
    family_totals = by_root.agg(
        count("*").alias("family_size"), F.sum("stars").alias("family_stars")
    )
    return skew_join_lookup(with_roots, family_totals, ["root_id"], "left")
