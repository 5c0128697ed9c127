"""Detect renamed or transferred repositories whose owner or name no longer matches the registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    substring_index,
    when,
)

from libgauge.functions import json
from libgauge.operators.extremes import filter_not_null
from libgauge.operators.graph import find_roots
from libgauge.operators.skew import look_up
from libgauge.session import materialize

FOUND, REDIRECTED, GONE = 200, 301, 404
ADDRESS_PATTERN = r"\A[^/]+/[^/]+\z"


def _address_struct(owner: Column, repo: Column) -> Column:
    return struct(owner.alias("owner"), repo.alias("repo"))


def get_latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return the latest conclusive lookup per `address`: its `status` and, in `names`, the address in its response."""
    status = col("status_code")
    conclusive_lookups = filter_not_null(lookups, "owner", "repo").filter(
        status.isin(FOUND, REDIRECTED, GONE)
    )
    target_name = when(status == FOUND, json.member("document", "full_name")).otherwise(
        json.member("document", "target")
    )
    target_address = _address_struct(
        substring_index("named", "/", 1), substring_index("named", "/", -1)
    )
    latest = max_by(
        struct(status.alias("status"), target_address.alias("names")),
        struct("collected_at", "lookup_id"),
    )
    return (
        json.with_document(conclusive_lookups, when(status != GONE, col("body")))
        .withColumn("named", json.as_text(target_name))
        .filter((status == GONE) | col("named").rlike(ADDRESS_PATTERN))
        .groupBy(_address_struct(col("owner"), col("repo")).alias("address"))
        .agg(latest.alias("latest"))
        .select("address", "latest.*")
    )


def resolve_repo_redirects(registry: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the registry entries whose lookup points to another address, with their redirect chains resolved.

    The `outcome` is `moved` if the final repository exists, `gone` if it does not, `unchecked` if the final
    address has no conclusive lookup, and `loop` if the redirects form a cycle.
    """
    latest_lookups = materialize(get_latest_lookups(lookups))
    redirect_edges = (
        latest_lookups.filter(col("status") == REDIRECTED)
        .select("address", "names")
        .toDF("node", "parent")
    )
    is_found = col("status") == FOUND
    redirect_chains = (
        latest_lookups.filter(col("status") != GONE)
        .join(
            find_roots(redirect_edges).withColumnRenamed("node", "address"),
            "address",
            "left",
        )
        .select(
            "address",
            when(is_found, col("address")).otherwise(col("root")).alias("end"),
            when(is_found, 0).otherwise(col("depth")).cast("int").alias("redirects"),
        )
    )
    outcome = (
        when(isnull("end"), "loop")
        .when(isnull("status"), "unchecked")
        .when(is_found, "moved")
    )
    resolved = look_up(
        redirect_chains,
        latest_lookups.withColumnRenamed("address", "end"),
        ["end"],
        "left",
    ).select(
        "address",
        outcome.otherwise("gone").alias("outcome"),
        "redirects",
        when(is_found, col("names")).alias("new"),
    )

    entries = filter_not_null(registry, "github_owner", "github_repo")
    entries = entries.withColumn(
        "address", _address_struct(col("github_owner"), col("github_repo"))
    )
    registered = entries.select(
        col("address").alias("new"), lit(True).alias("is_registered")
    ).distinct()
    changes = look_up(
        resolved.filter(~col("new").eqNullSafe(col("address"))),
        registered,
        ["new"],
        "left",
    )
    return look_up(entries, changes, ["address"]).select(
        "entry_no",
        "name",
        "github_owner",
        "github_repo",
        "outcome",
        "redirects",
        col("new.owner").alias("new_owner"),
        col("new.repo").alias("new_repo"),
        when(isnotnull("new"), isnotnull("is_registered")).alias("already_registered"),
    )
