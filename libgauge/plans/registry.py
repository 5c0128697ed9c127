"""Parsing, lookups, conflict detection and upserts for the registry of tracked libraries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    forall,
    inline,
    lit,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from libgauge.functions import json
from libgauge.functions.text import is_null_or_empty
from libgauge.operators.extremes import max_struct, deduplicate_by_max, filter_not_null
from libgauge.operators.ordered import Ordering, position, add_window_columns
from libgauge.operators.skew import skew_join_lookup, look_up
from libgauge.schemas import REQUIRED_REGISTRY_FIELDS

ENTRY_FIELDS = (*REQUIRED_REGISTRY_FIELDS, "notes")
UNIQUE_KEY_CHECKS = {
    "shared_name": ("name",),
    "shared_package": ("pypi_package",),
    "shared_repo": ("github_owner", "github_repo"),
}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Explode each document's `libraries` array into one row per entry. An invalid document yields a single row.

    `reason` is null for valid entries. Otherwise it holds the rejection reason, with the input in `rejected_text`.
    """
    libraries = col("top.libraries")
    document_rejection_reason = (
        when(is_null_or_empty("body"), "empty")
        .when(col("document").isNull(), "invalid_json")
        .when(col("top").isNull(), "not_an_object")
        .when(libraries.isNotNull() & col("items").isNull(), "libraries_not_an_array")
    )
    items = (
        json.with_document(documents, col("body"))
        .withColumn("top", json.members("document", "libraries"))
        .withColumn("items", json.elements(libraries))
        .withColumn("fault", document_rejection_reason)
        .select(
            "file_id",
            "submitted_at",
            "fault",
            when(col("fault").isNotNull(), col("body")).alias("body"),
            posexplode_outer("items").alias("entry_pos", "item"),
        )
        .filter("entry_pos IS NOT NULL OR fault IS NOT NULL")
        .withColumn("entry", json.members("item", *ENTRY_FIELDS))
        .withColumns({name: json.as_text(col("entry")[name]) for name in ENTRY_FIELDS})
        .withColumn("reason", coalesce("fault", _entry_rejection_reason()))
    )
    rejected_text = when(col("reason").isNotNull(), coalesce("body", to_json("item")))
    return items.select(
        "file_id",
        "submitted_at",
        "entry_pos",
        *ENTRY_FIELDS,
        "reason",
        rejected_text.alias("rejected_text"),
    )


def _entry_rejection_reason() -> Column:
    reason = when(col("entry").isNull(), "entry_not_an_object")
    for name in REQUIRED_REGISTRY_FIELDS:
        reason = reason.when(~json.is_present(col("entry")[name]), f"missing_{name}")
        reason = reason.when(col(name).isNull(), f"mistyped_{name}")
    return reason


def get_valid_entries(parsed: DataFrame) -> DataFrame:
    """Return the valid entries from parsed documents."""
    return parsed.filter("reason IS NULL").select(
        "file_id", "submitted_at", "entry_pos", *ENTRY_FIELDS
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return rejected entries and documents. `entry_pos` is null for document-level rejections."""
    return parsed.filter("reason IS NOT NULL").select(
        "file_id", "entry_pos", "reason", "rejected_text"
    )


def packages(registry: DataFrame) -> DataFrame:
    """Return the distinct registered packages as `pypi_name`."""
    return (
        filter_not_null(registry, "pypi_package")
        .select(col("pypi_package").alias("pypi_name"))
        .distinct()
    )


def filter_registered(
    df: DataFrame, registry: DataFrame, split_hot: bool = False
) -> DataFrame:
    """Keep the rows whose `pypi_name` is a registered package.

    Apply this after aggregating. Spark pushes the semi join down to the scan if the registry is small enough to
    broadcast, and otherwise joins the aggregated rows, so raw downloads are never shuffled by package. The shuffle
    join partitions by package, which later steps reuse; set `split_hot` to split skewed keys if the number of rows
    per package is unbounded.
    """
    if split_hot:
        return skew_join_lookup(df, packages(registry), ["pypi_name"], "left_semi")
    return df.join(packages(registry), "pypi_name", "left_semi")


def map_packages_to_names(registry: DataFrame) -> DataFrame:
    """Map each `pypi_name` to its display `name`, using the entry with the highest `entry_no`."""
    by_package = filter_not_null(registry, "pypi_package").groupBy(
        col("pypi_package").alias("pypi_name")
    )
    return by_package.agg(max_by("name", "entry_no").alias("name"))


def map_names_to_packages(registry: DataFrame) -> DataFrame:
    """Map each display `name` to its `pypi_name`, using the entry with the highest `entry_no`."""
    return (
        filter_not_null(registry, "name")
        .groupBy("name")
        .agg(max_by("pypi_package", "entry_no").alias("pypi_name"))
    )


def find_conflicts(registry: DataFrame) -> DataFrame:
    """Return one row per entry and violation: a missing field, or a duplicate name, package or repository."""
    key_structs = [
        struct(lit(problem).alias("problem"), array(*fields).alias("value"))
        for problem, fields in UNIQUE_KEY_CHECKS.items()
    ]
    entry_keys = registry.select("entry_no", inline(array(*key_structs))).filter(
        _all_non_empty(col("value"))
    )
    by_key = entry_keys.groupBy("problem", "value")
    key_counts = by_key.agg(
        count("*").alias("group_size"), F.max("entry_no").alias("last_entry_no")
    )
    incomplete = registry.filter(~_all_non_empty(array(*REQUIRED_REGISTRY_FIELDS)))
    return (
        look_up(entry_keys, key_counts.filter("group_size > 1"), ["problem", "value"])
        .drop("value")
        .unionByName(
            incomplete.select("entry_no", lit("missing_field").alias("problem")),
            allowMissingColumns=True,
        )
    )


def _all_non_empty(values: Column) -> Column:
    return forall(values, lambda value: value.isNotNull() & (value != ""))


def upsert_entries(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the latest submitted entry for each name into the registry, returning one row per name.

    Inserted and updated entries get the highest `entry_no` values, in submission order, so they take precedence in
    later lookups. `change_type` and `source_file_id` record the outcome of the merge.
    """
    fields = [name for name in ENTRY_FIELDS if name != "name"]
    order_columns = ["submitted_at", "file_id", "entry_pos"]
    latest = (
        entries.groupBy("name")
        .agg(max_struct([*order_columns, *fields]).alias("won"))
        .select("name", "won.*")
    )
    updates = add_window_columns(latest, Ordering([], order_columns), turn=position())
    source = updates.select("name", "file_id", "turn", struct(*fields).alias("new"))
    existing = deduplicate_by_max(
        registry.select("entry_no", *ENTRY_FIELDS), ["name"], "entry_no"
    )
    target = existing.select("name", "entry_no", struct(*fields).alias("old"))

    change_type = (
        when(col("old").isNull(), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    last_entry_no = coalesce(registry.select(F.max("entry_no")).scalar(), lit(0))
    entry_no = when(change_type == "unchanged", col("entry_no")).otherwise(
        last_entry_no + col("turn")
    )
    return target.join(source, "name", "full").select(
        entry_no.alias("entry_no"),
        "name",
        *(coalesce("new", "old")[name].alias(name) for name in fields),
        change_type.alias("change_type"),
        col("file_id").alias("source_file_id"),
    )
