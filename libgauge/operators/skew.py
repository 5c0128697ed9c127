"""Joins and duplicate handling for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from libgauge.schemas import TEXT, get_columns_of_type
from libgauge.session import cached, materialize, materialize_with_metrics

HOT_KEY_ROWS = 10_000
COPIES_PER_BLOCK = 10_000

# Broadcast limits: a whole table up to this measured size, otherwise only the rows for this many keys.
MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_KEYS = 1_000
BYTES_PER_FIELD = 16
NESTED_TYPES = (ArrayType, MapType, StructType)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with their row count as `size`, or None if there are none."""
    key_counts = rows.groupBy(*keys).agg(count("*").alias("size"))
    with cached(key_counts.filter(col("size") > HOT_KEY_ROWS)) as hot_keys:
        return materialize(hot_keys) if hot_keys.count() else None


def skew_join_lookup(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join distinct rows to a lookup with one row per key (null-safe), allowing hot keys to be split across tasks.

    Spark broadcasts `per_key` if its measured size is small. Otherwise adaptive query execution (AQE) splits the
    skewed partitions of `rows`, but only if both sides come directly from a shuffle and no later step relies on the
    join's partitioning. A plain join to an aggregate meets neither condition; a null-safe join meets both.
    """
    aliases = {key: f"_key_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(per_key.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a shuffle sort-merge join, regardless of estimated size.

    Intended for iterative joins, where a broadcast would pass through the driver on every iteration.
    """
    return rows.hint("merge")


def attach_splitting(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    hot: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Join like `skew_join_lookup`, but without shuffling rows with `hot` keys (from `find_hot_keys`).

    Only the `per_key` rows for the hottest keys are broadcast. AQE cannot be relied on to split these keys:
    it detects skew by compressed size, and repeated keys compress to almost nothing.
    """
    if hot is None:
        return skew_join_lookup(rows, per_key, keys, how)
    top_keys = broadcast(
        hot.orderBy(desc("size"), *keys).limit(MAX_BROADCAST_KEYS).select(*keys)
    )
    hot_lookup = broadcast(skew_join_lookup(per_key, top_keys, keys, "left_semi"))
    hot_joined = skew_join_lookup(
        skew_join_lookup(rows, top_keys, keys, "left_semi"), hot_lookup, keys, how
    )
    return skew_join_lookup(
        skew_join_lookup(rows, top_keys, keys, "left_anti"),
        per_key.hint("merge"),
        keys,
        how,
    ).unionByName(hot_joined)


def look_up(
    rows: DataFrame, per_key: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `skew_join_lookup`, for large raw tables that are expensive to shuffle and may contain duplicates.

    If `per_key` is small enough, it is broadcast to avoid shuffling `rows`. Otherwise rows with hot keys use a
    broadcast join and the rest use a shuffle join.
    """
    per_key, can_broadcast = _check_broadcastable(per_key)
    if can_broadcast:
        return skew_join_lookup(rows, broadcast(per_key), keys, how)
    hot_keys = find_hot_keys(rows, keys)
    return attach_splitting(
        rows,
        per_key.hint("merge") if hot_keys is None else per_key,
        keys,
        hot_keys,
        how,
    )


def left_join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe left join in which a key may have many distinct rows on either side.

    AQE never splits the right side of a left join. Unless that side is small enough to broadcast,
    the result is built as the union of an inner join and the unmatched left rows.
    """
    right, can_broadcast = _check_broadcastable(right)
    if can_broadcast:
        return skew_join_lookup(left, broadcast(right), keys, "left")
    unmatched = skew_join_lookup(
        left, right.select(*keys).distinct(), keys, "left_anti"
    )
    return skew_join_lookup(left, right.hint("merge"), keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def _check_broadcastable(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it can be broadcast. The session config can disable broadcasting.

    If the plan's size estimate is within the session's auto-broadcast threshold, the input is returned as is.
    Otherwise it is materialized, and its in-memory size is measured during the write.
    """
    broadcast_threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= broadcast_threshold
    ):
        return rows, True
    nested_as_json = [
        to_json(field.name)
        for field in rows.schema
        if isinstance(field.dataType, NESTED_TYPES)
    ]
    row_text = concat_ws("", *get_columns_of_type(rows.schema, TEXT), *nested_as_json)
    row_bytes = octet_length(row_text) + BYTES_PER_FIELD * len(rows.columns)
    materialized, metrics = materialize_with_metrics(rows, size=F.sum(row_bytes))
    return (
        materialized,
        (metrics["size"] or 0) <= MAX_BROADCAST_BYTES and broadcast_threshold >= 0,
    )


def add_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window would, without shuffling a whole group to one task."""
    per_key = rows.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return skew_join_lookup(rows, per_key, keys)


def deduplicate_with_counts(rows: DataFrame, name: str = "copies") -> DataFrame:
    """Deduplicate rows and add each row's occurrence count. Nulls compare as equal."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(name))


def expand_duplicates_sorted(
    rows: DataFrame, order: Sequence[str], name: str = "copies"
) -> DataFrame:
    """Restore the duplicates removed by `deduplicate_with_counts` and sort the result.

    Each row's copies are split into blocks, which are repartitioned across tasks before being exploded. A per-copy
    hash then salts the sort key, so that duplicates remain evenly distributed in the result.
    """
    copy_count = col(name)
    block_start = col("_start")
    return (
        rows.withColumn(
            "_start",
            explode(
                sequence(lit(0).cast("bigint"), copy_count - 1, lit(COPIES_PER_BLOCK))
            ),
        )
        .withColumn("_block", xxhash64(block_start, *rows.columns))
        .repartition("_block")
        .withColumn(
            "_copy",
            explode(
                sequence(
                    block_start, least(block_start + COPIES_PER_BLOCK, copy_count) - 1
                )
            ),
        )
        .withColumn("_copy", xxhash64("_block", "_copy"))
        .orderBy(*order, "_copy")
        .drop(name, "_start", "_block", "_copy")
    )
