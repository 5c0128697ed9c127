"""Skew-aware ordered window functions that avoid processing a hot key in a single task.

Rows are first counted per key. Non-skewed keys use a plain window. Rows with hot keys are range-partitioned into
equal-sized slices, regardless of how the sort values are distributed. Each function is evaluated within each slice
and again over the per-slice summaries, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from libgauge.operators.skew import skew_join_lookup, find_hot_keys, look_up
from libgauge.session import materialize_with_metrics

PRECEDING_ROWS = (Window.unboundedPreceding, -1)
ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)

# A window evaluation strategy: `_apply_plain_windows` or `_apply_sliced_windows`.
AddColumns = Callable[..., DataFrame]


@dataclass(frozen=True)
class WindowFunction:
    """A window function of `value` that can be computed slice by slice.

    `over` applies it to a window. `summarize(value, order)` computes the partial aggregate for a slice.
    `combine(local, carry)` merges a row's slice-local result with the result over the slice summaries.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_struct(*columns: str) -> WindowFunction:
    """Return the previous row's columns as a struct, or null for a key's first row."""
    return WindowFunction(
        struct(*columns), lambda row, window: lag(row).over(window), max_by
    )


def lead_struct(*columns: str) -> WindowFunction:
    """Return the next row's columns as a struct, or null for a key's last row."""
    return WindowFunction(
        struct(*columns), lambda row, window: lead(row).over(window), min_by
    )


def last_non_null(column: str) -> WindowFunction:
    """Return the column's last non-null value in the preceding rows."""
    return WindowFunction(
        col(column),
        over=lambda value, window: last(value, ignorenulls=True).over(
            window.rowsBetween(*PRECEDING_ROWS)
        ),
        summarize=lambda value, order: max_by(value, when(value.isNotNull(), order)),
    )


def sum_preceding(column: str) -> WindowFunction:
    """Sum the column over the preceding rows, defaulting to 0 if there are no non-null values."""
    return WindowFunction(
        col(column),
        over=lambda value, window: coalesce(
            F.sum(value).over(window.rowsBetween(*PRECEDING_ROWS)), lit(0)
        ),
        summarize=lambda value, _: F.sum(value),
        combine=lambda local, carry: local + carry,
    )


def sum_over_partition(column: str) -> WindowFunction:
    """Sum the column over all rows with the same key."""
    return WindowFunction(
        col(column),
        over=lambda value, window: F.sum(value).over(window.rowsBetween(*ALL_ROWS)),
        summarize=lambda value, _: F.sum(value),
        combine=lambda _, carry: carry,
    )


def position() -> WindowFunction:
    """Return the 1-based row number within each key."""
    return WindowFunction(
        lit(1),
        over=lambda rows, window: coalesce(
            F.sum(rows).over(window.rowsBetween(*PRECEDING_ROWS)), lit(0)
        )
        + 1,
        summarize=lambda rows, _: F.sum(rows),
        combine=lambda local, carry: local + carry - 1,
    )


@dataclass(frozen=True)
class Ordering:
    """A window's partition `keys` and sort `order`. The order must be unique within each key; null is a valid key.

    If `sized_by` is set, it is used to detect hot keys. For aggregated rows, pass the aggregation's input:
    it is much cheaper to count, and the choice of hot keys never affects the result.
    """

    keys: Sequence[str]
    order: Sequence[str]
    sized_by: DataFrame | None = None


def add_window_columns(
    rows: DataFrame, ordering: Ordering, **functions: WindowFunction
) -> DataFrame:
    """Add one column per function. The input is read more than once, so materialize it if it is expensive to compute."""

    def apply_functions(subset: DataFrame, add_columns: AddColumns) -> DataFrame:
        return add_columns(subset, ordering.keys, ordering.order, **functions)

    return _apply_with_skew_split(rows, ordering, apply_functions)


def collapse_consecutive_runs(
    rows: DataFrame, ordering: Ordering, state: str, describe: Sequence[str] = ()
) -> DataFrame:
    """Collapse each run of consecutive rows with the same `state` (null-safe) into one row (gaps and islands).

    The result contains the keys, the run's `number` within its key and its `length`. The run's `first` and `last`
    rows, and the `next` row after it, are structs of the order, state and `describe` columns.
    """
    keys, order = ordering.keys, ordering.order
    columns = [*order, state, *describe]
    row = struct(*columns)
    previous = col("_previous")
    row_number = col("_position")

    # Emit a boundary before each row that starts a run, and after each key's last row.
    is_run_start = previous.isNull() | ~previous[state].eqNullSafe(col(state))
    start_boundary = when(
        is_run_start,
        struct(row_number.alias("at"), previous.alias("before"), row.alias("after")),
    )
    end_boundary = when(
        isnull("_next"),
        struct(
            (row_number + 1).alias("at"), row.alias("before"), lit(None).alias("after")
        ),
    )

    def find_run_boundaries(subset: DataFrame, add_columns: AddColumns) -> DataFrame:
        window_functions = {
            "_previous": lag_struct(*columns),
            "_next": lead_struct(*order),
            "_position": position(),
        }
        boundaries = (
            add_columns(subset, keys, order, **window_functions)
            .select(*keys, inline(array(start_boundary, end_boundary)))
            .filter("at IS NOT NULL")
        )
        return add_columns(
            boundaries,
            keys,
            ["at"],
            number=position(),
            end=lead_struct("at", "before", "after"),
        )

    return (
        _apply_with_skew_split(rows, ordering, find_run_boundaries)
        .filter(isnotnull("end"))
        .select(
            *keys,
            "number",
            (col("end.at") - col("at")).alias("length"),
            col("after").alias("first"),
            col("end.before").alias("last"),
            col("end.after").alias("next"),
        )
    )


def _apply_with_skew_split(
    rows: DataFrame,
    ordering: Ordering,
    transform: Callable[[DataFrame, AddColumns], DataFrame],
) -> DataFrame:
    """Apply `transform` with plain windows for non-skewed keys and sliced windows for hot keys, then union the results."""
    keys = ordering.keys
    if not keys:
        return transform(rows, _apply_sliced_windows)
    hot_keys = find_hot_keys(
        rows if ordering.sized_by is None else ordering.sized_by, keys
    )
    if hot_keys is None:
        return transform(rows, _apply_plain_windows)
    regular_rows = skew_join_lookup(rows, hot_keys, keys, "left_anti")
    hot_rows = skew_join_lookup(rows, hot_keys, keys, "left_semi")
    return transform(regular_rows, _apply_plain_windows).unionByName(
        transform(hot_rows, _apply_sliced_windows)
    )


def _apply_plain_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: WindowFunction
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: function.over(function.value, window)
            for name, function in functions.items()
        }
    )


def _apply_sliced_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **functions: WindowFunction
) -> DataFrame:
    # Range boundaries are sampled, so materialize once to ensure both downstream reads see the same slices.
    range_partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    sliced, metrics = materialize_with_metrics(
        range_partitioned, slices=F.max("_slice") + 1
    )
    slice_key = [*keys, "_slice"]
    summaries = sliced.groupBy(*slice_key).agg(
        *(
            function.summarize(function.value, struct(*order)).alias(name)
            for name, function in functions.items()
        )
    )
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    carry = struct(
        *(
            function.over(col(name), summary_window).alias(name)
            for name, function in functions.items()
        )
    )
    with_carry = look_up(
        sliced, summaries.select(*slice_key, carry.alias("_carried")), slice_key
    )
    partitioned_by_slice = with_carry.repartitionById(metrics["slices"] or 1, "_slice")
    local_results = _apply_plain_windows(
        partitioned_by_slice, slice_key, order, **functions
    )
    combined = {
        name: function.combine(col(name), col("_carried")[name])
        for name, function in functions.items()
    }
    return local_results.withColumns(combined).drop("_slice", "_carried")
