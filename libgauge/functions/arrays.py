"""Per-row array operations that avoid the shuffle of an explode followed by a groupBy."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    from_json,
    greatest,
    lit,
    try_add,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array from a single literal. `F.lit` builds one expression per element, which is slow for long lists."""
    return from_json(lit(json.dumps(values, default=str)), f"array<{element_type}>")


def array_sum(values: Column) -> Column:
    """Sum an integer array, treating null elements as 0. Return null for a null array or on overflow."""
    zero = lit(0).cast("bigint")
    return aggregate(values, zero, lambda acc, x: try_add(acc, coalesce(x, zero)))


def array_sum_float(values: Column) -> Column:
    """Sum a floating-point array. The elements must not be null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def last_elements(values: Column, length: int) -> Column:
    """Return the last `length` elements, or the whole array if it is shorter."""
    return F.slice(values, greatest(array_size(values) - length + 1, lit(1)), length)
