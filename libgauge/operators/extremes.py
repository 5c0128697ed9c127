"""Operators for selecting the maximum rows per key, with or without ties, and the top N rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from libgauge.operators.skew import look_up


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum value of `column` per key."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def filter_max_rows(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the rows with the maximum `column` per key, including ties. Null keys and null values are dropped.

    The maxima are computed from these columns alone, with partial aggregation before the shuffle, and applied with a
    semi join. A window would sort all rows and send a hot key's entire history to one task.
    """
    non_null_df = filter_not_null(df, *keys, column)
    return look_up(
        non_null_df,
        max_per_key(non_null_df, keys, column),
        [*keys, column],
        "left_semi",
    )


def max_struct(columns: Sequence[str], condition: Column | None = None) -> Column:
    """Build an aggregate that returns the maximum row as a struct, comparing columns in order with nulls lowest."""
    row = struct(*columns)
    return F.max(row if condition is None else when(condition, row))


def deduplicate_by_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep the row with the maximum `column` per key, breaking ties by the highest remaining values in column order.

    Null keys and null values are dropped. Full rows are only compared when they tie for a key's maximum.
    """
    tiebreakers = [name for name in df.columns if name not in (*keys, column)]
    deduped_df = (
        filter_max_rows(df, keys, column)
        .groupBy(*keys)
        .agg(max_struct([column, *tiebreakers]).alias("_row"))
    )
    return deduped_df.select(*keys, "_row.*").select(*df.columns)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows per key, with the row number in `place`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def top(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the global top `n` rows, with the row number in `place`. Only these rows move to a single partition."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this predicate is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))
