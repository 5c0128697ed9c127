"""Feature transforms for heavy-tailed counts with missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, log1p, when


def log1p_or_zero(value: Column | str) -> Column:
    """Return ln(1 + value), or 0 if the value is null or negative."""
    return log1p(greatest(value, lit(0)))


def indicator(condition: Column) -> Column:
    """Return 1.0 if the condition is true, or 0.0 if it is false or null."""
    return when(condition, 1.0).otherwise(0.0)
