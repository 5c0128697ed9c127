"""String normalization for package names and interpreter versions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
)


def normalize_package_name(name: Column | str) -> Column:
    """Trim a package name, lowercase its ASCII letters and collapse each run of `-`, `_` and `.` into one `-`."""
    return regexp_replace(
        translate(trim(name), ascii_uppercase, ascii_lowercase), "[-_.]+", "-"
    )


def extract_minor_version(version: Column | str) -> Column:
    """Extract a version's `major.minor` prefix, such as 3.10 from 3.10.4, or null if it has none."""
    return regexp_substr(version, lit(r"\A[0-9]+\.[0-9]+"))


def is_null_or_empty(col_name: str) -> Column:
    """Check whether a string column is null or empty."""
    return col(col_name).isNull() | (col(col_name) == "")
