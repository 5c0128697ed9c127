"""Surrogate key generation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, pmod, row_number, xxhash64

NUM_ID_BUCKETS = 4_096


def assign_surrogate_keys(
    rows: DataFrame, natural_key: str, id_column: str, after: int
) -> DataFrame:
    """Assign each row a unique ID greater than `after`. Rows must be unique on `natural_key`.

    Keys are hashed into buckets, which generate interleaved ID sequences in parallel. IDs are deterministic for a
    given set of keys, so a retried task produces the same IDs.
    """
    bucket = pmod(xxhash64(natural_key), lit(NUM_ID_BUCKETS))
    index_in_bucket = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(natural_key))
        .cast("bigint")
        - 1
    )
    return rows.withColumn(
        id_column, index_in_bucket * NUM_ID_BUCKETS + bucket + after + 1
    )
