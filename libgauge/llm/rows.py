"""Arrow conversion helpers for returning rows from Python tasks to Spark."""

from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType


def to_spark_type(arrow_type: pa.DataType) -> DataType:
    """Convert an Arrow type to a Spark type. A struct type can be used as a row schema."""
    return from_arrow_type(arrow_type)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.StructType, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield record batches of at most `batch_size` rows, so that a task never holds all of its output in memory."""
    return (
        pa.RecordBatch.from_struct_array(pa.array(batch, schema))
        for batch in batched(rows, batch_size)
    )
