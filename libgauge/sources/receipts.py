"""Track the inputs a table has ingested, so jobs can detect new data by content rather than by timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from libgauge.sources.table import PartitionSpec, Table, only


class ReceiptStore:
    """Ingestion receipts stored alongside a table, visible only once the corresponding table commit succeeds.

    A job first stages its receipts with `prepare`, then commits its write with `marks`. If it fails in between,
    the staged receipts are never read and the next attempt overwrites them. Use one instance per commit.
    """

    def __init__(self, table: Table, name: str, schema: StructType):
        self.issued = table.commit().marks.get(name, 0)
        self.marks = {name: self.issued + 1}
        self._store = Table(
            table.spark,
            f"{table.location}/{name}",
            schema,
            PartitionSpec(lit(str(self.issued + 1))),
        )

    def all(self) -> DataFrame:
        """Return the receipts for all committed writes."""
        return self._store.read(lambda partition: int(partition) <= self.issued)

    def latest(self) -> DataFrame:
        """Return the receipts for the latest committed write."""
        return self._store.read(only(self.issued))

    def prepare(self, receipts_df: DataFrame) -> tuple[DataFrame, int]:
        """Stage the receipts for the next commit and return the stored DataFrame and its row count."""
        write_result = self._store.replace(receipts_df, only(self.issued + 1))
        return self._store.read_written(write_result), write_result.rows
