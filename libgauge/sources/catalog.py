"""Access to existing tables in the user's catalog that are shared with other readers and writers."""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from libgauge.sources.table import WriteResult

# Overwriting a table in one of these formats deletes its files before the new ones are written.
PLAIN_FILE_PROVIDERS = ("parquet", "orc", "avro", "json", "csv", "hive")
VERSION_SUFFIX = r"(\.version-[0-9a-f]{32})?/?$"


class InvalidTableError(ValueError):
    """Raised when a catalog table is missing or has an incompatible schema or partitioning."""


def quoted(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote each part of a qualified table or view name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


@dataclass(frozen=True)
class CatalogTable:
    """A table `[namespace.]name` with all columns of `schema`, in any order. Extra columns are written as null."""

    spark: SparkSession
    name: str
    schema: StructType

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by other writers since the last read."""
        return self._checked().select(*self.schema.names).to(self.schema)

    def append(self, df: DataFrame) -> WriteResult:
        """Append rows to the table. They become visible only after the write completes."""
        aligned_df, observation = self._arranged(df)
        aligned_df.write.insertInto(quote_identifier(self.name))
        return WriteResult(observation.get["rows"])

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the table atomically, so readers see the old data until the write completes.

        Transactional formats support this natively. A plain file-based table is repointed to a new sibling
        directory, and the old directory is retained for in-flight readers.
        """
        aligned_df, observation = self._arranged(df)
        table = quote_identifier(self.name)
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        }
        if metadata.get("Provider", "").lower() not in PLAIN_FILE_PROVIDERS:
            aligned_df.writeTo(table).overwrite(lit(True))
            return WriteResult(observation.get["rows"])
        if "# Partition Information" in metadata:
            raise InvalidTableError(
                f"{self.name} is partitioned, so its rows cannot be replaced in one step"
            )

        version = uuid.uuid4().hex
        location = quote_literal(
            re.sub(VERSION_SUFFIX, f".version-{version}", metadata["Location"], count=1)
        )
        staging_table = quote_identifier(f"{self.name}_draft_{version}")
        self.spark.sql(f"CREATE TABLE {staging_table} LIKE {table} LOCATION {location}")
        try:
            aligned_df.write.insertInto(staging_table)
        finally:
            # The explicit location makes the staging table external, so dropping it keeps its files.
            self.spark.sql(f"DROP TABLE {staging_table}")
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
        return WriteResult(observation.get["rows"])

    def _checked(self) -> DataFrame:
        table = quote_identifier(self.name)
        if not self.spark.catalog.tableExists(table):
            raise InvalidTableError(f"There is no table {self.name} in the catalog")
        self.spark.catalog.refreshTable(table)
        table_df = self.spark.table(table)
        if missing_columns := [
            name
            for name in self.schema.names
            if name not in map(str.lower, table_df.columns)
        ]:
            raise InvalidTableError(
                f"The table {self.name} lacks the columns {', '.join(missing_columns)}"
            )
        return table_df

    def _arranged(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Align the DataFrame with the table's column order and attach an observation that counts written rows."""
        columns = [
            (
                col(name.lower()) if name.lower() in self.schema.names else lit(None)
            ).alias(name)
            for name in self._checked().columns
        ]
        observation = Observation()
        return (
            df.select(*columns).observe(observation, count("*").alias("rows")),
            observation,
        )
