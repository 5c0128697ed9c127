"""Export data to external systems and publish catalog views."""

from pyspark.sql import DataFrame

from libgauge.sources.catalog import quoted, quote_identifier
from libgauge.sources.inputs import CATALOG, get_format_options, split_location
from libgauge.sources.table import Table


def export(df: DataFrame, location: str, append: bool = False) -> None:
    """Write a DataFrame to a Parquet path, `table::<catalog name>`, or any connector via `<format>::<path_or_table>`.

    The write fails if the target already exists, unless `append` is true. Existing data is never overwritten.
    """
    target_format, target = split_location(location)
    writer = df.write.mode("append" if append else "error")
    if target_format == CATALOG:
        writer.saveAsTable(target)
    else:
        writer.format(target_format).options(
            **get_format_options(df.sparkSession, target_format, target)
        ).save(target)


def publish_view(table: Table, view_name: str) -> None:
    """Point a view in Spark's catalog at the table's newest version, for analysts who read it with plain SQL.

    No row is copied, and readers change over from one version to the next in a single step.
    """
    commit = table.commit()
    schema = table.read(commit=commit).schema
    typed_nulls = ", ".join(
        f"CAST(NULL AS {field.dataType.simpleString()}) {quoted(field.name)}"
        for field in schema
    )
    columns = ", ".join(map(quoted, schema.names))
    select_queries = [
        f"SELECT {columns} FROM parquet.{quoted(path)}" for path in table.paths(commit)
    ]
    view_sql = " UNION ALL ".join(select_queries) or f"SELECT {typed_nulls} WHERE false"
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {quote_identifier(view_name)} AS {view_sql}"
    )
