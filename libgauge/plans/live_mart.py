"""An incremental mart with one row per library, built by merging snapshot batches in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from libgauge import schemas
from libgauge.plans.history import latest_snapshot


def build_library_rows(
    dated_snapshots: DataFrame, yearly_downloads: DataFrame
) -> DataFrame:
    """Return each library's latest snapshot with its `downloads_last_year` and snapshot count."""
    return (
        dated_snapshots.groupBy("name")
        .agg(latest_snapshot().alias("latest"), count("*").alias("snapshots_seen"))
        .join(yearly_downloads, "name", "left")
        .select("*", "latest.*")
        .select(*schemas.LIVE_MART.names)
    )


def add_library_rows(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two outputs of `build_library_rows`. Rows keep the full snapshot so that ties break as in a single batch."""
    return stored.join(more, "name", "left_anti").unionByName(
        stored.join(more, "name", "left_semi")
        .unionByName(more)
        .groupBy("name")
        .agg(
            latest_snapshot().alias("latest"),
            F.max("downloads_last_year").alias("downloads_last_year"),
            F.sum("snapshots_seen").alias("snapshots_seen"),
        )
        .select("*", "latest.*")
        .select(*schemas.LIVE_MART.names)
    )
