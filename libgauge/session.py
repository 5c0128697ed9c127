"""Spark session setup and helpers for intermediate results that survive executor loss."""

import json
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, explode, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # This is also the minimum split size. Even a few megabytes of compressed payloads justify several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Query results do not depend on these settings."""
    builder = SparkSession.builder.appName("libgauge").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused location inside the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="libgauge-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a `with` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    An executor holds several copies of each batch in off-heap memory.
    """
    has_configured_limit = spark.conf.get(BATCH_BYTES_SETTING, None) is not None
    if not has_configured_limit:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        if not has_configured_limit:
            spark.conf.unset(BATCH_BYTES_SETTING)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size statistics,
    so it only broadcasts data that is actually small. The upstream shuffle files are no longer needed,
    so Spark is configured to clean them up immediately.
    """
    scratch_path = make_scratch_path(rows.sparkSession, "step")
    with setting(rows.sparkSession, SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for reuse across actions, then unpersist it. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator so the optimizer cannot inline it into downstream filters."""
    return rows.withColumn(name, explode(array(value)))


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike `createDataFrame`, this needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
