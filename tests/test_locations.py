"""Tests for reading inputs with declared schemas, exporting and publishing results, and checkpoint locations."""

from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceReader

from libgauge import session
from libgauge.schemas import COUNT, DAY, TEXT, build_struct
from libgauge.sources.inputs import MissingInputError, read_input
from libgauge.sources.outputs import export, publish_view
from libgauge.sources.table import Table, partition_by_month
from tests.support import collect_multiset, make_df, session_settings

SCHEMA = build_struct(key=TEXT, day=DAY, n=COUNT)
ROWS = [("a", date(2025, 1, 31), 1), ("b", date(2025, 2, 1), 2), (None, None, 3)]


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, ROWS)


@pytest.fixture
def monthly(spark, tmp_path) -> Table:
    return Table(
        spark, str(tmp_path / "monthly"), SCHEMA, partition_by_month(col("day"))
    )


@pytest.mark.parametrize(
    "target",
    ["{}/out", "json::{}/out", "orc::{}/out", "csv::{}/out", "table::exported_rows"],
)
def test_export_round_trips_and_allows_append_but_not_overwrite(
    spark, rows, tmp_path, target
):
    location = target.format(tmp_path)
    export(rows, location)
    assert collect_multiset(read_input(spark, location, SCHEMA)) == Counter(ROWS)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        export(rows, location)
    export(rows, location, append=True)
    assert collect_multiset(read_input(spark, location, SCHEMA)) == Counter(ROWS * 2)


def test_connector_receives_table_name_and_session_options(spark):
    class EchoReader(DataSourceReader):
        def __init__(self, options):
            self.keys = [options["dbtable"], options["account"]]

        def read(self, partition):
            return ((7, key, None, "unused") for key in self.keys)

    class Echo(DataSource):
        def schema(self):
            return "N int, KEY string, DAY date, EXTRA string"

        def reader(self, schema):
            return EchoReader(self.options)

    spark.dataSource.register(Echo)
    with session_settings(spark, {"spark.libgauge.option.Echo.account": "analytics"}):
        df = read_input(spark, "Echo::public.downloads", SCHEMA)
    assert df.schema == SCHEMA
    assert collect_multiset(df) == Counter(
        [("public.downloads", None, 7), ("analytics", None, 7)]
    )


def test_read_input_supports_committed_tables(spark, monthly, rows):
    monthly.append(rows)
    assert collect_multiset(read_input(spark, monthly.location, SCHEMA)) == Counter(
        ROWS
    )


def test_missing_input_error_includes_location(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_input(spark, str(tmp_path / "nowhere"), SCHEMA)


def test_view_is_pinned_to_last_published_version(spark, monthly, rows):
    publish_view(monthly, "default.published")
    monthly.append(rows)
    assert (
        spark.table("published").dtypes == rows.dtypes
        and spark.table("published").count() == 0
    )
    publish_view(monthly, "default.published")
    assert collect_multiset(spark.table("published")) == Counter(ROWS)


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    checkpoint_dir = (
        spark.conf.get(session.CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = session.materialize(rows).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_SETTING):
        session.make_scratch_path(mock_spark, "step")
    mock_spark.conf[session.CHECKPOINT_DIR_SETTING] = "hdfs:///scratch/"
    assert session.make_scratch_path(mock_spark, "step").startswith(
        "hdfs:///scratch/step-"
    )
