"""Tests for atomic table commits."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from libgauge.sources.table import CommitConflictError, Table, partition_by_month, only
from tests.support import collect_multiset, with_task_failure, make_df, write_parquet

JAN, FEB = date(2025, 1, 31), date(2025, 2, 1)
ROWS = [("a", JAN, 1), ("b", FEB, 2), (None, None, 3)]


@pytest.fixture
def schema(spark) -> StructType:
    return StructType.fromDDL("key string, day date, n bigint")


@pytest.fixture
def rows(spark, schema):
    return make_df(spark, schema, ROWS)


@pytest.fixture
def table(spark, tmp_path, schema) -> Table:
    return Table(spark, str(tmp_path / "table"), schema)


@pytest.fixture
def monthly(spark, tmp_path, schema) -> Table:
    return Table(
        spark, str(tmp_path / "monthly"), schema, partition_by_month(col("day"))
    )


def test_append_accumulates_rows_and_reports_write_metrics(table, rows):
    table.append(rows)
    write_result = table.append(rows, tally={"big": col("n") > 1})
    assert (write_result.rows, write_result.tally) == (3, {"big": 2})
    assert collect_multiset(table.read_written(write_result)) == Counter(ROWS)
    assert collect_multiset(table.read()) == Counter(ROWS * 2)


def test_empty_append_creates_no_commit(table, rows):
    assert table.append(rows.filter("n > 9")).rows == 0
    assert table.commit().version == 0 and table.read().count() == 0


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(table, rows, write):
    table.append(rows)
    with pytest.raises(Exception, match="a made-up failure"):
        getattr(table, write)(rows.union(with_task_failure(rows)))
    assert collect_multiset(table.read()) == Counter(ROWS)


def test_retried_task_writes_and_counts_rows_exactly_once(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of an executor")

    table = Table(spark, str(tmp_path))
    df = spark.range(100_000, numPartitions=4)
    write_result = table.append(df.mapInArrow(fail_on_first_attempt, df.schema))
    assert (
        write_result.rows,
        table.read().count(),
        table.read().distinct().count(),
    ) == (100_000,) * 3


def test_reader_has_snapshot_isolation_during_rewrite(table, rows):
    table.replace(rows)
    original_df = table.read()
    table.rewrite(lambda df: df.filter("n = 1"))
    assert collect_multiset(original_df) == Counter(ROWS) and collect_multiset(
        table.read()
    ) == Counter(ROWS[:1])


def test_commit_markers_make_writes_idempotent(table, rows):
    assert [
        table.append(rows, {"batch": batch_id}).rows for batch_id in (0, 0, 1, 0)
    ] == [3, 0, 3, 0]


def test_upsert_rewrites_only_affected_partitions(spark, monthly, rows, schema):
    monthly.append(rows)
    folders_before = monthly.commit().folders
    monthly.upsert(
        make_df(spark, schema, [("b", FEB, 20), ("c", FEB, 4), (None, None, 30)]),
        ["key"],
    )
    folders_after = monthly.commit().folders
    assert [
        partition
        for partition in folders_before
        if folders_before[partition] == folders_after[partition]
    ] == ["2025-01"]
    assert collect_multiset(monthly.read(), "key", "n") == Counter(
        [("a", 1), ("b", 20), ("c", 4), (None, 30)]
    )
    assert collect_multiset(monthly.read(lambda month: month == "2025-01")) == Counter(
        ROWS[:1]
    )


def test_concurrent_write_raises_commit_conflict(table, rows):
    def append_during_rewrite(df):
        table.append(rows)
        return df

    with pytest.raises(CommitConflictError):
        table.rewrite(append_during_rewrite)
    assert collect_multiset(table.read()) == Counter(ROWS)


def test_unused_folders_are_listed_but_never_removed(table, rows):
    first_write = table.replace(rows)
    uncommitted_write = table.write_files(rows)
    table.replace(rows)
    table.replace(rows)
    unused = {
        f"{table.location}/{folder}"
        for folder in [
            *first_write.folders.values(),
            *uncommitted_write.folders.values(),
        ]
    }
    assert set(table.unused_folders(keep_versions=2)) == unused
    assert all(Path(folder).exists() for folder in unused)


def test_live_data_and_unmanaged_folders_are_never_listed_as_unused(table, rows):
    Path(table.location, "data", "foreign").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        table.unused_folders()
    table.append(rows)
    with pytest.raises(ValueError, match="newest version"):
        table.unused_folders(keep_versions=0)


def test_adopted_files_are_referenced_but_never_modified(table, rows, schema, tmp_path):
    source_path = Path(write_parquet(tmp_path / "given" / "rows.parquet", schema, ROWS))
    original_bytes = source_path.read_bytes()
    table.adopt(str(source_path))
    table.rewrite(lambda df: df.union(rows))
    assert (
        collect_multiset(table.read()) == Counter(ROWS * 2)
        and source_path.read_bytes() == original_bytes
    )


def test_append_rejects_plain_parquet_directory(spark, rows, schema, tmp_path):
    write_parquet(tmp_path / "plain" / "rows.parquet", schema, ROWS)
    with pytest.raises(ValueError, match="adopt"):
        Table(spark, str(tmp_path / "plain"), schema).append(rows)


def test_compaction_preserves_rows_partitions_and_commit_markers(
    spark, table, monthly, rows
):
    for target_table in (table, monthly):
        target_table.append(rows, {"batch": 0})
        target_table.append(rows.filter("n > 1"), {"batch": 1})
        before = target_table.commit()
        Table(spark, target_table.location).compact()
        after = target_table.commit()
        assert {
            partition: len(folders) for partition, folders in after.folders.items()
        } == dict.fromkeys(before.folders, 1)
        assert after.marks == before.marks and collect_multiset(
            target_table.read()
        ) == Counter(ROWS + ROWS[1:])
    assert collect_multiset(monthly.read(only("2025-02"))) == {ROWS[1]: 2}
