"""Tests that table writes are atomic, apply exactly once and never delete existing files."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from logweir.schemas import DATE, LONG, build_schema
from logweir.session import run_concurrently
from logweir.sources.files import FileSystem
from logweir.sources.scratch import get_scratch_root
from logweir.sources.table import BatchId, CommitConflict, Table
from tests.support import make_dataframe, collect_sorted_rows

SCHEMA = build_schema(value=LONG, day=DATE)
MONDAY = date(2026, 2, 9)
TUESDAY = date(2026, 2, 10)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, f"{tmp_path}/table", SCHEMA, ["day"])


def rows(table: Table, *values: int, day: date = MONDAY):
    return make_dataframe(
        table.spark, SCHEMA, [{"value": value, "day": day} for value in values]
    )


def values(df) -> list[int]:
    return [value for (value,) in collect_sorted_rows(df, "value")]


def test_failed_write_leaves_no_partial_output(table):
    table.append(rows(table, 1))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.append(
            rows(table, 2, 0).repartition(2).withColumn("value", 1 / F.col("value"))
        )
    assert values(table.read()) == [1]
    assert [path.name for path in Path(table.path).iterdir()] == ["commit=0000000001"]


def test_append_is_idempotent_per_query_and_batch(table):
    for query_id, batch_number, value in [
        ("a", 0, 1),
        ("a", 1, 2),
        ("a", 1, 3),
        ("b", 0, 4),
    ]:
        table.append(rows(table, value), BatchId(query_id, batch_number))
    assert values(table.read()) == [1, 2, 4]


def test_rewrite_does_not_affect_other_partitions_or_active_readers(table):
    base_version = table.append(rows(table, 1).union(rows(table, 2, day=TUESDAY)))
    snapshot_df = table.read()
    table.rewrite(rows(table, 3), base_version, replacing=base_version.select([MONDAY]))
    assert (values(table.read()), values(snapshot_df)) == ([2, 3], [1, 2])
    assert table.obsolete_folders() == [
        f"{table.path}/commit=0000000001/kind=append/day={MONDAY}"
    ]
    with pytest.raises(CommitConflict):
        table.rewrite(
            rows(table, 4), base_version, replacing=base_version.select([MONDAY])
        )


def test_commit_can_be_retried_after_rename_conflict(table, monkeypatch):
    base_version = table.latest()
    with table.stage(rows(table, 2)) as staged:
        table.append(rows(table, 1))
        with monkeypatch.context() as patch, pytest.raises(CommitConflict):
            patch.setattr(FileSystem, "exists", lambda *_: False)
            table.commit(staged, base_version)
        assert values(table.read()) == [1]
        table.commit_on_latest(staged)
    assert values(table.read()) == [1, 2]


def test_concurrent_appends_preserve_all_rows(table):
    run_concurrently(
        table.spark, *(partial(table.append, rows(table, value)) for value in range(8))
    )
    assert values(table.read()) == list(range(8))


def test_auto_compaction_bounds_folder_count_and_skips_large_folder(table, monkeypatch):
    monkeypatch.setattr("logweir.sources.table.MAX_PARTITION_FOLDERS", 3)
    (large_folder,) = table.append(rows(table, *range(100, 20_000))).folders
    versions = [table.append(rows(table, value)) for value in range(10)]
    assert all(
        large_folder in version.folders and len(version.folders) <= 4
        for version in versions
    )
    assert values(table.read()) == [*range(10), *range(100, 20_000)]
    assert values(table.read(table.appended_between(1, table.latest().number))) == list(
        range(10)
    )


def test_scratch_root_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_scratch_root(
            make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session())
