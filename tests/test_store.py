"""Tests for event deduplication across concurrent writers and retries. Malformed bodies are synthetic test data."""

from contextlib import nullcontext
from datetime import date, timedelta
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from logweir.jobs import maintenance
from logweir.jobs.rollup import LatencyRollup
from logweir.operators.decoding import get_readable_records
from logweir.plans.snapshot import NOW
from logweir.schemas import EVENT_LOG_SCHEMA, LEGACY_LOG_SCHEMA, MESSAGE_SCHEMA
from logweir.sources import store
from logweir.sources.database import SqlEventTable, create_embedded_database
from logweir.sources.dialects import DIALECTS
from logweir.sources.messages import Archive
from logweir.sources.topic import Topic
from tests.support import (
    T0,
    timestamp_at,
    make_dataframe,
    log_row,
    make_message,
    collect_sorted_rows,
)

SECONDS_PER_DAY = 86_400


def messages(spark, *bodies, start_sequence: int = 0, partition: int = 0):
    return make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [
            make_message(n, body, partition)
            for n, body in enumerate(bodies, start_sequence)
        ],
    )


def records(spark, *ids: str, partition: int = 0):
    return get_readable_records(
        messages(spark, *({"id": event_id} for event_id in ids), partition=partition),
        NOW,
    )


def fail(*_, **__):
    raise OSError("the job is cut short here")


def test_large_store_lookup_prefilters_by_hash(spark, events, monkeypatch):
    monkeypatch.setattr(store, "HASH_SEARCH_BYTES", 0)
    assert [
        events.append_new(records(spark, *ids)).inserted for ids in ("ab", "cd", "De")
    ] == [2, 2, 1]
    candidates_df = events.possible_matches(records(spark, "C"), 1, events.latest())
    assert collect_sorted_rows(candidates_df, "event_id") == [("c",)]
    assert all("commit=0000000002" in file for file in candidates_df.inputFiles())


def test_row_ids_are_unique_across_tasks_and_increase_between_appends(spark, events):
    def make_large_batch(start: int):
        sequence_df = spark.range(start, start + 200_000).withColumnRenamed(
            "id", "sequence_number"
        )
        string_cols = dict.fromkeys(
            ("event_id", "source", "level", "message"), F.md5(F.hex("sequence_number"))
        )
        constant_cols = {
            "partition_key": F.lit(""),
            "partition_id": F.lit(0),
            "enqueued_at": F.lit(T0),
        }
        return sequence_df.withColumns(
            {**string_cols, **constant_cols, "event_ts": F.lit(None).cast("timestamp")}
        )

    appended_dfs = [
        events.read(events.append_new(make_large_batch(start), now=NOW).added)
        for start in (0, 150_000)
    ]
    assert len(appended_dfs[0].inputFiles()) > 1
    assert events.read().agg(F.count("*"), F.count_distinct("row_id")).first() == (
        350_000,
        350_000,
    )
    assert (
        appended_dfs[0].agg(F.max("row_id")).first()
        < appended_dfs[1].agg(F.min("row_id")).first()
    )
    assert collect_sorted_rows(
        events.read().select("event_ts", "created_at").distinct()
    ) == [(NOW, NOW)]


def test_append_rechecks_duplicates_after_commit_conflict(spark, events, monkeypatch):
    concurrent_writer = store.EventStore(spark, events.path)
    commit = events.commit

    def commit_after_concurrent_write(*args, **kwargs):
        concurrent_writer.append_new(records(spark, "B", "c", partition=1))
        return commit(*args, **kwargs)

    monkeypatch.setattr(events, "commit", commit_after_concurrent_write)
    assert events.append_new(records(spark, "a", "b"))[:2] == (1, 1)
    assert collect_sorted_rows(events.read(), "event_id") == [("B",), ("a",), ("c",)]
    assert len(set(collect_sorted_rows(events.read(), "row_id"))) == 3


def test_conflict_retry_reads_only_new_commits(spark, events, monkeypatch):
    events.append_new(records(spark, "old"))
    (old_file,) = Path(events.path).rglob("*.parquet")
    original_bytes = old_file.read_bytes()
    concurrent_writer = store.EventStore(spark, events.path)
    commit = events.commit
    concurrent_ids = iter(["x", "y", None, "B", "z"])

    def commit_after_concurrent_write(*args, **kwargs):
        old_file.write_bytes(original_bytes)
        if event_id := next(concurrent_ids, None):
            concurrent_writer.append_new(records(spark, event_id))
        old_file.write_bytes(b"unreadable for the overtaken writer")
        return commit(*args, **kwargs)

    monkeypatch.setattr(events, "commit", commit_after_concurrent_write)
    result = events.append_new(records(spark, "a", "b", "OLD"))
    old_file.write_bytes(original_bytes)
    assert result[:2] == (1, 2) and collect_sorted_rows(
        events.read(result.added), "event_id"
    ) == [("a",)]
    assert collect_sorted_rows(events.read(), "event_id") == [
        ("B",),
        ("a",),
        ("old",),
        ("x",),
        ("y",),
        ("z",),
    ]
    assert len(set(collect_sorted_rows(events.read(), "row_id"))) == 6


def test_archive_round_trip_preserves_messages(spark, tmp_path):
    message_rows = [
        make_message(1, None, seconds=299.999999, properties={"a": None}),
        make_message(2, "{bad", 5, 300, broker_key=""),
    ]
    archive = Archive(spark, f"{tmp_path}/archive", window_folders=True)
    messages_df = make_dataframe(spark, MESSAGE_SCHEMA, message_rows)
    for _ in range(2):
        archive.add(messages_df.union(messages_df))
    assert collect_sorted_rows(archive.messages()) == collect_sorted_rows(messages_df)
    assert [folder.split("/", 2)[2] for folder in archive.latest().folders] == [
        "enqueue_date=2026-02-13/partition_id=0/window_second=1770976800",
        "enqueue_date=2026-02-13/partition_id=5/window_second=1770977100",
    ]


def test_archive_supports_compaction(spark, tmp_path):
    archive = Archive(spark, f"{tmp_path}/archive")
    for sequence, partition in [(1, 0), (2, 0), (3, 1)]:
        archive.add(
            make_dataframe(
                spark,
                MESSAGE_SCHEMA,
                [make_message(sequence, "{}", partition, properties={"a": "b"})],
            )
        )
    before = collect_sorted_rows(archive.messages())
    assert maintenance.compact(archive, ["sequence_number"]) == [("2026-02-13", "0")]
    assert (
        collect_sorted_rows(archive.messages()) == before
        and len(archive.read().inputFiles()) == 2
    )


class TestCompaction:
    @pytest.fixture
    def fragmented(self, spark, events):
        logs = [log_row(n, event_id="same") for n in range(60)] + [
            log_row(99, event=-SECONDS_PER_DAY)
        ]
        return events.import_logs(
            make_dataframe(spark, EVENT_LOG_SCHEMA, logs).repartition(6, "row_id")
        )

    def test_rewrites_only_fragmented_partitions(self, fragmented):
        before = collect_sorted_rows(fragmented.read())
        assert [maintenance.compact_store(fragmented) for _ in range(2)] == [
            ["2026-02-13"],
            [],
        ]
        assert collect_sorted_rows(fragmented.read()) == before
        assert collect_sorted_rows(fragmented.file_counts(), "files") == [(1,), (1,)]

    def test_target_file_bytes_determines_file_count(self, fragmented):
        partition_bytes = fragmented.file_counts().agg(F.max("size_bytes")).first()[0]
        maintenance.compact_store(
            fragmented, target_file_bytes=partition_bytes // 3 + 1
        )
        assert collect_sorted_rows(fragmented.file_counts(), "files") == [(1,), (3,)]

    def test_target_file_rows_splits_partition_regardless_of_file_size(
        self, fragmented
    ):
        before = collect_sorted_rows(fragmented.read())
        assert [
            maintenance.compact_store(fragmented, target_file_rows=25) for _ in range(2)
        ] == [["2026-02-13"], []]
        assert collect_sorted_rows(fragmented.file_counts(), "files") == [(1,), (3,)]
        assert collect_sorted_rows(fragmented.read()) == before

    def test_aborts_when_rewritten_data_differs(self, fragmented, monkeypatch):
        stage = fragmented.stage
        before = fragmented.latest()
        monkeypatch.setattr(
            fragmented,
            "stage",
            lambda df, kind: stage(df.withColumn("level", F.lit("")), kind),
        )
        with pytest.raises(RuntimeError, match="differ"):
            maintenance.compact_store(fragmented)
        assert fragmented.latest() == before

    def test_preserves_concurrently_appended_rows(self, spark, fragmented, monkeypatch):
        commit = fragmented.commit_on_latest

        def commit_after_concurrent_write(*args, **kwargs):
            fragmented.append_new(records(spark, "late"))
            return commit(*args, **kwargs)

        monkeypatch.setattr(
            fragmented, "commit_on_latest", commit_after_concurrent_write
        )
        maintenance.compact_store(fragmented)
        assert fragmented.read().count() == 62


def test_expiration_retains_messages_at_cutoff_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    enqueue_times = [
        -3 * SECONDS_PER_DAY,
        -SECONDS_PER_DAY - 0.000001,
        -SECONDS_PER_DAY,
        5 * SECONDS_PER_DAY,
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGE_SCHEMA,
        [make_message(n, "{}", seconds=time) for n, time in enumerate(enqueue_times)],
    )
    topic = Topic(spark, f"{tmp_path}/topic").import_messages(messages_df)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(topic, "commit", fail)
        maintenance.expire_messages(topic, T0)
    assert topic.messages().count() == 4
    assert [maintenance.expire_messages(topic, T0) for _ in range(2)] == [True, False]
    assert collect_sorted_rows(topic.messages(), "sequence_number") == [(2,), (3,)]
    assert (
        maintenance.expire_messages(
            topic, timestamp_at(9 * SECONDS_PER_DAY), timedelta(hours=1)
        )
        and topic.messages().isEmpty()
    )


def test_deduplication_recovers_from_partial_failure_without_loss_or_duplicates(
    spark, events, tmp_path, monkeypatch
):
    duplicates = [
        log_row(1, 5, event_id="a"),
        log_row(3, 0, -SECONDS_PER_DAY, event_id="A "),
        log_row(4, 0, SECONDS_PER_DAY, event_id="a"),
    ]
    events.import_logs(
        make_dataframe(
            spark,
            EVENT_LOG_SCHEMA,
            [
                *duplicates,
                log_row(5, event_id="á"),
                log_row(6, event=-2 * SECONDS_PER_DAY),
            ],
        )
    )
    removed = store.RemovedEvents(spark, f"{tmp_path}/removed")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(events, "commit", fail)
        maintenance.deduplicate_store(events, removed)
    assert (events.read().count(), removed.read().count()) == (5, 2)
    assert [maintenance.deduplicate_store(events, removed) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(events.scan(), "row_id", "commit") == [
        (3, 1),
        (5, 2),
        (6, 1),
    ]
    assert collect_sorted_rows(removed.read(), "row_id", "kept_row_id") == [
        (1, 3),
        (4, 3),
    ]


def test_migration_backfills_only_missing_ids_and_reports_duplicates(spark, events):
    legacy_df = make_dataframe(spark, LEGACY_LOG_SCHEMA, [log_row(42)])
    current_df = make_dataframe(
        spark, EVENT_LOG_SCHEMA, [log_row(1, event_id="Legacy_42")]
    )
    with pytest.raises(ValueError, match="neither"):
        maintenance.migrate_store(
            events, make_dataframe(spark, LEGACY_LOG_SCHEMA, [log_row(None)])
        )
    assert maintenance.migrate_store(events, legacy_df, current_df) == (2, 1)
    assert collect_sorted_rows(events.read(), "row_id", "event_id") == [
        (1, "Legacy_42"),
        (42, "legacy_42"),
    ]


def test_rollup_applies_each_load_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    logs_df = make_dataframe(
        spark,
        EVENT_LOG_SCHEMA,
        [
            log_row(1, created=1),
            log_row(2, created=SECONDS_PER_DAY),
            log_row(3, created=2 * SECONDS_PER_DAY),
        ],
    )
    rollup = LatencyRollup(spark, f"{tmp_path}/rollup")
    assert rollup.load(logs_df, T0.date())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rollup, "commit", fail)
        rollup.catch_up(logs_df)
    assert LatencyRollup(spark, rollup.path).catch_up(
        logs_df, before=date(2026, 2, 15)
    ) == [date(2026, 2, 14)]
    aggregates = collect_sorted_rows(
        rollup.read(), "hour_start", "n_rows", "sum_ms", "last_load_date"
    )
    assert aggregates == [(T0, 2, SECONDS_PER_DAY * 1000 + 1000, date(2026, 2, 14))]


class TestSqlTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> SqlEventTable:
        table = SqlEventTable(spark, create_embedded_database(spark, str(tmp_path)))
        for _ in range(2):
            table.create_if_missing()
        return table

    def test_small_batch_uses_index_lookup(self, spark, table):
        table.append_new(records(spark, *(f"e{n}" for n in range(100))))
        with table._stored_ids(records(spark, "E7", "new"), 2) as stored_ids_df:
            assert collect_sorted_rows(stored_ids_df, "id_key") == [("e7",)]
        assert table.append_new(records(spark, "E7", "new"))[:2] == (1, 1)
        assert (
            spark.read.jdbc(table.url, "SYS.SYSTABLES")
            .filter("TABLETYPE = 'T'")
            .count()
            == 1
        )

    def test_key_conflict_skips_only_conflicting_row(self, spark, table, monkeypatch):
        concurrent_writer = SqlEventTable(spark, table.url)
        insert = table._insert

        def insert_after_concurrent_write(df):
            materialized_df = spark.createDataFrame(df.toArrow())
            concurrent_writer.append_new(records(spark, "B"))
            insert(materialized_df)

        monkeypatch.setattr(table, "_insert", insert_after_concurrent_write)
        assert table.append_new(records(spark, "a", "b", "c"))[:2] == (2, 1)
        assert collect_sorted_rows(table.read(), "event_id") == [("B",), ("a",), ("c",)]

    def test_non_conflict_errors_fail_the_write(self, spark, table):
        with pytest.raises(Py4JJavaError, match="truncation"):
            table.append_new(records(spark, "i" * 300))

    @pytest.mark.parametrize(
        ("code", "is_conflict"), [(2627, True), (2601, True), (515, False)]
    )
    def test_vendor_key_conflict_codes_count_as_duplicates(
        self, spark, table, monkeypatch, code, is_conflict
    ):
        java, insert = spark._jvm.java, table._insert

        def fail_first_insert(_):
            monkeypatch.setattr(table, "_insert", insert)
            SqlEventTable(spark, table.url).append_new(records(spark, "B"))
            # Simulate the SQLException that SQL Server raises for this vendor code.
            java.util.concurrent.CompletableFuture.failedFuture(
                java.sql.SQLException("refused", "23000", code)
            ).join()

        monkeypatch.setattr(table, "_insert", fail_first_insert)
        with (
            nullcontext()
            if is_conflict
            else pytest.raises(Py4JJavaError, match="refused")
        ):
            assert table.append_new(records(spark, "a", "b"))[:2] == (1, 1)

    def test_ddl_uses_dialect_syntax(self):
        ddl = DIALECTS["tsql"].statement(DIALECTS["tsql"].event_table, "logs")
        assert all(
            fragment in ddl
            for fragment in ("IDENTITY(1,1)", '"level" NVARCHAR(50)', "NVARCHAR(MAX)")
        )
        assert not any(
            keyword in ddl for keyword in ("CLOB", " TIMESTAMP", "GENERATED")
        )
