"""End-to-end tests of routine operational workflows through the CLI."""

import os
import time

import pyarrow.parquet as pq
import pytest

from logweir.cli import main
from logweir.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from logweir.sources.database import SqlEventTable, create_embedded_database
from logweir.sources.messages import Archive
from logweir.sources.store import EventStore
from logweir.sources.topic import Topic
from logweir.streaming.monitors import ThroughputMonitor
from tests.support import (
    make_arrow_table,
    get_data_dir,
    make_message,
    make_request,
    collect_sorted_rows,
)


@pytest.fixture
def logweir(spark, tmp_path):
    def run_command(command: str) -> None:
        main(
            [
                arg.format(data=get_data_dir("sf0.001"), work=tmp_path)
                for arg in command.split()
            ]
        )

    return run_command


def test_ingested_requests_are_stored_and_restorable_from_archive(
    spark, logweir, tmp_path
):
    logweir("ingest {data}/ingest_requests.parquet {work}/topic")
    logweir(
        "consume {work}/topic {work}/store {work}/quarantine {work}/consumed --start 2020-01-01T00:00:00"
    )
    logweir("archive {work}/topic {work}/archive {work}/archived")
    logweir("expire {work}/topic --days 0")
    logweir("restore {work}/archive {work}/restored {work}/restored_quarantine")
    logweir("compact {work}/store")
    logweir("monitor latency {work}/store {work}/latency {work}/monitored")
    logweir("report-latency {work}/store {work}/report")

    stored_df, restored_df = (
        EventStore(spark, f"{tmp_path}/{name}").read() for name in ("store", "restored")
    )
    assert Topic(spark, f"{tmp_path}/topic").messages().isEmpty()
    assert (
        collect_sorted_rows(stored_df, "event_id", "message")
        == collect_sorted_rows(restored_df, "event_id", "message")
        != []
    )
    assert (
        spark.read.parquet(f"{tmp_path}/report/summary")
        .groupBy()
        .sum("n_rows")
        .first()[0]
        == stored_df.count()
    )
    assert {path.name for path in (tmp_path / "report").iterdir()} == {
        "summary",
        "percentiles",
        "per_second",
    }


def test_streams_process_late_arriving_files_with_year_old_mtime(
    spark, logweir, tmp_path
):
    for index, mtime in enumerate([time.time(), time.time() - 365 * 86_400]):
        inputs = {
            "calls": (REQUEST_SCHEMA, [make_request(index, {"message": "m"})]),
            "feed": (MESSAGE_SCHEMA, [make_message(index, {})]),
        }
        for folder, schema_and_rows in inputs.items():
            (tmp_path / folder).mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(*schema_and_rows),
                tmp_path / folder / f"{index}.parquet",
            )
            os.utime(tmp_path / folder / f"{index}.parquet", (mtime, mtime))
        logweir("produce {work}/calls {work}/topic {work}/produced")
        logweir("consume {work}/feed {work}/store {work}/quarantine {work}/consumed")
        logweir("archive {work}/feed {work}/archive {work}/archived")
        logweir("monitor throughput {work}/feed {work}/throughput {work}/monitored")
    table_classes = {"topic": Topic, "store": EventStore, "archive": Archive}
    assert [
        table_cls(spark, f"{tmp_path}/{name}").read().count()
        for name, table_cls in table_classes.items()
    ] == [2, 2, 2]
    assert collect_sorted_rows(
        ThroughputMonitor(spark, f"{tmp_path}/throughput").read(), "messages"
    ) == [(2,)]


def test_consume_streams_topic_into_sql_table(spark, logweir, tmp_path):
    url = create_embedded_database(spark, str(tmp_path))
    (tmp_path / "feed").mkdir()
    for index, body in enumerate([{"id": "a"}, {"id": "A "}, None, {"id": "b"}]):
        pq.write_table(
            make_arrow_table(MESSAGE_SCHEMA, [make_message(index, body)]),
            tmp_path / "feed" / f"{index}.parquet",
        )
    logweir(
        f"consume {{work}}/feed {url} {{work}}/quarantine {{work}}/consumed --max-files 2 --table logs --connections 2"
    )
    assert collect_sorted_rows(SqlEventTable(spark, url, "logs").read(), "id_key") == [
        ("a",),
        ("b",),
    ]


def test_queries_are_listed_and_run_by_name(spark, logweir, tmp_path, capsys):
    logweir("queries")
    assert "duplicate_audit" in capsys.readouterr().out
    logweir("query duplicate_audit {data} --output {work}/audit")
    assert spark.read.parquet(f"{tmp_path}/audit").count() == 1
    with pytest.raises(SystemExit, match="no query named"):
        logweir("query unknown {data}")
