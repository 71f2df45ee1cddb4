"""WARC read and write tests. All archives are synthetic, and some are intentionally corrupted."""

import base64
import gzip
import hashlib

import pytest

from logweir.llm import warc
from tests.llm.support import collect_dicts, generate_text, add_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"5;note=1\r\nhel\xff\x00\r\nA\r\n0\r\n\r\nworld\r\n0\r\nX: y\r\n\r\n"
)


def make_warc_record(record_id: str, block: bytes, *extra_headers: str) -> bytes:
    headers = [
        f"WARC-Record-ID: <{record_id}>",
        *extra_headers,
        f"content-length: {len(block)}",
    ]
    return (
        b"WARC/1.0\r\n"
        + "\r\n".join(headers).encode()
        + b"\r\n\r\n"
        + block
        + b"\r\n\r\n"
    )


def make_response_record(record_id: str, block: bytes, *extra_headers: str) -> bytes:
    return make_warc_record(
        record_id,
        block,
        "WARC-Type: response",
        "Content-Type: application/http; msgtype=response",
        *extra_headers,
    )


def make_segmented_records(
    record_id: str, total: int = len(CHUNKED_HTTP_RESPONSE)
) -> list[bytes]:
    """Split `CHUNKED_HTTP_RESPONSE` into more than ten segments, with boundaries inside its headers and chunks."""
    first_block, *continuation_blocks = [
        CHUNKED_HTTP_RESPONSE[offset : offset + 7]
        for offset in range(0, len(CHUNKED_HTTP_RESPONSE), 7)
    ]
    records = [make_response_record(record_id, first_block, "WARC-Segment-Number: 1")]
    for segment_number, block in enumerate(continuation_blocks, 2):
        headers = [
            "WARC-Type: continuation",
            f"WARC-Segment-Origin-ID: <{record_id}>",
            f"WARC-Segment-Number: {segment_number}",
        ]
        headers += [f"WARC-Segment-Total-Length: {total}"] * (
            segment_number > len(continuation_blocks)
        )
        records.append(
            make_warc_record(f"{record_id}{segment_number}", block, *headers)
        )
    return records


@pytest.fixture(params=[warc.WHOLE_FILE_BYTES, 0], ids=["whole", "streamed"])
def either_reader(request, monkeypatch):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", request.param)


@pytest.mark.usefixtures("either_reader")
def test_reassembles_out_of_order_segments_across_files(spark, tmp_path):
    segments = make_segmented_records("a")
    (tmp_path / "one.warc").write_bytes(b"".join(reversed(segments[::2])) + segments[1])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, segments[1::2])))
    (row,) = collect_dicts(warc.read_warc(spark, str(tmp_path)))
    assert (row["record_id"], row["http_status"], row["error"]) == ("<a>", 200, None)
    assert row["payload"] == b"hel\xff\x000\r\n\r\nworld"


def test_large_files_are_streamed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 1_000)
    first_segment, *continuations = make_segmented_records("split")
    (tmp_path / "small.warc").write_bytes(first_segment)
    (tmp_path / "large one.warc").write_bytes(
        b"x" * 5_000_000
        + b"\r\n"
        + b"".join(continuations)
        + make_response_record("last", CHUNKED_HTTP_RESPONSE)
    )
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "1000")
    try:
        actual = {
            (row["record_id"], row["error"])
            for row in collect_dicts(warc.read_warc(spark, str(tmp_path)))
        }
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert actual == {(None, "not_a_record"), ("<split>", None), ("<last>", None)}


@pytest.mark.usefixtures("either_reader")
def test_reports_corruption_without_affecting_valid_records(spark, tmp_path):
    gap_segments = make_segmented_records("gap")
    conflict_segments = make_segmented_records("conflict")
    records = [
        *(gap_segments[:3] + gap_segments[4:]),
        *make_segmented_records("no_end")[:-1],
        *make_segmented_records("length", total=5),
        *conflict_segments,
        conflict_segments[0].replace(b"HTTP/1.", b"XXXXXXX"),
        b"noise\r\nmore noise\r\n",
        make_response_record(
            "chunks",
            CHUNKED_HTTP_RESPONSE.replace(b"\r\nA\r\n", b"\r\nFFFFFFFFFFFFFFFFFF\r\n"),
        ),
        make_response_record(
            "digest", CHUNKED_HTTP_RESPONSE, "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
        make_response_record("plain", b"HTTP/1.1 404 Not Found\r\n\r\n5\r\nbody"),
        make_warc_record("info", b"software: none", "WARC-Type: warcinfo"),
        make_warc_record(
            "orphan", b"", "WARC-Type: revisit", "WARC-Refers-To: <nothing>"
        ),
        make_response_record("cut", CHUNKED_HTTP_RESPONSE)[:-20],
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(make_response_record("whole", CHUNKED_HTTP_RESPONSE))
        + gzip.compress(make_response_record("x", CHUNKED_HTTP_RESPONSE))[:30]
    )
    records_df = warc.read_warc(spark, str(tmp_path))
    assert {(row["record_id"], row["error"]) for row in collect_dicts(records_df)} == {
        ("<gap>", "missing_segment"),
        ("<no_end>", "missing_segment"),
        ("<length>", "length_mismatch"),
        ("<conflict>", "conflicting_segments"),
        ("<chunks>", "broken_chunks"),
        ("<digest>", "digest_mismatch"),
        ("<cut>", "truncated"),
        (None, "not_a_record"),
        (None, "broken_compression"),
        *(
            (f"<{record_id}>", None)
            for record_id in ("plain", "info", "orphan", "whole")
        ),
    }
    assert (
        warc.build_page_index(records_df)
        .filter("record_type = 'revisit'")
        .first()
        .error
        == "original_missing"
    )


@pytest.mark.usefixtures("everything_is_large")
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 500)
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n"
    pages = [
        (1, None, None),
        (2, "http://a/\r\nWARC-Type: x", ""),
        (3, "http://b", warc_like_html),
        (4, "", generate_text(0, 200_000)),
    ]
    pages += [(n, f"http://c/{n}", generate_text(1, 900)) for n in (5, 9, 9, None, 7)]
    manifest_df = warc.write_warc(
        add_conflicting_columns(spark.createDataFrame(pages, PAGES_SCHEMA), "payload"),
        f"{tmp_path}/w x",
        1_000,
    )
    assert sum(row.pages for row in manifest_df.collect()) == len(pages)

    records_df = warc.read_warc(spark, f"{tmp_path}/w x")
    payloads = {
        row.page_id: bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {
        page_id: html.encode() for page_id, _, html in pages if page_id in (2, 3, 4, 9)
    }
    refers_to = {1: 2, 5: 9, 7: 9, None: 9}
    expected = set()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in refers_to else "response"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.add(
            (page_id, len(payload), digest, record_type, refers_to.get(page_id), None)
        )
    index_rows = warc.build_page_index(records_df).drop("record_id").collect()
    assert len(index_rows) == len(expected) and set(map(tuple, index_rows)) == expected


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(n, "http://a", "x" * (3 + n // 2)) for n in range(4)], PAGES_SCHEMA
    )
    warc.write_warc(pages_df, f"{tmp_path}/w", min_revisit_bytes=4)
    index_df = warc.build_page_index(warc.read_warc(spark, f"{tmp_path}/w"))
    assert dict(index_df.select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: 3,
        3: None,
    }


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    assert (
        warc.write_warc(
            spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/w"
        ).collect()
        == []
    )
    assert warc.build_page_index(warc.read_warc(spark, f"{tmp_path}/w")).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/w")
