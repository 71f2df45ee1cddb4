"""Write pages to WARC archives and read them back, reassembling segmented records."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweir.llm.tasks import BATCH_BYTES, make_arrow_udf, map_batches
from logweir.operators.joins import salted_join
from logweir.sources.files import FileSystem
from logweir.sources.scratch import materialize, workspace

RESPONSE = "response"
REVISIT = "revisit"
CONTINUATION = "continuation"

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 4 << 10
FILE_BYTES = 64 << 20
# Spark loads each file as a single value. Files above this size, such as 1 GB public crawl files, are streamed instead.
WHOLE_FILE_BYTES = 96 << 20

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\r?\n")
_CONTENT_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,10})[ \t\r]*$")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HTTP_STATUS = re.compile(rb"HTTP/\S+ +(\d{3})")
_IS_CHUNKED = re.compile(rb"(?im)^Transfer-Encoding:.*\bchunked\b")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

_RAW_RECORD_TYPE = pa.struct(
    {
        "file": pa.string(),
        "head": pa.string(),
        "block": pa.binary(),
        "error": pa.string(),
    }
)
_DECODED_BLOCK_TYPE = pa.struct(
    {
        "http_status": pa.int32(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to a new `output_dir` and return each archive's `file` and `pages` count.

    Each page is written as an HTTP response with chunked transfer encoding, and is segmented if it exceeds
    `segment_bytes`. Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is stored in full and the others become revisit records that refer to it.

    Null html becomes an empty payload, a null id is omitted and sorts lowest, and a null url becomes `about:blank`.
    Other columns are ignored. Record ids are derived from the content, so duplicate rows share a record id.
    Files are committed atomically and named by content hash, so task retries cannot lose data.
    Executors write through PyArrow, which must support the file system of `output_dir`.
    """
    fs = FileSystem(pages.sparkSession, output_dir)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    fs.make_folder(output_dir)
    (location,) = fs.glob(output_dir)
    date = f"{(crawled_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    records = records.withColumn(
        "identity", F.md5(F.to_json(F.struct("page_id", "url", "content")))
    )
    with workspace(pages.sparkSession) as materialize_temp:
        originals = materialize_temp(
            records.filter(F.length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(
                F.max(F.struct("page_id", "identity", "url")).alias("original"),
                F.count("*").alias("copies"),
            )
            .filter(F.col("copies") > 1)
            .drop("copies")
        )
        original = F.when(
            F.col("original.identity") != F.col("identity"), F.col("original")
        )
        to_write = salted_join(
            records, originals, ["content"], ["identity"]
        ).withColumn("original", original)
        write = partial(
            _write_files,
            location=location,
            date=date,
            segment_bytes=segment_bytes,
            file_bytes=FILE_BYTES,
        )
        return materialize(map_batches(to_write, write, "file string, pages long"))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the logical records from the `.warc` and `.warc.gz` files under `path`.

    Files can be any size, but those above `WHOLE_FILE_BYTES` must be on a file system that PyArrow supports. Each
    record is loaded as a single value, so it must fit in task memory and be under 2 GB.

    A record's segments may be spread across files, out of order or duplicated. Only segments are shuffled: they
    are grouped by origin id, sorted and validated against the declared total length. Unsegmented records are
    decoded without a shuffle and are not deduplicated.

    `payload` is the HTTP body with chunked encoding removed, or the entire block for a non-HTTP record. Revisit
    records have a null payload and use the declared `payload_digest`. Corrupt input never fails the job; it is
    reported in the `error` column.
    """
    archives = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    archives = archives.load(path)
    small_files = archives.filter(F.col("length") <= WHOLE_FILE_BYTES).select(
        "path", "content"
    )
    large_files = archives.filter(F.col("length") > WHOLE_FILE_BYTES).select("path")
    files = small_files.unionByName(large_files, allowMissingColumns=True)
    raw_records = map_batches(
        files, _read_files, "file string, head string, block binary, error string"
    )
    is_segment = (
        _numeric_header_field("WARC-Segment-Number").isNotNull()
        & F.col("error").isNull()
    )
    records = raw_records.filter(~is_segment).unionByName(
        _reassemble_segments(raw_records.filter(is_segment))
    )

    decode = make_arrow_udf(
        _decode_blocks,
        "http_status int, payload binary, payload_digest string, error string",
    )
    holds_http = F.lower(_header_field("Content-Type")).startswith("application/http")
    records = records.withColumn("decoded", decode("block", holds_http))

    is_revisit = _header_field("WARC-Type").eqNullSafe(REVISIT)
    declared_digest = F.upper(
        F.regexp_extract(
            _header_field("WARC-Payload-Digest"), "(?i)^sha1:([a-z2-7]{32})$", 1
        )
    )
    declared_digest = F.nullif(declared_digest, F.lit(""))
    digest_error = F.when(
        declared_digest != F.col("decoded.payload_digest"), "digest_mismatch"
    )
    return records.select(
        _header_field("WARC-Record-ID").alias("record_id"),
        _header_field("WARC-Type").alias("record_type"),
        _numeric_header_field("WARC-Page-ID").alias("page_id"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Date").try_cast("timestamp").alias("crawled_at"),
        _header_field("WARC-Refers-To").alias("refers_to_record"),
        "decoded.http_status",
        F.when(~is_revisit, F.col("decoded.payload")).alias("payload"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.col("decoded.payload_digest"))
        .alias("payload_digest"),
        F.coalesce(
            "error", F.when(~is_revisit, F.coalesce("decoded.error", digest_error))
        ).alias("error"),
        "file",
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit from `read_warc`, with its full payload size and digest.

    A revisit takes its size from the response it `refers_to`. If none is found, its error is `original_missing`.
    """
    pages = records.filter(F.col("record_type").isin(RESPONSE, REVISIT))
    with_sizes = pages.withColumn("payload_bytes", F.length("payload").cast("long"))
    pages = materialize(
        with_sizes.drop(
            "payload", "file", "url", "crawled_at", "http_status"
        ).distinct()
    )
    originals = (
        pages.filter(
            (F.col("record_type") == RESPONSE)
            & F.col("error").isNull()
            & F.col("record_id").isNotNull()
        )
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("payload_bytes"),
        )
    )
    revisits = pages.filter(F.col("record_type") == REVISIT).drop("payload_bytes")
    missing_original_error = F.when(F.col("payload_bytes").isNull(), "original_missing")
    return (
        salted_join(revisits, originals, ["refers_to_record"], ["record_id"])
        .withColumn("error", F.coalesce("error", missing_original_error))
        .unionByName(
            pages.filter(F.col("record_type") == RESPONSE), allowMissingColumns=True
        )
        .select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "error",
        )
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Merge segments into one record per origin id, keeping the first segment's header."""
    origin_id = F.coalesce(
        _header_field("WARC-Segment-Origin-ID"),
        _header_field("WARC-Record-ID"),
        F.md5("block"),
    )
    number = _numeric_header_field("WARC-Segment-Number")
    total = _numeric_header_field("WARC-Segment-Total-Length")
    grouped = segments.groupBy(origin_id.alias("origin")).agg(
        F.min(F.struct(number.alias("number"), "head", "file")).alias("first"),
        F.sort_array(
            F.collect_set(
                F.struct(number.alias("number"), total.alias("total"), "block")
            )
        ).alias("parts"),
    )
    declared_length = F.element_at("parts.total", -1)
    actual_length = F.aggregate(
        "parts.block", F.lit(0).cast("long"), lambda acc, block: acc + F.length(block)
    )
    error = (
        F.when(
            F.size(F.array_distinct("parts.number")) < F.size("parts"),
            "conflicting_segments",
        )
        .when(
            declared_length.isNull()
            | (F.col("parts.number") != F.sequence(F.lit(1), F.size("parts"))),
            "missing_segment",
        )
        .when(actual_length != declared_length, "length_mismatch")
    )
    # array_join only accepts strings. Casting between binary and string preserves the bytes.
    block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast("binary")
    return grouped.select(
        "first.file",
        "first.head",
        F.when(error.isNull(), block).alias("block"),
        error.alias("error"),
    )


def _header_field(name: str) -> Column:
    return F.get(
        F.regexp_extract_all("head", F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\s])"), 1),
        0,
    )


def _numeric_header_field(name: str) -> Column:
    return _header_field(name).try_cast("long")


def _resolve_filesystem(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(location.removeprefix("file:"))


def _write_files(
    batches: Iterator[pa.RecordBatch],
    location: str,
    date: str,
    segment_bytes: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's pages to files of about `file_bytes`, with one gzip member per record."""
    fs, output_dir = _resolve_filesystem(location)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        temp_path = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        checksum = hashlib.md5()
        n_pages = 0
        with fs.open_output_stream(temp_path) as file:
            for n_pages, page in enumerate(chain([first_page], pages), 1):
                members = b"".join(
                    gzip.compress(record, 1, mtime=0)
                    for record in _serialize_page(page, date, segment_bytes)
                )
                checksum.update(members)
                file.write(members)
                if file.tell() >= file_bytes:
                    break
        filename = f"{checksum.hexdigest()}.warc.gz"
        fs.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch({"file": [f"{location}/{filename}"], "pages": [n_pages]})


def _serialize_page(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    record_id = _record_id(page["identity"])
    common_fields = {"WARC-Date": date, "WARC-Target-URI": _escape_uri(page["url"])}
    fields = common_fields | {
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original := page["original"]:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original["identity"]),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield _serialize_record(REVISIT, record_id, fields, _HTTP_HEAD)
        return

    chunks = (
        b"%x\r\n%b\r\n" % (len(chunk), chunk)
        for chunk in [*_split_bytes(page["payload"], CHUNK_BYTES), b""]
    )
    block = b"".join([_HTTP_HEAD, *chunks])
    first, *continuations = _split_bytes(block, segment_bytes)
    yield _serialize_record(
        RESPONSE,
        record_id,
        fields | {"WARC-Segment-Number": 1 if continuations else None},
        first,
    )
    for number, segment in enumerate(continuations, 2):
        segment_fields = {
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if number > len(continuations) else None
            ),
        }
        yield _serialize_record(
            CONTINUATION,
            _record_id(f"{page['identity']}/{number}"),
            common_fields | segment_fields,
            segment,
        )


def _serialize_record(
    record_type: str, record_id: str, fields: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def _record_id(identity: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, identity).urn}>"


def _escape_uri(url: str | None) -> str:
    return _INVALID_URI_CHARS.sub(
        lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )


def _split_bytes(content: bytes, size: int) -> list[bytes]:
    return [content[start : start + size] for start in range(0, len(content), size)]


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].to_pylist()
        ):
            with _opened(path, content) as file:
                for header, block, error in _read_raw_records(file):
                    rows.append((path, header.decode(errors="replace"), block, error))
                    buffered_bytes += len(header) + len(block or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_struct_array(
                            pa.array(rows, _RAW_RECORD_TYPE)
                        )
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _RAW_RECORD_TYPE))


def _opened(location: str, content: bytes | None) -> io.BufferedReader:
    if content is not None:
        return io.BufferedReader(io.BytesIO(content))
    fs, path = _resolve_filesystem(location)
    return io.BufferedReader(fs.open_input_stream(path, compression=None), BATCH_BYTES)


def _read_raw_records(
    file: io.BufferedReader,
) -> Iterator[tuple[bytes, bytes | None, str | None]]:
    """Yield `(header, block, error)` for each record in a file. After corrupt data, resume at the next version line."""
    stream = gzip.open(file) if file.peek(2).startswith(b"\x1f\x8b") else file
    is_resyncing = False
    try:
        # Limit the read size, because corrupt data may have no newline before the end of the file.
        while line := stream.readline(BATCH_BYTES):
            if not _VERSION_LINE.fullmatch(line):
                if line.strip() and not is_resyncing:
                    is_resyncing = True
                    yield b"", None, "not_a_record"
                continue
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            header = b"".join(header_lines)
            length_match = _CONTENT_LENGTH.search(header)
            if is_resyncing := not length_match:
                yield header, None, "no_content_length"
            elif len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
                yield header, None, "truncated"
            else:
                yield header, block, None
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b"", None, "broken_compression"


def _decode_blocks(blocks: pa.Array, holds_http: pa.Array) -> pa.Array:
    return pa.array(
        map(_decode_block, blocks.to_pylist(), holds_http.to_pylist()),
        _DECODED_BLOCK_TYPE,
    )


def _decode_block(block: bytes | None, holds_http: bool | None) -> dict:
    if block is None:
        return {}
    status, payload = None, block
    if holds_http:
        if not (separator := _BLANK_LINE.search(block)):
            return {"error": "broken_http_head"}
        header = block[: separator.start()]
        payload = block[separator.end() :]
        status = int(match[1]) if (match := _HTTP_STATUS.match(header)) else None
        if (
            _IS_CHUNKED.search(header)
            and (payload := _decode_chunked_body(payload)) is None
        ):
            return {"http_status": status, "error": "broken_chunks"}
    return {
        "http_status": status,
        "payload": payload,
        "payload_digest": _digest(payload),
    }


def _decode_chunked_body(body: bytes) -> bytes | None:
    """Decode a chunked HTTP body, ignoring chunk extensions and trailers. Return None if the framing is invalid."""
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        start = size_line.end()
        end = size_line.end() + int(size_line[1], 16)
        if end == start:
            return b"".join(chunks)
        if end > len(body) or not (line_end := _LINE_END.match(body, end)):
            break
        chunks.append(body[start:end])
        position = line_end.end()
    return None
