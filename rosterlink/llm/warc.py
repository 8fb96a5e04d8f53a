"""Write pages to WARC 1.1 archives and read them back (ISO 28500:2017).

Each record is a separate gzip member, so it can be fetched by offset. Tasks write archives directly
to a shared folder, using unique file names for each attempt. The manifest lists only archives from
successful attempts, so always read a folder through its manifest rather than by listing files.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_format,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.llm.corpus import sanitize_text
from rosterlink.llm.texts import iter_slices
from rosterlink.operators.frames import aggregate
from rosterlink.operators.joins import lookup_join
from rosterlink.session import compute_partitions
from rosterlink.sources.filesystem import in_task, qualify_path

ARCHIVE_BYTES = 128 * 1024 * 1024
NO_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 31
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_READ_BYTES = 16 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BLANK_LINE = b"\r\n\r\n"
_MANIFEST_SCHEMA = "archive string, records long, bytes long"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or a record is inconsistent with its headers."""


def _digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URL_SAFE_CHARACTERS) if url else NO_URL


def _encode_record(headers: dict, block: bytes) -> bytes:
    headers = headers | {"Content-Length": len(block)}
    lines = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([b"WARC/1.1", lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=1, wbits=_GZIP_WBITS)


def _encode_page_record(page: dict, original: dict | None, payload: bytes) -> bytes:
    """Encode a response record, or a revisit with only HTTP headers if `original` is given."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(*page.values()),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if not original:
        return _encode_record(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(*original.values()),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": original["date"],
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _encode_record(headers | revisit_headers, block)


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _encode_page_record(**row)
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    filesystem, root = in_task(folder)
    for first_member in members:
        filesystem.create_dir(root)
        name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        size = 0
        with filesystem.open_output_stream(
            f"{root}/{name}", None, _BATCH_BYTES
        ) as sink:
            for member in chain([first_member], members):
                record_count, size = record_count + 1, size + sink.write(member)
                if size >= archive_bytes:
                    break
        yield pa.record_batch(
            {"archive": [name], "records": [record_count], "bytes": [size]}
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column | datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder and return its manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the highest id becomes
    the response and the rest become revisits. Null ids rank lowest, and rows tied with the response
    on id, url and time are also responses. Null html becomes an empty payload, a null or empty url
    becomes `about:blank`, and a null time becomes the Unix epoch. Invalid URI characters are
    percent-encoded. Other columns are ignored. Empty input produces no archives and an empty
    manifest.
    """
    spark = pages.sparkSession
    timestamp = coalesce(lit(captured_at).cast("timestamp"), timestamp_seconds(lit(0)))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    utc_timestamp = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    content_hash = sha2(sanitize_text("html"), 256).alias("content")
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        sanitize_text("url"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        content_hash,
    )
    hashed = pages.select(page.alias("page"), content_hash, sanitize_text("html"))
    originals = aggregate(
        hashed.where(octet_length("html") >= min_revisit_bytes),
        ["content"],
        original="max(page)",
        copies="count(*)",
    )
    records = lookup_join(
        hashed, originals.where("copies > 1"), ["content"], ["page"]
    ).selectExpr(
        "page", "nullif(original, page) AS original", "binary(html) AS payload"
    )
    write = partial(
        _write, folder=qualify_path(spark, folder), archive_bytes=archive_bytes
    )
    records.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest as (archive, records, bytes), with fully qualified archive paths."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    root = lit(qualify_path(spark, folder))
    return manifest.withColumn("archive", concat_ws("/", root, "archive"))


def _iter_gzip_members(source: io.IOBase) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, compressed = 0, source.read(_READ_BYTES)
    while compressed:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not compressed:
                raise EOFError(f"the record at byte {offset} is cut short")
            chunks.append(decompressor.decompress(compressed))
            length += len(compressed) - len(decompressor.unused_data)
            compressed = decompressor.unused_data or source.read(_READ_BYTES)
        yield offset, length, b"".join(chunks)
        offset += length


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_capture(record: bytes) -> dict | None:
    """Parse and validate a response or revisit record. Return None for other record types."""
    headers, block = _split_headers_and_body(record)
    if len(block) != int(headers["content-length"]) + len(_BLANK_LINE):
        raise ValueError(f"{headers['warc-record-id']} is not as long as it says")
    if headers["warc-type"] not in ("response", "revisit"):
        return None

    http_headers, payload = _split_headers_and_body(block[: -len(_BLANK_LINE)])
    algorithm, _, expected_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    is_response = headers["warc-type"] == "response"
    digest = _digest(payload) if is_response else expected_digest
    if algorithm == "sha1" and digest != expected_digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} has another digest"
        )
    int_fields = {
        "page_id": headers.get("warc-page-id"),
        "refers_to": headers.get("warc-refers-to-page-id"),
        "payload_bytes": (
            len(payload) if is_response else http_headers.get("content-length")
        ),
    }
    return {
        name: int(value) for name, value in int_fields.items() if value is not None
    } | {
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "payload_digest": digest,
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": payload if is_response else None,
    }


def _read_archive(archive: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    filesystem, path = in_task(archive)
    captures, size = [], 0
    with filesystem.open_input_stream(path, None, _BATCH_BYTES) as source:
        try:
            for offset, length, record in _iter_gzip_members(source):
                if capture := _parse_capture(record):
                    captures.append(
                        dict(capture, archive=archive, offset=offset, length=length)
                    )
                if (size := size + len(record)) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(captures, schema)
                    captures, size = [], 0
        except (EOFError, KeyError, ValueError, zlib.error) as exc:
            raise DamagedArchiveError(f"{archive}: {exc}") from exc
    yield pa.RecordBatch.from_pylist(captures, schema)


def read_records(archives: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read response and revisit records from the paths in the `archive` column.

    Files are streamed on the executors. Each row has the record's location (archive, offset,
    length), record_id, record_type, page_id, url, date, and the payload_bytes and payload_digest of
    the full payload. Revisits also reference the original page (refers_to) and record
    (refers_to_record). Payloads are verified against their digests, and corruption raises an error.
    """
    schema = (
        _RECORD_SCHEMA
        if with_payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from _read_archive(archive, schema)

    paths = archives.select("archive")
    partitioned = paths.repartitionByRange(
        compute_partitions(archives.sparkSession), "archive"
    )
    return partitioned.mapInArrow(read_partition, from_arrow_schema(schema))


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild (page_id, url, date, html) from `read_records` output by resolving revisits.

    html is null if the referenced response is missing.
    """
    payloads = records.where("record_type = 'response'").selectExpr(
        "record_id AS holder", "payload"
    )
    pages = records.selectExpr(
        "page_id", "url", "date", "coalesce(refers_to_record, record_id) AS holder"
    )
    joined = lookup_join(
        pages, payloads.dropDuplicates(["holder"]), ["holder"], ["page_id", "url"]
    )
    return joined.selectExpr("page_id", "url", "date", "string(payload) AS html")
