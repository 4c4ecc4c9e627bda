"""Read WARC files (ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskgrove.llm.frames import flat_map_rows

HEADERS_SCHEMA = "array<struct<name: string, value: string>>"

# Maps each output column to the WARC header field it is read from.
WARC_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
GZIP_MAGIC = b"\x1f\x8b"
READ_BYTES = 1 << 20
STATUS_LINE_PATTERN = re.compile(rb"HTTP/[0-9.]+ +([0-9]{3})")
BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at `path` using `parse_warc`. Each file is processed by a single task."""
    return parse_warc(spark.read.format("binaryFile").load(path))


def parse_warc(files_df: DataFrame) -> DataFrame:
    """Parse the binary `content` column, optionally gzip-compressed, into one row per record.

    Each row has the columns in `WARC_FIELDS`. Records containing an HTTP response also have its
    `status`, `headers` and `body`. For other records, `body` is the entire content block.

    A corrupt section produces a row with `error` set, and parsing resumes at the next record where
    possible. Null or empty content produces no rows, and unparseable dates become null.
    """
    fields_ddl = ", ".join(f"{name} string" for name in WARC_FIELDS)
    schema = (
        f"{fields_ddl}, status int, headers {HEADERS_SCHEMA}, body binary, error string"
    )
    records_df = flat_map_rows(
        files_df.select(col("content").cast("binary")), _iter_records, schema
    )
    return records_df.withColumn(
        "captured_at", col("captured_at").try_cast("timestamp")
    )


def _iter_records(content: bytes | None) -> Iterator[tuple]:
    stream = io.BytesIO(content or b"")
    if content and content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    skipping = False
    try:
        for line in iter(stream.readline, b""):
            if line.startswith(b"WARC/"):
                record = _record(stream)
                skipping = record[-1] is not None
                yield record
            elif line.strip() and not skipping:
                skipping = True
                yield _build_record_row({}, error="bytes outside a record")
    except (OSError, EOFError, zlib.error):
        yield _build_record_row({}, error="damaged compression")


def _record(stream: BinaryIO) -> tuple:
    header_bytes = b"\n".join(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
    fields = {
        name.lower(): value
        for name, value in _parse_headers(header_bytes.decode(errors="replace"))
    }
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := fields.get("content-length", "")
    ):
        return _build_record_row(fields, error="no content length")
    chunks, remaining_bytes = [], int(content_length)
    while remaining_bytes and (chunk := stream.read(min(remaining_bytes, READ_BYTES))):
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return _build_record_row(
        fields, b"".join(chunks), "block cut short" if remaining_bytes else None
    )


def _build_record_row(
    fields: dict[str, str], block: bytes | None = None, error: str | None = None
) -> tuple:
    """Build an output row, stripping the angle brackets that some writers put around URIs."""
    values = [
        fields[name].strip("<>") if name in fields else None
        for name in WARC_FIELDS.values()
    ]
    if not block or not (status_match := STATUS_LINE_PATTERN.match(block)):
        return *values, None, None, block, error
    header_bytes, *body = BLANK_LINE_PATTERN.split(block, maxsplit=1)
    headers = _parse_headers(header_bytes.partition(b"\n")[2].decode("latin-1"))
    return *values, int(status_match[1]), headers, b"".join(body), error


def _parse_headers(text: str) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs. Indented lines continue the previous header."""
    headers: list[tuple[str, str]] = []
    for line in text.split("\n"):
        name, colon, value = line.partition(":")
        if headers and line[:1] in (" ", "\t"):
            headers[-1] = headers[-1][0], headers[-1][1] + " " + line.strip(" \t\r")
        elif colon:
            headers.append((name.strip(), value.strip(" \t\r")))
    return headers
