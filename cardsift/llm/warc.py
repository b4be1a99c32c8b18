"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record.

Headers are arrays of (name, value) in their original order, with lowercased names.
"""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardsift.llm.storage import locate

_HEADERS_TYPE = pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))
# WARC header fields exposed as columns.
_WARC_HEADER_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "payload_digest": "warc-payload-digest",
    "truncated": "warc-truncated",
}
_SCHEMA = pa.schema(
    dict.fromkeys(_WARC_HEADER_BY_COLUMN, pa.string())
    | {
        "status": pa.int32(),
        "headers": _HEADERS_TYPE,
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 * 2**20
_RECORD_OVERHEAD_BYTES = 2048
_MAX_BLOCK_BYTES = 2**30


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all files under `path`, streaming them in tasks. See `parse_archives` for the output."""

    def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryIO]:
        for batch in batches:
            for fs, file_path in map(locate, batch["file_path"].to_pylist()):
                with fs.open_input_stream(file_path, compression=None) as stream:
                    yield stream

    files_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return _parse_sources(files_df, open_files)


def parse_archives(archives: DataFrame, column: str = "content") -> DataFrame:
    """Parse a binary column whose values are plain or gzipped sequences of complete WARC records.

    Output columns are record_id, record_type, url, date (a timestamp), profile, payload_digest and
    truncated (the crawler's truncation reason), plus status, headers and the raw payload for HTTP
    responses. Other records use their entire content block as the payload. Missing or unparseable
    fields are null. Null and empty values yield no records, and duplicates are preserved. Corrupt
    input yields a row with only `error` set; parsing resumes at the next record unless
    decompression failed.
    """

    def open_values(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryIO]:
        return (
            io.BytesIO(value.as_py() or b"") for batch in batches for value in batch[0]
        )

    return _parse_sources(archives.select(column), open_values)


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching the lowercase `name`, or null if absent."""
    return F.get(F.filter(headers, lambda field: field["name"] == name), 0)["value"]


def _parse_sources(sources_df: DataFrame, open_sources) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for stream in open_sources(batches):
            for row in _iter_records(stream):
                rows.append(row)
                buffered_bytes += _RECORD_OVERHEAD_BYTES + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    records_df = sources_df.mapInArrow(parse_partition, from_arrow_schema(_SCHEMA))
    return records_df.withColumn("date", F.col("date").try_cast("timestamp"))


def _iter_records(raw_stream: BinaryIO) -> Iterator[dict]:
    stream = io.BufferedReader(raw_stream)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    is_skipping = False
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield (record := _parse_record(stream))
                is_skipping = "error" in record
            elif line.strip() and not is_skipping:
                yield {"error": "bytes outside a record"}
                is_skipping = True
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"error": "broken compression"}


def _parse_record(stream: BinaryIO) -> dict:
    fields = dict(_parse_headers(stream))
    length = fields.get("content-length", "")
    if not length.isdecimal() or len(length) > 18 or int(length) > _MAX_BLOCK_BYTES:
        return {"error": "no usable Content-Length"}
    block = stream.read(int(length))
    if len(block) < int(length):
        return {"error": "truncated record"}
    record = {
        column: fields.get(name) for column, name in _WARC_HEADER_BY_COLUMN.items()
    } | {"payload": block}
    if block.startswith(b"HTTP/"):
        response = io.BytesIO(block)
        status_code = response.readline().partition(b" ")[2][:3]
        record["status"] = int(status_code) if status_code.isdigit() else None
        record["headers"], record["payload"] = _parse_headers(response), response.read()
    return record


def _parse_headers(lines: Iterable[bytes]) -> list[tuple[str, str]]:
    """Parse header fields up to the first blank line, unfolding indented continuation lines."""
    fields = []
    for raw_line in lines:
        if not (line := raw_line.decode(errors="replace").rstrip()):
            break
        if line[0] in " \t" and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.lstrip()}")
        else:
            name, _, value = line.partition(":")
            fields.append((name.strip().lower(), value.lstrip()))
    return fields
