"""Rewrite single-stream gzip WARC archives with one gzip member per record.

A single gzip stream is not splittable: one task must read it from the start. With one member per record
and a sidecar offset index, records support random access and multiple tasks can read the same file.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.warc import HEADER_TERMINATOR, GZIP_WBITS
from boursekit.operators.rows import create_empty_df
from boursekit.sources.files import exists, qualify_path
from boursekit.sources.task_files import create_file, open_file

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
INDEXED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
}
HEADER_FIELD = re.compile(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
MAX_HEADER_BYTES = 2**24
CHUNK_BYTES = 2**20


class MalformedArchiveError(ValueError):
    """Raised when a stream does not conform to the WARC format."""


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` of every `.warc` and `.warc.gz` file in a directory or glob without opening the files."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )


def normalise_archives(
    files: DataFrame, output_dir: str, compression_level: int = 6
) -> DataFrame:
    """Rewrite the archive at each `path` in `files` to `output_dir`, with a sidecar index.

    Returns each `source` with its new `archive`, `n_records` and any error message in `problem`. Each source
    is decompressed in one streaming pass, and a task buffers only one compressed record at a time.

    Uncompressed and multi-member archives are also supported. For a corrupt archive, the records before
    the corruption are kept. An empty source produces an empty archive. Null and duplicate paths are skipped.
    Output names are derived from source paths, so task retries and job reruns are idempotent.
    """
    output_dir = qualify_path(files.sparkSession, output_dir)

    def rewrite_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch["path"].to_pylist():
                archive = f"{output_dir}/{hashlib.sha256(source.encode()).hexdigest()[:32]}.warc.gz"
                n_records, error = _rewrite_archive(source, archive, compression_level)
                report = {
                    "source": [source],
                    "archive": [archive],
                    "n_records": [n_records],
                }
                yield pa.record_batch(
                    {**report, "problem": pa.array([error], pa.string())}
                )

    paths = materialize_and_release_shuffles(
        files.select("path").dropna().distinct(), "sources"
    )
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    reports = partitioned_paths.mapInArrow(
        rewrite_partition,
        "source string, archive string, n_records long, problem string",
    )
    return materialize_and_release_shuffles(reports, "normalised")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the location, ID, type and URL of every record in the normalised archives in `archive_dir`."""
    if not exists(spark, archive_dir):
        return create_empty_df(spark, StructType.fromDDL(INDEX_SCHEMA))
    entries = (
        spark.read.schema(INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(archive_dir)
    )
    return entries.withColumn(
        "archive", F.concat(F.lit(f"{qualify_path(spark, archive_dir)}/"), "archive")
    )


def _rewrite_archive(
    source: str, target: str, compression_level: int
) -> tuple[int, str | None]:
    archive_name = target.rpartition("/")[2]
    offset = 0
    n_records = 0
    with open_file(source) as file, create_file(
        target + INDEX_SUFFIX
    ) as index, create_file(target) as archive:
        stream = BufferedReader(file, CHUNK_BYTES)
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            for fields, member in _iter_gzip_members(stream, compression_level):
                entry = {
                    "archive": archive_name,
                    "offset": offset,
                    "length": len(member),
                }
                entry |= {
                    column: fields.get(field)
                    for column, field in INDEXED_FIELDS.items()
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                offset, n_records = offset + len(member), n_records + 1
        except (MalformedArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            return n_records, str(error)
    return n_records, None


def _iter_gzip_members(
    stream: BinaryIO, compression_level: int
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield (header fields, gzip member) for each record. Only Content-Length determines where a record ends."""
    while header := _read_header(stream):
        fields = {
            name.lower(): value
            for name, value in HEADER_FIELD.findall(header.decode(errors="replace"))
        }
        if not re.fullmatch(r"[0-9]{1,18}\s*", fields.get("content-length", "")):
            raise MalformedArchiveError("a record has no Content-Length")
        compressor = zlib.compressobj(compression_level, wbits=GZIP_WBITS)
        compressed_chunks = [compressor.compress(header)]
        remaining_bytes = int(fields["content-length"])
        while remaining_bytes:
            if not (chunk := stream.read(min(remaining_bytes, CHUNK_BYTES))):
                raise MalformedArchiveError("the last record is cut off")
            compressed_chunks.append(compressor.compress(chunk))
            remaining_bytes -= len(chunk)
        yield fields, b"".join(
            [
                *compressed_chunks,
                compressor.compress(HEADER_TERMINATOR),
                compressor.flush(),
            ]
        )


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, normalising line endings to CRLF. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(MAX_HEADER_BYTES):
        if content := line.rstrip(b"\r\n"):
            header += content + b"\r\n"
            if not header.startswith(b"WARC/") or len(header) > MAX_HEADER_BYTES:
                raise MalformedArchiveError(
                    "there is no WARC head where a record should start"
                )
        elif header:
            return bytes(header + b"\r\n")
    if header:
        raise MalformedArchiveError("the last record is cut off")
    return b""
