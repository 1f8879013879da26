"""Convert web pages to WARC 1.1 records, write archives, and read records through an offset index."""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.llm.arrays import slice_by_size
from boursekit.llm.storage import materialize_and_release_shuffles
from boursekit.llm.texts import iter_text_slices, get_utf8_buffers
from boursekit.operators.rows import join_summary, join_null_safe, split_by_bloom_filter
from boursekit.sources.files import qualify_path
from boursekit.sources.task_files import create_file, open_file

HEADER_TERMINATOR = b"\r\n\r\n"
# Tells zlib to use the gzip container.
GZIP_WBITS = 16 + zlib.MAX_WBITS
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_warc_records(
    pages: DataFrame, captured_at: datetime | None = None, min_dedup_bytes: int = 1000
) -> DataFrame:
    """Build one WARC `record` per row of `page_id`, `url` and `html`, dated `captured_at` (default: now).

    Identical payloads of at least `min_dedup_bytes` are deduplicated: the page with the largest ID becomes
    a response record, and the others become revisit records that reference it and omit the payload.
    Rows tied for that ID are all responses, and a page with a null ID is never referenced.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and line breaks in a URL are
    percent-encoded. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    # Find duplicates by hash, so only the payloads of likely revisits are shuffled. Keying by page avoids skew.
    payload_hashes = pages.filter(F.length("payload") >= min_dedup_bytes).select(
        "page_id", "content"
    )
    payload_hashes = materialize_and_release_shuffles(payload_hashes, "payloads")
    canonical_pages = payload_hashes.groupBy("content").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = join_summary(
        payload_hashes, canonical_pages.filter("copies > 1").drop("copies"), "content"
    )
    revisits = materialize_and_release_shuffles(
        duplicates.filter(~F.col("page_id").eqNullSafe(F.col("refers_to"))).distinct(),
        "revisits",
    )
    revisit_candidates, responses = split_by_bloom_filter(pages, revisits, "page_id")
    pages = join_null_safe(
        revisit_candidates, revisits, ["page_id", "content"], "left"
    ).unionByName(responses, True)
    pages = pages.withColumn("digest", F.sha1("payload"))

    is_revisit = F.col("refers_to").isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("refers_to")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(body),
    }
    return pages.select(
        F.concat(
            _build_header("WARC/1.1", fields),
            http_header,
            body,
            F.lit(HEADER_TERMINATOR),
        ).alias("record")
    )


def write_archives(
    records: DataFrame,
    output_dir: str,
    archive_bytes: int = 2**30,
    compression_level: int = 4,
) -> DataFrame:
    """Write the `record` column to single-stream gzip archives of about `archive_bytes` uncompressed bytes.

    Returns the `path` of each archive. Use only these paths, since a task that ran twice may leave
    orphaned files. Empty input produces no archives.
    """
    output_dir = qualify_path(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_bytes = min(archive_bytes, 2**20)
        chunks = (
            get_utf8_buffers(batch[0][row_slice])[0]
            for batch in batches
            for row_slice in iter_text_slices(batch[0], chunk_bytes)
        )
        for chunk in chunks:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            with create_file(path) as file, gzip.GzipFile(
                "", "wb", compression_level, file, mtime=0
            ) as archive:
                bytes_written = archive.write(chunk)
                while (
                    bytes_written < archive_bytes
                    and (chunk := next(chunks, None)) is not None
                ):
                    bytes_written += archive.write(chunk)
            yield pa.record_batch({"path": [path]})

    return materialize_and_release_shuffles(
        records.select("record").dropna().mapInArrow(write_partition, "path string"),
        "archives",
    )


def read_records(index: DataFrame, split_bytes: int = 2**20) -> DataFrame:
    """Read the record at each `archive`, `offset` and `length` in `index`, which may be filtered beforehand.

    Returns `warc_head`, `http_head` (null unless the block is an HTTP message) and `payload`.
    Reads are partitioned into ranges of `split_bytes`, so multiple tasks can read a large archive in parallel.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
        )
        for batch in batches:
            for row_slice in slice_by_size(batch["length"].to_numpy(), split_bytes):
                rows = []
                for archive, entries in groupby(
                    batch[row_slice].to_pylist(), lambda entry: entry["archive"]
                ):
                    with open_file(archive) as file:
                        rows += [
                            _parse_record(
                                file.read_at(entry["length"], entry["offset"])
                            )
                            for entry in entries
                        ]
                yield pa.record_batch(list(zip(*rows)), schema=schema)

    entries = index.select("archive", "offset", "length")
    entries = entries.repartition("archive", F.floor(F.col("offset") / split_bytes))
    sorted_entries = entries.sortWithinPartitions("archive", "offset")
    return sorted_entries.mapInArrow(
        read_partition, "warc_head string, http_head string, payload binary"
    )


def get_header_value(header: Column | str, name: str) -> Column:
    """Return the value of the first `name` field in a WARC or HTTP header, or null if there is none."""
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws("\r\n", F.lit(first_line), *lines).cast("binary"),
        F.lit(HEADER_TERMINATOR),
    )


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page ID and payload digest, so a revisit can derive its response's ID."""
    name_hash = F.md5(F.concat_ws(":", F.col(page_id_col).cast("string"), "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _parse_record(member: bytes) -> tuple[str, str | None, bytes]:
    warc_header, _, block = zlib.decompress(member, GZIP_WBITS)[
        : -len(HEADER_TERMINATOR)
    ].partition(HEADER_TERMINATOR)
    if b"\ncontent-type:application/http" not in warc_header.lower().replace(b" ", b""):
        return warc_header.decode(errors="replace"), None, block
    http_header, _, payload = block.partition(HEADER_TERMINATOR)
    return (
        warc_header.decode(errors="replace"),
        http_header.decode(errors="replace"),
        payload,
    )
