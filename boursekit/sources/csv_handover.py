"""Ingestion of externally delivered CSV files, each with its own header.

Spark's CSV reader applies one column order to all files in a scan. Here the columns and
their order vary between files, so each file is read as a single string and parsed
with regular expressions. This runs in the JVM in a single pass, regardless of the
number of layouts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.functions.parsing import parse
from boursekit.schemas import BROKER_HOLDINGS, MONEY
from boursekit.sources.files import qualify_path, write_text
from boursekit.sources.tables import SUCCESS_MARKER
from boursekit.sources.task_files import create_file

QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
# Treat an unclosed quote as literal text so that it cannot consume the rest of the file.
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
# Matches a non-blank line. Line breaks inside quotes are part of the field.
LINE_PATTERN = rf"(?=[ \t]*+[^ \t\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"
BYTE_ORDER_MARK = "\ufeff"


def land_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's `content` to `<file_id>.csv` in `landing_dir` from the executors."""
    landing_dir = qualify_path(files_df.sparkSession, landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                with create_file(f"{landing_dir}/{file_id}.csv") as file:
                    file.write(content.as_buffer() or b"")
            yield batch.select(["file_id"])

    files_df.select("file_id", "content").mapInArrow(
        write_files, "file_id long"
    ).write.format("noop").mode("append").save()
    write_text(files_df.sparkSession, f"{landing_dir}/{SUCCESS_MARKER}", "")


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_id` and `content` of each file under `path`, which must exist.

    The ID is a hash of the file's relative path and content, so a modified file counts as a new one.
    """
    file_path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    relative_path = F.regexp_extract(
        file_path, rf"\A\Q{qualify_path(spark, path)}/\E(.*)", 1
    )
    file_name = F.coalesce(F.nullif(relative_path, F.lit("")), "_metadata.file_name")
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files_df.select(
        F.xxhash64(file_name, "value").alias("file_id"), F.col("value").alias("content")
    )


def parse_header_names(content: Column) -> Column:
    """Return a file's column names, trimmed and lowercased, with spaces replaced by underscores."""
    return _normalize_header(F.regexp_extract(_strip_bom(content), LINE_PATTERN, 0))


def read_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per CSV record, with its `file_id` and the requested `columns` as strings.

    Columns missing from the header become empty strings. Empty fields and fields missing from a
    short record become null. If a column name is duplicated, the first occurrence is used.
    """
    split_df = files_df.select(
        "file_id",
        F.regexp_extract_all(
            _strip_bom(F.col("content")), F.lit(LINE_PATTERN), 0
        ).alias("lines"),
    )
    with_header_df = split_df.withColumn("header", _normalize_header(F.get("lines", 0)))
    positions = F.array(
        *[F.array_position("header", column).cast("int") - 1 for column in columns]
    )
    lines_df = with_header_df.withColumn("places", positions).select(
        "file_id",
        "places",
        F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"),
    )
    records_df = lines_df.withColumn("fields", _split_fields(F.col("line")))

    def get_field_value(index: int) -> Column:
        position = F.col("places")[index]
        return F.when(position < 0, "").otherwise(
            F.nullif(F.get("fields", position), F.lit(""))
        )

    return records_df.select(
        *[get_field_value(index).alias(column) for index, column in enumerate(columns)],
        "file_id",
    )


def holdings_from_files(files_df: DataFrame) -> DataFrame:
    """Parse raw broker holdings, keeping their `file_id`. Non-numeric quantities become null."""
    return read_columns(files_df, BROKER_HOLDINGS.names).withColumn(
        "quantity", parse("quantity", MONEY)
    )


def _strip_bom(content: Column) -> Column:
    text = F.coalesce(content, F.lit(""))
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(
        line.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(line, ","))


def _unquote_field(field: Column) -> Column:
    quoted_pattern = rf'\A"({QUOTED_CONTENT_PATTERN})"'
    content = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.concat(content, F.regexp_replace(field, quoted_pattern, ""))


def _normalize_header(header: Column) -> Column:
    def normalize_name(name: Column) -> Column:
        return F.translate(F.lower(F.btrim(name, F.lit(string.whitespace))), " ", "_")

    return F.transform(_split_fields(header), normalize_name)
