"""Test WARC writing, reading and normalisation. All pages and archives are synthetic; some are deliberately corrupted."""

import gzip
import hashlib
import zlib
from pathlib import Path

from boursekit.llm.queries import archived_pages
from boursekit.llm.warc import (
    GZIP_WBITS,
    get_header_value,
    build_warc_records,
    read_records,
    write_archives,
)
from boursekit.llm.warc_normaliser import normalise_archives, read_index
from tests.comparison import sort_rows, rows_of
from tests.llm.corpus import make_df, prose, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id, block):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{record_id}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def expected_record_metadata(page_id, html, refers_to=None):
    payload = (html or "").encode()
    record_type = "response" if refers_to is None else "revisit"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def test_all_pages_round_trip(spark, tiny_dir):
    pages = read_table_rows(tiny_dir, "pages")
    assert rows_of(archived_pages(spark, tiny_dir)) == sort_rows(
        expected_record_metadata(p["page_id"], p["html"]) for p in pages
    )


def test_large_duplicates_become_revisits_of_max_id_and_edge_case_rows_round_trip(
    spark, tmp_path
):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    nested = make_warc_record(0, b"inner").decode() + "\x00"
    rows = [
        (1, at_threshold, 7),
        (7, at_threshold, None),
        (-3, at_threshold, 7),
        (None, at_threshold, 7),
        (1, at_threshold, 7),
    ]
    rows += [
        (4, below_threshold, None),
        (5, below_threshold, None),
        (6, None, None),
        (8, "", None),
        (9, nested, None),
    ]
    rows += [(10, prose(1, 700_000), None)]
    urls = [
        None,
        "http://a.example/\r\nContent-Length: 1\r\n\r\n",
        "http://ü.example/ b",
    ] * 4
    pages_df = make_df(
        spark,
        [(page_id, url, html) for (page_id, html, _), url in zip(rows, urls)],
        PAGES_SCHEMA,
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert rows_of(archived_pages(spark, str(tmp_path))) == sort_rows(
        expected_record_metadata(*row) for row in rows
    )


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    make_df(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_archives_are_single_gzip_streams_and_revisits_reference_their_response(
    spark, tmp_path
):
    records_df = build_warc_records(
        make_df(
            spark,
            [(page_id, "http://a.example", "x" * 1000) for page_id in range(9)],
            PAGES_SCHEMA,
        )
    )
    paths = write_archives(
        records_df, str(tmp_path / "a b%20"), archive_bytes=1500
    ).collect()
    assert len(paths) > 2
    for (path,) in paths:
        decompressor = zlib.decompressobj(GZIP_WBITS)
        assert (
            decompressor.decompress(Path(path.removeprefix("file:")).read_bytes())
            and not decompressor.unused_data
        )
    record_text = records_df["record"].cast("string")
    refers_to_by_id = dict(
        records_df.select(
            get_header_value(record_text, "warc-record-id"),
            get_header_value(record_text, "WARC-Refers-To"),
        ).collect()
    )
    (response_id,) = (
        record_id
        for record_id, refers_to in refers_to_by_id.items()
        if refers_to is None
    )
    assert len(refers_to_by_id) == 9 and set(refers_to_by_id.values()) == {
        None,
        response_id,
    }


def test_normalisation_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    records = [
        make_warc_record(0, b""),
        make_warc_record(1, make_warc_record(9, b"nested")),
        make_warc_record(2, bytes(range(256)) * 9000),
    ]
    warc_bytes = b"".join(records)
    sources = {
        "monolithic": (gzip.compress(warc_bytes), 3, False),
        "plain": (warc_bytes, 3, False),
        "cut anywhere": (
            gzip.compress(warc_bytes[:100]) + gzip.compress(warc_bytes[100:]),
            3,
            False,
        ),
        "empty": (b"", 0, False),
        "truncated": (gzip.compress(warc_bytes)[:-500], 2, True),
        "junk": (gzip.compress(records[0] + b"junk\r\n" + records[1]), 1, True),
    }
    for name, (content, _, _) in sources.items():
        (tmp_path / name).write_bytes(content)
    files_df = make_df(
        spark,
        [(f"file:{tmp_path / name}",) for name in sources] * 2 + [(None,)],
        "path string",
    )
    output_dir = str(tmp_path / "normalised")
    normalise_archives(files_df, output_dir)
    reports = normalise_archives(files_df, output_dir).collect()
    index_df = read_index(spark, output_dir)
    entries = index_df.orderBy("offset").collect()
    assert len(reports) == len(sources)
    for report in reports:
        assert (report.n_records, bool(report.problem)) == sources[
            Path(report.source).name
        ][1:]
        archive = Path(report.archive.removeprefix("file:")).read_bytes()
        members = [
            archive[e.offset : e.offset + e.length]
            for e in entries
            if e.archive == report.archive
        ]
        assert b"".join(members) == archive
        assert [zlib.decompress(member, GZIP_WBITS) for member in members] == records[
            : report.n_records
        ]
    fetched_df = read_records(index_df.filter("record_id = '<1>'"))
    assert (
        rows_of(fetched_df, "http_head", "payload")
        == [(None, make_warc_record(9, b"nested"))] * 4
    )
