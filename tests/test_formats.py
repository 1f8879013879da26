"""Tests for JSON, HTML, CSV and JDBC handling. The malformed documents are synthetic."""

from __future__ import annotations

import csv
import io
import itertools
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boursekit.brokers.pages import (
    extract_holdings,
    extract_dropdown_symbols,
    parse_pages,
    get_rejected_pages,
    extract_table_cells,
)
from boursekit.schemas import BROKER_HOLDINGS
from boursekit.sources.csv_backup import CsvBackup
from boursekit.sources.csv_handover import holdings_from_files
from boursekit.sources.json_responses import (
    get_rejected_responses,
    extract_company_rows,
    parse_company_responses,
    parse_quote_responses,
    extract_quote_rows,
)
from tests.brute_force import parse_file_holdings
from tests.comparison import assert_same_rows, rows_of
from tests.samples import feed, make_page, response, render_transposed_rows, utc

TRICKY_CHARACTERS = [
    "",
    " ",
    "a",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "\x00",
    "#",
    "é",
    "\ufeff",
    "\U0001f4c8",
]


def quote_responses(spark, *bodies):
    return parse_quote_responses(
        feed(spark, "quote_payloads", itertools.starmap(response, enumerate(bodies)))
    )


def parse_csv_holdings(spark, *contents):
    files_df = spark.createDataFrame(
        pa.table({"file_id": range(len(contents)), "content": contents})
    )
    return rows_of(holdings_from_files(files_df).drop("file_id"))


@pytest.fixture
def every_type(spark):
    strings = [
        None,
        "null",
        "\\N",
        *map("".join, itertools.product(TRICKY_CHARACTERS, repeat=3)),
    ]
    base_row = {
        "day": date(2021, 3, 14),
        "wall_clock": datetime(2021, 3, 14, 2, 30, 0, 1),
        "instant": utc("2021-11-07T06:30:00.123456"),
        "money": Decimal("-9999999999999999.9999"),
    }
    rows = [
        {"text": text, "number": 2**63 - 1 - 7 * index} | base_row
        for index, text in enumerate(strings)
    ]
    schema = "text string, number bigint, day date, wall_clock timestamp_ntz, instant timestamp, money decimal(20,4)"
    return spark.createDataFrame(pa.Table.from_pylist([*rows, {}]), schema)


def test_json_values_are_parsed_as_strings_without_precision_loss(spark):
    body = """{"result": {"count": 2, "stocks": [
        {"stockSymbol": " A\\n", "amount": 1234567890123456.7891, "volume": 12345678901234567890, "ltv": "007"},
        {"StockSymbol": "wrong case", "amount": null, "board": {"volume": 1}}]}}"""
    quotes_df = extract_quote_rows(quote_responses(spark, body))
    assert rows_of(
        quotes_df, "position", "stock_symbol", "amount", "volume", "ltv"
    ) == [
        (1, " A\n", "1234567890123456.7891", "12345678901234567890", "007"),
        (2, None, None, None, None),
    ]


def test_responses_without_quotes_are_not_rejected(spark):
    parsed_df = quote_responses(
        spark,
        {},
        {"result": None},
        {"result": {}},
        {"result": {"stocks": []}},
        {"Result": 5},
    )
    assert (
        get_rejected_responses(parsed_df).count()
        == extract_quote_rows(parsed_df).count()
        == 0
    )


def test_invalid_json_or_schema_mismatch_rejects_entire_response(spark):
    valid_body = '{"result": {"stocks": [{"stockSymbol": "A"}]}}'
    bodies = [
        None,
        "",
        "null",
        "5",
        '"text"',
        "<html>",
        valid_body[:-2],
        f"[{valid_body}]",
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        f"{valid_body}]}}",
    ]
    bodies += [
        valid_body.replace('"', "'"),
        valid_body.replace('"A"', "NaN"),
        {"result": []},
        {"result": ""},
    ]
    invalid_stocks = [
        {},
        "",
        [{}, 5],
        [{}, None],
        [{}, []],
        [{"amount": {"value": 1}}],
        [{"amount": [1]}],
    ]
    bodies += [{"result": {"stocks": value}} for value in invalid_stocks]
    parsed_df = quote_responses(spark, *bodies)
    assert rows_of(get_rejected_responses(parsed_df), "payload_id") == [
        (index,) for index in range(len(bodies))
    ]
    assert extract_quote_rows(parsed_df).count() == 0


def test_company_id_must_be_an_integer(spark):
    ids = [7, None, 7.5, "7", "", True, 2**63]
    responses = [
        response(index, {"result": [{"companyId": value, "companyName": " x "}]})
        for index, value in enumerate(ids)
    ]
    parsed_df = parse_company_responses(feed(spark, "company_payloads", responses))
    assert rows_of(extract_company_rows(parsed_df)) == [
        (7, " x ", None, None, None),
        (None, " x ", None, None, None),
    ]
    assert get_rejected_responses(parsed_df).count() == 5


def test_table_cell_extraction_returns_visible_text(spark):
    unrelated_html = '<script>"<div id=broker_holder_buyer_div>"</script>'
    unrelated_html += '<div class="table-responsive"><table><tr><th>Legend<td>x'
    buy_html = """<tr><th>Broker</th><td>overwritten</td></tr><tr><td>no header</td></tr><!-- <tr><th>Hidden</th></tr> -->
        <TR><th title="a > b"> Bro<br>ker&nbsp;</th><th>second</th><td> 0 <a href=x> 07 </a></td><td>a <!-- c --> b
        <tr><th>Weight &#37;<td><script>1</script><td>&lt;5&ndash;6"""
    pages_df = feed(
        spark,
        "broker_pages",
        [
            make_page(
                1,
                buy_html,
                render_transposed_rows(A=[1], B=[]),
                before=unrelated_html + "</table></div><![odd]>",
            )
        ],
    )
    assert rows_of(
        extract_table_cells(pages_df), "side", "header", "position", "cell_text"
    ) == [
        ("Buy", "Broker", 1, "007"),
        ("Buy", "Broker", 2, "ab"),
        ("Buy", "Weight %", 1, ""),
        ("Buy", "Weight %", 2, "<5–6"),
    ]


def test_malformed_page_is_rejected_entirely_with_reason(spark):
    pages = [
        make_page(
            1,
            buy=render_transposed_rows(
                Broker=["007", ""], Quantity=["-1,200.5", "n/a"]
            ),
            sell=render_transposed_rows(Other=["x"]),
            period=" ",
        ),
        make_page(2, sell=None),
        make_page(3, period=None),
        make_page(4, buy=render_transposed_rows(Broker=[1, 2], Quantity=[1])),
        make_page(5) | {"html": None},
        make_page(6, buy="", sell=render_transposed_rows(Broker=[])),
        make_page(7, before=f"&#{'9' * 5000};"),
    ]
    parsed_df = parse_pages(feed(spark, "broker_pages", pages))
    assert rows_of(
        extract_holdings(parsed_df), "type", "broker", "quantity", "period_range"
    ) == [
        ("Buy", "007", Decimal("-1200.5"), None),
        ("Buy", None, None, None),
        ("Sell", None, None, None),
    ]
    assert rows_of(get_rejected_pages(parsed_df), "page_id", "problem") == [
        (2, "no seller table"),
        (3, "no period"),
        (4, "ragged buyer table"),
        (5, "no buyer table"),
        (7, "no buyer table"),
    ]


def test_dropdown_symbols_are_deduplicated_per_page(spark):
    entries = [
        "-- Select Symbol --",
        "select symbol",
        "&nbsp;AAA\n",
        "AAA",
        "<b>B</b> &amp; C",
        " ",
    ]
    options = "".join(
        f'<li class="x select2-results__option">{entry}' for entry in entries
    )
    dropdown = '<li class="select2-results__option">outside</li>'
    dropdown += f'<ul class="select2-results__options y">{options}<li>no</ul>'
    pages_df = feed(
        spark,
        "broker_pages",
        [make_page(1, before=dropdown), make_page(2) | {"html": None}],
    )
    assert rows_of(extract_dropdown_symbols(pages_df)) == [
        ("AAA", 1, 2),
        ("B & C", 1, 0),
        ("select symbol", 1, 0),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    reordered_csv = '\ufeff Symbol ,"BROKER",Period Range,broker,Quantity\r\n'
    reordered_csv += 'nan,007,"Jan 1, ""24""\n",8,1e2,surplus\r\n\r\n  \n,""'
    assert parse_csv_holdings(
        spark, reordered_csv, "Type,Quantity\nBuy,n/a", "Broker\n", "", None
    ) == [
        ("", None, "Buy", "", "", ""),
        ("007", 100, "", "nan", 'Jan 1, "24"\n', ""),
        (None, None, "", None, None, ""),
    ]


def test_unterminated_csv_quote_does_not_drop_rows(spark):
    assert [
        row[0] for row in parse_csv_holdings(spark, 'Broker,Type\n"7,Buy\n8,Buy\n')
    ] == ['"7', "8"]


def test_long_csv_field_is_not_truncated(spark):
    assert (
        parse_csv_holdings(spark, 'Broker\n"' + 'a"",\n' * 100_000 + '"')[0][0]
        == 'a",\n' * 100_000
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a1 ,"\r\n\\', max_size=4), min_size=2, max_size=8),
        min_size=40,
        max_size=40,
    )
)
def test_csv_parsing_matches_python_reference(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows([BROKER_HOLDINGS.names, *rows])
    assert_same_rows(
        parse_csv_holdings(spark, buffer.getvalue()),
        parse_file_holdings(buffer.getvalue()),
    )


def test_csv_backup_round_trip_preserves_values(spark, tmp_path, every_type):
    backup = CsvBackup(spark, str(tmp_path))
    dates = backup.write(every_type, F.col("day"))
    assert dates == ["2021-03-14", "undated"]
    assert Counter(rows_of(backup.read(dates, every_type.schema))) == Counter(
        rows_of(every_type)
    )
    with next(Path(tmp_path, "date=2021-03-14").glob("*.csv")).open(
        encoding="utf-8", newline=""
    ) as file:
        assert next(csv.reader(file)) == every_type.columns
