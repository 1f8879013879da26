"""Test data builders for the input feeds. All companies, prices and malformed values are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from boursekit.quotes.bars import build_daily_bars
from boursekit.quotes.cleaning import type_quotes
from boursekit.quotes.history import build_history
from boursekit.schemas import FEEDS, QUOTE_FIELDS
from boursekit.sources.json_responses import to_camel_case


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def quote(
    symbol: str | None = "AAA",
    day: str = "2024-01-05",
    at: str = "15:00:00",
    loaded: str | None = None,
    **fields: object,
) -> dict:
    """Build a raw quote row, defaulting to the closing snapshot of `day` loaded that night."""
    defaults = {
        "company_name": f"{symbol} Ltd",
        "as_of_date": f"{day}T{at}",
        "trade_date": day,
        "closing_price": 100,
    }
    raw_fields = {
        name: None if value is None else str(value)
        for name, value in (defaults | fields).items()
    }
    return {
        "stock_symbol": symbol,
        **raw_fields,
        "loaded_at": utc(loaded or f"{day}T23:00:00"),
    }


def make_holding(
    broker: str | None = "1",
    side: str | None = "Buy",
    quantity: object = 10,
    symbol: str | None = "AAA",
    at: str | None = "2024-01-05T18:00:00",
    period: str | None = "2024-01-01 to 2024-01-05",
) -> dict:
    decimal_quantity = None if quantity is None else Decimal(str(quantity))
    return {
        "broker": broker,
        "quantity": decimal_quantity,
        "type": side,
        "symbol": symbol,
        "period_range": period,
        "scraped_at": at,
    }


def make_company(
    source_id: int | None,
    symbol: str | None,
    name: str | None = "Name",
    sector: str | None = "Banks",
    **extra: object,
) -> dict:
    return {
        "company_id": source_id,
        "company_name": name,
        "stock_symbol": symbol,
        "sector_name": sector,
        **extra,
    }


def response(
    payload_id: int, body: object, fetched: str = "2024-01-05T23:00:00"
) -> dict:
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return {"payload_id": payload_id, "fetched_at": utc(fetched), "body": text}


def as_json_object(row: Mapping) -> dict:
    return {
        to_camel_case(name): value for name, value in row.items() if name != "loaded_at"
    }


def make_quote_response(
    payload_id: int, *quotes: dict, fetched: str = "2024-01-05T23:00:00"
) -> dict:
    return response(
        payload_id,
        {"result": {"stocks": [as_json_object(row) for row in quotes]}},
        fetched,
    )


def render_transposed_rows(**columns: Iterable) -> str:
    """Render the rows of a transposed HTML table, with one `<tr>` per column."""
    return "".join(
        f"<tr><th>{header}</th>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"
        for header, cells in columns.items()
    )


def make_page(
    page_id: int,
    buy: str | None = render_transposed_rows(Broker=["58"], Quantity=["1,500"]),
    sell: str | None = render_transposed_rows(Broker=["7"], Quantity=["-200"]),
    period: str | None = "2024-01-01 to 2024-01-05",
    before: str = "",
    symbol: str | None = "AAA",
    at: str | None = "2024-01-05T18:00:00",
) -> dict:
    heading = (
        ""
        if period is None
        else f'<div class="card-header"><h4 class="card-title"><b>{period}</b></h4></div>'
    )
    tables = "".join(
        f'<div id="broker_holder_{role}_div"><div class="table-responsive"><table>{rows}</table></div></div>'
        for role, rows in (("buyer", buy), ("seller", sell))
        if rows is not None
    )
    return {
        "page_id": page_id,
        "symbol": symbol,
        "html": before + heading + tables,
        "scraped_at": at,
    }


def make_feed_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(FEEDS[name]))


def feed(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_feed_table(name, rows), FEEDS[name])


def make_typed_quotes(spark: SparkSession, *quotes: dict) -> DataFrame:
    return type_quotes(feed(spark, "raw_quotes", quotes))


def make_bars(spark: SparkSession, *quotes: dict) -> DataFrame:
    return build_daily_bars(build_history(make_typed_quotes(spark, *quotes)))


def make_date_range(start_date: str, count: int, step: int = 1) -> list[str]:
    return [
        str(date.fromisoformat(start_date) + timedelta(days=step * index))
        for index in range(count)
    ]


def write_feeds(folder: Path, **rows_by_feed: Iterable[Mapping]) -> str:
    """Write every feed to `folder` as Parquet. Omitted feeds are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for name in FEEDS:
        pq.write_table(
            make_feed_table(name, rows_by_feed.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def make_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate random low-cardinality feeds that exercise nearly every tie-breaking and null-handling rule."""
    pick = random.Random(seed).choice
    symbols = [
        *"ABCDEFGHIJKL",
        "a",
        " A",
        "",
        "Ａ",
        "\U0001f4c8",
        *([None] if seed % 2 else []),
    ]
    names = ["One", "One", 'Two, "Ltd"\\', " Three\r\n", "Ünï", "", None]
    prices = [
        "10",
        "10.005",
        "50.00005",
        " 7. ",
        ".5",
        "1.2E3",
        "0",
        "-3",
        "99999999",
        "",
        None,
    ]
    days = [
        "2019-12-31",
        *make_date_range("2021-02-26", 5),
        *make_date_range("2021-03-12", 4),
        "2021-04-04",
        "2021-04-05",
    ]

    def make_raw_quote() -> dict:
        day = pick(days)
        row = quote(
            pick(symbols),
            day,
            **{name: pick(prices) for name in QUOTE_FIELDS if name != "stock_symbol"},
        )
        row |= {
            "company_name": pick(names),
            "no_of_transactions": pick(["1", "1", "+2", None]),
            "volume": pick(["0", " 12 ", "500", "-4", "", None]),
            "percent_change": pick(
                ["5", "-5", "4.9999", "7.5", "-6.25", "0", "0.0001", None]
            ),
            "as_of_date": pick(
                [f"{day}T15:00:00"] * 4
                + [f"{day} 15:00:00", f"{day}T02:30:00.25", "", None]
            ),
            "as_of_date_string": pick([f"As of {day}", "UNKNOWN", "", None]),
            "trade_date": pick([day] * 6 + [f" {day}", pick(days), "", None]),
            "loaded_at": utc(f"{day}T23:30:00")
            + timedelta(hours=pick([0, 0, 0, 1, 2, 24, 48])),
        }
        malformed_fields = [
            ("volume", "12.0"),
            ("amount", "1,200"),
            ("ltv", "NaN"),
            ("trade_date", "2031-02-30"),
            ("max_price", "1e16"),
        ]
        return row | dict(
            [pick(malformed_fields), pick(malformed_fields)]
            if pick(range(12)) == 0
            else []
        )

    def make_raw_holding() -> dict:
        day = pick(days)
        return make_holding(
            pick(["7", "007", "9", "10", "A", "", None, *map(str, range(20, 26))]),
            pick(["Buy", "Buy", "buy", "Sell", "Sell", " Sell ", "Hold", None]),
            pick([10, -10, 15, -12.5, 0, 0.4, None]),
            pick([*symbols[:3] * 3, *symbols, None]),
            pick(
                [f"{day}T18:00:00"] * 3
                + [f" {day} 19:00:00.5 ", "nan", "", None, f"{day}T24:00:00"]
            ),
            pick(
                ["2021-02-26 to 2021-03-12"] * 4
                + ["2021-03-14 to 2021-03-01", "2021-02-30 to 2021-03-01", "Mar", None]
            ),
        )

    def make_company_list(**extra: object) -> list[dict]:
        sectors = ["Banks"] * 6 + [
            " BANKS ",
            "Power",
            " Mutual Fund",
            "CORPORATE DEBENTURE",
            " ",
            None,
        ]
        base_rows = [
            make_company(100 + n, symbol, pick(["One"] * 5 + [None]), **extra)
            for n, symbol in enumerate("ABCD")
        ]
        return base_rows + [
            make_company(
                pick([*range(60), None]),
                pick([*symbols, *"MNOPQRS", None]),
                pick(names),
                pick(sectors),
                **extra,
            )
            | {"sector_id": pick([1, 1, 2, None])}
            for _ in range(pick([8, 12, 16]))
        ]

    def make_workflow_run(run_number: int) -> dict:
        end_date = pick([None, *(utc(f"{day}T23:10:00") for day in days[:3])])
        workflow = pick(["master_workflow"] * 3 + ["busy"] * 9 + ["Master_Workflow"])
        state = (
            pick(["success", "failed", "running", "Success", None])
            if end_date
            else "running"
        )
        return {
            "dag_run_id": f"run {run_number}",
            "workflow": workflow,
            "start_date": end_date,
            "end_date": end_date,
            "state": state,
        }

    def make_action_notice(notice_id: int) -> dict:
        return {
            "notice_id": notice_id,
            "stock_symbol": pick([*symbols[:5], None]),
            "ex_date": pick(
                [
                    *map(date.fromisoformat, days),
                    date(2021, 3, 7),
                    date(2021, 5, 1),
                    None,
                ]
            ),
            "old_shares": pick([1, 1, 5, 0, None]),
            "new_shares": pick([1, 2, 3, 10, 0]),
            "announced_at": utc(pick(days[:2])),
        }

    return {
        "raw_quotes": [make_raw_quote() for _ in range(1500)],
        "broker_holdings": [make_raw_holding() for _ in range(1500)],
        "raw_companies": make_company_list() + make_company_list(),
        "company_lists": [
            row
            for day in days[1:-2]
            for row in make_company_list(loaded_at=utc(f"{day}T15:00:00"))
        ],
        "workflow_runs": [make_workflow_run(run_number) for run_number in range(80)],
        "corporate_actions": [make_action_notice(notice_id) for notice_id in range(80)],
    }
