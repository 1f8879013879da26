"""Pure-Python reference parsers for the landed feeds, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import html
import io
import json
import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from boursekit.schemas import BROKER_HOLDINGS, MONEY, QUOTE_FIELDS, RAW_QUOTES, LONG
from boursekit.sources.json_responses import to_camel_case


def read_feed_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_money(text: str | None) -> Decimal | None:
    if text is None or not re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ):
        return None
    value = Decimal(text)
    in_range = value.copy_abs() < Decimal("9999999999999999.99995")
    return value.quantize(Decimal("0.0001"), ROUND_HALF_UP) if in_range else None


def to_whole(text: str | None) -> int | None:
    is_valid_long = (
        text is not None
        and re.fullmatch(r" *[+-]?[0-9]+ *", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid_long else None


def iter_quote_objects(data_dir: str) -> Iterator[tuple[dict, int, dict]]:
    """Yield (response, position, quote) tuples, preserving JSON numbers as their original strings."""
    for response in read_feed_rows(data_dir, "quote_payloads"):
        try:
            body = json.loads(response["body"] or "", parse_float=str, parse_int=str)
        except json.JSONDecodeError:
            continue
        for position, stock in enumerate(
            (body.get("result") or {}).get("stocks") or [], 1
        ):
            yield response, position, stock


def read_landed_quotes(data_dir: str) -> list[dict]:
    return [
        {name: stock.get(to_camel_case(name)) for name in RAW_QUOTES.names}
        | {
            "loaded_at": response["fetched_at"],
            "payload_id": response["payload_id"],
            "position": position,
        }
        for response, position, stock in iter_quote_objects(data_dir)
    ]


def convert_numeric_fields(row: dict) -> dict:
    converters = {MONEY: to_money, LONG: to_whole}
    return row | {
        name: converters[dtype](row[name])
        for name, dtype in QUOTE_FIELDS.items()
        if dtype in converters
    }


def parse_csv(content: str | None) -> tuple[list[str], list[list[str]]]:
    header, *lines = [
        line for line in csv.reader(io.StringIO(content or "", newline="")) if line
    ] or [[]]
    return [name.strip().lower().replace(" ", "_") for name in header], lines


def parse_file_holdings(content: str | None) -> Iterator[tuple]:
    header, lines = parse_csv(content)
    for line in lines:
        padded = line + [""] * len(header)
        row = {
            name: (padded[header.index(name)] or None) if name in header else ""
            for name in BROKER_HOLDINGS.names
        }
        yield tuple((row | {"quantity": to_money(row["quantity"])}).values())


def visible_markup(page: dict) -> str:
    """Return the page HTML without comments and scripts. The site's markup is regular enough for regex parsing."""
    return re.sub(r"(?s)<!--.*?-->|<script.*?</script>", "", page["html"] or "")


def parse_page_columns(page: dict, role: str) -> dict[str, list[str]] | None:
    table_match = re.search(
        rf'(?s)id="broker_holder_{role}_div"><div class="table-responsive[^>]*><table(.*?)</table>',
        visible_markup(page),
    )

    def parse_cells(tag: str, row: str) -> list[str]:
        cells = re.findall(rf"(?s)<{tag}\b[^>]*>(.*?)</{tag}>", row)
        return [
            "".join(
                html.unescape(fragment).strip()
                for fragment in re.split("<[^>]*>", cell)
            )
            for cell in cells
        ]

    if table_match is None:
        return None
    return {
        parse_cells("th", row)[0]: parse_cells("td", row)
        for row in table_match[1].split("</tr>")
        if "<th" in row
    }


def is_rectangular(columns: dict[str, list[str]] | None) -> bool:
    return columns is not None and len({len(cells) for cells in columns.values()}) <= 1


def parse_page_holdings(page: dict) -> Iterator[dict]:
    period_match = re.search(
        r'class="card-title">[^<]*<b>(.*?)</b>', visible_markup(page)
    )
    tables = {
        "Buy": parse_page_columns(page, "buyer"),
        "Sell": parse_page_columns(page, "seller"),
    }
    if period_match and all(map(is_rectangular, tables.values())):
        for side, columns in tables.items():
            for cells in zip(*columns.values()):
                row = dict(zip(columns, cells))
                yield {
                    "broker": row.get("Broker") or None,
                    "quantity": to_money(row.get("Quantity", "").replace(",", "")),
                    "type": side,
                    "symbol": page["symbol"] or None,
                    "period_range": period_match[1].strip() or None,
                    "scraped_at": page["scraped_at"] or None,
                }
