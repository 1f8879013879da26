"""Ingest landed responses, pages and files into the raw layer.

Each raw row records the id of its source response, page or file, and every append
is atomic. A per-feed ledger tracks the ids already processed. Inputs with those ids are
skipped, so ids must not be reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from boursekit.brokers.pages import extract_holdings, parse_pages, get_rejected_pages
from boursekit.functions.parsing import parse
from boursekit.operators.rows import conform_to_schema, get_max_literal, create_empty_df
from boursekit.schemas import DATE, FEEDS, TIMESTAMP, TIMESTAMP_NTZ, LONG, make_schema
from boursekit.session import cached
from boursekit.sources.csv_backup import CsvBackup
from boursekit.sources.csv_handover import holdings_from_files, read_files
from boursekit.sources.incremental import taking_new
from boursekit.sources.json_responses import (
    get_rejected_responses,
    extract_company_rows,
    parse_company_responses,
    parse_quote_responses,
    extract_quote_rows,
)
from boursekit.sources.warehouse import Warehouse

LINEAGE_COLUMNS = {
    "raw_companies": make_schema(fetched_at=TIMESTAMP),
    "raw_quotes": make_schema(payload_id=LONG, position=IntegerType()),
    "broker_holdings": make_schema(page_id=LONG, file_id=LONG),
}


class EmptyScrapeError(RuntimeError):
    """Raised when a scrape yields no rows, which indicates that the site or the scraper is broken."""


def read_raw(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the raw table `name`, with feed columns followed by lineage columns. A missing table reads as empty."""
    return warehouse.table(name).read(_raw_schema(name))


def import_feed(warehouse: Warehouse, name: str, rows: DataFrame) -> None:
    """Initialize the raw table `name` with externally loaded `rows`."""
    warehouse.replace(name, conform_to_schema(rows, _raw_schema(name)))


def create_raw_layer(warehouse: Warehouse, *names: str) -> None:
    """Create the named raw tables (all by default) as empty tables if they do not exist."""
    for name in names or LINEAGE_COLUMNS:
        if not warehouse.table(name).exists():
            warehouse.replace(name, create_empty_df(warehouse.spark, _raw_schema(name)))


def load_company_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Overwrite the raw company table with the latest valid company list in `responses`.

    Responses with the same `fetched_at` are the pages of one list. A list is skipped if it has
    a malformed page, contains no companies, or is older than the stored list.
    A list is revalidated only when a new page arrives for it.
    """
    fetched_at = F.col("fetched_at")
    with (
        taking_new(
            warehouse.table("seen_company_responses"), responses, "payload_id"
        ) as new_responses,
        cached(
            parse_company_responses(
                responses.join(
                    new_responses.select(fetched_at), "fetched_at", "left_semi"
                )
            )
        ) as parsed,
    ):
        rejected = get_rejected_responses(parsed).select(*responses.columns, "problem")
        _quarantine(warehouse, "broken_company_responses", rejected, "payload_id")
        is_usable = (F.count("problem") == 0) & (F.sum(F.array_size("items")) > 0)
        usable_lists = (
            parsed.groupBy("fetched_at")
            .agg(is_usable.alias("is_usable"))
            .filter("is_usable")
        )
        watermark = read_raw(warehouse, "raw_companies").agg(F.max(fetched_at)).scalar()
        latest_fetched_at = get_max_literal(
            usable_lists.filter(F.coalesce(fetched_at >= watermark, F.lit(True))),
            fetched_at,
        )
        if latest_fetched_at is not None:
            companies = extract_company_rows(
                parsed.filter(fetched_at == latest_fetched_at)
            )
            warehouse.replace(
                "raw_companies", companies.withColumn("fetched_at", latest_fetched_at)
            )


def load_quote_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Append quotes from new `responses` to the raw table as strings, and return the appended rows from storage."""
    ledger = warehouse.table("seen_quote_responses")
    raw = warehouse.table("raw_quotes")
    with (
        taking_new(ledger, responses, "payload_id", raw) as new_responses,
        cached(parse_quote_responses(new_responses)) as parsed,
    ):
        _quarantine(
            warehouse,
            "broken_quote_responses",
            get_rejected_responses(parsed),
            "payload_id",
        )
        return _append(warehouse, "raw_quotes", extract_quote_rows(parsed))


def load_broker_pages(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Stage holdings from new `pages` as dated CSV files, then append those files to the raw table.

    Each load writes its own files, which only a retry of that load overwrites. Returns the appended rows
    from storage. Raises `EmptyScrapeError` if `pages` is empty, or if there are new pages but none yields a row.
    """
    ledger = warehouse.table("seen_pages")
    raw = warehouse.table("broker_holdings")
    csv_staging = CsvBackup(
        warehouse.spark,
        f"{warehouse.backup('broker_holdings').path}/load={raw.state().last + 1}",
    )
    with (
        taking_new(ledger, pages, "page_id", raw) as new_pages,
        cached(parse_pages(new_pages)) as parsed,
    ):
        _quarantine(warehouse, "rejected_pages", get_rejected_pages(parsed), "page_id")
        holdings = extract_holdings(parsed)
        dates = csv_staging.write(
            holdings, parse("scraped_at", TIMESTAMP_NTZ).cast(DATE), split_by="symbol"
        )
        if not dates and (not parsed.isEmpty() or pages.isEmpty()):
            raise EmptyScrapeError("none of the new pages holds a broker holding")
        return _append(
            warehouse, "broker_holdings", csv_staging.read(dates, holdings.schema)
        )


def load_broker_files(warehouse: Warehouse, path: str) -> DataFrame:
    """Append new and modified CSV files under `path` to the raw table, and return the appended rows from storage."""
    ledger = warehouse.table("seen_files")
    raw = warehouse.table("broker_holdings")
    with taking_new(
        ledger, read_files(warehouse.spark, path), "file_id", raw
    ) as new_files:
        return _append(warehouse, "broker_holdings", holdings_from_files(new_files))


def _append(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    return warehouse.table(name).append(conform_to_schema(rows, _raw_schema(name)))


def _raw_schema(name: str) -> StructType:
    return StructType([*FEEDS[name], *LINEAGE_COLUMNS[name]])


def _quarantine(warehouse: Warehouse, name: str, rejected: DataFrame, key: str) -> None:
    table = warehouse.table(name)
    table.append(
        rejected.join(table.read(rejected.schema).select(key), key, "left_anti").select(
            rejected.columns
        )
    )
