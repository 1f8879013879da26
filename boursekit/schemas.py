"""Explicit schemas for the raw feeds. This package never infers types from text."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
MONEY = DecimalType(20, 4)
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Quote fields in feed order, mapped to their parsed data types.
QUOTE_FIELDS: dict[str, DataType] = {
    "stock_symbol": STRING,
    "company_name": STRING,
    "no_of_transactions": LONG,
    "max_price": MONEY,
    "min_price": MONEY,
    "opening_price": MONEY,
    "closing_price": MONEY,
    "amount": MONEY,
    "previous_closing": MONEY,
    "difference_rs": MONEY,
    "percent_change": MONEY,
    "volume": LONG,
    "ltv": MONEY,
    "as_of_date": TIMESTAMP_NTZ,
    "as_of_date_string": STRING,
    "trade_date": DATE,
}

RAW_QUOTES = make_schema(
    **dict.fromkeys(QUOTE_FIELDS, STRING), data_type=STRING, loaded_at=TIMESTAMP
)
RAW_COMPANIES = make_schema(
    company_id=LONG,
    company_name=STRING,
    stock_symbol=STRING,
    sector_id=LONG,
    sector_name=STRING,
)
BROKER_HOLDINGS = make_schema(
    broker=STRING,
    quantity=MONEY,
    type=STRING,
    symbol=STRING,
    period_range=STRING,
    scraped_at=STRING,
)
RESPONSES = make_schema(payload_id=LONG, fetched_at=TIMESTAMP, body=STRING)

FEEDS: dict[str, StructType] = {
    "raw_quotes": RAW_QUOTES,
    "raw_companies": RAW_COMPANIES,
    "broker_holdings": BROKER_HOLDINGS,
    "company_lists": StructType([*RAW_COMPANIES, StructField("loaded_at", TIMESTAMP)]),
    "quote_payloads": RESPONSES,
    "company_payloads": RESPONSES,
    "broker_pages": make_schema(
        page_id=LONG, symbol=STRING, html=STRING, scraped_at=STRING
    ),
    "broker_csv_files": make_schema(file_id=LONG, file_name=STRING, content=STRING),
    "workflow_runs": make_schema(
        dag_run_id=STRING,
        workflow=STRING,
        start_date=TIMESTAMP,
        end_date=TIMESTAMP,
        state=STRING,
    ),
    "corporate_actions": make_schema(
        notice_id=LONG,
        stock_symbol=STRING,
        ex_date=DATE,
        old_shares=LONG,
        new_shares=LONG,
        announced_at=TIMESTAMP,
    ),
}
