"""Clean the raw company list and filter it to listed equities."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.functions.dates import timestamp_literal
from boursekit.functions.parsing import normalize_label
from boursekit.operators.ranking import asc_nulls_last, first_per_key, number_rows
from boursekit.schemas import RAW_COMPANIES, TIMESTAMP_NTZ

# Sectors whose securities are not ordinary shares.
EXCLUDED_SECTORS = ("corporate debenture", "mutual fund")

IDENTITY_COLUMNS = [
    "company_id",
    "source_company_id",
    "company_name",
    "stock_symbol",
    "sector_id",
    "sector_name",
]


def stage_companies(raw: DataFrame) -> DataFrame:
    """Select the five columns of the raw company schema, unchanged."""
    return raw.select(RAW_COMPANIES.names)


def filter_equities(
    companies: DataFrame, excluded_sectors: Collection[str] = EXCLUDED_SECTORS
) -> DataFrame:
    """Drop rows whose sector is missing or, after case normalization, is in `excluded_sectors`."""
    return companies.filter(
        ~normalize_label(F.col("sector_name")).isin("", *excluded_sectors)
    )


def deduplicate_equities(staged: DataFrame, *snapshot_keys: str) -> DataFrame:
    """Return the equities in each company list snapshot, deduplicated by `source_company_id`.

    Among duplicates, keep the row whose name sorts last. A null name takes precedence so that the
    not-null check reports it. `snapshot_keys` identify the snapshot if `staged` contains several.
    """
    equities = filter_equities(staged).withColumnRenamed(
        "company_id", "source_company_id"
    )
    order_by = [
        F.desc_nulls_first("company_name"),
        *asc_nulls_last("stock_symbol", "sector_id", "sector_name"),
    ]
    return first_per_key(equities, ["source_company_id", *snapshot_keys], order_by)


def clean_companies(staged: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Return deduplicated equities with a surrogate key numbered from 1 in source id order.

    `company_id` is regenerated on every run, so never use it as a join key across runs.
    """
    run_timestamp = timestamp_literal(run_time)
    return number_rows(
        deduplicate_equities(staged), asc_nulls_last("source_company_id"), "company_id"
    ).select(
        *IDENTITY_COLUMNS,
        run_timestamp.alias("valid_from"),
        F.lit(None).cast(TIMESTAMP_NTZ).alias("valid_to"),
        F.lit(True).alias("is_current"),
        run_timestamp.alias("loaded_at"),
    )


def find_unquoted_companies(companies: DataFrame, live_quotes: DataFrame) -> DataFrame:
    """Return the companies whose symbol is not in `live_quotes`, using SQL NOT IN null semantics.

    Any null symbol in `live_quotes` makes the result empty, and a company with a null symbol is kept
    only if `live_quotes` is empty. Spark's own NOT IN always broadcasts the right side, so the null
    checks are applied separately from a plain anti join, which scales to any size.
    """
    symbols = live_quotes.select("stock_symbol").distinct()
    has_no_quotes = symbols.agg(F.count("*") == 0).scalar()
    has_no_null_symbols = symbols.agg(F.count("*") == F.count("stock_symbol")).scalar()
    candidates = companies.filter(
        has_no_quotes | (has_no_null_symbols & F.col("stock_symbol").isNotNull())
    )
    return candidates.join(symbols, "stock_symbol", "left_anti").select(
        companies.columns
    )
