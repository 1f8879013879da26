"""Maintenance of the company tables in the warehouse."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.companies.cleaning import (
    IDENTITY_COLUMNS,
    deduplicate_equities,
    find_unquoted_companies,
)
from boursekit.companies.versions import (
    VERSION_SCHEMA,
    backfill_versions,
    find_changed_symbols,
    merge_company_list,
    find_invalid_key_rows,
)
from boursekit.functions.dates import timestamp_literal, utc_date
from boursekit.session import run_concurrently
from boursekit.sources.warehouse import Warehouse

LIST_INTERVAL = timedelta(days=7)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def get_next_list_time(archived_lists: DataFrame) -> datetime:
    """Return when the next list after `archived_lists` is due, or the current time if there are none."""
    latest_micros = archived_lists.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    return (
        datetime.now(timezone.utc)
        if latest_micros is None
        else EPOCH + timedelta(microseconds=latest_micros) + LIST_INTERVAL
    )


def backfill_company_history(
    warehouse: Warehouse, archived_lists: DataFrame
) -> DataFrame:
    """Overwrite the stored versions with those derived from `archived_lists` and return them."""
    versions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(
            "company_snapshot_merge", backfill_versions(archived_lists)
        ),
        lambda: _quarantine(
            warehouse, deduplicate_equities(archived_lists, "loaded_at")
        ),
    )
    return versions


def merge_company_history(
    warehouse: Warehouse, companies: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the cleaned list `companies` into the stored versions and return all versions.

    Merges apply in time order only: the write is skipped if the history already has a change at
    or after `run_time`, as on a rerun. It is also skipped if the list contains no changes.
    """
    table = warehouse.table("company_snapshot_merge")
    stored_versions = table.read(VERSION_SCHEMA)
    changed_since_run = F.greatest("valid_from", "valid_to") >= timestamp_literal(
        run_time
    )
    _, is_newer_run, is_unchanged = run_concurrently(
        warehouse.spark,
        lambda: _quarantine(
            warehouse, companies.withColumn("loaded_at", timestamp_literal(run_time))
        ),
        stored_versions.filter(changed_since_run).isEmpty,
        lambda: table.exists()
        and find_changed_symbols(stored_versions, companies).isEmpty(),
    )
    return (
        table.replace(merge_company_list(stored_versions, companies, run_time))
        if is_newer_run and not is_unchanged
        else stored_versions
    )


def snapshot_companies(
    warehouse: Warehouse,
    companies: DataFrame,
    archived_lists: DataFrame,
    nights: int = 1,
) -> DataFrame:
    """Merge `companies` into the stored versions as of now and return all versions.

    If the history does not exist yet, backfill it from `archived_lists` first. The merge then runs
    once for each of `nights` consecutive nights, starting when the next weekly list was due.
    """
    if warehouse.table("company_snapshot_merge").exists():
        return merge_company_history(warehouse, companies, datetime.now(timezone.utc))
    versions = backfill_company_history(warehouse, archived_lists)
    first_run_time = get_next_list_time(archived_lists)
    for day_offset in range(nights):
        versions = merge_company_history(
            warehouse, companies, first_run_time + timedelta(days=day_offset)
        )
    return versions


def store_untraded(
    warehouse: Warehouse, companies: DataFrame, live_quotes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the full and short tables of companies without a live quote and return both."""
    untraded = warehouse.replace(
        "untraded_companies", find_unquoted_companies(companies, live_quotes)
    )
    return untraded, warehouse.replace(
        "untraded_short", untraded.select(IDENTITY_COLUMNS)
    )


def _quarantine(warehouse: Warehouse, cleaned_lists: DataFrame) -> None:
    rejected = find_invalid_key_rows(cleaned_lists).withColumn(
        "list_date", utc_date(F.col("loaded_at"))
    )
    warehouse.table("unkeyed_companies").replace_partitions(rejected)
