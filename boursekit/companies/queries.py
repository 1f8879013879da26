"""Company queries over a directory of raw feeds.

If a warehouse `root` is given, a query reads its inputs from that warehouse and writes its output tables there.
Only tables missing from the warehouse are derived from the feeds.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from boursekit.companies.cleaning import (
    clean_companies,
    deduplicate_equities,
    stage_companies,
)
from boursekit.companies.lineage import link_symbols
from boursekit.companies.storage import (
    backfill_company_history,
    snapshot_companies,
    store_untraded,
)
from boursekit.companies.versions import backfill_versions, build_change_events
from boursekit.quotes.queries import read_live
from boursekit.session import run_concurrently
from boursekit.sources.feeds import read_feed, read_raw_or_feed
from boursekit.sources.warehouse import Warehouse, read_or_derive


def read_companies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the cleaned company list for downstream queries."""
    return read_or_derive(
        spark,
        root,
        "companies_clean",
        lambda: clean_companies(_read_staged_companies(spark, data_dir, root)),
    )


def read_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the company versions for downstream queries, deriving them from the archived lists if not stored."""
    read_lists = partial(read_feed, spark, data_dir, "company_lists")
    return read_or_derive(
        spark, root, "company_snapshot_merge", lambda: backfill_versions(read_lists())
    )


def companies_staged(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the staged company list with the five known columns of the raw list."""
    return Warehouse.open(spark, root).replace(
        "companies_staged", _read_staged_companies(spark, data_dir, root)
    )


def companies_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the company table: drop funds and bonds, deduplicate by source id and assign sequential keys."""
    return Warehouse.open(spark, root).replace(
        "companies_clean",
        clean_companies(_read_staged_companies(spark, data_dir, root)),
    )


def untraded_companies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Overwrite the tables of ordinary companies that have no quote in the latest snapshot."""
    companies, live_quotes = run_concurrently(
        spark,
        partial(read_companies, spark, data_dir, root),
        partial(read_live, spark, data_dir, root),
    )
    untraded, _ = store_untraded(Warehouse.open(spark, root), companies, live_quotes)
    return untraded


def untraded_short(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the untraded companies with only their keys, name, symbol and sector."""
    warehouse = Warehouse.open(spark, root)
    untraded_companies(spark, data_dir, warehouse.root)
    return warehouse.read("untraded_short")


def company_history_backfill(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill the versioned company history from all archived lists.

    The result is written only if the warehouse has no history yet, since an existing one also includes the nightly lists.
    """
    warehouse = Warehouse.open(spark, root)
    archived_lists = read_feed(spark, data_dir, "company_lists")
    if warehouse.table("company_snapshot_merge").exists():
        return backfill_versions(archived_lists)
    return backfill_company_history(warehouse, archived_lists)


def company_snapshot_merge(
    spark: SparkSession, data_dir: str, root: str | None = None, nights: int = 2
) -> DataFrame:
    """Merge the current list into the stored company versions; for a new history, run `nights` nightly merges."""
    companies = deduplicate_equities(_read_staged_companies(spark, data_dir, root))
    archived_lists = read_feed(spark, data_dir, "company_lists")
    return snapshot_companies(
        Warehouse.open(spark, root), companies, archived_lists, nights
    )


def company_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the listing, rename, sector change and delisting events in the company history."""
    return build_change_events(read_versions(spark, data_dir, root))


def symbol_lineage(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Link the symbols each company has used, so that its history can be joined across symbol changes."""
    archived_lists = stage_companies(read_feed(spark, data_dir, "company_lists"))
    return link_symbols(
        archived_lists.unionByName(
            read_raw_or_feed(spark, data_dir, root, "raw_companies")
        )
    )


def _read_staged_companies(
    spark: SparkSession, data_dir: str, root: str | None
) -> DataFrame:
    return stage_companies(read_raw_or_feed(spark, data_dir, root, "raw_companies"))
