"""Company history as a type 2 slowly changing dimension (SCD2), keyed by symbol.

A version opens when a symbol appears or its name or sector changes, and closes at the
next change or when the symbol is missing from a list. A symbol that is duplicated within
a list is ambiguous, so that list leaves its versions unchanged.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boursekit.companies.cleaning import deduplicate_equities
from boursekit.functions.dates import timestamp_literal, utc_date
from boursekit.functions.keys import surrogate_key
from boursekit.operators.temporal import with_previous_value
from boursekit.schemas import TIMESTAMP, STRING, LONG, make_schema

TRACKED_COLUMNS = ["company_name", "sector_id", "sector_name"]
ATTRIBUTE_COLUMNS = ["source_company_id", *TRACKED_COLUMNS]

VERSION_SCHEMA = make_schema(
    stock_symbol=STRING,
    source_company_id=LONG,
    company_name=STRING,
    sector_id=LONG,
    sector_name=STRING,
    version_id=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def backfill_versions(raw_lists: DataFrame) -> DataFrame:
    """Build, in one pass, the versions that merging all `raw_lists` in `loaded_at` order would produce.

    Uses gaps and islands: a symbol's entries in consecutive lists form an island (`stretch`), which ends
    at the first list without the symbol. Within an island, each change to the tracked columns opens a version.
    """
    loaded_at = F.col("loaded_at")
    load_times = with_previous_value(
        raw_lists.select(loaded_at).distinct(),
        [],
        loaded_at.desc(),
        utc_date(loaded_at),
        loaded_at,
        "next_time",
    )
    entries = _aggregate_by_symbol(
        deduplicate_equities(raw_lists, "loaded_at"), "loaded_at"
    ).join(load_times, "loaded_at")

    symbol_window = Window.partitionBy("stock_symbol").orderBy(loaded_at)
    island_window = Window.partitionBy("stock_symbol", "stretch").orderBy(loaded_at)
    full_island_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = (
        entries.withColumn(
            "was_absent", F.lag("next_time").over(symbol_window) != loaded_at
        )
        .withColumn("stretch", F.count_if("was_absent").over(symbol_window))
        .withColumn("stretch_end", F.last("next_time").over(full_island_window))
        .filter("is_unique")
        .withColumn("before", F.lag(F.struct(*TRACKED_COLUMNS)).over(island_window))
        .filter(~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("before")))
    )
    return _build_version_rows(
        version_starts,
        loaded_at,
        F.coalesce(F.lead(loaded_at).over(island_window), "stretch_end"),
    )


def merge_company_list(
    versions: DataFrame, companies: DataFrame, run_time: datetime
) -> DataFrame:
    """Merge the cleaned list `companies` into `versions` as of `run_time`."""
    run_timestamp = timestamp_literal(run_time)
    entries = _aggregate_by_symbol(companies)
    current_versions = versions.filter(F.col("valid_to").isNull())

    incoming = entries.select(
        "stock_symbol", "is_unique", F.struct(*TRACKED_COLUMNS).alias("listed")
    )
    should_close = F.col("listed").isNull() | (
        F.col("is_unique") & (F.col("listed") != F.struct(*TRACKED_COLUMNS))
    )
    updated_versions = current_versions.join(
        incoming, "stock_symbol", "left"
    ).withColumn("valid_to", F.when(should_close, run_timestamp))

    existing = current_versions.select(
        "stock_symbol", F.struct(*TRACKED_COLUMNS).alias("held")
    )
    should_open = F.col("is_unique") & ~F.struct(*TRACKED_COLUMNS).eqNullSafe(
        F.col("held")
    )
    new_versions = _build_version_rows(
        entries.join(existing, "stock_symbol", "left").filter(should_open),
        run_timestamp,
        F.lit(None).cast(TIMESTAMP),
    )

    closed_versions = versions.filter(F.col("valid_to").isNotNull())
    return closed_versions.unionByName(
        updated_versions.select(versions.columns)
    ).unionByName(new_versions)


def find_changed_symbols(versions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the symbols for which merging the cleaned list `companies` would open or close a version."""
    existing = versions.filter(F.col("valid_to").isNull()).select(
        "stock_symbol", F.struct(*TRACKED_COLUMNS).alias("held")
    )
    incoming = _aggregate_by_symbol(companies).select(
        "stock_symbol", "is_unique", F.struct(*TRACKED_COLUMNS).alias("listed")
    )
    has_changed = F.col("listed").isNull() | (
        F.col("is_unique") & ~F.col("listed").eqNullSafe(F.col("held"))
    )
    return (
        existing.join(incoming, "stock_symbol", "full")
        .filter(has_changed)
        .select("stock_symbol")
    )


def build_change_events(versions: DataFrame) -> DataFrame:
    """Convert the versions to a change log with one row per `event`, including its `old_value` and `new_value`.

    The event types are listed, renamed, reclassified, delisted and relisted. The values are sector
    names for a reclassification and company names otherwise.
    """
    symbol_window = Window.partitionBy("stock_symbol").orderBy("valid_from")
    with_adjacent = versions.withColumns(
        {
            "old": F.lag(F.struct(*TRACKED_COLUMNS, "valid_to")).over(symbol_window),
            "next_from": F.lead("valid_from").over(symbol_window),
        }
    )
    is_contiguous = F.col("old.valid_to") == F.col("valid_from")

    def has_changed(column: str) -> Column:
        return is_contiguous & ~F.col(column).eqNullSafe(F.col(f"old.{column}"))

    def build_event(
        name: str,
        condition: Column,
        time_column: str,
        old_column: str | None,
        new_column: str | None,
    ) -> Column:
        values = [
            F.col(column) if column else F.lit(None).cast(STRING)
            for column in (old_column, new_column)
        ]
        fields = zip(
            [F.col(time_column), F.lit(name), *values],
            ["changed_at", "event", "old_value", "new_value"],
        )
        return F.when(
            condition, F.struct(*[value.alias(field) for value, field in fields])
        )

    sector_changed = has_changed("sector_id") | has_changed("sector_name")
    events = F.array(
        build_event(
            "listed", F.col("old").isNull(), "valid_from", None, "company_name"
        ),
        build_event(
            "relisted", ~is_contiguous, "valid_from", "old.company_name", "company_name"
        ),
        build_event(
            "renamed",
            has_changed("company_name"),
            "valid_from",
            "old.company_name",
            "company_name",
        ),
        build_event(
            "reclassified",
            sector_changed,
            "valid_from",
            "old.sector_name",
            "sector_name",
        ),
        build_event(
            "delisted",
            ~F.col("valid_to").eqNullSafe(F.col("next_from")),
            "valid_to",
            "company_name",
            None,
        ),
    )
    return with_adjacent.select("stock_symbol", F.inline(F.array_compact(events)))


def find_invalid_key_rows(cleaned_lists: DataFrame) -> DataFrame:
    """Return the rows that cannot be versioned because their symbol is null or duplicated within their list."""
    valid_keys = _aggregate_by_symbol(cleaned_lists, "loaded_at").filter("is_unique")
    return cleaned_lists.join(
        valid_keys, ["stock_symbol", "loaded_at"], "left_anti"
    ).select("stock_symbol", *ATTRIBUTE_COLUMNS, "loaded_at")


def _aggregate_by_symbol(cleaned_lists: DataFrame, *list_keys: str) -> DataFrame:
    """Aggregate to one row per symbol and list. The attributes are meaningful only where `is_unique` is true."""
    grouped = cleaned_lists.filter(F.col("stock_symbol").isNotNull()).groupBy(
        "stock_symbol", *list_keys
    )
    return grouped.agg(
        (F.count("*") == 1).alias("is_unique"),
        *[F.min(name).alias(name) for name in ATTRIBUTE_COLUMNS],
    )


def _build_version_rows(
    version_starts: DataFrame, valid_from: Column, valid_to: Column
) -> DataFrame:
    return version_starts.select(
        "stock_symbol",
        *ATTRIBUTE_COLUMNS,
        surrogate_key(
            F.col("stock_symbol"), F.unix_micros(valid_from).cast(STRING)
        ).alias("version_id"),
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )
