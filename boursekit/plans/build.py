"""Build the warehouse from the raw layer in three phases.

The current state is built first, then the history tables, then the marts. Tables within a phase are
written concurrently from the stored output of earlier phases. Data quality checks run between
phases; their results are always stored, and in strict mode a failure aborts the build.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.brokers.positions import (
    malformed_holdings,
    compute_net_positions,
    stage_holdings,
)
from boursekit.brokers.storage import append_broker_history, backfill_broker_history
from boursekit.brokers.summary import summarize_positions
from boursekit.companies.cleaning import clean_companies, stage_companies
from boursekit.companies.storage import (
    merge_company_history,
    snapshot_companies,
    store_untraded,
)
from boursekit.marts import dimensions
from boursekit.marts.refresh import MARTS, refresh_marts
from boursekit.operators.rows import conform_to_schema, split_duplicate_candidates
from boursekit.quality.assertions import (
    DataQualityError,
    add_results,
    check_tables,
    find_missing_table_columns,
    reconcile_latest_counts,
)
from boursekit.quotes.cleaning import (
    malformed_quotes,
    get_latest_snapshot,
    split_quotes,
)
from boursekit.quotes.history import build_history_from_split
from boursekit.quotes.storage import (
    advance_staged_quotes,
    append_quote_history,
    store_staged_quotes,
)
from boursekit.schemas import FEEDS
from boursekit.session import run_concurrently
from boursekit.sources.incremental import sync_incrementally, aggregate_incrementally
from boursekit.sources.warehouse import BUILT_LAYERS, LAYERS, Warehouse

log = logging.getLogger(__name__)

RawTables = Mapping[str, DataFrame]

# Tables derived from a raw table by a row-level transform, so a nightly run only appends to them.
ROW_LEVEL_TRANSFORMS = {
    "malformed_quotes": ("raw_quotes", malformed_quotes),
    "malformed_holdings": ("broker_holdings", malformed_holdings),
    "broker_staged": ("broker_holdings", stage_holdings),
}


@dataclass(frozen=True)
class Build:
    """A single build of `warehouse` at `run_time`. If `strict` is set, a failed check raises `DataQualityError`."""

    warehouse: Warehouse
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    strict: bool = False

    def from_scratch(self, raw: RawTables, company_lists: DataFrame) -> None:
        """Fully refresh every table. Existing company versions are preserved; only missing ones are backfilled."""
        warehouse = self.warehouse
        raw = self._check_sources(raw)
        with split_quotes(raw["raw_quotes"]) as (typed, malformed):

            def rebuild_table(name: str) -> None:
                source, transform = ROW_LEVEL_TRANSFORMS[name]
                warehouse.replace(
                    name,
                    malformed if name == "malformed_quotes" else transform(raw[source]),
                )

            self._build_current_state(
                raw,
                partial(store_staged_quotes, warehouse, raw["raw_quotes"]),
                rebuild_table,
            )
            history = build_history_from_split(
                *split_duplicate_candidates(typed, "stock_date_key")
            )
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace("quote_history_backfill", history),
                lambda: backfill_broker_history(
                    warehouse, warehouse.read("broker_staged"), self.run_time
                ),
                lambda: snapshot_companies(
                    warehouse, warehouse.read("companies_clean"), company_lists
                ),
                self.summarize_brokers,
            )
        self._check_history()
        self._build_marts()

    def incrementally(self) -> None:
        """Incrementally update all tables from the warehouse's raw layer, adding one run to the three history tables.

        After the first run, only new rows in the raw tables and the quote history are read.
        """
        warehouse = self.warehouse
        raw = self._check_sources(
            {name: warehouse.read(name) for name in LAYERS["raw"]}
        )
        self._build_current_state(
            raw, partial(advance_staged_quotes, warehouse), self.extend
        )
        run_concurrently(
            warehouse.spark,
            lambda: append_quote_history(warehouse, warehouse.read("live_quotes")),
            lambda: append_broker_history(
                warehouse, self.summarize_brokers(), self.run_time
            ),
            lambda: merge_company_history(
                warehouse, warehouse.read("companies_clean"), self.run_time
            ),
        )
        self._check_history()
        self._build_marts()

    def refresh_companies(self, raw: DataFrame) -> DataFrame:
        """Overwrite the staged and cleaned company tables, and return the cleaned one."""
        staged = self.warehouse.replace("companies_staged", stage_companies(raw))
        return self.warehouse.replace(
            "companies_clean", clean_companies(staged, self.run_time)
        )

    def refresh_live(self, staged: DataFrame) -> DataFrame:
        """Overwrite the live quotes with the latest snapshot in `staged`."""
        return self.warehouse.replace(
            "live_quotes", get_latest_snapshot(staged, self.run_time)
        )

    def extend(self, name: str) -> None:
        """Incrementally update a `ROW_LEVEL_TRANSFORMS` table from the raw rows added since the last sync."""
        source, transform = ROW_LEVEL_TRANSFORMS[name]
        table = self.warehouse.table
        sync_incrementally(
            table(name),
            table(source),
            lambda df: transform(conform_to_schema(df, FEEDS[source])),
        )

    def derive_positions(self) -> DataFrame:
        """Recompute and overwrite the net positions from the latest date in broker staging."""
        latest_holdings = self.warehouse.table("broker_staged").read_latest()
        return self.warehouse.replace(
            "broker_net_positions", compute_net_positions(latest_holdings)
        )

    def summarize_brokers(self) -> DataFrame:
        """Recompute and overwrite the broker summary from the stored positions."""
        positions = self.warehouse.read("broker_net_positions")
        return self.warehouse.replace(
            "broker_weekly_summary", summarize_positions(positions)
        )

    def check(self, tables: Mapping[str, DataFrame]) -> None:
        """Run the data quality assertions on `tables` and overwrite their previous results."""
        self._store_results(check_tables(tables), *tables)

    def _store_results(self, results: DataFrame, *table_names: str) -> None:
        table = self.warehouse.table("warehouse_checks")
        table.replace_partitions(results)
        self._report(table.read_partitions(table_names).filter(~F.col("passed")))

    def _check_sources(self, raw: RawTables) -> RawTables:
        """Record columns missing from the raw tables, and return the tables with those columns null-filled."""
        missing = find_missing_table_columns(
            self.warehouse.spark, {name: df.columns for name, df in raw.items()}
        )
        self._report(self.warehouse.replace("source_schema_check", missing))
        return {name: conform_to_schema(df, FEEDS[name]) for name, df in raw.items()}

    def _check_history(self) -> None:
        """Validate the quote history incrementally and reconcile its latest row count with the live quotes.

        Appended snapshots are newer than all stored ones, so they duplicate no key and failure counts are additive.
        """
        warehouse = self.warehouse
        name = "quote_history_backfill"
        history = warehouse.table(name)
        check_state = warehouse.table("history_checks")

        def run_assertions() -> None:
            self._store_results(
                aggregate_incrementally(
                    check_state,
                    history,
                    lambda df: check_tables({name: df}),
                    add_results,
                ),
                name,
            )

        def reconcile_counts() -> None:
            mismatch = reconcile_latest_counts(
                warehouse.read("live_quotes"), history.read_latest()
            )
            self._report(warehouse.replace("history_count_check", mismatch))

        run_concurrently(warehouse.spark, run_assertions, reconcile_counts)

    def _report(self, failures: DataFrame) -> None:
        """Log `failures`, or raise in strict mode. There is at most one row per assertion to collect."""
        failed = [row.asDict() for row in failures.collect()]
        if failed and self.strict:
            raise DataQualityError(f"failed checks: {failed}")
        for failure in failed:
            log.warning("failed check: %s", failure)

    def _build_current_state(
        self,
        raw: RawTables,
        stage_quotes: Callable[[], DataFrame],
        update_row_level_table: Callable[[str], None],
    ) -> None:
        warehouse = self.warehouse

        def refresh_brokers() -> None:
            update_row_level_table("broker_staged")
            self.derive_positions()

        run_concurrently(
            warehouse.spark,
            lambda: self.refresh_companies(raw["raw_companies"]),
            lambda: self.refresh_live(stage_quotes()),
            refresh_brokers,
            *[
                partial(update_row_level_table, name)
                for name in ("malformed_quotes", "malformed_holdings")
            ],
        )
        self.check(
            {
                name: warehouse.read(name)
                for name in ("companies_clean", "live_quotes", "broker_net_positions")
            }
        )

    def _build_marts(self) -> None:
        warehouse = self.warehouse
        current_marts = [
            name
            for layer in ("gold_dim", "daily_fct")
            for name in BUILT_LAYERS[layer]
            if name in MARTS
        ]
        run_concurrently(
            warehouse.spark,
            lambda: refresh_marts(warehouse, *BUILT_LAYERS["historical_fct"]),
            lambda: refresh_marts(warehouse, *current_marts),
            lambda: store_untraded(
                warehouse,
                warehouse.read("companies_clean"),
                warehouse.read("live_quotes"),
            ),
            lambda: warehouse.replace(
                "dim_date", dimensions.build_calendar(warehouse.spark)
            ),
            lambda: warehouse.replace(
                "dim_price_band", dimensions.build_price_bands(warehouse.spark)
            ),
        )


def count_table_rows(warehouse: Warehouse) -> DataFrame:
    """Return the `layer`, `table_name` and stored `row_count` of each table that a build writes."""
    counts = [
        warehouse.read(name).agg(F.lit(layer), F.lit(name), F.count("*"))
        for layer, names in BUILT_LAYERS.items()
        for name in names
    ]
    return reduce(DataFrame.union, counts).toDF("layer", "table_name", "row_count")
