"""Warehouse layout: the tables in each layer and their storage configuration."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from boursekit.session import new_checkpoint_path
from boursekit.sources.csv_backup import CsvBackup
from boursekit.sources.files import read_text, write_text
from boursekit.sources.tables import AtomicTable, KeyedTable, PlainTable, Table

# Layers that a build derives from the raw layer.
BUILT_LAYERS = {
    "staging": ["companies_staged", "quotes_staged", "broker_staged"],
    "intermediate": [
        "companies_clean",
        "live_quotes",
        "quote_history_backfill",
        "broker_net_positions",
        "untraded_short",
    ],
    "snapshots": ["company_snapshot_merge"],
    "gold_dim": ["dim_company", "dim_date", "dim_market", "dim_price_band"],
    "daily_fct": [
        "untraded_companies",
        "daily_market_summary",
        "top_turnover",
        "top_volume",
        "top_intraday_volatility",
        "top_movers",
    ],
    "historical_fct": [
        "history_market_summary",
        "history_top_turnover",
        "history_top_volume",
        "history_top_volatility",
        "history_top_movers",
    ],
    "broker_holding_fct": ["broker_weekly_summary", "broker_summary_backfill"],
}
LAYERS = {
    "raw": ["raw_companies", "raw_quotes", "broker_holdings"],
    **BUILT_LAYERS,
    "lake": ["live_share", "weekly_broker_summary", "quote_history", "daily_bars"],
    "current": [
        "merged_quote_history",
        "snapshot_days",
        "latest_quotes",
        "market_summary",
        "ticks",
        "intraday_bars",
        "price_alerts",
        "latest_scrapes",
        "broker_pressure",
    ],
    "dashboard": [
        "stock_bars",
        "kpi_momentum",
        "kpi_volatility",
        "kpi_liquidity",
        "stock_overview",
    ],
    "archive": ["quote_loads"],
    "quality": [
        "source_schema_check",
        "warehouse_checks",
        "history_count_check",
        "check_violations",
    ],
    "quarantine": [
        "broken_company_responses",
        "broken_quote_responses",
        "rejected_pages",
        "malformed_quotes",
        "malformed_holdings",
        "unkeyed_companies",
        "held_quote_history",
    ],
    "tracking": [
        "load_audit",
        "night_audit",
        "seen_company_responses",
        "seen_quote_responses",
        "seen_pages",
        "seen_files",
        "history_totals",
        "history_checks",
    ],
    "models": ["return_factors", "volume_forecast_scores", "weekly_direction_scores"],
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

# Tables that need atomic writes: those that persist state across runs and must survive an interrupted run,
# and the company list, which a stream reads while the nightly run overwrites it.
ATOMIC_TABLES = {
    *LAYERS["raw"],
    *LAYERS["current"],
    *LAYERS["archive"],
    *LAYERS["tracking"],
    "quotes_staged",
    "companies_clean",
    "broker_staged",
    "malformed_holdings",
    "malformed_quotes",
    "quote_history_backfill",
    "company_snapshot_merge",
    "broker_summary_backfill",
    "broken_company_responses",
    "broken_quote_responses",
    "rejected_pages",
}

# Primary keys of the tables that receive small streaming upserts.
PRIMARY_KEYS = {
    "merged_quote_history": ["stock_date_key"],
    "latest_quotes": ["stock_symbol"],
    "ticks": ["stock_symbol", "as_of_date", "closing_price"],
    "intraday_bars": ["stock_symbol", "window_start"],
    "price_alerts": ["stock_symbol", "trade_date", "direction"],
    "latest_scrapes": [
        "scraped_date",
        "symbol",
        "broker_id",
        "period_range",
        "transaction_type",
    ],
    "broker_pressure": ["scraped_date", "symbol", "period_range"],
}

PARTITION_COLUMNS = {
    "quotes_staged": "session_date",
    "quote_loads": "trade_date",
    "broker_staged": "scraped_date",
    "quote_history_backfill": "trade_date",
    "broker_summary_backfill": "scraped_date",
    "live_share": "trade_date",
    "weekly_broker_summary": "scraped_date",
    "quote_history": "trade_date",
    "daily_bars": "trade_date",
    "merged_quote_history": "snapshot_day",
    "ticks": "snapshot_day",
    "intraday_bars": "snapshot_day",
    "price_alerts": "trade_date",
    "latest_scrapes": "scraped_date",
    "broker_pressure": "scraped_date",
    "warehouse_checks": "table_name",
    "unkeyed_companies": "list_date",
}

# Salting columns for tables whose date partitions are too large for a single write task.
SPLIT_COLUMNS = {"broker_staged": "symbol"}


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under `<root>/<layer>/<name>`. A layer is created when its first table is written."""

    spark: SparkSession
    root: str
    own_writes: set[str] = field(default_factory=set, compare=False, repr=False)

    @classmethod
    def open(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at `root`, defaulting to a new, empty one in the session's shared folder."""
        return cls(
            spark, root.rstrip("/") if root else new_checkpoint_path(spark, "warehouse")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the table `name`, which may not exist yet."""
        table_args = (
            self.spark,
            f"{self.root}/{LAYER_BY_TABLE[name]}/{name}",
            PARTITION_COLUMNS.get(name),
        )
        if name in PRIMARY_KEYS:
            return KeyedTable(*table_args, self.own_writes, PRIMARY_KEYS[name])
        if name in ATOMIC_TABLES:
            return AtomicTable(
                *table_args, self.own_writes, split_by=SPLIT_COLUMNS.get(name)
            )
        return PlainTable(*table_args, split_by=SPLIT_COLUMNS.get(name))

    def backup(self, name: str) -> CsvBackup:
        """Return a handle to the dated CSV backups of the table `name`."""
        return CsvBackup(self.spark, f"{self.root}/csv/{name}")

    def note(self, name: str) -> str:
        """Return the progress marker `name`, or an empty string if missing. Losing one only causes reprocessing."""
        return read_text(self.spark, f"{self.root}/tracking/_{name}")

    def keep_note(self, name: str, text: str) -> None:
        """Overwrite the progress marker `name`."""
        write_text(self.spark, f"{self.root}/tracking/_{name}", text)

    def read(self, name: str) -> DataFrame:
        """Read the table `name`."""
        return self.table(name).read()

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and return it, read back from storage."""
        return self.table(name).replace(df)


def read_or_derive(
    spark: SparkSession, root: str | None, name: str, derive: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table `name` if it exists in a warehouse at `root`; otherwise compute it with `derive`."""
    if root and (table := Warehouse.open(spark, root).table(name)).exists():
        return table.read()
    return derive()
