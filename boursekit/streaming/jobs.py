"""Streaming jobs that each monitor a landing folder. Raw rows arrive as Parquet files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from boursekit.plans.ingest import load_quote_responses
from boursekit.schemas import BROKER_HOLDINGS, RAW_QUOTES, RESPONSES
from boursekit.sources.json_responses import read_response_files
from boursekit.sources.warehouse import Warehouse
from boursekit.streaming import updates


@dataclass(frozen=True)
class StreamingJobRunner:
    """Starts streaming jobs that load each file in `landing` into `warehouse` once.

    With a trigger `interval` such as "30 seconds", a job runs until it is stopped. Without one,
    it processes the available files and terminates. In both cases, a restarted job resumes
    from its checkpoint in the warehouse.
    """

    warehouse: Warehouse
    landing: str
    files_per_batch: int = 1000
    interval: str | None = None

    def quote_files(self) -> StreamingQuery:
        """Stream quote responses from JSON files, one response per file, into `raw_quotes`."""
        return self._start(
            "quote_files",
            read_response_files(self._reader(), self.landing),
            load_quote_responses,
        )

    def quote_responses(self) -> StreamingQuery:
        """Stream quote responses from Parquet files into `raw_quotes`."""
        return self._start(
            "quote_responses", self._rows(RESPONSES), load_quote_responses
        )

    def latest_quotes(self) -> StreamingQuery:
        """Start a stream that updates `latest_quotes` from incoming raw quotes."""
        return self._start(
            "latest_quotes", self._rows(RAW_QUOTES), updates.update_latest_quotes
        )

    def market_summary(self) -> StreamingQuery:
        """Start a stream that updates `market_summary` from incoming raw quotes."""
        return self._start(
            "market_summary", self._rows(RAW_QUOTES), updates.update_market_summary
        )

    def intraday_bars(self) -> StreamingQuery:
        """Start a stream that updates `intraday_bars` from incoming raw quotes."""
        return self._start(
            "intraday_bars", self._rows(RAW_QUOTES), updates.update_intraday_bars
        )

    def price_alerts(self) -> StreamingQuery:
        """Start a stream that updates `price_alerts` from incoming raw quotes for companies in `companies_clean`."""
        return self._start(
            "price_alerts", self._rows(RAW_QUOTES), updates.update_price_alerts
        )

    def broker_pressure(self) -> StreamingQuery:
        """Start a stream that updates `broker_pressure` from incoming raw holdings."""
        return self._start(
            "broker_pressure",
            self._rows(BROKER_HOLDINGS),
            updates.update_broker_pressure,
        )

    def _reader(self) -> DataStreamReader:
        # Effectively disable maxFileAge, because files copied in late keep their original timestamps.
        return self.warehouse.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )

    def _rows(self, schema: StructType) -> DataFrame:
        return self._reader().schema(schema).parquet(self.landing)

    def _start(
        self,
        name: str,
        stream: DataFrame,
        update: Callable[[Warehouse, DataFrame], object],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(
                lambda batch_df, _: update(self.warehouse, batch_df)
            )
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )
