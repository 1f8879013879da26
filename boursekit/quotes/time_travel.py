"""Point-in-time daily bars, for reports and backtests that must avoid look-ahead bias from later loads."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from boursekit.functions.dates import timestamp_literal, utc_date
from boursekit.operators.ranking import asc_nulls_last, first_per_key
from boursekit.operators.temporal import with_previous_value
from boursekit.quotes.bars import latest_snapshot_order
from boursekit.schemas import QUOTE_FIELDS

BAR_KEY_COLUMNS = ["stock_symbol", "trade_date"]
STATE_COLUMNS = ["as_of_date", "closing_price", "percent_change", "volume", "amount"]
ROWS_PER_BATCH = 10_000


def build_bar_versions(typed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per bar version, valid over load times [`known_from`, `known_to`).

    Each load of a snapshot is valid until the next, which may move the snapshot to another trade date.
    At any point in time, a bar is the latest valid snapshot for its date. A single sweep-line pass over
    a bar's loads finds the change points, retaining only snapshots that can still become the latest.
    """
    loaded_at = F.col("loaded_at")
    loads = first_per_key(
        typed.dropna(subset="as_of_date"),
        ["stock_date_key", "loaded_at"],
        asc_nulls_last(*QUOTE_FIELDS),
    )
    loads = with_previous_value(
        loads,
        ["stock_date_key"],
        loaded_at.desc(),
        utc_date(loaded_at),
        loaded_at,
        "reloaded_at",
    )
    versions = loads.dropna(subset=BAR_KEY_COLUMNS).select(
        *BAR_KEY_COLUMNS,
        F.unix_micros(loaded_at).alias("start"),
        F.unix_micros("reloaded_at").alias("end"),
        F.struct(*STATE_COLUMNS).alias("state"),
        F.row_number()
        .over(Window.partitionBy(BAR_KEY_COLUMNS).orderBy(latest_snapshot_order()))
        .alias("rank"),
    )
    schema = versions.drop("rank").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_intervals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows_by_bar = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*BAR_KEY_COLUMNS),
        )
        interval_rows = (
            (*key, *interval)
            for key, rows in rows_by_bar
            for interval in _iter_validity_intervals(rows)
        )
        while chunk := list(islice(interval_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    intervals = versions.sortWithinPartitions(*BAR_KEY_COLUMNS, "start").mapInArrow(
        compute_intervals, schema
    )
    validity_columns = F.timestamp_micros("start").alias(
        "known_from"
    ), F.timestamp_micros("end").alias("known_to")
    return intervals.select(*BAR_KEY_COLUMNS, *validity_columns, "state.*")


def get_bars_as_of(versions: DataFrame, as_of_time: datetime) -> DataFrame:
    """Filter the output of `build_bar_versions` to the versions valid at `as_of_time`."""
    as_of = timestamp_literal(as_of_time)
    return versions.where(
        (F.col("known_from") <= as_of)
        & (F.isnull("known_to") | (F.col("known_to") > as_of))
    )


def _iter_validity_intervals(
    versions: Iterable[dict],
) -> Iterator[tuple[int, int | None, dict]]:
    changes = (
        next(group) for _, group in groupby(_iter_states(versions), itemgetter(1))
    )
    return (
        (start, end, state)
        for (start, state), (end, _) in pairwise(chain(changes, [(None, None)]))
        if state
    )


def _iter_states(versions: Iterable[dict]) -> Iterator[tuple[int, dict | None]]:
    """Yield each timestamp at which a bar may have changed, with the state effective from that time."""
    heap: list[tuple[int, float, dict]] = []

    def advance_to(timestamp: int) -> tuple[int, dict | None]:
        while heap and heap[0][1] <= timestamp:
            heapq.heappop(heap)
        if heap and heap[0][1] == math.inf:
            del heap[1:]
        return timestamp, heap[0][2] if heap else None

    for start, new_versions in chain(
        groupby(versions, itemgetter("start")), [(math.inf, [])]
    ):
        while heap and heap[0][1] < start:
            yield advance_to(heap[0][1])
        for row in new_versions:
            heapq.heappush(
                heap,
                (
                    row["rank"],
                    math.inf if row["end"] is None else row["end"],
                    row["state"],
                ),
            )
        if start < math.inf:
            yield advance_to(start)
