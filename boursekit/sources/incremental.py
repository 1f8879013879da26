"""Incremental load strategies for stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.operators.rows import get_max_literal, join_null_safe, create_empty_df
from boursekit.schemas import TIMESTAMP_NTZ
from boursekit.session import cached, materialize
from boursekit.sources.tables import AtomicTable, KeyedTable, Table

MAX_LEDGER_WRITES = 64


@contextmanager
def taking_new(
    ledger: AtomicTable, rows: DataFrame, key: str, loaded: AtomicTable | None = None
) -> Iterator[DataFrame]:
    """Yield the `rows` whose `key` is not in `ledger`, and record their keys once the block succeeds.

    Only the key column is compared, so processed payloads are not read, and keys may arrive in any order.
    If the block appends to a `loaded` table that also has the key, keys appended there since the last ledger
    commit count as processed. A run that fails between the two writes therefore causes no duplicate loads.
    """
    schema = rows.select(key).schema
    processed_keys = ledger.read(schema)
    unrecorded_keys = create_empty_df(rows.sparkSession, schema)
    record_keys = ledger.append
    if loaded:
        if ledger.state().mark > loaded.state().last:
            # The table was recreated and has none of the ledger's keys, so reset the ledger.
            processed_keys = unrecorded_keys
            record_keys = ledger.replace
        appended_df = loaded.read_since(ledger.state().mark)
        unrecorded_keys = (
            (loaded.read(schema) if appended_df is None else appended_df)
            .select(key)
            .dropna()
            .distinct()
        )

    new_keys = materialize(
        rows.select(key).join(processed_keys.union(unrecorded_keys), key, "left_anti"),
        "new-keys",
    )
    min_key, max_key = new_keys.agg(F.min(key), F.max(key)).first()
    yield rows.filter(F.col(key).between(min_key, max_key)).join(
        new_keys, key, "left_semi"
    ).select(rows.columns)

    loaded_version = loaded.state().last if loaded else 0
    if min_key is not None or loaded_version != ledger.state().mark:
        record_keys(new_keys.union(unrecorded_keys), loaded_version)
        if len(ledger.state().folders) > MAX_LEDGER_WRITES:
            ledger.compact()


def sync_incrementally(
    target: AtomicTable,
    source: AtomicTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Sync `target` to `transform(all rows of source)`. `transform` must process each row independently.

    Each commit to `target` records the latest `source` version it includes. As long as `source`
    is append-only, only its newer commits are read; otherwise `target` is fully rebuilt.
    """
    synced_version = target.state().mark
    source_version = source.state().last
    if (appended_df := source.read_since(synced_version)) is None:
        target.replace(transform(source.read()), source_version)
    elif synced_version < source_version:
        target.append(transform(appended_df), source_version)


def aggregate_incrementally(
    target: AtomicTable,
    source: AtomicTable,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Update and return a mergeable aggregate of `source`, tracking versions like `sync_incrementally`."""
    synced_version = target.state().mark
    source_version = source.state().last
    if (appended_df := source.read_since(synced_version)) is None:
        return target.replace(aggregate(source.read()), source_version)
    return (
        target.replace(merge(target.read(), aggregate(appended_df)), source_version)
        if synced_version < source_version
        else target.read()
    )


def append_latest_slice(table: Table, source_df: DataFrame, column: str) -> None:
    """Append the rows with the latest `column` value, or load all of `source_df` if the table does not exist.

    This is not idempotent: existing rows are not checked, so a rerun appends the latest slice again.
    """
    if not table.exists():
        table.replace(source_df)
    elif (latest := get_max_literal(source_df, F.col(column))) is not None:
        table.for_one_partition().append(source_df.filter(F.col(column) == latest))


def append_newer(table: AtomicTable, rows: DataFrame, column: str) -> DataFrame:
    """Append the `rows` whose `column` exceeds the table's high watermark, and return the full table.

    All rows are loaded if the table is missing or empty. The append is atomic, because a partial
    write would advance the watermark and cause a retry to skip the remaining rows.
    The watermark is saved with the commit, so existing rows are scanned for it only once.
    """
    # Watermarks must be positive, so encode dates and timestamps as microseconds since year 0.
    offset_micros = F.timestamp_diff(
        "MICROSECOND",
        F.lit("0000-01-01").cast(TIMESTAMP_NTZ),
        F.col(column).cast(TIMESTAMP_NTZ),
    )

    def compute_watermark(df: DataFrame) -> int:
        return df.agg(F.max(column).alias(column)).select(offset_micros).first()[0] or 0

    existing_df = table.read(rows.schema)
    saved_watermark = table.state().mark
    old_watermark = saved_watermark or compute_watermark(existing_df)
    new_watermark = max(old_watermark, compute_watermark(rows))
    if not table.exists():
        return table.replace(rows, new_watermark)
    if saved_watermark and new_watermark == saved_watermark:
        return existing_df
    return existing_df.unionByName(
        table.append(
            rows.filter(offset_micros > old_watermark) if old_watermark else rows,
            new_watermark,
        )
    )


def merge_and_overwrite(
    table: AtomicTable, batch_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `merge` to the union of the table and `batch_df`, overwrite the table and return the result."""
    return table.replace(merge(table.read(batch_df.schema).unionByName(batch_df)))


def upsert_by_key(
    table: KeyedTable, batch_df: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Upsert `batch_df`, using `merge` to reduce each key's existing and incoming rows to one row.

    Only the upserted rows are written and returned. The partition column, if any, must be a
    non-null date. The upsert is idempotent if duplicate rows do not affect the result of `merge`.
    """
    with cached(batch_df):
        return table.upsert(
            merge(read_matching_rows(table, batch_df, table.key).unionByName(batch_df))
        )


def read_matching_rows(
    table: Table, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the existing rows that match `batch_df` on `join_keys`, scanning only the batch's partitions."""
    partitions = (
        collect_distinct_dates(batch_df, table.partition_by)
        if table.partition_by
        else [""]
    )
    existing_df = table.read_partitions(partitions, batch_df.schema)
    return join_null_safe(
        existing_df, batch_df.select(*join_keys), join_keys, "left_semi"
    )


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[str]:
    """Return the distinct non-null dates as sorted ISO strings. Their low cardinality makes collecting safe."""
    dates_df = (
        df.select(date_col)
        .toDF("date")
        .dropna()
        .distinct()
        .select(F.col("date").cast("string"))
    )
    return sorted(row.date for row in dates_df.collect())
