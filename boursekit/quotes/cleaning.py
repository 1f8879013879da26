"""Type casting, staging and deduplication of raw quotes."""

from __future__ import annotations

import operator
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.functions.dates import timestamp_literal
from boursekit.functions.keys import surrogate_key
from boursekit.functions.parsing import is_malformed, parse
from boursekit.operators.ranking import (
    asc_nulls_last,
    first_per_key,
    get_latest_per_key,
)
from boursekit.operators.rows import (
    get_max_literal,
    filter_without_pushdown,
    filter_to_latest,
)
from boursekit.schemas import DATE, QUOTE_FIELDS, STRING, TIMESTAMP_NTZ
from boursekit.session import cached, materialize

PARSED_FIELDS = {name: dtype for name, dtype in QUOTE_FIELDS.items() if dtype != STRING}
NUMERIC_FIELDS = {
    name: dtype
    for name, dtype in PARSED_FIELDS.items()
    if dtype not in (DATE, TIMESTAMP_NTZ)
}


def type_quotes(raw: DataFrame) -> DataFrame:
    """Return the valid rows of `raw` with typed columns and a surrogate key, without deduplicating.

    `stock_date_key` hashes the symbol and the raw snapshot timestamp string, so the same
    instant in two different formats produces two keys.
    """
    return _parse_valid_rows(raw).select(_typed_columns())


def snapshot_key() -> Column:
    """Return the `stock_date_key` expression for a raw quote."""
    return surrogate_key(F.col("stock_symbol"), F.col("as_of_date"))


def malformed_quotes(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `type_quotes` rejects, with the malformed fields listed in `bad_columns`."""
    return filter_without_pushdown(
        _with_parsed_columns(raw), _is_malformed_row()
    ).select(*raw.columns, _bad_columns())


@contextmanager
def split_quotes(raw: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the typed and malformed quotes from a single scan of `raw`, cached until the context exits."""
    rejected = F.when(
        _is_malformed_row(), F.struct(*raw.columns, _bad_columns())
    ).alias("rejected")
    with cached(
        _with_parsed_columns(raw).select(*_typed_columns(), rejected)
    ) as parsed:
        is_valid = F.isnull("rejected")
        yield parsed.filter(is_valid).drop("rejected"), parsed.filter(~is_valid).select(
            "rejected.*"
        )


def convert_numbers(raw: DataFrame) -> DataFrame:
    """Cast the numeric columns of `raw`. Malformed values become null and no rows are dropped."""
    return raw.withColumns(
        {name: parse(name, dtype) for name, dtype in NUMERIC_FIELDS.items()}
    )


def stage_quotes(raw: DataFrame) -> DataFrame:
    """Return the valid rows of the latest trade date from each symbol's latest load, as raw strings.

    That date's rows are materialized eagerly, so downstream queries do not rescan `raw`.
    """
    return get_latest_per_key(
        _filter_to_latest_session(raw), ["stock_symbol"], "loaded_at"
    )


def get_latest_snapshot(
    staged: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Build the live table from the staged quotes at the latest snapshot time, deduplicated by key.

    The latest time is market-wide, not per symbol: a symbol last quoted a second earlier is excluded.
    """
    timestamped = staged.withColumn("snapshot_time", parse("as_of_date", TIMESTAMP_NTZ))
    snapshot = type_quotes(filter_to_latest(timestamped, "snapshot_time"))
    deduplicated = first_per_key(
        snapshot, ["stock_date_key"], asc_nulls_last(*QUOTE_FIELDS)
    )
    return deduplicated.withColumn("loaded_at", timestamp_literal(run_time))


def _filter_to_latest_session(raw: DataFrame) -> DataFrame:
    """Return the valid rows of the latest trade date that has at least one.

    This is almost always the maximum trade date, which takes only a single-column scan to
    find. The full input is validated only if every row for that date is malformed.
    """
    trade_date = parse("trade_date", DATE)

    def materialize_session(session_date: Column | None) -> DataFrame:
        # A predicate on the raw string is pushed down to Parquet, which skips row groups for other dates.
        rows = (
            raw.limit(0)
            if session_date is None
            else raw.filter(F.col("trade_date").contains(session_date.cast(STRING)))
        )
        return materialize(
            _parse_valid_rows(rows).select(*QUOTE_FIELDS, "loaded_at"), "latest-session"
        )

    session = materialize_session(get_max_literal(raw, trade_date))
    return (
        materialize_session(get_max_literal(_parse_valid_rows(raw), trade_date))
        if session.isEmpty()
        else session
    )


def _with_parsed_columns(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {f"parsed_{name}": parse(name, dtype) for name, dtype in PARSED_FIELDS.items()}
    )


def _malformed_flags() -> dict[str, Column]:
    return {name: is_malformed(name, f"parsed_{name}") for name in PARSED_FIELDS}


def _is_malformed_row() -> Column:
    return reduce(operator.or_, _malformed_flags().values())


def _bad_columns() -> Column:
    names = [F.when(flag, name) for name, flag in _malformed_flags().items()]
    return F.split(F.concat_ws(",", *names), ",").alias("bad_columns")


def _typed_columns() -> list[Column | str]:
    return [
        snapshot_key().alias("stock_date_key"),
        *[
            F.col(f"parsed_{name}").alias(name) if name in PARSED_FIELDS else name
            for name in QUOTE_FIELDS
        ],
        "loaded_at",
    ]


def _parse_valid_rows(raw: DataFrame) -> DataFrame:
    return filter_without_pushdown(_with_parsed_columns(raw), ~_is_malformed_row())
