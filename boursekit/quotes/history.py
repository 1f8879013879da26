"""Deduplicated quote snapshot history and revision tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.functions.dates import iso_weekday, utc_date
from boursekit.operators.ranking import asc_nulls_last, first_per_key
from boursekit.operators.rows import split_duplicate_candidates
from boursekit.operators.temporal import with_previous_value
from boursekit.quotes.cleaning import snapshot_key, type_quotes
from boursekit.schemas import QUOTE_FIELDS

# The exchange has traded on Sundays, so only Saturday is labelled as a closed day.
CLOSED_DAY = 6
CLOSED_DAY_LABEL = "Weekend/Holiday"

REVISABLE_COLUMNS = ("closing_price", "volume", "amount")


def add_calendar_labels(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the snapshot's ISO week (`no_of_weeks`) and day name (`no_of_days`), passing `extra_columns` through."""
    snapshot_date = F.col("as_of_date").cast("date")
    day_name = F.when(
        iso_weekday(snapshot_date) != CLOSED_DAY, F.date_format(snapshot_date, "EEEE")
    )
    return quotes.select(
        "stock_date_key",
        *QUOTE_FIELDS,
        F.weekofyear(snapshot_date).alias("no_of_weeks"),
        day_name.otherwise(CLOSED_DAY_LABEL).alias("no_of_days"),
        "loaded_at",
        *extra_columns,
    )


def build_history(typed: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each snapshot, with calendar labels."""
    timestamped = typed.filter(F.col("as_of_date").isNotNull())
    latest = first_per_key(
        timestamped,
        ["stock_date_key"],
        [F.desc("loaded_at"), *asc_nulls_last(*QUOTE_FIELDS)],
    )
    return add_calendar_labels(latest)


def build_history_from_split(
    duplicate_candidates: DataFrame, unique: DataFrame
) -> DataFrame:
    """Build the history from typed quotes split by `split_duplicate_candidates`. Only the candidates are shuffled."""
    return build_history(duplicate_candidates).unionByName(
        add_calendar_labels(unique.dropna(subset="as_of_date"))
    )


def build_history_from_raw(raw: DataFrame) -> DataFrame:
    """Build the history from all stored `raw` quotes, splitting them before casting so each row is parsed once."""
    return build_history_from_split(
        *map(type_quotes, split_duplicate_candidates(raw, snapshot_key()))
    )


def merge_loads(loads: DataFrame) -> DataFrame:
    """Deduplicate like `build_history`, also keeping the earliest `first_loaded_at` for each key.

    The merge is idempotent and order-independent, so its result can be merged with further loads.
    A single aggregation finds the latest row and the earliest time, so `loads` is computed and shuffled once.
    """
    # Structs compare field by field. The null flags sort nulls last, matching `build_history`.
    sort_keys = [
        key
        for name in ("_age", *QUOTE_FIELDS)
        for key in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    timestamped = loads.filter(F.col("as_of_date").isNotNull()).withColumn(
        "_age", -F.unix_micros("loaded_at")
    )
    merged = timestamped.groupBy("stock_date_key").agg(
        F.min(F.struct(*sort_keys, "loaded_at")).alias("last"),
        F.min("first_loaded_at").alias("first_loaded_at"),
    )
    return add_calendar_labels(
        merged.select("stock_date_key", "last.*", "first_loaded_at"), "first_loaded_at"
    )


def most_recent_quotes(typed: DataFrame) -> DataFrame:
    """Return the most recently loaded version of each symbol's latest snapshot, regardless of age."""
    valid = typed.dropna(subset=["stock_symbol", "as_of_date"])
    sort_keys = [
        F.desc("as_of_date"),
        F.desc("loaded_at"),
        *asc_nulls_last("stock_date_key", *QUOTE_FIELDS),
    ]
    return first_per_key(valid, ["stock_symbol"], sort_keys)


def find_revisions(typed: DataFrame) -> DataFrame:
    """Return each load that changed a snapshot's close, volume or turnover, with the old and new values."""
    timestamped = typed.filter(F.col("as_of_date").isNotNull())
    loads = first_per_key(
        timestamped, ["stock_date_key", "loaded_at"], asc_nulls_last(*QUOTE_FIELDS)
    )
    loaded_at = F.col("loaded_at")
    with_prior = with_previous_value(
        loads,
        ["stock_date_key"],
        loaded_at,
        utc_date(loaded_at),
        F.struct(loaded_at, *REVISABLE_COLUMNS),
        "prior",
    )
    has_changed = F.struct(*REVISABLE_COLUMNS) != F.col("prior").dropFields("loaded_at")
    return with_prior.filter(has_changed).select(
        "stock_date_key",
        "stock_symbol",
        "as_of_date",
        "loaded_at",
        F.col("prior.loaded_at").alias("prior_loaded_at"),
        *[
            column
            for name in REVISABLE_COLUMNS
            for column in (
                F.col(f"prior.{name}").alias(f"old_{name}"),
                F.col(name).alias(f"new_{name}"),
            )
        ],
    )
