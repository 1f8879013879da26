"""Feed quality reports: malformed values, schema drift, freshness and gaps."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.functions.dates import WEEKEND, last_business_day, utc_date
from boursekit.functions.parsing import normalize_label
from boursekit.quotes.bars import with_prior_bar
from boursekit.quotes.cleaning import PARSED_FIELDS
from boursekit.sources.json_responses import (
    QUOTE_JSON_FIELDS,
    extract_quote_field_names,
)


def summarize_malformed_values(rejected: DataFrame) -> DataFrame:
    """Count quarantined quotes by column and malformed value, with the first and last load times."""
    errors = rejected.withColumn("column_name", F.explode("bad_columns"))
    raw_value = F.coalesce(
        *[F.when(F.col("column_name") == name, F.col(name)) for name in PARSED_FIELDS]
    )
    return errors.groupBy("column_name", raw_value.alias("raw_value")).agg(
        F.count("*").alias("row_count"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def count_landing_outcomes(parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Count each feed's `parsed` responses or pages by outcome: accepted, or the rejection reason."""
    outcome = F.coalesce("problem", F.lit("accepted")).alias("outcome")
    inputs = reduce(
        DataFrame.union,
        [df.select(F.lit(feed).alias("feed"), outcome) for feed, df in parsed.items()],
    )
    return inputs.groupBy("feed", "outcome").agg(F.count("*").alias("inputs"))


def detect_schema_drift(parsed: DataFrame) -> DataFrame:
    """Count quotes containing each field per fetch date, and label the field ok, partial, missing or extra.

    Quotes are pre-aggregated by their set of field names, which has low cardinality per day.
    """
    expected = list(QUOTE_JSON_FIELDS.values())
    fetch_date = utc_date(F.col("fetched_at")).alias("fetch_date")
    schema_counts = (
        extract_quote_field_names(parsed).groupBy(fetch_date, "field_names").count()
    )
    daily_totals = schema_counts.groupBy("fetch_date").agg(
        F.sum("count").alias("quotes")
    )

    fields = schema_counts.withColumn(
        "field_name", F.explode(F.array_union("field_names", F.lit(expected)))
    )
    present_count = F.when(
        F.array_contains("field_names", F.col("field_name")), F.col("count")
    ).otherwise(0)
    field_counts = fields.groupBy("fetch_date", "field_name").agg(
        F.sum(present_count).alias("present")
    )
    status = (
        F.when(~F.col("field_name").isin(expected), "extra")
        .when(F.col("present") == 0, "missing")
        .when(F.col("present") < F.col("quotes"), "partial")
        .otherwise("ok")
    )
    return field_counts.join(daily_totals, "fetch_date").select(
        "fetch_date", "field_name", "quotes", "present", status.alias("status")
    )


def report_freshness(
    typed_quotes: DataFrame, weekend: Collection[int] = WEEKEND
) -> DataFrame:
    """Report staleness and late row counts per load date, relative to the last business day."""
    load_date = utc_date(F.col("loaded_at"))
    loads = typed_quotes.withColumn("load_date", load_date).withColumn(
        "business_day", last_business_day(F.col("load_date"), weekend)
    )
    by_day = loads.groupBy("load_date", "business_day").agg(
        F.count("*").alias("row_count"),
        F.max("trade_date").alias("latest_trade_date"),
        F.count_if(F.col("trade_date") < F.col("business_day")).alias("late_rows"),
    )
    return by_day.withColumn(
        "is_stale",
        F.coalesce(F.col("latest_trade_date") < F.col("business_day"), F.lit(True)),
    )


def find_continuity_breaks(bars: DataFrame) -> DataFrame:
    """Return bars that follow missed sessions or whose reported previous close differs from the prior bar's close."""
    price_gap = (F.col("previous_closing") - F.col("prior_close")).alias("price_gap")
    gaps = with_prior_bar(bars).select(
        "stock_symbol", "trade_date", "prior_date", "missed_sessions", price_gap
    )
    return gaps.filter((F.col("missed_sessions") > 0) | (F.col("price_gap") != 0))


def count_inconsistent_snapshots(
    history: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Count the snapshots `checked` and the `violations` per trade date and consistency rule.

    The feed rounds price changes, so differences up to `tolerance` are allowed.
    """
    low = F.col("min_price")
    high = F.col("max_price")
    prev_close = F.col("previous_closing")
    change = F.col("closing_price") - prev_close
    percent = F.col("percent_change")
    rules = {
        "open within range": F.col("opening_price").between(low, high),
        "close within range": F.col("closing_price").between(low, high),
        "close is positive": F.col("closing_price") > 0,
        "change matches closes": F.when(
            prev_close > 0, F.abs(F.col("difference_rs") - change) <= tolerance
        ),
        "percent has the sign of the change": percent * F.sign(F.col("difference_rs"))
        >= 0,
        "volume covers the trades": F.col("volume") >= F.col("no_of_transactions"),
    }
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count(passed).alias("checked"),
            F.count_if(~passed).alias("violations"),
        )
        for rule, passed in rules.items()
    ]
    return (
        history.groupBy("trade_date")
        .agg(F.array(*counts).alias("rules"))
        .select("trade_date", F.inline("rules"))
    )


def find_unlisted_symbols(bars: DataFrame, companies: DataFrame) -> DataFrame:
    """Return quoted symbols that are missing from the company list.

    `listed_as` is a listed symbol that differs only in case or padding, if one exists.
    """
    listed = companies.select("stock_symbol").dropna()
    symbol_lookup = listed.groupBy(
        normalize_label(F.col("stock_symbol")).alias("folded")
    ).agg(F.min("stock_symbol").alias("listed_as"))
    quoted = bars.groupBy("stock_symbol").agg(
        F.count("*").alias("bar_count"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    unlisted = quoted.join(listed.distinct(), "stock_symbol", "left_anti")
    return unlisted.join(
        symbol_lookup, normalize_label(F.col("stock_symbol")) == F.col("folded"), "left"
    ).drop("folded")
