"""Strict parsing of feed strings into numbers, dates and timestamps.

Spark's casts are too lenient: they read `2021` as a date and accept tabs or non-ASCII
digits in a number. A string must therefore match a regex before it is cast. The regex
only validates the characters and format; the cast then checks that the value is valid
and fits its type.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from boursekit.schemas import DATE, MONEY, TIMESTAMP_NTZ, LONG

ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"

PATTERNS: dict[DataType, str] = {
    LONG: r"\A[-+0-9 ]*+\z",
    MONEY: r"\A[-+.0-9 ]*+(?:[eE][-+]?0*\d{1,4} *)?+\z",
    DATE: rf"\A *{ISO_DATE} *\z",
    TIMESTAMP_NTZ: rf"\A *{ISO_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})? *\z",
}

# A very long exponent would stall the cast, so it is filtered out first. Such a number
# overflows, unless its mantissa is 0 or its exponent is negative, in which case it parses as 0.
ZERO_OR_UNDERFLOW_PATTERN = (
    r"\A *[-+]?(?=\.?\d)(?:0*+\.?0*+[eE][-+]?\d++|\d*+\.?\d*+[eE]-0*+\d{5,}+) *\z"
)


def parse(column: str, data_type: DataType) -> Column:
    """Parse the string `column` as `data_type`, returning null if it is blank or malformed."""
    sql_expr = f"if(`{column}` RLIKE r'{PATTERNS[data_type]}', try_cast(`{column}` AS {data_type.simpleString()}), NULL)"
    if data_type == MONEY:
        sql_expr = f"coalesce({sql_expr}, if(`{column}` RLIKE r'{ZERO_OR_UNDERFLOW_PATTERN}', 0, NULL))"
    return F.expr(sql_expr)


def is_malformed(raw_column: str, parsed_column: str) -> Column:
    """Return true where `raw_column` is not blank but `parsed_column` is null. Never null."""
    return F.expr(
        f"`{parsed_column}` IS NULL AND `{raw_column}` IS NOT NULL AND trim(`{raw_column}`) != ''"
    )


def date_prefix(column: str) -> Column:
    """Extract the `yyyy-MM-dd` prefix of a trimmed date or timestamp string, without validating it."""
    return F.substring(F.trim(column), 1, len("yyyy-MM-dd"))


def matches_dates(column: str, dates: Collection[str]) -> Column:
    """Check whether the date or timestamp string `column` starts with one of the ISO `dates`.

    The exact predicate cannot be pushed down to the Parquet reader. The range predicate can, which
    lets the reader skip row groups for other dates unless they contain space-padded values.
    """
    text = F.col(column)
    in_range = text.between(
        min(dates, default=""), max(dates, default="") + "~"
    ) | text.startswith(" ")
    return in_range & date_prefix(column).isin(*dates)


def normalize_label(text: Column) -> Column:
    """Trim and lowercase `text` for comparing free-form labels."""
    return F.lower(F.trim(text))
