"""Data quality constraints for warehouse tables and checks that count violations."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boursekit.brokers.positions import POSITION_KEY
from boursekit.schemas import BROKER_HOLDINGS, FEEDS, LONG
from boursekit.sources.csv_handover import parse_header_names

_REQUIRED_QUOTE_COLUMNS = [
    "stock_date_key",
    "stock_symbol",
    "company_name",
    "as_of_date",
    "trade_date",
    "loaded_at",
]

NOT_NULL_COLUMNS = {
    "companies_clean": [
        "company_id",
        "source_company_id",
        "company_name",
        "valid_from",
        "is_current",
    ],
    "live_quotes": _REQUIRED_QUOTE_COLUMNS,
    "quote_history_backfill": _REQUIRED_QUOTE_COLUMNS,
    "broker_net_positions": [*POSITION_KEY, "buy_qty", "sell_qty", "net_qty"],
}
UNIQUE_COLUMNS = {
    "companies_clean": ["company_id"],
    "live_quotes": ["stock_date_key"],
    "quote_history_backfill": ["stock_date_key"],
}
# Maps each identifier of a violating row to its possible column names in the checked tables.
IDENTIFIER_COLUMNS = {
    "company_id": ["company_id"],
    "stock_date_key": ["stock_date_key"],
    "symbol": ["stock_symbol", "symbol"],
    "row_date": ["trade_date", "scraped_date"],
    "broker_id": ["broker_id"],
    "period_range": ["period_range"],
}
ASSERTION_KEY_COLUMNS = ["table_name", "column_name", "check_name"]


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count as `failures`, computed in a single pass."""
    null_counts = df.agg(
        *[F.count_if(F.isnull(column)).alias(column) for column in columns]
    )
    return null_counts.unpivot([], list(columns), "column_name", "failures").withColumn(
        "check_name", F.lit("not_null")
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of `column` with their `count`."""
    return (
        df.groupBy(column)
        .agg(F.count(column).alias("count"))
        .filter(F.col("count") > 1)
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the number of duplicated values in `column` as `failures`."""
    duplicate_count = find_duplicate_values(df, column).agg(
        F.count("*").alias("failures")
    )
    return duplicate_count.withColumns(
        {"column_name": F.lit(column), "check_name": F.lit("unique")}
    )


def check_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one result row per assertion on `tables`, whether it passed or failed."""
    results = [
        result.withColumn("table_name", F.lit(name))
        for name, df in tables.items()
        for result in [
            check_not_null(df, NOT_NULL_COLUMNS[name]),
            *[check_unique(df, key) for key in UNIQUE_COLUMNS.get(name, [])],
        ]
    ]
    return _with_passed_flag(reduce(DataFrame.unionByName, results))


def add_results(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Sum the check results for two subsets of a table. The subsets must have disjoint keys."""
    return _with_passed_flag(
        earlier.union(later)
        .groupBy(ASSERTION_KEY_COLUMNS)
        .agg(F.sum("failures").alias("failures"))
    )


def find_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per assertion and violating record, with the record in a struct named after its table."""
    violations = []
    for name, df in tables.items():
        row_struct = F.struct(*df.columns).alias(name)
        table_name = F.lit(name).alias("table_name")
        null_columns = [
            F.when(F.isnull(column), column) for column in NOT_NULL_COLUMNS[name]
        ]
        rows_with_nulls = df.filter(
            reduce(operator.or_, map(F.isnull, NOT_NULL_COLUMNS[name]))
        )
        failures = [
            (
                rows_with_nulls,
                F.explode(F.array_compact(F.array(*null_columns))),
                "not_null",
            )
        ]
        for key in UNIQUE_COLUMNS.get(name, []):
            failures.append(
                (
                    df.join(find_duplicate_values(df, key), key, "left_semi"),
                    F.lit(key),
                    "unique",
                )
            )
        for rows, column, check in failures:
            violations.append(
                rows.select(
                    table_name,
                    column.alias("column_name"),
                    F.lit(check).alias("check_name"),
                    row_struct,
                )
            )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), violations)


def select_violation_identifiers(violations: DataFrame) -> DataFrame:
    """Replace the record structs from `find_violations` with `IDENTIFIER_COLUMNS`, null where not applicable."""
    structs = [
        field for field in violations.schema if field.name not in ASSERTION_KEY_COLUMNS
    ]

    def coalesce_identifier(names: list[str]) -> Column:
        candidates = [
            F.col(struct.name)[name]
            for struct in structs
            for name in names
            if name in struct.dataType.names
        ]
        return F.coalesce(*candidates, F.lit(None))

    return violations.select(
        *ASSERTION_KEY_COLUMNS,
        *[
            coalesce_identifier(names).alias(column)
            for column, names in IDENTIFIER_COLUMNS.items()
        ],
    )


def reconcile_latest_counts(
    source: DataFrame, target: DataFrame, date_column: str = "trade_date"
) -> DataFrame:
    """Return one row if the row counts on each table's latest date differ. The dates are not compared."""

    def count_latest_rows(df: DataFrame, name: str) -> DataFrame:
        by_date = (
            df.filter(F.col(date_column).isNotNull())
            .groupBy(date_column)
            .agg(F.count("*").alias(name))
        )
        return by_date.orderBy(F.desc(date_column)).limit(1)

    counts = count_latest_rows(source, "source_rows").unionByName(
        count_latest_rows(target, "dest_rows"), allowMissingColumns=True
    )
    totals = counts.agg(
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("source_rows", "dest_rows")
        ]
    )
    return totals.filter(F.col("source_rows") != F.col("dest_rows"))


def find_missing_table_columns(
    spark: SparkSession, columns_by_table: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return one row per expected column missing from a raw table in `columns_by_table`."""
    one_row = spark.range(0, 1, numPartitions=1).withColumn(
        "file_id", F.lit(None).cast(LONG)
    )
    results = [
        _find_missing_columns(one_row, name, FEEDS[name].names, F.lit(list(actual)))
        for name, actual in columns_by_table.items()
    ]
    return reduce(DataFrame.union, results)


def find_missing_file_columns(files: DataFrame) -> DataFrame:
    """Return one row per expected column missing from the header of a delivered broker CSV file."""
    return _find_missing_columns(
        files,
        "broker_csv_files",
        BROKER_HOLDINGS.names,
        parse_header_names(F.col("content")),
    )


def _with_passed_flag(results: DataFrame) -> DataFrame:
    return results.select(
        *ASSERTION_KEY_COLUMNS, "failures", (F.col("failures") == 0).alias("passed")
    )


def _find_missing_columns(
    inputs: DataFrame, source: str, expected: list[str], actual: Column
) -> DataFrame:
    missing = F.explode(F.array_except(F.lit(expected), actual))
    return inputs.select(
        F.lit(source).alias("source"), "file_id", missing.alias("missing_column")
    )
