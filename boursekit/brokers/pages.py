"""Extract table cells, holdings and dropdown symbols from stored broker pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boursekit.functions.parsing import parse
from boursekit.schemas import FEEDS, MONEY
from boursekit.sources.html_pages import extract_parts

# The dropdown's placeholder text, which is not a symbol.
PLACEHOLDER_OPTION = "Select Symbol"

PAGE_COLUMNS = FEEDS["broker_pages"].names
SIDES = {"Buy": "buy", "Sell": "sell"}


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per page, `side`, `header` and `position`, skipping tables with unequal column lengths."""
    tables = _explode_tables(
        _with_deduplicated_columns(extract_parts(pages, [*SIDES.values()], "page_id")),
        "page_id",
    )
    columns = tables.select(
        "page_id",
        "side",
        F.inline(F.when(~_is_ragged(F.col("columns")), F.col("columns"))),
    )
    cells = columns.select(
        "page_id",
        "side",
        "header",
        F.posexplode("cells").alias("position", "cell_text"),
    )
    return cells.withColumn("position", F.col("position") + 1)


def extract_dropdown_symbols(pages: DataFrame) -> DataFrame:
    """Return each dropdown symbol with counts of the pages that list it and the pages scraped for it."""
    options = extract_parts(pages, ["options"]).select(
        F.explode(F.array_distinct("options")).alias("symbol")
    )
    symbols = options.filter(
        (F.col("symbol") != "") & ~F.col("symbol").contains(PLACEHOLDER_OPTION)
    )
    listing_counts = symbols.groupBy("symbol").agg(F.count("*").alias("listing_pages"))
    scrape_counts = pages.groupBy("symbol").agg(F.count("*").alias("scraped_pages"))
    return listing_counts.join(scrape_counts, "symbol", "left").fillna(
        {"scraped_pages": 0}
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page's period and tables. Invalid pages get a rejection reason in `problem` and keep their `html`."""
    parts = _with_deduplicated_columns(
        extract_parts(pages, ["period", *SIDES.values()], *PAGE_COLUMNS)
    )
    rejection_reason = (
        F.when(F.col("buy").isNull(), "no buyer table")
        .when(F.col("sell").isNull(), "no seller table")
        .when(F.col("period").isNull(), "no period")
        .when(_is_ragged(F.col("buy")), "ragged buyer table")
        .when(_is_ragged(F.col("sell")), "ragged seller table")
    )
    validated = parts.withColumn("problem", rejection_reason)
    return validated.withColumn(
        "html", F.when(F.col("problem").isNotNull(), F.col("html"))
    )


def get_rejected_pages(parsed: DataFrame) -> DataFrame:
    """Return the invalid pages with their original columns and the rejection reason."""
    return parsed.filter(F.col("problem").isNotNull()).select(*PAGE_COLUMNS, "problem")


def extract_holdings(parsed: DataFrame) -> DataFrame:
    """Extract raw broker holdings from the valid pages, keeping the source `page_id`."""
    valid_pages = parsed.filter(F.col("problem").isNull())
    tables = _explode_tables(valid_pages, "page_id", "symbol", "period", "scraped_at")

    def get_column_cells(header: str) -> Column:
        return F.coalesce(
            F.try_element_at(F.map_from_entries("columns"), F.lit(header)), F.array()
        )

    # Zip in the first column so there is one row per cell position even if the other two columns are missing.
    zipped_cells = F.arrays_zip(
        get_column_cells("Broker").alias("broker"),
        get_column_cells("Quantity").alias("quantity"),
        F.get("columns", 0)["cells"].alias("first"),
    )
    holdings = tables.select("*", F.inline(zipped_cells)).withColumn(
        "quantity", F.replace("quantity", F.lit(","))
    )
    return holdings.select(
        _empty_to_null("broker").alias("broker"),
        parse("quantity", MONEY).alias("quantity"),
        F.col("side").alias("type"),
        _empty_to_null("symbol").alias("symbol"),
        _empty_to_null("period").alias("period_range"),
        _empty_to_null("scraped_at").alias("scraped_at"),
        "page_id",
    )


def _with_deduplicated_columns(parts: DataFrame) -> DataFrame:
    """Deduplicate each transposed table's rows by header, keeping the last occurrence."""

    def deduplicate_by_header(rows: Column) -> Column:
        return F.filter(
            rows,
            lambda row, index: ~F.array_contains(
                F.slice(rows["header"], index + 2, F.size(rows)), row["header"]
            ),
        )

    return parts.withColumns(
        {table: deduplicate_by_header(F.col(table)) for table in SIDES.values()}
    )


def _explode_tables(parts: DataFrame, *passthrough_cols: str) -> DataFrame:
    tables = [
        F.struct(F.lit(side).alias("side"), F.col(table).alias("columns"))
        for side, table in SIDES.items()
    ]
    return parts.select(*passthrough_cols, F.inline(F.array(*tables)))


def _is_ragged(columns: Column) -> Column:
    return (
        F.size(
            F.array_distinct(
                F.transform(columns, lambda column: F.size(column["cells"]))
            )
        )
        > 1
    )


def _empty_to_null(column: str) -> Column:
    return F.nullif(F.col(column), F.lit(""))
