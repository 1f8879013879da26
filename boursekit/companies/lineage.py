"""Symbol lineage: link the symbols a company has used across symbol and id changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boursekit.operators.components import connected_components
from boursekit.session import materialize


def link_symbols(listings: DataFrame) -> DataFrame:
    """Map each symbol to the minimum symbol in its lineage, with that lineage's symbol and id counts.

    Symbols that ever shared a `company_id` are linked. Linking each to its id's minimum symbol
    yields the same connected components as linking every pair, with only one edge per symbol and id.
    """
    valid = listings.filter(F.col("stock_symbol") != "").select(
        "stock_symbol", "company_id"
    )
    symbol_ids = materialize(valid.distinct(), "symbol-uses")
    min_symbols = (
        symbol_ids.dropna()
        .groupBy("company_id")
        .agg(F.min("stock_symbol").alias("anchor"))
    )
    components = connected_components(
        symbol_ids.join(min_symbols, "company_id"), "stock_symbol", "anchor"
    )

    with_lineage = symbol_ids.join(
        components, F.col("stock_symbol") == F.col("node"), "left"
    ).withColumn("lineage_symbol", F.coalesce("component", "stock_symbol"))
    counts = with_lineage.groupBy("lineage_symbol").agg(
        F.count_distinct("stock_symbol").alias("symbol_count"),
        F.count_distinct("company_id").alias("id_count"),
    )
    members = with_lineage.select("stock_symbol", "lineage_symbol").distinct()
    return members.join(counts, "lineage_symbol").select(
        "stock_symbol", "lineage_symbol", "symbol_count", "id_count"
    )
