"""Readers for the warehouse's raw input feeds, each stored as one Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boursekit.schemas import FEEDS
from boursekit.sources.warehouse import Warehouse


def feed_path(data_dir: str, name: str) -> str:
    """Return the path to the Parquet file or directory of the feed `name`."""
    return f"{data_dir}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed `name` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(feed_path(data_dir, name))


def read_feed_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed `name` with the schema stored in its files, for schema validation."""
    return spark.read.parquet(feed_path(data_dir, name))


def read_raw_or_feed(
    spark: SparkSession, data_dir: str, warehouse_root: str | None, name: str
) -> DataFrame:
    """Read all rows loaded into the raw warehouse table `name`, falling back to the feed that seeds it."""
    if (
        warehouse_root
        and (table := Warehouse.open(spark, warehouse_root).table(name)).exists()
    ):
        return table.read(FEEDS[name])
    return read_feed(spark, data_dir, name)
