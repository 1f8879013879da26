"""SQL access to warehouse tables through temporary views and the catalog."""

from __future__ import annotations

from boursekit.sources.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse


def create_views(warehouse: Warehouse) -> list[str]:
    """Register the current snapshot of each existing table as a temporary view, and return the view names."""
    existing_tables = [
        name for name in LAYER_BY_TABLE if warehouse.table(name).exists()
    ]
    for name in existing_tables:
        warehouse.read(name).createOrReplaceTempView(name)
    return existing_tables


def register_lake(warehouse: Warehouse, namespace: str = "lake") -> list[str]:
    """Register the published tables as external tables in the session catalog, and return their names.

    With a shared metastore, other engines can then query them. Call this again after
    publishing to discover new date partitions.
    """
    spark = warehouse.spark
    published_tables = [
        name for name in LAYERS["lake"] if warehouse.table(name).exists()
    ]
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION :path",
        {"path": f"{warehouse.root}/lake"},
    )
    for name in published_tables:
        table = warehouse.table(name)
        qualified_name = f"`{namespace}`.{name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema().toDDL()}) "
            f"USING parquet PARTITIONED BY ({table.partition_by}) LOCATION :path",
            {"path": table.path},
        )
        spark.catalog.recoverPartitions(qualified_name)
    return published_tables
