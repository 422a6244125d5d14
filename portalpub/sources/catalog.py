"""The catalog: listings of tables and views from which tables are picked for publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INVENTORY_COLUMNS = ["created_on", "name", "database_name", "schema_name"]


def catalog_inventory(tables: DataFrame, views: DataFrame, with_kind: bool = False) -> DataFrame:
    """Tables and views as one inventory, duplicates kept.

    With ``with_kind`` a ``kind`` column tells them apart: the table listing's
    own kind for tables, ``VIEW`` for views.
    """
    if with_kind:
        return tables.select(*INVENTORY_COLUMNS, "kind").unionByName(
            views.select(*INVENTORY_COLUMNS, F.lit("VIEW").alias("kind"))
        )
    return tables.select(*INVENTORY_COLUMNS).unionByName(views.select(*INVENTORY_COLUMNS))


def catalog_namespaces(inventory: DataFrame, database: str | None = None) -> DataFrame:
    """Distinct (database, schema) pairs, optionally of one database."""
    df = inventory if database is None else inventory.where(F.col("database_name") == database)
    return df.select("database_name", "schema_name").distinct()


def catalog_select(inventory: DataFrame, database: str, schema: str | None = None) -> DataFrame:
    """Inventory rows of one database, or of one database and schema, matched exactly."""
    cond = F.col("database_name") == database
    if schema is not None:
        cond = cond & (F.col("schema_name") == schema)
    return inventory.where(cond)


def unregistered_tables(inventory: DataFrame, registry: DataFrame) -> DataFrame:
    """Inventory rows whose (database, schema, name) no registry row names."""
    keys = registry.select("database_name", "schema_name", F.col("table_name").alias("name")).distinct()
    return inventory.join(keys, on=["database_name", "schema_name", "name"], how="left_anti").select(
        *INVENTORY_COLUMNS, *[c for c in inventory.columns if c not in INVENTORY_COLUMNS]
    )
