"""Batch jobs over the catalog listings of tables and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portalpub.operators import reports
from portalpub.plans.common import load
from portalpub.plans.registry_jobs import registry
from portalpub.schemas import MAX_EXTRACT_BYTES
from portalpub.sources import catalog

# The database and schema the sample table picker narrows to.
SAMPLE_DATABASE = "CITY_OPEN_DATA"
SAMPLE_SCHEMA = "OPEN"


def inventory(spark: SparkSession, tables_dir: str, with_kind: bool = False) -> DataFrame:
    return catalog.catalog_inventory(
        load(spark, tables_dir, "table_listing"), load(spark, tables_dir, "view_listing"), with_kind
    )


def catalog_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tables and views as one inventory of publishable relations."""
    return inventory(spark, tables_dir)


INVENTORY_SQL = """
SELECT created_on, name, database_name, schema_name FROM table_listing
UNION ALL
SELECT created_on, name, database_name, schema_name FROM view_listing
"""

CATALOG_INVENTORY_SQL = INVENTORY_SQL


def catalog_namespaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct database and schema pairs of the inventory."""
    return catalog.catalog_namespaces(inventory(spark, tables_dir))


CATALOG_NAMESPACES_SQL = f"SELECT DISTINCT database_name, schema_name FROM ({INVENTORY_SQL})"


def catalog_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inventory rows of the sample database and schema."""
    return catalog.catalog_select(inventory(spark, tables_dir), SAMPLE_DATABASE, SAMPLE_SCHEMA)


CATALOG_SELECT_SQL = (
    f"SELECT * FROM ({INVENTORY_SQL}) WHERE database_name = '{SAMPLE_DATABASE}' AND schema_name = '{SAMPLE_SCHEMA}'"
)


def unregistered_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog tables and views that no registry row names yet."""
    return catalog.unregistered_tables(inventory(spark, tables_dir, with_kind=True), registry(spark, tables_dir))


UNREGISTERED_CATALOG_TABLES_SQL = """
SELECT created_on, name, database_name, schema_name, kind FROM (
  SELECT created_on, name, database_name, schema_name, kind FROM table_listing
  UNION ALL
  SELECT created_on, name, database_name, schema_name, 'VIEW' FROM view_listing) l
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE r.database_name = l.database_name
                  AND r.schema_name = l.schema_name AND r.table_name = l.name)
"""


def oversized_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered tables whose listed size exceeds the single-extract cap of 5 GiB."""
    return reports.oversized_sources(registry(spark, tables_dir), load(spark, tables_dir, "table_listing"), MAX_EXTRACT_BYTES)


OVERSIZED_SOURCES_SQL = """
SELECT k.database_name, k.schema_name, k.table_name, t.bytes, t.rows
FROM (SELECT DISTINCT database_name, schema_name, table_name FROM registry) k
JOIN table_listing t ON t.database_name = k.database_name AND t.schema_name = k.schema_name AND t.name = k.table_name
WHERE t.bytes > 5368709120
"""
