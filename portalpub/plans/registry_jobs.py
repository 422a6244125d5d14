"""Batch jobs over the registry: reads, derived columns, portal steps and reports.

Each job takes a Spark session and the folder holding the tables and returns
a DataFrame. ``*_SQL`` constants state the same results in DuckDB SQL over
the tables registered as views; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions import json_fields, links, names
from portalpub.operators import publishing, registry as reg, reports
from portalpub.operators.changes import unlogged_changes
from portalpub.operators.numbering import number_rows
from portalpub.plans.common import (
    NOW_SQL,
    PACKAGE_NAME_SQL,
    REQUIRED_NOT_NULL_SQL,
    SIGNED_LINK_SQL,
    UNSAFE_KEY_SQL,
    distinct_sql,
    latest_sql,
    load,
)
from portalpub.schemas import KEY, PERIOD_MONTHS, PERIOD_SECONDS, PUBLISHED, REGISTRY_COLUMNS, REQUIRED_COLUMNS
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_SETTINGS, RunSettings
from portalpub.sources.tables import registry_scan as scan_registry
from portalpub.sources.tables import table_path

REGISTRY_COLS_SQL = ", ".join(REGISTRY_COLUMNS)

# Owner organisation whose rows the sample deregistration selects.
SAMPLE_DEREGISTER_OWNER = "data-office"


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_registry(spark, table_path(tables_dir, "registry"))


def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored registry row under the declared fourteen-column schema."""
    return registry(spark, tables_dir)


REGISTRY_SCAN_SQL = f"SELECT {REGISTRY_COLS_SQL} FROM registry"


def derive_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualified, package, resource and file names of every registry row."""
    return names.derive_names(registry(spark, tables_dir))


DERIVE_NAMES_SQL = f"""
SELECT database_name, schema_name, table_name,
  database_name || '.' || schema_name || '.' || table_name AS qualified_name,
  {PACKAGE_NAME_SQL} AS package_name,
  lower(table_name) AS resource_name,
  table_name || '.csv' AS file_name
FROM registry
"""


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry row with the MD5 fingerprint the delete screen uses."""
    return names.row_fingerprint(registry(spark, tables_dir))


ROW_FINGERPRINT_SQL = f"""
SELECT {REGISTRY_COLS_SQL}, md5({' || '.join(REQUIRED_COLUMNS)}) AS fingerprint FROM registry
"""


def conform_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows with the default status applied and their NOT NULL violations."""
    return reg.conform_rows(registry(spark, tables_dir))


CONFORM_ROWS_SQL = f"""
SELECT package_id, notes, accesslevel, contact_name, contact_email, rights, accrualperiodicity,
  tag_string, owner_org, database_name, schema_name, table_name, coalesce(status, 'PENDING') AS status,
  resource_id,
  list_filter([{', '.join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in REQUIRED_COLUMNS[:-1])}], lambda x: x IS NOT NULL)
    AS violations
FROM registry
"""


def rows_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows that are PUBLISHED, as the refresh and resource jobs select them."""
    return reg.rows_with_status(registry(spark, tables_dir), PUBLISHED)


ROWS_WITH_STATUS_SQL = f"SELECT {REGISTRY_COLS_SQL} FROM registry WHERE status = 'PUBLISHED'"


def request_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package-creation body of every registry row that still needs a package."""
    return json_fields.request_bodies(registry(spark, tables_dir))


REQUEST_BODIES_SQL = f"""
SELECT database_name, schema_name, table_name,
  json_object('name', {PACKAGE_NAME_SQL}, 'notes', notes, 'accessLevel', accesslevel,
    'contact_name', contact_name, 'contact_email', contact_email, 'rights', rights,
    'accrualPeriodicity', accrualperiodicity, 'tag_string', tag_string, 'owner_org', owner_org) AS body
FROM registry WHERE package_id IS NULL
"""


def _published(df: DataFrame) -> DataFrame:
    return df.where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull())


def sign_links(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """A fresh signed seven-day link for the extract of every published row."""
    signed = links.sign_links(
        _published(registry(spark, tables_dir)), settings.files_base_url, settings.signer, settings.now, settings.link_ttl
    )
    return signed.select("resource_id", "url", "expires_at")


SIGN_LINKS_SQL = f"""
SELECT resource_id, {SIGNED_LINK_SQL} AS url, {NOW_SQL} + INTERVAL 604800 SECOND AS expires_at
FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL
"""


def _package_work(df: DataFrame) -> DataFrame:
    """Rows that may get a package: PENDING, no id, a safe key and all required columns."""
    return reg.publishable(reg.needs_package(df), names.key_unsafe())


def create_packages(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create a package for every registry row that needs one, calling from executors."""
    run = new_run_dir(spark, "create_packages")
    made = publishing.create_packages(
        spark, _package_work(registry(spark, tables_dir)), settings.transport, f"{run}/replies", settings.call_partitions
    )
    return made.select("database_name", "schema_name", "table_name", "package_name", "id", "error")


CREATE_PACKAGES_SQL = f"""
SELECT database_name, schema_name, table_name, {PACKAGE_NAME_SQL} AS package_name,
  'pkg-' || md5({PACKAGE_NAME_SQL}) AS id, CAST(NULL AS VARCHAR) AS error
FROM registry
WHERE package_id IS NULL AND status = 'PENDING' AND NOT ({UNSAFE_KEY_SQL}) AND {REQUIRED_NOT_NULL_SQL}
"""


def _resource_rows(df: DataFrame, settings: RunSettings) -> DataFrame:
    rows = df.where(F.col("package_id").isNotNull() & F.col("resource_id").isNull())
    return rows.select(
        "package_id", *[c for c in REGISTRY_COLUMNS if c != "package_id"],
        F.lower("table_name").alias("resource_name"),
        links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl).alias("url"),
    )


def create_resources(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create a CSV resource with a freshly signed link for every row with a package but no resource."""
    run = new_run_dir(spark, "create_resources")
    rows = _resource_rows(registry(spark, tables_dir), settings)
    made = publishing.create_resources(spark, rows, settings.transport, f"{run}/replies", settings.call_partitions)
    return made.select("package_id", "resource_name", "url", "id", "error")


CREATE_RESOURCES_SQL = f"""
SELECT package_id, lower(table_name) AS resource_name, {SIGNED_LINK_SQL} AS url,
  'res-' || md5(package_id) AS id, CAST(NULL AS VARCHAR) AS error
FROM registry WHERE package_id IS NOT NULL AND resource_id IS NULL
"""


def update_resources(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Point every published resource at a new link and return the id the portal gives back."""
    run = new_run_dir(spark, "update_resources")
    rows = _published(registry(spark, tables_dir)).withColumn(
        "url", links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl)
    )
    done = publishing.update_resources(spark, rows, settings.transport, f"{run}/replies", settings.call_partitions)
    return done.select("resource_id", "url", "id", "error")


UPDATE_RESOURCES_SQL = f"""
SELECT resource_id, {SIGNED_LINK_SQL} AS url, resource_id AS id, CAST(NULL AS VARCHAR) AS error
FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL
"""


def attach_package_ids(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create one package per key still waiting for one and write the ids into the registry."""
    run = new_run_dir(spark, "attach_package_ids")
    table = registry(spark, tables_dir)
    keys = reg.needs_package(table).dropDuplicates(["database_name", "schema_name", "table_name"])
    made = publishing.create_packages(spark, keys, settings.transport, f"{run}/replies", settings.call_partitions)
    return reg.attach_package_ids(table, made.select("database_name", "schema_name", "table_name", "id"))


ATTACH_PACKAGE_IDS_SQL = f"""
WITH created AS (
  SELECT DISTINCT database_name, schema_name, table_name, 'pkg-' || md5({PACKAGE_NAME_SQL}) AS id
  FROM registry WHERE package_id IS NULL AND status = 'PENDING')
SELECT coalesce(r.package_id, c.id) AS package_id, r.notes, r.accesslevel, r.contact_name, r.contact_email,
  r.rights, r.accrualperiodicity, r.tag_string, r.owner_org, r.database_name, r.schema_name, r.table_name,
  r.status, r.resource_id
FROM registry r LEFT JOIN created c
  ON r.database_name = c.database_name AND r.schema_name = c.schema_name AND r.table_name = c.table_name
"""


def mark_published(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create one resource per package still lacking one and mark its rows PUBLISHED."""
    run = new_run_dir(spark, "mark_published")
    table = registry(spark, tables_dir)
    rows = _resource_rows(table, settings)
    made = publishing.create_resources(spark, rows, settings.transport, f"{run}/replies", settings.call_partitions)
    return reg.mark_published(table, made.select("package_id", "id").distinct())


MARK_PUBLISHED_SQL = """
WITH created AS (
  SELECT DISTINCT package_id, 'res-' || md5(package_id) AS rid
  FROM registry WHERE package_id IS NOT NULL AND resource_id IS NULL)
SELECT r.package_id, r.notes, r.accesslevel, r.contact_name, r.contact_email, r.rights,
  r.accrualperiodicity, r.tag_string, r.owner_org, r.database_name, r.schema_name, r.table_name,
  CASE WHEN c.rid IS NOT NULL AND r.resource_id IS NULL THEN 'PUBLISHED' ELSE r.status END AS status,
  CASE WHEN c.rid IS NOT NULL AND r.resource_id IS NULL THEN c.rid ELSE r.resource_id END AS resource_id
FROM registry r LEFT JOIN created c ON r.package_id = c.package_id
"""


def _selection(df: DataFrame) -> DataFrame:
    return df.where(F.col("owner_org") == SAMPLE_DEREGISTER_OWNER)


def deregister_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every registry row carrying a package id of the selection."""
    table = registry(spark, tables_dir)
    return reg.deregister_by_id(table, _selection(table))


DEREGISTER_BY_ID_SQL = f"""
SELECT {REGISTRY_COLS_SQL} FROM registry r
WHERE r.package_id IS NULL OR r.package_id NOT IN (
  SELECT package_id FROM registry
  WHERE owner_org = '{SAMPLE_DEREGISTER_OWNER}' AND package_id IS NOT NULL AND package_id <> '')
"""


def deregister_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove rows equal to a selected id-less row in all twelve metadata columns."""
    table = registry(spark, tables_dir)
    return reg.deregister_by_fingerprint(table, _selection(table))


_META_MATCH_SQL = " AND ".join(f"s.{c} = r.{c}" for c in REQUIRED_COLUMNS)

DEREGISTER_BY_FINGERPRINT_SQL = f"""
SELECT {REGISTRY_COLS_SQL} FROM registry r
WHERE NOT EXISTS (
  SELECT 1 FROM registry s
  WHERE s.owner_org = '{SAMPLE_DEREGISTER_OWNER}' AND (s.package_id IS NULL OR s.package_id = '')
    AND {_META_MATCH_SQL})
"""


def deregister(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove the selection: by package id when a row has one, else by all its metadata."""
    table = registry(spark, tables_dir)
    return reg.deregister(table, _selection(table))


DEREGISTER_SQL = f"""
SELECT {REGISTRY_COLS_SQL} FROM registry r
WHERE (r.package_id IS NULL OR r.package_id NOT IN (
    SELECT package_id FROM registry
    WHERE owner_org = '{SAMPLE_DEREGISTER_OWNER}' AND package_id IS NOT NULL AND package_id <> ''))
  AND NOT EXISTS (
    SELECT 1 FROM registry s
    WHERE s.owner_org = '{SAMPLE_DEREGISTER_OWNER}' AND (s.package_id IS NULL OR s.package_id = '')
      AND {_META_MATCH_SQL})
"""


def duplicate_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keys registered more than once."""
    return reports.duplicate_registrations(registry(spark, tables_dir))


DUPLICATE_REGISTRATIONS_SQL = f"""
WITH t AS (SELECT database_name, schema_name, table_name, count(*) AS rows FROM registry GROUP BY ALL),
d AS (SELECT database_name, schema_name, table_name, count(*) AS distinct_rows
      FROM (SELECT DISTINCT {REGISTRY_COLS_SQL} FROM registry) GROUP BY ALL)
SELECT t.database_name, t.schema_name, t.table_name, t.rows, d.distinct_rows
FROM t JOIN d ON t.database_name IS NOT DISTINCT FROM d.database_name
  AND t.schema_name IS NOT DISTINCT FROM d.schema_name AND t.table_name IS NOT DISTINCT FROM d.table_name
WHERE t.rows >= 2
"""


def package_name_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package names shared by different table keys."""
    return reports.package_name_clashes(registry(spark, tables_dir))


PACKAGE_NAME_CLASHES_SQL = f"""
WITH n AS (SELECT {PACKAGE_NAME_SQL} AS package_name, database_name, schema_name, table_name FROM registry
           WHERE {PACKAGE_NAME_SQL} IS NOT NULL)
SELECT package_name, count(DISTINCT (database_name, schema_name, table_name)) AS keys, count(*) AS rows
FROM n GROUP BY package_name HAVING count(DISTINCT (database_name, schema_name, table_name)) >= 2
"""


def unsafe_table_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsafe table keys in the registry and in publish requests."""
    return reports.unsafe_table_keys(
        {"registry": registry(spark, tables_dir), "publish_requests": load(spark, tables_dir, "publish_requests")}
    )


UNSAFE_TABLE_KEYS_SQL = f"""
SELECT source, database_name, schema_name, table_name, count(*) AS rows FROM (
  SELECT 'registry' AS source, database_name, schema_name, table_name FROM registry
  UNION ALL
  SELECT 'publish_requests', database_name, schema_name, table_name FROM publish_requests)
WHERE {UNSAFE_KEY_SQL}
GROUP BY ALL
"""


def registry_missing_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows whose table or view is gone from the catalog."""
    from portalpub.sources.catalog import catalog_inventory

    inventory = catalog_inventory(load(spark, tables_dir, "table_listing"), load(spark, tables_dir, "view_listing"))
    return reports.registry_missing_sources(registry(spark, tables_dir), inventory)


REGISTRY_MISSING_SOURCES_SQL = """
WITH listed AS (SELECT database_name, schema_name, name FROM table_listing
                UNION ALL SELECT database_name, schema_name, name FROM view_listing)
SELECT database_name, schema_name, table_name, status, count(*) AS rows FROM registry r
WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.database_name = r.database_name
                  AND l.schema_name = r.schema_name AND l.name = r.table_name)
GROUP BY ALL
"""


def publish_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct tables per owner organisation and publication state."""
    return reports.publish_status_summary(registry(spark, tables_dir))


PUBLISH_STATUS_SUMMARY_SQL = """
SELECT owner_org, state, count(*) AS rows, count(DISTINCT (database_name, schema_name, table_name)) AS tables
FROM (SELECT *, CASE WHEN status = 'PUBLISHED' AND resource_id IS NOT NULL THEN 'published'
                     WHEN package_id IS NOT NULL AND resource_id IS NULL THEN 'package only'
                     WHEN package_id IS NULL THEN 'new' ELSE 'inconsistent' END AS state FROM registry)
GROUP BY ALL
"""


def registry_history(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Write to the registry's version log what has changed since its last write, and return the new rows."""
    run = new_run_dir(spark, "registry_history")
    log = load(spark, tables_dir, "registry_versions")
    values = [c for c in REGISTRY_COLUMNS if c not in KEY]
    changes = unlogged_changes(log, registry(spark, tables_dir), KEY, values)
    last = log.agg(F.max("seq")).first()[0] or 0
    numbered = number_rows(spark, changes, "seq", last, f"{run}/changes")
    written = numbered.select(*REGISTRY_COLUMNS, "seq", "deleted", F.lit(settings.now).cast("timestamp").alias("written_at"))
    written.write.mode("append").parquet(f"{run}/registry_versions")
    return spark.read.parquet(f"{run}/registry_versions")


# The new rows without their numbers, whose order is open.
REGISTRY_HISTORY_SQL = f"""
WITH present AS (SELECT * FROM (SELECT DISTINCT {REGISTRY_COLS_SQL} FROM registry)),
twice AS (SELECT {', '.join(KEY)} FROM present GROUP BY ALL HAVING count(*) > 1),
logged AS (SELECT {REGISTRY_COLS_SQL} FROM {latest_sql('registry_versions', ', '.join(KEY))} WHERE NOT deleted)
SELECT {', '.join(f'p.{c}' for c in REGISTRY_COLUMNS)}, false AS deleted, {NOW_SQL} AS written_at
FROM present p ANTI JOIN twice USING ({', '.join(KEY)}) LEFT JOIN logged l USING ({', '.join(KEY)})
WHERE l.status IS NULL OR {distinct_sql('p', 'l', [c for c in REGISTRY_COLUMNS if c not in KEY])}
UNION ALL
SELECT {REGISTRY_COLS_SQL}, true, {NOW_SQL} FROM logged ANTI JOIN present USING ({', '.join(KEY)})
"""


def overdue_datasets(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Published tables whose data is older than their update frequency allows."""
    return reports.overdue_datasets(registry(spark, tables_dir), load(spark, tables_dir, "extracts"), settings.now)


_PERIOD_SQL = " ".join(
    [f"WHEN '{code}' THEN to_months({months})" for code, months in PERIOD_MONTHS.items()]
    + [f"WHEN '{code}' THEN to_seconds({seconds})" for code, seconds in PERIOD_SECONDS.items()]
)
OVERDUE_DATASETS_SQL = f"""
WITH last AS (SELECT {', '.join(KEY)}, max(written_at) AS last_written_at FROM extracts WHERE error IS NULL GROUP BY ALL),
dated AS (SELECT *, CASE accrualperiodicity {_PERIOD_SQL} END AS period
          FROM (SELECT DISTINCT {', '.join(KEY)}, accrualperiodicity FROM registry WHERE status = 'PUBLISHED')
          LEFT JOIN last USING ({', '.join(KEY)}))
SELECT {', '.join(KEY)}, accrualperiodicity, last_written_at, last_written_at + period AS due_at FROM dated
WHERE period IS NOT NULL AND (last_written_at IS NULL OR last_written_at + period <= {NOW_SQL})
"""
