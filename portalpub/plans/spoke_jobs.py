"""Batch jobs publishing a partner provider's tables and checking the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions.json_fields import update_body
from portalpub.operators import audit, publishing, reports, spoke
from portalpub.operators.portal import RESOURCE_UPDATE, call_portal
from portalpub.plans.common import NOW_SQL, PACKAGE_NAME_SQL, latest_sql, load
from portalpub.schemas import AUDIT_SCHEMA, KEY, LEDGER_COLUMNS, PROVIDER_COLUMNS, PROVIDER_VALUE_COLUMNS
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_SETTINGS, RunSettings

_KEY_SQL = ", ".join(KEY)
_LEDGER_COLS_SQL = ", ".join(LEDGER_COLUMNS)
STATE_SQL = f"(SELECT * FROM {latest_sql('provider_versions', _KEY_SQL)} WHERE NOT deleted)"
_SAME_KEY = " AND ".join(f"s.{k} = l.{k}" for k in KEY)


def ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "spoke_ledger").select(*LEDGER_COLUMNS)


def state(spark: SparkSession, tables_dir: str, columns: list[str] = PROVIDER_VALUE_COLUMNS) -> DataFrame:
    return spoke.provider_state(load(spark, tables_dir, "provider_versions"), columns)


# What a resource takes from the provider's registry.
_RESOURCE_VALUES = ["notes", "presigned_url"]


def spoke_register_packages(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create packages for provider tables the ledger lacks and book them as PACKAGE CREATED."""
    run = new_run_dir(spark, "spoke_register_packages")
    nxt, errors = spoke.spoke_register_packages(
        spark, ledger(spark, tables_dir), state(spark, tables_dir), settings.transport, f"{run}/replies",
        settings.now, settings.call_partitions,
    )
    audit.append_audit(errors, f"{run}/audit_log")
    return nxt


SPOKE_REGISTER_PACKAGES_SQL = f"""
SELECT {_LEDGER_COLS_SQL} FROM spoke_ledger
UNION ALL
SELECT 'pkg-' || md5({PACKAGE_NAME_SQL}), database_name, schema_name, table_name, 'PACKAGE CREATED',
  CAST(NULL AS VARCHAR), {NOW_SQL}
FROM {STATE_SQL} l WHERE NOT EXISTS (SELECT 1 FROM spoke_ledger s WHERE {_SAME_KEY})
"""


def spoke_pending_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows awaiting a resource with the provider's current notes and link."""
    return spoke.spoke_pending_resources(ledger(spark, tables_dir), state(spark, tables_dir, _RESOURCE_VALUES))


SPOKE_PENDING_RESOURCES_SQL = f"""
SELECT l.package_id, l.database_name, l.schema_name, l.table_name, lower(l.table_name) AS resource_name,
  s.notes, s.presigned_url
FROM spoke_ledger l JOIN {STATE_SQL} s ON {_SAME_KEY}
WHERE l.status = 'PACKAGE CREATED'
"""


def spoke_mark_published(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Create the awaited resources and record each on its own package's rows."""
    run = new_run_dir(spark, "spoke_mark_published")
    book = ledger(spark, tables_dir)
    pending = spoke.spoke_pending_resources(book, state(spark, tables_dir, _RESOURCE_VALUES)).withColumnRenamed("presigned_url", "url")
    made = publishing.create_resources(spark, pending, settings.transport, f"{run}/replies", settings.call_partitions)
    return spoke.spoke_mark_published(book, made.select("package_id", "id"), settings.now)


SPOKE_MARK_PUBLISHED_SQL = f"""
WITH p AS (SELECT DISTINCT l.package_id FROM spoke_ledger l JOIN {STATE_SQL} s ON {_SAME_KEY}
           WHERE l.status = 'PACKAGE CREATED' AND l.package_id IS NOT NULL),
m AS (SELECT l.*, p.package_id IS NOT NULL AND l.status = 'PACKAGE CREATED' AS hit
      FROM spoke_ledger l LEFT JOIN p ON p.package_id = l.package_id)
SELECT package_id, database_name, schema_name, table_name,
  CASE WHEN hit THEN 'PUBLISHED' ELSE status END AS status,
  CASE WHEN hit THEN 'res-' || md5(package_id) ELSE resource_id END AS resource_id,
  CASE WHEN hit THEN {NOW_SQL} ELSE last_updated_date END AS last_updated_date
FROM m
"""


def _run_publish_spoke(spark: SparkSession, tables_dir: str, settings: RunSettings) -> tuple[str, spoke.SpokeRun]:
    run = new_run_dir(spark, "publish_spoke")
    result = spoke.publish_spoke(
        spark, ledger(spark, tables_dir), state(spark, tables_dir), settings.transport, run, settings.now,
        settings.call_partitions,
    )
    result.ledger.write.mode("overwrite").parquet(f"{run}/ledger")
    audit.append_audit(result.published.unionByName(result.errors), f"{run}/audit_log")
    return run, result


def publish_spoke(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Publish provider tables the ledger lacks and finish half-done rows; returns the new ledger."""
    run, _ = _run_publish_spoke(spark, tables_dir, settings)
    return spark.read.parquet(f"{run}/ledger")


_OPEN_SQL = f"""(SELECT l.*, 'pkg-' || md5({PACKAGE_NAME_SQL}) AS made_pkg FROM spoke_ledger l
  WHERE l.status IN ('PACKAGE CREATED', 'PENDING') AND EXISTS (SELECT 1 FROM {STATE_SQL} s WHERE {_SAME_KEY}))"""
_FRESH_SQL = f"""(SELECT l.*, 'pkg-' || md5({PACKAGE_NAME_SQL}) AS made_pkg FROM {STATE_SQL} l
  WHERE NOT EXISTS (SELECT 1 FROM spoke_ledger s WHERE {_SAME_KEY}))"""

PUBLISH_SPOKE_SQL = f"""
SELECT {_LEDGER_COLS_SQL} FROM spoke_ledger l
WHERE NOT (l.status IN ('PACKAGE CREATED', 'PENDING') AND EXISTS (SELECT 1 FROM {STATE_SQL} s WHERE {_SAME_KEY}))
UNION ALL
SELECT coalesce(package_id, made_pkg), database_name, schema_name, table_name, 'PUBLISHED',
  coalesce(resource_id, 'res-' || md5(coalesce(package_id, made_pkg))), {NOW_SQL}
FROM {_OPEN_SQL}
UNION ALL
SELECT made_pkg, database_name, schema_name, table_name, 'PUBLISHED', 'res-' || md5(made_pkg), {NOW_SQL}
FROM {_FRESH_SQL}
"""


def publish_spoke_from_snapshots(
    spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS, run_dir: str | None = None
) -> DataFrame:
    """Publish the tables of a provider that delivers full listings, then send the links that later
    listings changed; returns the new ledger.

    A run that stopped is taken up again by naming its ``run_dir``; finished calls are not repeated.
    """
    run = run_dir or new_run_dir(spark, "publish_spoke_from_snapshots")
    spoke.listed_rows(load(spark, tables_dir, "provider_snapshots")).write.mode("overwrite").parquet(f"{run}/listed")
    listed = spark.read.parquet(f"{run}/listed")
    result = spoke.publish_spoke(
        spark, ledger(spark, tables_dir), spoke.first_listed(listed), settings.transport, run, settings.now,
        settings.call_partitions,
    )
    result.ledger.write.mode("overwrite").parquet(f"{run}/ledger")
    booked = spark.read.parquet(f"{run}/ledger")
    changed = spoke.spoke_changed_links(spoke.listing_updates(listed), booked)
    sent = call_portal(
        spark, changed.withColumn("body", update_body(F.col("resource_id"), F.col("presigned_url"))), RESOURCE_UPDATE,
        settings.transport, f"{run}/update_replies", partitions=settings.call_partitions, ordered_by=("resource_id", "seq"),
    )
    log_rows = (
        result.published.unionByName(result.errors)
        .unionByName(audit.refresh_rows(sent.where(F.col("id").isNotNull()), settings.now))
        .unionByName(audit.error_rows(sent.where(F.col("id").isNull()), settings.now))
    )
    audit.append_audit(log_rows, f"{run}/audit_log", "publish")
    return booked


_LISTED_SQL = f"""(SELECT DISTINCT {_KEY_SQL} FROM (
  SELECT * FROM (SELECT DISTINCT snapshot_id, {', '.join(PROVIDER_COLUMNS)} FROM provider_snapshots)
  QUALIFY count(*) OVER (PARTITION BY snapshot_id, {_KEY_SQL}) = 1))"""
PUBLISH_SPOKE_FROM_SNAPSHOTS_SQL = PUBLISH_SPOKE_SQL.replace(STATE_SQL, _LISTED_SQL)


def spoke_published_log(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """The audit rows of a spoke publishing run: one per ledger row it published or added."""
    run, _ = _run_publish_spoke(spark, tables_dir, settings)
    logged = spark.read.schema(AUDIT_SCHEMA).parquet(f"{run}/audit_log")
    return logged.where(F.col("packageid") != "ERROR")


SPOKE_PUBLISHED_LOG_SQL = f"""
SELECT {NOW_SQL} AS dt, coalesce(package_id, made_pkg) AS packageid, table_name FROM {_OPEN_SQL}
UNION ALL
SELECT {NOW_SQL}, made_pkg, table_name FROM {_FRESH_SQL}
"""


def spoke_changed_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider update paired with the ledger's resource id and the new link."""
    updates = spoke.provider_updates(load(spark, tables_dir, "provider_versions"))
    return spoke.spoke_changed_links(updates, ledger(spark, tables_dir))


_LAGS_SQL = ", ".join(
    f"lag({c}) OVER w AS p_{c}" for c in ["seq", "deleted", *PROVIDER_VALUE_COLUMNS]
)
_CHANGED_SQL = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in PROVIDER_VALUE_COLUMNS)

PROVIDER_UPDATES_SQL = f"""(SELECT * FROM (
  SELECT *, {_LAGS_SQL} FROM (SELECT DISTINCT {', '.join(PROVIDER_COLUMNS)}, seq, deleted FROM provider_versions)
  WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY seq))
  WHERE NOT deleted AND p_seq IS NOT NULL AND NOT p_deleted AND ({_CHANGED_SQL}))"""

SPOKE_CHANGED_LINKS_SQL = f"""
SELECT s.seq, l.resource_id, s.presigned_url, l.table_name
FROM {PROVIDER_UPDATES_SQL} s JOIN spoke_ledger l ON {_SAME_KEY}
WHERE l.resource_id IS NOT NULL
"""


def shared_resource_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose resource id is also held by another package's row."""
    return reports.shared_resource_ids(ledger(spark, tables_dir))


SHARED_RESOURCE_IDS_SQL = """
SELECT resource_id, package_id, database_name, schema_name, table_name, status FROM spoke_ledger
WHERE resource_id IN (SELECT resource_id FROM spoke_ledger WHERE resource_id IS NOT NULL
                      GROUP BY resource_id HAVING count(DISTINCT package_id) >= 2)
"""


def ledger_provider_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Table keys where the ledger and the provider's current registry disagree."""
    return reports.ledger_provider_drift(ledger(spark, tables_dir), load(spark, tables_dir, "provider_versions"))


LEDGER_PROVIDER_DRIFT_SQL = f"""
WITH st AS (SELECT DISTINCT {_KEY_SQL} FROM {STATE_SQL}),
led AS (SELECT {_KEY_SQL}, bool_or(status = 'PUBLISHED' AND resource_id IS NOT NULL) AS done
        FROM spoke_ledger GROUP BY ALL)
SELECT coalesce(st.database_name, led.database_name) AS database_name,
  coalesce(st.schema_name, led.schema_name) AS schema_name,
  coalesce(st.table_name, led.table_name) AS table_name,
  CASE WHEN led.done IS NULL THEN 'not published' WHEN st.table_name IS NULL THEN 'removed at provider'
       ELSE 'incomplete' END AS drift
FROM st FULL JOIN led ON st.database_name = led.database_name AND st.schema_name = led.schema_name
  AND st.table_name = led.table_name
WHERE led.done IS NULL OR st.table_name IS NULL OR NOT led.done
"""


