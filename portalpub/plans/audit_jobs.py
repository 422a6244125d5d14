"""Batch jobs over the audit log and the raw portal replies."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from portalpub.functions import json_fields
from portalpub.operators import audit, reports
from portalpub.plans.common import NOW_SQL, PACKAGE_NAME_SQL, load
from portalpub.plans.registry_jobs import registry
from portalpub.schemas import AUDIT_SCHEMA, LINK_TTL_SECONDS, SCHEDULED_REFRESH
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_NOW

# The month whose daily refresh runs the sample gap report checks.
SAMPLE_FIRST_DAY = date(2024, 1, 1)
SAMPLE_LAST_DAY = date(2024, 1, 31)

DAY_SQL = "CAST(timezone('UTC', dt) AS DATE)"

# The string at result.id of a reply body, NULL unless the body is a JSON
# object whose result is an object with a string id.
REPLY_ID_SQL = """CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT'
  AND json_type(body, '$.result') = 'OBJECT' AND json_type(body, '$.result.id') = 'VARCHAR'
  THEN json_extract_string(body, '$.result.id') END END"""


def audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "audit_log")


def replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "portal_replies")


def response_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The created or updated object's id from each raw portal reply."""
    return json_fields.response_ids(replies(spark, tables_dir))


RESPONSE_IDS_SQL = f"SELECT reply_id, action, {REPLY_ID_SQL} AS id FROM portal_replies"


def error_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An audit ERROR row with a JSON error record for every failed reply."""
    return json_fields.error_records(replies(spark, tables_dir), SAMPLE_NOW)


ERROR_RECORDS_SQL = f"""
SELECT reply_id, {NOW_SQL} AS dt, 'ERROR' AS packageid,
  json_object('Error type', 'Other error', 'SQLCODE', http_status, 'SQLERRM', body, 'SQLSTATE', NULL) AS table_name
FROM portal_replies WHERE ({REPLY_ID_SQL}) IS NULL
"""


def portal_call_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal calls per action and day with successes, failures and timeouts."""
    return reports.portal_call_outcomes(replies(spark, tables_dir))


PORTAL_CALL_OUTCOMES_SQL = f"""
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, action, count(*) AS calls,
  count(*) FILTER (WHERE ({REPLY_ID_SQL}) IS NOT NULL) AS succeeded,
  count(*) - count(*) FILTER (WHERE ({REPLY_ID_SQL}) IS NOT NULL) AS failed,
  count(*) FILTER (WHERE http_status IS NULL) AS timeouts
FROM portal_replies GROUP BY ALL
"""


def reply_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that received different ids in successful replies."""
    return reports.reply_id_conflicts(replies(spark, tables_dir))


REPLY_ID_CONFLICTS_SQL = f"""
SELECT action, target, list_sort(list(DISTINCT id)) AS ids FROM (
  SELECT action, target, {REPLY_ID_SQL} AS id FROM portal_replies) WHERE id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT id) >= 2
"""


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal targets whose most recent call failed, with attempt counts."""
    return reports.retry_queue(replies(spark, tables_dir))


RETRY_QUEUE_SQL = f"""
SELECT action, target, attempts, http_status AS last_status, sent_at AS last_sent_at FROM (
  SELECT *, count(*) OVER (PARTITION BY action, target) AS attempts, {REPLY_ID_SQL} AS id
  FROM portal_replies
  QUALIFY row_number() OVER (PARTITION BY action, target ORDER BY sent_at DESC, reply_id DESC) = 1)
WHERE id IS NULL
"""


def refresh_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link refreshes per day, distinct resources refreshed and refreshes without an id."""
    return audit.refresh_counts_daily(audit_log(spark, tables_dir))


REFRESH_COUNTS_DAILY_SQL = f"""
SELECT {DAY_SQL} AS day, count(*) AS refreshes, count(DISTINCT packageid) AS resources,
  count(*) FILTER (WHERE packageid IS NULL) AS missing_ids
FROM audit_log WHERE starts_with(table_name, 'REFRESH: ') GROUP BY ALL
"""


def refresh_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many of the currently published resources had their link refreshed."""
    return audit.refresh_coverage_daily(audit_log(spark, tables_dir), registry(spark, tables_dir))


REFRESH_COVERAGE_DAILY_SQL = f"""
WITH p AS (SELECT DISTINCT resource_id FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL),
r AS (SELECT {DAY_SQL} AS day, count(DISTINCT packageid) AS refreshed FROM audit_log
      WHERE starts_with(table_name, 'REFRESH: ') AND packageid IN (SELECT resource_id FROM p) GROUP BY ALL)
SELECT day, refreshed, (SELECT count(*) FROM p) AS published,
  CAST(refreshed AS DOUBLE) / (SELECT count(*) FROM p) AS share
FROM r
"""


def approx_refreshed_resources_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sketch-based estimate of distinct resources refreshed per day."""
    return audit.approx_refreshed_resources_daily(audit_log(spark, tables_dir))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged failures by day, error code and state."""
    return audit.error_summary(audit_log(spark, tables_dir))


ERROR_SUMMARY_SQL = f"""
SELECT {DAY_SQL} AS day,
  CASE WHEN obj THEN TRY_CAST(json_extract(table_name, '$.SQLCODE') AS BIGINT) END AS sqlcode,
  CASE WHEN obj THEN json_extract_string(table_name, '$.SQLSTATE') END AS sqlstate,
  count(*) AS rows
FROM (SELECT *, coalesce(json_valid(table_name) AND json_type(table_name) = 'OBJECT', false) AS obj
      FROM audit_log WHERE packageid = 'ERROR')
GROUP BY ALL
"""


def refresh_run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """January 2024 days on which the daily link refresh did not complete."""
    return audit.refresh_run_gaps(spark, audit_log(spark, tables_dir), SAMPLE_FIRST_DAY, SAMPLE_LAST_DAY, SCHEDULED_REFRESH)


REFRESH_RUN_GAPS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2024-02-01', INTERVAL 1 DAY) t(d)),
a AS (SELECT {DAY_SQL} AS day, * FROM audit_log)
SELECT day,
  (SELECT count(*) FROM a WHERE a.day = days.day AND packageid = 'ERROR') AS errors,
  (SELECT count(*) FROM a WHERE a.day = days.day AND starts_with(table_name, 'REFRESH: ')) AS refreshes
FROM days
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.day = days.day AND packageid = 'SCHEDULED REFRESH' AND table_name = 'COMPLETE')
"""


def expired_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published resources whose last signed link has expired by now."""
    return reports.expired_links(registry(spark, tables_dir), audit_log(spark, tables_dir), SAMPLE_NOW, LINK_TTL_SECONDS)


EXPIRED_LINKS_SQL = f"""
WITH p AS (SELECT resource_id, package_id FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL),
r AS (SELECT packageid, max(dt) AS last_refresh FROM audit_log WHERE starts_with(table_name, 'REFRESH: ') GROUP BY packageid),
a AS (SELECT packageid, max(dt) AS last_any FROM audit_log GROUP BY packageid),
per AS (
  SELECT p.resource_id, min(p.package_id) AS package_id,
    coalesce(max(r.last_refresh), max(a.last_any)) AS last_signed_at
  FROM p LEFT JOIN r ON r.packageid = p.resource_id LEFT JOIN a ON a.packageid = p.package_id
  GROUP BY p.resource_id)
SELECT resource_id, package_id, last_signed_at FROM per
WHERE last_signed_at IS NULL OR last_signed_at <= {NOW_SQL} - INTERVAL 604800 SECOND
"""


# How far ahead the sample expiry report looks, in seconds (two days).
SAMPLE_EXPIRY_HORIZON = 172800


def expiring_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published resources whose link expires within the next two days."""
    return reports.expiring_links(
        registry(spark, tables_dir), audit_log(spark, tables_dir), SAMPLE_NOW, LINK_TTL_SECONDS, SAMPLE_EXPIRY_HORIZON
    )


EXPIRING_LINKS_SQL = f"""
WITH p AS (SELECT resource_id, package_id FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL),
r AS (SELECT packageid, max(dt) AS last_refresh FROM audit_log WHERE starts_with(table_name, 'REFRESH: ') GROUP BY packageid),
a AS (SELECT packageid, max(dt) AS last_any FROM audit_log GROUP BY packageid),
per AS (
  SELECT p.resource_id, min(p.package_id) AS package_id,
    coalesce(max(r.last_refresh), max(a.last_any)) AS last_signed_at
  FROM p LEFT JOIN r ON r.packageid = p.resource_id LEFT JOIN a ON a.packageid = p.package_id
  GROUP BY p.resource_id)
SELECT resource_id, package_id, last_signed_at, last_signed_at + INTERVAL 604800 SECOND AS expires_at FROM per
WHERE last_signed_at + INTERVAL 604800 SECOND > {NOW_SQL}
  AND last_signed_at + INTERVAL 604800 SECOND <= {NOW_SQL} + INTERVAL 172800 SECOND
"""


def audit_log_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a published row for every published package the log does not record yet.

    Only the new rows are written, in append mode, to the log folder of a
    fresh run; earlier rows are never rewritten. Returns the rows appended.
    """
    log = audit_log(spark, tables_dir)
    new_rows = audit.missing_published_rows(registry(spark, tables_dir), log, SAMPLE_NOW)
    run = new_run_dir(spark, "audit_log_append")
    audit.append_audit(new_rows, f"{run}/audit_log")
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{run}/audit_log")


AUDIT_LOG_APPEND_SQL = f"""
SELECT {NOW_SQL} AS dt, package_id AS packageid, min(table_name) AS table_name FROM registry r
WHERE package_id IS NOT NULL
  AND package_id IN (SELECT package_id FROM registry WHERE status = 'PUBLISHED' AND package_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM audit_log a WHERE a.packageid = r.package_id)
GROUP BY package_id
"""


def audit_log_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the audit log partitioned by day and read it back."""
    run = new_run_dir(spark, "audit_log_partition")
    audit.write_audit_partitioned(audit_log(spark, tables_dir), f"{run}/audit_log", mode="overwrite")
    return audit.read_audit_partitioned(spark, f"{run}/audit_log")


AUDIT_LOG_PARTITION_SQL = f"SELECT dt, packageid, table_name, {DAY_SQL} AS day FROM audit_log"


def flatten_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label of each service request's JSON label list."""
    df = load(spark, tables_dir, "service_requests")
    return json_fields.flatten_json_array(df, "labels_json", "case_id", "label")


FLATTEN_JSON_ARRAY_SQL = """
SELECT case_id, CAST(p AS INTEGER) AS pos, arr[p + 1] AS label FROM (
  SELECT case_id, arr, unnest(range(len(arr))) AS p FROM (
    SELECT case_id, from_json(labels_json, '["VARCHAR"]') AS arr FROM service_requests
    WHERE labels_json IS NOT NULL))
"""


def orphaned_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portal packages that neither the registry nor the ledger holds any more, to be taken down."""
    return reports.orphaned_packages(
        replies(spark, tables_dir), load(spark, tables_dir, "registry_versions"), registry(spark, tables_dir),
        load(spark, tables_dir, "spoke_ledger"),
    )


ORPHANED_PACKAGES_SQL = f"""
WITH known AS (SELECT {REPLY_ID_SQL} AS package_id, target AS name FROM portal_replies WHERE action = 'package_create'
               UNION SELECT package_id, {PACKAGE_NAME_SQL} FROM registry_versions),
tracked AS (SELECT package_id FROM registry UNION SELECT package_id FROM spoke_ledger)
SELECT package_id, coalesce(list_sort(list(name) FILTER (name IS NOT NULL)), []) AS names
FROM known WHERE package_id <> '' AND NOT EXISTS (SELECT 1 FROM tracked t WHERE t.package_id = known.package_id)
GROUP BY package_id
"""
