"""Batch jobs deriving change rows and states from provider snapshots and version logs."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from portalpub.operators import changes, reports
from portalpub.plans.common import EXPIRES_EPOCH, change_rows_sql, latest_sql, load
from portalpub.schemas import KEY, PROVIDER_COLUMNS, PROVIDER_VALUE_COLUMNS, RESOURCE_COLUMNS
from portalpub.settings import SAMPLE_NOW

# The cut the sample change reports compare against.
SAMPLE_CUT = datetime(2024, 1, 16, tzinfo=timezone.utc)
CUT_SQL = "TIMESTAMPTZ '2024-01-16 00:00:00+00'"

RESOURCE_VALUES = ["presigned_url", "table_name"]
_PROVIDER_COLS_SQL = ", ".join(PROVIDER_COLUMNS)
_KEY_SQL = ", ".join(KEY)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "provider_snapshots")


def resource_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "resource_versions")


def provider_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "provider_versions")


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes between the older and newer provider snapshot."""
    return changes.snapshot_changes(snapshots(spark, tables_dir), KEY, PROVIDER_VALUE_COLUMNS)


_SNAP_SIDES_SQL = f"""
WITH d AS (SELECT DISTINCT snapshot_id, {_PROVIDER_COLS_SQL} FROM provider_snapshots),
bad AS (SELECT DISTINCT {_KEY_SQL} FROM d GROUP BY snapshot_id, {_KEY_SQL} HAVING count(*) > 1),
clean AS (SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM bad b WHERE b.database_name = d.database_name AND b.schema_name = d.schema_name
    AND b.table_name = d.table_name)),
old_rows AS (SELECT {_PROVIDER_COLS_SQL} FROM clean WHERE snapshot_id = 1),
new_rows AS (SELECT {_PROVIDER_COLS_SQL} FROM clean WHERE snapshot_id = 2),
changed AS ({change_rows_sql('old_rows', 'new_rows', KEY, PROVIDER_VALUE_COLUMNS)})
"""

SNAPSHOT_CHANGES_SQL = _SNAP_SIDES_SQL + "SELECT * FROM changed"


def changes_inserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys new in the newer snapshot."""
    return changes.changes_inserted(snapshot_changes(spark, tables_dir))


CHANGES_INSERTED_SQL = _SNAP_SIDES_SQL + "SELECT * FROM changed WHERE NOT _is_update AND _action <> 'DELETE'"


def changes_updated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New images of keys whose values changed between the snapshots."""
    return changes.changes_updated(snapshot_changes(spark, tables_dir))


CHANGES_UPDATED_SQL = _SNAP_SIDES_SQL + "SELECT * FROM changed WHERE _is_update AND _action = 'INSERT'"


def changes_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New rows and new images of changed rows."""
    return changes.changes_upserted(snapshot_changes(spark, tables_dir))


CHANGES_UPSERTED_SQL = _SNAP_SIDES_SQL + "SELECT * FROM changed WHERE _action = 'INSERT'"


def snapshot_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys listed twice with different values within one snapshot."""
    return reports.snapshot_duplicate_keys(snapshots(spark, tables_dir), PROVIDER_COLUMNS)


SNAPSHOT_DUPLICATE_KEYS_SQL = f"""
WITH t AS (SELECT snapshot_id, {_KEY_SQL}, count(*) AS rows FROM provider_snapshots GROUP BY ALL),
d AS (SELECT snapshot_id, {_KEY_SQL}, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM provider_snapshots) GROUP BY ALL)
SELECT t.snapshot_id, t.database_name, t.schema_name, t.table_name, t.rows, d.distinct_rows
FROM t JOIN d USING (snapshot_id, {_KEY_SQL}) WHERE d.distinct_rows >= 2
"""


def state_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider resources as they stood at the sample cut."""
    return changes.state_at(resource_log(spark, tables_dir), ["resource_id"], RESOURCE_VALUES, SAMPLE_CUT)


_RES_OLD_SQL = f"(SELECT * FROM {latest_sql('resource_versions', 'resource_id', f'written_at < {CUT_SQL}')} WHERE NOT deleted)"
_RES_NEW_SQL = f"(SELECT * FROM {latest_sql('resource_versions', 'resource_id')} WHERE NOT deleted)"

STATE_BEFORE_SQL = f"SELECT resource_id, presigned_url, table_name, seq FROM {_RES_OLD_SQL}"


def net_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per resource between the sample cut and now."""
    return changes.net_changes(resource_log(spark, tables_dir), ["resource_id"], RESOURCE_VALUES, SAMPLE_CUT)


NET_CHANGES_SQL = change_rows_sql(_RES_OLD_SQL, _RES_NEW_SQL, ["resource_id"], RESOURCE_VALUES)


def version_log_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The resource version log with replayed writes removed."""
    return changes.dedup_writes(resource_log(spark, tables_dir)).select(*RESOURCE_COLUMNS, "seq", "deleted", "written_at")


VERSION_LOG_DEDUP_SQL = "SELECT DISTINCT resource_id, presigned_url, table_name, seq, deleted, written_at FROM resource_versions"


def late_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resource writes whose source time lies behind an earlier-committed write."""
    return changes.late_writes(resource_log(spark, tables_dir), ["resource_id"])


LATE_WRITES_SQL = """
WITH w AS (SELECT DISTINCT resource_id, seq, written_at FROM resource_versions),
l AS (SELECT *, max(written_at) OVER (PARTITION BY resource_id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_at FROM w)
SELECT resource_id, seq, written_at, (epoch_us(lead_at) - epoch_us(written_at)) / 1e6 AS behind_seconds
FROM l WHERE lead_at > written_at
"""


def provider_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider registry's current content, from its change log."""
    return changes.current_state(provider_log(spark, tables_dir), KEY, PROVIDER_VALUE_COLUMNS)


_PROV_NEW_SQL = f"(SELECT * FROM {latest_sql('provider_versions', _KEY_SQL)} WHERE NOT deleted)"
_PROV_OLD_SQL = f"(SELECT * FROM {latest_sql('provider_versions', _KEY_SQL, f'written_at < {CUT_SQL}')} WHERE NOT deleted)"

PROVIDER_CURRENT_STATE_SQL = f"SELECT {_PROVIDER_COLS_SQL}, seq FROM {_PROV_NEW_SQL}"


def provider_changes_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net changes of the provider registry between the sample cut and now."""
    return changes.net_changes(provider_log(spark, tables_dir), KEY, PROVIDER_VALUE_COLUMNS, SAMPLE_CUT)


PROVIDER_CHANGES_BETWEEN_SQL = change_rows_sql(_PROV_OLD_SQL, _PROV_NEW_SQL, KEY, PROVIDER_VALUE_COLUMNS)


def approx_heavy_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resources holding at least 1% of the version log's rows."""
    return reports.heavy_keys(resource_log(spark, tables_dir), "resource_id", 0.01)


def approx_link_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of live provider links' age."""
    return reports.link_age_quantiles(resource_log(spark, tables_dir), SAMPLE_NOW)


def expired_provider_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live provider resources whose current link has already expired."""
    return reports.expired_provider_links(resource_log(spark, tables_dir), SAMPLE_NOW)


_NOW_EPOCH = EXPIRES_EPOCH - 604800

EXPIRED_PROVIDER_LINKS_SQL = f"""
SELECT resource_id, table_name, to_timestamp(expires) AS expires_at, seq FROM (
  SELECT *, CASE WHEN regexp_matches(e, '^[0-9]+$') THEN CAST(e AS BIGINT) END AS expires
  FROM (SELECT *, regexp_extract(presigned_url, '[?&]expires=([^&#]*)', 1) AS e FROM {_RES_NEW_SQL}))
WHERE expires <= {_NOW_EPOCH}
"""


def provider_key_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn of each provider table key: writes, deletes, re-adds and link changes."""
    return reports.key_history(provider_log(spark, tables_dir), KEY, PROVIDER_VALUE_COLUMNS)


PROVIDER_KEY_HISTORY_SQL = f"""
SELECT {_KEY_SQL}, count(*) AS writes, count(*) FILTER (WHERE deleted) AS deletes,
  count(*) FILTER (WHERE NOT deleted AND p_seq IS NOT NULL AND p_deleted) AS re_adds,
  count(*) FILTER (WHERE NOT deleted AND p_seq IS NOT NULL AND NOT p_deleted
                   AND presigned_url IS DISTINCT FROM p_url) AS link_changes,
  min(written_at) AS first_written_at, max(written_at) AS last_written_at,
  NOT arg_max(deleted, seq) AS present
FROM (
  SELECT *, lag(seq) OVER w AS p_seq, lag(deleted) OVER w AS p_deleted, lag(presigned_url) OVER w AS p_url
  FROM (SELECT DISTINCT * FROM provider_versions)
  WINDOW w AS (PARTITION BY {_KEY_SQL} ORDER BY seq))
GROUP BY ALL
"""
