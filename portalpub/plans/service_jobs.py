"""Jobs that keep the publishing service going: its daily run, whole databases at once, edited metadata, lost ids.

The daily run keeps its state in one folder: ``runs/<time>`` with the registry that each run left,
``extracts`` with the files, and the logs ``extracts_log``, ``requests`` and ``audit_log``.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions.names import key_unsafe, publishable_row
from portalpub.operators import audit, intake
from portalpub.operators import registry as reg
from portalpub.operators.portal import PACKAGE_PATCH, call_portal
from portalpub.operators.reports import outdated_tables
from portalpub.plans.audit_jobs import REPLY_ID_SQL
from portalpub.plans.common import PACKAGE_NAME_SQL, REQUIRED_NOT_NULL_SQL, UNSAFE_KEY_SQL, latest_sql, load
from portalpub.plans.intake_jobs import INTAKE_SQL
from portalpub.plans.publish_jobs import log_extracts, publish_rows, send_fresh_links
from portalpub.plans.registry_jobs import registry
from portalpub.schemas import EDITABLE_COLUMNS, KEY, PUBLISHED, REGISTRY_COLUMNS
from portalpub.session import new_run_dir
from portalpub.settings import SAMPLE_NOW, SAMPLE_SETTINGS, RunSettings
from portalpub.sources.files import exists, is_complete, open_filesystem, qualified
from portalpub.sources.table_extracts import export_contents, table_contents

# ------------------------------------------------------------ the daily run

SAMPLE_DAYS = [SAMPLE_NOW - timedelta(days=days) for days in (4, 3, 2)]


def run_name(now: datetime) -> str:
    """Name of the run at ``now``; names sort by time."""
    return now.astimezone(timezone.utc).strftime("%Y-%m-%dT%H-%M-%S")


def last_registry(spark: SparkSession, state: str, before: str) -> DataFrame | None:
    """The registry that the latest run named before ``before`` left in ``state``, None without such a run."""
    filesystem, folder = open_filesystem(qualified(spark, f"{state}/runs"))
    runs = [i.base_name for i in filesystem.get_file_info(pafs.FileSelector(folder, allow_not_found=True))]
    done = [r for r in runs if r < before and is_complete(qualified(spark, f"{state}/runs/{r}/registry"))]
    return spark.read.parquet(f"{state}/runs/{max(done)}/registry") if done else None


def _earlier(log: DataFrame, run: str) -> DataFrame:
    return log.where((F.col("run") == "start") | (F.col("run") < run)).drop("run")


def _take_in_requests(spark: SparkSession, tables_dir: str, table: DataFrame, state: str, run: str, now: datetime) -> DataFrame:
    """``table`` plus the rows of accepted requests that no earlier run has decided."""
    requests = load(spark, tables_dir, "publish_requests").where(F.col("submitted_at") <= F.lit(now).cast("timestamp"))
    if exists(qualified(spark, f"{state}/requests")):
        decided = spark.read.schema("request_id bigint, run string").parquet(f"{state}/requests")
        requests = requests.join(_earlier(decided, run), "request_id", "left_anti")
    intake.request_intake(requests, table).write.mode("overwrite").parquet(f"{state}/requests/run={run}")
    decided = spark.read.parquet(f"{state}/requests/run={run}")
    decided.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{state}/runs/{run}/quarantine")
    return table.select(*REGISTRY_COLUMNS).unionByName(intake.normalize_requests(decided.where("accepted")).select(*REGISTRY_COLUMNS))


def run_service(spark: SparkSession, tables_dir: str, state: str, settings: RunSettings) -> DataFrame:
    """One run of the service at ``settings.now``: requests, new packages, changed extracts, all links.

    It goes on from what the run before left in ``state``; the first one starts from the stored
    tables. Returns one row per table exported. Taking up a run again repeats no finished call or
    export, and a finished run only returns its rows.
    """
    now, run = F.lit(settings.now).cast("timestamp"), run_name(settings.now)
    folder = f"{state}/runs/{run}"
    if is_complete(qualified(spark, f"{folder}/exported")):
        return spark.read.parquet(f"{folder}/exported")
    start = f"{state}/extracts_log/run=start"
    if not is_complete(qualified(spark, start)):
        load(spark, tables_dir, "extracts").where(F.col("written_at") <= now).write.mode("overwrite").parquet(start)
    schema = spark.read.parquet(start).schema.add("run", "string")
    log = _earlier(spark.read.schema(schema).parquet(f"{state}/extracts_log"), run)
    contents = load(spark, tables_dir, "source_rows").where(F.col("changed_at") <= now)

    def export(table: DataFrame, work: str) -> DataFrame:
        new = table.where(F.col("resource_id").isNull() & publishable_row()).select(*KEY)
        live = table.where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull() & ~key_unsafe()).select(*KEY).distinct()
        changed = outdated_tables(live, log, contents).select(*KEY)
        return export_contents(spark, new.unionByName(changed), table_contents(contents), f"{state}/extracts", work, settings.max_extract_bytes)

    before = last_registry(spark, state, run)
    table = _take_in_requests(spark, tables_dir, registry(spark, tables_dir) if before is None else before, state, run, settings.now)
    published = publish_rows(spark, table, export, settings, folder, f"{state}/audit_log", f"{run}-publish")
    files = spark.read.parquet(f"{folder}/manifest")
    log_extracts(spark, files, log, settings.now, f"{state}/extracts_log/run={run}", f"{folder}/numbered")
    send_fresh_links(spark, published, settings, f"{folder}/refresh", f"{state}/audit_log", f"{run}-refresh")

    def lacking(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("resource_id").isNull()).groupBy(*KEY).agg(F.count(F.lit(1)).alias(name))

    left = lacking(spark.read.parquet(f"{folder}/registry-0"), "_before").join(lacking(published, "_after"), KEY, "left")
    newly = left.where(F.col("_before") > F.coalesce("_after", F.lit(0))).select(*KEY, F.lit(True).alias("_new"))
    files.where(F.col("error").isNull()).join(newly, KEY, "left").select(
        now.alias("run_at"), *KEY, "rows", F.coalesce("_new", F.lit(False)).alias("newly_published")
    ).write.mode("overwrite").parquet(f"{folder}/exported")
    return spark.read.parquet(f"{folder}/exported")


def run_daily_service(
    spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS, state_dir: str | None = None
) -> DataFrame:
    """Run the service on three days in a row and list what each run exported."""
    state = state_dir or new_run_dir(spark, "service")
    return reduce(DataFrame.unionByName, [run_service(spark, tables_dir, state, replace(settings, now=day)) for day in SAMPLE_DAYS])


_RUNS_SQL = ", ".join(f"(TIMESTAMPTZ '{day:%Y-%m-%d} 00:00:00+00', TIMESTAMPTZ '{day - timedelta(days=1):%Y-%m-%d} 00:00:00+00')" for day in SAMPLE_DAYS)
_FIRST_SQL = f"TIMESTAMPTZ '{SAMPLE_DAYS[0]:%Y-%m-%d} 00:00:00+00'"
_KEY_SQL = ", ".join(KEY)

# A table is due on the day it is published, on the first day if its extract is missing or older
# than its content, and later on each day that follows a change.
RUN_DAILY_SERVICE_SQL = f"""
{INTAKE_SQL},
runs(run_at, prev) AS (VALUES {_RUNS_SQL}),
asked AS (
  SELECT v.request_id, v.pname, min(run_at) AS since
  FROM v JOIN publish_requests q ON q.request_id = v.request_id JOIN runs ON submitted_at <= run_at
  WHERE len(invalid) = 0 AND NOT unsafe AND v.pname NOT IN (SELECT pname FROM reg) GROUP BY v.request_id, v.pname
  QUALIFY row_number() OVER (PARTITION BY v.pname ORDER BY min(run_at), v.request_id) = 1),
fresh AS (
  SELECT {_KEY_SQL}, {_FIRST_SQL} AS since FROM registry WHERE resource_id IS NULL AND NOT ({UNSAFE_KEY_SQL}) AND {REQUIRED_NOT_NULL_SQL}
  UNION SELECT {_KEY_SQL}, since FROM asked JOIN publish_requests USING (request_id)),
live AS (
  SELECT {_KEY_SQL}, {_FIRST_SQL} AS since FROM registry WHERE resource_id IS NOT NULL AND status = 'PUBLISHED' AND NOT ({UNSAFE_KEY_SQL})),
last AS (SELECT {_KEY_SQL}, max(written_at) AS written FROM extracts WHERE error IS NULL AND written_at <= {_FIRST_SQL} GROUP BY ALL),
due AS (
  SELECT since AS run_at, {_KEY_SQL}, true AS new FROM fresh
  UNION ALL
  SELECT {_FIRST_SQL}, {_KEY_SQL}, false FROM live LEFT JOIN last USING ({_KEY_SQL}) WHERE written IS NULL OR EXISTS (
    SELECT 1 FROM source_rows s WHERE s.database_name = live.database_name AND s.schema_name = live.schema_name
      AND s.table_name = live.table_name AND changed_at > written AND changed_at <= {_FIRST_SQL})
  UNION ALL
  SELECT run_at, {_KEY_SQL}, false FROM (SELECT * FROM live UNION SELECT * FROM fresh) JOIN source_rows USING ({_KEY_SQL})
  JOIN runs ON since < run_at AND changed_at > prev AND changed_at <= run_at)
SELECT run_at, {_KEY_SQL},
  (SELECT count(*) FROM source_rows s WHERE s.database_name = d.database_name AND s.schema_name = d.schema_name
    AND s.table_name = d.table_name AND NOT deleted AND changed_at <= run_at) AS rows,
  bool_or(new) AS newly_published
FROM due d GROUP BY run_at, {_KEY_SQL}
"""

# ------------------------------------------------------------ a whole database

SAMPLE_DATABASE = "CITY_OPEN_DATA"
SAMPLE_METADATA = {
    "accesslevel": "public",
    "contact_name": "open data team",
    "contact_email": "open-data@city.example",
    "rights": "Public Use",
    "accrualperiodicity": "R/P1M",
    "tag_string": "open-data",
    "owner_org": "city-open-data",
}


def publish_database(
    spark: SparkSession,
    tables_dir: str,
    settings: RunSettings = SAMPLE_SETTINGS,
    database: str = SAMPLE_DATABASE,
    metadata: dict[str, str] = SAMPLE_METADATA,
    run_dir: str | None = None,
) -> DataFrame:
    """Publish all tables and views of a database that the registry lacks, with metadata that they share.

    Saves filling in a request for each. Returns the registry rows added; the whole registry is
    stored as ``registry`` in ``run_dir``.
    """
    run = run_dir or new_run_dir(spark, "publish_database")
    current = registry(spark, tables_dir)
    new = intake.propose_relations(
        load(spark, tables_dir, "table_listing"), load(spark, tables_dir, "view_listing"), current, database, metadata
    )
    contents = table_contents(load(spark, tables_dir, "source_rows"))

    def export(table: DataFrame, work: str) -> DataFrame:
        return export_contents(spark, table, contents, f"{run}/extracts", work, settings.max_extract_bytes)

    added = publish_rows(spark, new, export, settings, f"{run}/added", f"{run}/audit_log")
    current.unionByName(added).write.mode("overwrite").parquet(f"{run}/registry")
    return added


_METADATA_SQL = ", ".join(f"'{value}' AS {column}" for column, value in SAMPLE_METADATA.items())

PUBLISH_DATABASE_SQL = f"""
SELECT 'pkg-' || md5(pname) AS package_id, lower(coalesce(nullif(comment, ''), table_name)) AS notes, {_METADATA_SQL},
  {_KEY_SQL}, 'PUBLISHED' AS status, 'res-' || md5('pkg-' || md5(pname)) AS resource_id
FROM (
  SELECT *, {PACKAGE_NAME_SQL} AS pname FROM (
    SELECT database_name, schema_name, name AS table_name, comment, 0 AS is_view FROM table_listing
    UNION ALL SELECT database_name, schema_name, name, comment, 1 FROM view_listing)
  WHERE database_name = '{SAMPLE_DATABASE}' AND NOT ({UNSAFE_KEY_SQL})
  QUALIFY row_number() OVER (PARTITION BY pname ORDER BY schema_name, table_name, is_view, comment NULLS FIRST) = 1)
WHERE NOT EXISTS (SELECT 1 FROM registry r WHERE lower(r.database_name || '_' || r.schema_name || '_' || r.table_name) = pname)
"""

# ------------------------------------------------------------ repairs at the portal


def restore_portal_ids(
    spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS, state_dir: str | None = None
) -> DataFrame:
    """Rebuild the registry's ids and statuses from the portal's replies, so that the next run creates nothing twice.

    The result is stored in the service's state as the registry from which its next run goes on.
    """
    path = f"{state_dir or new_run_dir(spark, 'restore')}/runs/{run_name(settings.now)}/registry"
    reg.restore_portal_ids(registry(spark, tables_dir), load(spark, tables_dir, "portal_replies")).write.parquet(path)
    return spark.read.parquet(path)


_OTHER_COLUMNS_SQL = ", ".join(c for c in REGISTRY_COLUMNS if c not in ("package_id", "status", "resource_id"))


def _created_sql(action: str) -> str:
    return (
        f"(SELECT target, arg_max(id, (sent_at, reply_id)) AS id FROM (SELECT *, {REPLY_ID_SQL} AS id FROM portal_replies) "
        f"WHERE action = '{action}' AND id IS NOT NULL GROUP BY target)"
    )


RESTORE_PORTAL_IDS_SQL = f"""
SELECT p.id AS package_id, {_OTHER_COLUMNS_SQL},
  CASE WHEN r.id IS NULL THEN 'PENDING' ELSE 'PUBLISHED' END AS status, r.id AS resource_id
FROM registry LEFT JOIN {_created_sql('package_create')} p ON p.target = {PACKAGE_NAME_SQL}
LEFT JOIN {_created_sql('resource_create')} r ON r.target = p.id
"""


def update_package_metadata(
    spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS, state_dir: str | None = None
) -> DataFrame:
    """Send the portal the metadata of published tables that was edited since it was last sent.

    What was sent is kept in ``state_dir``, so a later run sends only newer edits, and also takes
    back an edit that was undone in the meantime. A failed call is logged and made again by the next run.
    """
    state, run = state_dir or new_run_dir(spark, "metadata"), run_name(settings.now)
    sent = spark.read.parquet(f"{state}/sent") if exists(qualified(spark, f"{state}/sent")) else None
    edited = reg.edited_packages(load(spark, tables_dir, "registry_versions"), sent)
    done = call_portal(spark, edited, PACKAGE_PATCH, settings.transport, f"{state}/replies/{run}", partitions=settings.call_partitions)
    audit.append_audit(audit.error_rows(done.where(F.col("id").isNull()), settings.now), f"{state}/audit_log", run)
    now = F.lit(settings.now).cast("timestamp").alias("sent_at")
    done.where(F.col("id").isNotNull()).select("package_id", *KEY, *EDITABLE_COLUMNS, now).write.mode("overwrite").parquet(f"{state}/sent/run={run}")
    return done.select("package_id", *KEY, "changed", "body")


_CHANGED_SQL = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM o.{c} THEN '{c}' END" for c in EDITABLE_COLUMNS)

UPDATE_PACKAGE_METADATA_SQL = f"""
SELECT package_id, {_KEY_SQL}, changed,
  json_object('id', package_id, 'name', {PACKAGE_NAME_SQL}, 'notes', notes, 'accessLevel', accesslevel,
    'contact_name', contact_name, 'contact_email', contact_email, 'rights', rights,
    'accrualPeriodicity', accrualperiodicity, 'tag_string', tag_string, 'owner_org', owner_org) AS body
FROM (
  SELECT n.*, list_filter([{_CHANGED_SQL}], lambda c: c IS NOT NULL) AS changed
  FROM {latest_sql('registry_versions', _KEY_SQL)} n
  JOIN (SELECT * FROM registry_versions WHERE NOT deleted QUALIFY row_number() OVER (PARTITION BY package_id, {_KEY_SQL} ORDER BY seq) = 1) o
    ON o.package_id = n.package_id AND o.database_name = n.database_name AND o.schema_name = n.schema_name AND o.table_name = n.table_name
  WHERE NOT n.deleted AND n.package_id <> '')
WHERE len(changed) > 0
"""
