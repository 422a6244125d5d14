"""End-to-end publishing jobs: exports, the daily link refresh, retries and batch publish."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portalpub.functions import links, names
from portalpub.functions.json_fields import package_body, resource_body
from portalpub.operators import audit, intake, publishing
from portalpub.operators import registry as reg
from portalpub.operators.joins import left_join_present
from portalpub.operators.numbering import number_rows
from portalpub.operators.portal import PACKAGE_CREATE, RESOURCE_CREATE, call_portal
from portalpub.operators.reports import outdated_tables
from portalpub.plans.common import (
    NOW_SQL,
    PACKAGE_NAME_SQL,
    REQUIRED_NOT_NULL_SQL,
    UNSAFE_KEY_SQL,
    load,
)
from portalpub.plans.intake_jobs import INTAKE_SQL, NORMALIZED_SQL
from portalpub.plans.registry_jobs import REGISTRY_COLS_SQL, registry
from portalpub.schemas import AUDIT_SCHEMA, KEY, PENDING, PUBLISHED, REGISTRY_COLUMNS, REQUIRED_COLUMNS, SCHEDULED_REFRESH
from portalpub.session import new_run_dir
from portalpub.settings import FLAKY_SAMPLE_SETTINGS, SAMPLE_SETTINGS, RunSettings
from portalpub.sources import csv_export
from portalpub.sources.catalog import catalog_inventory
from portalpub.sources.table_extracts import WRITE_FAILED, export_contents, table_contents

# The table the sample exports write: a source table registered for publication.
SAMPLE_SOURCE = "service_requests"


# ----------------------------------------------------------------- exports


def export_csv(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Export the sample source table as one CSV file and return its manifest row."""
    run = new_run_dir(spark, "export_csv")
    df = load(spark, tables_dir, SAMPLE_SOURCE)
    return csv_export.export_csv(spark, df, f"{run}/{SAMPLE_SOURCE}.csv", settings.max_extract_bytes)


def export_csv_parts(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Export the sample source table as parallel part files (one manifest row per
    part); when their total fits the cap, they are also joined into one file."""
    run = new_run_dir(spark, "export_csv_parts")
    df = load(spark, tables_dir, SAMPLE_SOURCE)
    folder = f"{run}/{SAMPLE_SOURCE}"
    manifest = csv_export.export_csv_parts(spark, df, folder, settings.max_extract_bytes)
    manifest.write.parquet(f"{run}/parts_manifest")
    manifest = spark.read.parquet(f"{run}/parts_manifest")
    rows = manifest.agg(F.sum("rows")).first()[0]
    csv_export.join_parts(spark, folder, f"{run}/{SAMPLE_SOURCE}.csv", rows, settings.max_extract_bytes).write.parquet(
        f"{run}/joined_manifest"
    )
    return manifest


def export_round_trip(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Export the sample source table and read the file back with the same options."""
    run = new_run_dir(spark, "export_round_trip")
    df = load(spark, tables_dir, SAMPLE_SOURCE)
    target = f"{run}/{SAMPLE_SOURCE}.csv"
    csv_export.export_csv(spark, df, target, settings.max_extract_bytes)
    return csv_export.read_csv_extract(spark, target, df.schema)


# What reading an extract back gives: the table's values, nested photo_urls as
# JSON text, and a text equal to the NULL marker read as NULL.
EXPORT_ROUND_TRIP_SQL = """
SELECT case_id, opened_at, closed_at, category,
  CASE WHEN description = '\\N' THEN NULL ELSE description END AS description,
  street_address, ward, latitude, longitude, fee, labels_json,
  CAST(to_json(photo_urls) AS VARCHAR) AS photo_urls, status
FROM service_requests
"""


EXPORTS_AT_ONCE = 4


def export_tables(
    spark: SparkSession,
    keys: DataFrame,
    resolved: DataFrame,
    load_source: Callable[[str], DataFrame],
    extract_root: str,
    run_dir: str,
    max_bytes: int,
    partitions: int,
) -> DataFrame:
    """Export each table key once to ``<extract_root>/<db>/<schema>/<table>.csv``.

    ``resolved`` maps table keys to source names and ``load_source`` loads a
    source. Each distinct source is exported once; its file is then copied to
    every key that resolves to it, in parallel. Only source names reach the
    driver. Returns one row per key: path (NULL on error), rows, error
    (``unsafe name``, ``not found`` or the export's error).
    """
    classified = (
        keys.select(*KEY).distinct()
        .join(resolved.select(*KEY, "source").dropDuplicates(KEY), on=KEY, how="left")
        .withColumn(
            "error",
            F.when(names.key_unsafe(), F.lit("unsafe name")).when(F.col("source").isNull(), F.lit("not found")),
        )
    )
    classified.write.mode("overwrite").parquet(f"{run_dir}/classified")
    classified = spark.read.parquet(f"{run_dir}/classified")
    sources = [r["source"] for r in classified.where(F.col("error").isNull()).select("source").distinct().collect()]

    def export(numbered: tuple[int, str]) -> tuple:
        number, name = numbered
        try:
            done = csv_export.export_csv(spark, load_source(name), f"{run_dir}/sources/{number}.csv", max_bytes).first()
            return name, done["path"], done["rows"], done["error"]
        except Exception:  # one source that can't be written doesn't keep the others back
            return name, None, None, WRITE_FAILED

    # A few exports run at once, so that small ones don't wait for each other.
    with ThreadPoolExecutor(EXPORTS_AT_ONCE) as pool:
        exported = list(pool.map(export, enumerate(sorted(sources))))
    manifests = spark.createDataFrame(exported, "source string, _file string, rows bigint, _export_error string")
    failed = classified.where(F.col("error").isNotNull()).select(
        *KEY, F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("rows"), "error"
    )
    if not exported:
        return failed
    root = extract_root.rstrip("/")
    target = F.concat_ws("/", F.lit(root), "database_name", "schema_name", F.concat(F.col("table_name"), F.lit(".csv")))
    todo = classified.where(F.col("error").isNull()).drop("error").join(manifests, on="source", how="inner")
    copies = todo.where(F.col("_export_error").isNull()).select(
        *KEY, "rows", F.col("_file").alias("source"), target.alias("target")
    )
    copied = csv_export.copy_files(copies, partitions).select(
        *KEY, F.col("target").alias("path"), "rows", F.lit(None).cast("string").alias("error")
    )
    too_big = todo.where(F.col("_export_error").isNotNull()).select(
        *KEY, F.lit(None).cast("string").alias("path"), F.lit(None).cast("bigint").alias("rows"),
        F.col("_export_error").alias("error"),
    )
    return copied.unionByName(too_big).unionByName(failed)


def _sample_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in the catalog, each resolved to the sample source table."""
    inventory = catalog_inventory(load(spark, tables_dir, "table_listing"), load(spark, tables_dir, "view_listing"))
    return inventory.select(
        "database_name", "schema_name", F.col("name").alias("table_name"), F.lit(SAMPLE_SOURCE).alias("source")
    )


def _export_pending(spark: SparkSession, tables_dir: str, table: DataFrame, run: str, settings: RunSettings) -> DataFrame:
    keys = table.where((F.col("status") == PENDING) & F.col("resource_id").isNull())
    result = export_tables(
        spark, keys, _sample_resolution(spark, tables_dir), lambda name: load(spark, tables_dir, name),
        f"{run}/extracts", run, settings.max_extract_bytes, settings.call_partitions or spark.sparkContext.defaultParallelism,
    )
    result.write.mode("overwrite").parquet(f"{run}/export_manifest")
    return spark.read.parquet(f"{run}/export_manifest")


def export_changed_tables(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """Export every table awaiting publication once, to a path per table key."""
    run = new_run_dir(spark, "export_changed_tables")
    return _export_pending(spark, tables_dir, registry(spark, tables_dir), run, settings)


# ------------------------------------------------------------ link refresh


def send_fresh_links(
    spark: SparkSession, table: DataFrame, settings: RunSettings, run: str, log_path: str, log_run: str | None = None
) -> DataFrame:
    """Send a fresh link for every published row of the registry ``table`` and log the run at ``log_path``.

    Returns one row per call: the table key, ``resource_id``, ``url`` and the call's outcome.
    """
    rows = table.where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull()).select(
        "resource_id", *KEY,
        links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl).alias("url"),
    )
    done = publishing.update_resources(spark, rows, settings.transport, f"{run}/replies", settings.call_partitions)
    log_rows = (
        audit.refresh_rows(done.where(F.col("id").isNotNull()), settings.now)
        .unionByName(audit.error_rows(done.where(F.col("id").isNull()), settings.now))
        .unionByName(audit.completion_row(spark, SCHEDULED_REFRESH, settings.now))
    )
    audit.append_audit(log_rows, log_path, log_run)
    return done


def refresh_links(spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS) -> DataFrame:
    """The daily renewal: a fresh seven-day link for every published row, sent to
    the portal, with one log row per refresh (or failure) and one completion row."""
    run = new_run_dir(spark, "refresh_links")
    send_fresh_links(spark, registry(spark, tables_dir), settings, run, f"{run}/audit_log")
    return spark.read.schema(AUDIT_SCHEMA).parquet(f"{run}/audit_log")


REFRESH_LINKS_SQL = f"""
SELECT {NOW_SQL} AS dt, resource_id AS packageid, 'REFRESH: ' || table_name AS table_name
FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL
UNION ALL
SELECT {NOW_SQL}, 'SCHEDULED REFRESH', 'COMPLETE'
"""


# ------------------------------------------------------------ retries


def _work_rows(table: DataFrame) -> DataFrame:
    return reg.publishable(reg.needs_package(table), names.key_unsafe())


def publish_with_retries(
    spark: SparkSession, tables_dir: str, settings: RunSettings = FLAKY_SAMPLE_SETTINGS, rounds: int = 3
) -> DataFrame:
    """Create packages and resources against a flaky portal, retrying in later rounds.

    Each round calls only for what still lacks an id, numbering attempts per
    target; every round's state is written before the next one starts. A
    failed attempt adds an ERROR row to the log, and the registry after the
    last round is written with all ids.
    """
    transport = settings.transport
    run = new_run_dir(spark, "publish_with_retries")
    table = registry(spark, tables_dir)
    work = _work_rows(table).withColumn("package_name", names.package_name())
    link = links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl)
    state = work.groupBy("package_name").agg(
        F.min(package_body()).alias("package_body"),
        F.min(F.struct(F.lower("table_name").alias("resource_name"), F.col("notes"), link.alias("url"))).alias("_res"),
    ).select(
        "package_name", "package_body", "_res",
        F.lit(None).cast("string").alias("package_id"), F.lit(0).alias("package_attempts"),
        F.lit(None).cast("string").alias("resource_id"), F.lit(0).alias("resource_attempts"),
    )
    state.write.mode("overwrite").parquet(f"{run}/round=0")
    state = spark.read.parquet(f"{run}/round=0")
    errors = None
    for r in range(1, rounds + 1):
        need = state.where(F.col("package_id").isNull()).select(
            "package_name", F.col("package_body").alias("body"), (F.col("package_attempts") + 1).alias("attempt")
        )
        made = call_portal(spark, need, PACKAGE_CREATE, transport, f"{run}/packages-{r}", attempt_col="attempt",
                           partitions=settings.call_partitions)
        got = made.select("package_name", F.col("id").alias("_pkg"), F.lit(True).alias("_tried_pkg"))
        state = state.join(got, on="package_name", how="left").select(
            "package_name", "package_body", "_res",
            F.coalesce("package_id", "_pkg").alias("package_id"),
            (F.col("package_attempts") + F.when(F.col("_tried_pkg"), 1).otherwise(0)).alias("package_attempts"),
            "resource_id", "resource_attempts",
        )
        need_res = state.where(F.col("package_id").isNotNull() & F.col("resource_id").isNull()).select(
            "package_name",
            resource_body(F.col("package_id"), F.col("_res.resource_name"), F.col("_res.notes"), F.col("_res.url")).alias("body"),
            (F.col("resource_attempts") + 1).alias("attempt"),
        )
        res = call_portal(spark, need_res, RESOURCE_CREATE, transport, f"{run}/resources-{r}", attempt_col="attempt",
                          partitions=settings.call_partitions)
        got_res = res.select("package_name", F.col("id").alias("_rid"), F.lit(True).alias("_tried_res"))
        state = state.join(got_res, on="package_name", how="left").select(
            "package_name", "package_body", "_res", "package_id", "package_attempts",
            F.coalesce("resource_id", "_rid").alias("resource_id"),
            (F.col("resource_attempts") + F.when(F.col("_tried_res"), 1).otherwise(0)).alias("resource_attempts"),
        )
        state.write.mode("overwrite").parquet(f"{run}/round={r}")
        state = spark.read.parquet(f"{run}/round={r}")
        failed = made.where(F.col("id").isNull()).unionByName(res.where(F.col("id").isNull()), allowMissingColumns=True)
        round_errors = audit.error_rows(failed, settings.now)
        errors = round_errors if errors is None else errors.unionByName(round_errors)
        if state.where(F.col("package_id").isNull() | F.col("resource_id").isNull()).isEmpty():
            break
    audit.append_audit(errors, f"{run}/audit_log")
    ids = state.select("package_name", F.col("package_id").alias("_pkg"), F.col("resource_id").alias("_rid"))
    eligible = (
        F.col("package_id").isNull() & (F.col("status") == PENDING)
        & ~names.key_unsafe() & ~names.any_null(REQUIRED_COLUMNS)
    )
    named = table.withColumn("package_name", F.when(eligible, names.package_name())).join(
        ids, on="package_name", how="left"
    )
    done = named.select(
        F.coalesce("package_id", "_pkg").alias("package_id"),
        *[c for c in REGISTRY_COLUMNS if c not in ("package_id", "status", "resource_id")],
        F.when(F.col("_rid").isNotNull() & F.col("resource_id").isNull(), F.lit(PUBLISHED)).otherwise(F.col("status")).alias("status"),
        F.coalesce("resource_id", "_rid").alias("resource_id"),
    ).select(*REGISTRY_COLUMNS)
    done.write.mode("overwrite").parquet(f"{run}/registry")
    return state.select(
        "package_name", "package_id", F.col("package_attempts").cast("int").alias("package_attempts"),
        "resource_id", F.col("resource_attempts").cast("int").alias("resource_attempts"),
    )


PUBLISH_WITH_RETRIES_SQL = f"""
SELECT package_name, package_id, CASE WHEN ends_with(package_id, '0') THEN 2 ELSE 1 END AS package_attempts,
  resource_id, CASE WHEN ends_with(resource_id, '0') THEN 2 ELSE 1 END AS resource_attempts
FROM (SELECT package_name, 'pkg-' || md5(package_name) AS package_id, 'res-' || md5('pkg-' || md5(package_name)) AS resource_id
      FROM (SELECT DISTINCT {PACKAGE_NAME_SQL} AS package_name FROM registry
            WHERE package_id IS NULL AND status = 'PENDING' AND NOT ({UNSAFE_KEY_SQL}) AND {REQUIRED_NOT_NULL_SQL}))
"""


# ------------------------------------------------------------ batch publish


def publish_datasets(
    spark: SparkSession,
    tables_dir: str,
    settings: RunSettings = SAMPLE_SETTINGS,
    run_dir: str | None = None,
    export: Callable[[DataFrame, str], DataFrame] | None = None,
) -> DataFrame:
    """Batch publish: register valid requests, export pending tables, create
    packages and resources, record ids and status, and log every outcome.

    ``export`` takes the registry and the run's folder, writes the extracts and returns a row per
    table key with its ``error``; without it, every pending key gets the sample table. A table
    whose extract could not be written is not published, and an ERROR row says why.
    Rejected requests go to a quarantine table with their messages. A run
    that stopped is taken up again by naming its ``run_dir``: calls whose replies
    are stored there are not repeated.
    """
    run = run_dir or new_run_dir(spark, "publish_datasets")
    current, rejects = intake.register_requests(registry(spark, tables_dir), load(spark, tables_dir, "publish_requests"))
    rejects.write.mode("overwrite").parquet(f"{run}/quarantine")
    write_extracts = export or (lambda table, folder: _export_pending(spark, tables_dir, table, folder, settings))
    return publish_rows(spark, current, write_extracts, settings, run, f"{run}/audit_log")


def publish_rows(
    spark: SparkSession,
    table: DataFrame,
    export: Callable[[DataFrame, str], DataFrame],
    settings: RunSettings,
    run: str,
    log_path: str,
    log_run: str = "publish",
) -> DataFrame:
    """Export the pending ones of the registry rows ``table``, create their packages and resources and log it all.

    Returns the rows with the ids and statuses they have now, stored as ``registry`` in ``run``.
    """
    table.write.mode("overwrite").parquet(f"{run}/registry-0")
    current = spark.read.parquet(f"{run}/registry-0")

    exported = export(current, run)
    unwritten = exported.where(F.col("error").isin(csv_export.TOO_LARGE, WRITE_FAILED)).select(*KEY, F.col("error").alias("_unwritten"))

    current = current.join(unwritten, KEY, "left").withColumn("_ok", names.publishable_row() & F.col("_unwritten").isNull())
    need_pkg = current.where(F.col("package_id").isNull() & F.col("_ok"))
    made = publishing.create_packages(spark, need_pkg, settings.transport, f"{run}/package_replies", settings.call_partitions)
    created = made.where(F.col("id").isNotNull()).select(*KEY, F.col("id").alias("_pkg")).dropDuplicates(KEY)
    current = current.join(created, on=KEY, how="left").withColumn(
        "package_id", F.when(F.col("_ok"), F.coalesce("package_id", "_pkg")).otherwise(F.col("package_id"))
    ).select(*REGISTRY_COLUMNS, "_ok")
    current.write.mode("overwrite").parquet(f"{run}/registry-1")
    current = spark.read.parquet(f"{run}/registry-1")

    need_res = current.where(F.col("package_id").isNotNull() & F.col("resource_id").isNull() & F.col("_ok")).select(
        *REGISTRY_COLUMNS,
        F.lower("table_name").alias("resource_name"),
        links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl).alias("url"),
    )
    res = publishing.create_resources(spark, need_res, settings.transport, f"{run}/resource_replies", settings.call_partitions)
    res_ids = res.where(F.col("id").isNotNull()).select("package_id", F.col("id").alias("_rid")).distinct()
    before = current
    hit = F.col("_ok") & F.col("resource_id").isNull() & F.col("_rid").isNotNull()
    current = left_join_present(current, res_ids, "package_id").select(
        *[
            F.when(hit, F.col("_rid")).otherwise(F.col("resource_id")).alias(c) if c == "resource_id"
            else F.when(hit, F.lit(PUBLISHED)).otherwise(F.col("status")).alias(c) if c == "status"
            else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )
    current.write.mode("overwrite").parquet(f"{run}/registry")

    newly = res_ids.join(
        before.where(F.col("resource_id").isNull() & F.col("_ok")).groupBy("package_id").agg(F.min("table_name").alias("table_name")),
        on="package_id", how="inner",
    )
    # One ERROR row per failed call: calls were made per package name and per package id.
    failures = (
        made.where(F.col("id").isNull() & F.col("package_name").isNotNull())
        .dropDuplicates(["package_name"]).select("http_status", "reply")
        .unionByName(res.where(F.col("id").isNull()).dropDuplicates(["package_id"]).select("http_status", "reply"))
    )
    no_extract = unwritten.select(
        F.lit(None).cast("int").alias("http_status"),
        F.concat(F.col("_unwritten"), F.lit(": "), names.qualified_name()).alias("reply"),
    )
    log_rows = audit.published_rows(newly, settings.now).unionByName(
        audit.error_rows(failures.unionByName(no_extract), settings.now)
    )
    audit.append_audit(log_rows, log_path, log_run)
    return spark.read.parquet(f"{run}/registry").select(*REGISTRY_COLUMNS)


PUBLISH_DATASETS_SQL = (
    INTAKE_SQL
    + f""", normalized AS ({NORMALIZED_SQL}),
base AS (
  SELECT {REGISTRY_COLS_SQL} FROM registry
  UNION ALL
  SELECT {REGISTRY_COLS_SQL} FROM normalized n JOIN decided d ON d.request_id = n.request_id WHERE len(d.errors) = 0),
flagged AS (SELECT *, NOT ({UNSAFE_KEY_SQL}) AND {REQUIRED_NOT_NULL_SQL} AS ok,
  coalesce(package_id, 'pkg-' || md5({PACKAGE_NAME_SQL})) AS pkg FROM base)
SELECT CASE WHEN ok THEN pkg ELSE package_id END AS package_id,
  notes, accesslevel, contact_name, contact_email, rights, accrualperiodicity, tag_string, owner_org,
  database_name, schema_name, table_name,
  CASE WHEN ok AND resource_id IS NULL THEN 'PUBLISHED' ELSE status END AS status,
  CASE WHEN ok AND resource_id IS NULL THEN 'res-' || md5(pkg) ELSE resource_id END AS resource_id
FROM flagged
"""
)


def publish_then_refresh(
    spark: SparkSession, tables_dir: str, settings: RunSettings = SAMPLE_SETTINGS, state_dir: str | None = None
) -> DataFrame:
    """Publish every pending table with its own content and, a day later, refresh all links of the stored registry.

    Registry, log and extracts stay in ``state_dir``; naming it again takes up a run that
    stopped without repeating its calls. Returns each refreshed row with the link sent and the
    number of rows in the file behind it (NULL if this run wrote none).
    """
    state = state_dir or new_run_dir(spark, "publish_then_refresh")

    def export(table: DataFrame, run: str) -> DataFrame:
        lacking = table.where(F.col("resource_id").isNull() & names.publishable_row())
        return export_contents(
            spark, lacking, table_contents(load(spark, tables_dir, "source_rows")), f"{state}/extracts", run, settings.max_extract_bytes
        )

    publish_datasets(spark, tables_dir, settings, state, export)
    next_day = replace(settings, now=settings.now + timedelta(days=1))
    stored = spark.read.parquet(f"{state}/registry")
    sent = send_fresh_links(spark, stored, next_day, f"{state}/refresh", f"{state}/audit_log", "refresh")
    files = spark.read.parquet(f"{state}/manifest").select(*KEY, "rows")
    return sent.where(F.col("id").isNotNull()).join(files, KEY, "left").select("resource_id", *KEY, "url", "rows")


def log_extracts(spark: SparkSession, files: DataFrame, log: DataFrame, now: datetime, path: str, work: str) -> None:
    """Store a row at ``path`` for each file written at ``now``, numbered on from the extracts ``log``."""
    last = log.agg(F.max("extract_id")).first()[0] or 0
    rows = number_rows(spark, files.where(F.col("error").isNull()).drop("path"), "extract_id", last, work)
    rows.withColumn("written_at", F.lit(now).cast("timestamp")).select(*log.columns).write.mode("overwrite").parquet(path)


def republish_changed_extracts(
    spark: SparkSession,
    tables_dir: str,
    settings: RunSettings = SAMPLE_SETTINGS,
    run_dir: str | None = None,
    extracts: DataFrame | None = None,
) -> DataFrame:
    """Export every published table anew whose content changed since its last extract, and send its new link.

    Returns one row per table and resource that was due. A table that could not be exported
    keeps its earlier file and link, and ``error`` says why. ``extracts`` is the log of earlier
    exports, by default the stored one; the run adds its own as ``extracts_log`` in ``run_dir``.
    """
    run = run_dir or new_run_dir(spark, "republish_changed_extracts")
    log = load(spark, tables_dir, "extracts") if extracts is None else extracts
    inventory = catalog_inventory(load(spark, tables_dir, "table_listing"), load(spark, tables_dir, "view_listing"))
    listed = inventory.select("database_name", "schema_name", F.col("name").alias("table_name"), F.lit(True).alias("_listed"))
    published = registry(spark, tables_dir).where((F.col("status") == PUBLISHED) & F.col("resource_id").isNotNull())
    written = F.col("last_written_at")
    due = (
        outdated_tables(published.select(*KEY, "resource_id").distinct(), log, load(spark, tables_dir, "source_rows"))
        .join(listed.distinct(), KEY, "left")
        .select(
            *KEY, "resource_id", written,
            F.when(names.key_unsafe(), "unsafe name").when(F.col("_listed").isNull(), "not found").alias("_refused"),
        )
    )
    due.write.mode("overwrite").parquet(f"{run}/due")
    due = spark.read.parquet(f"{run}/due")

    files = export_contents(
        spark, due.where(F.col("_refused").isNull()), table_contents(load(spark, tables_dir, "source_rows")), f"{run}/extracts", run,
        settings.max_extract_bytes,
    )
    url = links.signed_link(settings.files_base_url, settings.signer, settings.now, settings.link_ttl)
    result = due.join(files, KEY, "left").withColumn("error", F.coalesce("_refused", "error")).select(
        *KEY, "resource_id", written, "rows", F.when(F.col("error").isNull(), url).alias("url"), "error"
    )
    renewed = result.where(F.col("error").isNull())
    sent = publishing.update_resources(spark, renewed.drop("error"), settings.transport, f"{run}/replies", settings.call_partitions)
    audit.append_audit(
        audit.refresh_rows(sent.where(F.col("id").isNotNull()), settings.now).unionByName(
            audit.error_rows(sent.where(F.col("id").isNull()), settings.now)
        ),
        f"{run}/audit_log", "republish",
    )
    log_extracts(spark, files, log, settings.now, f"{run}/extracts_log", f"{run}/written")
    return result
