"""Signers, catalog helpers and call counting."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from portalpub.functions import links
from portalpub.operators import publishing
from portalpub.operators.portal import DryRunPortal
from portalpub.plans import catalog_jobs
from portalpub.sources import catalog


def test_executor_signer_equals_sql_signer(spark, sf001):
    registry = spark.read.parquet(os.path.join(sf001, "registry.parquet"))
    path = links.extract_path()
    both = registry.select(
        links.sql_hmac_signer("test-key")(path).alias("a"),
        links.pandas_hmac_signer(lambda: "test-key")(path).alias("b"),
    )
    assert both.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_catalog_helpers(spark, sf001):
    inventory = catalog_jobs.inventory(spark, sf001)
    pairs = catalog.catalog_namespaces(inventory)
    one_db = catalog.catalog_namespaces(inventory, "CITY_OPEN_DATA")
    assert one_db.where(F.col("database_name") != "CITY_OPEN_DATA").count() == 0
    assert one_db.count() <= pairs.count()
    whole_db = catalog.catalog_select(inventory, "CITY_OPEN_DATA")
    one_schema = catalog.catalog_select(inventory, "CITY_OPEN_DATA", "OPEN")
    assert one_schema.count() <= whole_db.count()


@dataclass(frozen=True)
class CountingPortal(DryRunPortal):
    """Counts every call in an accumulator."""

    counter: object = None

    def __call__(self, action, body, attempt=1):
        self.counter.add(1)
        return super().__call__(action, body, attempt)


def test_one_package_call_per_distinct_name(spark, sf001, tmp_path):
    counter = spark.sparkContext.accumulator(0)
    registry = spark.read.parquet(os.path.join(sf001, "registry.parquet")).where(F.col("package_id").isNull())
    # Every row twice, as repeated registrations are.
    rows = registry.unionByName(registry)
    made = publishing.create_packages(spark, rows, CountingPortal(counter=counter), str(tmp_path / "replies"))
    made.count()
    names = rows.select(F.lower(F.concat_ws("_", "database_name", "schema_name", "table_name"))).distinct().count()
    assert counter.value == names
    made.count()
    assert counter.value == names, "stored replies are read back, calls are not repeated"


def test_days_and_extract_times_do_not_follow_the_session_zone(spark, sf001, tmp_path):
    from portalpub.plans import audit_jobs
    from portalpub.sources import csv_export

    from conftest import spark_rows

    utc = spark_rows(audit_jobs.refresh_counts_daily(spark, sf001))[1]
    # 1704238200 is 2024-01-02 23:30:00 UTC.
    df = spark.createDataFrame([(1,)], "id int").withColumn("at", F.timestamp_seconds(F.lit(1704238200)))
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = spark_rows(audit_jobs.refresh_counts_daily(spark, sf001))[1]
        target = str(tmp_path / "t.csv")
        csv_export.export_csv(spark, df, target)
        text = open(target).read()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc
    assert "2024-01-02 23:30:00.000000" in text


def test_expiring_links_window(spark):
    from datetime import datetime, timezone

    from portalpub.operators import reports

    now = datetime(2024, 2, 1, tzinfo=timezone.utc)
    cols = ["package_id", "notes", "accesslevel", "contact_name", "contact_email", "rights", "accrualperiodicity",
            "tag_string", "owner_org", "database_name", "schema_name", "table_name", "status", "resource_id"]
    # Made-up registry and log rows: r1 signed 6 days ago, r2 4.75 days ago, r3 8 days ago, r4 only published.
    reg = spark.createDataFrame(
        [tuple(f"p{i}" if c == "package_id" else f"r{i}" if c == "resource_id" else "PUBLISHED" if c == "status" else "x"
               for c in cols) for i in (1, 2, 3, 4)],
        ", ".join(f"{c} string" for c in cols),
    )
    log = spark.createDataFrame(
        [("2024-01-26 00:00:00", "r1", "REFRESH: x"), ("2024-01-27 06:00:00", "r2", "REFRESH: x"),
         ("2024-01-24 00:00:00", "r3", "REFRESH: x"), ("2024-01-26 12:00:00", "p4", "x")],
        "dt string, packageid string, table_name string",
    ).withColumn("dt", F.col("dt").cast("timestamp"))
    soon = {r["resource_id"] for r in reports.expiring_links(reg, log, now, 604800, 172800).collect()}
    gone = {r["resource_id"] for r in reports.expired_links(reg, log, now, 604800).collect()}
    assert soon == {"r1", "r4"}
    assert gone == {"r3"}


def test_http_portal_looks_up_a_repeated_creation_first():
    from portalpub.operators.portal import HttpPortal

    sent = []

    class Recording(HttpPortal):
        def _post(self, action, body):
            sent.append(action)
            return (200, '{"result": {"id": "known"}}') if action == "package_show" else (201, "{}")

    # Made-up endpoint and key for the test; nothing is sent anywhere.
    portal = Recording("https://portal.invalid", lambda: "not-a-key")
    portal("package_create", {"name": "db_s_t"}, 1)
    assert sent == ["package_create"]
    sent.clear()
    status, text = portal("package_create", {"name": "db_s_t"}, 2)
    assert sent == ["package_show"] and "known" in text


def test_command_line_runs_a_job(spark, sf001, tmp_path):
    from portalpub.__main__ import main

    out = str(tmp_path / "daily")
    main(["portalpub.plans.audit_jobs:refresh_counts_daily", sf001, out])
    assert spark.read.parquet(out).count() > 0


def test_live_settings_stamp_batches_with_the_real_time():
    from datetime import datetime, timezone

    from portalpub.settings import SAMPLE_SETTINGS

    assert SAMPLE_SETTINGS.batch_time() == SAMPLE_SETTINGS.now
    live = replace(SAMPLE_SETTINGS, pinned=False)
    assert live.batch_time() > datetime(2025, 1, 1, tzinfo=timezone.utc)


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self):
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """A stand-in with just the parts of a session that choose the work folder."""

    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_work_folder_comes_from_the_session():
    import pytest

    from portalpub.session import work_root

    assert work_root(_Session({"spark.checkpoint.dir": "hdfs://shared/ckpt/"})) == "hdfs://shared/ckpt"
    with pytest.raises(RuntimeError):
        work_root(_Session({"spark.master": "yarn"}))
    local = _Session({"spark.master": "local[4]"})
    assert work_root(local) == local.sparkContext.folder
