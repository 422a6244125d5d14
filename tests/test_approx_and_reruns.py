"""Approximate reports against exact answers, and reruns and failures of the publishing jobs."""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, replace

from pyspark.sql import functions as F

from conftest import spark_rows
from portalpub.operators.changes import current_state
from portalpub.operators.portal import DryRunPortal
from portalpub.plans import audit_jobs, change_jobs, publish_jobs, spoke_jobs
from portalpub.settings import SAMPLE_NOW, SAMPLE_SETTINGS


def test_approx_distinct_resources_per_day(spark, sf001):
    approx = {r["day"]: r["resources"] for r in audit_jobs.approx_refreshed_resources_daily(spark, sf001).collect()}
    exact = {r["day"]: r["resources"] for r in audit_jobs.refresh_counts_daily(spark, sf001).collect() if r["resources"]}
    assert set(approx) == set(exact)
    off = [abs(approx[d] - exact[d]) / exact[d] for d in exact]
    assert max(off) <= 0.10
    assert sum(o <= 0.05 for o in off) >= 0.95 * len(off)


def test_link_age_quantiles_within_rank_tolerance(spark, sf001):
    got = audit_row = change_jobs.approx_link_age_quantiles(spark, sf001).collect()[0]
    log = spark.read.parquet(os.path.join(sf001, "resource_versions.parquet"))
    state = current_state(log, ["resource_id"], ["written_at"])
    ages = sorted((SAMPLE_NOW - r["written_at"].replace(tzinfo=SAMPLE_NOW.tzinfo)).total_seconds()
                  for r in state.collect())
    n = len(ages)

    def exact(q):
        return ages[max(0, math.ceil(q * n) - 1)]

    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        lo, hi = exact(max(q - 0.01, 0)), exact(min(q + 0.01, 1))
        assert lo - 1e-6 <= got[name] <= hi + 1e-6, name
    del audit_row


def test_heavy_resources_hold_a_percent(spark, sf001):
    got = {r["resource_id"]: r["rows"] for r in change_jobs.approx_heavy_resources(spark, sf001).collect()}
    log = spark.read.parquet(os.path.join(sf001, "resource_versions.parquet"))
    n = log.count()
    exact = {r["resource_id"]: r["count"] for r in log.groupBy("resource_id").count().collect()}
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


@dataclass(frozen=True)
class FailingOncePortal(DryRunPortal):
    """Refuses every call whose id would end in ``suffix``."""

    suffix: str = "0"

    def __call__(self, action, body, attempt=1):
        obj_id = self.id_for(action, body)
        if obj_id is not None and obj_id.endswith(self.suffix):
            return 500, json.dumps({"success": False})
        return super().__call__(action, body, attempt)


def test_failed_calls_leave_others_finished_and_rerun_resumes(spark, sf001, tmp_path):
    failing = replace(SAMPLE_SETTINGS, transport=FailingOncePortal())
    first = publish_jobs.publish_datasets(spark, sf001, failing)
    missing = first.where(F.col("package_id").isNull() | F.col("resource_id").isNull()).count()
    complete = publish_jobs.publish_datasets(spark, sf001)
    # The first run's output, written as a registry, resumes with the working portal.
    folder = tmp_path / "tables"
    folder.mkdir()
    first.write.parquet(str(folder / "registry.parquet"))
    for name in ("publish_requests", "table_listing", "view_listing", "service_requests"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    resumed = publish_jobs.publish_datasets(spark, str(folder))
    assert missing > 0
    assert resumed.where(F.col("resource_id").isNull()).count() == complete.where(F.col("resource_id").isNull()).count()


def test_rerun_of_a_finished_spoke_run_calls_nothing(spark, sf001, tmp_path):
    calls = []

    @dataclass(frozen=True)
    class Counting(DryRunPortal):
        def __call__(self, action, body, attempt=1):
            raise AssertionError(f"unexpected call {action}")

    ledger = spoke_jobs.publish_spoke(spark, sf001)
    folder = tmp_path / "tables"
    folder.mkdir()
    ledger.write.parquet(str(folder / "spoke_ledger.parquet"))
    os.symlink(os.path.join(sf001, "provider_versions.parquet"), folder / "provider_versions.parquet")
    again = spoke_jobs.publish_spoke(spark, str(folder), replace(SAMPLE_SETTINGS, transport=Counting()))
    assert spark_rows(again)[1] == spark_rows(ledger)[1]
    assert not calls


@dataclass(frozen=True)
class RefusingPortal(DryRunPortal):
    """Fails the test if any call is made."""

    def __call__(self, action, body, attempt=1):
        raise AssertionError(f"unexpected call {action}")


def test_rerun_of_a_finished_batch_publish_calls_nothing(spark, sf001, tmp_path):
    first = publish_jobs.publish_datasets(spark, sf001)
    folder = tmp_path / "tables"
    folder.mkdir()
    first.write.parquet(str(folder / "registry.parquet"))
    for name in ("publish_requests", "table_listing", "view_listing", "service_requests"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    again = publish_jobs.publish_datasets(spark, str(folder), replace(SAMPLE_SETTINGS, transport=RefusingPortal()))
    assert spark_rows(again)[1] == spark_rows(first)[1]


def test_registry_scan_rejects_a_changed_schema(spark, tmp_path):
    import pytest

    from portalpub.sources.tables import SchemaMismatch, registry_scan

    path = str(tmp_path / "registry.parquet")
    # A made-up registry missing resource_id and storing status as a number.
    spark.createDataFrame([("p", 1)], "package_id string, status int").write.parquet(path)
    with pytest.raises(SchemaMismatch) as err:
        registry_scan(spark, path)
    assert "missing column resource_id" in str(err.value) and "status is int" in str(err.value)


def test_idle_daily_refresh_logs_only_its_completion(spark, sf001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    registry = spark.read.parquet(os.path.join(sf001, "registry.parquet"))
    registry.where(F.col("status") != "PUBLISHED").write.parquet(str(folder / "registry.parquet"))
    rows = publish_jobs.refresh_links(spark, str(folder)).collect()
    assert [(r["packageid"], r["table_name"]) for r in rows] == [("SCHEDULED REFRESH", "COMPLETE")]


def test_idle_resource_stream_writes_nothing(spark, sf001, tmp_path):
    from portalpub.streaming import jobs as stream_jobs

    log = spark.read.parquet(os.path.join(sf001, "resource_versions.parquet"))
    source = str(tmp_path / "log")
    log.where(F.lit(False)).write.parquet(source)
    consumer = stream_jobs.resource_refresh_consumer(spark, source, str(tmp_path / "consumer"))
    consumer.run_available()
    assert consumer.handled == []
    assert consumer.outputs("dt timestamp, packageid string, table_name string").count() == 0


def test_daily_refresh_logs_failures_and_keeps_the_rest(spark, sf001):
    registry = spark.read.parquet(os.path.join(sf001, "registry.parquet"))
    published = registry.where((F.col("status") == "PUBLISHED") & F.col("resource_id").isNotNull())
    failing_ids = published.where(F.col("resource_id").endswith("0")).count()
    rows = publish_jobs.refresh_links(spark, sf001, replace(SAMPLE_SETTINGS, transport=FailingOncePortal())).collect()
    errors = [r for r in rows if r["packageid"] == "ERROR"]
    refreshes = [r for r in rows if r["table_name"] is not None and r["table_name"].startswith("REFRESH: ")]
    done = [r for r in rows if r["table_name"] == "COMPLETE"]
    assert failing_ids > 0
    assert len(errors) == failing_ids
    assert len(refreshes) == published.count() - failing_ids
    assert len(done) == 1
    assert all(json.loads(r["table_name"])["SQLCODE"] == 500 for r in errors)


def test_batch_publish_logs_one_row_per_new_package(spark, odd):
    from portalpub.session import work_root

    before = spark.read.parquet(os.path.join(odd, "registry.parquet"))
    after = publish_jobs.publish_datasets(spark, odd)
    runs = os.path.join(work_root(spark), "runs")
    latest = max((d for d in os.listdir(runs) if d.startswith("publish_datasets-")),
                 key=lambda d: os.path.getmtime(os.path.join(runs, d)))
    log = spark.read.parquet(os.path.join(runs, latest, "audit_log"))
    published = log.where(F.col("packageid") != "ERROR")
    assert published.count() == published.select("packageid").distinct().count() > 0
    # Packages that got a resource in this run: their resource id is new.
    new_packages = (
        after.where(F.col("resource_id").isNotNull()).select("package_id", "resource_id").distinct()
        .join(before.select("resource_id").distinct(), "resource_id", "left_anti")
        .select("package_id").distinct()
    )
    assert published.count() == new_packages.count()
