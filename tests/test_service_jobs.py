"""The daily run on lasting state, whole databases, edited metadata and lost ids. All rows are made up for the tests."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

import pytest

from conftest import assert_same_rows
from portalpub.operators.intake import propose_relations
from portalpub.operators.portal import DryRunPortal
from portalpub.operators.registry import edited_packages
from portalpub.plans import service_jobs
from portalpub.schemas import EDITABLE_COLUMNS, KEY, REGISTRY_COLUMNS
from portalpub.settings import SAMPLE_NOW, SAMPLE_SETTINGS


@dataclass(frozen=True)
class ClosedPortal(DryRunPortal):
    """Answers no call at all."""

    def __call__(self, action, body, attempt=1):
        raise AssertionError("no call was expected")


CLOSED = replace(SAMPLE_SETTINGS, transport=ClosedPortal())


@pytest.mark.parametrize(
    "job,sql",
    [
        (service_jobs.publish_database, service_jobs.PUBLISH_DATABASE_SQL),
        (service_jobs.restore_portal_ids, service_jobs.RESTORE_PORTAL_IDS_SQL),
        (service_jobs.update_package_metadata, service_jobs.UPDATE_PACKAGE_METADATA_SQL),
        (service_jobs.run_daily_service, service_jobs.RUN_DAILY_SERVICE_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def test_a_finished_day_is_not_repeated_and_an_unchanged_one_exports_nothing(spark, odd, tmp_path):
    state = f"file:{tmp_path}/state"
    last = replace(SAMPLE_SETTINGS, now=SAMPLE_NOW + timedelta(days=900))
    first = service_jobs.run_service(spark, odd, state, last).collect()
    assert first
    logged = spark.read.parquet(f"{state}/audit_log").count()
    closed = replace(CLOSED, now=last.now)
    assert sorted(service_jobs.run_service(spark, odd, state, closed).collect(), key=str) == sorted(first, key=str)
    assert spark.read.parquet(f"{state}/audit_log").count() == logged

    following = replace(last, now=last.now + timedelta(days=1))
    assert service_jobs.run_service(spark, odd, state, following).isEmpty()
    ids = [r["extract_id"] for r in spark.read.parquet(f"{state}/extracts_log").collect()]
    assert len(ids) == len(set(ids))


def test_a_published_database_has_nothing_left_to_add(spark, odd, tmp_path):
    run = f"file:{tmp_path}/run"
    service_jobs.publish_database(spark, odd, run_dir=run)
    tables, views = (spark.read.parquet(f"{odd}/{name}_listing.parquet") for name in ("table", "view"))
    stored = spark.read.parquet(f"{run}/registry")
    assert propose_relations(tables, views, stored, service_jobs.SAMPLE_DATABASE, service_jobs.SAMPLE_METADATA).isEmpty()


def test_the_next_run_goes_on_from_restored_ids(spark, odd, tmp_path):
    state = f"file:{tmp_path}/state"
    restored = service_jobs.restore_portal_ids(spark, odd, SAMPLE_SETTINGS, state)
    later = service_jobs.run_name(SAMPLE_NOW + timedelta(days=1))
    assert sorted(service_jobs.last_registry(spark, state, later).collect(), key=str) == sorted(restored.collect(), key=str)
    assert service_jobs.last_registry(spark, state, service_jobs.run_name(SAMPLE_NOW)) is None


def test_metadata_is_sent_once(spark, odd, tmp_path):
    state = f"file:{tmp_path}/state"
    first = service_jobs.update_package_metadata(spark, odd, SAMPLE_SETTINGS, state)
    assert not first.isEmpty()
    next_day = replace(CLOSED, now=SAMPLE_NOW + timedelta(days=1))
    assert service_jobs.update_package_metadata(spark, odd, next_day, state).isEmpty()


def test_an_edit_taken_back_after_it_was_sent_is_sent_again(spark):
    def write(seq, notes):
        values = dict.fromkeys(REGISTRY_COLUMNS, "x") | {"notes": notes}
        return (*[values[c] for c in REGISTRY_COLUMNS], seq, False)

    schema = ", ".join(f"{c} string" for c in REGISTRY_COLUMNS) + ", seq bigint, deleted boolean"
    log = spark.createDataFrame([write(1, "old"), write(2, "new"), write(3, "old")], schema)
    assert edited_packages(log).isEmpty()
    shown = spark.createDataFrame([("new", *"xxxxxxxxxxx", SAMPLE_NOW)], [*EDITABLE_COLUMNS, *KEY, "package_id", "sent_at"])
    assert [(r["notes"], r["changed"]) for r in edited_packages(log, shown).collect()] == [("old", ["notes"])]
