"""Jobs that keep registry, log and extracts for later runs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from portalpub.functions import links
from portalpub.operators.changes import unlogged_changes
from portalpub.operators.numbering import number_rows
from portalpub.operators.portal import DryRunPortal
from portalpub.operators.reports import overdue_datasets
from portalpub.operators.spoke import first_listed, listed_rows, listing_updates
from portalpub.plans import audit_jobs, publish_jobs, registry_jobs, spoke_jobs
from portalpub.schemas import CONTENT_COLUMNS, KEY, PROVIDER_COLUMNS, PROVIDER_VALUE_COLUMNS, REGISTRY_COLUMNS
from portalpub.settings import SAMPLE_SETTINGS
from portalpub.sources.csv_export import read_csv_extract
from portalpub.sources.table_extracts import export_contents


@dataclass(frozen=True)
class ClosedPortal(DryRunPortal):
    """Answers no call at all."""

    def __call__(self, action, body, attempt=1):
        raise AssertionError("no call was expected")


@pytest.mark.parametrize(
    "job,sql",
    [
        (registry_jobs.overdue_datasets, registry_jobs.OVERDUE_DATASETS_SQL),
        (audit_jobs.orphaned_packages, audit_jobs.ORPHANED_PACKAGES_SQL),
        (spoke_jobs.publish_spoke_from_snapshots, spoke_jobs.PUBLISH_SPOKE_FROM_SNAPSHOTS_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_registry_history_matches_sql_and_leaves_nothing_unlogged(spark, folder, request):
    path = request.getfixturevalue(folder)
    new = registry_jobs.registry_history(spark, path)
    assert_same_rows(new.drop("seq"), registry_jobs.REGISTRY_HISTORY_SQL, path)
    log = spark.read.parquet(f"{path}/registry_versions.parquet")
    last = max(r["seq"] for r in log.select("seq").collect())
    assert sorted(r["seq"] for r in new.collect()) == list(range(last + 1, last + 1 + new.count()))
    values = [c for c in REGISTRY_COLUMNS if c not in KEY]
    assert unlogged_changes(log.unionByName(new), registry_jobs.registry(spark, path), KEY, values).isEmpty()


def test_numbers_have_no_gaps(spark, tmp_path):
    rows = spark.range(0, 100, 1, 7).where("id % 5 != 0 and id > 20")
    numbered = number_rows(spark, rows, "n", 40, str(tmp_path / "rows")).collect()
    assert sorted(r["n"] for r in numbered) == list(range(41, 41 + len(numbered)))


def test_each_table_gets_a_file_with_its_own_rows(spark, tmp_path):
    rows = [("d", "s", "many", i, None if i % 3 else 'a "quoted", line\nand more') for i in range(50)]
    rows += [("d", "s", "Many", 7, ""), ("d", "s", "other", 8, "not asked for")]
    contents = spark.createDataFrame(rows, "database_name string, schema_name string, table_name string, n int, note string")
    keys = spark.createDataFrame([("d", "s", t) for t in ("many", "many", "Many", "none at all")], KEY)
    root = str(tmp_path / "files")
    done = export_contents(spark, keys, contents, root, str(tmp_path / "run"), rows_per_part=6).collect()
    assert {r["table_name"]: (r["rows"], r["error"]) for r in done} == {"many": (50, None), "Many": (1, None), "none at all": (0, None)}
    for table in ("many", "Many"):
        back = read_csv_extract(spark, f"{root}/d/s/{table}.csv", contents.select("n", "note").schema).collect()
        assert sorted(back, key=lambda r: r["n"]) == [r[3:] for r in rows if r[2] == table]

    small = export_contents(spark, keys, contents, root, str(tmp_path / "again"), max_bytes=20).collect()
    assert {r["table_name"]: r["error"] for r in small} == {"many": "too large", "Many": None, "none at all": None}
    assert read_csv_extract(spark, f"{root}/d/s/many.csv", contents.select("n", "note").schema).count() == 50


def test_many_small_tables_are_written_by_many_tasks(spark, tmp_path):
    keys = spark.range(60).selectExpr("'DB' AS database_name", "'S' AS schema_name", "concat('T', id) AS table_name")
    contents = keys.select("*", F.lit("text").alias("description"))
    done = export_contents(spark, keys, contents, str(tmp_path / "extracts"), str(tmp_path / "run"))
    assert {(r["rows"], r["error"]) for r in done.collect()} == {(1, None)} and done.count() == 60
    assert len(list((tmp_path / "run" / "written").glob("part-*"))) > 4


def test_next_day_refreshes_what_was_published_and_a_rerun_calls_nobody(spark, sf001, tmp_path):
    state = f"file:{tmp_path}/state"
    first = publish_jobs.publish_then_refresh(spark, sf001, state_dir=state).collect()
    before = spark.read.parquet(f"{sf001}/registry.parquet").where("resource_id is not null").select("resource_id")
    published = spark.read.parquet(f"{state}/registry").where("resource_id is not null").select("resource_id").subtract(before)
    new = {r["resource_id"] for r in published.collect()}
    assert new and new <= {r["resource_id"] for r in first if r["rows"] is not None}
    filled = max((r for r in first if r["rows"]), key=lambda r: r["rows"])
    schema = spark.read.parquet(f"{sf001}/source_rows.parquet").select(*CONTENT_COLUMNS).schema
    file = "/".join(filled[k] for k in KEY)
    assert read_csv_extract(spark, f"{state}/extracts/{file}.csv", schema).count() == filled["rows"]
    assert "expires=1707436800&" in filled["url"]
    logged = spark.read.parquet(f"{state}/audit_log").count()

    closed = replace(SAMPLE_SETTINGS, transport=ClosedPortal())
    assert sorted(publish_jobs.publish_then_refresh(spark, sf001, closed, state).collect(), key=str) == sorted(first, key=str)
    assert spark.read.parquet(f"{state}/audit_log").count() == logged


def test_a_table_without_extract_is_not_published_and_logged(spark, sf001, tmp_path):
    run = f"file:{tmp_path}/run"
    tiny = replace(SAMPLE_SETTINGS, max_extract_bytes=10)
    publish_jobs.publish_then_refresh(spark, sf001, tiny, run)
    refused = spark.read.parquet(f"{run}/manifest").where("error = 'too large'")
    before = spark.read.parquet(f"{sf001}/registry.parquet").where("resource_id is null").select(*KEY).distinct()
    after = spark.read.parquet(f"{run}/registry").join(refused.join(before, KEY, "left_semi"), KEY, "left_semi")
    assert refused.count() > 0 and after.where("resource_id like 'res-%'").isEmpty()
    errors = spark.read.parquet(f"{run}/audit_log").where("packageid = 'ERROR' and table_name like '%too large%'")
    assert errors.count() == refused.count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_republishing_follows_changes(spark, folder, request):
    path = request.getfixturevalue(folder)
    keys = ", ".join(KEY)
    due = f"""
    WITH last AS (SELECT {keys}, max(written_at) AS last_written_at FROM extracts WHERE error IS NULL GROUP BY ALL),
    content AS (SELECT {keys}, max(changed_at) AS changed, count(*) FILTER (NOT deleted) AS n FROM source_rows GROUP BY ALL),
    listed AS (SELECT database_name, schema_name, name AS table_name, 1 AS found FROM table_listing
               UNION SELECT database_name, schema_name, name, 1 FROM view_listing),
    p AS (SELECT DISTINCT {keys}, resource_id FROM registry WHERE status = 'PUBLISHED' AND resource_id IS NOT NULL)
    SELECT {keys}, resource_id, last_written_at, CASE WHEN error IS NULL THEN coalesce(n, 0) END AS rows, error FROM (
      SELECT *, CASE WHEN {publish_jobs.UNSAFE_KEY_SQL} THEN 'unsafe name' WHEN found IS NULL THEN 'not found' END AS error
      FROM p LEFT JOIN last USING ({keys}) LEFT JOIN content USING ({keys}) LEFT JOIN listed USING ({keys})
      WHERE last_written_at IS NULL OR changed > last_written_at)
    """
    result = publish_jobs.republish_changed_extracts(spark, path)
    assert_same_rows(result.drop("url"), due, path)
    link = links.signed_link(SAMPLE_SETTINGS.files_base_url, SAMPLE_SETTINGS.signer, SAMPLE_SETTINGS.now)
    assert result.where(~result["url"].eqNullSafe(link) & result["error"].isNull()).isEmpty()
    assert result.where("error is not null and url is not null").isEmpty()


def test_republishing_again_finds_nothing_changed(spark, odd, tmp_path):
    run = f"file:{tmp_path}/run"
    first = publish_jobs.republish_changed_extracts(spark, odd, run_dir=run)
    log = spark.read.parquet(f"{odd}/extracts.parquet").unionByName(spark.read.parquet(f"{run}/extracts_log"))
    again = publish_jobs.republish_changed_extracts(spark, odd, extracts=log)
    assert not first.where("error is null").isEmpty() and again.where("error is null").isEmpty()


def test_listings_in_order(spark):
    def row(listing, table, notes, url="u"):
        values = {"database_name": "d", "schema_name": "s", "table_name": table, "notes": notes, "presigned_url": url}
        return (listing, *[values.get(c) for c in PROVIDER_COLUMNS])

    rows = [
        row(1, "a", "x"), row(1, "a", "x"), row(2, "a", "x"), row(3, "a", "x", "new"),  # repeated, then a new link
        row(1, "b", "x"), row(2, "b", "y"), row(2, "b", "z"), row(3, "b", "y"),  # two rows in the second listing
        row(2, "c", None), row(3, "c", None),
        row(3, "e", "x"), row(3, "e", None),
    ]
    schema = "snapshot_id int, " + ", ".join(f"{c} string" for c in PROVIDER_COLUMNS)
    listed = listed_rows(spark.createDataFrame(rows, schema))
    assert {(r["table_name"], r["notes"]) for r in first_listed(listed).collect()} == {("a", "x"), ("b", "x"), ("c", None)}
    updates = listing_updates(listed)
    assert set(PROVIDER_VALUE_COLUMNS) < set(updates.columns)
    assert {(r["table_name"], r["seq"]) for r in updates.collect()} == {("a", 3), ("b", 3)}


def test_due_dates_keep_to_the_month(spark):
    written = [("jan", "R/P1M", dt.datetime(2024, 1, 31, 12)), ("dec", "R/P2M", dt.datetime(2023, 12, 31)), ("odd", "irregular", None)]
    registry = spark.createDataFrame([("d", "s", t, c, "PUBLISHED") for t, c, _ in written], [*KEY, "accrualperiodicity", "status"])
    extracts = spark.createDataFrame([("d", "s", t, w, None) for t, _, w in written if w], ", ".join(f"{k} string" for k in KEY) + ", written_at timestamp, error string")
    late = overdue_datasets(registry, extracts, dt.datetime(2024, 2, 29, 12, tzinfo=dt.timezone.utc)).collect()
    assert {r["table_name"]: r["due_at"].replace(tzinfo=None) for r in late} == {"jan": dt.datetime(2024, 2, 29, 12), "dec": dt.datetime(2024, 2, 29)}
