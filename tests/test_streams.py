"""Streaming jobs: one-batch results against reference SQL, and many batches with a restart."""

from __future__ import annotations

import os
import shutil
import tempfile
from dataclasses import dataclass, replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from portalpub.operators.changes import current_state
from portalpub.operators.portal import DryRunPortal
from portalpub.settings import SAMPLE_SETTINGS
from portalpub.streaming import jobs as sj
from portalpub.streaming.consumer import VersionLogConsumer

PAIRS = [
    (sj.consume_changes, sj.CONSUME_CHANGES_SQL),
    (sj.refresh_resource_links, sj.REFRESH_RESOURCE_LINKS_SQL),
    (sj.refresh_spoke_links, sj.REFRESH_SPOKE_LINKS_SQL),
    (sj.publish_spoke_stream, sj.PUBLISH_SPOKE_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stream_matches_sql(spark, job, sql, folder, request):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), sql, path)


def _split_log(source: str, parts: int) -> str:
    """Copy a version log into several files, in its stored order (so later files
    hold replays and writes older than ones already seen)."""
    folder = tempfile.mkdtemp(prefix="log-")
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # A file stream takes files oldest first; give the parts their intended order.
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    return folder


def test_consumer_many_batches_and_restart(spark, sf001):
    log = os.path.join(sf001, "resource_versions.parquet")
    folder = _split_log(log, 6)
    schema = spark.read.parquet(log).schema
    base = tempfile.mkdtemp(prefix="consumer-")
    handled = []

    def count(batch):
        handled.append(batch.batch_id)
        batch.changes(["resource_id"], ["presigned_url", "table_name"]).write.mode("overwrite").parquet(batch.out_dir)

    first = VersionLogConsumer(spark, folder, schema, ["resource_id"], ["presigned_url", "table_name"], base, count,
                               max_files_per_trigger=4, compact_every=8)
    first.run_available()
    assert len(handled) == 2
    # A restart from the same checkpoint with no new files runs no batch.
    again = VersionLogConsumer(spark, folder, schema, ["resource_id"], ["presigned_url", "table_name"], base, count,
                               max_files_per_trigger=4)
    again.run_available()
    assert len(handled) == 2
    expected = current_state(spark.read.parquet(log), ["resource_id"], ["presigned_url", "table_name"])
    assert spark_rows(again.live_rows())[1] == spark_rows(expected)[1]


def test_independent_consumers_on_one_log(spark, sf001):
    log = os.path.join(sf001, "resource_versions.parquet")
    folder = _split_log(log, 3)
    schema = spark.read.parquet(log).schema
    one = VersionLogConsumer(spark, folder, schema, ["resource_id"], ["presigned_url", "table_name"],
                             tempfile.mkdtemp(prefix="c1-"), max_files_per_trigger=1, compact_every=2)
    two = VersionLogConsumer(spark, folder, schema, ["resource_id"], ["presigned_url", "table_name"],
                             tempfile.mkdtemp(prefix="c2-"))
    one.run_available()
    two.run_available()
    assert spark_rows(one.live_rows())[1] == spark_rows(two.live_rows())[1]
    assert len(one.handled) == 3 and len(two.handled) == 1


LOG_ROWS = "dt timestamp, packageid string, table_name string"


def _refreshes(consumer):
    rows = consumer.outputs(LOG_ROWS).where(F.col("table_name").isNull() | (F.col("table_name") != "COMPLETE"))
    return spark_rows(rows)[1]


@pytest.mark.parametrize("batches", [3, 10])
def test_resource_refresh_in_batches_matches_one_batch(spark, sf001, batches):
    """In stored order, where later files hold older writes, many batches log what one logs and end with the newest links."""
    log = os.path.join(sf001, "resource_versions.parquet")
    one = sj.resource_refresh_consumer(spark, log, tempfile.mkdtemp(prefix="r1-"))
    one.run_available()
    many = sj.resource_refresh_consumer(spark, _split_log(log, batches), tempfile.mkdtemp(prefix="rn-"), max_files_per_trigger=1)
    many.run_available()
    assert len(many.handled) == batches
    assert _refreshes(one) == _refreshes(many)
    assert many.outputs(LOG_ROWS).where(F.col("table_name") == "COMPLETE").count() == batches

    sent = spark.read.option("basePath", f"{many.base_dir}/scratch").parquet(f"{many.base_dir}/scratch/batch=*/replies")
    last = sent.groupBy("resource_id").agg(F.max(F.struct("batch", "seq", "presigned_url")).alias("last"))
    wrong = many.live_rows().join(last, "resource_id").where(~F.col("presigned_url").eqNullSafe(F.col("last.presigned_url")))
    assert wrong.count() == 0


def _seq_ordered_copy(source: str) -> str:
    folder = tempfile.mkdtemp(prefix="seq-")
    pq.write_table(pq.read_table(source).sort_by("seq"), os.path.join(folder, "log.parquet"))
    return os.path.join(folder, "log.parquet")


def test_spoke_publisher_goes_on_after_a_restart(spark, sf001):
    """A publisher restarted before the last file came ends with the ledger of one that never stopped."""
    ledger = os.path.join(sf001, "spoke_ledger.parquet")
    folder = _split_log(_seq_ordered_copy(os.path.join(sf001, "provider_versions.parquet")), 3)
    steady = sj.SpokePublisher(spark, folder, ledger, tempfile.mkdtemp(prefix="steady-"), max_files_per_trigger=1)
    expected = spark_rows(steady.run_available())[1]

    arriving, base = tempfile.mkdtemp(prefix="arriving-"), tempfile.mkdtemp(prefix="spoke-")
    parts = sorted(os.listdir(folder))
    for stage in (parts[:2], parts[2:]):
        for part in stage:
            shutil.copy2(os.path.join(folder, part), arriving)
        publisher = sj.SpokePublisher(spark, arriving, ledger, base, max_files_per_trigger=1)
        result = spark_rows(publisher.run_available())[1]
        assert len(publisher.consumer.handled) == len(stage)
    assert result == expected


@dataclass(frozen=True)
class FailsFirstTimePortal(DryRunPortal):
    """Fails the first update of each resource id ending in 0; marks it in a shared folder."""

    marks: str = ""

    def __call__(self, action, body, attempt=1):
        rid = body.get("id") or ""
        mark = os.path.join(self.marks, rid)
        if action == "resource_update" and rid.endswith("0") and not os.path.exists(mark):
            open(mark, "w").close()
            return 503, '{"success": false}'
        return super().__call__(action, body, attempt)


def test_failed_refreshes_are_retried_in_the_next_batch(spark, sf001):
    ordered = _seq_ordered_copy(os.path.join(sf001, "resource_versions.parquet"))
    folder = _split_log(ordered, 3)
    marks = tempfile.mkdtemp(prefix="marks-")
    flaky = replace(SAMPLE_SETTINGS, transport=FailsFirstTimePortal(marks=marks))
    consumer = sj.resource_refresh_consumer(spark, folder, tempfile.mkdtemp(prefix="retry-"), flaky,
                                            max_files_per_trigger=1)
    consumer.run_available()
    logged = consumer.outputs("dt timestamp, packageid string, table_name string")
    failed_first = {f for f in os.listdir(marks)}
    errors = logged.where(F.col("packageid") == "ERROR").count()
    refreshed = {r["packageid"] for r in logged.where(F.col("table_name").startswith("REFRESH: ")).collect()}
    assert failed_first and errors == len(failed_first)
    # Every id that failed before the last batch was refreshed later.
    last = max(consumer.handled)
    carried_last = {r["resource_id"] for r in spark.read.parquet(f"{consumer.base_dir}/carry/batch={last}").collect()}
    assert failed_first - refreshed == carried_last


def test_state_folders_stay_level(spark, sf001):
    log = os.path.join(sf001, "resource_versions.parquet")
    base, counts = tempfile.mkdtemp(prefix="level-"), []

    def count(batch):
        batch.carry(spark.range(1))
        spark.range(1).write.parquet(f"{batch.scratch_dir}/replies")
        counts.append({kind: len(os.listdir(f"{base}/{kind}")) for kind in ("state/full", "state/delta", "scratch", "carry") if os.path.isdir(f"{base}/{kind}")})

    consumer = VersionLogConsumer(spark, _split_log(log, 12), spark.read.parquet(log).schema, ["resource_id"], ["presigned_url", "table_name"], base,
                                  count, max_files_per_trigger=1, compact_every=2)
    consumer.run_available()
    assert len(counts) == 12 and all(n <= 3 for c in counts for n in c.values())
    expected = current_state(spark.read.parquet(log), ["resource_id"], ["presigned_url", "table_name"])
    assert spark_rows(consumer.live_rows())[1] == spark_rows(expected)[1]


def test_a_batch_reads_only_the_shares_of_its_keys(spark):
    folder, rows = tempfile.mkdtemp(prefix="log-"), [(f"r{i}", "u", i, False) for i in range(400)]
    for part, chosen in enumerate((rows, [("r7", "v", 900, False)])):
        spark.createDataFrame(chosen, "id string, url string, seq bigint, deleted boolean").coalesce(1).write.mode("append").parquet(f"{folder}/{part}")
    seen = []

    def look(batch):
        seen.append(batch.earlier.count())

    consumer = VersionLogConsumer(spark, f"{folder}/*", spark.read.parquet(f"{folder}/0").schema, ["id"], ["url"], tempfile.mkdtemp(prefix="shares-"),
                                  look, max_files_per_trigger=1, keep_writes=True)
    consumer.run_available()
    assert seen == [0, 1]
    assert 0 < consumer.writes_before(9, [3]).count() < 100


def test_rows_due_are_stored_before_they_are_sent(spark, tmp_path):
    rows = [("a", "u1", "T", 1, False), ("a", "u1", "T", 2, False), ("a", "u2", "T", 3, False), ("b", "u1", "T", 4, True)]
    fields = "resource_id string, presigned_url string, table_name string, seq bigint, deleted boolean"
    spark.createDataFrame(rows, fields).withColumn("written_at", F.lit(SAMPLE_SETTINGS.now)).write.parquet(str(tmp_path / "log"))
    consumer = sj.resource_refresh_consumer(spark, str(tmp_path / "log"), str(tmp_path / "base"))
    seen = []
    handle = consumer.handler
    consumer.handler = lambda batch: (handle(batch), seen.extend(spark.read.parquet(f"{batch.scratch_dir}/due").collect()))
    consumer.run_available()
    assert sorted(r["seq"] for r in seen) == [1, 3]
